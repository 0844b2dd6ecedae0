"""Column expressions for an approach's measures and hazard flag."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column
from pyspark.sql.functions import col, when


def is_hazardous() -> Column:
    """Check whether a row's hazard flag is set."""
    return col("is_potentially_hazardous") == 1


def is_known(measure: str) -> Column:
    """Check whether a measure is finite and positive. Zero is the sentinel for a missing value."""
    value = col(measure)
    return (value > 0) & (value < math.inf)


def all_known(measures: Iterable[str]) -> Column:
    """Check whether all ``measures`` are known (finite and positive)."""
    return reduce(and_, map(is_known, measures))


def null_if_unknown(measure: str) -> Column:
    """Replace unknown values of a measure with null so that aggregates ignore them."""
    return when(is_known(measure), col(measure))


def bucketize(measure: str, bounds: Sequence[float]) -> Column:
    """Return a measure's bucket index (the number of ``bounds`` it meets or exceeds), or -1 if it is unknown."""
    bucket_index = reduce(
        add, ((col(measure) >= bound).cast("int") for bound in bounds)
    )
    return when(is_known(measure), bucket_index).otherwise(-1)
