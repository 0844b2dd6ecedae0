"""Expressions for comparing row versions. Comparisons are null-safe, strings must match exactly and NaN equals NaN."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat_ws, explode, struct, when

from nearpass.schemas import VALUE_COLUMNS, VERSION_ORDER


def versioned_struct(columns: Sequence[str] = VALUE_COLUMNS) -> Column:
    """Build a struct of version, load number and ``columns``, in that order, so the latest row sorts highest."""
    return struct(*VERSION_ORDER, *columns)


def latest_version_struct(
    columns: Sequence[str] = VALUE_COLUMNS, where: Column | None = None
) -> Column:
    """Aggregate each group to the ``versioned_struct`` of its latest row matching ``where``."""
    row_struct = versioned_struct(columns)
    return F.max(row_struct if where is None else when(where, row_struct))


def business_columns_equal(left: Column, right: Column) -> Column:
    """Check whether two structs are equal on all non-key business columns."""
    return reduce(and_, (left[name].eqNullSafe(right[name]) for name in VALUE_COLUMNS))


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, in the given order."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def explode_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Explode into one row per condition, containing its name if it is true and null otherwise."""
    return explode(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def differing_columns(left: Column, right: Column) -> Column:
    """Return the comma-separated names of the business columns that differ between two structs, in schema order."""
    return join_matching_names(
        {name: ~left[name].eqNullSafe(right[name]) for name in VALUE_COLUMNS}
    )
