"""Widen the warehouse by a fact about each object, and fill it in for the approaches that are stored already."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from nearpass.schemas import MONTH
from nearpass.scratch import materialize
from nearpass.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def backfill_column(warehouse: Warehouse, facts: DataFrame, column: str) -> list[int]:
    """Give all versions of each object the ``column`` that ``facts`` holds for it, and return the rewritten months.

    ``facts`` has one row per ``neo_id``. The column is added if it is absent, and other objects keep what they have,
    at first null. No version is lost and no other value changes. Only months in which a value changes are
    rewritten, so a second run writes nothing, and one that was stopped is finished by starting it again.
    """
    warehouse.finish_rewrites()
    warehouse.add_column(column, facts.schema[column].dataType)
    # As a stored table, the facts are broadcast if they are small; otherwise a hot object's partition is split.
    given = materialize(facts.select("neo_id", col(column).alias("_given")).dropna())
    read_at = warehouse.file_counts(warehouse.months())
    compacted = warehouse.compacted_months()
    versions = warehouse.read()

    stored = versions.select("neo_id", MONTH, column).distinct()
    outdated = stored.join(given, "neo_id").filter(
        ~col(column).eqNullSafe(col("_given"))
    )
    months = {month for (month,) in outdated.select(MONTH).distinct().collect()}
    filled = versions.join(given, "neo_id", "left").withColumn(
        column, coalesce("_given", column)
    )
    for chosen, is_compacted in (
        (months - compacted, False),
        (months & compacted, True),
    ):
        if chosen:
            warehouse.rewrite_months(
                filled.filter(col(MONTH).isin(chosen)), read_at, is_compacted
            )
    log.info("filled %s in %d months of %s", column, len(months), warehouse.name)
    return sorted(months)
