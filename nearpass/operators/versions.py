"""Deduplicate the append-only history to one row per key.

Filters on key columns may be applied before deduplication. Filters on any other column must be
applied after it, or superseded versions could be returned as current.
"""

from collections.abc import Collection, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_distinct, desc, struct

from nearpass.days import DayRange, epoch_seconds, month_of
from nearpass.functions.comparisons import latest_version_struct, business_columns_equal
from nearpass.functions.dates import is_in_days
from nearpass.schemas import (
    DATE,
    KEY,
    MONTH,
    STAMPED_COLUMNS,
    VALUE_COLUMNS,
    VERSION_ORDER,
)


def get_first_row_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key in the given order, with all of its columns.

    Spark keeps one candidate per key and task before the shuffle, so hot keys stay cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def latest_first_order() -> list[Column]:
    """Return the sort expressions that put a key's current row first."""
    return [desc(name) for name in VERSION_ORDER]


def get_current_rows(history: DataFrame) -> DataFrame:
    """Return the row with the highest ``_version`` for each key, breaking ties by the latest load."""
    # The month is derived from the key. Including it lets Spark push a later month filter down to the scan.
    key = (*KEY, MONTH) if MONTH in history.columns else KEY
    return get_first_row_per_key(history, key, latest_first_order())


def with_load_numbers(versioned_df: DataFrame) -> DataFrame:
    """Add ``_seq`` if it is missing, treating each version as one load.

    Without it, rows that share a key and version have no known arrival order, so the one that sorts first is kept.
    """
    if "_seq" in versioned_df.columns:
        return versioned_df
    deduplicated_df = get_first_row_per_key(
        versioned_df, (*KEY, "_version"), (*VALUE_COLUMNS, "updated_at")
    )
    return deduplicated_df.withColumn("_seq", col("_version"))


def filter_by_approach_dates(history: DataFrame, days: Collection[date]) -> DataFrame:
    """Filter to approach dates in ``days``, with partition pruning if the table is partitioned by month."""
    filtered_df = history.filter(is_in_days(DATE, days))
    if MONTH not in history.columns:
        return filtered_df
    if isinstance(days, DayRange):
        return filtered_df.filter(
            col(MONTH).between(month_of(days.start), month_of(days.end))
        )
    return filtered_df.filter(col(MONTH).isin(sorted({month_of(day) for day in days})))


def count_current_rows_by_date(history: DataFrame) -> DataFrame:
    """Return ``n_current`` per approach date. Each key has one current row, so only key columns are read."""
    return history.groupBy(DATE).agg(count_distinct("neo_id").alias("n_current"))


def drop_unchanged_rows(df: DataFrame, history: DataFrame) -> DataFrame:
    """Keep the rows of ``df`` whose key is new or whose values differ from the current ones in ``history``.

    ``df`` must have one row per key. The join key is then unique on both sides, so the join cannot be skewed.
    """
    values = struct(*VALUE_COLUMNS)
    current_df = get_current_rows(history.drop(MONTH)).select(
        *KEY, values.alias("_stored")
    )
    return (
        df.join(current_df, list(KEY), "left")
        .filter(~business_columns_equal(col("_stored"), values))
        .select(*df.columns)
    )


def get_state_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the rows that were current at ``as_of``, flagging those superseded by a later version."""
    existed_as_of = col("_version") <= epoch_seconds(as_of)
    return (
        history.groupBy(*KEY)
        .agg(
            latest_version_struct(
                (*VALUE_COLUMNS, "updated_at"), where=existed_as_of
            ).alias("row"),
            bool_or(~existed_as_of).alias("superseded_later"),
        )
        .filter(col("row").isNotNull())
        .select(*KEY, "row.*", "superseded_later")
        .select(*STAMPED_COLUMNS, "superseded_later")
    )
