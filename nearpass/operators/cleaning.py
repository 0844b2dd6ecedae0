"""Prepare raw rows for the warehouse: validate keys, fill nulls, deduplicate and add version columns."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)

from nearpass.days import epoch_seconds, now
from nearpass.functions.dates import parse_strict_date
from nearpass.operators.versions import get_first_row_per_key
from nearpass.schemas import DATE, KEY, MEASURES, VALUE_COLUMNS

_NULL_DEFAULTS = {"name": "", "orbiting_body": "", **dict.fromkeys(MEASURES, 0.0)}


def drop_null_keys(raw: DataFrame) -> DataFrame:
    """Drop rows with a null id or approach date. Empty strings and nulls in other columns are kept."""
    return raw.dropna(subset=list(KEY))


def has_bad_date() -> Column:
    """Return a predicate for raw rows whose key is non-null but whose date is not a valid ``yyyy-MM-dd`` date."""
    return (
        col("neo_id").isNotNull()
        & col(DATE).isNotNull()
        & parse_strict_date(col(DATE)).isNull()
    )


def select_bad_date_rows(raw: DataFrame) -> DataFrame:
    """Return the rows that a load rejects for an invalid date string."""
    return raw.filter(has_bad_date())


def cast_to_warehouse_schema(raw: DataFrame) -> DataFrame:
    """Keep rows with a valid key, cast to warehouse types and fill nulls with '' or 0. Strings are not trimmed."""
    casts = {
        DATE: parse_strict_date(col(DATE)),
        "is_potentially_hazardous": col("is_potentially_hazardous").cast("short"),
    }
    return (
        drop_null_keys(raw)
        .withColumns(casts)
        .filter(col(DATE).isNotNull())
        .withColumns(_null_fill_columns())
    )


def _null_fill_columns() -> dict[str, Column]:
    # fillna would also replace NaN, which must be preserved.
    return {
        name: coalesce(name, lit(default)) for name, default in _NULL_DEFAULTS.items()
    }


def dedup_order() -> list[Column | str]:
    """Return the deduplication sort order: latest feed date first, with ties broken by the smallest values."""
    return [desc("feed_date"), *VALUE_COLUMNS]


def clean(raw: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Validate, cast and deduplicate rows by key within each load, as identified by the ``per`` columns.

    Deduplication depends only on row values, so it is deterministic across task retries and reloads.
    """
    return get_first_row_per_key(
        cast_to_warehouse_schema(raw), (*KEY, *per), dedup_order()
    )


def add_version_columns(
    df: DataFrame, load_time: datetime | Column | None = None
) -> DataFrame:
    """Add ``updated_at`` and ``_version`` from the load time in whole seconds, defaulting to the current time.

    The current time is captured once per call, so every action on the result sees the same timestamp.
    """
    if isinstance(load_time, Column):
        seconds = unix_seconds(load_time)
    else:
        seconds = lit(epoch_seconds(load_time or now())).cast("long")
    return df.withColumns(
        {"updated_at": timestamp_seconds(seconds), "_version": seconds}
    )


def account_rows(raw: DataFrame) -> DataFrame:
    """Count the rows that cleaning drops, rejects, deduplicates and keeps for each feed date."""
    has_key = col("neo_id").isNotNull() & col(DATE).isNotNull()
    approach_date = when(has_key, parse_strict_date(col(DATE)))
    return (
        raw.groupBy(
            "feed_date", "neo_id", has_key.alias("has_key"), approach_date.alias("day")
        )
        .agg(count("*").alias("n"))
        .groupBy("feed_date")
        .agg(
            expr("sum(n) AS n_read"),
            expr("sum(if(has_key, 0, n)) AS n_null_key"),
            expr("sum(if(has_key AND day IS NULL, n, 0)) AS n_bad_date"),
            expr("sum(if(day IS NULL, 0, n - 1)) AS n_duplicate"),
            expr("count(day) AS n_written"),
            expr("count_if(day != feed_date) AS n_other_day"),
        )
    )
