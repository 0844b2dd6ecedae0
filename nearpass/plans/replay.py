"""Reprocess days after upstream feed corrections, and report the effect on each key."""

from collections.abc import Collection
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, greatest, lit, when

from nearpass.functions.comparisons import latest_version_struct, business_columns_equal
from nearpass.operators.cleaning import cast_to_warehouse_schema
from nearpass.operators.fetches import OK
from nearpass.plans.extract import extract_days
from nearpass.plans.load import Load, load
from nearpass.schemas import BUSINESS_COLUMNS, KEY
from nearpass.sources.raw_layer import RawLayer
from nearpass.sources.warehouse import Warehouse


class ReplayResult(NamedTuple):
    """The load appended by a replay, and the days whose extract failed. Failed days keep their existing rows."""

    load: Load
    failed_days: list[date]


def replay_days(
    responses_df: DataFrame,
    raw_layer: RawLayer,
    warehouse: Warehouse,
    days: Collection[date],
    load_time: datetime | None = None,
) -> ReplayResult:
    """Re-extract ``days`` and append the replaced days as a single load. Earlier versions are preserved."""
    extracts = extract_days(responses_df, raw_layer, days)
    replaced_df = raw_layer.read(
        [extract.feed_date for extract in extracts if extract.outcome == OK]
    )
    return ReplayResult(
        load(replaced_df, warehouse, load_time),
        [extract.feed_date for extract in extracts if not extract.succeeded],
    )


def classify_replay_effects(
    history: DataFrame, raw_df: DataFrame, load_number: int
) -> DataFrame:
    """Return each key's current row with the ``effect`` of the replay identified by ``load_number``.

    Replayed keys are ``added``, ``confirmed`` or ``revised``. Other keys are ``untouched``, or ``orphaned``
    if they are missing from the raw layer, meaning they were removed from the feed but are still current.
    """
    in_replay = col("_seq") == load_number
    replayed = col("replayed")
    other = col("other")
    effect = (
        when(replayed.isNull(), when(col("in_raw"), "untouched").otherwise("orphaned"))
        .when(other.isNull(), "added")
        .when(business_columns_equal(replayed, other), "confirmed")
        .otherwise("revised")
    )
    raw_keys_df = cast_to_warehouse_schema(raw_df).select(
        *KEY, lit(True).alias("in_raw")
    )
    return (
        history.unionByName(raw_keys_df, allowMissingColumns=True)
        .groupBy(*KEY)
        .agg(
            latest_version_struct(where=in_replay).alias("replayed"),
            latest_version_struct(where=~in_replay).alias("other"),
            bool_or("in_raw").alias("in_raw"),
        )
        .filter(replayed.isNotNull() | other.isNotNull())
        .select(
            *KEY, greatest(replayed, other).alias("current"), effect.alias("effect")
        )
        .select(*KEY, "current.*", "effect")
        .select(*BUSINESS_COLUMNS, "_version", "effect")
    )
