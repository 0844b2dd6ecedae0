"""A materialized table with one row per key, so that readers do not have to deduplicate versions."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import StringType

from nearpass.schemas import KEY, STAMPED_COLUMNS, STAMPED_SCHEMA, build_schema
from nearpass.sources.keyed import BY_MONTH, KeyedTable

_SCHEMA = build_schema(STAMPED_SCHEMA, action=StringType(), merge_id=StringType())
_NON_KEY_COLUMNS = [name for name in _SCHEMA.names if name not in KEY]


class CurrentTable:
    """Current rows stored at ``path`` in a ``KeyedTable`` layout. Each row records the merge that wrote it."""

    def __init__(self, spark: SparkSession, path: str, layout: str = BY_MONTH):
        self._table = KeyedTable(spark, path, _SCHEMA, layout)

    def merge(self, versioned_df: DataFrame) -> str:
        """Upsert versioned rows, one per key, and return the merge ID. Safe to retry.

        New keys are inserted. An existing row is fully replaced unless its version is higher. No rows are
        deleted, and partitions without incoming rows are neither read nor written.
        """
        merge_id = uuid.uuid4().hex
        incoming = versioned_df.withColumns(
            {"action": lit("inserted"), "merge_id": lit(merge_id)}
        )
        self._table.merge(incoming, _upsert_rows)
        return merge_id

    def read(self) -> DataFrame:
        """Return all rows, one per key."""
        return self._table.read().select(*STAMPED_COLUMNS)

    def actions_of(self, merge_id: str) -> DataFrame:
        """Return all rows with their merge action: ``inserted``, ``replaced`` or ``kept``.

        ``merge_id`` must identify the latest merge.
        """
        action = when(col("merge_id") == merge_id, col("action")).otherwise("kept")
        return self._table.read().select(*STAMPED_COLUMNS, action.alias("action"))


def _upsert_rows(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` into ``stored``. The join key is unique on both sides, so the join cannot be skewed."""
    old = col("old")
    new = col("new")
    payload = struct(*_NON_KEY_COLUMNS)
    merged_row = (
        when(old.isNull(), new)
        .when(
            new["_version"] >= old["_version"], new.withField("action", lit("replaced"))
        )
        .otherwise(old)
    )
    return (
        stored.select(*KEY, payload.alias("old"))
        .join(incoming.select(*KEY, payload.alias("new")), list(KEY), "full")
        .select(*KEY, merged_row.alias("row"))
        .select(*KEY, "row.*")
    )
