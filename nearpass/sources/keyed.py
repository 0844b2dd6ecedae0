"""A persisted table with one row per approach, updated through merges."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructType

from nearpass.functions.dates import month_key
from nearpass.schemas import DATE, KEY, MONTH, build_schema
from nearpass.sources.partitioned import PartitionedTable

BY_MONTH, BY_DAY = LAYOUTS = ("month", "day")


class KeyedTable:
    """A table with ``schema`` at ``path``, partitioned by approach ``month`` or ``day``.

    A merge rewrites only the partitions with incoming rows. Monthly partitions produce fewer files. Daily
    partitions suit large tables, where a daily load should not rewrite the whole month. A non-empty table
    keeps its existing ``layout``. Replaced files are moved to ``<path>_retired``.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, layout: str = BY_MONTH
    ):
        monthly_schema = build_schema(schema, approach_month=IntegerType())
        retired_path = f"{path.rstrip('/')}_retired"
        tables = {
            BY_MONTH: PartitionedTable(
                spark, path, monthly_schema, MONTH, KEY, retired_path
            ),
            BY_DAY: PartitionedTable(
                spark, path, schema, DATE, ["neo_id"], retired_path
            ),
        }
        self._columns = schema.names
        self._table = next(
            (table for table in tables.values() if table.exists()), tables[layout]
        )

    def read(self) -> DataFrame:
        """Return all rows, one per key."""
        return self._table.snapshot().select(*self._columns)

    def merge(
        self, df: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Replace the partitions present in ``df`` with ``merge_fn(existing_df, df)``."""
        self._table.merge(
            self._conform(df),
            lambda existing_df, incoming_df: self._conform(
                merge_fn(existing_df, incoming_df)
            ),
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(MONTH, month_key()).select(*self._table.schema.names)
