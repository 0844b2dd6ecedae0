"""The raw layer: flattened, unmodified feed records, partitioned by requested date."""

import re
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import DateType, IntegerType, LongType, StringType

from nearpass.functions.dates import is_in_days
from nearpass.schemas import RAW_SCHEMA, build_schema
from nearpass.sources.partitioned import PartitionedTable

QUARANTINE_SCHEMA = build_schema(
    response_id=LongType(),
    pos=IntegerType(),
    attempt=LongType(),
    reason=StringType(),
    element_json=StringType(),
    feed_date=DateType(),
)

_DAY_FILE = re.compile(r"(?:^|/)(\d{4}-\d{2}-\d{2})\.parquet/?$")


def cast_to_raw_schema(df: DataFrame) -> DataFrame:
    """Select and cast columns to match the order and types of the raw schema."""
    return df.selectExpr(
        *(
            f"CAST({field.name} AS {field.dataType.simpleString()})"
            for field in RAW_SCHEMA
        )
    )


def quarantine_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the quarantine table for invalid elements. Like the raw layer, it can be overwritten per feed date."""
    return PartitionedTable(spark, path, QUARANTINE_SCHEMA, "feed_date")


class RawLayer:
    """Raw rows at ``path``, partitioned by ``feed_date``.

    Also reads an unpartitioned Parquet file or directory. A name like ``yyyy-MM-dd.parquet`` sets its feed date.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._table = PartitionedTable(spark, path, RAW_SCHEMA, "feed_date")

    def days(self) -> set[date]:
        """Return the days that have a partition."""
        return set(map(date.fromisoformat, self._table.partitions()))

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the rows for ``days`` (all by default). A missing path raises an error; missing days are skipped."""
        if self.days():
            return self._table.read(days)
        df = self.spark.read.schema(RAW_SCHEMA).parquet(self.path)
        if date_match := _DAY_FILE.search(self.path):
            df = df.withColumn("feed_date", lit(date.fromisoformat(date_match[1])))
        return df if days is None else df.filter(is_in_days("feed_date", days))

    def replace_days(
        self, df: DataFrame, days_to_truncate: Collection[date] = ()
    ) -> None:
        """Overwrite the days present in ``df`` and truncate ``days_to_truncate``, leaving other days unchanged."""
        self._table.overwrite(cast_to_raw_schema(df), days_to_truncate)
