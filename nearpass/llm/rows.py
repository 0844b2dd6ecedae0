"""Helpers for selecting documents on a narrow projection and joining the results back to the full rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

ROW_KEY = ["row_id", "row_hash"]


def row_key(*content_cols: str) -> list[Column]:
    """Build a non-null join key that distinguishes rows even when ``doc_id`` is null or duplicated.

    Rows with the same ``doc_id`` and ``content_cols`` values share a key and are treated as duplicates.
    """
    return [
        coalesce(col("doc_id").cast("long"), xxhash64(*content_cols)).alias("row_id"),
        F.hash(*content_cols).alias("row_hash"),
    ]


def repeat_rows(
    docs: DataFrame, copy_counts: DataFrame, *content_cols: str
) -> DataFrame:
    """Deduplicate ``docs`` by row key and emit each row ``copy_counts.copies`` times, dropping unmatched rows."""
    keyed = docs.select(
        struct("*").alias("row"), *row_key(*content_cols)
    ).dropDuplicates(ROW_KEY)
    matched = keyed.join(copy_counts.filter("copies > 0"), ROW_KEY)
    return matched.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a uniform value strictly between 0 and 1 that is deterministic across task retries."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / float(1 << 52)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
