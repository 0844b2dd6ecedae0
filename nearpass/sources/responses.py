"""The landing zone for feed responses, which fetches append to and extracts read from."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    substring_index,
    to_date,
    unix_date,
    unix_millis,
)
from pyspark.sql.types import StructType

from nearpass.schemas import RESPONSE_SCHEMA

# Spark puts partition columns last, so a stream that starts on an empty directory must declare that order.
LANDING_SCHEMA = StructType(
    sorted(RESPONSE_SCHEMA, key=lambda field: field.name == "feed_date")
)


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read responses from a landing zone or an unpartitioned Parquet file or directory."""
    return (
        spark.read.schema(RESPONSE_SCHEMA).parquet(path).select(*RESPONSE_SCHEMA.names)
    )


def read_json_files(spark: SparkSession, path: str) -> DataFrame:
    """Read bodies saved by another tool at ``path/yyyy-MM-dd.json`` as responses.

    Each file's modification time is used as its fetch time and to derive its attempt and response ID.
    """
    files_df = spark.read.text(path, wholetext=True, pathGlobFilter="????-??-??.json")
    feed_date = to_date(substring_index("_metadata.file_name", ".", 1), "yyyy-MM-dd")
    modified_at = col("_metadata.file_modification_time")
    return files_df.select(
        (
            unix_millis(modified_at) * 1_000_000
            + pmod(unix_date(feed_date), lit(1_000_000))
        ).alias("response_id"),
        feed_date.alias("feed_date"),
        unix_millis(modified_at).alias("attempt"),
        modified_at.alias("fetched_at"),
        lit(200).alias("http_status"),
        col("value").alias("body"),
    )


def land_responses(responses_df: DataFrame, path: str) -> None:
    """Append responses partitioned by feed date, so that extracting a day reads only its partition.

    Each write uses new file names, because a streaming file source does not detect overwritten files.
    """
    responses_df.select(*LANDING_SCHEMA.names).write.parquet(
        path, mode="append", partitionBy="feed_date"
    )


def repartition_for_parsing(responses_df: DataFrame) -> DataFrame:
    """Repartition newly read responses across all cores if their input splits would leave at least half idle.

    JSON compresses well, so even a few small files can be expensive to parse. Inputs with enough
    splits are returned unchanged, so large inputs are never shuffled.
    """
    parallelism = responses_df.sparkSession.sparkContext.defaultParallelism
    return (
        responses_df.repartition(parallelism)
        if responses_df.rdd.getNumPartitions() * 2 <= parallelism
        else responses_df
    )
