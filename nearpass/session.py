"""Spark session setup with defaults tuned for these jobs. Any other session works too."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.executorEnv.LC_ALL": "C.UTF-8",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.metadataCacheTTLSeconds": "60",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def object_store_settings(
    environment: Mapping[str, str] = os.environ,
) -> dict[str, str]:
    """Build S3A settings for an S3-compatible store from the ``NEARPASS_S3_*`` environment variables."""
    settings = {}
    if endpoint := environment.get("NEARPASS_S3_ENDPOINT"):
        settings["endpoint"] = endpoint
        settings["path.style.access"] = "true"
        settings["connection.ssl.enabled"] = (
            "false" if endpoint.startswith("http://") else "true"
        )
    if access_key := environment.get("NEARPASS_S3_ACCESS_KEY"):
        settings["access.key"] = access_key
        settings["secret.key"] = environment["NEARPASS_S3_SECRET_KEY"]
    return {f"spark.hadoop.fs.s3a.{name}": value for name, value in settings.items()}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    merged_settings = {**_DEFAULTS, **object_store_settings(), **(settings or {})}
    builder = SparkSession.builder.appName("nearpass").config(map=merged_settings)
    return (builder.master(master) if master else builder).getOrCreate()
