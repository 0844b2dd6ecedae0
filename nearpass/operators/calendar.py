"""Date spine helpers, so that days without data still appear in results."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit
from pyspark.sql.types import DateType

from nearpass.functions.dates import date_sequence
from nearpass.schemas import DATE, build_schema
from nearpass.sources.literal import create_literal_df


def build_calendar(
    spark: SparkSession, days: Collection[date], column: str = DATE
) -> DataFrame:
    """Build a DataFrame with one row per distinct date in ``days``."""
    return create_literal_df(
        spark,
        [(day,) for day in sorted(set(days))],
        build_schema(**{column: DateType()}),
    )


def build_calendar_from_rows(df: DataFrame, end: date | None = None) -> DataFrame:
    """Build a date spine from the earliest approach date in ``df`` to ``end``, which defaults to the latest."""
    end_date = F.max(DATE) if end is None else lit(end)
    return df.agg(date_sequence(F.min(DATE), end_date).alias("days")).select(
        explode("days").alias(DATE)
    )


def collect_distinct_days(df: DataFrame, column: str = DATE) -> set[date]:
    """Collect the distinct dates in a column. The result size is bounded by the date range, not the row count."""
    return {day for (day,) in df.select(column).distinct().collect()}
