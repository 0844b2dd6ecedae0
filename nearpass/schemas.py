"""Column groups and schema definitions for every layer.

A close approach is identified by its object and date (``KEY``). Data flows from a feed response
through the raw layer into the history, where each load appends a new version of the approach.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema that extends ``base`` with ``columns``; a repeated name overrides that column's type."""
    column_types = {field.name: field.dataType for field in base or ()} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


RESPONSE_SCHEMA = build_schema(
    response_id=LongType(),
    feed_date=DateType(),
    attempt=LongType(),
    fetched_at=TimestampType(),
    http_status=IntegerType(),
    body=StringType(),
)

FLAT_SCHEMA = build_schema(
    neo_id=StringType(),
    name=StringType(),
    diameter_min_km=DoubleType(),
    diameter_max_km=DoubleType(),
    is_potentially_hazardous=LongType(),
    close_approach_date=StringType(),
    relative_velocity_kmh=DoubleType(),
    miss_distance_km=DoubleType(),
    orbiting_body=StringType(),
)
RAW_SCHEMA = build_schema(FLAT_SCHEMA, feed_date=DateType())
CLEAN_SCHEMA = build_schema(
    FLAT_SCHEMA, is_potentially_hazardous=ShortType(), close_approach_date=DateType()
)
STAMPED_SCHEMA = build_schema(
    CLEAN_SCHEMA, updated_at=TimestampType(), _version=LongType()
)
HISTORY_SCHEMA = build_schema(STAMPED_SCHEMA, _seq=LongType())

RUN_LOG_SCHEMA = build_schema(
    run_id=LongType(),
    feed_date=DateType(),
    stage=StringType(),
    attempt=LongType(),
    status=StringType(),
    started_at=TimestampType(),
    ended_at=TimestampType(),
)

DATE = "close_approach_date"
MONTH = "approach_month"
KEY = ("neo_id", DATE)
VERSION_ORDER = ("_version", "_seq")
BUSINESS_COLUMNS = tuple(FLAT_SCHEMA.names)
VALUE_COLUMNS = tuple(name for name in BUSINESS_COLUMNS if name not in KEY)
STAMPED_COLUMNS = tuple(STAMPED_SCHEMA.names)
MEASURES = (
    "diameter_min_km",
    "diameter_max_km",
    "relative_velocity_kmh",
    "miss_distance_km",
)
SIZE_SPEED_DISTANCE = ("diameter_max_km", "relative_velocity_kmh", "miss_distance_km")
