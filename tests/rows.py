"""Test row builders for each data layer. All objects, values and malformed strings in the tests are synthetic."""

import json
from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nearpass.schemas import HISTORY_SCHEMA, RAW_SCHEMA, RESPONSE_SCHEMA, RUN_LOG_SCHEMA

DAY = date(2026, 8, 20)
NOON = datetime(2026, 9, 1, 12, tzinfo=timezone.utc)
LATER = NOON + timedelta(days=1)

_DEFAULT_VALUES = {
    "name": "Rock",
    "diameter_min_km": 0.1,
    "diameter_max_km": 0.2,
    "is_potentially_hazardous": 0,
    "relative_velocity_kmh": 50_000.0,
    "miss_distance_km": 1_000_000.0,
    "orbiting_body": "Earth",
}
_ids = count(1)


def day(offset: int) -> date:
    return DAY + timedelta(days=offset)


def history_row(
    neo_id: str = "a",
    on: date = DAY,
    version: int = 100,
    seq: int = 1,
    flag: int = 0,
    **overrides,
) -> dict:
    """Build a history table row."""
    version_metadata = {
        "updated_at": datetime.fromtimestamp(version, timezone.utc),
        "_version": version,
        "_seq": seq,
    }
    return {
        "neo_id": neo_id,
        "close_approach_date": on,
        **_DEFAULT_VALUES,
        "is_potentially_hazardous": flag,
        **version_metadata,
        **overrides,
    }


def raw(
    neo_id: str | None = "a",
    on: date | str | None = DAY,
    filed: date | None = None,
    **overrides,
) -> dict:
    """Build a raw row. The feed date defaults to the approach date, or to ``DAY`` if ``on`` is not a date."""
    feed_date = filed or (on if isinstance(on, date) else DAY)
    return {
        "neo_id": neo_id,
        "close_approach_date": on and str(on),
        "feed_date": feed_date,
        **_DEFAULT_VALUES,
        **overrides,
    }


def approach(on: date | str | None = DAY, km: object = "1000000.0", **fields) -> dict:
    """Build an entry for a feed object's ``close_approach_data`` list."""
    return {
        "close_approach_date": on and str(on),
        "relative_velocity": {"kilometers_per_hour": "50000.0"},
        "miss_distance": {"kilometers": km},
        "orbiting_body": "Earth",
        **fields,
    }


def feed_object(
    neo_id: str | None = "a",
    on: date | str | None = DAY,
    km: object = "1000000.0",
    **fields,
) -> dict:
    """Build a feed object. With default arguments, it flattens to the same values as ``raw()``."""
    return {
        "id": neo_id,
        "name": "Rock",
        "estimated_diameter": {
            "kilometers": {"estimated_diameter_min": 0.1, "estimated_diameter_max": 0.2}
        },
        "is_potentially_hazardous_asteroid": False,
        "close_approach_data": [approach(on, km)],
        **fields,
    }


def response_body(objects: object, on: date = DAY) -> str:
    return json.dumps({"near_earth_objects": {str(on): objects}})


def response(
    objects: Sequence = (), on: date = DAY, attempt: int = 1, **columns
) -> dict:
    """Build a stored API response containing ``objects``, with an auto-incrementing ID."""
    fetch_metadata = {"feed_date": on, "attempt": attempt, "fetched_at": NOON}
    return {
        "response_id": next(_ids),
        **fetch_metadata,
        "http_status": 200,
        "body": response_body(objects, on),
        **columns,
    }


def run(on: date, stage: str, status: str | None, attempt: int = 1) -> dict:
    """Build a run log row with an auto-incrementing ID."""
    timestamps = {"started_at": NOON, "ended_at": None}
    return {
        "run_id": next(_ids),
        "feed_date": on,
        "stage": stage,
        "attempt": attempt,
        "status": status,
        **timestamps,
    }


def make_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    """Create a DataFrame from test rows belonging to a single layer."""
    return spark.createDataFrame(_to_arrow_table(rows, _infer_schema(rows)))


def write_parquet_file(
    path: Path, rows: Sequence[dict], schema: StructType | None = None
) -> None:
    """Write test rows belonging to a single layer to a Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema or _infer_schema(rows)), path)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def list_parquet_files(directory: str | Path) -> set[Path]:
    """Recursively list the Parquet files under a local directory or ``file:`` URI."""
    return {
        path
        for path in Path(str(directory).removeprefix("file:")).rglob("*.parquet")
        if path.is_file()
    }


def _infer_schema(rows: Sequence[dict]) -> StructType:
    layer_schemas = (HISTORY_SCHEMA, RAW_SCHEMA, RESPONSE_SCHEMA, RUN_LOG_SCHEMA)
    return next(
        schema
        for schema in layer_schemas
        if all(set(schema.names) == row.keys() for row in rows)
    )


def _to_arrow_table(rows: Sequence[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
