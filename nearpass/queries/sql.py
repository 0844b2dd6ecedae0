"""Shared DuckDB SQL fragments. Each relation is a parenthesized subquery."""

from datetime import datetime

from nearpass.days import DayRange, epoch_seconds
from nearpass.schemas import BUSINESS_COLUMNS, STAMPED_COLUMNS, VALUE_COLUMNS

KEY_LIST = "neo_id, close_approach_date"
BUSINESS_LIST = ", ".join(BUSINESS_COLUMNS)
VALUE_LIST = ", ".join(VALUE_COLUMNS)
STAMPED_LIST = ", ".join(STAMPED_COLUMNS)
MONTH = "CAST(year(close_approach_date) * 100 + month(close_approach_date) AS INTEGER)"
IS_VALID_DATE = """coalesce(length(close_approach_date) = 10
    AND CAST(try_cast(close_approach_date AS DATE) AS VARCHAR) = close_approach_date, false)"""

# JSON path within a feed object for each column that has a default value.
SOURCE_PATHS = {
    "diameter_min_km": "$.estimated_diameter.kilometers.estimated_diameter_min",
    "diameter_max_km": "$.estimated_diameter.kilometers.estimated_diameter_max",
    "is_potentially_hazardous": "$.is_potentially_hazardous_asteroid",
    "close_approach_date": "$.close_approach_data[0].close_approach_date",
    "relative_velocity_kmh": "$.close_approach_data[0].relative_velocity.kilometers_per_hour",
    "miss_distance_km": "$.close_approach_data[0].miss_distance.kilometers",
    "orbiting_body": "$.close_approach_data[0].orbiting_body",
}


def between(column: str, date_range: DayRange) -> str:
    """Build a predicate that checks whether a date column is within an inclusive range."""
    return f"{column} BETWEEN DATE '{date_range.start}' AND DATE '{date_range.end}'"


def date_series(start_expr: str, end_expr: str, column: str) -> str:
    """Build a subquery with one row per day between two date expressions, inclusive."""
    return f"(SELECT CAST(unnest(generate_series({start_expr}, {end_expr}, INTERVAL 1 DAY)) AS DATE) AS {column})"


def calendar(date_range: DayRange, column: str) -> str:
    """Build a subquery with one row per day in ``date_range``."""
    return date_series(f"DATE '{date_range.start}'", f"DATE '{date_range.end}'", column)


def is_known_measure(measure: str) -> str:
    """Build a predicate that checks whether a measure is finite and positive."""
    return f"(isfinite({measure}) AND {measure} > 0)"


def audit_columns(load_time: datetime) -> str:
    """Build the ``updated_at`` and ``_version`` column expressions for a load."""
    seconds = epoch_seconds(load_time)
    return (
        f"to_timestamp({seconds}) AS updated_at, CAST({seconds} AS BIGINT) AS _version"
    )


def changed_column_names(left: str, right: str) -> str:
    """Build an expression listing the value columns that differ between two relations, comma-separated."""
    case_exprs = (
        f"CASE WHEN {left}.{name} != {right}.{name} THEN '{name}' END"
        for name in VALUE_COLUMNS
    )
    return f"concat_ws(',', {', '.join(case_exprs)})"


def normalize_text(text_expr: str) -> str:
    """Build an expression that trims surrounding spaces and lowercases ASCII letters."""
    return f"translate(trim({text_expr}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def current(relation: str = "approach_history") -> str:
    """Build a subquery that selects the latest version of each key."""
    return f"""(
        SELECT * FROM {relation}
        QUALIFY row_number() OVER (PARTITION BY {KEY_LIST} ORDER BY _version DESC, _seq DESC) = 1)"""


def current_as_of(as_of: datetime) -> str:
    """Build a point-in-time subquery of the rows that were current at ``as_of``."""
    return current(f"approach_history WHERE _version <= {epoch_seconds(as_of)}")


def cast_raw_rows(relation: str = "raw_approaches") -> str:
    """Build a subquery that keeps raw rows with a valid key, casts them to warehouse types and fills nulls."""
    return f"""(
        SELECT * REPLACE (
            coalesce(name, '') AS name, coalesce(orbiting_body, '') AS orbiting_body,
            coalesce(diameter_min_km, 0) AS diameter_min_km, coalesce(diameter_max_km, 0) AS diameter_max_km,
            coalesce(relative_velocity_kmh, 0) AS relative_velocity_kmh,
            coalesce(miss_distance_km, 0) AS miss_distance_km,
            CAST(is_potentially_hazardous AS SMALLINT) AS is_potentially_hazardous,
            try_cast(close_approach_date AS DATE) AS close_approach_date)
        FROM {relation} WHERE neo_id IS NOT NULL AND {IS_VALID_DATE})"""


def clean_raw_rows(relation: str = "raw_approaches", per: str = "NULL") -> str:
    """Build a subquery that casts valid raw rows and deduplicates them by key within each ``per`` partition."""
    return f"""(
        SELECT * FROM {cast_raw_rows(relation)}
        QUALIFY row_number() OVER (PARTITION BY {per}, {KEY_LIST} ORDER BY feed_date DESC, {VALUE_LIST}) = 1)"""


def extract_number(json_expr: str, path: str) -> str:
    """Build an expression that parses a JSON number or decimal string as a double, or yields null otherwise."""
    text_expr = f"json_extract_string({json_expr}, '{path}')"
    return rf"""
        CASE WHEN json_type({json_expr}, '{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'VARCHAR')
              AND regexp_full_match({text_expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             THEN try_cast({text_expr} AS DOUBLE) END"""


def _or_default(column: str, value: str, default: str) -> str:
    return f"CASE WHEN json_exists(element, '{SOURCE_PATHS[column]}') THEN {value} ELSE {default} END AS {column}"


def _extract_measure(column: str) -> str:
    return _or_default(column, extract_number("element", SOURCE_PATHS[column]), "0")


def _extract_text(column: str, default: str) -> str:
    return _or_default(
        column, f"json_extract_string(element, '{SOURCE_PATHS[column]}')", default
    )


CURRENT = current()

FIRST_DATE = "(SELECT min(close_approach_date) FROM approach_history)"
LAST_DATE = "(SELECT max(close_approach_date) FROM approach_history)"

CURRENT_WITH_MEASURES = f"""(
    SELECT * FROM {CURRENT}
    WHERE {is_known_measure("diameter_max_km")} AND {is_known_measure("relative_velocity_kmh")} AND {is_known_measure("miss_distance_km")})"""

DAY_COUNTS = "(SELECT close_approach_date, count(DISTINCT neo_id) AS n FROM approach_history GROUP BY ALL)"

RESPONSES = """(
    SELECT *, CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
                   WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                   WHEN json_type(document, '$.near_earth_objects') != 'OBJECT'
                     OR json_type(listed) NOT IN ('ARRAY', 'NULL') THEN 'bad_shape' END AS fault
    FROM (SELECT *, json_extract(document, '$.near_earth_objects."' || feed_date || '"') AS listed
          FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS document FROM feed_responses)))"""

EXPLODED_ELEMENTS = f"""(
    SELECT response_id, CAST(generate_subscripts(elements, 1) - 1 AS INTEGER) AS pos, feed_date, attempt, fetched_at,
           unnest(elements) AS element
    FROM (SELECT *, json_extract(listed, '$[*]') AS elements FROM {RESPONSES} WHERE fault IS NULL))"""

_HAZARD_FLAG = """CASE CAST(json_extract(element, '$.is_potentially_hazardous_asteroid') AS VARCHAR)
           WHEN 'true' THEN 1::BIGINT WHEN 'false' THEN 0::BIGINT END"""

ELEMENTS = f"""(
    SELECT *, CASE
        WHEN NOT coalesce(json_exists(element, '$.id'), false) THEN 'missing_id'
        WHEN NOT json_exists(element, '$.name') THEN 'missing_name'
        WHEN json_exists(element, '$.close_approach_data')
         AND json_type(element, '$.close_approach_data[0]') IS DISTINCT FROM 'OBJECT' THEN 'bad_approaches'
        WHEN diameter_min_km IS NULL OR diameter_max_km IS NULL
          OR relative_velocity_kmh IS NULL OR miss_distance_km IS NULL
          OR json_type(element, '$.estimated_diameter') != 'OBJECT'
          OR json_type(element, '$.estimated_diameter.kilometers') != 'OBJECT'
          OR json_type(element, '$.close_approach_data[0].relative_velocity') != 'OBJECT'
          OR json_type(element, '$.close_approach_data[0].miss_distance') != 'OBJECT' THEN 'bad_measure'
        WHEN is_potentially_hazardous IS NULL THEN 'bad_flag' END AS reason
    FROM (SELECT *, json_extract_string(element, '$.id') AS neo_id, json_extract_string(element, '$.name') AS name,
                 {_extract_measure("diameter_min_km")}, {_extract_measure("diameter_max_km")},
                 {_or_default("is_potentially_hazardous", _HAZARD_FLAG, "0")},
                 {_extract_text("close_approach_date", "CAST(feed_date AS VARCHAR)")},
                 {_extract_measure("relative_velocity_kmh")}, {_extract_measure("miss_distance_km")},
                 {_extract_text("orbiting_body", "'Earth'")}
          FROM {EXPLODED_ELEMENTS}))"""

VALID_OBJECTS = f"(SELECT * FROM {ELEMENTS} WHERE reason IS NULL)"

FETCHES = f"""(
    SELECT *, coalesce(attempt = max(attempt) FILTER (outcome = 'ok') OVER (PARTITION BY feed_date), false) AS is_used
    FROM (SELECT feed_date, attempt, n_responses, n_unreadable, coalesce(n, 0) AS n_listed,
                 n_unreadable + coalesce(n_faulty, 0) AS n_findings,
                 CASE WHEN n_findings > 0 THEN 'failed' WHEN n_listed = 0 THEN 'empty' ELSE 'ok' END AS outcome
          FROM (SELECT feed_date, attempt, count(*) AS n_responses, count(fault) AS n_unreadable
                FROM {RESPONSES} GROUP BY ALL)
          LEFT JOIN (SELECT feed_date, attempt, count(*) AS n, count(reason) AS n_faulty FROM {ELEMENTS} GROUP BY ALL)
          USING (feed_date, attempt)))"""

EXTRACTED = f"""(
    SELECT feed_date, {BUSINESS_LIST} FROM {VALID_OBJECTS} JOIN {FETCHES} USING (feed_date, attempt) WHERE is_used)"""

DAY_STATUSES = """(
    SELECT feed_date, max(status) FILTER (stage = 'extract') AS extract_status,
           max(status) FILTER (stage = 'load') AS load_status
    FROM (SELECT * FROM run_log
          QUALIFY row_number() OVER (PARTITION BY feed_date, stage ORDER BY attempt DESC, run_id DESC) = 1)
    GROUP BY ALL)"""
