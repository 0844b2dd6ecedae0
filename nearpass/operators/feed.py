"""Parse, flatten and validate feed responses.

A body looks like ``{"near_earth_objects": {"yyyy-MM-dd": [object, ...]}}``. It is parsed once, in
the task that reads it. Responses are deduplicated after flattening, so only narrow rows are
shuffled, never the full documents.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, array_position, col, desc

from nearpass.functions.variants import (
    PARSER_LIMITS,
    WRAPPED_ROOT,
    flag_to_int,
    exceeds_parser_limits,
    is_non_object,
    is_single_object,
    is_present,
    nested_default,
    parse_measure,
    parse_wrapped_json,
    parse_text,
    scalar_type,
    has_charset_mismatch,
)
from nearpass.operators.versions import get_first_row_per_key
from nearpass.schemas import BUSINESS_COLUMNS, MEASURES

ELEMENT_KEY = ("response_id", "pos")
FETCH_KEY = ("feed_date", "attempt")
RESPONSE_LEVEL_POS = -1
OBJECTS_BY_DATE_PATH = f"{WRAPPED_ROOT}.near_earth_objects"
IS_HTTP_ERROR = "(http_status IS NULL OR http_status >= 400)"

_STRUCT_PATHS = {"object": "$", "approach": "$.close_approach_data[0]"}
_STRUCT_TYPES = {
    "object": """struct<
        id: variant, name: variant, is_potentially_hazardous_asteroid: variant,
        estimated_diameter: struct<
            kilometers: struct<estimated_diameter_min: variant, estimated_diameter_max: variant>>>""",
    "approach": """struct<
        close_approach_date: variant, orbiting_body: variant,
        relative_velocity: struct<kilometers_per_hour: variant>, miss_distance: struct<kilometers: variant>>""",
}


@dataclass(frozen=True)
class FieldMapping:
    """Maps a nested path under ``object`` or its first ``approach`` to a flat column.

    ``default`` is a SQL expression used when the key is missing, never for an explicit JSON null.
    """

    source: str
    parse: Callable[[str], str]
    default: str | None = None

    def value(self) -> str:
        """Return a SQL expression for the parsed value, falling back to the default if the key is missing."""
        parsed = self.parse(self.source)
        return (
            parsed
            if self.default is None
            else nested_default(self.source, parsed, self.default)
        )

    def has_broken_parent(self) -> str:
        """Return a SQL predicate for a key that is unreachable because an ancestor exists but is not an object."""
        struct_name, *keys = self.source.split(".")
        parents = (
            ".".join([_STRUCT_PATHS[struct_name], *keys[:depth]])
            for depth in range(1, len(keys))
        )
        return f"({self.source} IS NULL AND ({' OR '.join(is_non_object('element', path) for path in parents)}))"


# Source fields and their defaults when missing, in table column order.
FIELD_MAPPINGS = {
    "neo_id": FieldMapping("object.id", parse_text),
    "name": FieldMapping("object.name", parse_text),
    "diameter_min_km": FieldMapping(
        "object.estimated_diameter.kilometers.estimated_diameter_min",
        parse_measure,
        "0",
    ),
    "diameter_max_km": FieldMapping(
        "object.estimated_diameter.kilometers.estimated_diameter_max",
        parse_measure,
        "0",
    ),
    "is_potentially_hazardous": FieldMapping(
        "object.is_potentially_hazardous_asteroid", flag_to_int, "0"
    ),
    "close_approach_date": FieldMapping(
        "approach.close_approach_date", parse_text, "string(feed_date)"
    ),
    "relative_velocity_kmh": FieldMapping(
        "approach.relative_velocity.kilometers_per_hour", parse_measure, "0"
    ),
    "miss_distance_km": FieldMapping(
        "approach.miss_distance.kilometers", parse_measure, "0"
    ),
    "orbiting_body": FieldMapping("approach.orbiting_body", parse_text, "'Earth'"),
}
APPROACH_FIELD_MAPPINGS = {
    name: field
    for name, field in FIELD_MAPPINGS.items()
    if field.source.startswith("approach.")
}

# Absolute magnitude is not part of the load. Only JSON numbers are accepted as magnitudes.
_RAW_MAGNITUDE_EXPR = "try_variant_get(element, '$.absolute_magnitude_h')"
MAGNITUDE_EXPR = f"if({scalar_type(_RAW_MAGNITUDE_EXPR)} = 'number', try_cast({_RAW_MAGNITUDE_EXPR} AS double), NULL)"

_FEED_DATE_PATH_EXPR = (
    f"""concat('{OBJECTS_BY_DATE_PATH}["', string(feed_date), '"]')"""
)

_PARSER_LIMIT_ERROR_EXPR = f"raise_error(concat('response ', response_id, ' is valid JSON, but has more than {PARSER_LIMITS}'))"
_RESPONSE_ERROR_EXPR = f"""
    CASE WHEN {IS_HTTP_ERROR} THEN 'http_error'
         WHEN NOT {is_single_object("document", "body")} THEN if({exceeds_parser_limits("body")}, {_PARSER_LIMIT_ERROR_EXPR}, 'bad_json')
         WHEN {has_charset_mismatch("body")} THEN raise_error('start Spark in a UTF-8 locale, such as LC_ALL=C.UTF-8')
         WHEN objects IS NOT NULL THEN NULL
         WHEN {is_non_object("document", OBJECTS_BY_DATE_PATH)} THEN 'bad_shape'
         WHEN schema_of_variant(try_variant_get(document, {_FEED_DATE_PATH_EXPR})) != 'VOID' THEN 'bad_shape'
    END"""

_HAS_INVALID_MEASURE = " OR ".join(
    f"{name} IS NULL OR {FIELD_MAPPINGS[name].has_broken_parent()}" for name in MEASURES
)

_ERROR_REASON_EXPR = f"""
    CASE WHEN pos = {RESPONSE_LEVEL_POS} THEN fault
         WHEN object.id IS NULL THEN 'missing_id'
         WHEN object.name IS NULL THEN 'missing_name'
         WHEN approach IS NULL AND {is_present("element", "$.close_approach_data")} THEN 'bad_approaches'
         WHEN {_HAS_INVALID_MEASURE} THEN 'bad_measure'
         WHEN is_potentially_hazardous IS NULL THEN 'bad_flag'
    END"""


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace each body with its parsed ``document`` and the ``objects`` listed under its feed date.

    Unreadable responses have an error code in ``fault`` and null ``objects``.
    """
    passthrough_cols = [
        *(name for name in responses.columns if name != "body"),
        "document",
    ]
    return (
        responses.selectExpr("*", f"{parse_wrapped_json('body')} AS document")
        .selectExpr(
            "*",
            f"try_variant_get(document, {_FEED_DATE_PATH_EXPR}, 'array<variant>') AS objects",
        )
        .selectExpr(*passthrough_cols, f"{_RESPONSE_ERROR_EXPR} AS fault", "objects")
        .selectExpr(
            *passthrough_cols, "fault", "if(fault IS NULL, objects, NULL) AS objects"
        )
    )


def explode_objects(parsed_df: DataFrame) -> DataFrame:
    """Explode ``objects`` into ``pos`` and ``element``; null or empty arrays give one row at ``RESPONSE_LEVEL_POS``."""
    exploded_df = parsed_df.selectExpr(
        "* EXCEPT (objects)", "posexplode_outer(objects) AS (pos, element)"
    )
    return exploded_df.fillna({"pos": RESPONSE_LEVEL_POS})


def extract_first_approach(elements: DataFrame) -> DataFrame:
    """Add the structs used by ``FIELD_MAPPINGS``: the ``object`` and its first ``approach`` by position."""
    struct_exprs = (
        f"try_variant_get(element, '{path}', '{_STRUCT_TYPES[name]}') AS {name}"
        for name, path in _STRUCT_PATHS.items()
    )
    return elements.selectExpr("*", *struct_exprs)


def validate_responses(responses: DataFrame, **extra_cols: str) -> DataFrame:
    """Return one flattened row per element, with an error ``reason`` if it is invalid.

    Unreadable or empty responses produce one row at ``RESPONSE_LEVEL_POS``, so every response is
    represented. ``extra_cols`` are additional columns as SQL expressions, which may read the JSON in ``element``.
    """
    extra_exprs = (f"{expression} AS {name}" for name, expression in extra_cols.items())
    return (
        extract_first_approach(explode_objects(parse_responses(responses)))
        .selectExpr(
            "*",
            *(f"{field.value()} AS {name}" for name, field in FIELD_MAPPINGS.items()),
        )
        .selectExpr("*", f"{_ERROR_REASON_EXPR} AS reason")
        .selectExpr(*ELEMENT_KEY, *FETCH_KEY, *BUSINESS_COLUMNS, "reason", *extra_exprs)
    )


def validate_unique_responses(responses: DataFrame, **extra_cols: str) -> DataFrame:
    """Run ``validate_responses`` and deduplicate responses that were delivered more than once."""
    return validate_responses(responses, **extra_cols).dropDuplicates(list(ELEMENT_KEY))


def filter_valid_objects(validated_df: DataFrame) -> DataFrame:
    """Filter the output of ``validate_unique_responses`` to object rows without errors."""
    return validated_df.filter(f"pos != {RESPONSE_LEVEL_POS} AND reason IS NULL").drop(
        "reason"
    )


def flatten(responses: DataFrame) -> DataFrame:
    """Return one typed row per valid object, with defaults for missing fields."""
    return filter_valid_objects(validate_unique_responses(responses))


def get_latest_magnitudes(responses: DataFrame) -> DataFrame:
    """Return the most recently fetched non-null ``magnitude`` for each non-empty id, using valid objects only."""
    objects = validate_responses(
        responses, fetched_at="fetched_at", magnitude=MAGNITUDE_EXPR
    )
    # Filter via explode: predicate pushdown would decode each element again for every check.
    magnitude_expr = "explode(if(reason IS NULL AND neo_id != '' AND magnitude IS NOT NULL, array(magnitude), NULL))"
    magnitudes = objects.selectExpr(
        "neo_id", "fetched_at", *ELEMENT_KEY, f"{magnitude_expr} AS magnitude"
    )
    latest_first = [desc(name) for name in ("fetched_at", *ELEMENT_KEY)]
    return get_first_row_per_key(magnitudes, ["neo_id"], latest_first).select(
        "neo_id", "magnitude"
    )


def violations(responses: DataFrame) -> DataFrame:
    """Return every response and element that would fail its daily extract, with the first matching error reason."""
    # Filter via explode: predicate pushdown on the reason would decode each element again for every check.
    reason_expr = "explode(if(reason IS NULL, NULL, array(reason))) AS reason"
    return (
        validate_responses(responses)
        .selectExpr(*ELEMENT_KEY, *FETCH_KEY, reason_expr)
        .distinct()
    )


def all_approaches(responses: DataFrame) -> DataFrame:
    """Return every approach of every valid object, without defaults, flagging each object's closest one.

    The load keeps only the first approach, so ``is_closest`` at a later position marks one that it omits.
    """
    approaches_expr = f"try_variant_get(element, '$.close_approach_data', 'array<{_STRUCT_TYPES['approach']}>')"
    fields_expr = ", ".join(
        f"{field.parse(field.source)} AS {name}"
        for name, field in APPROACH_FIELD_MAPPINGS.items()
    )
    distances = col("entries.miss_distance_km")
    closest_pos = (
        array_position(distances, array_min(F.filter(distances, lambda km: km > 0))) - 1
    )
    return (
        filter_valid_objects(
            validate_unique_responses(
                responses,
                entries=f"transform({approaches_expr}, approach -> struct({fields_expr}))",
            )
        )
        .withColumn("closest_pos", closest_pos)
        .selectExpr(
            *ELEMENT_KEY,
            "neo_id",
            "closest_pos",
            "posexplode(entries) AS (approach_pos, entry)",
        )
        .selectExpr(
            *ELEMENT_KEY,
            "approach_pos",
            "neo_id",
            "entry.*",
            "approach_pos <=> closest_pos AS is_closest",
        )
    )
