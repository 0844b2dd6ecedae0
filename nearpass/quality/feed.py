"""Feed quality checks: missing fields, schema drift, and changes between fetches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lag, lead, struct, when

from nearpass.functions.comparisons import business_columns_equal
from nearpass.functions.variants import WRAPPED_ROOT, scalar_type
from nearpass.operators.cleaning import cast_to_warehouse_schema
from nearpass.operators.feed import (
    OBJECTS_BY_DATE_PATH,
    FETCH_KEY,
    FIELD_MAPPINGS,
    validate_unique_responses,
    explode_objects,
    parse_responses,
    filter_valid_objects,
)
from nearpass.operators.fetches import OK, fetch_outcomes
from nearpass.schemas import KEY, VALUE_COLUMNS
from nearpass.scratch import materialize

_LEVELS_PER_PASS = 4


def listing_audit(responses: DataFrame) -> DataFrame:
    """Compare declared and actual element counts in the readable responses of each fetch.

    Only elements under a response's feed date are extracted; ``n_other_days`` counts the rest. A response
    is miscounted unless its ``element_count`` equals the sum of both. A mismatch may indicate a truncated list.
    """
    declared_count = f"try_variant_get(document, '{WRAPPED_ROOT}.element_count')"
    daily_arrays = f"map_values(try_variant_get(document, '{OBJECTS_BY_DATE_PATH}', 'map<string, array<variant>>'))"
    per_response = parse_responses(responses).selectExpr(
        "response_id",
        *FETCH_KEY,
        "fault IS NULL AS readable",
        f"if({scalar_type(declared_count)} = 'number', try_cast({declared_count} AS double), NULL) AS n_stated",
        f"aggregate(coalesce({daily_arrays}, array()), 0, (n, day) -> n + coalesce(array_size(day), 0)) AS n_listed",
        "coalesce(array_size(objects), 0) AS n_own",
    )
    return (
        per_response.distinct()
        .groupBy(*FETCH_KEY)
        .agg(
            expr("count_if(readable) AS n_readable"),
            expr("sum(n_own) AS n_own_day"),
            expr("sum(if(readable, n_listed - n_own, 0)) AS n_other_days"),
            expr(
                "count_if(readable AND n_stated IS DISTINCT FROM n_listed) AS n_miscounted"
            ),
        )
    )


def default_usage(responses: DataFrame) -> DataFrame:
    """Count valid objects with a missing or null source field, per day and column that has a default."""
    default_sources = {
        name: field.source
        for name, field in FIELD_MAPPINGS.items()
        if field.default is not None
    }
    missing_value_exprs = {
        f"{name}_gap": f"CASE WHEN {source} IS NULL THEN 'absent' WHEN is_variant_null({source}) THEN 'null' END"
        for name, source in default_sources.items()
    }
    counts = (
        expr(
            f"struct('{name}' AS column_name, count(*) AS n_objects, "
            f"count_if({name}_gap = 'absent') AS n_defaulted, count_if({name}_gap = 'null') AS n_null)"
        )
        for name in default_sources
    )
    return (
        filter_valid_objects(
            validate_unique_responses(responses, **missing_value_exprs)
        )
        .groupBy("feed_date")
        .agg(array(*counts).alias("columns"))
        .select("feed_date", inline("columns"))
        .withColumn("defaulted_share", col("n_defaulted") / col("n_objects"))
    )


def schema_census(responses: DataFrame) -> DataFrame:
    """Return each JSON path and type in the feed's objects, with its count and first and last feed date.

    Each pass expands several levels of nesting. Further passes run only if unexpanded nodes remain.
    A body produces far more rows here than in flattening, so responses are deduplicated before parsing.
    """
    elements = explode_objects(
        parse_responses(responses.dropDuplicates(["response_id"]))
    )
    members = f"explode({_cast_to_map('element')}) AS (path, value)"
    nodes = elements.selectExpr("feed_date", members, "string(NULL) AS json_type")
    path_counts = None
    while True:
        for _ in range(_LEVELS_PER_PASS):
            nodes = _expand_json_level(nodes)
        pass_counts = materialize(
            nodes.groupBy("path", "json_type", "feed_date").count()
        )
        path_counts = (
            pass_counts if path_counts is None else path_counts.unionByName(pass_counts)
        )
        if pass_counts.filter("json_type IS NULL").isEmpty():
            break
        nodes = materialize(nodes.filter("json_type IS NULL"))
    return (
        path_counts.filter("json_type IS NOT NULL")
        .groupBy("path", "json_type")
        .agg(
            F.sum("count").alias("n_values"),
            F.min("feed_date").alias("first_feed_date"),
            F.max("feed_date").alias("last_feed_date"),
        )
    )


def _expand_json_level(nodes: DataFrame) -> DataFrame:
    """Resolve the type of each unexpanded node (one with a ``value``) and add its children as unexpanded nodes."""
    json_type = f"""
        CASE WHEN json_type IS NOT NULL THEN json_type
             WHEN members IS NOT NULL THEN 'object'
             WHEN items IS NOT NULL THEN 'array'
             ELSE {scalar_type("value")}
        END"""
    self_and_child_indexes = "sequence(-1, coalesce(array_size(map_keys(members)), array_size(items), 0) - 1)"
    return (
        nodes.selectExpr(
            "*",
            f"{_cast_to_map('value')} AS members",
            "try_cast(value AS array<variant>) AS items",
        )
        .withColumn("json_type", expr(json_type))
        .selectExpr("*", f"explode({self_and_child_indexes}) AS child")
        .selectExpr(
            "feed_date",
            "if(child < 0, path, path || coalesce('.' || map_keys(members)[child], '[]')) AS path",
            "if(child < 0, NULL, coalesce(map_values(members)[child], items[child])) AS value",
            "if(child < 0, json_type, NULL) AS json_type",
        )
    )


def _cast_to_map(value: str) -> str:
    return f"try_cast({value} AS map<string, variant>)"


def fetch_differences(responses: DataFrame) -> DataFrame:
    """Return the approaches added, removed or changed between consecutive usable fetches of the same day."""
    elements = materialize(validate_unique_responses(responses))
    attempt_window = Window.partitionBy("feed_date").orderBy("attempt")
    compared_fetches = materialize(
        fetch_outcomes(elements)
        .filter(col("outcome") == OK)
        .select(
            *FETCH_KEY,
            when(lag("attempt").over(attempt_window).isNotNull(), col("attempt")).alias(
                "new_in"
            ),
            lead("attempt").over(attempt_window).alias("old_in"),
        )
        .filter("new_in IS NOT NULL OR old_in IS NOT NULL")
    )

    def deduplicate_side(side: str) -> Column:
        return F.min(when(col("side") == f"{side}_in", col("row"))).alias(side)

    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        cast_to_warehouse_schema(filter_valid_objects(elements))
        .join(compared_fetches, list(FETCH_KEY))
        .withColumn("row", struct(*VALUE_COLUMNS))
        .unpivot(
            ["feed_date", *KEY, "row"], ["old_in", "new_in"], "side", "later_attempt"
        )
        .filter(col("later_attempt").isNotNull())
        .groupBy("feed_date", col("later_attempt").alias("attempt"), *KEY)
        .agg(deduplicate_side("old"), deduplicate_side("new"))
        .filter(~business_columns_equal(old, new))
        .select(
            *FETCH_KEY,
            *KEY,
            change_type.alias("change_type"),
            old["miss_distance_km"].alias("old_miss_km"),
            new["miss_distance_km"].alias("new_miss_km"),
        )
    )
