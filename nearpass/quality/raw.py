"""Pre-load quality checks and profiling for the raw layer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    inline,
    lit,
    posexplode,
    regexp_extract,
    size,
    struct,
    try_to_date,
    when,
    xxhash64,
    year,
)
from pyspark.sql.types import StringType, StructField

from nearpass.functions.comparisons import join_matching_names
from nearpass.operators.cleaning import select_bad_date_rows, drop_null_keys
from nearpass.schemas import DATE, FLAT_SCHEMA, KEY, VALUE_COLUMNS
from nearpass.scratch import materialize

MAX_BROADCAST_HASHES = 1_000_000

# Alternative date formats: a regex to match, and the datetime pattern that parses its capture group.
_DATE_SPELLINGS = {
    "padded": (r" *(\d{4}-\d{2}-\d{2}) *", "yyyy-MM-dd"),
    "with_time": (r"(\d{4}-\d{2}-\d{2})[T ]\d{2}:\d{2}(?::\d{2})?", "yyyy-MM-dd"),
    "no_leading_zeros": (r"(\d{4}-\d{1,2}-\d{1,2})", "yyyy-M-d"),
    "no_separators": (r"(\d{8})", "yyyyMMdd"),
    "day_first": (r"(\d{2}\.\d{2}\.\d{4})", "dd.MM.yyyy"),
}


def key_conflicts(raw: DataFrame) -> DataFrame:
    """Return keys with conflicting raw rows, for which deduplication loses information."""

    def has_conflict(name: str) -> Column:
        return expr(f"min({name}) != max({name}) OR count({name}) NOT IN (0, count(*))")

    variants = (
        _prefilter_duplicate_keys(drop_null_keys(raw))
        .groupBy(*KEY, *VALUE_COLUMNS)
        .agg(count("*").alias("n"), collect_set("feed_date").alias("days"))
    )
    # Exploding gives each variant one row per feed date; count only the first to avoid double counting.
    return (
        variants.select("*", posexplode("days").alias("nth_day", "feed_date"))
        .groupBy(*KEY)
        .agg(
            expr("sum(if(nth_day = 0, n, 0)) AS n_rows"),
            expr("count_if(nth_day = 0) AS n_variants"),
            size(collect_set("feed_date")).cast("long").alias("n_feed_dates"),
            join_matching_names(
                {name: has_conflict(name) for name in VALUE_COLUMNS}
            ).alias("conflicting_columns"),
        )
        .filter("n_variants > 1")
    )


def _prefilter_duplicate_keys(raw: DataFrame) -> DataFrame:
    """Filter out most single-row keys by counting key hashes, before full rows are shuffled.

    This is only an optimization. If there are too many duplicate hashes to broadcast, all rows are returned:
    a shuffle join would cost more than it saves, and would send all rows of a hot key to one task.
    """
    hashed = raw.withColumn("key_hash", xxhash64(*KEY))
    duplicate_hashes = materialize(
        hashed.groupBy("key_hash").count().filter("count > 1").select("key_hash")
    )
    if duplicate_hashes.count() > MAX_BROADCAST_HASHES:
        return raw
    return hashed.join(broadcast(duplicate_hashes), "key_hash", "left_semi")


def column_profile(raw: DataFrame) -> DataFrame:
    """Profile each business column per day: null, blank and exact distinct counts, plus min and max.

    Min and max use finite values for numeric columns and lengths for string columns.
    """

    def to_value_struct(field: StructField) -> Column:
        text, number = (
            (field.name, "NULL")
            if isinstance(field.dataType, StringType)
            else ("NULL", field.name)
        )
        return expr(
            f"struct('{field.name}' AS column_name, string({text}) AS text, double({number}) AS number)"
        )

    length_or_value = (
        "coalesce(length(text), if(abs(number) < double('inf'), number, NULL))"
    )
    return (
        raw.select("feed_date", inline(array(*map(to_value_struct, FLAT_SCHEMA))))
        .groupBy("feed_date", "column_name", "text", "number")
        .agg(count("*").alias("n"))
        .groupBy("feed_date", "column_name")
        .agg(
            expr("sum(n) AS n_rows"),
            expr("sum(if(text IS NULL AND number IS NULL, n, 0)) AS n_null"),
            expr("sum(if(text = '' OR number = 0, n, 0)) AS n_blank"),
            expr("count(text) + count(number) AS n_distinct"),
            expr(f"min({length_or_value}) AS min_value"),
            expr(f"max({length_or_value}) AS max_value"),
        )
    )


def date_repairs(raw: DataFrame) -> DataFrame:
    """Count rows per feed date and date string rejected by the load, and suggest a repaired date.

    ``spelling`` and ``repaired_date`` are null if the string is not a valid date in any known format.
    The other results show how many rows an upstream fix or more lenient parsing would recover.
    """

    def try_parse_date(format_name: str, regex: str, pattern: str) -> Column:
        day = try_to_date(regexp_extract("date_text", rf"\A{regex}\z", 1), pattern)
        return when(
            year(day) > 0,
            struct(lit(format_name).alias("spelling"), day.alias("repaired_date")),
        )

    first_match = coalesce(
        *(
            try_parse_date(format_name, *rule)
            for format_name, rule in _DATE_SPELLINGS.items()
        )
    )
    return (
        select_bad_date_rows(raw)
        .groupBy("feed_date", col(DATE).alias("date_text"))
        .agg(count("*").alias("n_rows"))
        .withColumn("reading", first_match)
        .select("feed_date", "date_text", "n_rows", "reading.*")
    )
