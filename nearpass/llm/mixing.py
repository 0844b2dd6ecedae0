"""Mix sources to target weights, using full epochs followed by weighted sampling without replacement.

Sampling follows Efraimidis and Spirakis, "Weighted Random Sampling with a Reservoir", 2006: documents are
selected in order of an exponential variate divided by their weight. Only built-in Spark functions are used.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    regexp_count,
    spark_partition_id,
    try_divide,
    when,
    zeroifnull,
)

from nearpass.llm.rows import (
    ROW_KEY,
    repeat_rows,
    row_key,
    get_shuffle_partitions,
    uniform,
)
from nearpass.llm.words import WORD_PATTERN
from nearpass.operators.ordered import OrderedGroups, total
from nearpass.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]

_SYMBOLS = r"[!#$%&*+<=>@^_|~]+"
_MIN_QUALITY = 1e-9


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count, splitting a budget of ``share`` of all words across sources by ``weights``.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence that is cycled over
    the sources in code point order. Each source is capped at ``max_epochs`` times its word count, and any shortfall
    is redistributed. A source first contributes as many full epochs as fit its target. The remainder is filled by
    sampling whole documents, to within half a document. Sampling favours high ``quality``, which by default means a
    low symbol-to-word ratio.

    Returns one row per input row: ``doc_id``, ``size`` in words, ``source_size``, the source's ``target``, the
    words ``taken``, ``copies`` and ``source``. Null is treated as a separate source that sorts last. Text that is
    null or has no words has size 0 and is never selected. Documents with null, NaN or non-positive quality are
    sampled last. Ids may be null, and duplicate rows count as separate documents. Ties go to the lower id, so the
    result is deterministic. Text length is unlimited, empty input gives an empty plan, and other columns are ignored.
    """
    plan = _compute_copy_counts(docs, weights, share, max_epochs, quality, seed)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed dataset: each row of ``docs``, unchanged, repeated by its copy count from ``plan_mix``."""
    plan = _compute_copy_counts(docs, weights, share, max_epochs, quality, seed)
    copy_counts = materialize(
        plan.groupBy(*ROW_KEY).agg(F.sum("copies").alias("copies"))
    )
    return repeat_rows(docs, copy_counts, "text", "source")


def _compute_copy_counts(
    docs: DataFrame,
    weights: Weights,
    share: float,
    max_epochs: int,
    quality: Column | None,
    seed: int,
) -> DataFrame:
    doc_stats = materialize(_compute_sizes_and_draws(docs, quality, seed))
    targets = _compute_source_targets(doc_stats, weights, share, max_epochs)
    cumulative = _with_prefix_sum(
        doc_stats.join(targets, "source_key"),
        ["source_key"],
        ["draw", *ROW_KEY],
        col("size"),
    )

    epochs = floor(try_divide("target", "source_size"))
    remainder = col("target") - epochs * col("source_size")
    is_sampled = col("before") + col("size") / 2 <= remainder
    return cumulative.withColumn(
        "copies", when(col("size") > 0, epochs + is_sampled.cast("int")).otherwise(0)
    )


def _with_prefix_sum(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: Column
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value`` per key. Range partitioning spreads out skewed keys."""
    n_partitions = get_shuffle_partitions(df)
    partitioned = materialize(
        df.repartitionByRange(n_partitions, *keys, *order_by).withColumn(
            "piece", spark_partition_id()
        )
    )
    return (
        OrderedGroups(keys, order_by, "piece", n_partitions)
        .before(partitioned, before=total(value))
        .fillna({"before": 0})
    )


def _compute_sizes_and_draws(
    docs: DataFrame, quality: Column | None, seed: int
) -> DataFrame:
    """Compute each row's word count and sampling key ``draw``, an exponential variate divided by its quality."""
    rating = regexp_count("text", lit(_SYMBOLS)) if quality is None else quality
    projected = docs.select(
        "doc_id",
        "source",
        *row_key("text", "source"),
        # Build a non-null join key that sorts the null source last.
        coalesce(concat(lit("0"), "source"), lit("1")).alias("source_key"),
        zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("long").alias("size"),
        rating.cast("double").alias("rating"),
    )
    weight = expr(
        "try_divide(size, size + 9 * rating)" if quality is None else "nanvl(rating, 0)"
    )
    sampling_key = -log(uniform(lit(seed), *ROW_KEY)) / greatest(
        weight, lit(_MIN_QUALITY)
    )
    return projected.withColumn("draw", sampling_key).drop("rating")


def _compute_source_targets(
    doc_stats: DataFrame, weights: Weights, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size and target. There may be one source per web host, so no task processes them all."""
    sources = doc_stats.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size")
    )
    weighted = materialize(
        _with_weight(sources, weights).withColumn(
            "limit", col("source_size") * max_epochs
        )
    )
    target = least("limit", col("weight") * _solve_words_per_weight(weighted, share))
    return weighted.select("source_key", "source_size", target.alias("target"))


def _solve_words_per_weight(sources: DataFrame, share: float) -> float:
    """Solve for words per unit weight, redistributing the shortfall of capped sources until no more reach their cap."""
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = col("limit") <= col("weight") * words_per_weight
        remaining_words = share * F.sum("source_size") - zeroifnull(
            F.sum(when(is_capped, col("limit")))
        )
        remaining_weight = F.sum(when(~is_capped, col("weight")))
        estimate, n_capped = sources.agg(
            try_divide(remaining_words, remaining_weight), count_if(is_capped)
        ).first()
        if estimate is None or n_capped == prev_n_capped:
            return words_per_weight
        words_per_weight = max(words_per_weight, estimate)
        prev_n_capped = n_capped


def _with_weight(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    weight_array = array(*(lit(float(weight)) for weight in weights))
    indexed = _with_prefix_sum(sources, [], ["source_key"], lit(1))
    return indexed.withColumn("weight", weight_array[col("before") % len(weights)])
