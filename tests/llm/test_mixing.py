"""Tests for source mixing against targets computed by hand and by iterative redistribution."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from nearpass.llm import queries
from nearpass.llm.mixing import mix_sources, plan_mix
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    make_df,
    to_sorted_tuples,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
    words_of,
)

DOCS_SCHEMA = "doc_id long, text string, source string"


def compute_redistributed_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: index % 3 + 1 for index, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        if not (
            capped_sources := [
                source
                for source, weight in weights.items()
                if weight * words_per_weight > 3 * sizes[source]
            ]
        ):
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_valid_plan(plan: list, rows: list[tuple]) -> None:
    assert to_sorted_tuples((row.doc_id, row.size) for row in plan) == to_sorted_tuples(
        (doc_id, len(words_of(text))) for doc_id, text, _ in rows
    )
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in compute_redistributed_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert all(
            abs(row.copies - target / sizes[source]) < 1
            for row in source_rows
            if row.size
        )


def test_caps_small_source_at_three_epochs_and_redistributes_excess(spark):
    sources = ["a"] * 58 + ["b"] * 40 + ["c"] * 2
    plan = plan_mix(
        make_df(
            spark,
            [(n, prose(n, 10), source) for n, source in enumerate(sources)],
            DOCS_SCHEMA,
        ),
        (1, 2, 3),
    )
    totals = plan.groupBy("source").agg(
        F.round(F.max("target")), F.sum("taken"), F.min("copies"), F.max("copies")
    )
    assert sorted(map(tuple, totals.collect())) == [
        ("a", 313, 310, 0, 1),
        ("b", 627, 630, 1, 2),
        ("c", 60, 60, 3, 3),
    ]


def test_mix_is_deterministic_with_edge_cases_and_skewed_sources(spark, many_tasks):
    sources = ["hot", "hot", "hot", None, "", "Z", "é", "\U0001f600", "￿"]
    rows = [(n, prose(n, 5 + n % 900), sources[n % 9]) for n in range(0, 2_800, 7)]
    rows += [(doc_id, text, "odd") for doc_id, text in make_edge_case_documents()] + [
        (5_000, None, "wordless")
    ]
    docs = with_conflicting_columns(make_df(spark, rows, DOCS_SCHEMA))
    plan = plan_mix(docs, (1, 2, 3)).collect()
    assert_valid_plan(plan, rows)

    mixed = mix_sources(docs.repartition(3), (1, 2, 3))
    assert mixed.columns == docs.columns
    expected_counts = Counter(row.doc_id for row in plan for _ in range(row.copies))
    assert (
        Counter(row.doc_id for row in mixed.select("doc_id").collect())
        == expected_counts
    )


def test_assigns_weights_in_sorted_order_across_thousands_of_sources(spark, many_tasks):
    rows = [
        (n, "word " * (1 + 3_000 // (1 + n * 7 % 3_000)), f"host-{n % 2_500}")
        for n in range(3_000)
    ]
    assert_valid_plan(
        plan_mix(make_df(spark, rows, DOCS_SCHEMA), (1, 2, 3)).collect(), rows
    )


def test_oversized_mix_caps_every_weighted_source(spark):
    docs = make_df(
        spark,
        [(1, "one two", "a"), (2, "one two three", "b"), (3, "one", "unnamed")],
        DOCS_SCHEMA,
    )
    plan = plan_mix(docs, {"a": 0.1, "b": 0.7}, share=10)
    assert sorted(plan.select("doc_id", "target", "copies").collect()) == [
        (1, 6, 3),
        (2, 9, 3),
        (3, 0, 0),
    ]


def test_sampling_is_weighted_by_quality(spark):
    rows = [(n, "one word", "a" if n < 4_000 else "unnamed") for n in range(4_100)]
    quality = expr(
        "CASE doc_id % 4 WHEN 0 THEN 9 WHEN 1 THEN 1 WHEN 2 THEN double('nan') END"
    )
    plan = plan_mix(
        make_df(spark, rows, DOCS_SCHEMA), {"a": 1}, share=0.1, quality=quality
    )
    sample_counts = Counter(
        (row.source, row.doc_id % 4) for row in plan.where("copies > 0").collect()
    )
    assert sample_counts.keys() == {("a", 0), ("a", 1)} and sample_counts.total() == 410
    assert 5 < sample_counts["a", 0] / sample_counts["a", 1] < 11


def test_empty_input_returns_empty_result(spark):
    assert mix_sources(make_df(spark, [], DOCS_SCHEMA), (1, 2, 3)).isEmpty()


def test_source_mix_query_uses_no_python_udfs(spark, medium_tables):
    plan = queries.source_mix(spark, medium_tables)
    docs = queries.table(spark, medium_tables, "documents").select(
        "doc_id", "text", "source"
    )
    assert_valid_plan(plan.collect(), docs.collect())
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(plan))
