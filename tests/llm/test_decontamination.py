"""Decontamination tests, checked against a reference edit distance implementation."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nearpass.llm import decontamination, queries
from nearpass.llm.decontamination import (
    ItemMatcher,
    MatchTolerance,
    drop_contaminated,
    least_distance,
    mark_contamination,
)
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    make_df,
    to_sorted_tuples,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def reference_edit_distance(pattern: list, text: list) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=90),
    st.lists(st.integers(0, 3), max_size=120),
)
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert least_distance(pattern, text) == reference_edit_distance(pattern, text)


def test_matcher_finds_all_matches_within_edit_budget():
    rng = random.Random(1)
    items = [rng.choices("abcde", k=length) for length in (5, 8, 9, 12, 20, 33, 70)]
    texts = []
    for _ in range(150):
        edited = list(rng.choice(items))
        for _ in range(rng.randint(0, len(edited) // 2)):
            position = rng.randrange(len(edited))
            edited[position : position + rng.randint(0, 1)] = rng.choices(
                "abcdef", k=rng.randint(0, 1)
            )
        texts.append(
            rng.choices("abcde", k=rng.randint(0, 9))
            + edited
            + rng.choices("abcde", k=rng.randint(0, 9))
        )

    budgets = MatchTolerance().budgets(np.array(list(map(len, items))))
    assert budgets.tolist() == [0, 0, 1, 3, 5, 8, 17]
    matcher = ItemMatcher(
        pa.table({"item_id": range(len(items)), "text": map(" ".join, items)}),
        MatchTolerance(),
    )
    for text, matches in zip(
        texts, matcher.find(pa.array(map(" ".join, texts))).to_pylist()
    ):
        distances = {
            item_id: reference_edit_distance(item, text)
            for item_id, item in enumerate(items)
        }
        expected = {
            item_id: distance
            for item_id, distance in distances.items()
            if distance <= budgets[item_id]
        }
        assert {match["item_id"]: match["distance"] for match in matches} == expected


@pytest.mark.parametrize("n_words", [9, 12, 40, 257])
@pytest.mark.parametrize("edit", ["changed", "dropped", "added"])
def test_matcher_finds_item_after_worst_case_bigram_edits(n_words, edit):
    item = [f"w{i}" for i in range(n_words)]
    (budget,) = MatchTolerance().budgets(np.array([n_words]))
    edited = list(item)
    for position in range(2, 2 + 3 * budget, 3):
        edited[position] = {
            "changed": "other",
            "dropped": "",
            "added": f"other {item[position]}",
        }[edit]
    matcher = ItemMatcher(
        pa.table({"item_id": [1], "text": [" ".join(item)]}), MatchTolerance()
    )
    assert matcher.find(pa.array([" ".join(edited)])).to_pylist() == [
        [{"distance": budget, "item_id": 1}]
    ]


def test_common_item_prefix_triggers_few_distance_computations(monkeypatch):
    items = [f"which of the following is {prose(seed, 35)}" for seed in range(2_000)]
    matcher = ItemMatcher(
        pa.table({"item_id": range(len(items)), "text": items}), MatchTolerance()
    )
    calls = []
    monkeypatch.setattr(
        decontamination,
        "least_distance",
        lambda *args: calls.append(args) or least_distance(*args),
    )
    matches = matcher.find(
        pa.array([f"which of the following is {prose(5_000, 80)}", items[7]])
    ).to_pylist()
    assert matches == [[], [{"distance": 0, "item_id": 7}]]
    assert len(calls) < 10


def test_matcher_finds_periodic_items_in_long_periodic_text():
    matcher = ItemMatcher(
        pa.table({"item_id": [1, 2], "text": ["x y " * 30, "x y " * 29 + "z z"]}),
        MatchTolerance(),
    )
    (matches,) = matcher.find(pa.array(["x y " * 50_000])).to_pylist()
    assert matches == [{"distance": 0, "item_id": 1}, {"distance": 2, "item_id": 2}]


@pytest.mark.parametrize("block_bytes", [1 << 20, 250])
def test_detects_modified_items_among_edge_case_documents(spark, block_bytes):
    item = prose(1, 20).split()
    other_item = prose(2, 30)
    chinese = "今天天气很好我们去公园散步吧"
    edited = [*item[:4], "changed", *item[5:11], *item[12:16], "added", *item[16:]]
    cases = {
        1: (f"{prose(3, 50_000)} {' '.join(item)}", [(0, 10)]),
        2: ("«" + ",\n".join(item).upper() + "»", [(0, 10)]),
        3: (f"{' '.join(edited)} {other_item}", [(0, None), (3, 10)]),
        4: (" ".join(item[:10]), []),
        5: (" ".join(item[10:]), []),
        6: (f"他说：{chinese.replace('很', '真')}。", [(1, 12)]),
        7: ("of the", []),
    }
    items = [(10, " ".join(item))] * 2 + [
        (None, other_item),
        (12, chinese),
        (13, None),
        (14, ""),
        (15, "of the"),
    ]
    rows = [
        (doc_id, text) for doc_id, (text, _) in cases.items()
    ] + make_edge_case_documents()
    docs_df = with_conflicting_columns(make_df(spark, rows))
    marked_df = mark_contamination(
        docs_df,
        with_conflicting_columns(make_df(spark, items, ITEMS_SCHEMA)),
        block_bytes=block_bytes,
    )
    assert sorted(marked_df.columns) == sorted(docs_df.columns)
    actual = [
        (row.doc_id, list(map(tuple, row.matches))) for row in marked_df.collect()
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, cases.get(doc_id, (0, []))[1]) for doc_id, _ in rows
    )


def test_multi_block_benchmark_does_not_materialize_or_shuffle_text(
    spark, medium_tables
):
    def get_scratch_bytes() -> int:
        return sum(
            path.stat().st_size
            for path in Path(spark.conf.get("spark.checkpoint.dir")).rglob("*.parquet")
        )

    docs_df, items_df = (
        queries.table(spark, medium_tables, name) for name in ("documents", "benchmark")
    )
    bytes_before = get_scratch_bytes()
    multi_block_df = mark_contamination(
        docs_df,
        items_df,
        block_bytes=sum(len(row.text) for row in items_df.collect()) // 3,
    )
    assert 0 < get_scratch_bytes() - bytes_before < 50_000
    assert ") Exchange" not in get_physical_plan(multi_block_df)
    assert to_sorted_tuples(multi_block_df.collect()) == to_sorted_tuples(
        mark_contamination(docs_df, items_df).collect()
    )


def test_excerpts_detect_any_fifty_word_span_of_long_item(spark):
    words = prose(1, 163).split()
    items_df = with_conflicting_columns(
        make_df(
            spark,
            [(1, " ".join(words)), (2, None), (3, ""), (4, prose(4, 50))],
            ITEMS_SCHEMA,
        )
    )
    contaminated_rows = [
        (start, f"{prose(2, 30)} {' '.join(words[start : start + 50])} {prose(3, 30)}")
        for start in range(len(words) - 49)
    ]
    docs_df = make_df(
        spark, [*contaminated_rows, (-1, " ".join(words[40:60])), (-2, prose(5, 200))]
    )
    assert drop_contaminated(docs_df, items_df).count() == len(contaminated_rows) + 2

    excerpts_df = decontamination.with_excerpts(items_df)
    assert dict(excerpts_df.groupBy("item_id").count().collect()) == {
        1: 7,
        2: 1,
        3: 1,
        4: 1,
    }
    assert {
        row.doc_id for row in drop_contaminated(docs_df, excerpts_df).collect()
    } == {-1, -2}


def test_handles_empty_tables(spark):
    docs_df = make_df(spark, [(1, prose(1, 20))])
    items_df = make_df(spark, [(1, prose(1, 20))], ITEMS_SCHEMA)
    assert drop_contaminated(docs_df, items_df).isEmpty()
    assert drop_contaminated(docs_df, items_df.limit(0)).collect() == docs_df.collect()
    assert mark_contamination(docs_df.limit(0), items_df).isEmpty()


def test_query_flags_contaminated_documents_without_shuffle(spark, medium_tables):
    items = [
        row.text.upper()
        for row in queries.table(spark, medium_tables, "benchmark").collect()
    ]
    docs = {
        row.doc_id: row.text.upper()
        for row in queries.table(spark, medium_tables, "documents").collect()
    }
    expected_ids = {
        doc_id for doc_id, text in docs.items() if any(item in text for item in items)
    }
    result_df = queries.contaminated_documents(spark, medium_tables)
    assert (
        expected_ids
        and {row.doc_id for row in result_df.collect() if row.contaminated}
        == expected_ids
    )
    assert "Exchange" not in get_physical_plan(result_df)
