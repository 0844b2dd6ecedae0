"""Tests that each corpus pipeline stage processes the output of the previous stage."""

from collections import Counter

import corpus_pipeline
from nearpass.llm.token_files import read_token_files
from nearpass.scratch import materialize
from tests.llm.corpus import (
    make_df,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)

DOCS_SCHEMA = "doc_id long, text string, source string"


def write_tables(
    spark,
    data_dir: str,
    doc_rows: list[tuple],
    label_rows: list[tuple],
    benchmark_rows: list[tuple],
) -> None:
    with_conflicting_columns(make_df(spark, doc_rows, DOCS_SCHEMA)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    make_df(spark, label_rows, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_df(spark, benchmark_rows, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_each_stage_produces_expected_output_with_edge_cases(spark, tmp_path):
    high_quality_ids = set(range(100))
    low_quality_ids = set(range(100, 160))
    benchmark_text = prose(500, 20)
    rows = [(n, prose(n, 80), "large" if n < 90 else "small") for n in high_quality_ids]
    rows += [(n, prose(n, 80).replace(" ", "### "), "large") for n in low_quality_ids]
    rows += [
        (200, prose(7, 80), "large"),
        (201, f"{prose(201, 60)} {benchmark_text}", "large"),
    ]
    rows += [(doc_id, text, None) for doc_id, text in make_edge_case_documents()]
    write_tables(
        spark,
        str(tmp_path),
        rows,
        [(n, int(n in high_quality_ids)) for n in range(0, 160, 2)],
        [(1, benchmark_text)],
    )

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    schemas, stage_counts = [docs.dtypes], []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        schemas.append(docs.dtypes)
        stage_counts.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )
    filtered, deduplicated, decontaminated, mixed, tokenized = stage_counts
    assert all(schema == schemas[0] for schema in schemas[:-1])
    assert (
        high_quality_ids | {200, 201} <= filtered.keys()
        and not low_quality_ids & filtered.keys()
        and filtered[907] == 2
    )
    assert (
        high_quality_ids | {201} <= deduplicated.keys()
        and 200 not in deduplicated
        and deduplicated[907] == 1
    )
    assert deduplicated - decontaminated == {201: 1}
    assert mixed.keys() <= decontaminated.keys() and all(
        mixed[n] == 3 for n in range(90, 100)
    )
    assert tokenized == mixed


def test_empty_input_returns_empty_result(spark, tmp_path):
    write_tables(spark, str(tmp_path), [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_run_writes_token_files_to_output_path(spark, small_tables, tmp_path):
    result = corpus_pipeline.run(spark, small_tables, str(tmp_path / "tokens"))
    stored = read_token_files(spark, str(tmp_path / "tokens"))
    assert result.count() > 100 and sorted(
        result.drop("ids_crc32").collect()
    ) == sorted(stored.drop("ids").collect())
