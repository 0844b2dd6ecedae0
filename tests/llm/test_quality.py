"""Tests for the quality classifier, evaluated on held-out rows."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from nearpass.llm import queries
from nearpass.llm.additive_model import AdditiveModel, BoostingConfig
from nearpass.llm.quality import drop_low_quality, fit_quality_model, score_quality
from nearpass.llm.text_features import FEATURES, text_features
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    make_df,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_features_match_hand_computed_values():
    null_features, features, empty_features = text_features(
        pa.array([None, "Go on.\nGo on.\n# 1", ""])
    )
    assert not null_features.any() and not empty_features.any()
    expected = {
        "upper_bytes": 2 / 17,
        "line_break_bytes": 2 / 17,
        "symbol_bytes": 1 / 17,
        "n_words": 6,
        "word_length": 2,
        "letterless_starts": 1 / 3,
        "ordinary_words": 4 / 6,
        "distinct_words": 4 / 6,
        "commonest_word": 1 / 6,
        "distinct_triples": 1,
        "words_per_line": 2,
        "finished_lines": 2 / 3,
        "distinct_lines": 2 / 3,
    }
    assert {name: features[FEATURES.index(name)] for name in expected} == pytest.approx(
        expected
    )
    assert text_features(pa.array(["so so so on", "on"]))[
        :, FEATURES.index("echoed_words")
    ].tolist() == [0.5, 0]
    assert not text_features(pa.array([None], pa.string())).any()


def test_learning_feature_interaction_requires_pairwise_term():
    features = np.random.default_rng(0).normal(size=(4_000, 4))
    labels = (features[:, 1] > 0) ^ (features[:, 3] > 0)

    def compute_accuracy(model: AdditiveModel) -> float:
        return np.mean((model.probabilities(features[3_000:]) > 0.5) == labels[3_000:])

    main_effects_model, pairwise_model = (
        AdditiveModel.fit(features[:3_000], labels[:3_000], BoostingConfig(n_pairs=n))
        for n in (0, 1)
    )
    assert list(pairwise_model.tables) == [(0,), (1,), (2,), (3,), (1, 3)]
    assert (
        compute_accuracy(main_effects_model) < 0.6
        and compute_accuracy(pairwise_model) > 0.95
    )


def test_save_and_load_preserves_predictions(spark, tmp_path):
    features = np.random.default_rng(0).normal(size=(300, 12))
    model = AdditiveModel.fit(features, features[:, 11] > features[:, 2])
    model.save(spark, f"{tmp_path}/model")
    loaded_model = AdditiveModel.load(spark, f"{tmp_path}/model")
    assert np.array_equal(
        loaded_model.probabilities(features), model.probabilities(features)
    )


def test_handles_edge_case_documents_and_labels(spark):
    rows = [
        (n, prose(n, 50) if n % 2 else prose(n, 50).replace(" ", "$$$ "))
        for n in range(200)
    ] + make_edge_case_documents()
    labels = [(n, n % 2) for n in range(100)] + [
        (1, 1),
        (None, 1),
        (150, None),
        (901, 0),
        (907, 1),
        (7_777, 1),
    ]
    docs = with_conflicting_columns(make_df(spark, rows))
    model = fit_quality_model(
        docs,
        with_conflicting_columns(make_df(spark, labels, LABELS_SCHEMA)),
        max_rows=80,
    )
    scored = score_quality(docs, model).select("doc_id", "score").collect()
    assert len(scored) == len(rows) and all(0 <= score <= 1 for _, score in scored)
    assert dict(scored)[901] == dict(scored)[902]
    filtered = drop_low_quality(docs, model)
    assert filtered.columns == docs.columns
    assert sorted(
        row.doc_id for row in filtered.filter("doc_id BETWEEN 0 AND 199").collect()
    ) == list(range(1, 200, 2))


def test_handles_empty_labels_or_documents(spark):
    docs = make_df(spark, [(1, "some text")])
    assert (
        score_quality(docs, fit_quality_model(docs, make_df(spark, [], LABELS_SCHEMA)))
        .first()
        .score
        == 0.5
    )
    assert score_quality(
        docs.limit(0),
        fit_quality_model(docs.limit(0), make_df(spark, [(1, 1)], LABELS_SCHEMA)),
    ).isEmpty()


def test_held_out_accuracy_without_label_leakage(spark, medium_tables, tmp_path):
    labels = queries.table(spark, medium_tables, "labels")
    result = queries.quality_scores(spark, medium_tables)
    assert "Exchange" not in get_physical_plan(result)
    held_out_rows = result.filter("held_out").join(labels, "doc_id").collect()
    assert (
        len(held_out_rows) > 50
        and np.mean([row.predicted == row.quality for row in held_out_rows]) > 0.95
    )

    flipped_label = when(queries.is_held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = queries.table(spark, medium_tables, "documents").select("doc_id", "text")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(queries.quality_scores(spark, str(tmp_path)).collect()) == sorted(
        result.collect()
    )
