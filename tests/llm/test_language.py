"""Tests for language identification on held-out rows. The two small test languages are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from nearpass.llm import queries
from nearpass.llm.byte_network import PADDING, ByteNetwork, NetworkConfig
from nearpass.llm.language import (
    LanguageModel,
    split_into_windows,
    fit_language_model,
    identify_languages,
)
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    make_df,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)

DOCS_SCHEMA = "doc_id long, text string, lang string"


def greek(seed: int, n_words: int) -> str:
    return prose(seed, n_words).translate(str.maketrans("aeiou", "αειοω"))


def test_windows_cover_all_bytes():
    windows, doc_indices, sizes = split_into_windows(
        pa.array(["ABCdefghi", None, "é"]), NetworkConfig(widths=(1, 2), positions=4)
    )
    assert [row.tobytes().rstrip(bytes([PADDING])).decode() for row in windows] == [
        "abcde",
        "efghi",
        "i",
        "é",
    ]
    assert doc_indices.tolist() == [0, 0, 0, 2] and sizes.tolist() == [4, 4, 1, 2]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    config = NetworkConfig((1, 3), filters_per_width=2, embedding_size=2, positions=5)
    weights = [rng.normal(size=size) for size in ((256, 2), (6, 4), 4, (4, 3), 3)]
    network = ByteNetwork(config, *weights)
    windows = rng.integers(0, 9, (6, 7))
    classes = np.arange(6) % 3

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(6), classes]).mean()

    for weight, gradient in zip(weights, network.gradients(windows, classes)):
        loss_before = compute_loss()
        perturbation = rng.normal(size=weight.shape) * 1e-7
        weight += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_saved_model_handles_edge_cases_and_scores_full_text(spark, tmp_path):
    train_rows = [
        (n, (greek if n % 9 == 0 else prose)(n, 30), "el" if n % 9 == 0 else "la")
        for n in range(90)
    ]
    train_rows += [
        (None, None, "xx"),
        (91, "123", "yy"),
        (92, prose(92, 9), None),
        train_rows[0],
    ]
    fitted_model = fit_language_model(
        with_conflicting_columns(make_df(spark, train_rows, DOCS_SCHEMA)),
        16,
        NetworkConfig(steps=60),
    )
    fitted_model.save(spark, f"{tmp_path}/model")
    loaded_model = LanguageModel.load(spark, f"{tmp_path}/model")
    assert (
        loaded_model.languages == ["el", "la"]
        and loaded_model.network.shape == fitted_model.network.shape
    )

    rows = [
        (1, f"{prose(1, 300)} {greek(2, 900)}"),
        (2, "12 + 3 ²"),
        *make_edge_case_documents(),
    ]
    predictions = identify_languages(
        with_conflicting_columns(make_df(spark, rows)), loaded_model
    ).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    by_id = {row.doc_id: (row.lang_pred, row.score) for row in predictions}
    assert by_id[2] == by_id[901] == by_id[902] == by_id[903] == ("und", 0)
    assert by_id[1] == ("el", pytest.approx(0.8, abs=0.05)) and by_id[905][0] == "la"


def test_handles_empty_training_set_and_empty_input(spark):
    model = fit_language_model(make_df(spark, [], DOCS_SCHEMA))
    assert tuple(identify_languages(make_df(spark, [(1, "text")]), model).first()) == (
        1,
        "text",
        "und",
        0,
    )
    assert identify_languages(make_df(spark, []), model).isEmpty()


def test_held_out_accuracy(spark, medium_tables):
    result = queries.document_languages(spark, medium_tables)
    assert "Exchange" not in get_physical_plan(result)
    held_out_rows = (
        result.filter("held_out")
        .join(queries.table(spark, medium_tables, "documents"), "doc_id")
        .collect()
    )
    assert (
        len(held_out_rows) > 100
        and np.mean([row.lang_pred == row.lang for row in held_out_rows]) > 0.97
    )
