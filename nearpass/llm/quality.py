"""Train a text quality classifier on labelled documents, and use it to score or filter a corpus."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from nearpass.llm.additive_model import AdditiveModel, BoostingConfig
from nearpass.llm.tasks import make_text_udf
from nearpass.llm.text_features import FEATURES, text_features
from nearpass.scratch import materialize

MIN_SCORE = 0.3


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    config: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit a model that predicts ``labels.quality`` (0 or 1) using only features of each document's full text.

    Trains on at most ``max_rows`` labelled documents, sampled by a hash of ``doc_id``. Rows with a null id or label
    are ignored, duplicate rows count once, and conflicting labels resolve to 0. If there are no labelled
    documents, the model scores every text 0.5.
    """
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    sort_keys = [xxhash64("doc_id"), "doc_id"]
    sampled_labels = (
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*sort_keys)
        .limit(max_rows)
    )
    features_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: pa.array(list(text_features(texts))),
        "array<float>",
    )
    labelled = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    featurized = materialize(
        labelled.select("doc_id", "quality", features_udf("text").alias("features"))
    )
    sample = (
        featurized.distinct().orderBy(*sort_keys, "features").limit(max_rows).toArrow()
    )
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return AdditiveModel.fit(
        features, sample["quality"].to_numpy().astype(np.float64), config
    )


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score``, the probability that the full text is high quality. Does not shuffle.

    Every row is scored independently, regardless of its length, id or other columns, so identical texts get the
    same score. Null text is treated as empty. Empty input produces empty output.
    """
    return docs.withColumn("score", _score_column(docs, model))


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that ``score_quality`` scores at least ``min_score``, without adding columns."""
    return docs.filter(_score_column(docs, model) >= min_score)


def _score_column(docs: DataFrame, model: AdditiveModel) -> Column:
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(text_features(texts)))

    return make_text_udf(docs.sparkSession, score_texts, "double")("text")
