"""Identify the language of documents with a byte-level convolutional network."""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, xxhash64

from nearpass.llm.arrays import sizes_to_segment_ids, concat_ranges
from nearpass.llm.byte_network import PADDING, ByteNetwork, NetworkConfig
from nearpass.llm.model_files import load_arrays, save_arrays
from nearpass.llm.rows import uniform
from nearpass.llm.tasks import make_text_udf
from nearpass.llm.words import as_bytes, flatten_bytes

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_MAX_LANGUAGES = 2_000
_EXCERPTS_PER_DOCUMENT = 8
_WINDOWS_PER_BATCH = 16


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and their classifier. ``network`` is None if there are no labels."""

    languages: list[str]
    network: ByteNetwork | None

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and its probability, a byte-weighted mean over all windows."""
        votes = np.zeros((len(texts), 1 + len(self.languages)))
        if self.network:
            windows, text_indices, sizes = split_into_windows(texts, self.network.shape)
            probabilities = np.empty((len(windows), len(self.languages)))
            for start in range(0, len(windows), _WINDOWS_PER_BATCH):
                batch = slice(start, start + _WINDOWS_PER_BATCH)
                probabilities[batch] = self.network.probabilities(windows[batch])
            np.add.at(votes[:, 1:], text_indices, probabilities * sizes[:, None])
        votes *= np.asarray(pc.match_substring_regex(texts, _LETTER).fill_null(False))[
            :, None
        ]
        labels = pa.array([UNDETERMINED, *self.languages]).take(votes.argmax(axis=1))
        scores = votes.max(axis=1) / np.maximum(votes.sum(axis=1), np.finfo(float).tiny)
        return pa.StructArray.from_arrays(
            [labels, scores.round(4)], ["lang_pred", "score"]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new file."""
        weights = dict(vars(self.network)) if self.network else {}
        config = asdict(weights.pop("shape", NetworkConfig()))
        save_arrays(
            spark, path, {"languages": np.array(self.languages, str)} | config | weights
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a model written by ``save``."""
        arrays = load_arrays(spark, path)
        languages = arrays.pop("languages").tolist()
        widths, *sizes = (arrays.pop(name).tolist() for name in asdict(NetworkConfig()))
        return cls(
            languages,
            (
                ByteNetwork(NetworkConfig(tuple(widths), *sizes), **arrays)
                if arrays
                else None
            ),
        )


def split_into_windows(
    texts: pa.Array, config: NetworkConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into byte windows, and return them with each window's text index and number of assigned bytes.

    Every byte is assigned to exactly one window position, and ASCII letters are lowercased. Adjacent windows
    overlap, so no byte n-gram is lost at a boundary.
    """
    empty, padding = pa.array(
        [b"", bytes([PADDING]) * config.window], pa.large_binary()
    )
    data, bounds = flatten_bytes(
        pc.binary_join_element_wise(as_bytes(texts), empty, padding)
    )
    lengths = np.diff(bounds) - config.window
    counts = -(-lengths // config.positions)
    text_indices = sizes_to_segment_ids(counts)
    offsets = concat_ranges(np.zeros_like(counts), counts) * config.positions
    windows = np.lib.stride_tricks.sliding_window_view(
        np.frombuffer(data.tobytes().lower(), np.uint8), config.window
    )
    return (
        windows[bounds[text_indices] + offsets],
        text_indices,
        np.minimum(lengths[text_indices] - offsets, config.positions),
    )


def fit_language_model(
    docs: DataFrame, max_documents: int = 4_000, config: NetworkConfig = NetworkConfig()
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, on evenly spaced excerpts of up to ``max_documents`` documents.

    Documents are deduplicated and sampled by hash, roughly balanced across languages. Rows with a null language or
    no letters are ignored. If no rows remain, the model always predicts ``und``.
    """
    labelled = docs.select("lang", "text").filter("lang IS NOT NULL")
    lang_counts = labelled.groupBy("lang").count().limit(_MAX_LANGUAGES + 1).toArrow()
    if len(lang_counts) > _MAX_LANGUAGES:
        raise ValueError(f"the column lang holds more than {_MAX_LANGUAGES} languages")

    def extract_excerpts(texts: pa.Array) -> pa.Array:
        windows, text_indices, _ = split_into_windows(texts, config)
        by_text = np.split(
            windows, np.searchsorted(text_indices, np.arange(1, len(texts)))
        )
        return pa.array(
            [
                group[:: len(group) // _EXCERPTS_PER_DOCUMENT + 1].tobytes()
                for group in by_text
            ],
            pa.binary(),
        )

    spark = docs.sparkSession
    keyed = labelled.filter(col("text").rlike(_LETTER)).withColumn(
        "key", xxhash64("lang", "text")
    )
    with_counts = (
        keyed.select("lang", "key")
        .distinct()
        .join(broadcast(spark.createDataFrame(lang_counts)), "lang")
    )
    sampled_keys = (
        with_counts.orderBy(uniform("key") * col("count"), "key")
        .limit(max_documents)
        .select("key")
    )
    sampled_docs = keyed.join(broadcast(sampled_keys), "key").dropDuplicates(["key"])
    rows = sorted(
        sampled_docs.select(
            "key", "lang", make_text_udf(spark, extract_excerpts, "binary")("text")
        ).collect()
    )
    if not rows:
        return LanguageModel([], None)

    _, labels, excerpts = zip(*rows)
    languages = sorted(set(labels))
    windows = np.frombuffer(b"".join(excerpts), np.uint8).reshape(-1, config.window)
    classes = np.repeat(
        [languages.index(label) for label in labels],
        [len(data) // config.window for data in excerpts],
    )
    return LanguageModel(
        languages, ByteNetwork.train(windows, classes, len(languages), config)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, predicted from the full text alone. Does not shuffle.

    Text that is null or has no letters gets ``und`` and a score of 0. Ties go to the language that sorts first. Rows
    are scored independently, regardless of length, id or other columns. Empty input returns an empty DataFrame.
    """
    prediction = make_text_udf(
        docs.sparkSession, model.predict, "lang_pred string, score double"
    )("text")
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )
