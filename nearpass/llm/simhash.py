"""Find and remove near-duplicate documents by their SimHash fingerprints."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnull, lit, struct

from nearpass.llm.arrays import sizes_to_segment_ids, concat_ranges
from nearpass.llm.covering import find_fingerprint_components
from nearpass.llm.rows import ROW_KEY, repeat_rows, row_key
from nearpass.llm.tasks import make_text_udf
from nearpass.llm.words import Words
from nearpass.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
GROUP_ROWS = 200_000

_SEED = 42
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def fingerprints(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> pa.Int64Array:
    """Compute each text's 64-bit SimHash. A bit is set if it is set in more than half of the shingles' XXH64 hashes.

    A shingle is ``shingle_words`` words joined by spaces, with ASCII letters lowercased, and is weighted by its
    frequency. A shorter text forms a single shingle. A null text, or one without words, has fingerprint 0.
    """
    words = Words(texts)
    normalized, word_offsets = words.single_spaced()
    n_shingles = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    starts = concat_ranges(words.bounds[:-1], n_shingles)
    text_ids = sizes_to_segment_ids(n_shingles)
    stops = np.minimum(starts + shingle_words, words.bounds[1:][text_ids])
    spans = map(
        slice, word_offsets[starts].tolist(), (word_offsets[stops] - 1).tolist()
    )
    shingles = map(normalized.lower().__getitem__, spans)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(starts)
    )

    bin_offsets = 256 * text_ids
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a signed long) and ``component_id`` for each input row.

    All fingerprints within Hamming distance ``max_distance`` are linked, and a connected component's id is its
    minimum ``doc_id``. Fingerprints are deduplicated first, so exact copies add no comparisons. All null and
    wordless texts share one component. Rows with null ids are grouped as usual, but ``component_id`` is null only
    if all of the component's ids are. Texts may have any length, empty input produces an empty result, and other
    columns are ignored. ``group_rows`` limits how many rows a task compares at once and does not affect the result.
    """
    doc_fingerprints, components = _compute_components(
        docs, shingle_words, max_distance, group_rows
    )
    return doc_fingerprints.join(components, "fingerprint").selectExpr(
        "doc_id", "fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """Keep the row with the lowest id in each component of ``find_near_duplicate_groups``, with all its columns.

    Only one copy of a duplicate row is kept. Ties between different texts with the lowest id are broken by hash.
    """
    _, components = _compute_components(docs, shingle_words, max_distance, group_rows)
    canonical_keys = components.filter("fingerprint = root").select(
        *(f"first.{key}" for key in ROW_KEY), lit(1).alias("copies")
    )
    return repeat_rows(docs, canonical_keys, "text")


def _compute_components(
    docs: DataFrame, shingle_words: int, max_distance: int, group_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the per-row fingerprints, and each distinct fingerprint's component ``root`` and ``first`` row."""
    fingerprint_udf = make_text_udf(
        docs.sparkSession, partial(fingerprints, shingle_words=shingle_words), "long"
    )
    doc_fingerprints = materialize(
        docs.select(
            "doc_id", *row_key("text"), fingerprint_udf("text").alias("fingerprint")
        )
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", *ROW_KEY)
    distinct = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    nodes = distinct.selectExpr("fingerprint", "fingerprint AS node")
    roots = find_fingerprint_components(
        nodes, max_distance, group_rows
    ).withColumnRenamed("node", "fingerprint")
    with_roots = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    with_roots = materialize(with_roots)
    canonical_rows = materialize(
        with_roots.groupBy("root").agg(F.min("first").alias("first"))
    )
    return doc_fingerprints, with_roots.drop("first").join(canonical_rows, "root")
