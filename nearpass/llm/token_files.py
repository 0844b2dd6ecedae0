"""Write and read a corpus as range-coded token ids.

The files are Parquet with one row per block, so Spark commits them safely on any file system and can split
them for reading. Each row lists the block's documents and holds the output of ``range_coder.encode_block``.
Checksums cannot detect a missing file, so a manifest, written last, records the token count of each partition.
"""

import hashlib
import json
import os
from collections.abc import Iterable, Iterator
from itertools import accumulate
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nearpass.llm.arrays import sizes_to_offsets, slice_by_size
from nearpass.llm.range_coder import decode_block, encode_block
from nearpass.llm.tasks import limit_arrow_batch_size, ship_package, text_batches
from nearpass.llm.tokenizing import TextEncoder
from nearpass.llm.words import split_bytes
from nearpass.sources.files import Location

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_BLOCK_SCHEMA = "part int, first_token long, n_tokens long, doc_ids array<long>, lengths array<long>, block binary"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_MANIFEST = "_manifest.json"
_TEXT_BYTES_PER_BATCH = 8 << 20
_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled#block": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


class IncompleteFilesError(ValueError):
    """Raised when a token directory was never fully written, or its files no longer match the manifest."""


class Manifest(NamedTuple):
    """The tokenizer file's SHA-256, the end-of-document token id, and the token count of each partition."""

    tokenizer_sha256: str
    end_id: int
    part_tokens: list[int]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name))


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = 0,
    block_tokens: int = 1 << 22,
) -> None:
    """Tokenize each text in full, append ``end_id`` and write the tokens to a new directory in ``doc_id`` order.

    Blocks hold whole documents and at most ``block_tokens`` tokens, except that a longer document gets its own block.
    A null or empty text is stored as just ``end_id``. Null ids sort first, ties are ordered by text, and duplicate
    rows are all written. Empty input produces a directory with no blocks. Other columns are not stored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    limit_arrow_batch_size(spark)
    tokenizer_json = Path(tokenizer_path).read_bytes()
    # Workers reuse broadcast values across tasks, which also preserves the encoder's word cache.
    encoder = spark.sparkContext.broadcast(TextEncoder(tokenizer_json.decode()))

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for doc_ids, lengths, token_ids in _blocks(
            batches, encoder.value, end_id, block_tokens
        ):
            yield pa.record_batch(
                {
                    "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                    "first_token": [token_offset],
                    "n_tokens": [len(token_ids)],
                    "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                    "lengths": [lengths],
                    "block": [encode_block(token_ids)],
                }
            )
            token_offset += len(token_ids)

    texts = docs.select(col("doc_id").cast("long"), "text")
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    sorted_texts.mapInArrow(encode_blocks, _BLOCK_SCHEMA).write.options(
        **_FILE_OPTIONS
    ).parquet(path)
    encoder.destroy()
    part_tokens = _count_tokens_per_part(spark.read.schema(_BLOCK_SCHEMA).parquet(path))
    manifest = Manifest(hashlib.sha256(tokenizer_json).hexdigest(), end_id, part_tokens)
    (Location(spark, path) / _MANIFEST).write_bytes(
        json.dumps(manifest._asdict()).encode()
    )


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """Read a token directory's manifest, which records its tokenizer settings and expected token counts."""
    manifest_path = Location(spark, path) / _MANIFEST
    if not manifest_path.exists():
        raise IncompleteFilesError(
            f"{path} has no manifest, so no write of token files was finished there"
        )
    return Manifest(**json.loads(manifest_path.read_bytes()))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian uint32 token ids, including the end-of-document token. A corrupt block fails the
    read, and a missing or duplicated file raises ``IncompleteFilesError``.
    """
    ship_package(spark)
    expected = read_manifest(spark, path).part_tokens
    blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(path)
    if (actual := _count_tokens_per_part(blocks)) != expected:
        raise IncompleteFilesError(
            f"the files in {path} are not those written: {sum(actual)} ids of {sum(expected)}"
        )
    part_offsets = list(accumulate(expected, initial=0))

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            offsets = sizes_to_offsets(row["lengths"].values.to_numpy())
            yield pa.record_batch(
                {
                    "doc_id": row["doc_ids"].values,
                    "start": part_offsets[row["part"].as_py()]
                    + row["first_token"].as_py()
                    + offsets[:-1],
                    "n_tokens": row["lengths"].values,
                    "ids": split_bytes(
                        decode_block(row["block"].as_py()), 4 * offsets
                    ).cast(pa.binary()),
                }
            )

    return blocks.mapInArrow(decode_blocks, _DOCUMENT_SCHEMA)


def _count_tokens_per_part(blocks: DataFrame) -> list[int]:
    """Count the tokens written by each task, without reading the ``block`` column."""
    counts = dict(blocks.groupBy("part").sum("n_tokens").collect())
    return [counts.get(part, 0) for part in range(max(counts, default=-1) + 1)]


def _blocks(
    batches: Iterable[pa.RecordBatch],
    encoder: TextEncoder,
    end_id: int,
    block_tokens: int,
) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
    """Tokenize documents and pack them into blocks of (document ids, document lengths, token ids)."""
    doc_ids = []
    lengths = np.zeros(0, np.int64)
    token_ids = np.zeros(0, "<u4")
    for batch in text_batches(batches, _TEXT_BYTES_PER_BATCH):
        batch_token_ids, batch_offsets = encoder.encode(batch["text"])
        doc_ids = doc_ids + batch["doc_id"].to_pylist()
        lengths = np.concatenate([lengths, np.diff(batch_offsets) + 1])
        token_ids = np.concatenate(
            [token_ids, np.insert(batch_token_ids, batch_offsets[1:], end_id)]
        )
        offsets = sizes_to_offsets(lengths)
        *full_blocks, remainder = slice_by_size(lengths, block_tokens)
        for block in full_blocks:
            yield doc_ids[block], lengths[block], token_ids[
                offsets[block.start] : offsets[block.stop]
            ]
        doc_ids = doc_ids[remainder]
        lengths = lengths[remainder]
        token_ids = token_ids[offsets[remainder.start] :]
    if doc_ids:
        yield doc_ids, lengths, token_ids
