"""Run vectorized code on the executors in size-limited batches."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from nearpass.llm.arrays import slice_by_size
from nearpass.scratch import create_scratch_dir
from nearpass.sources.files import Location

# Sized so that a batch of text and its derived arrays roughly fit in a CPU core's cache.
BATCH_BYTES = 1 << 19

_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 4 << 20
_ROW_OVERHEAD_BYTES = 64
_contexts_with_package = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this library importable in a session's tasks, whether or not it is installed on the executors."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    scratch_dir = Location(spark, create_scratch_dir(spark, "code"))
    zip_path = scratch_dir / f"{scratch_dir.name}.zip"
    zip_path.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.absolute())
    _contexts_with_package.add(spark.sparkContext)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already configures a limit.

    By default a batch can reach 64 MB, and each task holds several off-heap copies of it.
    """
    if spark.conf.get(_TRANSFER_SETTING, None) is None:
        spark.conf.set(_TRANSFER_SETTING, _TRANSFER_BYTES)


def make_text_udf(
    spark: SparkSession, batch_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``batch_fn`` to small batches of whole texts."""
    ship_package(spark)
    limit_arrow_batch_size(spark)

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_fn(texts[chunk]) for chunk in _text_slices(texts, BATCH_BYTES)]
        )

    return arrow_udf(apply_in_batches, return_type)


def text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most ``max_bytes`` of ``text``. A longer text gets its own batch."""
    for batch in batches:
        for chunk in _text_slices(batch["text"], max_bytes):
            yield batch[chunk]


def _text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES,
        max_bytes,
    )
