"""Persist a fitted model as one small file of named arrays, so that later runs can score with the same model."""

import io
from collections.abc import Mapping

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from nearpass.sources.files import Location


def save_arrays(
    spark: SparkSession, path: str, arrays: Mapping[str, ArrayLike]
) -> None:
    """Write arrays to a new NumPy ``npz`` file on any file system that Spark can access."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    Location(spark, path).write_bytes(buffer.getvalue())


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load the arrays written by ``save_arrays``, preserving their order."""
    content = spark.read.format("binaryFile").load(path).first().content
    return dict(np.load(io.BytesIO(content), allow_pickle=False))
