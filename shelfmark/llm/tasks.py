"""Shared helpers for running NumPy code inside Spark tasks."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sized
from pathlib import Path
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shelfmark.scratch import create_scratch_dir
from shelfmark.sources.filesystem import Location

Part = TypeVar("Part", bound=Sized)

ARROW_BATCH_BYTES = 4 * 2**20

_ARROW_BATCH_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_contexts_with_package = weakref.WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and set a small Arrow batch size if none is configured.

    Every core holds several copies of a batch, both off-heap in the JVM and in the Python worker.
    """
    if spark.conf.get(_ARROW_BATCH_CONF_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_CONF_KEY, ARROW_BATCH_BYTES)
    _distribute_package(spark)


def _distribute_package(spark: SparkSession) -> None:
    """Make this package importable on all executors, even if they start later or lack it."""
    context = spark.sparkContext
    if context in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
    scratch_dir = create_scratch_dir(spark, _PACKAGE_DIR.name)
    path = f"{scratch_dir}/{scratch_dir.rpartition('/')[2]}.zip"
    Location(spark, path).publish(zip_buffer.getvalue())
    context.addPyFile(path)
    _contexts_with_package.add(context)


def compute_shard_count(spark: SparkSession, total_size: int, shard_size: int) -> int:
    """Return enough shards to cap each at about ``shard_size``, and at least one per core."""
    return max(-(-total_size // shard_size), spark.sparkContext.defaultParallelism)


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(column.cast("string"), lit("")).cast("binary")


def map_texts(
    spark: SparkSession,
    func: Callable[[bytes], Any],
    text: Column | str,
    result_ddl: str,
) -> Column:
    """Apply ``func`` to each text's bytes in an Arrow UDF that returns SQL type ``result_ddl``."""
    prepare_workers(spark)
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py()) for text in texts], arrow_type)

    return arrow_udf(apply, result_type)(to_utf8_bytes(text))


def flatten_binary_array(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a binary array, which must not contain nulls."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    values = values.cast(pa.large_binary())
    if len(values) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``data`` into an Arrow binary array whose values have the given byte lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    raw_bytes = np.ascontiguousarray(data).reshape(-1).view(np.uint8)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(raw_bytes)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert Arrow lists of length ``width`` to a matrix with one row per list."""
    return lists.combine_chunks().flatten().to_numpy().reshape(-1, width)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    lengths = lengths.astype(np.int64)
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def fmix64(keys: np.ndarray) -> np.ndarray:
    """Apply the bijective MurmurHash3 finalizer to unsigned 64-bit keys."""
    for multiplier in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        keys = (keys ^ (keys >> 33)) * np.uint64(multiplier)
    return keys ^ (keys >> 33)


def batch_by_size(parts: Iterable[Part], min_size: int) -> Iterator[list[Part]]:
    """Batch consecutive parts until their total length reaches ``min_size`` or the input ends."""
    batch, batch_size = [], 0
    for part in parts:
        batch.append(part)
        batch_size += len(part)
        if batch_size >= min_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch
