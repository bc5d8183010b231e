"""Intermediate results, kept under ``spark.checkpoint.dir`` so that they outlive any executor."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import PurePosixPath
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from shelfmark.session import map_concurrently, session_settings
from shelfmark.sources.filesystem import Location


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Without that setting, and with no checkpoint folder set by hand, only a local session may fall
    back to a temporary folder, which is removed when the application ends.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if current_dir and (
        not base_dir or _path(current_dir).parent.match(str(_path(base_dir)))
    ):
        return current_dir
    if not base_dir and not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    if not base_dir:
        base_dir = f"file:{tempfile.gettempdir()}/shelfmark-{uuid.uuid4().hex}"
        Location(spark, base_dir).make_temporary_folder()
    sc.setCheckpointDir(base_dir)
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty scratch directory that is deleted when the application exits."""
    scratch_dir = f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    Location(spark, scratch_dir).make_temporary_folder()
    return scratch_dir


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create an empty scratch directory that is deleted when the ``with`` block exits."""
    scratch_dir = create_scratch_dir(spark, prefix)
    try:
        yield scratch_dir
    finally:
        Location(spark, scratch_dir).remove_temporary_folder()


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action, for jobs that materialize their steps.

    Otherwise shuffle files accumulate on the executors until the next full garbage collection.
    """
    with session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        yield


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, computing them once and truncating their lineage."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_all(*dfs: DataFrame) -> list[DataFrame]:
    """Checkpoint several independent DataFrames concurrently."""
    spark = dfs[0].sparkSession
    get_scratch_root(spark)
    return map_concurrently(spark, checkpoint, dfs)


def save(
    rows: DataFrame, scratch_dir: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize ``rows`` as Parquet in ``scratch_dir`` or a new scratch directory.

    This costs more to write than ``checkpoint``, but downstream plans get column pruning and
    accurate size statistics. A checkpoint inherits a size estimate that every self-join squares.
    """
    spark = rows.sparkSession
    path = f"{scratch_dir or create_scratch_dir(spark, 'table')}/{uuid.uuid4().hex}"
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class IterationCheckpoint:
    """Stores the latest iteration's result, deleting the previous one once it is replaced."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder: str | None = None

    def put(self, rows: DataFrame) -> DataFrame:
        """Save ``rows``, which may be derived from the checkpoint they replace."""
        scratch_dir = create_scratch_dir(self._spark, "pass")
        saved_df = save(rows, scratch_dir)
        self._free()
        self._folder = scratch_dir
        return saved_df

    def keep(self) -> None:
        """Retain the current checkpoint until the application exits."""
        self._folder = None

    def __enter__(self) -> IterationCheckpoint:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._free()

    def _free(self) -> None:
        if self._folder is not None:
            Location(self._spark, self._folder).remove_temporary_folder()


def _path(uri: str) -> PurePosixPath:
    return PurePosixPath(urlparse(uri).path or "/")
