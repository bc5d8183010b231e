"""Streaming file sources for staged Parquet rows and dump text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from shelfmark.sources.filesystem import Location
from shelfmark.sources.tables import SCHEMAS

# By default Spark ignores files more than a week older than the newest one it has seen. Moved
# files keep their modification time, so the age limit must be effectively disabled.
_UNLIMITED_FILE_AGE = "1000000d"
_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


def read_feed(
    spark: SparkSession, path: str, table: str, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet folder or file at ``path`` with the fixed schema of a staged ``table``.

    Each micro-batch reads all new files, or the oldest ``max_files`` of them.
    """
    if Location(spark, path).is_file():
        # The file source accepts folders and globs but not a plain file path, so use a glob.
        folder, separator, file_name = path.rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    reader = _create_stream_reader(spark, SCHEMAS[table])
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def read_dump_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ``path`` of each dump file in ``folder``. Files must be moved in when complete.

    Dumps are ordered by name, whereas Spark would split batches by modification time. Each
    micro-batch therefore lists all new files, and the consumer reads them in name order.
    """
    files = _create_stream_reader(spark, _BINARY_FILE_SCHEMA).load(
        folder, "binaryFile", recursiveFileLookup=True
    )
    return files.selectExpr("_metadata.file_path AS path")


def _create_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    return spark.readStream.schema(schema).option("maxFileAge", _UNLIMITED_FILE_AGE)
