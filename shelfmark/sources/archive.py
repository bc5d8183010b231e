"""Restore text files archived in a data directory as tables of numbered lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from shelfmark.schemas import TABLES, Table
from shelfmark.sources.tables import read_table
from shelfmark.sources.text_files import write_lines


def restore_dump(spark: SparkSession, data_dir: str, output_dir: str) -> str:
    """Write ``dump_lines`` as text files to ``<output_dir>/dump`` and return that path."""
    path = f"{output_dir}/dump"
    write_lines(read_table(spark, data_dir, "dump_lines"), path, ["file_no"])
    return path


def restore_staging(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    tables: Sequence[Table] = TABLES,
) -> str:
    """Write the ``csv_lines`` for ``tables`` to ``<output_dir>/staging`` and return that path."""
    path = f"{output_dir}/staging"
    file_filter = col("file_name").isin([table.csv_name for table in tables])
    write_lines(
        read_table(spark, data_dir, "csv_lines").filter(file_filter),
        path,
        ["batch_no", "file_name"],
    )
    return path
