"""Read text files into DataFrames of numbered lines, and write them back.

A logical file is either a single file, optionally compressed, or a directory of consecutive
``part-*`` files. Large files are read in parallel, and split boundaries do not affect the result.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from shelfmark.functions.sql import exprs
from shelfmark.functions.text import BYTE_ORDER_MARK, natural_sort_keys
from shelfmark.operators.joins import broadcast_if_small
from shelfmark.schemas import TABLES
from shelfmark.scratch import checkpoint, save

# monotonically_increasing_id() stores the row index in these low bits and the partition id above.
_ROW_INDEX_BITS = 33

_STAGING_NAMES_PATTERN = "|".join(re.escape(table.csv_name) for table in TABLES)
_STAGING_FILE_PATTERN = (
    rf"/(?:file_name=)?({_STAGING_NAMES_PATTERN})(?:\.(?:gz|bz2|zst))?$"
)


class TextFiles(NamedTuple):
    """The result of reading text files. Both DataFrames start with the file key columns.

    Attributes:
        lines: Each line's 1-based ``line_no`` and ``line_text``. Backed by the reader's
            ``scratch_dir``, and valid only while that directory exists.
        files: Each file's ``source`` path and ``line_count``.
    """

    lines: DataFrame
    files: DataFrame


def read_dump(
    spark: SparkSession,
    path: str | list[str],
    scratch_dir: str | None = None,
    last_file_no: int = 0,
) -> TextFiles:
    """Read the dump files or directories at ``path``, keyed by ``file_no``.

    Files, including empty ones, are numbered from ``last_file_no + 1`` in natural sort order.
    A directory of part files named ``file_no=N`` is assigned number N.
    """
    key_exprs = {"file_no": _sequence_number_sql("source", "file_no", last_file_no)}
    return _number_lines(_scan_text(spark, path), key_exprs, scratch_dir)


def read_staging(
    spark: SparkSession, path: str, scratch_dir: str | None = None
) -> TextFiles:
    """Read the staging CSV files under ``path``, keyed by ``batch_no`` and ``file_name``.

    Each directory containing files is a batch, numbered the same way as dump files. Files other
    than the six staging files get an empty ``file_name``.
    """
    key_exprs = {
        "batch_no": _sequence_number_sql(
            "regexp_replace(source, '/[^/]*$', '')", "batch_no"
        ),
        "file_name": f"regexp_extract(source, r'{_STAGING_FILE_PATTERN}', 1)",
    }
    return _number_lines(_scan_text(spark, path), key_exprs, scratch_dir)


def logical_file_sql(path_expr: str) -> str:
    """Return SQL mapping a physical file to its ``source``: itself, or a part file's directory."""
    return f"regexp_replace(regexp_replace({path_expr}, '/part-[0-9]+[^/]*$', ''), ':///', ':/')"


def write_lines(lines_df: DataFrame, path: str, file_keys: Sequence[str]) -> None:
    """Write numbered lines as ordered text part files, partitioned by ``file_keys``."""
    sort_keys = [*file_keys, "line_no"]
    sorted_df = lines_df.orderBy(*sort_keys)
    if not lines_df.filter(col("line_text").startswith(BYTE_ORDER_MARK)).isEmpty():
        sorted_df = _escape_leading_bom(sorted_df, file_keys).sortWithinPartitions(
            *sort_keys
        )
    sorted_df.select(*file_keys, "line_text").write.partitionBy(*file_keys).text(path)


def _escape_leading_bom(sorted_df: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Double any BOM (U+FEFF) at the start of a part file, because readers strip the first one."""
    part_keys = ["task", *file_keys]
    parts_df = checkpoint(sorted_df.withColumn("task", spark_partition_id()))
    first_lines_df = broadcast_if_small(
        checkpoint(parts_df.groupBy(part_keys).agg(F.min("line_no").alias("top")))
    )
    line_text = col("line_text")
    has_leading_bom = (col("line_no") == col("top")) & line_text.startswith(
        BYTE_ORDER_MARK
    )
    escaped_text = when(
        has_leading_bom, concat(lit(BYTE_ORDER_MARK), line_text)
    ).otherwise(line_text)
    num_partitions = first_lines_df.agg(F.max("task")).first()[0] + 1
    return (
        parts_df.join(first_lines_df, part_keys)
        .withColumn("line_text", escaped_text)
        .repartitionById(num_partitions, "task")
    )


def _scan_text(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return spark.read.text(path, recursiveFileLookup=True).selectExpr(
        "value AS line_text",
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split",
    )


def _sequence_number_sql(path_expr: str, partition_column: str, offset: int = 0) -> str:
    partition_value = f"try_cast(regexp_extract({path_expr}, '/{partition_column}=(-?[0-9]+)$', 1) AS BIGINT)"
    return f"coalesce({partition_value}, {offset} + dense_rank() OVER (ORDER BY {natural_sort_keys(path_expr)}))"


def _number_lines(
    text_df: DataFrame, key_exprs: Mapping[str, str], scratch_dir: str | None
) -> TextFiles:
    """Number the lines of each logical file and add the file key columns from ``key_exprs``.

    The input is scanned once and materialized with each line's position in its partition, because
    a second scan may produce different splits. Only one row per split is sorted; the lines are not
    shuffled.
    """
    indexed_df = save(
        text_df.withColumn("place", monotonically_increasing_id()), scratch_dir
    )
    file_window = (
        f"OVER (PARTITION BY source ORDER BY {natural_sort_keys('path')}, split)"
    )
    input_files = pa.table({"path": pa.array(text_df.inputFiles(), pa.string())})
    splits_df = checkpoint(
        indexed_df.groupBy("path", "split")
        .agg(*exprs("min(place) AS first_place", "count(*) AS size"))
        # Empty files have no splits but still need a file number.
        .union(
            text_df.sparkSession.createDataFrame(input_files).selectExpr(
                "path", "NULL", "NULL", "0"
            )
        )
        .selectExpr("*", f"{logical_file_sql('path')} AS source")
        .selectExpr(
            "source",
            "first_place",
            "size",
            f"sum(size) {file_window} - size AS lines_before",
            *(f"{key_expr} AS {name}" for name, key_expr in key_exprs.items()),
        )
    )
    join_condition = expr(
        f"""shiftright(place, {_ROW_INDEX_BITS}) = shiftright(first_place, {_ROW_INDEX_BITS})
            AND place - first_place BETWEEN 0 AND size - 1"""
    )
    lines_df = indexed_df.join(
        broadcast_if_small(splits_df), join_condition
    ).selectExpr(
        *key_exprs, "lines_before + place - first_place + 1 AS line_no", "line_text"
    )
    files_df = splits_df.groupBy(*key_exprs, "source").agg(
        expr("sum(size) AS line_count")
    )
    return TextFiles(lines_df, files_df)
