"""Ranking, row numbering and running aggregates that never sort a large group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from shelfmark.functions.sql import PRECEDING_ROWS_FRAME, exprs
from shelfmark.operators.joins import skew_join
from shelfmark.scratch import checkpoint

WINDOW_ROWS = 100_000

_CHUNK_LINES_PER_CORE = 2_048
_MIN_CHUNK_LINES = 2**14
_MAX_CHUNK_LINES = 2**21


def line_chunk_sql(spark: SparkSession) -> str:
    """Return the SQL expression that assigns each ``line_no`` to a ``chunk``.

    Order-dependent work runs within chunks and is then merged using one summary row per chunk.
    Chunk size grows with the cluster, up to about one file split, so even trillions of lines leave
    only about a million rows to merge. Results do not depend on the chunk size.
    """
    target_lines = _CHUNK_LINES_PER_CORE * spark.sparkContext.defaultParallelism
    return f"line_no DIV {min(max(target_lines, _MIN_CHUNK_LINES), _MAX_CHUNK_LINES)} AS chunk"


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, k: int
) -> DataFrame:
    """Return the first ``k`` rows per group by the SQL ``order_by``, with their rank as ``pos``.

    Spark also applies the limit before the shuffle, so each task emits at most ``k`` rows for
    even the largest group.
    """
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS pos"
    )
    return df.selectExpr("*", row_number_expr).filter(f"pos <= {k:d}")


def number_rows(
    df: DataFrame, order_by: Sequence[str | Column], name: str, after: int = 0
) -> DataFrame:
    """Assign consecutive row numbers in ``order_by`` order, starting at ``after + 1``.

    Rows are range-partitioned; a row's number is its position in its partition plus the sizes of
    all preceding partitions. The result stays sorted within and across partitions.
    """
    partitioned_df = _range_partition(df, order_by)
    offsets_df = (
        partitioned_df.groupBy("_range")
        .agg(*exprs("min(_place) AS first_place", "count(*) AS size"))
        .selectExpr(
            "_range", "sum(size) OVER (ORDER BY _range) - size - first_place AS _offset"
        )
    )
    joined_df = _join_range_summary(partitioned_df, offsets_df)
    return joined_df.selectExpr(
        f"_place + _offset + {after + 1} AS {name}", *df.columns
    )


def number_in_line_order(
    df: DataFrame, file_key: str, name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Number rows from 1 by their unique ``(file_key, line_no)``, restarting per ``within`` group.

    Line numbers bound the chunk size, so no sampling or checkpoint is needed: rows are numbered
    within their chunk and offset by the sizes of preceding chunks. ``df`` is read twice.
    """
    keys = list(dict.fromkeys([*within, file_key, "chunk"]))
    partition_clause = f"PARTITION BY {', '.join(within)}" if within else ""
    offset_expr = f"sum(count) OVER ({partition_clause} ORDER BY {file_key}, chunk) - count AS _before"
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY line_no) AS _place"
    )
    chunked_df = df.selectExpr("*", line_chunk_sql(df.sparkSession))
    return (
        chunked_df.selectExpr("*", row_number_expr)
        .join(
            chunked_df.groupBy(*keys).count().selectExpr(*keys, offset_expr),
            keys,
            "left",
        )
        .selectExpr(f"_before + _place AS {name}", *df.columns)
    )


def number_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    name: str,
    window_rows: int = WINDOW_ROWS,
) -> DataFrame:
    """Number each group's rows from 1 in ``order_by`` order, regardless of group size.

    Uses a window function if no group exceeds ``window_rows``. Otherwise all rows are numbered in
    one distributed sort, and each group's starting offset is subtracted.
    """
    df = checkpoint(df)
    if df.groupBy(*keys).count().filter(f"count > {window_rows}").isEmpty():
        row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"
        return df.selectExpr("*", f"CAST({row_number_expr} AS BIGINT) AS {name}")
    numbered_df = number_rows(df, [*keys, *order_by], "_number")
    group_starts_df = numbered_df.groupBy(*keys).agg(expr("min(_number) AS _start"))
    return skew_join(numbered_df, group_starts_df, keys, nulls_match=True).selectExpr(
        *df.columns, f"_number - _start + 1 AS {name}"
    )


def with_preceding_max(
    df: DataFrame, order_by: Sequence[str], column: str, name: str
) -> DataFrame:
    """Add ``name``, the maximum of ``column`` over all preceding rows in ``order_by`` order."""
    partitioned_df = _range_partition(df, order_by)
    preceding_max_df = (
        partitioned_df.groupBy("_range")
        .agg(expr(f"max({column}) AS top"))
        .selectExpr(
            "_range",
            f"max(top) OVER (ORDER BY _range {PRECEDING_ROWS_FRAME}) AS _carried",
        )
    )
    local_max_expr = f"max({column}) OVER (PARTITION BY _range ORDER BY _place {PRECEDING_ROWS_FRAME})"
    return _join_range_summary(partitioned_df, preceding_max_df).selectExpr(
        *df.columns, f"greatest(_carried, {local_max_expr}) AS {name}"
    )


def _range_partition(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    # Range bounds are sampled, so checkpoint to give every consumer the same partitioning.
    position_exprs = (
        "spark_partition_id() AS _range",
        "monotonically_increasing_id() AS _place",
    )
    return checkpoint(df.orderBy(*order_by).selectExpr("*", *position_exprs))


def _join_range_summary(partitioned_df: DataFrame, summary_df: DataFrame) -> DataFrame:
    # Safe to broadcast: the summary has one narrow row per shuffle partition at any data size.
    return partitioned_df.join(broadcast(summary_df), "_range")
