"""Helpers for combining, filtering and counting DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfmark.functions.sql import zero_if_null

SEQUENCE_BLOCK_SIZE = 4_096

# Target number of narrow rows for a single task to sort or aggregate.
TASK_ROWS = 500_000


def union_all(dfs: Iterable[DataFrame], pad: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``pad``, missing columns are filled with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=pad), dfs
    )


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter on expensive derived columns without recomputing them.

    Predicate pushdown moves a plain filter below the projections that parse a line, duplicating
    the parsing for every column reference. A filter on a generator's output is not pushed down.
    """
    flagged_df = df.selectExpr("*", f"explode(array({condition})) AS _keep")
    return flagged_df.filter("_keep").drop("_keep")


def count_by(df: DataFrame, key: str, name: str) -> DataFrame:
    """Return the row count for each value of ``key`` in a column called ``name``."""
    return df.groupBy(key).agg(expr(f"count(*) AS {name}"))


def with_child_counts(
    parents: DataFrame, key: str, children: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a column per entry of ``children`` counting its rows for each parent ``key``, 0 if none.

    Children are aggregated before the join to avoid fan-out and skew.
    """
    joined_df = parents
    for name, child_df in children.items():
        joined_df = joined_df.join(count_by(child_df, key, name), key, "left")
    return joined_df.selectExpr(*parents.columns, *zero_if_null(*children))


def repartition_for_fanout(
    df: DataFrame, *keys: str, size: int | None = None
) -> DataFrame:
    """Repartition by ``keys`` across the whole cluster before a step that multiplies rows.

    Adaptive execution sizes tasks by their input and would give such a step too few partitions.
    If the step's row count ``size`` is known, it gets at least one task per ``TASK_ROWS`` rows.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_partitions = shuffle_partitions if size is None else size // TASK_ROWS + 1
    return df.repartition(
        max(target_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def explode_sequence(df: DataFrame, stop_expr: str, name: str) -> DataFrame:
    """Repeat each row for every integer from 1 to ``stop_expr`` inclusive, in column ``name``.

    The SQL ``stop_expr`` must evaluate to at least 1. Long sequences are first split into blocks,
    which are distributed across the cluster.
    """
    blocks_df = df.selectExpr(
        "*", f"explode(sequence(1L, {stop_expr}, {SEQUENCE_BLOCK_SIZE})) AS _first"
    )
    sequence_expr = f"explode(sequence(_first, least(_first + {SEQUENCE_BLOCK_SIZE - 1}, {stop_expr}))) AS {name}"
    return repartition_for_fanout(blocks_df, *blocks_df.columns).selectExpr(
        *df.columns, sequence_expr
    )
