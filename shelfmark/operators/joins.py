"""Skew-tolerant joins and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from shelfmark.operators import frames
from shelfmark.scratch import save

BROADCAST_ROWS = 2_000_000


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup_df`` on the shared columns ``keys``.

    Adaptive execution splits a skewed partition only if both sides come directly from a shuffle
    and nothing downstream relies on the join's partitioning. That fails for the typical
    ``lookup_df``, an aggregate on the same keys. Joining on expressions equivalent to the keys
    forces dedicated shuffles, which can always be split.
    """
    if not nulls_match:
        lookup_df = lookup_df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    key_aliases = {key: f"_other_{key}" for key in keys}
    equality_template = (
        "{0} <=> {1}" if nulls_match else "greatest({0}, {0}) = greatest({1}, {1})"
    )
    join_condition = expr(
        " AND ".join(equality_template.format(*pair) for pair in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    frequencies: DataFrame | None = None,
    size: int | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Join a materialized ``df`` like ``skew_join``, keeping tasks to about ``TASK_ROWS`` rows.

    Adaptive execution sizes tasks by compressed bytes. For narrow rows that means millions per
    task, held twice if the task also aggregates them. This join counts rows instead and salts the
    hot keys. ``frequencies`` can supply the precomputed ``frequency`` of those keys. Given both
    that and the join's input row count ``size``, ``df`` is read once and need not be materialized.
    With ``distinct``, ``df`` is deduplicated with no extra shuffle, as equal rows share a salt.
    """
    size, rows_per_task = df.count() if size is None else size, frames.TASK_ROWS
    if size <= rows_per_task:
        return skew_join(df.distinct() if distinct else df, lookup_df, keys, how)
    if frequencies is None:
        frequencies = df.groupBy(*keys).agg(expr("count(*) AS frequency"))
    # Safe to broadcast: there is at most one row per join task.
    hot_keys_df = broadcast(
        save(
            frequencies.filter(f"frequency > {rows_per_task}").selectExpr(
                *keys, f"frequency DIV {rows_per_task} AS _last_lot"
            )
        )
    )

    def salt_and_repartition(side_df: DataFrame, salt_expr: str) -> DataFrame:
        with_max_salt_df = side_df.join(hot_keys_df, list(keys), "left").fillna(
            0, "_last_lot"
        )
        salted_df = with_max_salt_df.selectExpr(
            *side_df.columns, f"{salt_expr} AS _lot"
        )
        return frames.repartition_for_fanout(salted_df, *keys, "_lot", size=size)

    left_df = salt_and_repartition(
        df, f"pmod(xxhash64({', '.join(df.columns)}), _last_lot + 1)"
    )
    if distinct:
        left_df = left_df.distinct()
    right_df = salt_and_repartition(lookup_df, "explode(sequence(0L, _last_lot))")
    return left_df.join(right_df.hint("merge"), [*keys, "_lot"], how).drop("_lot")


def can_broadcast(row_count: int) -> bool:
    """Return whether a narrow table with ``row_count`` rows is small enough to broadcast."""
    return row_count <= BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Mark a narrow, materialized table for broadcast if it has at most ``BROADCAST_ROWS`` rows.

    The other side of the join then needs no shuffle. Larger tables fall back to a shuffle join.
    The rows are counted unless ``row_count`` is provided.
    """
    resolved_count = df.count() if row_count is None else row_count
    return broadcast(df) if can_broadcast(resolved_count) else df


class JoinBatch:
    """A materialized batch of rows to be joined with much larger tables."""

    def __init__(self, df: DataFrame):
        self.rows = df
        self._is_small = can_broadcast(df.count())

    def narrow(
        self, df: DataFrame, keys: Sequence[str], own: Sequence[str] = ()
    ) -> DataFrame:
        """Prefilter ``df`` to a superset of the rows whose ``keys`` occur in this batch.

        ``own`` names the batch's key columns and defaults to ``keys``. A small batch broadcasts
        its key hashes, so the join scans the table but shuffles only the few rows that can match.
        For a large batch, ``df`` is returned unfiltered.
        """
        if not self._is_small:
            return df
        key_hashes_df = broadcast(
            self.rows.selectExpr(f"xxhash64({', '.join(own or keys)}) AS _hash")
        )
        return df.join(
            key_hashes_df, expr(f"xxhash64({', '.join(keys)}) = _hash"), "left_semi"
        )
