"""Deduplication and conflict resolution for rows that share a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfmark.functions.sql import exprs
from shelfmark.operators.ordering import top_k_per_group


def deduplicate_by_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Keep the entire first row per key, sorted by the SQL ``order_by``. Nulls compare equal."""
    return top_k_per_group(df, keys, order_by, 1).drop("pos")


def select_rows_to_insert(
    existing_df: DataFrame, staged_df: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Return the first staged row of each new key, like ``INSERT ... ON CONFLICT DO NOTHING``."""
    return deduplicate_by_key(staged_df, keys, order_by).join(
        existing_df, list(keys), "left_anti"
    )


def deduplicate_unique_column(
    df: DataFrame,
    column: str,
    key: str,
    order_by: str,
    existing_df: DataFrame | None = None,
) -> DataFrame:
    """Drop rows whose ``column`` value already appears in ``existing_df`` or in an earlier row.

    Nulls never conflict: they are distinguished by the row's unique ``key``, which also avoids
    skew. Existing values are unioned in and sorted first, so one shuffle resolves all conflicts.
    """
    dedup_keys = [column, f"IF({column} IS NULL, {key}, NULL)"]
    if existing_df is None:
        return deduplicate_by_key(df, dedup_keys, order_by)
    existing_values_df = existing_df.filter(f"{column} IS NOT NULL").selectExpr(
        column, "true AS _held"
    )
    combined_df = df.unionByName(existing_values_df, allowMissingColumns=True)
    return (
        deduplicate_by_key(combined_df, dedup_keys, f"_held DESC, {order_by}")
        .filter("_held IS NULL")
        .drop("_held")
    )


def deduplicate_with_counts(
    df: DataFrame, columns: Sequence[str], order_column: str
) -> DataFrame:
    """Deduplicate on ``columns``, adding ``first_<order_column>`` and the row count ``copies``."""
    return df.groupBy(*columns).agg(
        *exprs(f"min({order_column}) AS first_{order_column}", "count(*) AS copies")
    )
