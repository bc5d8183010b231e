"""Write a repaired copy of a catalog, with an audit log of every change."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from shelfmark.functions.sql import exprs
from shelfmark.operators.constraints import find_orphan_rows, flag_orphans
from shelfmark.operators.frames import count_by, repartition_for_fanout, union_all
from shelfmark.operators.hierarchy import find_ancestors
from shelfmark.operators.joins import broadcast_if_small, skew_join
from shelfmark.schemas import (
    CATEGORIES,
    CHILD_TABLES,
    CUSTOMER,
    PRODUCT,
    PRODUCT_CATEGORIES,
    TABLES,
    Table,
)
from shelfmark.scratch import save
from shelfmark.session import map_concurrently
from shelfmark.sources.warehouse import Warehouse

REPAIR_LOG_TABLE = "repairs"


def repair_catalog(tables: Mapping[str, DataFrame], target: Warehouse) -> DataFrame:
    """Publish the repaired tables to ``target`` and return ``(table_name, row_key, action)``.

    A category becomes a root ('rooted') if its parent is missing or it has the lowest id in a
    cycle. Links and reviews with a dangling foreign key are dropped as 'orphan', and reviews that
    duplicate an earlier one except for the id as 'repeat'; both are written in full to
    ``<table>_quarantine``. Missing links to the ancestors of a product's categories are 'added'.
    Nothing is published unless all foreign keys hold afterwards. The repair is idempotent.
    """
    categories = _repair_category_hierarchy(tables[CATEGORIES.name])
    validated = map_concurrently(
        target.spark, partial(_with_drop_reasons, tables), CHILD_TABLES
    )
    repaired = {name: tables[name] for name in (PRODUCT.name, CUSTOMER.name)}
    repaired[CATEGORIES.name] = categories.drop("rooted")
    repair_logs = [
        _build_repair_log(CATEGORIES, categories.filter("rooted"), "'rooted'")
    ]
    quarantined = {}
    for table, df in zip(CHILD_TABLES, validated):
        repaired[table.name] = df.filter("reason IS NULL").drop("reason")
        quarantined[f"{table.name}_quarantine"] = df.filter("reason IS NOT NULL")
        repair_logs.append(
            _build_repair_log(table, df.filter("reason IS NOT NULL"), "reason")
        )
    missing_links = _find_missing_ancestor_links(
        repaired[PRODUCT_CATEGORIES.name], categories
    )
    repaired[PRODUCT_CATEGORIES.name] = repaired[PRODUCT_CATEGORIES.name].unionByName(
        missing_links
    )
    repair_logs.append(_build_repair_log(PRODUCT_CATEGORIES, missing_links, "'added'"))

    with target.transaction() as transaction:
        written = transaction.replace(
            repaired | quarantined | {REPAIR_LOG_TABLE: union_all(repair_logs)}
        )
        _require_foreign_keys(written)
    return target[REPAIR_LOG_TABLE]


def _repair_category_hierarchy(categories: DataFrame) -> DataFrame:
    """Turn the categories into a forest, flagging those whose parent was cleared as ``rooted``."""
    nodes = _to_tree_nodes(categories)
    ancestors = find_ancestors(nodes)
    # A node is in a cycle if it is an ancestor of its parent. Its ancestors are then just the cycle.
    cycle_nodes = nodes.join(
        ancestors.toDF("parent", "node", "distance"), ["node", "parent"], "left_semi"
    )
    min_cycle_nodes = cycle_nodes.join(
        ancestors.filter("ancestor < node"), "node", "left_anti"
    )
    self_loops = nodes.filter("node = parent")
    cycle_breaks = min_cycle_nodes.union(self_loops).selectExpr(
        "node AS id_category", "true AS cut"
    )
    flagged = flag_orphans(categories, "id_category_father", categories, "id_category")
    return save(
        flagged.join(cycle_breaks, "id_category", "left")
        .selectExpr("*", "unknown_id_category_father OR cut IS NOT NULL AS rooted")
        .selectExpr(
            "id_category",
            "category_name",
            "IF(rooted, NULL, id_category_father) AS id_category_father",
            "rooted",
        )
    )


def _with_drop_reasons(tables: Mapping[str, DataFrame], table: Table) -> DataFrame:
    """Add a ``reason`` column that is non-null for rows to drop. Link tables are deduplicated.

    Violations are detected on distinct keys and row hashes. As long as there are few enough to
    broadcast, joining them back does not shuffle full rows.
    """
    source_df = tables[table.name]
    if table.serial:
        df = _flag_duplicates(source_df, table)
        reason_expr = "IF(repeats, 'repeat', NULL)"
    else:
        df = repartition_for_fanout(
            source_df, "id_product", size=source_df.count()
        ).distinct()
        reason_expr = "NULL"
    for fk in table.foreign_keys:
        child_keys = source_df.select(fk.column).dropna().distinct()
        parent_keys = (
            tables[fk.parent]
            .selectExpr(f"{fk.parent_column} AS {fk.column}")
            .distinct()
        )
        joined = child_keys.join(
            parent_keys.selectExpr("*", "true AS known"), fk.column, "left"
        )
        orphan_keys = joined.filter("known IS NULL").selectExpr(
            fk.column, f"true AS no_{fk.column}"
        )
        df = skew_join(df, broadcast_if_small(save(orphan_keys)), [fk.column], "left")
    is_orphan = " OR ".join(f"no_{fk.column}" for fk in table.foreign_keys)
    return save(
        df.selectExpr(
            *table.columns, f"IF({is_orphan}, 'orphan', {reason_expr}) AS reason"
        )
    )


def _flag_duplicates(df: DataFrame, table: Table) -> DataFrame:
    """Flag duplicates of a lower-id row in ``repeats``. Rows sharing a hash are compared in full."""
    hashed = df.selectExpr("*", f"xxhash64({', '.join(table.field_names)}) AS hash")
    duplicate_hashes = save(
        count_by(hashed, "hash", "copies").filter("copies > 1").select("hash")
    )
    hash_lookup = broadcast_if_small(
        duplicate_hashes.selectExpr("hash", "true AS suspect")
    )
    flagged = save(skew_join(hashed, hash_lookup, ["hash"], "left").drop("hash"))
    candidates = flagged.filter("suspect")
    first_ids = candidates.groupBy(table.field_names).agg(
        *exprs(f"min({table.serial}) AS original")
    )
    with_first_id = skew_join(
        candidates, first_ids, table.field_names, nulls_match=True
    )
    return union_all(
        [flagged.filter("suspect IS NULL"), with_first_id], pad=True
    ).selectExpr(*df.columns, f"{table.serial} > original AS repeats")


def _find_missing_ancestor_links(
    product_categories: DataFrame, categories: DataFrame
) -> DataFrame:
    """Find the ancestor links missing from ``product_categories``, each product within one task."""
    ancestors = find_ancestors(_to_tree_nodes(categories)).selectExpr(
        "node AS id_category_son", "ancestor"
    )
    self_links = categories.selectExpr(
        "id_category AS id_category_son", "id_category AS ancestor"
    )
    by_product = repartition_for_fanout(
        product_categories, "id_product", size=product_categories.count()
    )
    return save(
        skew_join(
            by_product,
            broadcast_if_small(ancestors.union(self_links)),
            ["id_category_son"],
        )
        .groupBy("id_product", "ancestor")
        .agg(*exprs("bool_or(ancestor = id_category_son) AS present"))
        .filter("NOT present")
        .selectExpr("id_product", "ancestor AS id_category_son")
    )


def _to_tree_nodes(categories: DataFrame) -> DataFrame:
    return categories.selectExpr("id_category AS node", "id_category_father AS parent")


def _build_repair_log(table: Table, df: DataFrame, action_expr: str) -> DataFrame:
    key_cols = ", ".join(table.primary_key or [table.serial])
    return df.selectExpr(
        f"'{table.name}' AS table_name",
        f"concat_ws(',', {key_cols}) AS row_key",
        f"{action_expr} AS action",
    )


def _require_foreign_keys(tables: Mapping[str, DataFrame]) -> None:
    def find_violations(table: Table):
        for fk in table.foreign_keys:
            child = tables[table.name].select(fk.column).distinct()
            parent = tables[fk.parent]
            orphans = find_orphan_rows(child, fk.column, parent, fk.parent_column)
            yield orphans.selectExpr(f"'{table.name}.{fk.column}' AS broken")

    violations = union_all(df for table in TABLES for df in find_violations(table))
    if fk_name := violations.selectExpr("min(broken)").first()[0]:
        raise RuntimeError(f"The repair was not published: {fk_name} still has orphans")
