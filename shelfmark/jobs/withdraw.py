"""Archive and remove a product group from a catalog, cascading to dependent rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from shelfmark.functions.sql import exprs
from shelfmark.operators.frames import union_all
from shelfmark.operators.joins import broadcast_if_small, skew_join
from shelfmark.schemas import TABLES
from shelfmark.scratch import save
from shelfmark.sources.warehouse import Warehouse


def withdraw_group(
    tables: Mapping[str, DataFrame], group: str, target: Warehouse
) -> None:
    """Publish the remaining rows to ``target`` and append the removed rows to ``<table>_archive``.

    Removes the group's products with their links and reviews, links to ASINs used only by those
    products, and customers who reviewed only those products. A single transaction applies the
    changes and records the group, so retrying after any failure neither loses nor duplicates rows.
    ``target`` may be the source catalog.
    """
    idempotency_key = f"withdrawal of {group}"
    if target.has_applied("product", idempotency_key) and not _has_group(
        target["product"], group
    ):
        return
    products = tables["product"].withColumn("goes", col("prod_group").eqNullSafe(group))
    removed_ids = _materialize_keys(products.filter("goes").select("id_product"))
    removed_asins = _find_exclusive_keys(products, "asin").toDF("asin_similar")
    reviews = _flag_for_removal(tables["review"], removed_ids)
    removed_customers = _find_exclusive_keys(reviews, "customer").toDF("id_customer")
    flagged_tables = {
        "product": products,
        "categories": _flag_for_removal(tables["categories"]),
        "customer": _flag_for_removal(tables["customer"], removed_customers),
        "product_categories": _flag_for_removal(
            tables["product_categories"], removed_ids
        ),
        "product_similar": _flag_for_removal(
            tables["product_similar"], removed_ids, removed_asins
        ),
        "review": reviews,
    }
    with target.transaction() as transaction:
        transaction.append(
            {
                f"{name}_archive": df.filter("goes").drop("goes")
                for name, df in flagged_tables.items()
            }
        )
        transaction.replace(
            {
                name: df.filter("NOT goes").drop("goes")
                for name, df in flagged_tables.items()
            }
        )
        transaction.mark_applied("product", idempotency_key)


def summarize_withdrawal(target: Warehouse) -> DataFrame:
    """Return ``(table_name, kept, archived)`` row counts from the written tables."""

    def count_rows(name: str) -> DataFrame:
        retained = target[name].selectExpr("true AS stays")
        return retained.union(target[f"{name}_archive"].selectExpr("false")).selectExpr(
            f"'{name}' AS table_name",
            "count_if(stays) AS kept",
            "count_if(NOT stays) AS archived",
        )

    return union_all(count_rows(table.name) for table in TABLES)


def _has_group(products: DataFrame, group: str) -> bool:
    return not products.filter(col("prod_group") == group).isEmpty()


def _find_exclusive_keys(df: DataFrame, column: str) -> DataFrame:
    flagged_keys = df.groupBy(column).agg(*exprs("bool_and(goes) AS goes"))
    return _materialize_keys(flagged_keys.filter("goes").select(column))


def _materialize_keys(keys: DataFrame) -> DataFrame:
    return broadcast_if_small(save(keys))


def _flag_for_removal(df: DataFrame, *key_dfs: DataFrame) -> DataFrame:
    """Add a ``goes`` flag for rows matching any of ``key_dfs``, each one column of distinct keys."""
    df = df.selectExpr("*", "false AS goes")
    for keys in key_dfs:
        joined = skew_join(
            df, keys.selectExpr("*", "true AS found"), keys.columns, "left"
        )
        df = joined.withColumn("goes", expr("goes OR found IS NOT NULL")).drop("found")
    return df
