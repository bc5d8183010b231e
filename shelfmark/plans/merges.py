"""Incremental loads, each run against a scratch copy of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.jobs import merge
from shelfmark.operators.frames import with_child_counts
from shelfmark.reports.products import product_stats
from shelfmark.schemas import CATEGORIES, CUSTOMER, PRODUCT, REVIEW, TABLES, Table
from shelfmark.scratch import create_scratch_dir
from shelfmark.sources.archive import restore_dump
from shelfmark.sources.tables import read_table, read_tables
from shelfmark.sources.warehouse import Warehouse, create_warehouse


def merge_staged_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the staged products that have no key conflicts and return the product table."""
    warehouse = _copy_to_scratch_warehouse(spark, data_dir, PRODUCT)
    inserted = merge.merge_products(
        warehouse, read_table(spark, data_dir, "staged_product")
    )
    return _flag_inserted_rows(warehouse, PRODUCT, inserted)


def merge_staged_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the staged categories that are not orphaned and return the category table."""
    warehouse = _copy_to_scratch_warehouse(spark, data_dir, CATEGORIES)
    inserted = merge.merge_categories(
        warehouse, read_table(spark, data_dir, "staged_categories")
    )
    return _flag_inserted_rows(warehouse, CATEGORIES, inserted)


def merge_staged_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the new customers found in staged reviews and return the customer table."""
    warehouse = _copy_to_scratch_warehouse(spark, data_dir, CUSTOMER)
    inserted = merge.merge_customers(
        warehouse, read_table(spark, data_dir, "staged_review")
    )
    return _flag_inserted_rows(warehouse, CUSTOMER, inserted)


def append_staged_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged reviews that pass validation and return them with their new ids."""
    warehouse = _copy_to_scratch_warehouse(spark, data_dir, PRODUCT, REVIEW)
    staged_reviews = read_table(spark, data_dir, "staged_review")
    return merge.append_reviews(warehouse, staged_reviews, batch_name="staged_review")


def merge_dump_into_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the dump and return each product with its existing and added review counts."""
    warehouse = _copy_to_scratch_warehouse(spark, data_dir, PRODUCT, REVIEW)
    reviews_before = warehouse[REVIEW.name]
    inserted = merge.merge_dump(
        warehouse, restore_dump(spark, data_dir, create_scratch_dir(spark, "crawl"))
    )
    merged = _flag_inserted_rows(warehouse, PRODUCT, inserted[PRODUCT.name])
    child_tables = {
        "reviews_before": reviews_before,
        "reviews_added": inserted[REVIEW.name],
    }
    return with_child_counts(
        merged.selectExpr("id_product", "title", "inserted"), "id_product", child_tables
    )


def merge_dump_into_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the dump into all six tables, including categories and links; return view_review."""
    warehouse = _copy_to_scratch_warehouse(spark, data_dir, *TABLES)
    merge.merge_dump(
        warehouse, restore_dump(spark, data_dir, create_scratch_dir(spark, "crawl"))
    )
    return product_stats(warehouse)


def _copy_to_scratch_warehouse(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Warehouse:
    stored_tables = read_tables(spark, data_dir, *(table.name for table in tables))
    return create_warehouse(spark, create_scratch_dir(spark, "merge"), stored_tables)


def _flag_inserted_rows(
    warehouse: Warehouse, table: Table, inserted: DataFrame
) -> DataFrame:
    inserted_keys = inserted.selectExpr(*table.primary_key, "true AS added")
    merged = warehouse[table.name].join(inserted_keys, list(table.primary_key), "left")
    return merged.selectExpr(*table.columns, "added IS NOT NULL AS inserted")
