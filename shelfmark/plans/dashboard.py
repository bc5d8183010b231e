"""Queries for the dashboard, the statistics view and their underlying counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.dump import normalize
from shelfmark.jobs import dashboard
from shelfmark.reports import products
from shelfmark.scratch import create_scratch_dir
from shelfmark.sources.tables import read_table, read_tables

EXAMPLE_ASIN = "0473951586"


def run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard's three reports as CSV and return the written rows."""
    output_dir = create_scratch_dir(spark, "reports")
    tables = read_tables(spark, data_dir, "product", "review")
    dashboard.raise_on_failure(dashboard.run_reports(spark, tables, output_dir))
    return dashboard.read_dashboard(spark, output_dir)


def count_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all products, including discontinued ones."""
    return products.count_products(read_table(spark, data_dir, "product"))


def count_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loaded reviews."""
    return products.count_reviews(read_table(spark, data_dir, "review"))


def top_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five products with the most loaded reviews."""
    return products.top_reviewed_products(
        **read_tables(spark, data_dir, "product", "review")
    )


def product_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's title and number of loaded reviews."""
    return products.product_review_counts(
        **read_tables(spark, data_dir, "product", "review")
    )


def export_review_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all products ranked by loaded review count as CSV and return the written rows."""
    tables = read_tables(spark, data_dir, "product", "review")
    return dashboard.export_review_ranking(
        **tables, output_dir=create_scratch_dir(spark, "reports")
    )


def product_stats_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's review, similar-item and category counts.

    The result is also registered as the SQL view ``view_review``.
    """
    return products.register_stats_view(
        read_tables(spark, data_dir, *products.STATS_TABLES)
    )


def product_by_asin(
    spark: SparkSession, data_dir: str, asin: str = EXAMPLE_ASIN
) -> DataFrame:
    """Look up a product by ASIN, with its review, similar-item and category counts."""
    return products.product_by_asin(
        asin, **read_tables(spark, data_dir, *products.STATS_TABLES)
    )


def reviews_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loaded reviews for each product id that has at least one."""
    return products.reviews_per_product(read_table(spark, data_dir, "review"))


def categories_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the categories, including ancestors, for each product that has at least one."""
    return products.categories_per_product(
        read_table(spark, data_dir, "product_categories")
    )


def similar_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored similar items for each product."""
    return products.similar_per_product(read_table(spark, data_dir, "product_similar"))


def distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the customer table from the distinct authors of the stored reviews."""
    return normalize.distinct_customers(read_table(spark, data_dir, "review"))
