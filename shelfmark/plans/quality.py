"""Data quality checks for staging files, staged rows and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark import staging
from shelfmark.reports import integrity, products, reviews
from shelfmark.sources.tables import read_catalog, read_table, read_tables


def check_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed staging lines and fields that violate their type or length limit."""
    return staging.find_type_violations(read_table(spark, data_dir, "csv_lines"))


def check_csv_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staging lines that violate a primary key or the unique constraint on ASINs."""
    return staging.find_staging_key_violations(read_table(spark, data_dir, "csv_lines"))


def check_csv_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staging lines that reference a missing product, ASIN, category or customer."""
    return staging.find_foreign_key_violations(read_table(spark, data_dir, "csv_lines"))


def audit_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that violate each key, foreign key and length constraint."""
    return integrity.audit_catalog(read_catalog(spark, data_dir))


def distinct_staged_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the staged products and count conflicting versions per id."""
    return products.product_versions(read_table(spark, data_dir, "staged_product"))


def reconcile_review_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's declared review count and average rating with its loaded reviews."""
    return products.reconcile_review_totals(
        **read_tables(spark, data_dir, "product", "review")
    )


def repeated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate reviews and match each to its original."""
    return reviews.find_duplicate_reviews(read_table(spark, data_dir, "review"))
