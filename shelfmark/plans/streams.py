"""Streaming jobs that process all available input in a data directory and return their output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators.frames import with_child_counts
from shelfmark.scratch import create_scratch_dir
from shelfmark.sources.archive import restore_dump
from shelfmark.sources.tables import read_table, read_tables, table_path
from shelfmark.sources.warehouse import Warehouse
from shelfmark.streaming import products, reviews
from shelfmark.streaming.feeds import read_dump_feed, read_feed


def stream_dump_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the dump as a stream and return each product with its source file and review count."""
    warehouse = _create_output_warehouse(spark)
    feed = read_dump_feed(
        spark, restore_dump(spark, data_dir, create_scratch_dir(spark, "landing"))
    )
    products.ingest_dumps(feed, warehouse).awaitTermination()
    return with_child_counts(
        warehouse["product"], "id_product", {"reviews": warehouse["review"]}
    )


def stream_latest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each product's latest crawled listing, occurrence count and best sales rank."""
    warehouse = _create_output_warehouse(spark)
    feed = _read_table_feed(spark, data_dir, "staged_product")
    products.track_latest_listings(feed, warehouse).awaitTermination()
    return products.LISTINGS.read(warehouse)


def stream_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored and streamed reviews per product and rank the top five products."""
    warehouse = _create_output_warehouse(spark)
    stored_tables = read_tables(spark, data_dir, "product", "review")
    reviews.keep_review_counts(
        _read_table_feed(spark, data_dir), warehouse, **stored_tables
    ).awaitTermination()
    return reviews.current_review_counts(warehouse)


def stream_validate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate incoming reviews and return the results from the accepted and quarantine tables."""
    warehouse = _create_output_warehouse(spark)
    stored_tables = read_tables(spark, data_dir, "product", "customer")
    reviews.validate_reviews(
        _read_table_feed(spark, data_dir), warehouse, **stored_tables
    ).awaitTermination()
    return reviews.verdicts(warehouse)


def stream_distinct_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming reviews and drop those that are already stored."""
    warehouse = _create_output_warehouse(spark)
    stored_reviews = read_table(spark, data_dir, "review")
    reviews.pass_distinct_reviews(
        _read_table_feed(spark, data_dir), warehouse, stored_reviews
    ).awaitTermination()
    return warehouse[reviews.DISTINCT_REVIEWS]


def stream_weekly_group_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean rating of incoming reviews per week and product group."""
    warehouse = _create_output_warehouse(spark)
    product = read_table(spark, data_dir, "product")
    reviews.keep_weekly_group_ratings(
        _read_table_feed(spark, data_dir), warehouse, product
    ).awaitTermination()
    return reviews.weekly_group_ratings(warehouse)


def stream_late_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews that arrive more than two weeks behind the stream's event time."""
    warehouse = _create_output_warehouse(spark)
    reviews.flag_late_reviews(
        _read_table_feed(spark, data_dir), warehouse
    ).awaitTermination()
    return warehouse[reviews.LATE_REVIEWS]


def stream_review_sprees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's reviews with a maximum gap of two days."""
    warehouse = _create_output_warehouse(spark)
    reviews.keep_review_sprees(
        _read_table_feed(spark, data_dir), warehouse
    ).awaitTermination()
    return reviews.REVIEW_SPREES.read(warehouse)


def _read_table_feed(
    spark: SparkSession, data_dir: str, table: str = "staged_review"
) -> DataFrame:
    return read_feed(spark, table_path(data_dir, table), table)


def _create_output_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_scratch_dir(spark, "stream"))
