"""Maintenance jobs for a stored catalog, each writing to a scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.jobs import history, publish, repair, withdraw
from shelfmark.scratch import create_scratch_dir
from shelfmark.sources.tables import STORED_NAMES, read_catalog, read_table
from shelfmark.sources.warehouse import Warehouse


def repair_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a repaired catalog; report categories made roots and rows added or dropped."""
    target = Warehouse(spark, create_scratch_dir(spark, "repair"))
    return repair.repair_catalog(read_catalog(spark, data_dir), target)


def withdraw_product_group(
    spark: SparkSession, data_dir: str, group: str = "Video"
) -> DataFrame:
    """Copy the catalog without ``group`` and return retained and archived row counts per table."""
    target = Warehouse(spark, create_scratch_dir(spark, "withdrawal"))
    withdraw.withdraw_group(read_catalog(spark, data_dir), group, target)
    return withdraw.summarize_withdrawal(target).replace(
        STORED_NAMES, subset="table_name"
    )


def product_listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each listing's version history from the stored product and its staged re-crawls."""
    warehouse = Warehouse(spark, create_scratch_dir(spark, "history"))
    history.initialize_history(warehouse, read_table(spark, data_dir, "product"))
    history.update_history(warehouse, read_table(spark, data_dir, "staged_product"))
    return history.read_history(warehouse)


def publish_product_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalog as JSON pages, then read them back and summarize each page."""
    scratch_dir = create_scratch_dir(spark, "pages")
    publish.publish_pages(read_catalog(spark, data_dir), scratch_dir)
    return publish.summarize_pages(publish.read_pages(spark, scratch_dir))
