"""Read tables from a warehouse or a plain data directory with one ``<name>.parquet`` per table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfmark.schemas import CATEGORIES, CUSTOMER, PRODUCT, REVIEW, TABLES
from shelfmark.sources.warehouse import Warehouse

SCHEMAS = {
    **{table.name: table.ddl for table in TABLES},
    "dump_lines": "file_no BIGINT, line_no BIGINT, line_text STRING",
    "csv_lines": "batch_no BIGINT, file_name STRING, line_no BIGINT, line_text STRING",
    "staged_product": f"row_no BIGINT, {PRODUCT.staging_ddl}",
    "staged_categories": f"row_no BIGINT, {CATEGORIES.staging_ddl}",
    "staged_review": f"row_no BIGINT, {REVIEW.staging_ddl}",
}

# Plain data directories are shared with other datasets, so the customer table is stored under a
# different name to avoid a collision.
STORED_NAMES = {CUSTOMER.name: "reviewer"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{STORED_NAMES.get(name, name)}.parquet"


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read the named tables with explicit schemas."""
    warehouse = Warehouse(spark, data_dir)
    if warehouse.version:
        return {name: warehouse[name] for name in names}
    return {
        name: spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
        for name in names
    }


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_tables(spark, data_dir, name)[name]


def read_catalog(spark: SparkSession, data_dir: str) -> Mapping[str, DataFrame]:
    """Return all tables in a warehouse, or the six catalog tables in a plain data directory."""
    warehouse = Warehouse(spark, data_dir)
    return warehouse or read_tables(spark, data_dir, *(table.name for table in TABLES))
