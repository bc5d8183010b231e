"""Full loads and exports, run from real files into a scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.jobs import dashboard, load_csv, load_dump, stage_csv
from shelfmark.reports.products import product_stats
from shelfmark.schemas import PRODUCT
from shelfmark.scratch import create_scratch_dir
from shelfmark.sources.archive import restore_dump, restore_staging
from shelfmark.sources.csv_files import scan_staging_csv, write_staging_csv
from shelfmark.sources.tables import STORED_NAMES, read_catalog


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dump into the six tables and return each product with its view_review counts."""
    scratch_dir = create_scratch_dir(spark, "load")
    dump_path = restore_dump(spark, data_dir, scratch_dir)
    warehouse = load_dump.load_catalog(spark, dump_path, f"{scratch_dir}/tables")
    return warehouse["product"].join(product_stats(warehouse), "id_product")


def load_catalog_one_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dump with single-pass semantics (no forward references) and return view_review."""
    scratch_dir = create_scratch_dir(spark, "load")
    dump_path = restore_dump(spark, data_dir, scratch_dir)
    options = load_dump.LoadOptions(similar="seen", link="child")
    warehouse = load_dump.load_catalog(
        spark, dump_path, f"{scratch_dir}/tables", options
    )
    return product_stats(warehouse)


def load_dump_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each dump file all-or-nothing and return its status and written row counts."""
    scratch_dir = create_scratch_dir(spark, "load")
    dump_path = restore_dump(spark, data_dir, scratch_dir)
    return load_dump.summarize_strict_load(
        load_dump.load_files_strictly(spark, dump_path, f"{scratch_dir}/tables")
    )


def dump_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dump, write the dashboard reports from the new tables and return their rows."""
    scratch_dir = create_scratch_dir(spark, "load")
    dump_path = restore_dump(spark, data_dir, scratch_dir)
    statuses = dashboard.load_dump_and_run_reports(
        spark, dump_path, f"{scratch_dir}/tables", f"{scratch_dir}/reports"
    )
    dashboard.raise_on_failure(statuses)
    return dashboard.read_dashboard(spark, f"{scratch_dir}/reports")


def stage_dump_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the dump as six CSV datasets and return their row, null and character counts."""
    scratch_dir = create_scratch_dir(spark, "stage")
    stage_csv.stage_dump(
        spark, restore_dump(spark, data_dir, scratch_dir), f"{scratch_dir}/staging"
    )
    return stage_csv.profile_files(scan_staging_csv(spark, f"{scratch_dir}/staging"))


def load_staging_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the staging CSVs and return loaded, ignored and rejected line counts per file."""
    scratch_dir = create_scratch_dir(spark, "load")
    staging_dir = restore_staging(spark, data_dir, scratch_dir)
    tables = load_csv.load_staging_csv(
        spark, staging_dir, f"{scratch_dir}/tables", allow_no_files=True
    )
    return tables["load_summary"]


def read_product_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the product staging files into typed rows, quarantining malformed lines."""
    scratch_dir = create_scratch_dir(spark, "read")
    staging_dir = restore_staging(spark, data_dir, scratch_dir, [PRODUCT])
    staged_products = load_csv.read_staged_table(
        spark, staging_dir, PRODUCT, f"{scratch_dir}/tables"
    )
    return staged_products.selectExpr("batch_no", *PRODUCT.columns)


def export_catalog_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the six stored tables as staging CSV, then read them back and profile each column."""
    scratch_dir = create_scratch_dir(spark, "export")
    write_staging_csv(read_catalog(spark, data_dir), scratch_dir)
    profile = stage_csv.profile_columns(scan_staging_csv(spark, scratch_dir))
    return profile.replace(STORED_NAMES, subset="table_name")
