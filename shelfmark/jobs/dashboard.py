"""Run named reports over the catalog tables and save each as CSV."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfmark.functions.sql import ddl
from shelfmark.jobs.load_dump import LoadOptions, load_catalog
from shelfmark.operators.frames import union_all
from shelfmark.reports import products
from shelfmark.session import map_concurrently
from shelfmark.sources.csv_files import export_report_csv, read_report_csv

log = logging.getLogger(__name__)

Tables = Mapping[str, DataFrame]

# Either a function of the tables, or a SQL query over the tables and view_review.
Report = Callable[[Tables], DataFrame] | str

# Downstream consumers expect the three dashboard reports under these file names.
PRODUCT_COUNT_REPORT = "01_contagem_total_produtos"
TOP_REVIEWED_REPORT = "02_top_5_produtos_com_mais_reviews"
REVIEW_COUNT_REPORT = "03_quantidade_de_review"

DASHBOARD_REPORTS: Mapping[str, Report] = {
    PRODUCT_COUNT_REPORT: lambda tables: products.count_products(tables["product"]),
    TOP_REVIEWED_REPORT: lambda tables: products.top_reviewed_products(
        tables["product"], tables["review"]
    ),
    REVIEW_COUNT_REPORT: lambda tables: products.count_reviews(tables["review"]),
}

REVIEW_RANKING_REPORT = "review_ranking"


class ReportStatus(NamedTuple):
    """The result of a report run: the saved row count, or the error message on failure."""

    report: str
    row_count: int | None
    error: str | None


def register_views(tables: Tables) -> None:
    """Register each table as a temp view, plus ``view_review`` if its source tables are present."""
    for name in tables:
        tables[name].createOrReplaceTempView(name)
    if all(name in tables for name in products.STATS_TABLES):
        products.register_stats_view(tables)


def run_reports(
    spark: SparkSession,
    tables: Tables,
    output_dir: str,
    reports: Mapping[str, Report] = DASHBOARD_REPORTS,
) -> list[ReportStatus]:
    """Save each report as ``<output_dir>/<name>.csv``. A failed report doesn't stop the others."""
    if any(isinstance(report, str) for report in reports.values()):
        register_views(tables)

    def run_report(name: str) -> ReportStatus:
        report = reports[name]
        try:
            report_df = spark.sql(report) if isinstance(report, str) else report(tables)
            export_report_csv(report_df, name, output_dir)
            saved_df = read_report_csv(spark, name, output_dir, ddl(report_df))
            return ReportStatus(name, saved_df.count(), None)
        except Exception as error:
            log.error("Report %s failed: %s", name, error)
            return ReportStatus(name, None, str(error))

    return map_concurrently(spark, run_report, reports)


def raise_on_failure(statuses: Iterable[ReportStatus]) -> None:
    """Raise if any report failed, for callers that need all of them to succeed."""
    errors = [
        f"{status.report}: {status.error}"
        for status in statuses
        if status.error is not None
    ]
    if errors:
        raise RuntimeError("Some reports failed:\n" + "\n".join(errors))


def load_dump_and_run_reports(
    spark: SparkSession,
    dump_path: str,
    warehouse_dir: str,
    output_dir: str,
    options: LoadOptions = LoadOptions(),
) -> list[ReportStatus]:
    """Load a dump, then run the dashboard reports once all its tables are published."""
    return run_reports(
        spark, load_catalog(spark, dump_path, warehouse_dir, options), output_dir
    )


def read_dashboard(spark: SparkSession, output_dir: str) -> DataFrame:
    """Union the three saved reports as ``(report, pos, id_product, title, quantity)``."""

    def read_count_report(name: str, count_col: str) -> DataFrame:
        return read_report_csv(
            spark, name, output_dir, f"{count_col} BIGINT"
        ).selectExpr(
            f"'{name}' AS report",
            "1 AS pos",
            "CAST(NULL AS BIGINT) AS id_product",
            "CAST(NULL AS STRING) AS title",
            f"{count_col} AS quantity",
        )

    schema = "id_product BIGINT, title STRING, quantidade_reviews BIGINT"
    top_reviewed = (
        read_report_csv(spark, TOP_REVIEWED_REPORT, output_dir, schema)
        .selectExpr(
            "*", "monotonically_increasing_id() AS place", "_metadata.file_name AS part"
        )
        .selectExpr(
            f"'{TOP_REVIEWED_REPORT}' AS report",
            "row_number() OVER (ORDER BY part, place) AS pos",
            "id_product",
            "title",
            "quantidade_reviews AS quantity",
        )
    )
    return union_all(
        [
            read_count_report(PRODUCT_COUNT_REPORT, "total_de_produtos"),
            top_reviewed,
            read_count_report(REVIEW_COUNT_REPORT, "count"),
        ]
    )


def export_review_ranking(
    product: DataFrame, review: DataFrame, output_dir: str
) -> DataFrame:
    """Export all products to a CSV report, most reviewed first, and return the saved report."""
    ranking = products.review_ranking(product, review)
    export_report_csv(
        ranking.sortWithinPartitions("pos"), REVIEW_RANKING_REPORT, output_dir
    )
    return read_report_csv(
        product.sparkSession, REVIEW_RANKING_REPORT, output_dir, ddl(ranking)
    )
