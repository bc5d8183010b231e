"""Write the six staging CSV datasets from a dump, and profile their contents."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfmark.dump import audit, normalize
from shelfmark.dump.records import HAS_ID, ParsedDump
from shelfmark.functions.sql import exprs
from shelfmark.jobs.load_dump import parse_dump_files
from shelfmark.operators.frames import union_all
from shelfmark.schemas import CATEGORIES, TABLES, Field, Table
from shelfmark.sources.csv_files import export_report_csv, write_staging_csv

PROBLEMS_REPORT = "staging_problems"


def stage_dump(spark: SparkSession, dump_path: str, staging_dir: str) -> None:
    """Split a dump into the six staging datasets, deferring key and length checks to the bulk load.

    Records without a parseable id are skipped and unparseable values become null. Both are listed,
    with their source location, in the ``staging_problems`` report next to the datasets.
    """
    dump, _ = parse_dump_files(spark, dump_path)
    write_staging_csv(
        _build_staging_tables(dump.apply(lambda df: df.filter(HAS_ID))), staging_dir
    )
    effect_expr = (
        "IF(field = 'id_product', 'record skipped', 'value dropped') AS effect"
    )
    problems = (
        audit.faults(dump)
        .filter("field = 'id_product' OR problem = 'unreadable'")
        .selectExpr("*", effect_expr)
        .hint("rebalance")
    )
    export_report_csv(problems, PROBLEMS_REPORT, staging_dir)


def profile_files(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, null count and total text length of each staging file."""

    def profile_table(table: Table) -> DataFrame:
        null_count_expr = " + ".join(
            f"count_if({name} IS NULL)" for name in table.field_names
        )
        total_chars_expr = " + ".join(
            f"coalesce({_char_count_expr(field)}, 0)" for field in table.fields
        )
        return tables[table.name].selectExpr(
            f"'{table.csv_name}' AS file_name",
            "count(*) AS row_count",
            f"{null_count_expr} AS null_fields",
            f"{total_chars_expr} AS text_chars",
        )

    return union_all(map(profile_table, TABLES))


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and distinct counts per staging column, plus total length for text columns.

    Compare the profiles of the stored tables and their export to check for data loss.
    """

    def profile_table(table: Table) -> DataFrame:
        stat_exprs = (
            f"""struct('{field.name}' AS column_name, count(*) AS row_count,
                       count(*) - count({field.name}) AS null_count,
                       count(DISTINCT {field.name}) AS distinct_count,
                       {_char_count_expr(field)} AS text_chars)"""
            for field in table.fields
        )
        column_stats = tables[table.name].agg(
            *exprs(f"array({', '.join(stat_exprs)}) AS columns")
        )
        return column_stats.selectExpr(
            f"'{table.name}' AS table_name", "inline(columns)"
        )

    return union_all(map(profile_table, TABLES))


def _build_staging_tables(dump: ParsedDump) -> dict[str, DataFrame]:
    edges = normalize.build_category_edges(dump.paths).withColumnRenamed(
        "id_linked", "id_category_father"
    )
    nodes = normalize.explode_category_nodes(dump.paths)
    candidate_links = normalize.explode_similar(dump.records)
    return {
        "product": dump.records,
        "categories": edges.selectExpr(*CATEGORIES.columns).distinct(),
        "customer": normalize.distinct_customers(dump.reviews),
        "product_categories": normalize.link_product_categories(nodes),
        "product_similar": normalize.similar_in_catalog(candidate_links, dump.records),
        "review": dump.reviews,
    }


def _char_count_expr(field: Field) -> str:
    if field.type == "STRING":
        return f"coalesce(sum(length({field.name})), 0)"
    return "CAST(NULL AS BIGINT)"
