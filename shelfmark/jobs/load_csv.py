"""Bulk-load staging CSV files into the six catalog tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shelfmark.dump.normalize import assign_review_ids
from shelfmark.functions.sql import exprs
from shelfmark.jobs.load_dump import LoadValidationError
from shelfmark.operators.conflicts import deduplicate_unique_column, deduplicate_by_key
from shelfmark.operators.constraints import FAULT_MESSAGE_SQL, flag_orphans
from shelfmark.operators.frames import union_all
from shelfmark.operators.hierarchy import find_orphaned_nodes
from shelfmark.reports.products import register_stats_view
from shelfmark.schemas import CHILD_TABLES, PARENT_TABLES, TABLES, ForeignKey, Table
from shelfmark.scratch import checkpoint, temporary_folder
from shelfmark.session import map_concurrently
from shelfmark.sources.text_files import read_staging
from shelfmark.sources.warehouse import Warehouse, create_warehouse
from shelfmark.staging import LINE_KEY, LOAD_ORDER, parse_lines

_IS_VALID = "reason IS NULL"


def reset_tables(spark: SparkSession, warehouse_dir: str) -> Warehouse:
    """Recreate the six tables empty with their fixed schemas, and refresh ``view_review``."""
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.transaction() as transaction:
        transaction.reset({table.name: table.ddl for table in TABLES})
    register_stats_view(warehouse)
    return warehouse


def read_staged_table(
    spark: SparkSession, staging_dir: str, table: Table, warehouse_dir: str
) -> DataFrame:
    """Parse one table's staging files into typed rows, without validating keys or lengths.

    Malformed lines overwrite the warehouse table ``unreadable_<table>``, each with its reason.
    """
    with temporary_folder(spark, "staging") as temp_dir:
        parsed = checkpoint(
            parse_lines(read_staging(spark, staging_dir, temp_dir).lines, table)
        )
    malformed = parsed.filter("NOT readable").selectExpr(
        *LINE_KEY, f"{FAULT_MESSAGE_SQL} AS reason", "line_text"
    )
    create_warehouse(spark, warehouse_dir, {f"unreadable_{table.name}": malformed})
    return parsed.filter("readable").selectExpr(*LINE_KEY, *table.field_names)


def load_staging_csv(
    spark: SparkSession,
    staging_dir: str,
    warehouse_dir: str,
    allow_no_files: bool = False,
) -> Warehouse:
    """Overwrite the six tables with the rows of all staging batches under ``staging_dir``.

    Valid rows are deduplicated by primary key, keeping the first. Lines that are malformed, fail
    type checks, reuse an earlier product's ASIN or violate a foreign key go to ``csv_quarantine``
    with a reason. ``load_summary`` accounts for every line. Parent tables are written before child
    tables, and all tables are published in one transaction.

    A directory with no staging files is probably the wrong path, so it raises by default.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    with temporary_folder(
        spark, "staging"
    ) as temp_dir, warehouse.transaction() as transaction:
        lines, files = read_staging(spark, staging_dir, temp_dir)
        if not allow_no_files and files.filter("file_name != ''").isEmpty():
            file_names = ", ".join(table.csv_name for table in TABLES)
            raise LoadValidationError(
                f"Nothing was loaded: {staging_dir} holds none of {file_names}"
            )
        written_tables, rejected_dfs = {}, []
        for tables in (PARENT_TABLES, CHILD_TABLES):
            validated_dfs = map_concurrently(
                spark, partial(_validate_table, lines, written_tables), tables
            )
            rejected_dfs += [df.filter(f"NOT {_IS_VALID}") for df in validated_dfs]
            written_tables |= transaction.replace(
                {
                    table.name: _select_valid_rows(df, table)
                    for table, df in zip(tables, validated_dfs)
                }
            )
        quarantine = union_all(
            df.selectExpr(*LINE_KEY, "reason", "line_text") for df in rejected_dfs
        )
        transaction.replace(
            {
                "csv_quarantine": quarantine,
                "load_summary": _build_load_summary(files, written_tables, quarantine),
            }
        )
    register_stats_view(warehouse)
    return warehouse


def _validate_table(
    lines: DataFrame, parents: Mapping[str, DataFrame], table: Table
) -> DataFrame:
    """Parse, deduplicate and validate a table's lines, setting ``reason`` on rejected rows."""
    df = parse_lines(lines, table).selectExpr(
        *LINE_KEY, "line_text", *table.field_names, f"{FAULT_MESSAGE_SQL} AS reason"
    )
    if table.primary_key:
        df = _reject_where(
            df, " OR ".join(f"{key} IS NULL" for key in table.primary_key), "null key"
        )
        rejected_row_key = f"IF({_IS_VALID}, NULL, struct({LOAD_ORDER}))"
        df = deduplicate_by_key(df, [*table.primary_key, rejected_row_key], LOAD_ORDER)
    for column in table.unique:
        df = _reject_unique_violations(checkpoint(df), column, *table.primary_key)
    for foreign_key in table.foreign_keys:
        if foreign_key.parent == table.name:
            df = checkpoint(df)
            parent_df = _drop_orphaned_subtrees(df.filter(_IS_VALID), foreign_key)
        else:
            parent_df = parents[foreign_key.parent]
        flagged = flag_orphans(
            df, foreign_key.column, parent_df, foreign_key.parent_column
        )
        df = _reject_where(
            flagged,
            f"unknown_{foreign_key.column}",
            f"{foreign_key.column} not in {foreign_key.parent}",
        )
    return checkpoint(df)


def _reject_where(df: DataFrame, condition: str, reason: str) -> DataFrame:
    return df.withColumn(
        "reason", expr(f"coalesce(reason, IF({condition}, '{reason}', NULL))")
    )


def _reject_unique_violations(
    df: DataFrame, column: str, primary_key: str
) -> DataFrame:
    deduplicated = deduplicate_unique_column(
        df.filter(_IS_VALID), column, primary_key, LOAD_ORDER
    )
    flagged = flag_orphans(df, primary_key, deduplicated, primary_key)
    return _reject_where(
        flagged, f"unknown_{primary_key}", f"{column} belongs to an earlier row"
    )


def _drop_orphaned_subtrees(valid_df: DataFrame, foreign_key: ForeignKey) -> DataFrame:
    orphaned = find_orphaned_nodes(
        valid_df.selectExpr(
            f"{foreign_key.parent_column} AS node", f"{foreign_key.column} AS parent"
        )
    )
    return valid_df.join(
        orphaned.toDF(foreign_key.parent_column), foreign_key.parent_column, "left_anti"
    )


def _select_valid_rows(df: DataFrame, table: Table) -> DataFrame:
    valid_df = df.filter(_IS_VALID)
    if table.serial:
        return assign_review_ids(valid_df, file_key="batch_no")
    return valid_df.selectExpr(*table.columns)


def _build_load_summary(
    files: DataFrame, written_tables: Mapping[str, DataFrame], rejected_df: DataFrame
) -> DataFrame:
    """Count loaded, ignored and rejected lines for all six file names, even if no batch has one."""
    file_names = ", ".join(f"'{table.csv_name}'" for table in TABLES)
    count_dfs = [
        files.sparkSession.sql(f"SELECT explode(array({file_names})) AS file_name"),
        files.filter(f"file_name IN ({file_names})").select("file_name", "line_count"),
        rejected_df.selectExpr("file_name", "1 AS rejected"),
        *(
            written_tables[table.name].selectExpr(
                f"'{table.csv_name}' AS file_name", "1 AS loaded"
            )
            for table in TABLES
        ),
    ]
    sum_exprs = (
        f"coalesce(sum({name}), 0) AS {name}"
        for name in ("line_count", "loaded", "rejected")
    )
    totals = union_all(count_dfs, pad=True).groupBy("file_name").agg(*exprs(*sum_exprs))
    return totals.selectExpr(
        "file_name",
        "line_count",
        "loaded",
        "line_count - loaded - rejected AS ignored",
        "rejected",
    )
