"""Read and write CSV in the SQL bulk-load dialect: UTF-8, doubled quotes, nulls as empty fields.

Each dataset is a directory of part files, allowing parallel reads and writes. On overwrite, the
previous version stays readable until the new one is complete, then is archived under ``_versions``.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfmark.functions.csv import to_csv_value, format_single_field_line
from shelfmark.schemas import TABLES, Table
from shelfmark.session import map_concurrently
from shelfmark.sources.filesystem import superseding

_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_STRICT_READ_OPTIONS = {**_CSV_OPTIONS, "multiLine": True, "mode": "FAILFAST"}
_REPORT_NAME_PATTERN = re.compile(r"[^\W_][\w-]*")


def write_staging_csv(tables: Mapping[str, DataFrame], staging_dir: str) -> None:
    """Write the six tables to ``staging_dir`` as headerless CSV, replacing existing datasets."""
    spark = tables["product"].sparkSession

    def write_table(table: Table) -> None:
        select_exprs = (
            f"{to_csv_value(field)} AS {field.name}" for field in table.fields
        )
        df = tables[table.name].selectExpr(*select_exprs)
        with superseding(spark, f"{staging_dir}/{table.csv_name}") as path:
            if len(table.fields) == 1:
                # Only this table starts with a string column, which needs quoting rules that
                # Spark's CSV writer can't be configured to apply.
                df.selectExpr(format_single_field_line(*df.columns)).write.text(path)
            else:
                df.write.csv(path, **_CSV_OPTIONS)

    map_concurrently(spark, write_table, TABLES)


def scan_staging_csv(spark: SparkSession, staging_dir: str) -> dict[str, DataFrame]:
    """Read six trusted staging datasets, applying schemas by position and failing on malformed rows.

    Quoted line breaks are allowed. For files that may be dirty, use ``read_staging`` and
    ``shelfmark.staging``, which report validation errors per line.
    """
    return {
        table.name: spark.read.csv(
            f"{staging_dir}/{table.csv_name}",
            table.staging_ddl,
            dateFormat="yyyy-M-d",
            **_STRICT_READ_OPTIONS,
        )
        for table in TABLES
    }


def export_report_csv(report_df: DataFrame, name: str, report_dir: str) -> None:
    """Write a report as CSV with a header, replacing any existing version.

    Reading the part files in name order preserves row order.
    """
    with superseding(report_df.sparkSession, _report_path(report_dir, name)) as path:
        _quote_single_null_rows(report_df).write.csv(path, header=True, **_CSV_OPTIONS)


def read_report_csv(
    spark: SparkSession, name: str, report_dir: str, schema: str | None = None
) -> DataFrame:
    """Read a saved report as string columns, or with a ``schema`` validated against its header."""
    path = _report_path(report_dir, name)
    return spark.read.csv(
        path, schema, header=True, enforceSchema=False, **_STRICT_READ_OPTIONS
    )


def _quote_single_null_rows(df: DataFrame) -> DataFrame:
    """Replace nulls in a single-column DataFrame with "", because readers skip blank lines."""
    if len(df.columns) > 1:
        return df
    return df.toDF("only").selectExpr("coalesce(STRING(`only`), '')").toDF(*df.columns)


def _report_path(report_dir: str, name: str) -> str:
    if not _REPORT_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"A report's name has only letters, digits, '_' and '-': {name!r}"
        )
    return f"{report_dir}/{name}.csv"
