"""Parse and validate staging CSV lines: ``(batch_no, file_name, line_no, line_text)``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfmark.functions.csv import is_well_formed, split_fields, unquote
from shelfmark.operators.constraints import (
    find_orphan_rows,
    find_key_violations,
    cast_and_validate,
    explode_faults,
    find_conflicting_values,
)
from shelfmark.operators.frames import union_all, filter_without_pushdown
from shelfmark.operators.joins import skew_join
from shelfmark.schemas import PRODUCT, TABLES, ForeignKey, Table
from shelfmark.scratch import checkpoint_all

LINE_KEY = ("batch_no", "file_name", "line_no")
LOAD_ORDER = "batch_no, line_no"


def parse_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Parse the lines of a table's CSV file into typed fields, plus ``readable`` and ``faults``.

    A line that violates the CSV dialect or has the wrong number of fields is not readable, and
    gets the single fault 'broken' in field '*'.
    """
    well_formed = is_well_formed("line_text", len(table.fields))
    raw_df = (
        lines.filter(f"file_name = '{table.csv_name}'")
        .selectExpr(
            "*", f"IF({well_formed}, {split_fields('line_text')}, NULL) AS fields"
        )
        .selectExpr(
            *LINE_KEY,
            "line_text",
            "fields IS NULL AS broken",
            *(
                f"{unquote(f'fields[{i}]')} AS raw_{name}"
                for i, name in enumerate(table.field_names)
            ),
        )
    )
    malformed_faults = (
        "array(struct('*' AS field, 'broken' AS problem, line_text AS raw_text))"
    )
    return cast_and_validate(raw_df, table.fields).selectExpr(
        *LINE_KEY,
        "line_text",
        *table.field_names,
        "readable AND NOT broken AS readable",
        f"IF(broken, {malformed_faults}, faults) AS faults",
    )


def parse_readable_rows(
    lines: DataFrame, tables: Sequence[Table] = TABLES
) -> dict[str, DataFrame]:
    """Return each table's readable lines as typed rows, checkpointed to avoid reparsing."""
    parsed_dfs = (
        filter_without_pushdown(parse_lines(lines, table), "readable").selectExpr(
            *LINE_KEY, *table.field_names
        )
        for table in tables
    )
    return {table.name: df for table, df in zip(tables, checkpoint_all(*parsed_dfs))}


def find_type_violations(lines: DataFrame) -> DataFrame:
    """Return one row per malformed line, and per unparseable or too-long field in other lines."""
    faults_df = union_all(
        parse_lines(lines, table).selectExpr(*LINE_KEY, "faults") for table in TABLES
    )
    return explode_faults(faults_df, *LINE_KEY)


def find_staging_key_violations(lines: DataFrame) -> DataFrame:
    """Return lines with a null or duplicate primary key, or an ASIN shared by several ids."""
    keyed_tables = [table for table in TABLES if table.primary_key]
    dfs = parse_readable_rows(lines, keyed_tables)
    violations = [
        find_key_violations(dfs[table.name], table.primary_key)
        for table in keyed_tables
    ]
    product = dfs[PRODUCT.name]
    shared_asin_df = skew_join(
        product, find_conflicting_values(product, ["asin"], "id_product"), ["asin"]
    )
    violations.append(shared_asin_df.selectExpr("*", "'shared_asin' AS problem"))
    return union_all(
        df.selectExpr(*LINE_KEY, "problem", "group_size") for df in violations
    )


def find_foreign_key_violations(lines: DataFrame) -> DataFrame:
    """Return one row per line and foreign key whose value is missing from the parent table."""
    dfs = parse_readable_rows(lines)

    def find_orphans(table: Table, key: ForeignKey) -> DataFrame:
        child, parent = dfs[table.name], dfs[key.parent]
        return find_orphan_rows(
            child, key.column, parent, key.parent_column
        ).selectExpr(
            *LINE_KEY,
            f"'{key.column}' AS field",
            f"STRING({key.column}) AS missing_value",
        )

    return union_all(
        find_orphans(table, key) for table in TABLES for key in table.foreign_keys
    )
