"""Check stored tables against the catalog's constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame

from shelfmark.functions.sql import exprs
from shelfmark.operators.frames import union_all
from shelfmark.schemas import TABLES, ForeignKey, Table

# Maps (rule, column names) to a SQL expression that counts the violating rows.
ViolationCountExprs = dict[tuple[str, str], str]


def audit_catalog(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per key, foreign key and length constraint, with its violation count.

    No joins are needed: each key check uses one group-by, and a table's length checks share a scan.
    """
    return union_all(
        _summarize_violations(table, df, count_exprs)
        for table in TABLES
        for df, count_exprs in _build_table_checks(table, tables)
        if count_exprs
    )


def _build_table_checks(
    table: Table, tables: Mapping[str, DataFrame]
) -> Iterator[tuple[DataFrame, ViolationCountExprs]]:
    df = tables[table.name]
    yield _build_uniqueness_check(
        df, "primary_key", table.primary_key or (table.serial,)
    )
    for column in table.unique:
        yield _build_uniqueness_check(
            df.filter(f"{column} IS NOT NULL"), "unique", [column]
        )
    for foreign_key in table.foreign_keys:
        yield _build_foreign_key_check(df, foreign_key, tables[foreign_key.parent])
    yield df, {
        (
            "max_length",
            field.name,
        ): f"count_if(length({field.name}) > {field.max_length})"
        for field in table.fields
        if field.max_length is not None
    }


def _build_uniqueness_check(
    df: DataFrame, rule: str, key_columns: Sequence[str]
) -> tuple[DataFrame, ViolationCountExprs]:
    violation_condition = " OR ".join(
        ["count > 1", *(f"{column} IS NULL" for column in key_columns)]
    )
    return df.groupBy(*key_columns).count(), {
        (rule, ",".join(key_columns)): f"sum(IF({violation_condition}, count, 0))"
    }


def _build_foreign_key_check(
    child: DataFrame, foreign_key: ForeignKey, parent: DataFrame
) -> tuple[DataFrame, ViolationCountExprs]:
    orphan_counts = (
        child.selectExpr(f"{foreign_key.column} AS value", "1 AS is_child")
        .union(parent.selectExpr(foreign_key.parent_column, "0"))
        .filter("value IS NOT NULL")
        .groupBy("value")
        .agg(*exprs("sum(is_child) * min(is_child) AS orphans"))
    )
    return orphan_counts, {("foreign_key", foreign_key.column): "sum(orphans)"}


def _summarize_violations(
    table: Table, df: DataFrame, count_exprs: ViolationCountExprs
) -> DataFrame:
    rule_structs = (
        f"struct('{rule}' AS rule, '{columns}' AS column_names, coalesce({count_expr}, 0) AS violations)"
        for (rule, columns), count_expr in count_exprs.items()
    )
    aggregated = df.selectExpr(f"array({', '.join(rule_structs)}) AS rules")
    return aggregated.selectExpr(f"'{table.name}' AS table_name", "inline(rules)")
