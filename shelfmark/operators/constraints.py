"""Type, key and foreign key constraint checks that return the violating rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfmark.functions.text import try_parse
from shelfmark.operators.joins import skew_join
from shelfmark.schemas import Field

# Formats a row's ``faults``, e.g. "customer missing; rating unreadable: x". Null for a valid row.
FAULT_MESSAGE_SQL = """array_join(
    transform(faults, f -> f.field || ' ' || f.problem
                           || IF(f.raw_text = '', '', ': ' || f.raw_text)),
    '; '
)"""


def cast_and_validate(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Cast each string column ``raw_<name>`` to a typed ``<name>`` and record validation faults.

    Empty and unparseable strings become null; over-long strings are not truncated. The raw columns
    are dropped and two are added: ``readable``, false if any value failed to parse, and ``faults``,
    which is null for a valid row and can be expanded with ``explode_faults``. A null raw value,
    unlike an empty string, is never a fault.
    """
    passthrough_columns = [
        column for column in df.columns if not column.startswith("raw_")
    ]
    field_names = [field.name for field in fields]
    is_readable = " AND ".join(
        f"NOT {name}_problem <=> 'unreadable'" for name in field_names
    )
    has_faults = " OR ".join(f"{name}_problem IS NOT NULL" for name in field_names)
    fault_structs = ", ".join(
        f"struct('{name}' AS field, {name}_problem AS problem, raw_{name} AS raw_text)"
        for name in field_names
    )
    return (
        df.selectExpr(
            "*", *(f"{try_parse(f'raw_{f.name}', f.type)} AS {f.name}" for f in fields)
        )
        .selectExpr(
            "*", *(f"{_problem(field)} AS {field.name}_problem" for field in fields)
        )
        .selectExpr(
            *passthrough_columns,
            *field_names,
            f"{is_readable} AS readable",
            f"CASE WHEN {has_faults} THEN array({fault_structs}) END AS faults",
        )
    )


def explode_faults(validated_df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``cast_and_validate`` fault: ``columns``, field, problem and raw_text."""
    # With a plain inline, Spark would infer a filter on faults and parse everything again.
    return (
        validated_df.selectExpr(*columns, "inline_outer(faults)")
        .filter("problem IS NOT NULL")
        .selectExpr(
            *columns,
            "field",
            "problem",
            "IF(problem = 'missing', NULL, raw_text) AS raw_text",
        )
    )


def find_key_violations(
    df: DataFrame, keys: Sequence[str], nullable: bool = False
) -> DataFrame:
    """Return the rows that violate a primary key or, if ``nullable``, a unique constraint.

    ``problem`` is 'null_key' or 'repeated_key'; for the latter, ``group_size`` rows share the key.
    """
    duplicates_df = (
        df.groupBy(*keys).agg(expr("count(*) AS group_size")).filter("group_size > 1")
    )
    has_null_key = (
        "false" if nullable else " OR ".join(f"{key} IS NULL" for key in keys)
    )
    return (
        skew_join(df, duplicates_df, keys, "left")
        .filter(f"group_size IS NOT NULL OR {has_null_key}")
        .selectExpr(
            *df.columns,
            "IF(group_size IS NULL, 'null_key', 'repeated_key') AS problem",
            "group_size",
        )
    )


def find_conflicting_values(
    df: DataFrame, columns: Sequence[str], owner: str
) -> DataFrame:
    """Return non-null ``columns`` values with multiple owners, counted in ``group_size``."""
    distinct_df = df.select(*columns, owner).dropna().distinct()
    return (
        distinct_df.groupBy(*columns)
        .agg(expr("count(*) AS group_size"))
        .filter("group_size > 1")
    )


def find_orphan_rows(
    child_df: DataFrame, column: str, parent_df: DataFrame, key: str
) -> DataFrame:
    """Return the child rows whose non-null foreign key ``column`` matches no parent ``key``."""
    parent_keys_df = parent_df.selectExpr(f"{key} AS {column}").distinct()
    return skew_join(
        child_df.filter(f"{column} IS NOT NULL"), parent_keys_df, [column], "left_anti"
    )


def flag_orphans(
    child_df: DataFrame, column: str, parent_df: DataFrame, key: str
) -> DataFrame:
    """Add ``unknown_<column>``, true for a non-null value not among the parent's unique keys."""
    parent_keys_df = parent_df.selectExpr(f"{key} AS {column}", "true AS _known")
    return skew_join(child_df, parent_keys_df, [column], "left").selectExpr(
        *child_df.columns,
        f"{column} IS NOT NULL AND _known IS NULL AS unknown_{column}",
    )


def _problem(field: Field) -> str:
    raw_column = f"raw_{field.name}"
    cases = [f"WHEN {raw_column} = '' THEN 'missing'"] if field.required else []
    if field.max_length is not None:
        cases.append(f"WHEN length({raw_column}) > {field.max_length} THEN 'too_long'")
    cases.append(f"WHEN {field.name} IS NULL AND {raw_column} != '' THEN 'unreadable'")
    return f"CASE {' '.join(cases)} END"
