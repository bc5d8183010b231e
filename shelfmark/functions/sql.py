"""Small helpers for writing plans as SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# Window frames over all preceding rows, excluding and including the current row.
PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, for methods such as ``agg`` that don't accept strings."""
    return [expr(expression) for expression in expressions]


def zero_if_null(*columns: str) -> list[str]:
    """Return select expressions that replace null counts with 0, e.g. after an outer join."""
    return [f"coalesce({column}, 0) AS {column}" for column in columns]


def ddl(df: DataFrame) -> str:
    """Return a DataFrame's schema as a DDL string that readers accept."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in df.dtypes)
