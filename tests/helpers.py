"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import csv
import math
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import Mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from shelfmark.plans import load_query_sql
from shelfmark.schemas import TABLES
from shelfmark.sources.filesystem import Location
from shelfmark.sources.tables import SCHEMAS, STORED_NAMES, table_path

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "BOOLEAN": pa.bool_(),
}
_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples. ``schema`` is a table name or DDL: 'a INT, b STRING'."""
    columns = [column.split() for column in SCHEMAS.get(schema, schema).split(", ")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in columns]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark, schema: str, rows) -> DataFrame:
    """Build a DataFrame from tuples, padding those shorter than the schema with nulls."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_data_folder(folder: Path, **tables) -> str:
    """Write the given tables to a data folder, with all other tables empty, and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), table_path(str(folder), name)
        )
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame, or the given columns of it, as sorted tuples."""
    return sort_rows((df.selectExpr(*columns) if columns else df).collect())


def sort_rows(rows) -> list[tuple]:
    def sort_key(row):
        # Compare floats last so that rounding differences cannot reorder rows.
        exact_key = [
            (value is None, 0 if isinstance(value, float) else value) for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected, context: str = "") -> None:
    """Assert that rows are equal as multisets, tolerating float error from summation order."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        )
        assert rows_match, f"{actual_row} != {expected_row} {context}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, not {len(expected)} {context}"


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the folder's tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(table_path(data_dir, name)).create_view(
            STORED_NAMES.get(name, name)
        )
    return connection


def assert_matches_sql(result: DataFrame, name: str, data_dir: str) -> None:
    """Assert that ``result`` has the schema and rows of the named SQL query on ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(load_query_sql(name))
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, types))
        assert_same_rows(
            result.collect(), expected.fetchall(), f"in {name} on {data_dir}"
        )


def write_text(path: Path, text: str) -> str:
    """Write a text file without newline translation, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode("utf-8"))
    return str(path)


def read_csv_parts(folder: Path) -> list[list[list[str]]]:
    """Read the rows of each part file, in name order, with Python's ``csv`` module."""
    parts = []
    for part in sorted(folder.glob("part-*")):
        with part.open(newline="", encoding="utf-8") as stream:
            parts.append(list(csv.reader(stream, strict=True)))
    return parts


def collect_catalog_rows(tables) -> dict[str, list[tuple]]:
    """Collect the sorted rows of the six catalog tables."""
    return {
        table.name: collect_sorted_rows(tables[table.name], *table.columns)
        for table in TABLES
    }


@contextmanager
def stop_before_publishing():
    """Simulate a crash between writing data and committing it, and expect the block to fail."""
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(
            Location, "publish_text", Mock(side_effect=OSError("stopped on purpose"))
        )
        yield
