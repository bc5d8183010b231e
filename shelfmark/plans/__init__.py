"""Ready-to-run queries: functions of ``(spark, data_dir)`` that return a DataFrame.

The data directory holds the stored tables, staged rows, and archived dump and CSV lines (see
``shelfmark.sources.tables``). It is read-only. A query that runs a job writes to a new scratch
directory and returns the output read back from there, so it doubles as a dry run of that job.

Where a query can be expressed in plain SQL, ``sql/<query>.sql`` holds the DuckDB equivalent.
"""

from __future__ import annotations

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_SQL_DIR = resources.files(__name__) / "sql"
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def discover_queries() -> dict[str, Query]:
    """Return the public functions of this package's modules, keyed by name."""
    modules = (
        import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a SQL equivalent."""
    return sorted(
        file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir() if file.is_file()
    )


def load_query_sql(name: str) -> str:
    """Load a query's SQL, replacing each ``{{part}}`` with its CTEs from ``sql/shared``."""
    return _expand_includes((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def _expand_includes(sql: str) -> str:
    def load_include(match: re.Match) -> str:
        return _expand_includes(
            (_SQL_DIR / "shared" / f"{match[1]}.sql").read_text(encoding="utf-8")
        ).rstrip()

    return _INCLUDE_PATTERN.sub(load_include, sql)
