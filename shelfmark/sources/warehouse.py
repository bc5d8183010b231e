"""A Parquet warehouse with atomic multi-table commits.

Plain Parquet has no transactions, so a job writes data to new directories and then commits a
small manifest listing the directories that make up each table::

    <root>/product/00000001-<id>/part-*.parquet
    <root>/review/00000001-<id>/part-*.parquet
    <root>/review/00000002-<id>/part-*.parquet
    <root>/_manifests/00000002.json

Readers use the latest manifest, so they never see uncommitted data from an interrupted job. Nothing
is overwritten or deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

import copy
import json
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfmark.functions.sql import ddl
from shelfmark.session import map_concurrently
from shelfmark.sources.filesystem import Location

_MANIFEST_NAME_PATTERN = re.compile(r"(\d+)\.json")


class Warehouse(Mapping[str, DataFrame]):
    """A snapshot of the committed tables under ``root``, keyed by name.

    The snapshot is taken on open and advances only when this instance commits.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        matches = map(
            _MANIFEST_NAME_PATTERN.fullmatch,
            Location(spark, f"{root}/_manifests").names(),
        )
        self.version = max((int(match[1]) for match in matches if match), default=0)
        self._manifest: dict[str, dict] = {}
        if self.version:
            self._manifest = json.loads(self._manifest_file(self.version).read_text())

    def __getitem__(self, name: str) -> DataFrame:
        return _read_manifest_entry(self, self._manifest[name])

    def __contains__(self, name: object) -> bool:
        return name in self._manifest

    def __iter__(self) -> Iterator[str]:
        return iter(self._manifest)

    def __len__(self) -> int:
        return len(self._manifest)

    def folders(self, name: str) -> list[str]:
        """Return a table's Parquet data directories, oldest first."""
        entry = self._manifest.get(name, {"folders": []})
        return [f"{self.root}/{relative_dir}" for relative_dir in entry["folders"]]

    def has_applied(self, name: str, source: str, batch_id: int = 0) -> bool:
        """Return whether this or a later batch from ``source`` has been applied to the table."""
        return (
            name in self and self._manifest[name]["applied"].get(source, -1) >= batch_id
        )

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the ``with`` block's writes atomically on exit, or commit nothing if it raises."""
        manifest = copy.deepcopy(self._manifest)
        yield Transaction(self, manifest)
        self._manifest_file(self.version + 1).publish_text(
            json.dumps(manifest, indent=1)
        )
        self.version += 1
        self._manifest = manifest

    def _manifest_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.root}/_manifests/{version:08d}.json")


class Transaction:
    """A set of uncommitted writes. Writes return the persisted rows for use in later steps."""

    def __init__(self, warehouse: Warehouse, manifest: dict):
        self._warehouse = warehouse
        self._manifest = manifest

    def reset(self, schemas: Mapping[str, str]) -> None:
        """Create or truncate tables. Each schema is a DDL string such as 'a INT, b STRING'."""
        for name, schema in schemas.items():
            entry = {"schema": schema, "folders": [], "applied": {}}
            self._manifest[name] = {
                **entry,
                "schema": ddl(_read_manifest_entry(self._warehouse, entry)),
            }

    def replace(
        self, tables: Mapping[str, DataFrame], partition_by: Sequence[str] = ()
    ) -> dict[str, DataFrame]:
        """Create or overwrite tables. Partitioned tables do not support later appends."""
        entries = self._write(tables, partition_by)
        self._manifest.update(entries)
        return {
            name: _read_manifest_entry(self._warehouse, entry)
            for name, entry in entries.items()
        }

    def append(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Append rows to tables, creating any that don't exist."""
        entries = self._write(tables)
        for name, entry in entries.items():
            current_entry = self._manifest.setdefault(name, {**entry, "folders": []})
            if current_entry["schema"] != entry["schema"]:
                raise ValueError(
                    f"Table {name} is {current_entry['schema']}, not {entry['schema']}"
                )
            current_entry["folders"] += entry["folders"]
        return {
            name: _read_manifest_entry(self._warehouse, entry)
            for name, entry in entries.items()
        }

    def compact(self, name: str) -> None:
        """Compact a table's small appends into one directory, preserving its applied batch ids."""
        applied_batches = self._manifest[name]["applied"]
        self.replace(
            {
                name: _read_manifest_entry(self._warehouse, self._manifest[name]).hint(
                    "rebalance"
                )
            }
        )
        self._manifest[name]["applied"] = applied_batches

    def mark_applied(self, name: str, source: str, batch_id: int = 0) -> None:
        """Record a batch from ``source`` as applied to the table, so that retries can skip it."""
        self._manifest[name]["applied"][source] = batch_id

    def _write(
        self, tables: Mapping[str, DataFrame], partition_by: Sequence[str] = ()
    ) -> dict[str, dict]:
        warehouse = self._warehouse

        def write_table(name: str) -> dict:
            df = tables[name]
            relative_dir = f"{name}/{warehouse.version + 1:08d}-{uuid.uuid4().hex}"
            df.write.partitionBy(*partition_by).parquet(
                f"{warehouse.root}/{relative_dir}"
            )
            return {"schema": ddl(df), "folders": [relative_dir], "applied": {}}

        return dict(zip(tables, map_concurrently(warehouse.spark, write_table, tables)))


def _read_manifest_entry(warehouse: Warehouse, entry: dict) -> DataFrame:
    paths = [f"{warehouse.root}/{relative_dir}" for relative_dir in entry["folders"]]
    return warehouse.spark.read.schema(entry["schema"]).parquet(*paths)


def create_warehouse(
    spark: SparkSession, root: str, tables: Mapping[str, DataFrame]
) -> Warehouse:
    """Write ``tables`` to the warehouse at ``root`` in one transaction."""
    warehouse = Warehouse(spark, root)
    with warehouse.transaction() as transaction:
        transaction.replace(tables)
    return warehouse
