"""Exactly-once delivery of micro-batches to warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfmark.operators.joins import JoinBatch
from shelfmark.sources.warehouse import Transaction, Warehouse

BatchWriter = Callable[[DataFrame, Transaction], None]


def start_transactional_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    write_batch: BatchWriter,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that calls ``write_batch`` on each micro-batch inside a transaction.

    ``write_batch`` must write ``table`` and may write other tables. The batch id is committed in
    the same transaction as the rows, so a committed batch replayed after a restart is skipped.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if warehouse.has_applied(table, "stream", batch_id):
            return
        with warehouse.transaction() as transaction:
            write_batch(batch, transaction)
            transaction.mark_applied(table, "stream", batch_id)

    return start_foreach_batch(stream_df, warehouse, table, process_batch, every)


def start_foreach_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that calls ``process_batch`` with each micro-batch and its id.

    Delivery is at-least-once: the last batch may be replayed after a restart. The checkpoint is
    stored in the warehouse under the name of ``table``. ``every`` is the trigger interval, such as
    '1 minute'; if omitted, the stream processes all available data and stops.
    """
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return (
        stream_df.writeStream.option(
            "checkpointLocation", f"{warehouse.root}/_checkpoints/{table}"
        )
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table in which new rows for a key replace the existing ones.

    Rewriting the table on every micro-batch would have a cost proportional to its size. Instead,
    changed rows are appended with a version, ``read`` returns the latest version of each key, and
    the table is compacted once it has ``fold_every`` appends.
    """

    name: str
    keys: Sequence[str]
    fold_every: int = 16

    def read(self, warehouse: Warehouse, near: JoinBatch | None = None) -> DataFrame:
        """Return the current rows, optionally pruned to a superset of those matching ``near``."""
        df = warehouse[self.name]
        if near is not None:
            df = near.narrow(df, self.keys)
        if len(warehouse.folders(self.name)) > 1:
            df = self._latest(df)
        return df.drop("_version")

    def upsert(
        self, warehouse: Warehouse, transaction: Transaction, df: DataFrame
    ) -> DataFrame:
        """Replace all rows whose keys occur in ``df``, and return the new rows as written."""
        version = warehouse.version + 1
        changes_df = df.selectExpr("*", f"{version}L AS _version")
        if len(warehouse.folders(self.name)) < self.fold_every:
            written_tables = transaction.append({self.name: changes_df})
        else:
            compacted_df = self._latest(warehouse[self.name].unionByName(changes_df))
            written_tables = transaction.replace({self.name: compacted_df})
        return (
            written_tables[self.name].filter(f"_version = {version}").drop("_version")
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        max_version_expr = (
            f"max(_version) OVER (PARTITION BY {', '.join(self.keys)}) AS _latest"
        )
        return (
            df.selectExpr("*", max_version_expr)
            .filter("_version = _latest")
            .drop("_latest")
        )
