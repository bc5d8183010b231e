"""Streaming jobs that update product tables from dump files and re-crawled listings."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from shelfmark.dump.admission import (
    QUARANTINE_SCHEMA,
    validate_dump,
    get_rejected_ids,
    with_source_path,
)
from shelfmark.dump.normalize import assign_review_ids
from shelfmark.dump.records import parse_dump
from shelfmark.functions.sql import exprs
from shelfmark.functions.text import natural_sort_keys
from shelfmark.operators.frames import with_child_counts
from shelfmark.operators.joins import JoinBatch
from shelfmark.reports.products import HAS_SALESRANK
from shelfmark.schemas import PRODUCT, REVIEW
from shelfmark.scratch import checkpoint, temporary_folder
from shelfmark.sources.text_files import logical_file_sql, read_dump
from shelfmark.sources.warehouse import Transaction, Warehouse
from shelfmark.streaming.sinks import (
    UpsertTable,
    start_foreach_batch,
    start_transactional_stream,
)

INGEST_SCHEMAS = {
    "product": f"{PRODUCT.ddl}, file_no BIGINT",
    "review": REVIEW.ddl,
    "dump_quarantine": QUARANTINE_SCHEMA,
    "dump_files": "file_no BIGINT, source STRING, line_count BIGINT, reviews BIGINT, batch BIGINT",
}

LISTINGS = UpsertTable("listings", ["id_product"])

_GLOB_METACHARACTERS = re.compile(r"[\\*?\[\]{}]")


def ingest_dumps(
    feed: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Incrementally load the files of a ``read_dump_feed``, with the same result as a full load.

    New products are inserted into ``product`` with their ``file_no`` and never updated. Reviews
    are appended to ``review`` with sequential ids, invalid rows to ``dump_quarantine``, and one
    row per file to ``dump_files``. Files are loaded in name order regardless of modification
    time, at most ``max_files`` per transaction. A file that sorts before an already loaded file
    fails the stream.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        files = _get_pending_files(batch, warehouse["dump_files"], batch_id)
        chunk_size = max_files or len(files) or 1
        for start in range(0, len(files), chunk_size):
            paths = [
                path for parts in files[start : start + chunk_size] for path in parts
            ]
            with temporary_folder(warehouse.spark, "dump") as scratch:
                with warehouse.transaction() as transaction:
                    transaction.append(
                        _build_rows_to_append(paths, warehouse, scratch, batch_id)
                    )

    if "dump_files" not in warehouse:
        if any(name in warehouse for name in INGEST_SCHEMAS):
            raise ValueError(
                f"{warehouse.root} holds a catalog that this stream did not load"
            )
        with warehouse.transaction() as init_transaction:
            init_transaction.reset(INGEST_SCHEMAS)
    return start_foreach_batch(feed, warehouse, "dump_files", process_batch, every)


def track_latest_listings(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert each product's latest staged row, row count and best sales rank into ``LISTINGS``.

    The latest row has the highest ``row_no``, so a late-arriving row never overwrites a newer one.
    """

    def write_batch(batch: DataFrame, transaction: Transaction) -> None:
        salesrank_expr = f"IF({HAS_SALESRANK}, salesrank, NULL) AS best_salesrank"
        updates_df = batch.selectExpr(
            "*", "row_no AS last_row_no", "1 AS sightings", salesrank_expr
        )
        listings = _combine(updates_df)
        if LISTINGS.name in warehouse:
            listings = checkpoint(listings)
            stored_df = LISTINGS.read(warehouse, near=JoinBatch(listings))
            listings = _combine(
                listings.union(stored_df.join(listings, "id_product", "left_semi"))
            )
        LISTINGS.upsert(warehouse, transaction, listings)

    return start_transactional_stream(
        feed, warehouse, LISTINGS.name, write_batch, every
    )


def _combine(listings: DataFrame) -> DataFrame:
    return (
        listings.groupBy("id_product")
        .agg(
            *exprs(
                "max(struct(last_row_no, title, salesrank, avg_rating)) AS latest",
                "sum(sightings) AS sightings",
                "min(best_salesrank) AS best_salesrank",
            )
        )
        .selectExpr("id_product", "latest.*", "sightings", "best_salesrank")
    )


def _get_pending_files(
    batch: DataFrame, loaded_files: DataFrame, batch_id: int
) -> list[list[str]]:
    """Return each file's part paths, with the files in name order.

    Files that this batch already loaded before a restart are skipped.
    """
    sort_key = f"struct({natural_sort_keys('source')})"
    last_loaded_key = loaded_files.selectExpr(f"max({sort_key})").scalar()
    files = (
        batch.groupBy(*exprs(f"{logical_file_sql('path')} AS source"))
        .agg(*exprs("collect_list(path) AS parts"))
        .join(loaded_files.filter(f"batch = {batch_id}"), "source", "left_anti")
        .withColumn("is_late", expr(sort_key) <= last_loaded_key)
        .orderBy(*exprs(sort_key))
        .collect()
    )
    if files and files[0].is_late:
        raise ValueError(
            f"{files[0].source} does not follow the files that are loaded already"
        )
    return [
        [_GLOB_METACHARACTERS.sub(r"\\\g<0>", unquote(part)) for part in f.parts]
        for f in files
    ]


def _build_rows_to_append(
    paths: list[str], warehouse: Warehouse, scratch: str, batch_id: int
) -> dict[str, DataFrame]:
    progress = warehouse["dump_files"].selectExpr(
        "max(file_no)", "coalesce(sum(reviews), 0)"
    )
    last_file_no, last_review_id = progress.first()
    lines, files = read_dump(warehouse.spark, paths, scratch, last_file_no or 0)
    if (
        last_file_no is not None
        and not files.filter(f"file_no <= {last_file_no}").isEmpty()
    ):
        raise ValueError(f"Dump files up to number {last_file_no} are loaded already")
    dump = parse_dump(lines, with_paths=False, scratch=scratch)
    validation = validate_dump(
        dump, warehouse["product"], get_rejected_ids(warehouse["dump_quarantine"])
    )
    reviews = validation.accepted.reviews
    files_with_counts = with_child_counts(files, "file_no", {"reviews": reviews})
    return {
        "product": validation.products.selectExpr(*PRODUCT.columns, "file_no"),
        "review": assign_review_ids(reviews, after=last_review_id),
        "dump_quarantine": with_source_path(validation.quarantine, files),
        "dump_files": files_with_counts.selectExpr("*", f"{batch_id}L AS batch"),
    }
