"""Test that streaming results match the batch queries across micro-batches and restarts."""

import os
import time
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfmark.operators.frames import with_child_counts
from shelfmark.sources.filesystem import Location
from shelfmark.sources.tables import read_tables, table_path
from shelfmark.sources.warehouse import Warehouse
from shelfmark.streaming import products, reviews
from shelfmark.streaming.feeds import read_dump_feed, read_feed
from tests.helpers import (
    make_arrow_table,
    assert_matches_sql,
    make_df,
    collect_sorted_rows,
    stop_before_publishing,
    write_text,
)
from tests.sample_dump import record

# Maps each query name to (streaming job, static input tables, result reader).
STREAMING_JOBS = {
    "stream_latest_listings": (
        products.track_latest_listings,
        [],
        products.LISTINGS.read,
    ),
    "stream_review_counts": (
        reviews.keep_review_counts,
        ["product", "review"],
        reviews.current_review_counts,
    ),
    "stream_validate_reviews": (
        reviews.validate_reviews,
        ["product", "customer"],
        reviews.verdicts,
    ),
    "stream_distinct_reviews": (
        reviews.pass_distinct_reviews,
        ["review"],
        lambda warehouse: warehouse[reviews.DISTINCT_REVIEWS],
    ),
    "stream_weekly_group_ratings": (
        reviews.keep_weekly_group_ratings,
        ["product"],
        reviews.weekly_group_ratings,
    ),
    "stream_late_reviews": (
        reviews.flag_late_reviews,
        [],
        lambda warehouse: warehouse[reviews.LATE_REVIEWS],
    ),
    "stream_review_sprees": (
        reviews.keep_review_sprees,
        [],
        reviews.REVIEW_SPREES.read,
    ),
}


def fail_before_checkpoint_commit(run_stream) -> None:
    """Fail between the warehouse commit and Spark's checkpoint commit to force a batch replay."""
    original_publish = Location.publish_text

    def publish_then_fail(location, text):
        original_publish(location, text)
        raise OSError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(Location, "publish_text", publish_then_fail)
        run_stream()


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_matches_batch_query_across_restarts(spark, odd_dir, tmp_path, name):
    job, static_table_names, read_result = STREAMING_JOBS[name]
    source_table = (
        "staged_product" if name == "stream_latest_listings" else "staged_review"
    )
    rows = pq.read_table(table_path(odd_dir, source_table))
    if name == "stream_late_reviews":
        rows = rows.sort_by("row_no")
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "tables")
    input_dir.mkdir()

    def write_chunk(index: int) -> None:
        chunk_size = len(rows) // 3 + 1
        pq.write_table(
            rows.slice(index * chunk_size, chunk_size), input_dir / f"{index}.parquet"
        )

    def run_stream() -> None:
        feed = read_feed(spark, str(input_dir), source_table, max_files=1)
        job(
            feed,
            Warehouse(spark, output_dir),
            **read_tables(spark, odd_dir, *static_table_names),
        ).awaitTermination()

    write_chunk(0)
    run_stream()
    write_chunk(1)
    with stop_before_publishing():
        run_stream()
    fail_before_checkpoint_commit(run_stream)
    write_chunk(2)
    run_stream()

    assert_matches_sql(read_result(Warehouse(spark, output_dir)), name, odd_dir)


def backdate_file(path: Path | str, days: int) -> None:
    os.utime(path, (time.time() - days * 86_400,) * 2)


def deliver_reviews(
    spark, base_dir: Path, job, rows, age_days: int = 0, **static_tables
) -> Warehouse:
    (base_dir / "inbox").mkdir(exist_ok=True)
    path = base_dir / "inbox" / f"{rows[0][0]}.parquet"
    pq.write_table(make_arrow_table("staged_review", rows), path)
    backdate_file(path, age_days)
    warehouse = Warehouse(spark, str(base_dir / "tables"))
    job(
        read_feed(spark, str(path.parent), "staged_review"), warehouse, **static_tables
    ).awaitTermination()
    return warehouse


def test_backdated_file_is_processed_exactly_once(spark, tmp_path):
    for row_no, age_days in enumerate([0, 365, 0]):
        rows = [(row_no, 1, date(2025, 1, 1), "C1")]
        warehouse = deliver_reviews(
            spark, tmp_path, reviews.keep_review_sprees, rows, age_days
        )
    assert collect_sorted_rows(reviews.REVIEW_SPREES.read(warehouse), "reviews") == [
        (3,)
    ]


def test_flag_late_reviews_rejects_out_of_order_batch(spark, tmp_path):
    deliver_reviews(
        spark, tmp_path, reviews.flag_late_reviews, [(7, 1, date(2025, 6, 1)), (9,)]
    )
    with pytest.raises(Exception, match="up to row 9"):
        deliver_reviews(
            spark, tmp_path, reviews.flag_late_reviews, [(8, 1, date(2025, 1, 1))]
        )


def test_seen_reviews_lookup_pushes_down_batch_date_filter(spark, tmp_path, capsys):
    existing_df = make_df(
        spark, "review", [(day, 1, date(2024, 1, day)) for day in range(1, 29)]
    )
    rows = [(1, 1, date(2024, 1, 5)), (2, 2, date(2024, 1, 5))]
    warehouse = deliver_reviews(
        spark, tmp_path, reviews.pass_distinct_reviews, rows, review=existing_df
    )

    seen_df = reviews.read_seen_reviews_for_batch(
        make_df(spark, "staged_review", rows), warehouse
    )
    seen_df.explain("formatted")
    assert collect_sorted_rows(seen_df, "id_product") == [(1,), (2,)]
    assert capsys.readouterr().out.count("EqualTo(data_review,2024-01-05)") == 2


def ingest(spark, base_dir: Path, max_files: int | None = None) -> Warehouse:
    warehouse = Warehouse(spark, str(base_dir / "tables"))
    feed = read_dump_feed(spark, str(base_dir / "inbox"))
    products.ingest_dumps(feed, warehouse, max_files=max_files).awaitTermination()
    return warehouse


@pytest.mark.parametrize("max_files", [None, 1])
def test_dump_files_load_in_name_order_regardless_of_mtime(spark, tmp_path, max_files):
    write_text(tmp_path / "inbox/day 1.txt", record(1, "A"))
    ingest(spark, tmp_path, max_files)
    backdate_file(
        write_text(tmp_path / "inbox/day 9.txt", record(2, "NINE", "C1")), 365
    )
    backdate_file(
        write_text(tmp_path / "inbox/day 10.txt", record(2, "TEN", "C2")), 400
    )

    warehouse = ingest(spark, tmp_path, max_files)

    assert collect_sorted_rows(warehouse["product"], "asin", "file_no") == [
        ("A", 1),
        ("NINE", 2),
    ]
    assert collect_sorted_rows(warehouse["review"], "id_review", "customer") == [
        (1, "C1"),
        (2, "C2"),
    ]
    write_text(tmp_path / "inbox/day 2.txt", record(3, "C"))
    with pytest.raises(Exception, match="does not follow"):
        ingest(spark, tmp_path, max_files)


def test_dump_files_are_validated_against_earlier_batches(spark, tmp_path):
    # Synthetic crawls. Product 2 has a duplicate ASIN in the first and stays rejected
    # even after its ASIN changes.
    write_text(
        tmp_path / "inbox/a.txt",
        record(1, "A", "C1") + record(2, "A", "C2") + record(3, "B" * 21),
    )
    fail_before_checkpoint_commit(lambda: ingest(spark, tmp_path))
    fail_before_checkpoint_commit(lambda: ingest(spark, tmp_path))
    write_text(
        tmp_path / "inbox/b.txt", record(2, "FREE", "C3") + record(1, "OTHER", "C1")
    )
    write_text(tmp_path / "inbox/c.txt", record(3, "B", "C4") + record(4, "A", "C5"))

    warehouse = ingest(spark, tmp_path)

    counts_df = with_child_counts(
        warehouse["product"], "id_product", {"reviews": warehouse["review"]}
    )
    assert collect_sorted_rows(
        counts_df, "id_product", "asin", "file_no", "reviews"
    ) == [(1, "A", 1, 2), (3, "B", 3, 1)]
    assert collect_sorted_rows(warehouse["review"], "id_review", "customer") == [
        (1, "C1"),
        (2, "C1"),
        (3, "C4"),
    ]
    rejected_df = warehouse["dump_quarantine"].filter("item = 'record'")
    assert collect_sorted_rows(rejected_df, "file_no", "id_product") == [
        (1, 2),
        (1, 3),
        (2, 2),
        (3, 4),
    ]


def test_out_of_order_dump_file_fails_the_stream(spark, tmp_path):
    write_text(tmp_path / "inbox/file_no=5/part-0", record(1, "A"))
    ingest(spark, tmp_path)
    write_text(tmp_path / "inbox/file_no=4/part-0", record(2, "B"))
    with pytest.raises(Exception, match="file_no=4 does not follow"):
        ingest(spark, tmp_path)


def test_keyed_table_compacts_upserts_periodically(spark, tmp_path):
    table = replace(reviews.REVIEW_SPREES, fold_every=2)
    warehouse = Warehouse(spark, str(tmp_path))
    batches = [
        [("a", 1), ("a", 2), ("b", 3)],
        [("a", 4)],
        [("b", 5), ("b", 6)],
        [("c", 7)],
    ]
    folder_counts = []
    for batch in batches:
        with warehouse.transaction() as transaction:
            upserted_df = table.upsert(
                warehouse, transaction, make_df(spark, "customer STRING, n INT", batch)
            )
        assert collect_sorted_rows(upserted_df) == batch
        folder_counts.append(len(warehouse.folders(table.name)))

    assert folder_counts == [1, 2, 1, 2]
    assert collect_sorted_rows(table.read(warehouse)) == [
        ("a", 4),
        ("b", 5),
        ("b", 6),
        ("c", 7),
    ]
