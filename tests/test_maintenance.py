"""Tests for the repair, withdraw, history and publish jobs against hand-computed results."""

import json
from datetime import date
from pathlib import Path

import pytest

from shelfmark.jobs import history, publish, repair, withdraw
from shelfmark.sources.tables import read_catalog, read_table
from shelfmark.sources.warehouse import Warehouse
from tests.helpers import (
    collect_catalog_rows,
    collect_sorted_rows,
    stop_before_publishing,
    write_data_folder,
)

MAY, JUNE = date(2024, 5, 1), date(2024, 6, 1)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("small"),
        product=[
            (1, "A", "é", "Video"),
            (2, "B", None, "Video"),
            (3, "B", "c", "video"),
            (4,),
        ],
        # 7 and 8 form a cycle, 5 is a child of 8, 6 is its own parent, and 9's parent is missing.
        categories=[
            (5, None, 8),
            (6, "self", 6),
            (7, "top", 8),
            (8, "mid", 7),
            (9, "lost", 99),
        ],
        product_categories=[(1, 5), (1, 5), (1, 8), (1, 6), (1, 99), (77, 7)],
        product_similar=[(1, "B"), (1, "A"), (3, "A"), (4, "B"), (4, "nowhere")],
        customer=[("ann",), ("bo",), ("idle",)],
        review=[
            (10, 1, MAY, "ann", 5, 3, 2),
            (11, 1, MAY, "ann", 5, 3, 2),
            (9, 1, None, None),
            (12, 1, JUNE, "bo", 1),
            (13, 77, MAY, "bo"),
            (14, None, None, None),
        ],
        staged_product=[
            (10, 1, "A", "é", "Video"),
            (20, 1, "A", "new", "Video"),
            (30, 8),
            (40, 1, "A", "new", "Video"),
            (50, 1, "A", "é", "Video"),
            (60, 8),
        ],
    )


def test_repair_reports_changes_quarantines_rows_and_is_idempotent(
    spark, data_dir, tmp_path
):
    target = Warehouse(spark, str(tmp_path))
    assert collect_sorted_rows(
        repair.repair_catalog(read_catalog(spark, data_dir), target)
    ) == [
        *(("categories", key, "rooted") for key in "679"),
        ("product_categories", "1,7", "added"),
        ("product_categories", "1,99", "orphan"),
        ("product_categories", "77,7", "orphan"),
        ("product_similar", "4,nowhere", "orphan"),
        ("review", "11", "repeat"),
        ("review", "13", "orphan"),
    ]
    assert collect_sorted_rows(target["review_quarantine"])[0] == (
        11,
        1,
        MAY,
        "ann",
        5,
        3,
        2,
        "repeat",
    )
    repaired_tables = collect_catalog_rows(target)
    assert repaired_tables["product_categories"] == [(1, 5), (1, 6), (1, 7), (1, 8)]

    assert (
        repair.repair_catalog(target, target).isEmpty()
        and collect_catalog_rows(target) == repaired_tables
    )


def test_withdrawal_recovers_from_interruption_and_is_idempotent(
    spark, data_dir, tmp_path
):
    def run_withdrawal() -> Warehouse:
        target = Warehouse(spark, str(tmp_path))
        withdraw.withdraw_group(read_catalog(spark, data_dir), "Video", target)
        return target

    with stop_before_publishing():
        run_withdrawal()
    run_withdrawal()
    target = run_withdrawal()

    assert collect_sorted_rows(target["product_archive"], "id_product", "title") == [
        (1, "é"),
        (2, None),
    ]
    assert collect_sorted_rows(target["product_similar"]) == [(4, "B"), (4, "nowhere")]
    assert collect_sorted_rows(target["product_similar_archive"]) == [
        (1, "A"),
        (1, "B"),
        (3, "A"),
    ]
    assert collect_sorted_rows(target["customer_archive"]) == [("ann",)]
    assert collect_sorted_rows(target["review"], "id_review") == [(13,), (14,)]


def test_history_records_each_version_once_across_overlapping_batches(
    spark, data_dir, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    staged_df = read_table(spark, data_dir, "staged_product")
    history.initialize_history(
        warehouse, read_table(spark, data_dir, "product").filter("id_product < 3")
    )
    for batch_df in (staged_df.filter("row_no <= 30"), staged_df, staged_df):
        history.update_history(warehouse, batch_df)

    columns = (
        "id_product",
        "version_no",
        "title",
        "valid_from",
        "valid_to",
        "sightings",
    )
    assert collect_sorted_rows(history.read_history(warehouse), *columns) == [
        (1, 1, "é", None, 20, 2),
        (1, 2, "new", 20, 50, 2),
        (1, 3, "é", 50, None, 1),
        (2, 1, None, None, None, 1),
        (8, 1, None, 30, None, 2),
    ]


def test_pages_are_self_contained_and_replace_previous_output(
    spark, data_dir, tmp_path
):
    tables = read_catalog(spark, data_dir)
    publish.publish_pages(tables, str(tmp_path), page_reviews=1)
    output_dir = Path(publish.publish_pages(tables, str(tmp_path), page_reviews=3))

    lines = [
        line
        for part in output_dir.glob("part-*")
        for line in part.read_bytes().splitlines()
    ]
    last_page = next(page for page in map(json.loads, lines) if page["page_no"] == 2)
    assert (last_page["title"], last_page["salesrank"], last_page["page_count"]) == (
        "é",
        None,
        2,
    )
    assert last_page["similars"][1] == {"id_product": 3, "asin": "B", "title": "c"}
    assert [len(review) for review in last_page["reviews"]] == [7]
    assert collect_sorted_rows(
        publish.summarize_pages(publish.read_pages(spark, str(tmp_path)))
    ) == [
        (1, 1, 2, "é", "[5]|self[6]", "2 3", "12 10 11", 4),
        (1, 2, 2, "é", "[5]|self[6]", "2 3", "9", 0),
        (2, 1, 1, None, "", "", "", 0),
        (3, 1, 1, "c", "", "1", "", 0),
        (4, 1, 1, None, "", "2 3", "", 0),
    ]
