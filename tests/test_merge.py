import pytest

from shelfmark.jobs import merge
from shelfmark.sources.tables import read_table, read_tables
from shelfmark.sources.warehouse import Warehouse, create_warehouse
from tests.helpers import (
    make_df,
    collect_sorted_rows,
    stop_before_publishing,
    write_text,
)
from tests.sample_dump import SAMPLE_DUMP, SAMPLE_TABLES, record


def append_monday(warehouse, staged):
    return merge.append_reviews(warehouse, staged, "monday")


@pytest.mark.parametrize(
    "job, table, staged_table, reasons",
    [
        (
            merge.merge_products,
            "product",
            "staged_product",
            {"asin belongs to another product"},
        ),
        (
            merge.merge_categories,
            "categories",
            "staged_categories",
            {"null key", "category_name too_long", "an ancestor is missing"},
        ),
        (merge.merge_customers, "customer", "staged_review", {"id_customer too_long"}),
        (
            append_monday,
            "review",
            "staged_review",
            {"customer too_long", "id_product not in product"},
        ),
    ],
)
def test_merge_is_atomic_and_idempotent(
    spark, odd_dir, tmp_path, job, table, staged_table, reasons
):
    root = str(tmp_path)
    quarantine_table = f"{table}_quarantine"
    initial_count = create_warehouse(
        spark, root, read_tables(spark, odd_dir, "product", table)
    )[table].count()
    staged_df = read_table(spark, odd_dir, staged_table)

    with stop_before_publishing():
        job(Warehouse(spark, root), staged_df)
    warehouse = Warehouse(spark, root)
    assert (
        warehouse[table].count() == initial_count and quarantine_table not in warehouse
    )

    inserted_count = job(warehouse, staged_df).count()
    snapshot = collect_sorted_rows(warehouse[table]), collect_sorted_rows(
        warehouse[quarantine_table]
    )
    assert 0 < inserted_count == len(snapshot[0]) - initial_count
    assert {row[-1] for row in snapshot[1]} == reasons

    warehouse = Warehouse(spark, root)
    assert job(warehouse, staged_df).isEmpty()
    assert (
        collect_sorted_rows(warehouse[table]),
        collect_sorted_rows(warehouse[quarantine_table]),
    ) == snapshot


def test_same_reviews_are_appended_once_per_batch_name(spark, tmp_path):
    empty_tables = {name: make_df(spark, name, []) for name in ("product", "review")}
    warehouse = create_warehouse(spark, str(tmp_path), empty_tables)
    staged_df = make_df(
        spark, "staged_review", [(9, None, None, "B"), (2, None, None, "A")]
    )
    for batch_name in ("monday", "tuesday", "monday"):
        merge.append_reviews(warehouse, staged_df, batch_name)

    expected = [(1, "A"), (2, "B"), (3, "A"), (4, "B")]
    assert collect_sorted_rows(warehouse["review"], "id_review", "customer") == expected


def test_merge_dump_inserts_only_new_rows(spark, tmp_path):
    existing_tables = {
        name: make_df(spark, name, SAMPLE_TABLES[name])
        for name in ("product", "review")
    }
    warehouse = create_warehouse(spark, str(tmp_path / "tables"), existing_tables)
    # Synthetic second crawl: changed votes and title, a new product, an ASIN conflict, a new review.
    modified_dump = SAMPLE_DUMP.replace("votes:  10", "votes:  99").replace(
        "Night Songs", "Day Songs"
    )
    text = (
        modified_dump
        + record(5, "NEW", "Z", "Z")
        + record(6, "0000000011", "LOST")
        + record(1, "", "A")
    )
    crawl_path = write_text(tmp_path / "crawl.txt", text)

    for _ in range(2):
        merge.merge_dump(warehouse, crawl_path)
        assert collect_sorted_rows(warehouse["product"]) == [
            *SAMPLE_TABLES["product"],
            (5, "NEW", *[None] * 5),
        ]
        inserted_reviews = collect_sorted_rows(
            warehouse["review"], "id_review", "id_product", "customer"
        )[4:]
        assert inserted_reviews == [(5, 5, "Z"), (6, 1, "A")]
        assert collect_sorted_rows(
            warehouse["dump_quarantine"], "id_product", "item"
        ) == [(6, "record"), (6, "review")]
