"""Tests for loading text files from disk. The dumps are synthetic, some deliberately corrupted."""

import gzip

import pytest

from shelfmark.jobs.load_csv import load_staging_csv, reset_tables
from shelfmark.jobs.load_dump import (
    LoadOptions,
    LoadValidationError,
    load_catalog,
    load_files_strictly,
    summarize_strict_load,
)
from shelfmark.jobs.stage_csv import stage_dump
from shelfmark.reports.integrity import audit_catalog
from shelfmark.session import session_settings
from shelfmark.sources.archive import restore_dump, restore_staging
from shelfmark.sources.warehouse import Warehouse
from tests.helpers import (
    collect_catalog_rows,
    read_csv_parts,
    collect_sorted_rows,
    stop_before_publishing,
    write_text,
)
from tests.sample_dump import SAMPLE_DUMP, SAMPLE_TABLES, record


@pytest.fixture
def sample(tmp_path):
    return write_text(tmp_path / "dump.txt", SAMPLE_DUMP)


@pytest.fixture
def tables_dir(tmp_path):
    return str(tmp_path / "tables")


def test_load_creates_six_tables_and_review_view(spark, sample, tables_dir):
    warehouse = load_catalog(spark, sample, tables_dir, LoadOptions(on_error="fail"))

    assert collect_catalog_rows(warehouse) == SAMPLE_TABLES
    assert warehouse["dump_quarantine"].isEmpty()
    expected_stats = [(0, 0, 0, 0), (1, 3, 2, 5), (2, 1, 2, 2), (3, 0, 0, 0)]
    assert collect_sorted_rows(spark.sql("SELECT * FROM view_review")) == expected_stats


def test_load_is_unaffected_by_line_endings_indentation_and_split_size(
    spark, tmp_path, tables_dir
):
    text = "\r\n".join(f"\t{line}" for line in SAMPLE_DUMP.splitlines()[3:] if line)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "50"}):
        warehouse = load_catalog(
            spark, write_text(tmp_path / "a dump.txt", text), tables_dir
        )
    assert collect_catalog_rows(warehouse) == SAMPLE_TABLES


def test_single_pass_options_on_compressed_dump(spark, tmp_path, tables_dir):
    path = tmp_path / "dump.txt.gz"
    path.write_bytes(gzip.compress(SAMPLE_DUMP.encode()))
    options = LoadOptions(max_products=3, similar="seen", link="child")

    tables = collect_catalog_rows(load_catalog(spark, str(path), tables_dir, options))

    assert tables["product"] == SAMPLE_TABLES["product"][:3]
    assert tables["review"] == SAMPLE_TABLES["review"]
    assert tables["product_similar"] == [
        (1, "0000000000"),
        (2, "0000000011"),
        (2, "B000000022"),
    ]
    expected_children = {10: 11, 11: 12, 12: None, 13: 14, 14: None, 20: 21, 21: None}
    assert {row[0]: row[2] for row in tables["categories"]} == expected_children


def test_rejects_unknown_option_value():
    with pytest.raises(ValueError, match="similar"):
        LoadOptions(similar="all")


def test_quarantines_invalid_rows_and_preserves_integrity(
    spark, odd_dir, tmp_path, tables_dir
):
    warehouse = load_catalog(
        spark, restore_dump(spark, odd_dir, str(tmp_path)), tables_dir
    )

    assert audit_catalog(warehouse).filter("violations > 0").collect() == []
    categories = collect_sorted_rows(warehouse["categories"])
    assert (14, "Maps", 1) in categories, "the first node wins"
    assert (41, "Below", 1) in categories, "the path closes over the over-long name"
    quarantine_rows = collect_sorted_rows(
        warehouse["dump_quarantine"], "file_no", "line_no", "item", "reason"
    )
    assert [row[1:] for row in quarantine_rows if row[0] == 10][:7] == [
        (2, "record", "asin belongs to another product"),
        (4, "review", "record rejected"),
        (5, "record", "asin belongs to another product"),
        (7, "review", "record rejected"),
        (8, "record", "salesrank unreadable: 1e3"),
        (10, "review", "record rejected"),
        (15, "record", "avg_rating missing"),
    ]
    assert (2, 14, "node", "category_name too_long: " + "n" * 101) in quarantine_rows
    review_line_count = 13
    assert (
        warehouse["review"].count() + sum(row[2] == "review" for row in quarantine_rows)
        == review_line_count
    )


def test_load_replaces_tables_atomically(spark, sample, tmp_path, tables_dir):
    previous_tables = collect_catalog_rows(
        load_catalog(
            spark, write_text(tmp_path / "old.txt", record(9, "OLD", "C")), tables_dir
        )
    )

    duplicate_asin_path = write_text(
        tmp_path / "bad.txt", record(1, "A") + record(2, "A")
    )
    with pytest.raises(LoadValidationError, match="bad.txt, line 3: asin"):
        load_catalog(
            spark, duplicate_asin_path, tables_dir, LoadOptions(on_error="fail")
        )
    with stop_before_publishing():
        load_catalog(spark, sample, tables_dir)
    assert collect_catalog_rows(Warehouse(spark, tables_dir)) == previous_tables

    load_catalog(spark, sample, tables_dir)
    assert collect_catalog_rows(Warehouse(spark, tables_dir)) == SAMPLE_TABLES
    assert not any(collect_catalog_rows(reset_tables(spark, tables_dir)).values())


def test_strict_load_processes_files_independently(spark, tmp_path, tables_dir):
    invalid_dump = SAMPLE_DUMP.replace("2001-1-2", "2001-2-30") + record(
        4, "B000000033"
    )
    for name, text in {
        "day-9": SAMPLE_DUMP,
        "day-10": invalid_dump,
        "day-11": SAMPLE_DUMP,
    }.items():
        write_text(tmp_path / "dump" / name, text)

    warehouse = load_files_strictly(spark, str(tmp_path / "dump"), tables_dir)

    assert collect_sorted_rows(summarize_strict_load(warehouse)) == [
        (1, 4, 0, 0, True, 4, 4),
        (2, 5, 1, 1, False, 0, 0),
        (3, 4, 0, 0, True, 4, 4),
    ]
    for file_no, expected in {
        2: dict.fromkeys(SAMPLE_TABLES, []),
        3: SAMPLE_TABLES,
    }.items():
        file_tables = {
            name: warehouse[name].filter(f"file_no = {file_no}")
            for name in SAMPLE_TABLES
        }
        assert collect_catalog_rows(file_tables) == expected
    assert collect_sorted_rows(warehouse["violations"]) == [
        (2, 31, "data_review", "unreadable", "2001-2-30"),
        (2, None, "asin", "shared", "B000000033"),
    ]


def test_staged_bulk_load_matches_direct_load(spark, tmp_path, tables_dir):
    staging_dir = tmp_path / "staging"
    stage_dump(
        spark, write_text(tmp_path / "old.txt", record(9, "OLD", "C")), str(staging_dir)
    )
    stage_dump(
        spark,
        write_text(tmp_path / "new.txt", SAMPLE_DUMP + record("x", "A")),
        str(staging_dir),
    )

    assert sum(read_csv_parts(staging_dir / "staging_problems.csv"), []) == [
        ["file_no", "line_no", "field", "problem", "raw_text", "effect"],
        ["1", "41", "id_product", "unreadable", "x", "record skipped"],
    ]
    with stop_before_publishing():
        load_staging_csv(spark, str(staging_dir), tables_dir)
    assert not Warehouse(spark, tables_dir)
    assert (
        collect_catalog_rows(load_staging_csv(spark, str(staging_dir), tables_dir))
        == SAMPLE_TABLES
    )


def test_bulk_load_cascades_rejections_with_reasons(
    spark, odd_dir, tmp_path, tables_dir
):
    warehouse = load_staging_csv(
        spark, restore_staging(spark, odd_dir, str(tmp_path)), tables_dir
    )

    assert audit_catalog(warehouse).filter("violations > 0").collect() == []
    assert collect_sorted_rows(warehouse["review"], "id_review", "id_product") == [
        (1, 1),
        (2, None),
        (3, 1),
        (4, 4),
    ]
    reason_by_line = dict(
        collect_sorted_rows(warehouse["csv_quarantine"], "line_text", "reason")
    )
    assert reason_by_line[",A1,no key,,,,"] == "null key"
    assert reason_by_line["14,Chain,13"] == "id_category_father not in categories"
    assert reason_by_line["1,14"] == "id_category_son not in categories"
    assert reason_by_line["2,2000-1-1,C1,5,1,1"] == "id_product not in product"
    assert reason_by_line['8,A8,"cut, short'].startswith("* broken")
