"""Test queries on a small synthetic dataset against hand-computed results, one case per rule."""

import math
from datetime import date

import pytest

from shelfmark.dump.nested import nested_records
from shelfmark.dump.records import parse_dump
from shelfmark.jobs.load_csv import read_staged_table
from shelfmark.plans import discover_queries
from shelfmark.schemas import PRODUCT
from shelfmark.sources.archive import restore_staging
from shelfmark.sources.tables import read_table
from shelfmark.sources.warehouse import Warehouse
from tests.helpers import collect_sorted_rows, write_data_folder

LONG_ID = "c" * 15
CSV_FILES = {
    "Product.csv": [
        '1,A,"a, ""b""",Book,1,1,4.5',
        "01,B,,,,,",
        "2,A,,,,,",
        ",A,,,,,",
        "3,C,,,1e3,,",
        '4,D,a"b,,,,',
    ],
    "Categories.csv": ["5,own father,5", "6,orphan,+007", "8,below an orphan,6"],
    "Product_similar.csv": ["1,C", "3,a"],
    "Customers.csv": ["c" * 14, LONG_ID],
    "Review.csv": [
        f"1,2024-2-29,{LONG_ID},10,,",
        "1,2023-2-29,nobody,,,",
        ",,nobody,,,",
    ],
}
DUMP = """Id: 1
ASIN: A
title: renamed
group: Book
salesrank: x
similar: 3  GONE  C
categories: 1
|Books[1]
reviews: total: 2  downloaded: 1  avg rating: 4
2020-1-2  cutomer: ann  rating: 5  votes: 3  helpful: 1
2020-2-30  cutomer: bo  rating: 3  votes: 0  helpful: 0
Id: 2
ASIN: B
group: Book
salesrank: 2
similar: many  C  A
Id: 2
similar: 2  A  GONE
Id: x
ASIN: GONE
categories: 2
Id: 9""".split("\n")
JAN_1, JAN_29, JAN_30 = (date(2023, 1, day) for day in (1, 29, 30))
MARCH = date(2024, 3, 5)
REVIEWS = [
    *[(1, JAN_1, "ann", 5, 2, 2)] * 5,
    *[(1, JAN_29, "bo", 2)] * 5,
    *[(1, MARCH, "ann")] * 5,
    (2, JAN_30, "ann", 1, 9, 8),
    (77, None, "Ann", 4),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("worked"),
        csv_lines=[
            (1, name, *row)
            for name in CSV_FILES
            for row in enumerate(CSV_FILES[name], 1)
        ],
        dump_lines=[(1, *line) for line in enumerate(DUMP, 1)],
        product=[
            (1, "A", None, "Book", None, 1),
            (2, "B", None, "Book", None, 2),
            (3, "C", None, "Book", None, 8),
            (4, "D", None, "Book", None, 0),
        ],
        categories=[(10, "root", None), (11, "leaf", 10), (12, None, 12)],
        product_categories=[(1, 10), (2, 10), (2, 11), (3, 11), (77, 11)],
        product_similar=[
            (1, "A"),
            (1, "B"),
            (2, "A"),
            (2, "C"),
            (3, "A"),
            (4, "A"),
            (77, "A"),
        ],
        customer=[("ann",), ("bo",), ("idle",)],
        review=[(n, *row) for n, row in enumerate(REVIEWS)],
    )


def test_malformed_product_lines_are_quarantined_with_reasons(
    spark, data_dir, tmp_path
):
    staging_dir = restore_staging(spark, data_dir, str(tmp_path))
    read_staged_table(spark, staging_dir, PRODUCT, f"{tmp_path}/tables")

    quarantine_df = Warehouse(spark, f"{tmp_path}/tables")["unreadable_product"]
    bad_number_row, bad_quote_row = collect_sorted_rows(
        quarantine_df, "line_no", "line_text", "reason"
    )
    assert bad_number_row == (5, "3,C,,,1e3,,", "total_review unreadable: 1e3")
    assert bad_quote_row[:2] == (6, '4,D,a"b,,,,') and "broken" in bad_quote_row[2]


def test_nested_record_has_typed_product_fields_and_reviews(spark, data_dir):
    nested_df = nested_records(parse_dump(read_table(spark, data_dir, "dump_lines")))
    expected_reviews = [(date(2020, 1, 2), "ann", 5, 3, 1), (None, "bo", 3, 0, 0)]
    assert collect_sorted_rows(
        nested_df.filter("record_no = 1"), *PRODUCT.columns, "reviews"
    ) == [(1, "A", "renamed", "Book", 2, None, 4.0, expected_reviews)]
