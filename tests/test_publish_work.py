"""Tests for publishing pages when reviews are heavily skewed towards one product."""

from shelfmark.jobs import publish
from shelfmark.sources.tables import read_catalog
from tests.helpers import assert_matches_sql, write_data_folder
from tests.workload import workload


def assert_pages_match_sql(spark, data_dir: str) -> None:
    pages_df = publish.summarize_pages(
        publish.build_product_pages(read_catalog(spark, data_dir))
    )
    assert_matches_sql(pages_df, "publish_product_pages", data_dir)


def test_hot_product_does_not_force_global_sort_of_other_reviews(spark, tmp_path):
    hot_count, other_count = 100_001, 400_000
    review_rows = [
        (n, 0 if n < hot_count else 1 + n % 99) for n in range(hot_count + other_count)
    ]
    data_dir = write_data_folder(
        tmp_path, product=[(n,) for n in range(101)], review=review_rows
    )

    with workload(spark) as metrics:
        assert_pages_match_sql(spark, data_dir)

    assert 0 < metrics["rows_shuffled"] < other_count + 4 * hot_count


def test_hot_product_pages_match_sql(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(publish, "WINDOW_ROWS", 3)
    assert_pages_match_sql(spark, odd_dir)
