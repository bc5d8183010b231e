"""Compare sketch-based approximate aggregates with exact DuckDB results."""

import math

import pytest

from shelfmark.plans import analytics
from tests.helpers import connect_duckdb, collect_sorted_rows, sort_rows


@pytest.fixture(params=["large", "odd"])
def data_dir(request, data_root, odd_dir):
    return str(data_root / "sf0.1") if request.param == "large" else odd_dir


def run_exact_query(data_dir, sql):
    with connect_duckdb(data_dir) as conn:
        return sort_rows(conn.sql(sql).fetchall())


def assert_close_counts(estimated, expected):
    assert [row[:2] for row in estimated] == [row[:2] for row in expected]
    assert [row[2] for row in estimated] == pytest.approx(
        [row[2] for row in expected], rel=0.04, abs=1
    )


def test_approx_category_reviewers_within_tolerance(spark, data_dir):
    sql = """SELECT id_category_son, count(*), count(DISTINCT customer)
             FROM (SELECT DISTINCT * FROM product_categories) JOIN review USING (id_product)
             WHERE customer IS NOT NULL GROUP BY ALL"""
    assert_close_counts(
        collect_sorted_rows(analytics.approx_category_reviewers(spark, data_dir)),
        run_exact_query(data_dir, sql),
    )


def test_approx_active_reviewers_within_tolerance(spark, data_dir):
    sql = """WITH dated AS (FROM review WHERE customer IS NOT NULL AND data_review IS NOT NULL)
             SELECT today, count(*), count(DISTINCT customer)
             FROM (SELECT DISTINCT data_review AS today FROM dated)
             JOIN dated ON data_review BETWEEN today - 29 AND today GROUP BY ALL"""
    assert_close_counts(
        collect_sorted_rows(analytics.approx_active_reviewers(spark, data_dir)),
        run_exact_query(data_dir, sql),
    )


def test_approx_vote_quantiles_within_rank_error(spark, data_dir):
    sql = """SELECT prod_group, rating, count(*), list(votes ORDER BY votes)
             FROM review JOIN product USING (id_product) WHERE votes IS NOT NULL GROUP BY ALL"""
    estimated = collect_sorted_rows(analytics.approx_vote_quantiles(spark, data_dir))
    expected = run_exact_query(data_dir, sql)

    assert [row[:3] for row in estimated] == [row[:3] for row in expected]
    for row, (*_, n, votes) in zip(estimated, expected):
        for q, value in zip((0.5, 0.9, 0.99), row[3:]):
            assert (
                value
                in votes[
                    max(math.floor((q - 0.005) * n) - 1, 0) : math.ceil((q + 0.005) * n)
                ]
            )
