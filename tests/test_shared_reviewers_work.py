"""Tests for shared reviewer counts when linked products' reviews exceed the per-task row limit."""

import pytest

from shelfmark.operators import frames
from shelfmark.plans import analytics
from shelfmark.reports.affinity import link_shared_reviewers
from tests.helpers import assert_matches_sql, make_df, collect_sorted_rows
from tests.workload import workload


def test_shared_reviewers_are_counted_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(frames, "TASK_ROWS", 2_000, raising=False)
    customer_expr = "IF(id < 20000, 'guest', concat('C', id % 2)) AS customer"
    review_df = spark.range(0, 40_000, 1, 2).selectExpr(
        "id % 100 AS id_product", customer_expr
    )
    product_df = make_df(spark, "product", [(n, f"A{n}") for n in (0, 1, 2, 100)])
    similar_df = make_df(spark, "product_similar", [(0, "A1"), (0, "A2"), (0, "A100")])

    with workload(spark) as metrics:
        rows = collect_sorted_rows(
            link_shared_reviewers(product_df, similar_df, review_df)
        )

    assert rows == [(0, 1, 1, 1 / 3), (0, 2, 2, 1.0), (0, 100, 0, 0.0)]
    assert 0 < metrics["most_rows_per_task"] <= 2 * frames.TASK_ROWS


def test_shared_reviewer_counts_are_exact_for_hub_products_when_batched(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "TASK_ROWS", 40)
    audiences = {n: {"guest", f"C{n}", f"C{n % 7}", f"only{n}"} for n in range(3, 100)}
    audiences |= {
        0: {"guest", *(f"C{n}" for n in range(60))},
        1: {"guest", "C3"},
        2: set(),
    }
    links = sorted({(n, hub) for n in audiences for hub in range(3) if n != hub})
    review_rows = [(n, customer) for n in audiences for customer in audiences[n]]
    review_df = make_df(
        spark, "id_product BIGINT, customer STRING", review_rows + review_rows[::5]
    )
    product_df = make_df(spark, "product", [(n, f"A{n}") for n in audiences])
    similar_df = make_df(spark, "product_similar", [(a, f"A{b}") for a, b in links])

    def build_expected_row(a, b):
        shared_count = len(audiences[a] & audiences[b])
        return a, b, shared_count, shared_count / len(audiences[a] | audiences[b])

    rows = collect_sorted_rows(link_shared_reviewers(product_df, similar_df, review_df))
    assert rows == [build_expected_row(a, b) for a, b in links]


@pytest.mark.parametrize(
    "name", ["link_shared_reviewers", "co_reviewed_pairs", "edition_families"]
)
def test_audience_reports_match_sql_when_batched(spark, sample_dir, monkeypatch, name):
    monkeypatch.setattr(frames, "TASK_ROWS", 2_000)
    assert_matches_sql(getattr(analytics, name)(spark, sample_dir), name, sample_dir)
