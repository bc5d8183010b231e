"""Test top reviewers on skewed data that exceeds the per-task row limit.

Half of the reviews belong to a single product.
"""

from shelfmark.operators import frames
from shelfmark.reports.customers import top_reviewers_per_group
from tests.helpers import make_df, collect_sorted_rows
from tests.workload import workload


def test_skewed_review_product_join_bounds_rows_per_task(spark, monkeypatch):
    monkeypatch.setattr(frames, "TASK_ROWS", 2_000, raising=False)
    review_df = spark.range(0, 40_000, 1, 2).selectExpr(
        "IF(id < 20000, 0, 1 + id % 100) AS id_product",
        "concat('C', id % 10) AS customer",
    )
    product_df = make_df(
        spark, "product", [(n, None, None, "Toy" if n else "Book") for n in range(101)]
    )

    with workload(spark) as metrics:
        rows = collect_sorted_rows(top_reviewers_per_group(review_df, product_df, k=2))

    assert rows == [
        (group, n + 1, f"C{n}", 2_000) for group in ("Book", "Toy") for n in range(2)
    ]
    assert 0 < metrics["most_rows_per_task"] <= 2 * frames.TASK_ROWS
