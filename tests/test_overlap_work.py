"""Tests for audience overlap when audiences are large relative to the per-task row limit."""

import pytest

from shelfmark.operators import frames
from shelfmark.plans import analytics
from tests.helpers import assert_matches_sql


@pytest.fixture
def review(spark, monkeypatch):
    monkeypatch.setattr(frames, "TASK_ROWS", 2_000, raising=False)
    customer_expr = "IF(id < 20000, 'guest', concat('C', id % 3)) AS customer"
    return spark.range(0, 40_000, 1, 2).selectExpr(
        "id % 100 AS id_product", customer_expr
    )


def test_similar_audiences_match_sql_when_batched(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(frames, "TASK_ROWS", 2_000, raising=False)
    pairs_df = analytics.approx_similar_audiences(spark, sample_dir)
    assert_matches_sql(pairs_df, "approx_similar_audiences", sample_dir)
