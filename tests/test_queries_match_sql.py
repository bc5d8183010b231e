"""Check that queries expressible in SQL match their reference SQL in columns, types and rows."""

import pytest

from shelfmark.operators import joins
from shelfmark.plans import discover_queries, list_sql_queries
from shelfmark.session import map_concurrently, session_settings
from tests.helpers import assert_matches_sql

QUERIES = discover_queries()
JOIN_HEAVY_QUERIES = (
    "load_catalog",
    "merge_dump_into_all_tables",
    "withdraw_product_group",
    "category_subtree_totals",
    "co_reviewed_pairs",
    "similar_components",
    "hops_to_best_seller",
    "stream_distinct_reviews",
)


def test_queries_match_sql_with_broadcast_joins_disabled(spark, odd_dir, monkeypatch):
    def check_query(name: str) -> None:
        assert_matches_sql(QUERIES[name](spark, odd_dir), name, odd_dir)

    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        map_concurrently(spark, check_query, JOIN_HEAVY_QUERIES)


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(list_sql_queries())))
def test_queries_without_reference_sql_return_no_rows_for_empty_tables(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []
