"""Tests for physical plan properties that results on small datasets would not reveal."""

import re

import pytest

from shelfmark.plans import discover_queries

QUERIES = discover_queries()


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(name: str) -> str:
        QUERIES[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_top_reviewed_products_prunes_columns_and_avoids_global_sort(plan_of):
    plan = plan_of("top_reviewed_products")
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert sorted(schemas) == ["id_product:bigint", "id_product:bigint,title:string"]


def test_asin_lookup_pushes_filters_down_to_all_four_scans(plan_of):
    pushed_filters = re.findall(r"PushedFilters: (.*)", plan_of("product_by_asin"))
    assert len(pushed_filters) == 4 and all(
        "EqualTo(" in filters for filters in pushed_filters
    )


@pytest.mark.parametrize("name", ["most_helpful_reviews", "best_sellers_per_group"])
def test_top_k_applies_partial_limit_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "parse_dump_products",
        "parse_review_lines",
        "parse_category_nodes",
        "check_csv_types",
    ],
)
def test_parsing_stays_parallel_and_in_the_jvm(plan_of, name):
    assert not re.search("Python|SinglePartition|Cartesian|NestedLoop", plan_of(name))


@pytest.mark.parametrize(
    "name, scans",
    [
        ("check_csv_types", 6),
        ("build_category_tree", 1),
        ("link_product_categories", 1),
    ],
)
def test_lines_are_split_once_per_scan(plan_of, name, scans):
    assert plan_of(name).count("regexp_extract_all(") == scans
