import pytest

from shelfmark.llm import queries
from shelfmark.llm.url_filter import apply_url_rules
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpus import assert_matches_sql

# All hostnames are synthetic.
RULES = [
    ("Shop.test", None, "allow"),
    ("shop.test", "/ad", "block"),
    ("a.shop.test", "/", "allow"),
    ("tie.test", "/", "allow"),
    ("tie.test", "/", "block"),
    ("tie.test", "/", "block"),
    (None, "/", "allow"),
    ("other.test", "/", None),
]
EXPECTED_VERDICTS = {
    "http://shop.test": ("shop.test", "allow"),
    "http://www.shop.test/admin/x": ("shop.test/ad", "block"),
    "http://a.shop.test/ad": ("a.shop.test/", "allow"),
    "http://workshop.test/ad": (None, "review"),
    "http://tie.test/x": ("tie.test/", "block"),
    "http://other.test/": (None, "review"),
}


def test_verdicts_match_sql(spark, corpus):
    assert_matches_sql(spark, "url_verdicts", corpus)


@pytest.mark.parametrize("prefix_bytes", [0, 4])
def test_rule_precedence_holds_even_if_all_hash_prefixes_collide(spark, prefix_bytes):
    pages_df = make_df(
        spark, "page_id BIGINT, url STRING", enumerate(EXPECTED_VERDICTS)
    )
    rules_df = make_df(spark, "host STRING, path STRING, verdict STRING", RULES)
    verdicts_df = apply_url_rules(
        pages_df, rules_df, default="review", prefix_bytes=prefix_bytes
    )
    assert [row[3:] for row in collect_sorted_rows(verdicts_df)] == list(
        EXPECTED_VERDICTS.values()
    )


def test_applies_default_verdict_when_rules_are_empty(spark):
    pages_df = make_df(spark, "page_id BIGINT, url STRING", [(1, "http://a.test/b")])
    rules_df = make_df(spark, "host STRING, path STRING, verdict STRING", [])
    assert collect_sorted_rows(apply_url_rules(pages_df, rules_df)) == [
        (1, "a.test", "/b", None, "allow")
    ]


def test_plan_has_only_equi_joins_and_no_python_udfs(spark, sample_dir, capsys):
    queries.url_verdicts(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert not any(
        keyword in plan
        for keyword in ("Python", "Arrow", "NestedLoop", "Cartesian", "html")
    )
