"""Compare the generic operators with brute-force results, including their hot-key code paths."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, combinations

import pytest

from shelfmark.graph.components import label_components
from shelfmark.operators import conflicts, hierarchy, joins, ordering
from shelfmark.operators.frames import SEQUENCE_BLOCK_SIZE, count_by, explode_sequence
from shelfmark.operators.suggest import _count_votes_with_long_lists, recommend_top_k
from shelfmark.session import session_settings
from tests.helpers import make_df, collect_sorted_rows, sort_rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_skew_join_lets_aqe_split_hot_key(spark):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "32",
    }
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS load"
    )
    with session_settings(spark, skew_conf):
        joined_df = joins.skew_join(skewed_df, count_by(skewed_df, "key", "n"), ["key"])
        result_df = joined_df.groupBy("key").max("n", "load").orderBy("key").limit(1)
        assert result_df.collect()[0][1] == 30_000
        assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("nulls_match, found", [(False, None), (True, "none")])
def test_skew_join_is_null_safe_only_when_requested(spark, nulls_match, found):
    df = make_df(spark, "key INT", [(1,), (None,)])
    lookup_df = make_df(spark, "key INT, name STRING", [(1, "one"), (None, "none")])
    joined_df = joins.skew_join(df, lookup_df, ["key"], "left", nulls_match=nulls_match)
    assert collect_sorted_rows(joined_df) == [(1, "one"), (None, found)]


def test_does_not_broadcast_above_row_threshold(spark, monkeypatch):
    existing_df = spark.range(10)
    batch_df = spark.range(3)
    assert collect_sorted_rows(
        joins.JoinBatch(batch_df).narrow(existing_df, ["id"])
    ) == [(0,), (1,), (2,)]
    assert joins.broadcast_if_small(batch_df) is not batch_df

    monkeypatch.setattr(joins, "BROADCAST_ROWS", 2)
    assert joins.JoinBatch(batch_df).narrow(existing_df, ["id"]) is existing_df
    assert joins.broadcast_if_small(batch_df) is batch_df


def test_insert_ignores_conflicts(spark):
    existing_df = make_df(spark, "id INT, name STRING", [(1, "stored")])
    staged_df = make_df(
        spark,
        "n INT, id INT, name STRING",
        [(1, 1, "late"), (3, 2, "second"), (2, 2, None)],
    )
    inserts_df = conflicts.select_rows_to_insert(existing_df, staged_df, ["id"], "n")
    assert collect_sorted_rows(inserts_df, "id", "name") == [(2, None)]


def test_row_numbers_and_running_max_span_partitions(spark):
    rng = random.Random(1)
    rows = [
        (n, rng.choice([None, "hot", "hot", f"k{n % 9}"]), n + rng.randrange(300))
        for n in range(400)
    ]
    df = make_df(spark, "n INT, key STRING, value INT", rng.sample(rows, len(rows)))
    key_counts = Counter()
    expected_positions = [
        (n, key_counts.update([key]) or key_counts[key]) for n, key, _ in rows
    ]
    expected_maxima = [None, *accumulate((value for *_, value in rows[:-1]), max)]

    with session_settings(spark, NO_COALESCE_CONF):
        numbered_df = ordering.number_rows(df, ["n"], "id", after=10)
        assert collect_sorted_rows(numbered_df, "n", "id") == [
            (n, n + 11) for n in range(400)
        ]
        running_max_df = ordering.with_preceding_max(df, ["n"], "value", "top")
        assert collect_sorted_rows(running_max_df, "n", "top") == list(
            enumerate(expected_maxima)
        )
        for window_rows in (10, 1_000):
            group_numbered_df = ordering.number_within_groups(
                df, ["key"], ["n"], "place", window_rows
            )
            assert (
                collect_sorted_rows(group_numbered_df, "n", "place")
                == expected_positions
            )


def test_hierarchy_traversal_terminates_on_deep_chains_and_long_cycles(spark):
    chain = [(n, n - 1 if n else None) for n in range(600)]
    orphans = [(n, n - 1) for n in range(1_000, 1_300)]
    cycle = [(2_000 + n, 2_000 + (n + 1) % 70) for n in range(70)]
    nodes_df = make_df(spark, "node BIGINT, parent BIGINT", chain + orphans + cycle)

    resolved_df = hierarchy.resolve_roots(nodes_df.selectExpr("*", "'.' AS label"))
    assert collect_sorted_rows(resolved_df) == [
        *((n, "rooted", 0, n, "." * (n + 1)) for n, _ in chain),
        *((n, "orphan", None, None, None) for n, _ in orphans),
        *((n, "loop", None, None, None) for n, _ in cycle),
    ]
    expected_ancestors = [
        (2_000 + n, 2_000 + (n + step) % 70, step)
        for n in range(70)
        for step in range(1, 70)
    ]
    assert collect_sorted_rows(
        hierarchy.find_ancestors(nodes_df.filter("node >= 2000"))
    ) == sorted(expected_ancestors)


@pytest.fixture(scope="module")
def sets():
    """Return random sets with many frequent members and a near-duplicate cluster larger than a tile."""
    rng = random.Random(2)
    weights = [1 / (rank + 1) for rank in range(200)]
    sets_by_item = {
        item: set(rng.choices(range(200), weights, k=rng.randrange(1, 14)))
        for item in range(300)
    }
    for item in rng.sample(range(300, 900), 330):
        sets_by_item[item] = set(
            rng.sample(range(1_000, 1_008), rng.randrange(2, 9))
        ) | {-item}
    return sets_by_item


def compute_pairwise_jaccard(sets):
    for a, b in combinations(sorted(sets), 2):
        yield a, b, len(sets[a] & sets[b]), Fraction(
            len(sets[a] & sets[b]), len(sets[a] | sets[b])
        )


@pytest.mark.parametrize("long_list", [4, 1_000])
def test_recommendations_are_exact_with_long_lists(spark, long_list):
    rng = random.Random(3)
    item_lists = {
        via: rng.sample(range(60), rng.choice([1, 3, 4, 9, 50])) for via in range(15)
    }
    seeds = [
        (owner, via)
        for owner in range(80)
        for via in rng.sample(range(16), rng.randrange(5))
    ]
    known_pairs = {
        (owner, rng.randrange(60)) for owner in range(80) for _ in range(owner)
    }
    votes = defaultdict(Counter)
    for owner, via in seeds:
        votes[owner].update(
            item for item in item_lists.get(via, []) if (owner, item) not in known_pairs
        )
    expected = [
        (owner, pos, item, count)
        for owner, counts in votes.items()
        for pos, (item, count) in enumerate(
            sorted(counts.items(), key=lambda v: (-v[1], v[0]))[:3], 1
        )
    ]

    recommendations_df = recommend_top_k(
        make_df(spark, "owner BIGINT, via BIGINT", seeds),
        make_df(
            spark,
            "via BIGINT, item BIGINT",
            [(via, n) for via in item_lists for n in item_lists[via]],
        ),
        make_df(spark, "owner BIGINT, item BIGINT", known_pairs),
        k=3,
        long_list=long_list,
    )
    assert collect_sorted_rows(
        recommendations_df, "owner", "pos", "item", "votes"
    ) == sort_rows(expected)


def test_vote_rows_scale_linearly_with_three_long_lists(spark):
    seeds_df = spark.range(6_000).selectExpr("id DIV 3 AS owner", "id % 3 AS via")
    lists_df = spark.range(6_000).selectExpr(
        "id % 3 AS via", "id DIV 3 * (1 + id % 3) AS item"
    )
    known_df = make_df(spark, "owner BIGINT, item BIGINT", [])
    votes_df = _count_votes_with_long_lists(
        seeds_df, lists_df, count_by(lists_df, "via", "length"), known_df, k=3
    )
    assert collect_sorted_rows(count_by(votes_df, "item", "owners")) == [
        (0, 2_000),
        (6, 2_000),
        (12, 2_000),
    ]


def test_explode_sequence_crosses_block_boundaries(spark):
    upper_bounds = [1, SEQUENCE_BLOCK_SIZE, 2 * SEQUENCE_BLOCK_SIZE + 1]
    exploded_df = explode_sequence(
        make_df(spark, "last BIGINT", [(bound,) for bound in upper_bounds]), "last", "n"
    )
    assert collect_sorted_rows(exploded_df) == [
        (bound, n + 1) for bound in upper_bounds for n in range(bound)
    ]
