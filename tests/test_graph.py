import random
from collections import Counter
from unittest.mock import Mock

import pytest

from shelfmark.graph import components, propagation, strong_components
from shelfmark.graph.distances import find_nearest_target
from shelfmark.plans import graph
from shelfmark.scratch import get_scratch_root
from shelfmark.sources.filesystem import Location
from tests.brute_force import (
    build_adjacency,
    connected_sets,
    shortest_distances,
    group_by_label,
    strongly_connected_sets,
)
from tests.helpers import assert_same_rows, connect_duckdb, make_df, collect_sorted_rows

EDGES_SCHEMA = "src BIGINT, dst BIGINT"


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_graph(data_dir):
    with connect_duckdb(data_dir) as conn:
        asin_by_id = dict(conn.sql("SELECT id_product, asin FROM product").fetchall())
        similar_rows = conn.sql("SELECT DISTINCT * FROM product_similar").fetchall()
    ids_by_asin = build_adjacency((asin, node) for node, asin in asin_by_id.items())
    return list(asin_by_id), [
        (src, dst)
        for src, asin in similar_rows
        if src in asin_by_id
        for dst in ids_by_asin[asin] - {src}
    ]


def assert_labelled_by_min_id(rows, nodes):
    assert sorted(node for node, _, _ in rows) == sorted(nodes)
    members = build_adjacency((label, node) for node, label, _ in rows)
    assert all(
        (label, size) == (min(members[label]), len(members[label]))
        for _, label, size in rows
    )


def test_strong_components(spark, data_dir):
    nodes, edges = load_graph(data_dir)
    rows = collect_sorted_rows(graph.similar_strong_components(spark, data_dir))

    assert_labelled_by_min_id(rows, nodes)
    assert group_by_label([row[:2] for row in rows]) == strongly_connected_sets(edges)


def test_pagerank_matches_twenty_power_iterations(spark, data_dir):
    nodes, edges = load_graph(data_dir)
    successors, scores = dict(build_adjacency(edges)), dict.fromkeys(
        nodes, 1 / len(nodes)
    )
    for _ in range(20):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in successors
        )
        next_scores = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for src, dst in edges:
            next_scores[dst] += 0.85 * scores[src] / len(successors[src])
        scores = next_scores

    assert_same_rows(graph.similar_pagerank(spark, data_dir).collect(), scores.items())


def test_communities_do_not_span_components(spark, odd_dir):
    nodes, edges = load_graph(odd_dir)
    rows = collect_sorted_rows(graph.similar_communities(spark, odd_dir))

    assert_labelled_by_min_id(rows, nodes)
    connected_components = connected_sets(edges)
    assert all(
        any(community <= component for component in connected_components)
        for community in group_by_label([row[:2] for row in rows])
    )


def test_communities_have_high_modularity(spark, sample_dir):
    edges = {frozenset(edge) for edge in load_graph(sample_dir)[1]}
    community_by_node = dict(
        collect_sorted_rows(
            graph.similar_communities(spark, sample_dir), "id_product", "id_community"
        )
    )

    intra_edge_fraction = sum(
        community_by_node[a] == community_by_node[b] for a, b in edges
    ) / len(edges)
    degree_sums = Counter(community_by_node[node] for edge in edges for node in edge)
    assert (
        intra_edge_fraction
        - sum((count / (2 * len(edges))) ** 2 for count in degree_sums.values())
        > 0.75
    )


def test_components_of_long_chains_and_a_hub(spark):
    edges = [(n, n + 1) for n in range(3_000) if n != 1_700] + [
        (n, -1) for n in range(4_000, 6_000)
    ]
    labels_df = components.label_components(make_df(spark, EDGES_SCHEMA, edges))
    assert group_by_label(labels_df.collect()) == connected_sets(edges)


def test_strong_components_of_a_long_ring_and_a_chain_of_cycles(spark):
    ring = [(n, (n + 1) % 500) for n in range(500)]
    cycles = [(n, n + 1) for n in range(499, 560)] + [
        (n + 2, n) for n in range(500, 558, 4)
    ]
    labels_df = strong_components.label_strong_components(
        make_df(spark, EDGES_SCHEMA, ring + cycles)
    )
    assert group_by_label(labels_df.collect()) == strongly_connected_sets(ring + cycles)


def test_wide_chain_converges_in_few_passes_and_cleans_up_checkpoints(
    spark, monkeypatch
):
    relax_spy = Mock(wraps=propagation._relax)
    monkeypatch.setattr(propagation, "_relax", relax_spy)
    edges = [(n, n - step) for n in range(5_000) for step in (1, 2, 3) if n >= step]
    nodes_df = make_df(
        spark, "node BIGINT, is_target BOOLEAN", [(n, n == 0) for n in range(5_000)]
    )

    def count_checkpoints() -> int:
        names = Location(spark, get_scratch_root(spark)).names()
        return sum(name.startswith("pass-") for name in names)

    checkpoints_before = count_checkpoints()
    nearest_df = find_nearest_target(nodes_df, make_df(spark, EDGES_SCHEMA, edges))

    assert collect_sorted_rows(nearest_df) == [(n, -(-n // 3), 0) for n in range(5_000)]
    assert relax_spy.call_count <= 11 and count_checkpoints() == checkpoints_before + 1


def test_nearest_target_on_long_bidirectional_chains(spark):
    ids = random.Random(4).sample(range(10_000), 1_301)
    edges = [*zip(ids[1:], ids), *zip(ids[:900], ids[1:]), (ids[700], ids[650])]
    targets = [ids[0], ids[400]]
    predecessors = build_adjacency(edge[::-1] for edge in edges)
    hops = {target: shortest_distances(target, predecessors) for target in targets}
    expected = [
        (node, *min((hops[target][node], target) for target in targets)) for node in ids
    ]

    nodes_df = make_df(
        spark, "node BIGINT, is_target BOOLEAN", [(n, n in targets) for n in [-1, *ids]]
    )
    assert collect_sorted_rows(
        find_nearest_target(nodes_df, make_df(spark, EDGES_SCHEMA, edges))
    ) == [(-1, None, None), *sorted(expected)]


def test_large_graph_is_reduced_before_label_propagation(spark, monkeypatch):
    propagation_spy = Mock(wraps=strong_components._first_above_and_below)
    monkeypatch.setattr(strong_components, "_first_above_and_below", propagation_spy)
    monkeypatch.setattr(strong_components, "STEP_EDGES", 400)
    rng = random.Random(7)
    rings = [(n, n - n % 20 + (n + 1) % 20) for n in range(600)]
    chain = [(n, n + 1) for n in range(599, 900)]
    random_edges = [
        (n, n + rng.randint(-4, 9)) for n in range(900, 1_400) for _ in range(2)
    ]
    edges = rings + chain + random_edges

    labels_df = strong_components.label_strong_components(
        make_df(spark, EDGES_SCHEMA, edges)
    )

    assert group_by_label(labels_df.collect()) == strongly_connected_sets(edges)
    assert all(
        call.args[0].filter("src != dst").count() <= 400
        for call in propagation_spy.mock_calls
    )
