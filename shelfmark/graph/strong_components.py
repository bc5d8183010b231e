"""Strongly connected components (SCCs) using forward-backward label propagation.

Under any fixed node ordering, all nodes of an SCC share the same minimum ancestor and minimum
descendant. If these are the same node, that node's SCC has been found. The remaining nodes are
partitioned by this pair, since an edge between two partitions cannot be on a cycle, and the process
repeats. As the graph shrinks, more orderings are tried at once, so few iterations are needed.

Label propagation takes many hops, so a large graph is first reduced in steps of a few hops each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from shelfmark.functions.sql import exprs
from shelfmark.graph.components import assign_product_components, label_components
from shelfmark.graph.links import (
    compute_degrees,
    build_product_edges,
    with_endpoint_values,
    with_self_loops,
)
from shelfmark.graph.propagation import propagate_min_label
from shelfmark.operators.frames import union_all
from shelfmark.operators.joins import broadcast_if_small, skew_join
from shelfmark.scratch import save
from shelfmark.session import map_concurrently

# Minimum edge budget per step, summed over all copies of the graph, however small the graph is.
STEP_EDGES = 20_000
# Above this total edge count, extra copies cost more than the steps they save.
MAX_STEP_EDGES = 200_000
MAX_ORDERINGS = 64

# Graph reduction continues while each round leaves at most this fraction of the edges.
SHRINK_RATIO = 0.75


def find_product_strong_components(
    product: DataFrame, product_similar: DataFrame
) -> DataFrame:
    """Return the lowest id and the size of each product's strongly connected component."""
    labels = label_strong_components(build_product_edges(product, product_similar))
    return assign_product_components(product, labels, "id_component", "component_size")


def label_strong_components(
    edges: DataFrame, max_orderings: int = MAX_ORDERINGS
) -> DataFrame:
    """Return ``(node, label)`` for at least the nodes on cycles, with one label per SCC."""
    edges, removed_by_step = _reduce_graph(
        save(edges.filter("src != dst").select("src", "dst"))
    )
    labels = _split_into_components(edges, max_orderings).filter("node != label")
    for removed_nodes in reversed(removed_by_step):
        restored_labels = (
            _relabel_edges(removed_nodes, labels)
            .filter("src = dst")
            .select("node", "src")
            .distinct()
        )
        labels = labels.union(save(restored_labels))
    return save(labels.union(labels.selectExpr("label AS node", "label").distinct()))


def _reduce_graph(edges: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return a smaller graph that preserves reachability, and the nodes removed by each step.

    Removed nodes are ``(node, src, dst)`` rows: the node belongs to any SCC with both endpoints.
    """
    removed_by_step, edge_count = [], edges.count()
    while edge_count > STEP_EDGES:
        edges = save(_trim_sources_and_sinks(edges))
        for step in (
            _contract_mutual_edges,
            _eliminate_low_degree_nodes,
            _eliminate_low_degree_nodes,
        ):
            edges, removed_nodes = step(edges)
            edges = save(edges.filter("src != dst").distinct())
            removed_by_step.append(removed_nodes)
        edge_count, prev_edge_count = edges.count(), edge_count
        if edge_count > SHRINK_RATIO * prev_edge_count:
            break
    return edges, removed_by_step


def _contract_mutual_edges(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge nodes connected in both directions, which often creates new mutual edges."""
    reversed_edges = edges.filter("src > dst").selectExpr("dst AS src", "src AS dst")
    mutual_edges = edges.filter("src < dst").join(
        reversed_edges, ["src", "dst"], "left_semi"
    )
    labels = save(label_components(mutual_edges).filter("node != label"))
    contracted_edges = _relabel_edges(edges, broadcast_if_small(labels))
    return contracted_edges, labels.selectExpr("node", "label AS src", "label AS dst")


def _eliminate_low_degree_nodes(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replace an independent set of nodes with bypass edges, without increasing the edge count."""
    is_low_degree = "DOUBLE(incoming) * outgoing <= incoming + outgoing"
    candidates = save(
        compute_degrees(edges)
        .filter(is_low_degree)
        .selectExpr("node", "xxhash64(node) AS turn")
    )
    deferred = with_endpoint_values(
        edges, broadcast_if_small(candidates), "turn"
    ).selectExpr("IF(src_turn > dst_turn, src, dst) AS node")
    eliminated = broadcast_if_small(
        save(candidates.select("node").join(deferred, "node", "left_anti"))
    )
    in_edges, out_edges, remaining_edges = (
        skew_join(edges, eliminated.toDF(endpoint), [endpoint], how)
        for endpoint, how in (
            ("dst", "left_semi"),
            ("src", "left_semi"),
            ("src", "left_anti"),
        )
    )
    bypass_edges = save(
        skew_join(in_edges.toDF("src", "node"), out_edges.toDF("node", "dst"), ["node"])
    )
    remaining_edges = skew_join(
        remaining_edges, eliminated.toDF("dst"), ["dst"], "left_anti"
    )
    return remaining_edges.union(bypass_edges.select("src", "dst")), bypass_edges


def _relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace ``src`` and ``dst`` with their labels, leaving unlabeled endpoints unchanged."""
    for endpoint in ("src", "dst"):
        joined = skew_join(edges, labels.toDF(endpoint, "label"), [endpoint], "left")
        edges = joined.withColumn(endpoint, coalesce("label", endpoint)).drop("label")
    return edges


def _split_into_components(edges: DataFrame, max_orderings: int) -> DataFrame:
    """Return ``(node, label)`` for at least the nodes on cycles; a label is a node in its SCC."""
    label_dfs = [edges.selectExpr("src AS node", "src AS label").limit(0)]
    edge_budget = STEP_EDGES
    while edge_count := edges.count():
        edge_budget = max(edge_budget, min(edge_count, MAX_STEP_EDGES))
        graph = save(with_self_loops(_trim_sources_and_sinks(edges)))
        assignments = save(
            _first_above_and_below(graph, min(edge_budget // edge_count, max_orderings))
        )
        resolved = assignments.filter("root IS NOT NULL")
        root_labels = resolved.groupBy("root").agg(*exprs("min(node) AS label"))
        label_dfs.append(
            skew_join(resolved, root_labels, ["root"]).select("node", "label")
        )
        unresolved_edges = with_endpoint_values(
            graph.filter("src != dst"), assignments.filter("root IS NULL"), "piece"
        )
        edges = save(
            unresolved_edges.filter("src_piece = dst_piece").select("src", "dst")
        )
    return save(union_all(label_dfs))


def _trim_sources_and_sinks(edges: DataFrame) -> DataFrame:
    """Drop the edges of nodes with zero in-degree or zero out-degree."""
    internal_nodes = compute_degrees(edges).filter("incoming > 0 AND outgoing > 0")
    return with_endpoint_values(edges, internal_nodes, "incoming").select("src", "dst")


def _first_above_and_below(graph: DataFrame, num_orderings: int) -> DataFrame:
    """Return ``(node, root, piece)`` from each node's minimum ancestor and minimum descendant.

    ``root`` identifies a node that is both, if any, and ``piece`` is the partition's hash.

    Each ordering runs on its own copy of the graph and is defined by a hash, which is a permutation
    on a single 64-bit value. Partitions whose hashes collide are simply split again as one.

    The first ordering starts at a pivot, the node with the highest min(in-degree, out-degree). It
    is likely to be in the largest SCC, which would otherwise stay unresolved until one of its nodes
    happened to sort first.
    """
    pivot_sql = "max(struct(least(incoming, outgoing), node)).node"
    pivot = compute_degrees(graph).selectExpr(pivot_sql).first()[0] or 0
    pivot_mask = f"(xxhash64(BIGINT({pivot:d})) ^ shiftleft(1L, 63))"
    copies = graph.selectExpr("*", f"explode(sequence(0, {num_orderings - 1})) AS copy")

    def build_sort_key(node_col: str) -> str:
        hash_sql = f"xxhash64({node_col} ^ shiftleft(BIGINT(copy), 48)) ^ {pivot_mask}"
        return hash_sql if num_orderings == 1 else f"struct({hash_sql} AS code, copy)"

    sort_keys = copies.filter("src = dst").selectExpr(
        "src AS node", f"{build_sort_key('src')} AS place"
    )

    def propagate_sort_keys(direction: tuple[str, str]) -> DataFrame:
        edges = copies.selectExpr(*map(build_sort_key, direction), "INT(src != dst)")
        initial_labels = sort_keys.selectExpr("place AS node", "place AS label")
        return propagate_min_label(initial_labels, edges.toDF("src", "dst", "length"))

    directions = [("src", "dst"), ("dst", "src")]
    min_ancestors, min_descendants = map_concurrently(
        graph.sparkSession, propagate_sort_keys, directions
    )
    label_pairs = min_ancestors.toDF("place", "above").join(
        min_descendants.toDF("place", "below"), "place"
    )
    root_sql = "min(IF(above = below, above, NULL))"
    partition_sql = "bit_xor(xxhash64(above, below))"
    by_node = sort_keys.join(label_pairs, "place").groupBy("node")
    return by_node.agg(*exprs(f"{root_sql} AS root", f"{partition_sql} AS piece"))
