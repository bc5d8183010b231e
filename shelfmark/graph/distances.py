"""Shortest paths to the nearest of many targets."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfmark.graph.links import build_product_edges
from shelfmark.graph.propagation import propagate_min_label
from shelfmark.scratch import save


def hops_to_best_seller(
    product: DataFrame, product_similar: DataFrame, top_rank: int = 100
) -> DataFrame:
    """Return each product's nearest best seller and the number of hops to it.

    A best seller has a sales rank from 1 to ``top_rank``. Ties are broken by lowest id.
    """
    nodes = product.selectExpr(
        "id_product AS node", f"salesrank BETWEEN 1 AND {top_rank:d} AS is_target"
    )
    return find_nearest_target(
        nodes, build_product_edges(product, product_similar)
    ).selectExpr("node AS id_product", "hops", "target AS id_best_seller")


def find_nearest_target(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(node, hops, target)`` per ``(node, is_target)`` row; nulls if none is reachable.

    Runs a multi-source breadth-first search from the targets over the reversed edges.
    """
    reversed_edges = edges.selectExpr("dst AS src", "src AS dst", "1 AS length")
    graph = save(reversed_edges.union(nodes.selectExpr("node", "node", "0")))
    initial_labels = nodes.selectExpr(
        "node", "IF(is_target, struct(0L AS hops, node AS target), NULL) AS label"
    )
    labels = propagate_min_label(
        initial_labels, graph, "struct(label.hops + length AS hops, label.target)"
    )
    return labels.selectExpr("node", "INT(label.hops) AS hops", "label.target")
