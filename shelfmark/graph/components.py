"""Connected components using iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfmark.functions.sql import exprs
from shelfmark.graph.links import (
    with_reverse_edges,
    build_product_edges,
    with_endpoint_values,
    with_self_loops,
)
from shelfmark.operators.joins import broadcast_if_small, skew_join
from shelfmark.scratch import save

RADIUS = 4


def similar_components(product: DataFrame, product_similar: DataFrame) -> DataFrame:
    """Return the lowest id and the size of each product's weakly connected component."""
    labels = label_components(build_product_edges(product, product_similar))
    return assign_product_components(product, labels, "id_component", "component_size")


def summarize_components(labels: DataFrame, id_col: str, size_col: str) -> DataFrame:
    """Convert ``(node, label)`` rows to ``id_product`` with its component's lowest id and size."""
    components = labels.groupBy("label").agg(
        *exprs(f"min(node) AS {id_col}", f"count(*) AS {size_col}")
    )
    return skew_join(labels, components, ["label"]).selectExpr(
        "node AS id_product", id_col, size_col
    )


def assign_product_components(
    product: DataFrame, labels: DataFrame, id_col: str, size_col: str
) -> DataFrame:
    """Like ``summarize_components``, but add each unlabeled product as a singleton component."""
    return product.join(
        summarize_components(labels, id_col, size_col), "id_product", "left"
    ).selectExpr(
        "id_product",
        f"coalesce({id_col}, id_product) AS {id_col}",
        f"coalesce({size_col}, 1) AS {size_col}",
    )


def label_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, label)`` for the endpoints of ``edges``; connected nodes share a label.

    Each node is merged into the node with the lowest hash within ``RADIUS`` hops, and the
    contracted graph is labeled recursively. Even a chain shrinks by a factor of ``RADIUS + 1``
    per level, so the recursion depth is logarithmic.
    """
    graph = save(with_self_loops(with_reverse_edges(edges)))
    labels = _select_first_label(graph.selectExpr("dst", "src AS label"))
    if (edge_count := graph.count()) == 0:
        return labels
    hinted_graph = broadcast_if_small(graph, edge_count)
    for _ in range(RADIUS - 1):
        labels = _select_first_label(
            skew_join(labels.withColumnRenamed("node", "src"), hinted_graph, ["src"])
        )
    labels = save(labels)
    cross_edges = with_endpoint_values(
        graph.filter("src < dst"), labels, "label"
    ).filter("src_label != dst_label")
    coarse_labels = label_components(
        cross_edges.selectExpr("src_label AS src", "dst_label AS dst")
    )
    merged = skew_join(labels, coarse_labels.toDF("label", "coarse"), ["label"], "left")
    return merged.selectExpr("node", "coalesce(coarse, label) AS label")


def _select_first_label(candidates: DataFrame) -> DataFrame:
    min_hash_label = expr("min_by(label, xxhash64(label)) AS label")
    return candidates.groupBy(expr("dst AS node")).agg(min_hash_label)
