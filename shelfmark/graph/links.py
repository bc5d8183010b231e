"""Build and transform edge lists: ``(src, dst)`` rows of product ids."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfmark.functions.sql import exprs
from shelfmark.operators.joins import skew_join


def build_product_edges(
    product: DataFrame, product_similar: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return distinct edges from each product to the other products whose ASINs it lists.

    The product columns in ``extra_cols`` are included as ``src_<name>`` and ``dst_<name>``.
    """
    sources = product.selectExpr(
        "id_product AS src", *(f"{name} AS src_{name}" for name in extra_cols)
    )
    targets = product.selectExpr(
        "asin AS asin_similar",
        "id_product AS dst",
        *(f"{name} AS dst_{name}" for name in extra_cols),
    )
    pairs = product_similar.selectExpr("id_product AS src", "asin_similar").distinct()
    source_pairs = skew_join(pairs, sources, ["src"])
    return (
        skew_join(source_pairs, targets, ["asin_similar"])
        .filter("src != dst")
        .drop("asin_similar")
    )


def to_undirected(edges: DataFrame) -> DataFrame:
    """Return one edge per adjacent pair of nodes, with the lower id as ``src``."""
    return edges.selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    ).distinct()


def with_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse."""
    return edges.selectExpr(
        "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
    )


def with_self_loops(edges: DataFrame) -> DataFrame:
    """Return the distinct edges plus a self-loop for every endpoint."""
    self_loops = "struct(src, src AS dst), struct(dst AS src, dst)"
    return edges.selectExpr(f"inline(array(struct(src, dst), {self_loops}))").distinct()


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Return in- and out-degrees as ``(node, incoming, outgoing)`` for every node with an edge."""
    endpoints = edges.selectExpr("posexplode(array(src, dst)) AS (arrives, node)")
    return endpoints.groupBy("node").agg(
        *exprs("sum(arrives) AS incoming", "sum(1 - arrives) AS outgoing")
    )


def with_endpoint_values(
    edges: DataFrame, node_values: DataFrame, column: str
) -> DataFrame:
    """Add ``src_<column>`` and ``dst_<column>`` by inner-joining ``(node, <column>)`` rows."""
    for endpoint in ("src", "dst"):
        edges = skew_join(
            edges,
            node_values.selectExpr(
                f"node AS {endpoint}", f"{column} AS {endpoint}_{column}"
            ),
            [endpoint],
        )
    return edges
