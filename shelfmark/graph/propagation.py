"""Propagate the minimum label along directed edges until convergence.

Only labels that just decreased (the frontier) are propagated. Several hops run in one Spark job,
which shuffles or broadcasts the edges once. Converged nodes are pruned along with their edges. A
sparse frontier means that labels are moving slowly along chains; from then on each pass adds
shortcut edges of twice the length, so the number of passes is logarithmic in the chain length.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from shelfmark.functions.sql import exprs
from shelfmark.graph.links import compute_degrees
from shelfmark.operators.frames import union_all
from shelfmark.operators.joins import broadcast_if_small, skew_join
from shelfmark.scratch import IterationCheckpoint, save

HOPS_PER_PASS = 7

# A frontier that grows by more than this factor in a pass, or exceeds the node count divided by it,
# is in a densely connected region, where shortcuts are expensive and save little.
DENSE_FRONTIER_RATIO = 8

# Shortcuts only bypass nodes whose in-degree times out-degree is at most this, which keeps their
# number linear. In a bidirectional chain of width five, a node has in- and out-degree twenty.
SPARSE_FRONTIER_RATIO = 400


def propagate_min_label(
    labels: DataFrame, edges: DataFrame, message: str = "label"
) -> DataFrame:
    """Return each node's minimum label among its own and all labels that reach it.

    Args:
        labels: ``(node, label)`` for every node. A null label ranks higher than any other.
        edges: Materialized ``(src, dst, length)`` rows: real edges of length 1, plus a self-loop
            of length 0 for every node.
        message: SQL expression for the value sent along an edge. Must never be lower than the
            source's ``label``.
    """
    labels = labels.selectExpr("node", "label", "label IS NOT NULL AS fresh")
    graph = broadcast_if_small(edges)
    converged = []
    max_length = 1
    frontier_size = 0
    with ExitStack() as stack:
        label_checkpoint, edge_checkpoint = (
            stack.enter_context(IterationCheckpoint(edges.sparkSession))
            for _ in range(2)
        )
        while True:
            labels, prev_frontier_size = (
                label_checkpoint.put(_relax(labels, graph, message)),
                frontier_size,
            )
            node_count, frontier_size = labels.selectExpr(
                "count(*)", "count_if(fresh)"
            ).first()
            if not frontier_size:
                label_checkpoint.keep()
                return union_all([*converged, labels]).drop("fresh")
            if (
                frontier_size > DENSE_FRONTIER_RATIO * prev_frontier_size
                or frontier_size > node_count / DENSE_FRONTIER_RATIO
            ):
                continue
            # No future message can be lower than the minimum label in the frontier.
            lower_bound = labels.filter("fresh").agg(F.min("label")).scalar()
            is_converged = (~col("fresh") & (col("label") <= lower_bound)).eqNullSafe(
                True
            )
            converged.append(save(labels.filter(is_converged)))
            labels = labels.filter(~is_converged).withColumn(
                "fresh", expr("label IS NOT NULL")
            )
            remaining_edges = _induced_subgraph(
                edges, broadcast_if_small(labels.select("node"), node_count)
            )
            edges, max_length = (
                edge_checkpoint.put(
                    _with_shortcut_edges(
                        edge_checkpoint.put(remaining_edges), max_length
                    )
                ),
                2 * max_length,
            )
            graph = broadcast_if_small(edges)


def _relax(labels: DataFrame, edges: DataFrame, message: str) -> DataFrame:
    """Return every node's ``label`` after one pass; ``fresh`` marks those yet to be propagated.

    ``updates`` holds the labels that decreased in this pass. Those that did not decrease in the
    last hop have nothing new to send, and are only retained through their self-loop.
    """
    old_labels = labels.selectExpr("node", "label AS old")
    updates = labels.filter("fresh")
    for _ in range(HOPS_PER_PASS):
        updates = (
            skew_join(updates.withColumnRenamed("node", "src"), edges, ["src"])
            .filter("fresh OR length = 0")
            .groupBy(expr("dst AS node"))
            .agg(
                *exprs(
                    f"min({message}) AS label",
                    "min(IF(length = 0, label, NULL)) AS own",
                )
            )
            .join(old_labels, "node", "left")
            .filter("old IS NULL OR label < old")
            .selectExpr("node", "label", "NOT label <=> own AS fresh")
        )
    return old_labels.join(updates, "node", "left").selectExpr(
        "node", "coalesce(label, old) AS label", "fresh <=> true AS fresh"
    )


def _induced_subgraph(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    for endpoint in ("src", "dst"):
        edges = skew_join(edges, nodes.toDF(endpoint), [endpoint], "left_semi")
    return edges


def _with_shortcut_edges(edges: DataFrame, max_length: int) -> DataFrame:
    """Add shortcuts by joining pairs of edges of length ``max_length - 1`` or ``max_length``.

    Pairs already connected by a shorter walk get no shortcut, so a chain gains the same small
    number of edges each time.
    """
    longest_edges = edges.filter(f"length >= {max_length - 1}")
    low_degree_nodes = (
        compute_degrees(longest_edges)
        .filter(f"DOUBLE(incoming) * outgoing <= {SPARSE_FRONTIER_RATIO}")
        .select("node")
    )
    second_hops = skew_join(
        longest_edges.toDF("node", "dst", "onward"),
        low_degree_nodes,
        ["node"],
        "left_semi",
    )
    walks = skew_join(
        longest_edges.toDF("src", "node", "length"), second_hops, ["node"]
    )
    return (
        edges.selectExpr("*", "true AS known")
        .union(walks.selectExpr("src", "dst", "BIGINT(length) + onward", "false"))
        .groupBy("src", "dst")
        .agg(*exprs("min(length) AS length", "bool_or(known) AS known"))
        .filter(f"known OR length >= {2 * max_length - 1}")
        .drop("known")
    )
