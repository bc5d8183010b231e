"""Cycle-safe ancestor traversal, to any depth, of a forest given as ``(node, parent)`` rows.

Each iteration doubles the distance covered, so a depth of ``d`` takes about ``log2(d)`` joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfmark.operators.joins import skew_join
from shelfmark.scratch import checkpoint, save

# Self-joins square a checkpoint's size estimate. From this depth on, iterations are saved as
# tables, before the estimate grows so large that query planning stalls.
_SAVE_DEPTH_THRESHOLD = 256


def resolve_roots(nodes_df: DataFrame) -> DataFrame:
    """Resolve the root of every ``(node, parent, label)`` row by following parent links.

    ``status`` is 'rooted' if the traversal reaches a null parent, 'orphan' if it reaches a missing
    parent, and 'loop' if it enters a cycle. Rooted nodes also get their ``root``, their ``depth``
    below it and a ``path`` of labels from the root down.
    """
    paths_df = nodes_df.selectExpr(
        "node",
        "parent AS ahead",
        "IF(parent IS NULL, 'rooted', NULL) AS status",
        "node AS root",
        "0 AS depth",
        "label AS path",
    )
    max_depth = 1
    unresolved_count = None
    previous_count = None
    # Every unresolved path that terminates contains a node that resolves in the current iteration,
    # so an iteration that resolves nothing leaves only paths that enter a cycle.
    while unresolved_count is None or 0 < unresolved_count != previous_count:
        max_depth *= 2
        paths_df = _truncate_lineage(_apply_pointer_jumping(paths_df), max_depth)
        previous_count = unresolved_count
        unresolved_count = paths_df.filter("status IS NULL").count()
    return paths_df.selectExpr(
        "node",
        "coalesce(status, 'loop') AS status",
        *(
            f"IF(status = 'rooted', {name}, NULL) AS {name}"
            for name in ("root", "depth", "path")
        ),
    )


def find_orphaned_nodes(nodes_df: DataFrame) -> DataFrame:
    """Return the ``node`` of each ``(node, parent)`` row with a missing ancestor at any depth."""
    paths_df = resolve_roots(nodes_df.selectExpr("node", "parent", "'' AS label"))
    return paths_df.filter("status = 'orphan'").select("node")


def find_ancestors(nodes_df: DataFrame) -> DataFrame:
    """Return the transitive closure of ``(node, parent)`` rows as ``(node, ancestor, distance)``.

    A node is never its own ancestor.
    """
    edges_df = nodes_df.filter("node != parent").selectExpr(
        "node", "parent AS ancestor", "1 AS distance"
    )
    node_ids_df = nodes_df.selectExpr("node AS ancestor")
    max_depth = 1
    closure_df = checkpoint(skew_join(edges_df, node_ids_df, ["ancestor"], "left_semi"))
    while not (frontier_df := closure_df.filter(f"distance = {max_depth}")).isEmpty():
        next_hop_df = closure_df.selectExpr(
            "node AS via", "ancestor", f"distance + {max_depth} AS distance"
        )
        extended_df = skew_join(
            frontier_df.selectExpr("node", "ancestor AS via"), next_hop_df, ["via"]
        )
        shortest_df = (
            closure_df.unionByName(extended_df.filter("node != ancestor").drop("via"))
            .groupBy("node", "ancestor")
            .agg(expr("min(distance) AS distance"))
        )
        max_depth *= 2
        closure_df = _truncate_lineage(shortest_df, max_depth)
    return closure_df


def _apply_pointer_jumping(paths_df: DataFrame) -> DataFrame:
    next_hop_df = paths_df.selectExpr("node AS ahead", "struct(*) AS onward")
    extended_df = skew_join(
        paths_df.filter("status IS NULL"), next_hop_df, ["ahead"], "left"
    ).selectExpr(
        "node",
        "onward.ahead",
        "IF(onward IS NULL, 'orphan', onward.status) AS status",
        "onward.root",
        "depth + onward.depth + 1 AS depth",
        "concat(onward.path, path) AS path",
    )
    return (
        paths_df.filter("status IS NOT NULL").unionByName(extended_df).hint("rebalance")
    )


def _truncate_lineage(df: DataFrame, depth: int) -> DataFrame:
    return save(df) if depth >= _SAVE_DEPTH_THRESHOLD else checkpoint(df)
