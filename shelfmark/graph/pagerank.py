"""PageRank with a fixed number of iterations.

In each iteration every node receives the same mass from teleportation and dangling nodes. That
mass depends on a global sum, which would require a Spark action per iteration. But PageRank is
linear: the scores are a weighted sum of power series terms, where term ``j`` (column ``wave_j``)
is a unit mass on every node propagated ``j`` times along the edges. The terms are therefore
computed first, several per job, and the weights are then derived from their totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfmark.functions.sql import exprs
from shelfmark.graph.links import build_product_edges
from shelfmark.operators.frames import count_by, union_all
from shelfmark.operators.joins import broadcast_if_small, skew_join
from shelfmark.scratch import save

ITERATIONS_PER_JOB = 5


def compute_product_pagerank(
    product: DataFrame,
    product_similar: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Return each product's PageRank ``score`` in the similar-product graph. Scores sum to 1."""
    nodes = product.selectExpr("id_product AS node")
    scores = pagerank(
        nodes, build_product_edges(product, product_similar), iterations, damping
    )
    return scores.withColumnRenamed("node", "id_product")


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return ``(node, score)`` after ``iterations`` synchronous updates from uniform scores."""
    weighted_edges = skew_join(
        edges, count_by(edges, "src", "degree"), ["src"]
    ).selectExpr("src", "dst", f"{damping!r}D / degree AS share")
    graph = broadcast_if_small(
        save(weighted_edges.union(nodes.selectExpr("node", "node", "NULL")))
    )
    batches = [nodes.selectExpr("node", "1D AS wave_0")]
    for start in range(1, iterations + 1, ITERATIONS_PER_JOB):
        term_indices = range(start, min(start + ITERATIONS_PER_JOB, iterations + 1))
        batches.append(save(_propagate_mass(batches[-1], graph, term_indices)))

    term_cols = [f"wave_{index}" for index in range(iterations + 1)]
    totals = union_all(batches, pad=True).selectExpr(
        *(f"coalesce(sum({col}), 0)" for col in term_cols)
    )
    weights = dict(zip(term_cols, _compute_term_weights(totals.first())))

    def sum_weighted_terms(batch: DataFrame) -> DataFrame:
        terms = (f"{weights[col]!r}D * coalesce({col}, 0)" for col in batch.columns[1:])
        return batch.selectExpr("node", f"{' + '.join(terms)} AS part")

    return (
        union_all(map(sum_weighted_terms, batches))
        .groupBy("node")
        .agg(expr("sum(part) AS score"))
    )


def _propagate_mass(
    state: DataFrame, graph: DataFrame, term_indices: range
) -> DataFrame:
    """Compute one column per term. Self-loops (null ``share``) carry completed terms forward."""
    for index in term_indices:
        completed = range(term_indices.start, index)
        passthrough_exprs = (
            f"sum(IF(share IS NULL, wave_{n}, NULL)) AS wave_{n}" for n in completed
        )
        state = (
            skew_join(state.withColumnRenamed("node", "src"), graph, ["src"])
            .groupBy(expr("dst AS node"))
            .agg(
                *exprs(
                    *passthrough_exprs, f"sum(share * wave_{index - 1}) AS wave_{index}"
                )
            )
        )
    return state


def _compute_term_weights(totals: Sequence[float]) -> list[float]:
    """Derive each term's weight from the term totals.

    Each iteration shifts the weights up one term, and term 0 receives the remaining mass.
    """
    node_count, *propagated_totals = totals
    weights: list[float] = []
    for _ in totals:
        propagated_mass = sum(
            weight * total for weight, total in zip(weights, propagated_totals)
        )
        weights.insert(0, (1 - propagated_mass) / (node_count or 1))
    return weights
