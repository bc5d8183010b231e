"""Mix sources to target weights by pivotal dependent rounding, in built-in expressions only.

A source's target asks for, say, 1.3 copies of each of its documents. Rounding each on its own would
miss the target by many documents. Instead two fractions meet and move mass from one to the other,
at random and without bias, until one is whole (Deville and Tillé, 1998). The other meets the next,
up a reduction tree, so a single fraction per source is left to round.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_count,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelfmark.functions.sql import exprs
from shelfmark.operators.frames import union_all
from shelfmark.operators.joins import broadcast_if_small, skew_join
from shelfmark.operators.ordering import number_rows, number_within_groups
from shelfmark.scratch import save

FAN_IN = 256


def word_count(text: Column | str) -> Column:
    """The number of runs of characters other than ASCII white space; 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def mix_sources(
    docs: DataFrame,
    size: Column,
    weights: Sequence[float] | DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    *,
    budget: float = 1.0,
    max_copies: int = 1,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Every input ``row``, as a struct, with ``size``, ``source_size``, ``target`` and ``copies``.

    The sources share ``budget`` times the total size by weight. No target exceeds ``max_copies``
    times its source; the others share the excess. ``weights`` is a table ``(source, weight)`` in
    which a missing source weighs 0, or numbers dealt in turn to the sources in sorted order. Null
    is a source like any other, and the last.

    The copies of a source miss its target by at most half of one of its documents. They depend on
    the ids, sizes and ``seed``, not on partitioning. Rows with a repeated or null id are rounded
    one by one. A row of size 0 or null gets no copy, and an empty table gives no rows.
    """
    rows = save(
        docs.select(
            struct("*").alias("row"),
            col(source_col).cast("string").alias("source"),
            greatest(size.cast("long"), lit(0)).alias("size"),
            xxhash64(lit(seed), id_col).alias("id_hash"),
            monotonically_increasing_id().alias("row_no"),
        )
    )
    sources = save(
        rows.groupBy("source").agg(*exprs("sum(size) AS source_size", "count(*) AS n"))
    )
    targets = _compute_source_targets(
        save(_with_weights(sources, weights)), budget, max_copies
    )
    count, largest = sources.agg(F.count("*"), F.max("n")).first()
    rated = skew_join(
        rows, broadcast_if_small(targets, count), ["source"], nulls_match=True
    )
    rated = rated.selectExpr("*", "IF(size = 0, 0, target / source_size) AS rate")
    raised = _run_pivotal_sampling(
        _assign_leaf_nodes(rated), largest or 1, fan_in
    ).selectExpr("row_no", "1 AS extra")
    return rated.join(broadcast_if_small(raised), "row_no", "left").selectExpr(
        "row",
        "size",
        "source_size",
        "target",
        "floor(rate) + coalesce(extra, 0) AS copies",
    )


def replicate_rows(mixed: DataFrame) -> DataFrame:
    """The mix itself: the input rows of ``mix_sources``, each as often as it has ``copies``."""
    return mixed.selectExpr("inline(array_repeat(row, CAST(copies AS INT)))")


def _with_weights(
    sources: DataFrame, weights: Sequence[float] | DataFrame
) -> DataFrame:
    if isinstance(weights, DataFrame):
        given = weights.groupBy("source").agg(
            expr("CAST(max(weight) AS DOUBLE) AS weight")
        )
        return skew_join(sources, given, ["source"], "left", nulls_match=True).fillna(
            {"weight": 0.0}
        )
    ordered = number_rows(sources, [col("source").asc_nulls_last()], "turn")
    cycle = array(*(lit(float(weight)) for weight in weights))
    return ordered.withColumn(
        "weight", cycle[((col("turn") - 1) % len(weights)).cast("int")]
    )


def _compute_source_targets(
    sources: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Raise the size granted per unit of weight until no further source reaches its cap."""
    size = col("source_size")
    weight = col("weight")
    cap = size * float(max_copies)
    level, capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (weight * level >= cap)
        now_capped, to_share, open_weight = sources.agg(
            count_if(is_capped),
            F.sum(size) * budget - F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if now_capped == capped or not open_weight:
            target = F.least(weight * level, cap).alias("target")
            return sources.select("source", "source_size", "n", target)
        level = max(level, to_share / open_weight)
        capped = now_capped


def _assign_leaf_nodes(rated: DataFrame) -> DataFrame:
    """The fractions, each at a random ``node`` among as many as its source has rows."""
    fractions = rated.filter("rate > floor(rate)").selectExpr(
        "source",
        "n",
        "id_hash",
        "row_no",
        "size",
        "size * (rate - floor(rate)) AS mass",
    )
    numbered = number_within_groups(
        fractions, ["source", "id_hash", "size"], ["row_no"], "nth"
    )
    return numbered.selectExpr(
        "*", "xxhash64(source, id_hash, size, nth) AS ticket"
    ).selectExpr(
        "source",
        "pmod(ticket, n) AS node",
        "struct(ticket, row_no, size, mass) AS fraction",
    )


def _run_pivotal_sampling(nodes: DataFrame, width: int, fan_in: int) -> DataFrame:
    """The ``row_no`` of every fraction that ends as a whole copy, in trees of ``width`` leaves."""
    raised = []
    while width > 1:
        entrants = col("entrants")
        start = struct(
            entrants[0].alias("fraction"), array().cast("array<bigint>").alias("whole")
        )
        others = F.slice(entrants, 2, F.size(entrants))
        outcome = aggregate(others, start, partial(_pivotal_step, len(raised)))
        nodes = save(
            nodes.groupBy("source", expr(f"node DIV {fan_in:d} AS node"))
            .agg(sort_array(collect_list("fraction")).alias("entrants"))
            .select("source", "node", inline(array(outcome)))
        )
        raised.append(nodes.selectExpr("explode(whole) AS row_no"))
        width = -(-width // fan_in)
    roots = nodes.filter("2 * fraction.mass >= fraction.size").select("fraction.row_no")
    return union_all([*raised, roots])


def _pivotal_step(level: int, state: Column, challenger: Column) -> Column:
    """One of two fractions takes all the mass it can, with odds that keep both expectations."""
    holder, whole = state["fraction"], state["whole"]
    total = holder["mass"] + challenger["mass"]
    most = F.least(holder["size"], total)
    least = greatest(total - challenger["size"], lit(0))
    draw = shiftrightunsigned(xxhash64(challenger["ticket"], lit(level)), 11) / 2.0**53

    def settle(taker: Column, giver: Column) -> Column:
        filled = struct(
            giver.withField("mass", total - taker["size"]).alias("fraction"),
            concat(whole, array(taker["row_no"])).alias("whole"),
        )
        emptied = struct(
            taker.withField("mass", total).alias("fraction"), whole.alias("whole")
        )
        return when(total >= taker["size"], filled).otherwise(emptied)

    holder_takes = draw * (most - least) < holder["mass"] - least
    return when(holder_takes, settle(holder, challenger)).otherwise(
        settle(challenger, holder)
    )
