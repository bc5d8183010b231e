"""Top-k recommendations ranked by vote counts over links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfmark.functions.sql import exprs
from shelfmark.operators.frames import count_by, explode_sequence, with_child_counts
from shelfmark.operators.joins import skew_join
from shelfmark.operators.ordering import number_within_groups, top_k_per_group
from shelfmark.scratch import save

LONG_LIST_THRESHOLD = 256


def recommend_top_k(
    seeds_df: DataFrame,
    lists_df: DataFrame,
    excluded_df: DataFrame,
    k: int,
    long_list: int = LONG_LIST_THRESHOLD,
) -> DataFrame:
    """Recommend to each owner the ``k`` non-excluded items listed by the most of its seeds.

    Ties are broken by ascending item.

    Args:
        seeds_df: Distinct ``(owner, via)`` rows.
        lists_df: Distinct, materialized ``(via, item)`` rows.
        excluded_df: Distinct ``(owner, item)`` rows that must not be recommended.
        long_list: Lists with more items than this are not expanded per owner, to limit fan-out.

    Returns:
        ``(owner, item, votes, pos)``.
    """
    long_lists_df = count_by(lists_df, "via", "length").filter(f"length > {long_list}")
    if long_lists_df.isEmpty():
        votes_df = (
            skew_join(seeds_df, lists_df, ["via"])
            .groupBy("owner", "item")
            .agg(expr("count(*) AS votes"))
        )
    else:
        votes_df = _count_votes_with_long_lists(
            seeds_df, lists_df, long_lists_df, excluded_df, k
        )
    candidates_df = votes_df.join(excluded_df, ["owner", "item"], "left_anti")
    return top_k_per_group(candidates_df, ["owner"], "votes DESC, item", k)


def _count_votes_with_long_lists(
    seeds_df: DataFrame,
    lists_df: DataFrame,
    long_lists_df: DataFrame,
    excluded_df: DataFrame,
    k: int,
) -> DataFrame:
    """Count exact votes for every item that can reach an owner's top ``k``.

    Owners with the same set of long lists form a group (``circle``) whose items are ranked once.
    An item in none of an owner's short lists can qualify only if it is among that ranking's first
    ``k`` non-excluded items. Short lists are expanded and their items are joined to the ranking.
    """
    long_seeds_df = save(skew_join(seeds_df, long_lists_df, ["via"]))
    # A 128-bit fingerprint identifies a set of lists without collecting it into one row.
    fingerprint_expr = (
        "struct(bit_xor(xxhash64(via)), bit_xor(xxhash64(via, via))) AS circle"
    )
    owner_groups_df = save(
        long_seeds_df.groupBy("owner").agg(
            *exprs(fingerprint_expr, "sum(length) AS length")
        )
    )
    representatives_df = owner_groups_df.groupBy("circle").agg(
        expr("min(owner) AS owner")
    )
    long_votes_df = (
        skew_join(
            skew_join(long_seeds_df, representatives_df, ["owner"]), lists_df, ["via"]
        )
        .groupBy("circle", "item")
        .agg(*exprs("count(*) AS long_votes", "-count(*) AS deficit"))
    )
    rankings_df = number_within_groups(
        long_votes_df, ["circle"], ["deficit", "item"], "place"
    )
    excluded_counts_df = with_child_counts(
        owner_groups_df, "owner", {"skip": excluded_df}
    )
    candidate_ranks_df = explode_sequence(
        excluded_counts_df, f"least(length, skip + {k:d})", "place"
    )
    top_items_df = skew_join(
        candidate_ranks_df, rankings_df, ["circle", "place"]
    ).selectExpr("owner", "item", "0 AS vote")
    short_votes_df = (
        skew_join(
            skew_join(seeds_df, long_lists_df, ["via"], "left_anti"), lists_df, ["via"]
        )
        .selectExpr("owner", "item", "1 AS vote")
        .union(top_items_df)
        .groupBy("owner", "item")
        .agg(expr("sum(vote) AS votes"))
    )
    candidates_df = skew_join(
        short_votes_df, owner_groups_df.drop("length"), ["owner"], "left"
    )
    # Owners without a long list all have a null ``circle``; the item in the join key avoids skew.
    return skew_join(candidates_df, rankings_df, ["circle", "item"], "left").selectExpr(
        "owner", "item", "votes + coalesce(long_votes, 0) AS votes"
    )
