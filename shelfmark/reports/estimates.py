"""Approximate reports that shuffle mergeable sketches instead of raw review rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfmark.functions.sql import exprs
from shelfmark.operators.joins import skew_join
from shelfmark.reports.reviews import with_product_group

# 2^13 HyperLogLog registers give a standard error of about 1.1%.
_CUSTOMER_SKETCH_SQL = "hll_sketch_agg(xxhash64(customer), 13) AS sketch"

# A quantile's rank error is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 1_000


def estimate_category_reviewers(
    product_categories: DataFrame, review: DataFrame
) -> DataFrame:
    """Count reviews with a non-null customer and estimate distinct reviewers per category."""
    per_product = (
        review.filter("customer IS NOT NULL")
        .groupBy("id_product")
        .agg(*exprs("count(*) AS reviews", _CUSTOMER_SKETCH_SQL))
    )
    distinct_customers_sql = "hll_sketch_estimate(hll_union_agg(sketch)) AS customers"
    return (
        skew_join(product_categories.distinct(), per_product, ["id_product"])
        .groupBy(expr("id_category_son AS id_category"))
        .agg(*exprs("sum(reviews) AS reviews", distinct_customers_sql))
    )


def estimate_active_reviewers(review: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute the rolling review count and approximate distinct reviewers for each review date.

    Dates are bucketed into periods of ``window_days`` days. Each trailing window is a prefix of one
    period plus a suffix of the previous one, so two cumulative sketch unions cover all windows.
    """
    daily = (
        review.filter("customer IS NOT NULL AND data_review IS NOT NULL")
        .groupBy(expr("unix_date(data_review) AS day"))
        .agg(expr(f"struct(count(*) AS reviews, {_CUSTOMER_SKETCH_SQL}) AS seen"))
    )
    partition_clause = f"PARTITION BY floor(day / {window_days:d})"
    prefix_window = f"OVER ({partition_clause} ORDER BY day)"
    suffix_window = f"OVER ({partition_clause} ORDER BY day DESC RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        daily.selectExpr(
            f"stack(2, day, seen, NULL, day + {window_days:d}, NULL, seen) AS (day, enters, leaves)"
        )
        .selectExpr(
            "date_from_unix_date(day) AS data_review",
            "enters IS NOT NULL AS has_reviews",
            f"sum(enters.reviews) {prefix_window} + coalesce(sum(leaves.reviews) {suffix_window}, 0) AS reviews",
            f"hll_union_agg(enters.sketch) {prefix_window} AS entered",
            f"hll_union_agg(leaves.sketch) {suffix_window} AS not_left",
        )
        .filter("has_reviews")
        .selectExpr(
            "data_review",
            "reviews",
            "hll_sketch_estimate(hll_union(entered, not_left, true)) AS customers",
        )
    )


def estimate_vote_quantiles(review: DataFrame, product: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of votes per product group and rating."""
    quantiles_sql = (
        f"percentile_approx(votes, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY}) AS q"
    )
    return (
        with_product_group(review.filter("votes IS NOT NULL"), product)
        .groupBy("prod_group", "rating")
        .agg(*exprs("count(*) AS reviews", quantiles_sql))
        .selectExpr(
            "prod_group",
            "rating",
            "reviews",
            "q[0] AS p50",
            "q[1] AS p90",
            "q[2] AS p99",
        )
    )


def find_heavy_hitters(review: DataFrame, inverse_support: int = 1_000) -> DataFrame:
    """Find customers and products that account for at least ``1 / inverse_support`` of reviews.

    No sketch is needed: counting with map-side partial aggregation is both exact and parallel.
    """
    unpivot_sql = (
        "stack(2, 'customer', customer, 'product', STRING(id_product)) AS (kind, item)"
    )
    return (
        review.selectExpr(unpivot_sql)
        .filter("item IS NOT NULL")
        .groupBy("kind", "item")
        .agg(expr("count(*) AS reviews"))
        .filter(f"reviews * {inverse_support:d} >= {review.count()}")
    )
