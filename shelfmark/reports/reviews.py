"""Review reports: duplicates, most helpful reviews, trends and totals.

Window functions here run on daily or yearly aggregates, so the date range bounds partition size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfmark.functions.sql import CUMULATIVE_FRAME, exprs, zero_if_null
from shelfmark.operators.frames import union_all
from shelfmark.operators.joins import skew_join
from shelfmark.operators.ordering import top_k_per_group
from shelfmark.reports.products import IS_FAVOURABLE
from shelfmark.schemas import REVIEW

_GROUP_YEAR_COLUMNS = ("prod_group", "review_year")

# Grouping keys for each aggregation grain, in the order of the cube's grouping_id() values.
_GRAINS = {
    "group_year": _GROUP_YEAR_COLUMNS,
    "group": ("prod_group",),
    "year": ("review_year",),
    "all": (),
}


def with_product_group(
    df: DataFrame, product: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``prod_group`` by joining to ``product`` on ``id_product``."""
    return skew_join(
        df, product.selectExpr("id_product", "prod_group"), ["id_product"], how
    )


def find_duplicate_reviews(review: DataFrame) -> DataFrame:
    """Return reviews that duplicate a lower-id review on all six fields, with the original's id."""
    duplicate_groups_df = (
        review.groupBy(*REVIEW.field_names)
        .agg(*exprs("min(id_review) AS id_original", "count(*) AS copies"))
        .filter("copies > 1")
    )
    return (
        skew_join(review, duplicate_groups_df, REVIEW.field_names, nulls_match=True)
        .filter("id_review != id_original")
        .selectExpr("id_review", "id_original", "id_product", "copies")
    )


def most_helpful_reviews(review: DataFrame, k: int = 5) -> DataFrame:
    """Return each product's ``k`` most helpful favourable (4-5) and critical (1-3) reviews."""
    rated_df = review.filter("id_product IS NOT NULL AND rating BETWEEN 1 AND 5")
    labelled_df = rated_df.selectExpr(
        "*", f"IF({IS_FAVOURABLE}, 'favourable', 'critical') AS side"
    )
    top_k_df = top_k_per_group(
        labelled_df, ["id_product", "side"], "helpful DESC NULLS LAST, id_review", k
    )
    return top_k_df.selectExpr(
        "id_product", "side", "pos", "id_review", "customer", "rating", "helpful"
    )


def daily_rating_trend(review: DataFrame) -> DataFrame:
    """Return the daily and cumulative count and mean rating of each product's rated reviews."""
    running_window = (
        f"OVER (PARTITION BY id_product ORDER BY data_review {CUMULATIVE_FRAME})"
    )
    return (
        review.filter(
            "id_product IS NOT NULL AND data_review IS NOT NULL AND rating IS NOT NULL"
        )
        .groupBy("id_product", "data_review")
        .agg(*exprs("count(*) AS day_reviews", "sum(rating) AS stars"))
        .selectExpr(
            "id_product",
            "data_review",
            "day_reviews",
            "stars / day_reviews AS day_rating",
            f"sum(day_reviews) {running_window} AS running_reviews",
            f"sum(stars) {running_window} / sum(day_reviews) {running_window} AS running_rating",
        )
    )


def review_bursts(
    review: DataFrame, min_reviews: int = 5, lookback_days: int = 28
) -> DataFrame:
    """Find days on which a product's review count spiked.

    The count must be at least ``min_reviews`` and exceed the total for the preceding
    ``lookback_days`` days.
    """
    lookback_window = f"""OVER (PARTITION BY id_product ORDER BY unix_date(data_review)
                       RANGE BETWEEN {lookback_days:d} PRECEDING AND 1 PRECEDING)"""
    return (
        review.filter("id_product IS NOT NULL AND data_review IS NOT NULL")
        .groupBy("id_product", "data_review")
        .agg(*exprs("count(*) AS day_reviews", "avg(rating) AS day_rating"))
        .selectExpr(
            "id_product",
            "data_review",
            "day_reviews",
            f"coalesce(sum(day_reviews) {lookback_window}, 0) AS prior_reviews",
            "day_rating",
        )
        .filter(f"day_reviews >= {min_reviews:d} AND day_reviews > prior_reviews")
    )


def review_totals_by_group_year(review: DataFrame, product: DataFrame) -> DataFrame:
    """Aggregate reviews, exact distinct products and customers, and mean rating by group and year.

    ``grain`` identifies the aggregation level: 'group_year', 'group', 'year' or 'all'. A cube with
    two distinct counts would shuffle every review twelve times. Instead, the first occurrence of
    each product and customer is flagged per cell of each grain, and the cube only sums the flags.
    """
    with_year_df = review.selectExpr("*", "year(data_review) AS review_year")
    measures = {"reviews": "count(*)", "stars": "sum(rating)", "rated": "count(rating)"}
    per_product_df = with_year_df.groupBy("id_product", "review_year").agg(
        *exprs(*(f"{agg_expr} AS {name}" for name, agg_expr in measures.items()))
    )
    per_customer_df = (
        with_product_group(with_year_df, product, "left")
        .select("customer", *_GROUP_YEAR_COLUMNS)
        .distinct()
    )
    partial_aggs = [
        _count_first_occurrences(
            with_product_group(per_product_df, product, "left"), "id_product", *measures
        ),
        _count_first_occurrences(per_customer_df, "customer"),
    ]

    def build_grain_case(template: str) -> str:
        cases = (
            f"WHEN {grouping_id} THEN {template.format(grain)}"
            for grouping_id, grain in enumerate(_GRAINS)
        )
        return f"CASE grouping_id() {' '.join(cases)} END"

    return (
        union_all(partial_aggs, pad=True)
        .cube(*_GROUP_YEAR_COLUMNS)
        .agg(
            *exprs(
                build_grain_case("'{}'") + " AS grain",
                "sum(reviews) AS reviews",
                build_grain_case("sum(id_product_{})") + " AS products",
                build_grain_case("sum(customer_{})") + " AS customers",
                "try_divide(sum(stars), sum(rated)) AS mean_rating",
            )
        )
        .selectExpr(
            "grain",
            *_GROUP_YEAR_COLUMNS,
            "reviews",
            *zero_if_null("products", "customers"),
            "mean_rating",
        )
    )


def _count_first_occurrences(
    df: DataFrame, column: str, *sum_columns: str
) -> DataFrame:
    """Count each grain's first occurrences of ``column`` values, per group and year.

    The counts are named ``<column>_<grain>``. ``df`` must have one row per value, group and year.
    Any ``sum_columns`` are summed as well.
    """
    rollup_keys = {
        f"{column}_{grain}": keys
        for grain, keys in _GRAINS.items()
        if keys != _GROUP_YEAR_COLUMNS
    }
    order_by = f"ORDER BY {', '.join(_GROUP_YEAR_COLUMNS)}"
    row_number_exprs = (
        f"row_number() OVER (PARTITION BY {', '.join([column, *keys])} {order_by}) AS {name}"
        for name, keys in rollup_keys.items()
    )
    count_exprs = (
        f"count(IF({name} = 1, {column}, NULL)) AS {name}" for name in rollup_keys
    )
    sum_exprs = (f"sum({name}) AS {name}" for name in sum_columns)
    return (
        df.repartition(column)
        .selectExpr("*", *row_number_exprs)
        .groupBy(*_GROUP_YEAR_COLUMNS)
        .agg(
            *exprs(f"count({column}) AS {column}_group_year", *count_exprs, *sum_exprs)
        )
    )
