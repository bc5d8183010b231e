"""Reports on the customers who write reviews.

The customer key is skewed: one shared account can hold a large share of all reviews. Every report
pre-aggregates by a finer key, which bounds the rows per customer by the number of dates or
product groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfmark.functions.sql import exprs, zero_if_null
from shelfmark.operators.joins import salted_join
from shelfmark.operators.ordering import top_k_per_group
from shelfmark.reports.reviews import with_product_group


def top_reviewers_per_group(
    review: DataFrame, product: DataFrame, k: int = 10
) -> DataFrame:
    """Return each product group's top ``k`` customers by review count, breaking ties by id."""
    customer_reviews = review.select("id_product", "customer").dropna()
    review_counts = (
        salted_join(
            customer_reviews, product.select("id_product", "prod_group"), ["id_product"]
        )
        .filter("prod_group IS NOT NULL")
        .groupBy("prod_group", "customer")
        .agg(expr("count(*) AS reviews"))
    )
    top_reviewers = top_k_per_group(
        review_counts, ["prod_group"], "reviews DESC, customer", k
    )
    return top_reviewers.selectExpr("prod_group", "pos", "customer", "reviews")


def reviewer_profiles(
    customer: DataFrame, review: DataFrame, product: DataFrame
) -> DataFrame:
    """Return each known customer's counts, mean rating, date range, longest gap and top group."""
    customer_reviews = review.filter("customer IS NOT NULL").withColumnRenamed(
        "customer", "id_customer"
    )
    return (
        customer.join(_aggregate_activity(customer_reviews), "id_customer", "left")
        .join(
            _aggregate_group_preferences(customer_reviews, product),
            "id_customer",
            "left",
        )
        .selectExpr(
            "id_customer",
            *zero_if_null("reviews", "products"),
            "mean_rating",
            "first_review",
            "last_review",
            "longest_gap",
            "favourite.prod_group AS favourite_group",
        )
    )


def reviewer_cohorts(review: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by the month of first review."""
    return (
        review.filter("customer IS NOT NULL AND data_review IS NOT NULL")
        .selectExpr("customer", "trunc(data_review, 'month') AS month")
        .distinct()
        .selectExpr("month", "min(month) OVER (PARTITION BY customer) AS cohort_month")
        .groupBy("cohort_month", "month")
        .agg(expr("count(*) AS customers"))
        .selectExpr(
            "cohort_month",
            "CAST(months_between(month, cohort_month) AS INT) AS months_since",
            "customers",
            "customers / max(customers) OVER (PARTITION BY cohort_month) AS retention",
        )
    )


def _aggregate_activity(customer_reviews: DataFrame) -> DataFrame:
    previous_date_sql = (
        "lag(data_review) OVER (PARTITION BY id_customer ORDER BY data_review)"
    )
    return (
        customer_reviews.groupBy("id_customer", "data_review")
        .agg(
            *exprs(
                "count(*) AS reviews", "sum(rating) AS stars", "count(rating) AS rated"
            )
        )
        .selectExpr("*", f"datediff(data_review, {previous_date_sql}) AS gap")
        .groupBy("id_customer")
        .agg(
            *exprs(
                "sum(reviews) AS reviews",
                "try_divide(sum(stars), sum(rated)) AS mean_rating",
                "min(data_review) AS first_review",
                "max(data_review) AS last_review",
                "max(gap) AS longest_gap",
            )
        )
    )


def _aggregate_group_preferences(
    customer_reviews: DataFrame, product: DataFrame
) -> DataFrame:
    review_counts = customer_reviews.groupBy("id_customer", "id_product").agg(
        expr("count(*) AS reviews")
    )
    top_group_sql = (
        "min(IF(prod_group IS NULL, NULL, struct(-reviews AS fewest, prod_group)))"
    )
    return (
        with_product_group(review_counts, product, "left")
        .groupBy("id_customer", "prod_group")
        .agg(*exprs("sum(reviews) AS reviews", "count(id_product) AS products"))
        .groupBy("id_customer")
        .agg(*exprs("sum(products) AS products", f"{top_group_sql} AS favourite"))
    )
