"""Exact and approximate reports on products, reviews, customers and categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.reports import (
    affinity,
    categories,
    customers,
    estimates,
    products,
    reviews,
)
from shelfmark.sources.tables import read_table, read_tables


def best_sellers_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products in each group."""
    return products.best_sellers_per_group(read_table(spark, data_dir, "product"))


def most_helpful_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten products per group whose positive reviews are rated most helpful."""
    return products.most_helpful_products(
        **read_tables(spark, data_dir, "product", "review")
    )


def most_helpful_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's five most helpful positive and five most helpful critical reviews."""
    return reviews.most_helpful_reviews(read_table(spark, data_dir, "review"))


def daily_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily trend of each product's mean rating."""
    return reviews.daily_rating_trend(read_table(spark, data_dir, "review"))


def review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a product got more reviews than in the preceding four weeks."""
    return reviews.review_bursts(read_table(spark, data_dir, "review"))


def review_totals_by_group_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reviews, products, customers and mean rating by group and year, with subtotals."""
    return reviews.review_totals_by_group_year(
        **read_tables(spark, data_dir, "review", "product")
    )


def top_reviewers_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten customers with the most reviews in each group."""
    return customers.top_reviewers_per_group(
        **read_tables(spark, data_dir, "review", "product")
    )


def reviewer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known customer's review volume, ratings, active period and favourite group."""
    tables = read_tables(spark, data_dir, "customer", "review", "product")
    return customers.reviewer_profiles(**tables)


def reviewer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cohort retention for the months after each customer's first review."""
    return customers.reviewer_cohorts(read_table(spark, data_dir, "review"))


def category_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ancestor of every category, with its distance."""
    return categories.category_ancestors(read_table(spark, data_dir, "categories"))


def category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's path from its root, or the reason it cannot be resolved."""
    return categories.category_paths(read_table(spark, data_dir, "categories"))


def category_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each category's products, reviews, mean ratings and most reviewed product."""
    tables = read_tables(spark, data_dir, "categories", "product_categories", "review")
    return categories.category_scorecard(**tables)


def most_helpful_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five categories whose products' positive reviews are rated most helpful."""
    tables = read_tables(spark, data_dir, "categories", "product_categories", "review")
    return categories.most_helpful_categories(**tables)


def category_subtree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products and reviews rolled up the category tree, with the missing ancestor links."""
    tables = read_tables(spark, data_dir, "categories", "product_categories", "review")
    return categories.category_subtree_totals(**tables)


def link_shared_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the reviewer overlap between the two products of each similar-product link."""
    tables = read_tables(spark, data_dir, "product", "product_similar", "review")
    return affinity.link_shared_reviewers(**tables)


def co_reviewed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all product pairs with at least three reviewers in common."""
    return affinity.co_reviewed_pairs(read_table(spark, data_dir, "review"))


def edition_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clusters of products that share most of their reviews."""
    return affinity.edition_families(read_table(spark, data_dir, "review"))


def approx_similar_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs with high reviewer overlap, with no false negatives."""
    return affinity.find_similar_audiences(read_table(spark, data_dir, "review"))


def approx_category_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reviewers in each category."""
    tables = read_tables(spark, data_dir, "product_categories", "review")
    return estimates.estimate_category_reviewers(**tables)


def approx_active_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reviewers in the trailing 30-day window for each day."""
    return estimates.estimate_active_reviewers(read_table(spark, data_dir, "review"))


def approx_vote_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of votes per product group and rating."""
    return estimates.estimate_vote_quantiles(
        **read_tables(spark, data_dir, "review", "product")
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers and products that account for at least 0.1% of all reviews."""
    return estimates.find_heavy_hitters(read_table(spark, data_dir, "review"))
