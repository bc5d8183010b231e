"""Reports on the category tree and the products assigned to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfmark.functions.sql import exprs, zero_if_null
from shelfmark.operators.frames import count_by, repartition_for_fanout
from shelfmark.operators.hierarchy import find_ancestors, resolve_roots
from shelfmark.operators.joins import broadcast_if_small, skew_join
from shelfmark.reports.products import favourable_helpfulness


def category_ancestors(categories: DataFrame) -> DataFrame:
    """Return every ancestor of each category, with its distance (1 for the parent)."""
    nodes = categories.selectExpr("id_category AS node", "id_category_father AS parent")
    return find_ancestors(nodes).selectExpr(
        "node AS id_category", "ancestor AS id_ancestor", "distance"
    )


def category_paths(categories: DataFrame) -> DataFrame:
    """Resolve each category's root, depth and dump-format path, unless it is orphaned or cyclic."""
    nodes = categories.selectExpr(
        "id_category AS node",
        "id_category_father AS parent",
        "concat('|', coalesce(category_name, ''), '[', id_category, ']') AS label",
    )
    return resolve_roots(nodes).selectExpr(
        "node AS id_category", "status", "root AS id_root", "depth", "path AS full_path"
    )


def category_scorecard(
    categories: DataFrame, product_categories: DataFrame, review: DataFrame
) -> DataFrame:
    """Return each category's direct product count, review metrics and most reviewed product.

    Reviews are pre-aggregated by product so the join does not fan them out to every category.
    """
    per_product = review.groupBy("id_product").agg(
        *exprs(
            "count(*) AS reviews",
            "sum(rating) AS stars",
            "count(rating) AS rated",
            "sum(helpful) AS helpful_votes",
            "count(helpful) AS voted",
        )
    )
    per_category = (
        skew_join(product_categories.distinct(), per_product, ["id_product"], "left")
        .groupBy(expr("id_category_son AS id_category"))
        .agg(
            *exprs(
                "count(*) AS products",
                "sum(reviews) AS reviews",
                "try_divide(sum(stars), sum(rated)) AS mean_rating",
                "try_divide(sum(helpful_votes), sum(voted)) AS mean_helpful",
                "min_by(id_product, struct(-coalesce(reviews, 0), id_product)) AS top_product",
            )
        )
    )
    return categories.join(per_category, "id_category", "left").selectExpr(
        "id_category",
        "category_name",
        *zero_if_null("products", "reviews"),
        "mean_rating",
        "mean_helpful",
        "top_product",
    )


def most_helpful_categories(
    categories: DataFrame, product_categories: DataFrame, review: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` categories by mean helpfulness of their products' favourable reviews.

    Products with a favourable review are weighted equally, so one best seller cannot dominate a
    category. Means are compared at six decimals so that floating-point summation order does not
    affect the ranking. Ties are broken by the lower id.
    """
    category_means = (
        skew_join(
            product_categories.distinct(),
            favourable_helpfulness(review),
            ["id_product"],
        )
        .groupBy(expr("id_category_son AS id_category"))
        .agg(*exprs("count(*) AS products", "avg(mean_helpful) AS mean_helpful"))
    )
    with_names = categories.select("id_category", "category_name").join(
        category_means, "id_category"
    )
    return with_names.orderBy(
        expr("round(mean_helpful, 6)").desc(), "id_category"
    ).limit(k)


def category_subtree_totals(
    categories: DataFrame, product_categories: DataFrame, review: DataFrame
) -> DataFrame:
    """Count the distinct products and their reviews in each category's subtree.

    ``unlinked_products`` counts products assigned to a descendant but not to the category itself.
    """
    category_closure = (
        category_ancestors(categories)
        .selectExpr("id_category AS id_category_son", "id_ancestor AS id_category")
        .union(categories.selectExpr("id_category", "id_category"))
    )
    subtree_products = (
        skew_join(
            repartition_for_fanout(product_categories, "id_product"),
            broadcast_if_small(category_closure),
            ["id_category_son"],
        )
        .groupBy("id_product", "id_category")
        .agg(expr("bool_or(id_category = id_category_son) AS linked"))
    )
    totals = (
        skew_join(
            subtree_products,
            count_by(review, "id_product", "reviews"),
            ["id_product"],
            "left",
        )
        .groupBy("id_category")
        .agg(
            *exprs(
                "count(*) AS products",
                "sum(reviews) AS reviews",
                "count_if(NOT linked) AS unlinked_products",
            )
        )
    )
    return (
        count_by(category_closure, "id_category", "subtree_size")
        .join(totals, "id_category", "left")
        .selectExpr(
            "id_category",
            "subtree_size",
            *zero_if_null("products", "reviews", "unlinked_products"),
        )
    )
