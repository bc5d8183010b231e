"""Product reports: counts, rankings and the product statistics view."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from shelfmark.functions.sql import exprs
from shelfmark.operators.conflicts import deduplicate_with_counts
from shelfmark.operators.frames import count_by, with_child_counts
from shelfmark.operators.joins import skew_join
from shelfmark.operators.ordering import number_rows, top_k_per_group
from shelfmark.schemas import PRODUCT

STATS_TABLES = ("product", "review", "product_similar", "product_categories")

HAS_SALESRANK = "salesrank >= 1"
IS_FAVOURABLE = "rating IN (4, 5)"

# Retailers round average ratings to the nearest half star, so differences up to 0.25 are expected.
ROUNDING_TOLERANCE = 0.25

_MAX_PUSHDOWN_IDS = 1_000


def count_products(product: DataFrame) -> DataFrame:
    """Count all products, including discontinued ones."""
    return product.selectExpr("count(*) AS total_de_produtos")


def count_reviews(review: DataFrame) -> DataFrame:
    """Count all review rows, including duplicates."""
    return review.selectExpr("count(*) AS count")


def reviews_per_product(review: DataFrame) -> DataFrame:
    """Count loaded reviews per product id, omitting products without reviews."""
    return count_by(
        review.filter("id_product IS NOT NULL"), "id_product", "review_count"
    )


def categories_per_product(product_categories: DataFrame) -> DataFrame:
    """Count the categories assigned to each product, including ancestor categories."""
    return count_by(product_categories, "id_product", "category_count")


def similar_per_product(product_similar: DataFrame) -> DataFrame:
    """Count the similar ASINs listed for each product."""
    return count_by(product_similar, "id_product", "similar_count")


def product_details(
    product: DataFrame,
    review: DataFrame,
    product_similar: DataFrame,
    product_categories: DataFrame,
) -> DataFrame:
    """Return each product with its counts of loaded reviews, similar items and categories."""
    child_dfs = {
        "downloaded": review,
        "num_similares": product_similar,
        "num_categorias": product_categories,
    }
    return with_child_counts(product, "id_product", child_dfs)


def product_stats(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each product id with the three counts from ``product_details``."""
    product, *child_dfs = (tables[name] for name in STATS_TABLES)
    return product_details(product.select("id_product"), *child_dfs)


def register_stats_view(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Register ``product_stats`` as the temporary view ``view_review`` and return it."""
    stats_df = product_stats(tables)
    stats_df.createOrReplaceTempView("view_review")
    return stats_df


def product_by_asin(
    asin: str,
    product: DataFrame,
    review: DataFrame,
    product_similar: DataFrame,
    product_categories: DataFrame,
) -> DataFrame:
    """Look up product details by exact ASIN match.

    Matching ids are collected first and pushed down as a filter, so scans of the large child tables
    can skip most files. If more than ``_MAX_PUSHDOWN_IDS`` products share the ASIN, the child
    tables are aggregated in full instead.
    """
    matched_df = product.filter(col("asin") == asin)
    child_dfs = [review, product_similar, product_categories]
    ids = [
        str(row.id_product)
        for row in matched_df.select("id_product").take(_MAX_PUSHDOWN_IDS + 1)
    ]
    if len(ids) <= _MAX_PUSHDOWN_IDS:
        child_dfs = [
            df.filter(f"id_product IN ({', '.join(ids) or 'NULL'})") for df in child_dfs
        ]
    return product_details(matched_df, *child_dfs)


def product_review_counts(product: DataFrame, review: DataFrame) -> DataFrame:
    """Return each product's title and loaded review count, ignoring the declared total."""
    titles_df = product.selectExpr("id_product", "title")
    return with_child_counts(titles_df, "id_product", {"quantidade_reviews": review})


def top_reviewed_products(
    product: DataFrame, review: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` products by loaded review count, breaking ties by lowest id."""
    counts_df = product_review_counts(product, review)
    return counts_df.orderBy(desc("quantidade_reviews"), "id_product").limit(k)


def review_ranking(product: DataFrame, review: DataFrame) -> DataFrame:
    """Rank all products by loaded review count as ``pos``, breaking ties by lowest id."""
    counts_df = product_review_counts(product, review)
    return number_rows(counts_df, [desc("quantidade_reviews"), "id_product"], "pos")


def reconcile_review_totals(product: DataFrame, review: DataFrame) -> DataFrame:
    """Compare each product's declared review count and average rating with its loaded reviews."""
    review_stats_df = review.groupBy("id_product").agg(
        *exprs("count(*) AS n", "avg(rating) AS loaded_rating")
    )
    return product.join(review_stats_df, "id_product", "left").selectExpr(
        "id_product",
        "total_review",
        "avg_rating",
        "coalesce(n, 0) AS loaded",
        "total_review - coalesce(n, 0) AS missing_reviews",
        "loaded_rating",
        f"abs(avg_rating - loaded_rating) > {ROUNDING_TOLERANCE} AS rating_differs",
    )


def best_sellers_per_group(product: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` products per group by valid sales rank, breaking ties by lowest id."""
    eligible_df = product.filter(f"prod_group IS NOT NULL AND {HAS_SALESRANK}")
    top_k_df = top_k_per_group(eligible_df, ["prod_group"], "salesrank, id_product", k)
    return top_k_df.selectExpr("prod_group", "pos", "id_product", "title", "salesrank")


def favourable_helpfulness(review: DataFrame) -> DataFrame:
    """Return the count and mean helpful votes of favourable reviews per product.

    Reviews with a null ``helpful`` value are excluded.
    """
    return (
        review.filter(f"{IS_FAVOURABLE} AND helpful IS NOT NULL")
        .groupBy("id_product")
        .agg(*exprs("count(*) AS favourable_reviews", "avg(helpful) AS mean_helpful"))
    )


def most_helpful_products(
    product: DataFrame, review: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` products per group by mean helpful votes on favourable reviews."""
    eligible_df = product.filter("prod_group IS NOT NULL")
    helpfulness_df = favourable_helpfulness(review).join(eligible_df, "id_product")
    top_k_df = top_k_per_group(
        helpfulness_df, ["prod_group"], "mean_helpful DESC, id_product", k
    )
    return top_k_df.selectExpr(
        "prod_group", "pos", "id_product", "favourable_reviews", "mean_helpful"
    )


def product_versions(staged_product: DataFrame) -> DataFrame:
    """Deduplicate staged products, counting ``copies`` per row and distinct ``versions`` per id."""
    deduped_df = deduplicate_with_counts(staged_product, PRODUCT.columns, "row_no")
    versions_df = skew_join(
        deduped_df,
        count_by(deduped_df, "id_product", "versions"),
        ["id_product"],
        "left",
    )
    return versions_df.selectExpr(
        "first_row_no", *PRODUCT.columns, "copies", "versions"
    )
