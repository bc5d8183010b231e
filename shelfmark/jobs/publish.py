"""Publish a catalog as denormalized JSON pages that can be served without querying its tables.

Each run writes a new version as JSON Lines, followed by a commit marker that points to it::

    <folder>/pages-<id>/part-*.json
    <folder>/_published/00000002

Readers follow the highest-numbered marker, so each version replaces the previous one atomically.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfmark.functions.sql import exprs
from shelfmark.graph.links import build_product_edges
from shelfmark.operators.frames import count_by, repartition_for_fanout
from shelfmark.operators.joins import broadcast_if_small, skew_join
from shelfmark.operators.ordering import WINDOW_ROWS, number_within_groups
from shelfmark.schemas import PRODUCT, REVIEW
from shelfmark.scratch import save
from shelfmark.sources.filesystem import Location

REVIEWS_PER_PAGE = 50
PAGE_SCHEMA = f"""{PRODUCT.ddl}, page_no INT, page_count INT,
    leaves ARRAY<STRUCT<id_category BIGINT, category_name STRING>>,
    similars ARRAY<STRUCT<id_product BIGINT, asin STRING, title STRING>>,
    reviews ARRAY<STRUCT<{REVIEW.ddl}>>"""


def publish_pages(
    tables: Mapping[str, DataFrame],
    output_dir: str,
    page_reviews: int = REVIEWS_PER_PAGE,
) -> str:
    """Publish the output of ``build_product_pages`` as the latest version and return its path."""
    spark = tables["product"].sparkSession
    version_dir = f"pages-{uuid.uuid4().hex}"
    build_product_pages(tables, page_reviews).write.json(
        f"{output_dir}/{version_dir}", ignoreNullFields=False
    )
    _commit_marker(spark, output_dir, _latest(spark, output_dir) + 1).publish_text(
        version_dir
    )
    return f"{output_dir}/{version_dir}"


def read_pages(spark: SparkSession, output_dir: str) -> DataFrame:
    version_dir = _commit_marker(
        spark, output_dir, _latest(spark, output_dir)
    ).read_text()
    return spark.read.json(f"{output_dir}/{version_dir}", PAGE_SCHEMA, mode="FAILFAST")


def build_product_pages(
    tables: Mapping[str, DataFrame], page_reviews: int = REVIEWS_PER_PAGE
) -> DataFrame:
    """Paginate each product's reviews, newest first. A product without reviews gets one page.

    Every page includes the product's fields, its leaf categories and its similar products.
    """
    reviews = tables["review"].filter("id_product IS NOT NULL")
    reviews_with_age = reviews.selectExpr(
        "*", f"coalesce(-unix_date(data_review), {2**31 - 1}) AS age"
    )
    review_counts, total_rows = (
        save(count_by(reviews, "id_product", "review_count")),
        reviews.count(),
    )
    total_rows += tables["product_categories"].count() + tables["product"].count()
    hot_keys = broadcast_if_small(
        review_counts.filter(f"review_count > {WINDOW_ROWS}").select("id_product")
    )

    def exclude_hot_keys(df: DataFrame) -> DataFrame:
        return repartition_for_fanout(
            skew_join(df, hot_keys, ["id_product"], "left_anti"),
            "id_product",
            size=total_rows,
        )

    def filter_to_hot_keys(df: DataFrame) -> DataFrame:
        return skew_join(df, hot_keys, ["id_product"], "left_semi")

    # Most reviews are shuffled once, then ranked, paginated and joined to their header in one task.
    # Only hot keys (products with many reviews) are ranked with a distributed sort.
    order_by = "data_review DESC NULLS LAST, id_review"
    row_number_expr = (
        f"row_number() OVER (PARTITION BY id_product ORDER BY {order_by}) AS place"
    )
    regular_pages = _paginate_reviews(
        exclude_hot_keys(reviews).selectExpr("*", row_number_expr), page_reviews
    )
    pages = _build_page_headers(tables, review_counts, exclude_hot_keys).join(
        regular_pages.hint("merge"), "id_product", "left"
    )
    if not hot_keys.isEmpty():
        ranked_reviews = number_within_groups(
            filter_to_hot_keys(reviews_with_age),
            ["id_product"],
            ["age", "id_review"],
            "place",
        )
        hot_key_tables = {
            **tables,
            "product_similar": filter_to_hot_keys(tables["product_similar"]),
        }
        headers = _build_page_headers(hot_key_tables, review_counts, filter_to_hot_keys)
        hot_key_pages = skew_join(
            _paginate_reviews(ranked_reviews, page_reviews), headers, ["id_product"]
        )
        pages = pages.unionByName(hot_key_pages)
    return pages.selectExpr(
        *PRODUCT.columns,
        "coalesce(page_no, 1) AS page_no",
        f"INT(greatest(ceil(review_count / {page_reviews:d}), 1)) AS page_count",
        *(
            f"coalesce({name}, array()) AS {name}"
            for name in ("leaves", "similars", "reviews")
        ),
    )


def summarize_pages(pages: DataFrame) -> DataFrame:
    """Flatten each page to one row, with arrays as strings, for verifying published output."""
    leaf_label = "concat_ws('', leaf.category_name, '[', leaf.id_category, ']')"
    return pages.selectExpr(
        "id_product",
        "page_no",
        "page_count",
        "title",
        f"array_join(transform(leaves, leaf -> {leaf_label}), '|') AS leaf_list",
        "array_join(CAST(similars.id_product AS ARRAY<STRING>), ' ') AS similar_list",
        "array_join(CAST(reviews.id_review AS ARRAY<STRING>), ' ') AS review_list",
        "aggregate(reviews.helpful, 0L, (sum, votes) -> sum + coalesce(votes, 0)) AS helpful_votes",
    )


def _build_page_headers(
    tables: Mapping[str, DataFrame],
    review_counts: DataFrame,
    product_filter: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Build the fields shared by all pages of each product selected by ``product_filter``."""
    similar_struct = "struct(dst AS id_product, dst_asin AS asin, dst_title AS title)"
    edges = build_product_edges(
        tables["product"], tables["product_similar"], "asin", "title"
    )
    similar_products = (
        product_filter(
            edges.selectExpr("src AS id_product", "dst", "dst_asin", "dst_title")
        )
        .groupBy("id_product")
        .agg(*exprs(f"sort_array(collect_list({similar_struct})) AS similars"))
    )
    leaf_categories = _find_leaf_categories(
        product_filter(tables["product_categories"]), tables["categories"]
    )
    headers = product_filter(tables["product"])
    # Join an aggregated input first, since Spark would repartition a join of two bare shuffles.
    for df in (leaf_categories, similar_products, product_filter(review_counts)):
        headers = headers.join(df.hint("merge"), "id_product", "left")
    return headers


def _find_leaf_categories(
    product_categories: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return each product's categories that are not the parent of another of its categories."""
    links = product_categories.toDF("id_product", "id_category")
    parent_expr = "nullif(id_category_father, id_category)"
    is_leaf = "NOT array_contains(fathers, node.id_category)"
    return (
        skew_join(links, broadcast_if_small(categories), ["id_category"])
        .groupBy("id_product")
        .agg(
            *exprs(
                "collect_set(struct(id_category, category_name)) AS nodes",
                f"collect_set({parent_expr}) AS fathers",
            )
        )
        .selectExpr(
            "id_product", f"sort_array(filter(nodes, node -> {is_leaf})) AS leaves"
        )
    )


def _paginate_reviews(ranked_reviews: DataFrame, page_reviews: int) -> DataFrame:
    review_struct = f"struct({', '.join(REVIEW.columns)}) AS review"
    return ranked_reviews.groupBy(
        *exprs("id_product", f"INT((place - 1) DIV {page_reviews:d}) + 1 AS page_no")
    ).agg(
        *exprs(
            f"sort_array(collect_list(struct(place, {review_struct}))).review AS reviews"
        )
    )


def _latest(spark: SparkSession, output_dir: str) -> int:
    marker_names = Location(spark, f"{output_dir}/_published").names()
    return max((int(name) for name in marker_names if name.isdigit()), default=0)


def _commit_marker(spark: SparkSession, output_dir: str, version: int) -> Location:
    return Location(spark, f"{output_dir}/_published/{version:08d}")
