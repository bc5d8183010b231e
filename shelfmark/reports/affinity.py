"""Reports on audience overlap, where a product's audience is its set of distinct reviewers."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from shelfmark.graph.components import label_components, summarize_components
from shelfmark.graph.links import build_product_edges
from shelfmark.operators import overlap

_JACCARD_SQL = "try_divide(shared, size_a + size_b - shared) AS jaccard"


def link_shared_reviewers(
    product: DataFrame, product_similar: DataFrame, review: DataFrame
) -> DataFrame:
    """Compute the shared reviewer count and Jaccard index for each similar-product link."""
    audiences = _build_audience_sets(review)
    links = audiences.with_sizes(
        build_product_edges(product, product_similar).toDF("a", "b")
    )
    return overlap.count_shared(links, audiences).selectExpr(
        "a AS id_product", "b AS id_similar", "shared AS shared_customers", _JACCARD_SQL
    )


def co_reviewed_pairs(review: DataFrame, min_customers: int = 3) -> DataFrame:
    """Find all product pairs that share at least ``min_customers`` reviewers, with their lift."""
    audiences = _build_audience_sets(review)
    return audiences.with_sizes(
        overlap.pairs_sharing(audiences, min_customers)
    ).selectExpr(
        "a AS id_a",
        "b AS id_b",
        "shared AS shared_customers",
        f"DOUBLE(shared) * {audiences.count_members()} / (DOUBLE(size_a) * size_b) AS lift",
    )


def find_similar_audiences(
    review: DataFrame, min_jaccard: Fraction = Fraction(2, 5), min_customers: int = 5
) -> DataFrame:
    """Find product pairs that meet ``min_jaccard`` and have at least ``min_customers`` each."""
    pairs = overlap.similar_sets(
        _build_audience_sets(review), min_jaccard, min_customers
    )
    return pairs.selectExpr("a AS id_a", "b AS id_b", _JACCARD_SQL)


def edition_families(
    review: DataFrame, min_jaccard: Fraction = Fraction(1, 2), min_shared: int = 3
) -> DataFrame:
    """Cluster products that have mostly the same reviews, such as editions of the same title.

    Reviews are keyed by customer, date and rating. Two products match if they share at least
    ``min_shared`` reviews and meet ``min_jaccard``. A family is a connected component of matches.
    """
    review_sets = overlap.Sets(
        review, "id_product", ["customer", "data_review", "rating"]
    )
    families = overlap.similarity_clusters(
        review_sets, min_jaccard, min_shared, label_components
    )
    return summarize_components(families, "id_family", "family_size")


def _build_audience_sets(review: DataFrame) -> overlap.Sets:
    return overlap.Sets(review, "id_product", ["customer"])
