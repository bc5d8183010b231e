"""Queries on the graph of similar-product links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.graph import (
    communities,
    components,
    distances,
    neighbours,
    pagerank,
    strong_components,
)
from shelfmark.sources.tables import read_tables


def better_selling_similars(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, find the similar products with a better sales rank."""
    tables = read_tables(spark, data_dir, "product", "product_similar")
    return neighbours.find_better_selling_similars(**tables)


def similar_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's out-degree, in-degree and mutual link count."""
    return neighbours.compute_similar_degrees(
        **read_tables(spark, data_dir, "product", "product_similar")
    )


def group_link_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the links within and between product groups."""
    tables = read_tables(spark, data_dir, "product", "product_similar")
    return neighbours.build_group_link_matrix(**tables)


def two_hop_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to five additional products per product from its two-hop neighbours."""
    tables = read_tables(spark, data_dir, "product", "product_similar")
    return neighbours.recommend_two_hop_products(**tables)


def reviewer_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three products per customer, based on the products they rated highly."""
    tables = read_tables(spark, data_dir, "review", "product", "product_similar")
    return neighbours.recommend_for_reviewers(**tables)


def similar_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's triangle count and local clustering coefficient."""
    tables = read_tables(spark, data_dir, "product", "product_similar")
    return neighbours.count_similar_triangles(**tables)


def similar_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the product graph."""
    tables = read_tables(spark, data_dir, "product", "product_similar")
    return components.similar_components(**tables)


def similar_strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components of the product graph."""
    tables = read_tables(spark, data_dir, "product", "product_similar")
    return strong_components.find_product_strong_components(**tables)


def similar_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of products that mostly link to each other."""
    tables = read_tables(spark, data_dir, "product", "product_similar")
    return communities.similar_communities(**tables)


def similar_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank over 20 iterations."""
    return pagerank.compute_product_pagerank(
        **read_tables(spark, data_dir, "product", "product_similar")
    )


def hops_to_best_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest-path distance from each product to the nearest top-100 seller."""
    tables = read_tables(spark, data_dir, "product", "product_similar")
    return distances.hops_to_best_seller(**tables)
