"""Metrics and recommendations based on each product's one- and two-hop neighbourhood."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfmark.functions.sql import exprs, zero_if_null
from shelfmark.graph.links import (
    compute_degrees,
    build_product_edges,
    to_undirected,
    with_endpoint_values,
)
from shelfmark.operators.frames import count_by
from shelfmark.operators.joins import skew_join
from shelfmark.operators.ordering import number_within_groups
from shelfmark.operators.suggest import recommend_top_k
from shelfmark.reports.products import IS_FAVOURABLE, HAS_SALESRANK
from shelfmark.scratch import save


def find_better_selling_similars(
    product: DataFrame, product_similar: DataFrame
) -> DataFrame:
    """Return each ranked product's similar products with a better sales rank, best first."""
    edges = build_product_edges(
        product.filter(HAS_SALESRANK), product_similar, "salesrank", "title"
    )
    better_selling = edges.filter("dst_salesrank < src_salesrank").selectExpr(
        "src AS id_product",
        "dst AS id_similar",
        "src_salesrank AS salesrank",
        "dst_title AS similar_title",
        "dst_salesrank AS similar_salesrank",
    )
    ranked = number_within_groups(
        better_selling, ["id_product"], ["similar_salesrank", "id_similar"], "pos"
    )
    return ranked.selectExpr(
        "id_product",
        "id_similar",
        "INT(pos) AS pos",
        "salesrank",
        "similar_title",
        "similar_salesrank",
    )


def compute_similar_degrees(
    product: DataFrame, product_similar: DataFrame
) -> DataFrame:
    """Count each product's outgoing, incoming and mutual edges."""
    endpoints_sql = """inline(array(
        struct(low AS id_product, up AS outgoing, down AS incoming),
        struct(high AS id_product, down AS outgoing, up AS incoming)
    ))"""
    degrees = (
        build_product_edges(product, product_similar)
        .groupBy(*exprs("least(src, dst) AS low", "greatest(src, dst) AS high"))
        .agg(*exprs("bool_or(src < dst) AS up", "bool_or(src > dst) AS down"))
        .selectExpr(endpoints_sql)
        .groupBy("id_product")
        .agg(
            *exprs(
                "count_if(outgoing) AS links_out",
                "count_if(incoming) AS links_in",
                "count_if(outgoing AND incoming) AS links_mutual",
            )
        )
    )
    return product.join(degrees, "id_product", "left").selectExpr(
        "id_product", *zero_if_null("links_out", "links_in", "links_mutual")
    )


def build_group_link_matrix(
    product: DataFrame, product_similar: DataFrame
) -> DataFrame:
    """Count edges per pair of product groups, with their share of the source group's edges."""
    return (
        build_product_edges(product, product_similar, "prod_group")
        .groupBy(*exprs("src_prod_group AS from_group", "dst_prod_group AS to_group"))
        .agg(expr("count(*) AS links"))
        .selectExpr(
            "*", "links / sum(links) OVER (PARTITION BY from_group) AS link_share"
        )
    )


def recommend_two_hop_products(
    product: DataFrame, product_similar: DataFrame, k: int = 5
) -> DataFrame:
    """Return each product's top ``k`` products by two-hop path count, excluding those it lists."""
    edges = save(build_product_edges(product, product_similar))
    excluded = edges.selectExpr("src AS owner", "dst AS item").union(
        product.selectExpr("id_product", "id_product")
    )
    top_k = recommend_top_k(
        edges.toDF("owner", "via"), edges.toDF("via", "item"), excluded, k
    )
    return top_k.selectExpr(
        "owner AS id_product", "pos", "item AS id_suggested", "votes AS paths"
    )


def recommend_for_reviewers(
    review: DataFrame, product: DataFrame, product_similar: DataFrame, k: int = 3
) -> DataFrame:
    """Return each customer's ``k`` unreviewed products most often listed by products they liked."""
    reviewed = review.filter("customer IS NOT NULL AND id_product IS NOT NULL")
    liked = (
        reviewed.filter(IS_FAVOURABLE)
        .selectExpr("customer AS owner", "id_product AS via")
        .distinct()
    )
    excluded = reviewed.selectExpr("customer AS owner", "id_product AS item").distinct()
    edges = save(build_product_edges(product, product_similar))
    top_k = recommend_top_k(liked, edges.toDF("via", "item"), excluded, k)
    return top_k.selectExpr(
        "owner AS customer", "pos", "item AS id_product", "votes AS score"
    )


def count_similar_triangles(
    product: DataFrame, product_similar: DataFrame
) -> DataFrame:
    """Return each product's neighbour count, triangle count and local clustering coefficient.

    Each edge is oriented towards its higher-degree endpoint, so hubs have very few outgoing edges
    and no adjacency list is longer than the square root of twice the edge count (Suri and
    Vassilvitskii, WWW 2011). Intersecting adjacency lists then finds each triangle exactly once.
    """
    edges = save(to_undirected(build_product_edges(product, product_similar)))
    degrees = compute_degrees(edges).selectExpr(
        "node", "incoming + outgoing AS neighbours"
    )
    is_ascending = "src_neighbours <= dst_neighbours"
    adjacency = (
        with_endpoint_values(edges, degrees, "neighbours")
        .selectExpr(
            f"IF({is_ascending}, src, dst) AS src",
            f"IF({is_ascending}, dst, src) AS dst",
        )
        .groupBy("src")
        .agg(expr("collect_list(dst) AS ahead"))
    )
    oriented_edges = adjacency.selectExpr("*", "explode_outer(ahead) AS dst")
    triangle_nodes = (
        skew_join(oriented_edges, adjacency.toDF("dst", "further"), ["dst"])
        .selectExpr("src", "dst", "explode(array_intersect(ahead, further)) AS third")
        .selectExpr("explode(array(src, dst, third)) AS node")
    )
    clustering_coefficient = "try_divide(2 * triangles, neighbours * (neighbours - 1D))"
    return (
        product.selectExpr("id_product AS node")
        .join(degrees, "node", "left")
        .join(count_by(triangle_nodes, "node", "triangles"), "node", "left")
        .selectExpr(
            "node AS id_product",
            *zero_if_null("neighbours", "triangles"),
            f"coalesce({clustering_coefficient}, 0) AS clustering_share",
        )
    )
