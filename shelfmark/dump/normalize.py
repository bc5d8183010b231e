"""Normalize parsed records, paths and reviews into rows of the six catalog tables.

Functions that take ``scope`` treat each distinct value of those columns as a separate catalog.

Parsed arrays are flattened with outer explodes. With a regular explode, Spark infers a filter on
the array and pushes it down towards the scan, which would parse every line two more times.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfmark.dump.records import DUMP_ORDER, POSITION_COLUMNS, RECORD_KEY
from shelfmark.functions import dump as grammar
from shelfmark.functions.sql import exprs
from shelfmark.operators.conflicts import deduplicate_by_key
from shelfmark.operators.frames import filter_without_pushdown
from shelfmark.operators.joins import skew_join
from shelfmark.operators.ordering import number_in_line_order
from shelfmark.schemas import REVIEW

Link = Literal["parent", "child"]

_NODE_ORDER = f"{DUMP_ORDER}, depth"


def assign_review_ids(
    reviews: DataFrame,
    scope: Sequence[str] = (),
    after: int = 0,
    file_key: str = "file_no",
) -> DataFrame:
    """Build review table rows with consecutive ids in line order, starting at ``after + 1``."""
    numbered = number_in_line_order(reviews, file_key, "place", scope)
    return numbered.selectExpr(
        f"place + {after} AS id_review", *REVIEW.field_names, *scope
    )


def distinct_customers(reviews: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Build customer table rows from the distinct review authors."""
    authors = reviews.filter("customer IS NOT NULL")
    return authors.selectExpr("customer AS id_customer", *scope).distinct()


def with_path_position(paths: DataFrame) -> DataFrame:
    """Add ``path_pos``, the zero-based index of each path within its record."""
    numbered = number_in_line_order(paths, "file_no", "place", RECORD_KEY)
    return numbered.selectExpr(*paths.columns, "INT(place - 1) AS path_pos")


def parse_category_paths(paths: DataFrame) -> DataFrame:
    """Replace each path's ``text`` with ``pieces``, an array of its segments from root to leaf."""
    return paths.selectExpr(
        "* EXCEPT (text)", f"{grammar.split_category_path('text')} AS pieces"
    )


def explode_category_nodes(paths: DataFrame) -> DataFrame:
    """Return one row per path segment with a parseable id, with its ``depth``, id and name.

    ``depth`` is the index among all segments, including those without a parseable id.
    """
    segments = parse_category_paths(paths).selectExpr(
        "* EXCEPT (pieces)", "posexplode_outer(pieces) AS (depth, piece)"
    )
    nodes = segments.selectExpr(
        "* EXCEPT (piece)",
        f"{grammar.extract_category_id('piece')} AS id_category",
        f"{grammar.extract_category_name('piece')} AS category_name",
    )
    return filter_without_pushdown(nodes, "id_category IS NOT NULL")


def link_product_categories(nodes: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Build product_categories rows, linking each product once to every node on its paths."""
    return nodes.selectExpr(
        "id_product", "id_category AS id_category_son", *scope
    ).distinct()


def build_category_edges(
    paths: DataFrame,
    link: Link = "parent",
    max_name_length: int | None = None,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Pair each node of each distinct path with its parent or child on it, as ``id_linked``.

    Segments with an unparseable id or a name longer than ``max_name_length`` are skipped, and
    their neighbours are linked directly. Paths are heavily duplicated, so only the first occurrence
    of each is parsed; the output keeps its file and line number and the node's ``depth``.
    """
    offset = {"parent": -1, "child": 1}[link]
    node_struct = f"struct({grammar.extract_category_id('p')} AS id, {grammar.extract_category_name('p')} AS name)"
    length_check = (
        "true"
        if max_name_length is None
        else f"coalesce(length(n.name), 0) <= {max_name_length}"
    )
    distinct_paths = deduplicate_by_key(
        paths.select("file_no", "line_no", "text"), [*scope, "text"], DUMP_ORDER
    )
    return (
        parse_category_paths(distinct_paths)
        .selectExpr(
            "*",
            f"filter(transform(pieces, p -> {node_struct}), n -> n.id IS NOT NULL AND {length_check}) AS nodes",
        )
        .selectExpr("*", "posexplode_outer(nodes) AS (depth, node)")
        .filter("depth IS NOT NULL")
        .selectExpr(
            "file_no",
            "line_no",
            "depth",
            "node.id AS id_category",
            "node.name AS category_name",
            f"get(nodes, depth + {offset}).id AS id_linked",
        )
    )


def deduplicate_categories(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Build categories table rows, using the name and link from each id's first occurrence."""
    first_edges = deduplicate_by_key(edges, [*scope, "id_category"], _NODE_ORDER)
    return first_edges.selectExpr(
        "id_category", "category_name", "id_linked AS id_category_father", *scope
    )


def category_tree(paths: DataFrame) -> DataFrame:
    """Return the ``deduplicate_categories`` rows for parent links, plus a ``variants`` count.

    ``variants`` is the number of distinct (name, parent) pairs seen for each id.
    """
    edges = build_category_edges(paths)
    variants = deduplicate_by_key(
        edges, ["id_category", "category_name", "id_linked"], _NODE_ORDER
    )
    first_variant_sql = f"min_by(struct(category_name, id_linked AS id_category_father), struct({_NODE_ORDER}))"
    return (
        variants.groupBy("id_category")
        .agg(*exprs(f"{first_variant_sql} AS first", "count(*) AS variants"))
        .selectExpr("id_category", "first.*", "variants")
    )


def explode_similar(records: DataFrame) -> DataFrame:
    """Return one row per similar ASIN: position columns, one-based ``pos`` and ``asin_similar``."""
    exploded = records.selectExpr(
        *POSITION_COLUMNS, "posexplode_outer(similar) AS (index, asin_similar)"
    )
    return exploded.filter("index >= 0").selectExpr(
        *POSITION_COLUMNS, "index + 1 AS pos", "asin_similar"
    )


def similar_in_catalog(
    listed: DataFrame, targets: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Keep the listed ASINs that match the ``asin`` of any target, regardless of dump order."""
    target_asins = targets.selectExpr("asin AS asin_similar", *scope).distinct()
    return skew_join(listed, target_asins, [*scope, "asin_similar"], "left_semi")


def similar_seen_so_far(
    listed: DataFrame, targets: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Keep the listed ASINs that match a target's ``asin`` at or before the referencing record."""
    join_keys = [*scope, "asin_similar"]
    first_seen = (
        targets.selectExpr(
            "asin AS asin_similar", f"struct({DUMP_ORDER}) AS seen_at", *scope
        )
        .groupBy(*join_keys)
        .agg(expr("min(seen_at) AS seen_at"))
    )
    return (
        skew_join(listed, first_seen, join_keys)
        .filter(f"seen_at <= struct({DUMP_ORDER})")
        .drop("seen_at")
    )
