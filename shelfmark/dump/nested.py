"""Aggregate each record into a single row, as text or as nested columns.

Only these representations collect all of a record's lines; the load jobs use flat rows instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfmark.dump.normalize import parse_category_paths
from shelfmark.dump.records import RECORD_KEY, REVIEW_FIELDS, ParsedDump, scan_records
from shelfmark.schemas import PRODUCT


def extract_record_bodies(lines: DataFrame) -> DataFrame:
    """Return the count and newline-joined text of each record's non-empty trimmed lines."""
    return _collect_per_record(scan_records(lines), "text", "texts").selectExpr(
        *RECORD_KEY,
        "CAST(size(texts) AS BIGINT) AS line_count",
        r"array_join(texts, '\n') AS body",
    )


def nested_records(dump: ParsedDump) -> DataFrame:
    """Return each record's product fields with ``similar``, ``categories``, ``reviews`` arrays."""
    join_keys = list(RECORD_KEY)
    review_struct = f"struct({', '.join(field.name for field in REVIEW_FIELDS)})"
    paths = _collect_per_record(
        parse_category_paths(dump.paths), "pieces", "categories"
    )
    return (
        dump.records.join(paths, join_keys, "left")
        .join(
            _collect_per_record(dump.reviews, review_struct, "reviews"),
            join_keys,
            "left",
        )
        .selectExpr(
            *join_keys,
            *PRODUCT.columns,
            "similar",
            "coalesce(categories, array()) AS categories",
            "coalesce(reviews, array()) AS reviews",
        )
    )


def flatten_records(nested: DataFrame) -> DataFrame:
    """Return one flat row per nested record, with its arrays joined into delimited strings."""
    return nested.selectExpr(
        *RECORD_KEY,
        "id_product",
        "array_join(similar, ' ') AS similar_list",
        r"array_join(transform(categories, path -> array_join(path, '|')), '\n') AS path_list",
        "CAST(size(reviews) AS BIGINT) AS review_count",
        "array_join(reviews.customer, ' ') AS customer_list",
    )


def _collect_per_record(df: DataFrame, item_sql: str, alias: str) -> DataFrame:
    sorted_items_sql = (
        f"sort_array(collect_list(struct(line_no, {item_sql} AS item))).item AS {alias}"
    )
    return df.groupBy(*RECORD_KEY).agg(expr(sorted_items_sql))
