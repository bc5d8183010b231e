"""Queries that parse, flatten and audit the dump without loading it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shelfmark.dump import audit, nested, normalize, records
from shelfmark.dump.records import DUMP_ORDER, HAS_ID, RECORD_KEY
from shelfmark.operators.frames import filter_without_pushdown
from shelfmark.schemas import PRODUCT, PRODUCT_SIMILAR, REVIEW
from shelfmark.scratch import checkpoint, create_scratch_dir
from shelfmark.sources.archive import restore_dump
from shelfmark.sources.tables import read_table
from shelfmark.sources.text_files import read_dump
from shelfmark.sources.warehouse import create_warehouse

SAMPLE_RECORD_COUNT = 1_000


def split_dump_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the dump's text files into one row per record, with its trimmed lines."""
    dump_path = restore_dump(spark, data_dir, create_scratch_dir(spark, "split"))
    return nested.extract_record_bodies(read_dump(spark, dump_path).lines)


def parse_dump_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's product fields and declared counts; unparseable values become null."""
    return records.parse_attributes(_read_dump_lines(spark, data_dir)).selectExpr(
        *RECORD_KEY, *PRODUCT.columns, "declared_categories", "declared_downloaded"
    )


def parse_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the three values declared on each ``reviews:`` line, without recomputing them."""
    parsed = records.parse_attributes(_read_dump_lines(spark, data_dir), ["summary"])
    return parsed.filter("summary_line IS NOT NULL").selectExpr(
        *RECORD_KEY, "id_product", "total_review", "declared_downloaded", "avg_rating"
    )


def first_dump_records(
    spark: SparkSession, data_dir: str, n: int = SAMPLE_RECORD_COUNT
) -> DataFrame:
    """Return the product fields of the first ``n`` records, the sample used by a trial load."""
    sample = records.parse_attributes(
        records.limit_records(_read_dump_lines(spark, data_dir), n)
    )
    return sample.selectExpr(
        f"row_number() OVER (ORDER BY {DUMP_ORDER}) AS pos", *PRODUCT.columns
    )


def parse_nested_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dump as one nested row per record and return a flat summary of each row."""
    tables = {
        "nested_records": nested.nested_records(
            records.parse_dump(_read_dump_lines(spark, data_dir))
        )
    }
    warehouse = create_warehouse(spark, create_scratch_dir(spark, "nested"), tables)
    return nested.flatten_records(warehouse["nested_records"])


def parse_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every review line, including invalid ones, into its position and typed fields."""
    return records.parse_review_lines(_read_dump_lines(spark, data_dir)).selectExpr(
        "file_no",
        "line_no",
        "record_no",
        *REVIEW.field_names,
        "faults IS NOT NULL AS faulty",
    )


def number_dump_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ids 1 to N, in dump order, to the valid reviews of records that have a product id."""
    reviews = records.parse_review_lines(_read_dump_lines(spark, data_dir)).filter(
        HAS_ID
    )
    return normalize.assign_review_ids(checkpoint(reviews).filter("faults IS NULL"))


def parse_category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category path's position within its record, length, root and leaf."""
    paths = normalize.with_path_position(
        records.extract_path_lines(_read_dump_lines(spark, data_dir))
    )
    return normalize.parse_category_paths(paths).selectExpr(
        *RECORD_KEY,
        "path_pos",
        "id_product",
        "size(pieces) AS piece_count",
        "try_element_at(pieces, 1) AS root_piece",
        "try_element_at(pieces, -1) AS leaf_piece",
    )


def parse_category_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the category paths into one row per node, with its depth."""
    nodes = normalize.explode_category_nodes(
        normalize.with_path_position(_read_category_paths(spark, data_dir))
    )
    return nodes.selectExpr(
        *RECORD_KEY, "path_pos", "depth", "id_product", "id_category", "category_name"
    )


def build_category_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's name and parent from its first occurrence, and its variant count."""
    return normalize.category_tree(_read_category_paths(spark, data_dir))


def category_child_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct parent-child category edges; the child is null at the end of a path."""
    edges = normalize.build_category_edges(
        _read_category_paths(spark, data_dir), link="child"
    )
    return edges.selectExpr(
        "id_category", "category_name", "id_linked AS id_category_child"
    ).distinct()


def link_product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each product in the dump to every category on its paths."""
    return normalize.link_product_categories(
        normalize.explode_category_nodes(_read_category_paths(spark, data_dir))
    )


def explode_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the similar lists into ASINs and their positions, including unmatched ASINs."""
    similar_asins = normalize.explode_similar(
        records.parse_attributes(_read_dump_lines(spark, data_dir))
    )
    return similar_asins.selectExpr(*RECORD_KEY, "pos", "id_product", "asin_similar")


def resolve_similar_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the similar links whose target exists in the dump, with their lowest list position."""
    similar_lists = _read_similar_lists(spark, data_dir)
    links = normalize.similar_in_catalog(
        normalize.explode_similar(similar_lists), similar_lists
    )
    return links.groupBy(*PRODUCT_SIMILAR.columns).agg(expr("min(pos) AS pos"))


def similar_seen_so_far(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the similar links whose target a single-pass loader would already have read."""
    similar_lists = _read_similar_lists(spark, data_dir)
    links = normalize.similar_seen_so_far(
        normalize.explode_similar(similar_lists), similar_lists
    )
    return links.selectExpr(*PRODUCT_SIMILAR.columns).distinct()


def missing_similar_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ASINs that are listed as similar but missing from the dump, to crawl next."""
    product = read_table(spark, data_dir, "product")
    return audit.find_missing_similar_targets(
        _read_similar_lists(spark, data_dir), product
    )


def dump_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dump values that violate the table schemas, with their file and line."""
    return audit.faults(records.parse_dump(_read_dump_lines(spark, data_dir)))


def dump_declared_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between declared and actual counts, which suggest a truncated crawl."""
    return audit.find_count_mismatches(_read_dump_lines(spark, data_dir))


def dump_catalog_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the dump against the stored catalog to find added, changed and missing products."""
    dump_products = filter_without_pushdown(
        records.parse_attributes(_read_dump_lines(spark, data_dir)), HAS_ID
    )
    return audit.diff_catalog(dump_products, read_table(spark, data_dir, "product"))


def _read_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dump_lines")


def _read_category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.extract_path_lines(_read_dump_lines(spark, data_dir)).filter(HAS_ID)


def _read_similar_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = records.parse_attributes(
        _read_dump_lines(spark, data_dir), ["asin", "similar"]
    )
    return checkpoint(
        parsed.selectExpr(*records.POSITION_COLUMNS, "asin", "similar")
    ).filter(HAS_ID)
