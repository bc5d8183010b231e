"""Run data quality checks on a crawl and diff it against the catalog before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfmark.dump.normalize import explode_category_nodes, explode_similar
from shelfmark.dump.records import (
    DUMP_ORDER,
    PRODUCT_FIELDS,
    RECORD_KEY,
    ParsedDump,
    parse_counted_attributes,
)
from shelfmark.functions.sql import exprs
from shelfmark.operators.conflicts import deduplicate_by_key
from shelfmark.operators.constraints import explode_faults
from shelfmark.operators.frames import union_all
from shelfmark.schemas import MAX_CATEGORY_NAME_LENGTH, PRODUCT


def find_overlong_category_names(paths: DataFrame) -> DataFrame:
    """Return the category nodes whose name exceeds the categories table's length limit."""
    candidates = paths.filter(
        rf"text RLIKE r'\|[^|]{{{MAX_CATEGORY_NAME_LENGTH + 1}}}'"
    )
    return explode_category_nodes(candidates).filter(
        f"length(category_name) > {MAX_CATEGORY_NAME_LENGTH}"
    )


def faults(dump: ParsedDump) -> DataFrame:
    """Return every schema violation as ``(file_no, line_no, field, problem, raw_text)``."""
    line_map_args = ", ".join(
        f"'{field.name}', {kind}_line" for field, kind in PRODUCT_FIELDS.items()
    )
    records = dump.records.selectExpr(
        "file_no", f"map({line_map_args}) AS lines", "faults"
    )
    record_faults = explode_faults(records, "file_no", "lines").selectExpr(
        "file_no", "lines[field] AS line_no", "field", "problem", "raw_text"
    )
    path_faults = find_overlong_category_names(dump.paths).selectExpr(
        "file_no",
        "line_no",
        "'category_name' AS field",
        "'too_long' AS problem",
        "category_name AS raw_text",
    )
    return union_all(
        [record_faults, path_faults, explode_faults(dump.reviews, "file_no", "line_no")]
    )


def find_count_mismatches(lines: DataFrame) -> DataFrame:
    """Return one row for each declared count in a record that differs from the actual count."""
    checks = """stack(4,
        'similar', declared_similar, CAST(size(similar) AS BIGINT),
        'categories', declared_categories, paths,
        'downloaded', declared_downloaded, reviews,
        'total', total_review, reviews
    ) AS (check_name, declared, counted)"""
    return (
        parse_counted_attributes(lines)
        .selectExpr(*RECORD_KEY, "id_product", checks)
        .filter("declared != counted")
        .selectExpr(*RECORD_KEY, "check_name", "id_product", "declared", "counted")
    )


def find_missing_similar_targets(records: DataFrame, product: DataFrame) -> DataFrame:
    """Return referenced similar ASINs missing from ``records``, flagging those in ``product``."""
    referenced_asins = (
        explode_similar(records)
        .groupBy("asin_similar")
        .agg(*exprs("count(DISTINCT id_product) AS listed_by", "min(pos) AS best_pos"))
    )
    crawled_asins = records.selectExpr("asin AS asin_similar").distinct()
    catalog_asins = product.selectExpr(
        "asin AS asin_similar", "true AS stored"
    ).distinct()
    return (
        referenced_asins.join(crawled_asins, "asin_similar", "left_anti")
        .join(catalog_asins, "asin_similar", "left")
        .selectExpr(
            "asin_similar", "listed_by", "best_pos", "stored IS NOT NULL AS in_catalog"
        )
    )


def diff_catalog(records: DataFrame, product: DataFrame) -> DataFrame:
    """Classify each product id as 'new', 'missing', 'changed' or 'same', using its first record."""
    crawled = deduplicate_by_key(records, ["id_product"], DUMP_ORDER)
    fields = PRODUCT.field_names[1:]
    values_sql = f"struct({', '.join(fields)})"
    changed_fields_sql = ", ".join(
        f"IF(crawled.{name} <=> stored.{name}, NULL, '{name}')" for name in fields
    )
    return (
        crawled.selectExpr("id_product", f"{values_sql} AS crawled")
        .join(
            product.selectExpr("id_product", f"{values_sql} AS stored"),
            "id_product",
            "full",
        )
        .selectExpr(
            "id_product",
            """CASE WHEN stored IS NULL THEN 'new' WHEN crawled IS NULL THEN 'missing'
                    WHEN crawled = stored THEN 'same' ELSE 'changed' END AS status""",
            f"IF(crawled != stored, concat_ws(',', {changed_fields_sql}), NULL) AS changed_fields",
        )
    )
