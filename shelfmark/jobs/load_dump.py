"""Full loads of a text dump into the six catalog tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession

from shelfmark.dump import audit, normalize
from shelfmark.dump.admission import validate_dump, with_source_path
from shelfmark.dump.records import DUMP_ORDER, ParsedDump, limit_records, parse_dump
from shelfmark.operators.conflicts import deduplicate_by_key
from shelfmark.operators.constraints import find_conflicting_values
from shelfmark.operators.frames import union_all, with_child_counts
from shelfmark.operators.joins import broadcast_if_small, skew_join
from shelfmark.reports.products import register_stats_view
from shelfmark.schemas import MAX_CATEGORY_NAME_LENGTH, PRODUCT, PRODUCT_SIMILAR
from shelfmark.scratch import checkpoint, temporary_folder
from shelfmark.sources.text_files import read_dump
from shelfmark.sources.warehouse import Warehouse, create_warehouse

SimilarLinkMode = Literal["catalog", "seen"]
OnError = Literal["quarantine", "fail"]

_SIMILAR_LINK_FILTERS = {
    "catalog": normalize.similar_in_catalog,
    "seen": normalize.similar_seen_so_far,
}
_MAX_ERROR_EXAMPLES = 5


class LoadValidationError(Exception):
    """Raised when the input violates a constraint and ``on_error`` is 'fail'."""


@dataclass(frozen=True)
class LoadOptions:
    """Options for loading a dump into the catalog tables.

    Attributes:
        max_products: Load only the first N records of the dump, for trial runs.
        similar: Keep links to any product in the 'catalog', or only to those 'seen' earlier in the
            dump, as a single-pass loader would.
        link: Store each category's 'parent' in ``id_category_father``, or its first 'child' for
            consumers that expect leaf-to-root edges.
        on_error: 'quarantine' invalid rows and load the rest, or 'fail' without changing any table.
    """

    max_products: int | None = None
    similar: SimilarLinkMode = "catalog"
    link: normalize.Link = "parent"
    on_error: OnError = "quarantine"

    def __post_init__(self) -> None:
        for name, literal_type in (
            ("similar", SimilarLinkMode),
            ("link", normalize.Link),
            ("on_error", OnError),
        ):
            if getattr(self, name) not in get_args(literal_type):
                raise ValueError(f"{name} must be one of {get_args(literal_type)}")


def parse_dump_files(
    spark: SparkSession,
    dump_path: str,
    max_records: int | None = None,
    with_paths: bool = True,
) -> tuple[ParsedDump, DataFrame]:
    """Parse the text files at ``dump_path`` and return the parsed dump and the file listing."""
    with temporary_folder(spark, "dump") as scratch_dir:
        lines, files = read_dump(spark, dump_path, scratch_dir)
        if max_records is not None:
            lines = limit_records(lines, max_records)
        return parse_dump(lines, with_paths), files


def load_catalog(
    spark: SparkSession,
    dump_path: str,
    warehouse_dir: str,
    options: LoadOptions = LoadOptions(),
) -> Warehouse:
    """Atomically overwrite the six tables and ``dump_quarantine`` with the dump's contents.

    ``validate_dump`` checks types, lengths and keys before anything is written, and every foreign
    key is derived from the accepted rows, so the published tables satisfy all constraints. Also
    registers ``view_review`` over the tables in the session.
    """
    dump, files = parse_dump_files(spark, dump_path, options.max_products)
    validation = validate_dump(dump)
    quarantine = with_source_path(validation.quarantine, files)
    if options.on_error == "fail":
        _raise_if_quarantined(quarantine)
    tables = build_catalog_tables(validation.accepted, validation.products, options)
    warehouse = create_warehouse(
        spark, warehouse_dir, {**tables, "dump_quarantine": quarantine}
    )
    register_stats_view(warehouse)
    return warehouse


def load_files_strictly(
    spark: SparkSession, dump_path: str, warehouse_dir: str
) -> Warehouse:
    """Load each dump file as a separate catalog, rejecting any file that violates a constraint.

    The six tables get one ``file_no=N`` partition per accepted file. ``violations`` lists the
    errors in rejected files, and ``files`` has each file's load status. One job loads all files.
    """
    dump, files = parse_dump_files(spark, dump_path)
    partition_cols = ["file_no"]
    asin_conflicts = find_conflicting_values(
        dump.records, [*partition_cols, "asin"], "id_product"
    ).selectExpr(
        *partition_cols, "'asin' AS field", "'shared' AS problem", "asin AS raw_text"
    )
    violations = checkpoint(union_all([audit.faults(dump), asin_conflicts], pad=True))
    rows_to_count = {
        "record_count": dump.records,
        "fault_count": violations.filter("problem != 'shared'"),
        "asin_clashes": violations.filter("problem = 'shared'"),
    }
    file_counts = with_child_counts(files, "file_no", rows_to_count)
    file_statuses = checkpoint(
        file_counts.selectExpr("*", "fault_count + asin_clashes = 0 AS loaded")
    )

    valid_files = broadcast_if_small(
        file_statuses.filter("loaded").select(*partition_cols)
    )
    accepted = dump.apply(
        lambda df: skew_join(df, valid_files, partition_cols, "left_semi")
    )
    products = deduplicate_by_key(
        accepted.records, [*partition_cols, "id_product"], DUMP_ORDER
    )
    tables = build_catalog_tables(accepted, products, LoadOptions(), partition_cols)
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.transaction() as transaction:
        rebalanced = {
            name: df.hint("rebalance", *partition_cols) for name, df in tables.items()
        }
        transaction.replace(rebalanced, partition_by=partition_cols)
        transaction.replace({"files": file_statuses, "violations": violations})
    return warehouse


def summarize_strict_load(warehouse: Warehouse) -> DataFrame:
    """Return each file's ``load_files_strictly`` status with its product and review counts."""
    written = {"products": warehouse["product"], "reviews": warehouse["review"]}
    return with_child_counts(
        warehouse["files"].drop("source", "line_count"), "file_no", written
    )


def build_catalog_tables(
    accepted: ParsedDump,
    products: DataFrame,
    options: LoadOptions,
    partition_cols: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Build the six tables from a validated dump, resolving similar links against ``products``."""
    nodes = normalize.explode_category_nodes(accepted.paths).filter(
        f"coalesce(length(category_name), 0) <= {MAX_CATEGORY_NAME_LENGTH}"
    )
    edges = normalize.build_category_edges(
        accepted.paths, options.link, MAX_CATEGORY_NAME_LENGTH, partition_cols
    )
    candidate_links = normalize.explode_similar(accepted.records)
    links = _SIMILAR_LINK_FILTERS[options.similar](
        candidate_links, products, partition_cols
    )
    return {
        "product": products.selectExpr(*PRODUCT.columns, *partition_cols),
        "categories": normalize.deduplicate_categories(edges, partition_cols),
        "customer": normalize.distinct_customers(accepted.reviews, partition_cols),
        "product_categories": normalize.link_product_categories(nodes, partition_cols),
        "product_similar": links.selectExpr(
            *PRODUCT_SIMILAR.columns, *partition_cols
        ).distinct(),
        "review": normalize.assign_review_ids(accepted.reviews, partition_cols),
    }


def _raise_if_quarantined(quarantine: DataFrame) -> None:
    examples = quarantine.orderBy("file_no", "line_no").take(_MAX_ERROR_EXAMPLES)
    if examples:
        messages = (
            f"{row.source}, line {row.line_no}: {row.reason}" for row in examples
        )
        raise LoadValidationError(
            "The dump was not loaded. Its first problems:\n" + "\n".join(messages)
        )
