"""Validate a parsed dump, splitting it into accepted rows and quarantined rows with reasons."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from shelfmark.dump.audit import find_overlong_category_names
from shelfmark.dump.records import DUMP_ORDER, POSITION_COLUMNS, RECORD_KEY, ParsedDump
from shelfmark.operators.conflicts import deduplicate_unique_column, deduplicate_by_key
from shelfmark.operators.constraints import FAULT_MESSAGE_SQL, flag_orphans
from shelfmark.operators.frames import union_all
from shelfmark.operators.joins import JoinBatch, broadcast_if_small, skew_join
from shelfmark.schemas import PRODUCT
from shelfmark.scratch import checkpoint

ASIN_CONFLICT_REASON = "asin belongs to another product"
QUARANTINE_SCHEMA = (
    "file_no BIGINT, line_no BIGINT, record_no BIGINT, id_product BIGINT, "
    "item STRING, reason STRING, source STRING"
)


@dataclass(frozen=True)
class ValidationResult:
    """The result of validating a dump.

    Attributes:
        products: New products, with the file and line number of each one's source record.
        accepted: Accepted records, with their category paths and valid reviews.
        quarantine: Rejected items, with their position columns, ``item`` type ('record', 'review'
            or 'node') and ``reason``.
    """

    products: DataFrame
    accepted: ParsedDump
    quarantine: DataFrame


def validate_dump(
    dump: ParsedDump,
    existing_products: DataFrame | None = None,
    rejected_ids: DataFrame | None = None,
) -> ValidationResult:
    """Validate a dump on its own, or as an incremental load on top of ``existing_products``.

    Records with an invalid product field are rejected. The first valid record for each new id
    becomes the product, unless its ASIN belongs to an existing or earlier product or the id is in
    ``rejected_ids``; in that case all records with that id are rejected. Rejecting a record also
    rejects its reviews.
    """
    valid_records = dump.records.filter("faults IS NULL")
    conflicts = (
        None
        if existing_products is None
        else _find_conflicting_products(existing_products, valid_records)
    )
    products = checkpoint(_select_new_products(valid_records, conflicts, rejected_ids))
    known_ids = union_all(
        df.select("id_product") for df in (products, conflicts) if df is not None
    )
    flagged = flag_orphans(dump.records, "id_product", known_ids, "id_product")
    rejected = checkpoint(
        flagged.filter("faults IS NOT NULL OR unknown_id_product").selectExpr(
            *POSITION_COLUMNS,
            "'record' AS item",
            f"coalesce({FAULT_MESSAGE_SQL}, '{ASIN_CONFLICT_REASON}') AS reason",
        )
    )

    rejected_keys = broadcast_if_small(rejected.selectExpr(*RECORD_KEY))
    filtered_dump = replace(dump, reviews=dump.reviews.filter("faults IS NULL"))
    accepted = filtered_dump.apply(
        lambda df: skew_join(df, rejected_keys, RECORD_KEY, "left_anti")
    )
    quarantine = union_all(
        [
            rejected,
            dump.reviews.filter("faults IS NOT NULL").selectExpr(
                *POSITION_COLUMNS, "'review' AS item", f"{FAULT_MESSAGE_SQL} AS reason"
            ),
            skew_join(
                filtered_dump.reviews, rejected_keys, RECORD_KEY, "left_semi"
            ).selectExpr(
                *POSITION_COLUMNS, "'review' AS item", "'record rejected' AS reason"
            ),
            find_overlong_category_names(dump.paths).selectExpr(
                *POSITION_COLUMNS,
                "'node' AS item",
                "'category_name too_long: ' || category_name AS reason",
            ),
        ]
    )
    return ValidationResult(products, accepted, quarantine)


def with_source_path(df: DataFrame, files: DataFrame) -> DataFrame:
    """Add each row's ``source`` file path, since file numbers are only valid within one load."""
    return skew_join(df, files.select("file_no", "source"), ["file_no"], "left")


def get_rejected_ids(quarantine: DataFrame) -> DataFrame:
    """Return the product ids that an earlier load permanently rejected for an ASIN conflict."""
    return (
        quarantine.filter(f"reason = '{ASIN_CONFLICT_REASON}'")
        .select("id_product")
        .distinct()
    )


def _find_conflicting_products(
    existing_products: DataFrame, records: DataFrame
) -> DataFrame:
    """Return a superset of the existing products that share an id or ASIN with any record."""
    batch = JoinBatch(records)
    existing_keys = existing_products.select("id_product", "asin")
    asin_matches = batch.narrow(existing_keys.filter("asin IS NOT NULL"), ["asin"])
    return checkpoint(
        batch.narrow(existing_keys, ["id_product"]).union(asin_matches).distinct()
    )


def _select_new_products(
    records: DataFrame,
    existing_products: DataFrame | None,
    rejected_ids: DataFrame | None,
) -> DataFrame:
    product_rows = records.selectExpr("file_no", "line_no", *PRODUCT.columns)
    candidates = deduplicate_by_key(product_rows, ["id_product"], DUMP_ORDER)
    for excluded in (existing_products, rejected_ids):
        if excluded is not None:
            candidates = candidates.join(excluded, "id_product", "left_anti")
    return deduplicate_unique_column(
        candidates, "asin", "id_product", DUMP_ORDER, existing_products
    )
