"""Track product listings across re-crawls as a type 2 slowly changing dimension (SCD2).

Closed versions are immutable, so ``HISTORY_TABLE`` is append-only. An update reads and writes
``CURRENT_TABLE`` only for the products in the incoming batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfmark.functions.sql import ddl, exprs
from shelfmark.operators.joins import JoinBatch, skew_join
from shelfmark.operators.ordering import number_within_groups
from shelfmark.schemas import PRODUCT
from shelfmark.scratch import checkpoint, save
from shelfmark.sources.warehouse import Warehouse
from shelfmark.streaming.sinks import UpsertTable

CURRENT_TABLE = UpsertTable("current_listings", ["id_product"])
HISTORY_TABLE = "past_listings"
PROGRESS_TABLE = "listing_progress"

_TRACKED_COLUMNS = PRODUCT.field_names[1:]
_LISTING_STRUCT = f"struct({', '.join(_TRACKED_COLUMNS)})"


def initialize_history(warehouse: Warehouse, product: DataFrame) -> None:
    """Seed the history with version 1 of each product. Does nothing if a history already exists."""
    if CURRENT_TABLE.name in warehouse:
        return
    versions = _to_version_rows(product, version_no="1", valid_from="NULL")
    with warehouse.transaction() as transaction:
        transaction.reset(
            {HISTORY_TABLE: ddl(versions), PROGRESS_TABLE: "row_no BIGINT"}
        )
        CURRENT_TABLE.upsert(warehouse, transaction, versions)


def update_history(warehouse: Warehouse, staged: DataFrame) -> None:
    """Merge staged products into the history in one transaction; each change opens a new version.

    Batches must be applied in ``row_no`` order. Rows at or below the high-water mark of earlier
    runs are skipped, so replaying a batch is idempotent.
    """
    high_water_mark = warehouse[PROGRESS_TABLE].first()
    new_rows = (
        staged.filter(f"row_no > {high_water_mark.row_no}")
        if high_water_mark
        else staged
    )
    if new_rows.isEmpty():
        return
    batch_keys = checkpoint(new_rows.select("id_product").distinct())
    current_versions = CURRENT_TABLE.read(warehouse, near=JoinBatch(batch_keys)).join(
        batch_keys, "id_product", "left_semi"
    )
    updates = _to_version_rows(new_rows, version_no="NULL", valid_from="row_no")
    versions = checkpoint(
        _collapse_unchanged_versions(current_versions.unionByName(updates))
    )
    with warehouse.transaction() as transaction:
        transaction.append({HISTORY_TABLE: versions.filter("valid_to IS NOT NULL")})
        CURRENT_TABLE.upsert(
            warehouse, transaction, versions.filter("valid_to IS NULL")
        )
        transaction.replace(
            {PROGRESS_TABLE: new_rows.selectExpr("max(row_no) AS row_no")}
        )


def read_history(warehouse: Warehouse) -> DataFrame:
    """Return all versions, each valid for row numbers ``[valid_from, valid_to)``; null is unbounded."""
    return warehouse[HISTORY_TABLE].unionByName(CURRENT_TABLE.read(warehouse))


def _to_version_rows(df: DataFrame, version_no: str, valid_from: str) -> DataFrame:
    return df.selectExpr(
        "id_product",
        f"BIGINT({version_no}) AS version_no",
        *_TRACKED_COLUMNS,
        f"BIGINT({valid_from}) AS valid_from",
        "BIGINT(NULL) AS valid_to",
        "1L AS sightings",
    )


def _collapse_unchanged_versions(df: DataFrame) -> DataFrame:
    """Collapse each product's consecutive unchanged rows into versions.

    The current version sorts before the new rows. Adjacent rows are matched with a self-join on row
    number, because a window would put all rows for a product in a single task.
    """
    key_cols = ["id_product"]
    numbered = save(number_within_groups(df, key_cols, ["valid_from"], "n"))
    previous_rows = numbered.selectExpr(
        *key_cols, "n + 1 AS n", f"{_LISTING_STRUCT} AS before"
    )
    changed_rows = numbered.join(previous_rows, [*key_cols, "n"], "left").filter(
        f"NOT {_LISTING_STRUCT} <=> before"
    )
    versions = number_within_groups(changed_rows.drop("before"), key_cols, ["n"], "nth")
    next_versions = versions.selectExpr(
        *key_cols, "nth - 1 AS nth", "n AS next_n", "valid_from AS next_from"
    )
    product_stats = numbered.groupBy(key_cols).agg(
        *exprs("count(*) + 1 AS end_n", "coalesce(max(version_no), 1) AS first_version")
    )
    return skew_join(
        versions.join(next_versions, [*key_cols, "nth"], "left"),
        product_stats,
        key_cols,
    ).selectExpr(
        *key_cols,
        "first_version + nth - 1 AS version_no",
        *_TRACKED_COLUMNS,
        "valid_from",
        "next_from AS valid_to",
        "sightings + coalesce(next_n, end_n) - n - 1 AS sightings",
    )
