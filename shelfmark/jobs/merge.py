"""Insert-only merges of staged rows or a new crawl. Existing rows win conflicts and never change.

Each job runs in one transaction and returns the inserted rows. Rejected rows go to a quarantine
table with a reason. Jobs are idempotent: a rerun with the same input adds nothing to either table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfmark.dump.admission import (
    ASIN_CONFLICT_REASON,
    validate_dump,
    with_source_path,
)
from shelfmark.dump.normalize import assign_review_ids, distinct_customers
from shelfmark.dump.records import DUMP_ORDER
from shelfmark.jobs.load_dump import LoadOptions, build_catalog_tables, parse_dump_files
from shelfmark.operators.conflicts import (
    deduplicate_unique_column,
    select_rows_to_insert,
)
from shelfmark.operators.constraints import flag_orphans
from shelfmark.operators.hierarchy import find_orphaned_nodes
from shelfmark.operators.joins import JoinBatch
from shelfmark.operators.ordering import number_rows
from shelfmark.schemas import (
    CATEGORIES,
    CHILD_TABLES,
    CUSTOMER,
    MAX_CATEGORY_NAME_LENGTH,
    MAX_CUSTOMER_ID_LENGTH,
    PRODUCT,
    PRODUCT_CATEGORIES,
    PRODUCT_SIMILAR,
    REVIEW,
    Table,
)
from shelfmark.scratch import checkpoint
from shelfmark.sources.warehouse import Warehouse

# Vote counts change between crawls, so they are excluded from the deduplication key.
REVIEW_DEDUP_KEY = ("id_product", "data_review", "customer", "rating")


def merge_products(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Insert the first staged row per new id, unless an existing or earlier row has its ASIN."""
    existing = warehouse[PRODUCT.name]
    candidates = checkpoint(
        select_rows_to_insert(existing, staged, PRODUCT.primary_key, "row_no")
    )
    inserts = deduplicate_unique_column(
        candidates, "asin", "id_product", "row_no", existing
    )
    rejected = candidates.join(inserts.select("row_no"), "row_no", "left_anti")
    return append_table(
        warehouse,
        PRODUCT,
        inserts,
        rejected.selectExpr("*", f"'{ASIN_CONFLICT_REASON}' AS reason"),
    )


def merge_categories(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Insert the first valid staged row per new id, unless one of its ancestors is missing.

    A child may be staged before its parent, and cycles among new categories are accepted.
    """
    existing = warehouse[CATEGORIES.name]
    validated = staged.selectExpr(
        "*",
        f"""CASE WHEN id_category IS NULL THEN 'null key'
                 WHEN length(category_name) > {MAX_CATEGORY_NAME_LENGTH} THEN 'category_name too_long'
            END AS reason""",
    )
    valid_rows = validated.filter("reason IS NULL").drop("reason")
    new_rows = select_rows_to_insert(
        existing, valid_rows, CATEGORIES.primary_key, "row_no"
    )
    candidates = checkpoint(
        flag_orphans(new_rows, "id_category_father", existing, "id_category")
    )
    # Treat nodes whose parent is already stored as roots, so the traversal only visits candidates.
    orphan_ids = find_orphaned_nodes(
        candidates.selectExpr(
            "id_category AS node",
            "IF(unknown_id_category_father, id_category_father, NULL) AS parent",
        )
    ).toDF("id_category")
    orphan_rows = candidates.join(orphan_ids, "id_category", "left_semi")
    rejected = validated.filter("reason IS NOT NULL").unionByName(
        orphan_rows.selectExpr(*staged.columns, "'an ancestor is missing' AS reason")
    )
    inserts = candidates.join(orphan_ids, "id_category", "left_anti")
    return append_table(warehouse, CATEGORIES, inserts, rejected)


def merge_customers(warehouse: Warehouse, staged_reviews: DataFrame) -> DataFrame:
    """Insert new customers from staged reviews. Overlong ids are rejected, never truncated."""
    customers = distinct_customers(staged_reviews)
    has_valid_length = f"length(id_customer) <= {MAX_CUSTOMER_ID_LENGTH}"
    inserts = customers.filter(has_valid_length).join(
        warehouse[CUSTOMER.name], "id_customer", "left_anti"
    )
    rejected = customers.filter(f"NOT {has_valid_length}").selectExpr(
        "*", "'id_customer too_long' AS reason"
    )
    return append_table(warehouse, CUSTOMER, inserts, rejected)


def append_reviews(
    warehouse: Warehouse, staged: DataFrame, batch_name: str
) -> DataFrame:
    """Append staged reviews, including duplicates, assigning the next ids in ``row_no`` order.

    Reviews have no natural key, so ``batch_name`` is the idempotency key that makes retries safe:
    a batch that has already been applied to the warehouse is skipped.
    """
    idempotency_key = f"review batch {batch_name}"
    if warehouse.has_applied(REVIEW.name, idempotency_key):
        return warehouse[REVIEW.name].limit(0)
    validated = flag_orphans(
        staged, "id_product", warehouse[PRODUCT.name], "id_product"
    ).selectExpr(
        *staged.columns,
        f"""CASE WHEN length(customer) > {MAX_CUSTOMER_ID_LENGTH} THEN 'customer too_long'
                 WHEN unknown_id_product THEN 'id_product not in product'
            END AS reason""",
    )
    valid_rows = validated.filter("reason IS NULL").drop("reason")
    inserts = number_rows(
        valid_rows, ["row_no"], "id_review", get_max_review_id(warehouse)
    )
    return append_table(
        warehouse,
        REVIEW,
        inserts,
        validated.filter("reason IS NOT NULL"),
        idempotency_key,
    )


def merge_dump(warehouse: Warehouse, dump_path: str) -> dict[str, DataFrame]:
    """Insert a crawl's new products, and its new reviews of existing or newly inserted products.

    Rows with new keys are also inserted into whichever of the other four tables exist.
    """
    dump, files = parse_dump_files(
        warehouse.spark, dump_path, with_paths=CATEGORIES.name in warehouse
    )
    validation = validate_dump(dump, warehouse[PRODUCT.name])
    products = validation.products.selectExpr(*PRODUCT.columns)
    crawl_tables = build_catalog_tables(
        validation.accepted, warehouse[PRODUCT.name].union(products), LoadOptions()
    )
    crawl_batch = JoinBatch(dump.records)

    def read_existing(table: Table) -> DataFrame:
        df = warehouse[table.name]
        return crawl_batch.narrow(df, ["id_product"]) if table in CHILD_TABLES else df

    def select_new_rows(*tables: Table) -> dict[str, DataFrame]:
        return {
            table.name: crawl_tables[table.name].join(
                read_existing(table), list(table.primary_key), "left_anti"
            )
            for table in tables
            if table.name in warehouse
        }

    existing_keys = read_existing(REVIEW).selectExpr(*REVIEW_DEDUP_KEY).distinct()
    new_reviews = select_rows_to_insert(
        existing_keys, validation.accepted.reviews, REVIEW_DEDUP_KEY, DUMP_ORDER
    )
    reviews = assign_review_ids(
        checkpoint(new_reviews), after=get_max_review_id(warehouse)
    )
    rejected = _exclude_existing_rows(
        warehouse, "dump_quarantine", with_source_path(validation.quarantine, files)
    )
    parent_tables = {PRODUCT.name: products, **select_new_rows(CATEGORIES, CUSTOMER)}
    child_tables = {
        REVIEW.name: reviews,
        **select_new_rows(PRODUCT_CATEGORIES, PRODUCT_SIMILAR),
    }
    with warehouse.transaction() as transaction:
        inserted = transaction.append(parent_tables)
        return inserted | transaction.append(
            {**child_tables, "dump_quarantine": rejected}
        )


def append_table(
    warehouse: Warehouse,
    table: Table,
    inserts: DataFrame,
    rejected: DataFrame,
    idempotency_key: str | None = None,
) -> DataFrame:
    """Atomically append validated rows to a table and rejected rows to its quarantine table."""
    quarantine_name = f"{table.name}_quarantine"
    with warehouse.transaction() as transaction:
        written = transaction.append(
            {
                table.name: inserts.selectExpr(*table.columns),
                quarantine_name: _exclude_existing_rows(
                    warehouse, quarantine_name, rejected
                ),
            }
        )
        if idempotency_key is not None:
            transaction.mark_applied(table.name, idempotency_key)
    return written[table.name]


def get_max_review_id(warehouse: Warehouse) -> int:
    """Return the highest stored review id, or 0 if there are no reviews."""
    return warehouse[REVIEW.name].selectExpr("coalesce(max(id_review), 0)").first()[0]


def _exclude_existing_rows(
    warehouse: Warehouse, table_name: str, df: DataFrame
) -> DataFrame:
    return df.exceptAll(warehouse[table_name]) if table_name in warehouse else df
