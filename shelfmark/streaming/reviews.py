"""Streaming jobs over a feed of staged reviews.

Late-arriving reviews must never be dropped, so none of these jobs uses a watermark. Each job reads
its state back from its own tables, so no executor holds state that grows with the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, desc, expr, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from shelfmark.functions.sql import PRECEDING_ROWS_FRAME, exprs
from shelfmark.operators.constraints import flag_orphans
from shelfmark.operators.frames import count_by, with_child_counts
from shelfmark.operators.joins import JoinBatch, skew_join
from shelfmark.operators.ordering import with_preceding_max
from shelfmark.reports.reviews import with_product_group
from shelfmark.schemas import MAX_CUSTOMER_ID_LENGTH, REVIEW
from shelfmark.scratch import checkpoint
from shelfmark.sources.warehouse import Transaction, Warehouse
from shelfmark.streaming.sinks import UpsertTable, start_transactional_stream

REVIEW_COUNTS = UpsertTable("review_counts", ["id_product"])
TOP_PRODUCTS = "top_products"
ACCEPTED_REVIEWS = "accepted_reviews"
QUARANTINED_REVIEWS = "quarantined_reviews"
DISTINCT_REVIEWS = "distinct_reviews"
STORED_REVIEWS_BY_DAY = "stored_reviews_by_day"
WEEKLY_RATINGS = "weekly_ratings"
LATE_REVIEWS = "late_reviews"
FEED_CLOCK = "feed_clock"
REVIEW_SPREES = UpsertTable("review_sprees", ["customer"])


def keep_review_counts(
    feed: DataFrame,
    warehouse: Warehouse,
    product: DataFrame,
    review: DataFrame,
    k: int = 5,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain per-product review counts in ``REVIEW_COUNTS``, along with the top ``k`` products.

    Counts cover both stored and streamed reviews. Stored reviews are counted once, when the stream
    first starts. Counts only increase, so ``TOP_PRODUCTS`` can be recomputed from its previous
    rows and the products that a batch updated.
    """

    def get_top_products(counts: DataFrame) -> DataFrame:
        top_df = counts.orderBy(desc("downloaded"), "id_product").limit(k)
        rank_expr = (
            "row_number() OVER (ORDER BY downloaded DESC, id_product) AS top_pos"
        )
        return top_df.selectExpr("id_product", "downloaded", rank_expr)

    def with_total(counts: DataFrame) -> DataFrame:
        total_expr = "stored_reviews + new_reviews AS downloaded"
        return counts.selectExpr(
            "id_product", "stored_reviews", "new_reviews", total_expr
        )

    def write_batch(batch: DataFrame, transaction: Transaction) -> None:
        batch_counts = checkpoint(count_by(batch, "id_product", "arrived"))
        matched_df = REVIEW_COUNTS.read(warehouse, near=JoinBatch(batch_counts)).join(
            batch_counts, "id_product"
        )
        incremented_df = matched_df.withColumn(
            "new_reviews", expr("new_reviews + arrived")
        )
        updated_df = REVIEW_COUNTS.upsert(
            warehouse, transaction, with_total(incremented_df)
        )
        candidates_df = get_top_products(updated_df).unionByName(
            warehouse[TOP_PRODUCTS]
        )
        latest_df = candidates_df.groupBy("id_product").agg(
            expr("max(downloaded) AS downloaded")
        )
        transaction.replace({TOP_PRODUCTS: get_top_products(latest_df)})

    if REVIEW_COUNTS.name not in warehouse:
        products = product.selectExpr("id_product", "0L AS new_reviews")
        stored_counts = with_child_counts(
            products, "id_product", {"stored_reviews": review}
        )
        with warehouse.transaction() as init_transaction:
            written_df = REVIEW_COUNTS.upsert(
                warehouse, init_transaction, with_total(stored_counts)
            )
            init_transaction.replace({TOP_PRODUCTS: get_top_products(written_df)})
    product_ids = feed.select("id_product")
    return start_transactional_stream(
        product_ids, warehouse, REVIEW_COUNTS.name, write_batch, every
    )


def current_review_counts(warehouse: Warehouse) -> DataFrame:
    """Return the counts written by ``keep_review_counts``, with ``top_pos`` for top products."""
    top_df = warehouse[TOP_PRODUCTS].drop("downloaded")
    return REVIEW_COUNTS.read(warehouse).join(top_df, "id_product", "left")


def validate_reviews(
    feed: DataFrame,
    warehouse: Warehouse,
    product: DataFrame,
    customer: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Append each review and its ``verdict`` to ``ACCEPTED_REVIEWS`` or ``QUARANTINED_REVIEWS``."""
    verdict = f"""CASE WHEN length(customer) > {MAX_CUSTOMER_ID_LENGTH} THEN 'long_customer'
                       WHEN unknown_id_product THEN 'unknown_product'
                       WHEN unknown_customer THEN 'unknown_customer'
                       ELSE 'accepted' END AS verdict"""

    def write_batch(batch: DataFrame, transaction: Transaction) -> None:
        join_batch = JoinBatch(batch)
        products = join_batch.narrow(product, ["id_product"])
        customers = join_batch.narrow(customer, ["id_customer"], own=["customer"])
        flagged_df = flag_orphans(batch, "id_product", products, "id_product")
        flagged_df = flag_orphans(flagged_df, "customer", customers, "id_customer")
        validated_df = checkpoint(flagged_df.selectExpr(*batch.columns, verdict))
        transaction.append(
            {
                ACCEPTED_REVIEWS: validated_df.filter("verdict = 'accepted'"),
                QUARANTINED_REVIEWS: validated_df.filter("verdict != 'accepted'"),
            }
        )

    return start_transactional_stream(
        feed, warehouse, ACCEPTED_REVIEWS, write_batch, every
    )


def verdicts(warehouse: Warehouse) -> DataFrame:
    """Return the verdict of every review that ``validate_reviews`` accepted or quarantined."""
    validated_df = warehouse[ACCEPTED_REVIEWS].union(warehouse[QUARANTINED_REVIEWS])
    return validated_df.selectExpr("row_no", "id_product", "customer", "verdict")


def pass_distinct_reviews(
    feed: DataFrame, warehouse: Warehouse, review: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Deduplicate the feed against stored and previously emitted reviews.

    New reviews are appended to ``DISTINCT_REVIEWS``. Stored reviews are copied to
    ``STORED_REVIEWS_BY_DAY`` once, when the stream first starts. Both tables are sorted by date,
    so a batch can skip data that does not contain its dates.
    """
    fields = REVIEW.field_names

    def write_batch(batch: DataFrame, transaction: Transaction) -> None:
        incoming_df = checkpoint(batch.selectExpr(*fields).distinct())
        seen_df = JoinBatch(incoming_df).narrow(
            read_seen_reviews_for_batch(incoming_df, warehouse), fields
        )
        new_df = skew_join(incoming_df, seen_df, fields, "left_anti", nulls_match=True)
        transaction.append(
            {DISTINCT_REVIEWS: new_df.sortWithinPartitions("data_review")}
        )

    if STORED_REVIEWS_BY_DAY not in warehouse:
        by_day = (
            review.selectExpr(*fields)
            .repartitionByRange("data_review", *fields)
            .distinct()
        )
        with warehouse.transaction() as init_transaction:
            init_transaction.reset({DISTINCT_REVIEWS: REVIEW.staging_ddl})
            init_transaction.replace(
                {STORED_REVIEWS_BY_DAY: by_day.sortWithinPartitions("data_review")}
            )
    return start_transactional_stream(
        feed, warehouse, DISTINCT_REVIEWS, write_batch, every
    )


def read_seen_reviews_for_batch(batch: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the stored and previously emitted reviews for the dates in ``batch``.

    Distinct dates have low cardinality, so they are safe to collect to the driver.
    """
    date_col = col("data_review")
    dates, null_count = batch.agg(
        collect_set(date_col.cast("string")), count_if(date_col.isNull())
    ).first()
    seen_df = warehouse[STORED_REVIEWS_BY_DAY].union(warehouse[DISTINCT_REVIEWS])
    date_filter = date_col.isin([lit(date_str).cast("date") for date_str in dates])
    return seen_df.filter(
        date_filter | date_col.isNull() if null_count else date_filter
    )


def keep_weekly_group_ratings(
    feed: DataFrame, warehouse: Warehouse, product: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the review count and mean rating per week and product group in ``WEEKLY_RATINGS``.

    The table also stores running sums so that each batch can update the means incrementally.
    """
    sum_columns = ("reviews", "stars", "rated")

    def write_batch(batch: DataFrame, transaction: Transaction) -> None:
        products = JoinBatch(batch).narrow(product, ["id_product"])
        partials_df = with_product_group(
            batch.filter("data_review IS NOT NULL"), products
        ).selectExpr(
            "date_sub(data_review, weekday(data_review)) AS week_start",
            "prod_group",
            "1 AS reviews",
            "rating AS stars",
            "INT(rating IS NOT NULL) AS rated",
        )
        if WEEKLY_RATINGS in warehouse:
            partials_df = partials_df.unionByName(
                warehouse[WEEKLY_RATINGS].drop("mean_rating")
            )
        weekly_df = partials_df.groupBy("week_start", "prod_group").agg(
            *exprs(*(f"sum({column}) AS {column}" for column in sum_columns))
        )
        transaction.replace(
            {
                WEEKLY_RATINGS: weekly_df.selectExpr(
                    "*", "try_divide(stars, rated) AS mean_rating"
                )
            }
        )

    return start_transactional_stream(
        feed, warehouse, WEEKLY_RATINGS, write_batch, every
    )


def weekly_group_ratings(warehouse: Warehouse) -> DataFrame:
    """Return the output of ``keep_weekly_group_ratings`` without the intermediate sums."""
    return warehouse[WEEKLY_RATINGS].drop("stars", "rated")


def flag_late_reviews(
    feed: DataFrame, warehouse: Warehouse, max_days: int = 14, every: str | None = None
) -> StreamingQuery:
    """Append to ``LATE_REVIEWS`` reviews more than ``max_days`` behind the latest date seen so far.

    Rows within a batch may be in any order, but the stream fails if a batch contains a ``row_no``
    at or below the maximum of earlier batches. The single-row table ``FEED_CLOCK`` stores the
    high-water marks for the date and ``row_no``.
    """

    def write_batch(batch: DataFrame, transaction: Transaction) -> None:
        has_state = FEED_CLOCK in warehouse
        last_date, last_row_no = (
            warehouse[FEED_CLOCK].first() if has_state else (None, None)
        )
        if (
            last_row_no is not None
            and not batch.filter(f"row_no <= {last_row_no}").isEmpty()
        ):
            raise ValueError(
                f"Reviews up to row {last_row_no} have been judged already"
            )
        last_date_col = lit(last_date).cast("date")
        dated_df = batch.filter("data_review IS NOT NULL").selectExpr(
            "row_no", "id_product", "data_review"
        )
        late_df = (
            with_preceding_max(dated_df, ["row_no"], "data_review", "feed_date")
            .withColumn("feed_date", greatest("feed_date", last_date_col))
            .selectExpr("*", "datediff(feed_date, data_review) AS days_behind")
            .filter(f"days_behind > {max_days:d}")
        )
        state_df = batch.agg(
            greatest(F.max("data_review"), last_date_col).alias("feed_date"),
            greatest(F.max("row_no"), lit(last_row_no).cast("long")).alias("row_no"),
        )
        transaction.append({LATE_REVIEWS: late_df})
        transaction.replace({FEED_CLOCK: state_df})

    return start_transactional_stream(feed, warehouse, LATE_REVIEWS, write_batch, every)


def keep_review_sprees(
    feed: DataFrame,
    warehouse: Warehouse,
    max_gap_days: int = 2,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize each customer's reviews into ``REVIEW_SPREES``.

    Consecutive reviews in a session are at most ``max_gap_days`` apart. Each batch is merged with
    its customers' stored sessions, so a late review can extend or merge existing sessions.
    Reviews are pre-aggregated by day, which bounds a customer's rows by the number of dates.
    """

    def write_batch(batch: DataFrame, transaction: Transaction) -> None:
        intervals = (
            batch.filter("customer IS NOT NULL AND data_review IS NOT NULL")
            .groupBy("customer", "data_review")
            .agg(expr("count(*) AS reviews"))
            .selectExpr(
                "customer",
                "data_review AS first_day",
                "data_review AS last_day",
                "reviews",
            )
        )
        if REVIEW_SPREES.name in warehouse:
            intervals = checkpoint(intervals)
            stored_df = REVIEW_SPREES.read(warehouse, near=JoinBatch(intervals)).join(
                intervals, "customer", "left_semi"
            )
            intervals = intervals.unionByName(stored_df)
        REVIEW_SPREES.upsert(
            warehouse, transaction, _merge_session_intervals(intervals, max_gap_days)
        )

    return start_transactional_stream(
        feed, warehouse, REVIEW_SPREES.name, write_batch, every
    )


def _merge_session_intervals(intervals: DataFrame, max_gap_days: int) -> DataFrame:
    window_spec = "PARTITION BY customer ORDER BY first_day, last_day"
    gap = f"datediff(first_day, max(last_day) OVER ({window_spec} {PRECEDING_ROWS_FRAME}))"
    return (
        intervals.selectExpr(
            "*", f"IF({gap} <= {max_gap_days:d}, NULL, first_day) AS opens"
        )
        .selectExpr("*", f"max(opens) OVER ({window_spec}) AS opened")
        .groupBy("customer", "opened")
        .agg(*exprs("max(last_day) AS last_day", "sum(reviews) AS reviews"))
        .withColumnRenamed("opened", "first_day")
    )
