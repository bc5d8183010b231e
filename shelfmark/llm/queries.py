"""Ready-to-run corpus queries: functions of ``(spark, data_dir)`` with production parameters.

Each query applies one operator to a full table in the data directory and returns a result that is
cheap to store and compare. The tables are ``documents``, ``labels``, ``pages`` and ``embeddings``.
Queries that can be expressed in plain SQL have a DuckDB equivalent in ``sql/<query>.sql``.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from shelfmark.llm import warc
from shelfmark.llm.exact_dedup import find_exact_duplicates
from shelfmark.llm.mixing import word_count
from shelfmark.llm.neighbours import build_index, search_index
from shelfmark.llm.pii import detect_pii
from shelfmark.llm.recipe import (
    MIN_QUALITY,
    is_held_out,
    mix_documents,
    pack_documents,
    quality_score,
    read_table,
    build_url_rules,
)
from shelfmark.llm.simhash import find_near_duplicates
from shelfmark.llm.suffix_dedup import remove_duplicate_substrings
from shelfmark.llm.url_filter import apply_url_rules
from shelfmark.scratch import create_scratch_dir


def load_query_sql(name: str) -> str:
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back, and return each record's full payload metadata."""
    archive_dir = create_scratch_dir(spark, "warc")
    index = warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_records(index, archive_dir).selectExpr(
        "page_id",
        "CAST(length(payload) AS BIGINT) AS payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept from its exact-duplicate group, normalising whitespace."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the training mix, along with its source's target."""
    docs = read_table(spark, data_dir, "documents")
    word_counts = docs.select("doc_id", "source", word_count("text").alias("words"))
    return mix_documents(word_counts, col("words")).selectExpr(
        "row.doc_id", "size", "source_size", "target", "size * copies AS taken"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    score = quality_score(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product of each embedding with an id divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(embeddings), embeddings.filter("vec_id % 20 = 0"), k=20
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and the matching rule for each page's URL."""
    return apply_url_rules(read_table(spark, data_dir, "pages"), build_url_rules(spark))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate component."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts for duplicate substrings of 100+ bytes and a hash of the rest."""
    removed_bytes_expr = (
        "aggregate(removed, 0L, (so_far, run) -> so_far + run.end - run.start)"
    )
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        f"length(kept) + {removed_bytes_expr} AS n_bytes",
        f"{removed_bytes_expr} AS n_removed",
        "CAST(size(removed) AS BIGINT) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts of the base spans by kind."""
    detections, _ = detect_pii(read_table(spark, data_dir, "documents"))
    base_spans = F.filter("spans", lambda span: span.is_base)

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return detections.select(
        "doc_id",
        *(
            count_base_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )
