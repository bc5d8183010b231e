"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages except the last return input rows unmodified and preserve the input schema. Null text is
treated as an empty string, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, count_if, expr, struct

from shelfmark.llm import recipe
from shelfmark.llm.exact_dedup import find_exact_duplicates
from shelfmark.llm.mixing import replicate_rows, word_count
from shelfmark.llm.simhash import find_near_duplicates
from shelfmark.operators.joins import broadcast_if_small, skew_join
from shelfmark.operators.ordering import top_k_per_group
from shelfmark.scratch import save


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents the quality classifier rejects. With no labels, all rows are kept."""
    score = recipe.quality_score(docs, recipe.read_table(spark, sf_dir, "labels"))
    return docs.filter(score >= recipe.MIN_QUALITY)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by id."""
    groups = find_exact_duplicates(docs.select(_doc_sort_key().alias("doc_id"), "text"))
    return _keep(docs, groups.select("doc_id", "kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash connected component."""
    components = find_near_duplicates(
        docs.select(_doc_sort_key().alias("doc_id"), "text")
    )
    return _keep(docs, components.selectExpr("doc_id", "doc_id = component_id AS kept"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replicate or drop rows to match the target source weights. Null counts as its own source."""
    return replicate_rows(recipe.mix_documents(docs, word_count("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every row, including replicated rows, into training sequences."""
    return recipe.pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mix_sources", mix_to_target_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = recipe.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir))
    return docs


def _doc_sort_key() -> Column:
    """Build a key that sorts by ``doc_id``, nulls last, and breaks ties by text hash."""
    return expr(
        "struct(doc_id IS NULL AS unnamed, doc_id, xxhash64(text) AS text_hash)"
    )


def _keep(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row per document key marked ``kept``. Only duplicate keys need to be ranked."""
    dropped_or_duplicate_keys = save(
        decisions.groupBy(col("doc_id").alias("identity"))
        .agg(bool_or("kept").alias("kept"), count("*").alias("rows"))
        .filter("NOT kept OR rows > 1")
    )
    key_count, duplicate_key_count = dropped_or_duplicate_keys.agg(
        count("*"), count_if("kept")
    ).first()
    keyed_docs = docs.select(
        _doc_sort_key().alias("identity"), struct("*").alias("row")
    )

    def join_on_key(keys: DataFrame, row_count: int, how: str) -> DataFrame:
        return skew_join(
            keyed_docs, broadcast_if_small(keys, row_count), ["identity"], how
        )

    result = join_on_key(dropped_or_duplicate_keys, key_count, "left_anti").select(
        "row"
    )
    if duplicate_key_count:
        duplicates = join_on_key(
            dropped_or_duplicate_keys.filter("kept"), duplicate_key_count, "left_semi"
        )
        deduplicated = top_k_per_group(
            duplicates, ["identity"], "xxhash64(CAST(row AS STRING))", 1
        )
        result = result.union(deduplicated.select("row"))
    return result.select("row.*")
