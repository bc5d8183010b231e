"""Production settings shared by the corpus queries and the pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, crc32, expr, lit, struct

from shelfmark.llm.mixing import mix_sources
from shelfmark.llm.packing import pack_pieces
from shelfmark.llm.quality import fit_quality_model
from shelfmark.llm.tokens import tokenize_and_chunk, get_tokenizer_path
from shelfmark.sources.filesystem import Location

MIN_QUALITY = 0.7
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_COPIES = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 2_048
# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

_MIN_TASK_BYTES = 2**20
_ROW_GROUP_BYTES = 128 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, repartitioning a small file across cores as Spark can't split it."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    location = Location(spark, f"{data_dir}/{name}.parquet")
    if (
        location.is_file()
        and 2 * _MIN_TASK_BYTES <= (size_bytes := location.size()) <= _ROW_GROUP_BYTES
    ):
        num_cores = spark.sparkContext.defaultParallelism
        return df.repartition(min(size_bytes // _MIN_TASK_BYTES, num_cores))
    return df


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% evaluation split. Null ids are never held out."""
    return expr("crc32(CAST(doc_id AS STRING)) % 4 <=> 2")


def quality_score(docs: DataFrame, labels: DataFrame) -> Column:
    """Fit a quality model, excluding held-out labels, and return a column that scores ``text``."""
    return fit_quality_model(docs, labels.filter(~is_held_out())).score(
        docs.sparkSession, "text"
    )


def mix_documents(docs: DataFrame, size: Column) -> DataFrame:
    return mix_sources(
        docs, size, SOURCE_WEIGHTS, budget=MIX_BUDGET, max_copies=MAX_COPIES
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize, chunk and pack the documents, replacing each chunk's token ids with a checksum."""
    chunks = tokenize_and_chunk(
        docs, get_tokenizer_path(TOKENIZER_FILE, tokenizer_dir), SEQUENCE_LENGTH
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def build_url_rules(spark: SparkSession) -> DataFrame:
    rows = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    return spark.tvf.inline(rows).toDF("host", "path", "verdict")
