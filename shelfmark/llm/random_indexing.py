"""Word vectors by random indexing (Kanerva, Kristoferson and Holst, 2000), pooled per document.

Each word has a fixed, sparse index vector with a few random +1 and -1 entries. Its context vector
is the sum of the index vectors of its adjacent words across the corpus, so words that occur in
similar contexts get similar vectors. Words are hashed into a fixed number of buckets, which bounds
the model size regardless of the corpus size.
"""

from __future__ import annotations

import math
import string
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from shelfmark.llm.tasks import (
    batch_by_size,
    to_list_array,
    to_matrix,
    prepare_workers,
    fmix64,
    to_utf8_bytes,
)

NUM_HASH_BUCKETS = 2**15
CONTEXT_DIMENSIONS = 48
SHAPE_DIMENSIONS = 32
NONZERO_ENTRIES = 4
# Widths of the feature groups in a pooled vector; each group has its own scale.
POOLED_FEATURE_WIDTHS = (CONTEXT_DIMENSIONS, SHAPE_DIMENSIONS, 1, 1, 1)

_WORD_BATCH_SIZE = 2**20
_WORDS_PER_SUM = 2**15
# Word shape: map lowercase letters to "a", uppercase letters to "A" and digits to "9".
_WORD_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode(),
    b"a" * 26 + b"A" * 26 + b"9" * 10,
)
_NON_ASCII_BYTES = bytes(range(0x80, 0x100))


def build_context_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Build a unit context vector per hash bucket from adjacent words. Unused buckets are zero."""
    prepare_workers(docs.sparkSession)
    partial_sums = docs.select(to_utf8_bytes(text_col).alias("text")).mapInArrow(
        _sum_contexts, "slot BIGINT, context ARRAY<BIGINT>"
    )
    elementwise_sum = array(
        *(F.sum(col("context")[dim]) for dim in range(CONTEXT_DIMENSIONS))
    )
    sums = partial_sums.groupBy("slot").agg(elementwise_sum.alias("context")).toArrow()
    vectors = np.zeros((NUM_HASH_BUCKETS, CONTEXT_DIMENSIONS))
    vectors[sums["slot"].to_numpy()] = to_matrix(sums["context"], CONTEXT_DIMENSIONS)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.maximum(norms, 1)).astype(np.float32)


def pool(context_vectors: np.ndarray, text: bytes) -> np.ndarray:
    """Pool a text into one feature vector, which is all zeros if the text has no words.

    The vector starts with the mean context vector of the words and the mean index vector of their
    shapes. Three statistics that mean pooling loses follow: the fraction of distinct word hashes,
    the fraction of consecutive repeats, and finally ``log1p`` of the word count.
    """
    buckets = hash_words(text)
    num_words = max(len(buckets), 1)
    shape_buckets = hash_words(text.translate(_WORD_SHAPE_TABLE, _NON_ASCII_BYTES))
    num_distinct = np.count_nonzero(np.diff(np.sort(buckets), prepend=-1))
    num_repeats = np.count_nonzero(buckets[1:] == buckets[:-1])
    return np.concatenate(
        [
            _mean_pool(context_vectors, buckets),
            _mean_pool(index_vectors(SHAPE_DIMENSIONS), shape_buckets),
            [
                num_distinct / num_words,
                num_repeats / num_words,
                math.log1p(len(buckets)),
            ],
        ],
        dtype=np.float32,
    )


def hash_words(text: bytes) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, text.split()), np.int64) % NUM_HASH_BUCKETS


@cache
def index_vectors(dimensions: int) -> np.ndarray:
    """Return a matrix with the index vector of each hash bucket."""
    vectors = np.zeros((NUM_HASH_BUCKETS, dimensions), np.float32)
    for indices, sign in _generate_index_entries(dimensions):
        vectors[np.arange(NUM_HASH_BUCKETS), indices] += sign
    return vectors


@cache
def _generate_index_entries(dimensions: int) -> list[tuple[np.ndarray, int]]:
    """Return ``(indices, sign)`` for each nonzero entry, with one dimension index per bucket."""
    random_indices = (
        fmix64(np.arange(1, NONZERO_ENTRIES * NUM_HASH_BUCKETS + 1, dtype=np.uint64))
        % dimensions
    )
    indices = random_indices.astype(np.uint8).reshape(NONZERO_ENTRIES, NUM_HASH_BUCKETS)
    return [(indices[entry], (-1) ** entry) for entry in range(NONZERO_ENTRIES)]


def _mean_pool(vectors: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    total = np.zeros(vectors.shape[1])
    for start in range(0, len(buckets), _WORDS_PER_SUM):
        total += vectors.take(buckets[start : start + _WORDS_PER_SUM], axis=0).sum(
            axis=0
        )
    return total / max(len(buckets), 1)


def _sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = np.zeros((NUM_HASH_BUCKETS, CONTEXT_DIMENSIONS), np.int64)
    hashed_texts = (
        hash_words(text.as_py()) for batch in batches for text in batch["text"]
    )
    for chunk in batch_by_size(hashed_texts, _WORD_BATCH_SIZE):
        left = np.concatenate([buckets[:-1] for buckets in chunk])
        right = np.concatenate([buckets[1:] for buckets in chunk])
        for words, neighbours in ((left, right), (right, left)):
            row_offsets = words * CONTEXT_DIMENSIONS
            for indices, sign in _generate_index_entries(CONTEXT_DIMENSIONS):
                np.add.at(sums.ravel(), row_offsets + indices[neighbours], sign)
    nonzero_buckets = np.flatnonzero(sums.any(axis=1))
    yield pa.record_batch(
        {"slot": nonzero_buckets, "context": to_list_array(sums[nonzero_buckets])}
    )
