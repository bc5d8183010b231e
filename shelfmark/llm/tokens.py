"""Tokenize documents and split them into chunks that fit a training sequence."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from shelfmark.llm.tasks import (
    to_binary_array,
    flatten_binary_array,
    prepare_workers,
    concat_ranges,
    to_utf8_bytes,
)
from shelfmark.sources.filesystem import Location

REMEMBERED_BYTES = 8 * 2**20

_TOKEN_ID_DTYPE = np.dtype("<u4")
_WORDS_PER_CALL = 256


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer file's path in ``tokenizer_dir`` (default: the local $TOKENIZER_DIR)."""
    return f"{tokenizer_dir or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize documents into ``(doc_id, piece, start, length, ids)`` chunks.

    ``ids`` is packed as little-endian 32-bit integers. The EOS token ``end_id`` is appended to each
    document, so a null or empty text yields only that token. Only documents longer than
    ``max_length`` tokens are split: the first chunk holds the remainder and the rest are full.
    Each row is treated as a separate document, even if its id is null or duplicated.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    compressed_json = zlib.compress(
        Location(spark, tokenizer_file).read_text().encode(), 1
    )
    text = to_utf8_bytes(make_valid_utf8(col(text_col).cast("string")))
    texts = docs.select(col(id_col).alias("doc_id"), text.alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        partial(
            _tokenize_batches,
            spark.sparkContext.broadcast(compressed_json),
            max_length,
            end_id,
        ),
        f"doc_id {id_type}, piece INT, start BIGINT, length BIGINT, ids BINARY",
    )


class CachingTokenizer:
    """A tokenizer that caches token ids per word when doing so cannot change the output.

    A plain byte-level tokenizer never merges a word with the whitespace that follows it. All other
    tokenizers bypass the cache and encode whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(self._tokenizer)
        self._words = self._word_ids = pa.array([], pa.binary())
        self._uses = np.zeros(0)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the UTF-8 texts, and the offsets between texts."""
        data, offsets = flatten_binary_array(texts)
        if self._token_bytes is None:
            return self._tokenize(data, offsets)
        boundaries = _find_word_boundaries(data, offsets)
        ids, word_offsets = flatten_binary_array(
            self._recall(to_binary_array(data, np.diff(boundaries)))
        )
        return (
            ids.view(_TOKEN_ID_DTYPE),
            word_offsets[boundaries.searchsorted(offsets)] // _TOKEN_ID_DTYPE.itemsize,
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words, codes = dict_encoded.dictionary, dict_encoded.indices[num_cached:]
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._learn(self._words[num_cached:])]
        )
        self._uses = np.pad(self._uses, (0, len(self._words) - num_cached))
        self._uses += np.bincount(codes.to_numpy(), minlength=len(self._words))
        token_ids = self._word_ids.take(codes)
        if self._words.nbytes > REMEMBERED_BYTES:
            self._forget_rare_words()
        return token_ids

    def _learn(self, words: pa.Array) -> pa.Array:
        """Encode uncached words in batches, then split the ids per word by token byte length."""
        data, offsets = flatten_binary_array(words)
        is_split = ~np.isin(
            offsets, _find_word_boundaries(data, offsets[:0]), kind="table"
        )
        is_split[::_WORDS_PER_CALL] = is_split[-1] = True
        ids, _ = self._tokenize(data, offsets[is_split])
        token_offsets = self._token_bytes[ids].cumsum().searchsorted(offsets, "right")
        return to_binary_array(ids, np.diff(token_offsets) * _TOKEN_ID_DTYPE.itemsize)

    def _forget_rare_words(self) -> None:
        sizes = np.diff(flatten_binary_array(self._words)[1])
        order = np.argsort(-self._uses)
        retained = order[sizes[order].cumsum() <= REMEMBERED_BYTES // 2]
        self._words, self._word_ids = self._words.take(retained), self._word_ids.take(
            retained
        )
        self._uses = 0.9 * self._uses[retained]

    def _tokenize(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        texts = (data[start:end].tobytes().decode() for start, end in pairwise(offsets))
        ids = [
            np.empty(0, _TOKEN_ID_DTYPE),
            *(np.array(encode([text])[0].ids, _TOKEN_ID_DTYPE) for text in texts),
        ]
        return np.concatenate(ids), np.cumsum([len(text_ids) for text_ids in ids])


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's byte length, or None unless the tokenizer is plain byte-level BPE."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    vocabulary = tokenizer.get_vocab()
    is_plain = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and vocabulary.keys() >= set(ByteLevel.alphabet())
        and all(
            re.fullmatch("[!-~]+", token.content) and not (token.lstrip or token.rstrip)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
    if not is_plain:
        return None
    return np.bincount(list(vocabulary.values()), list(map(len, vocabulary))).astype(
        np.int64
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return text boundaries plus each space or newline guaranteed not to follow whitespace."""
    is_boundary = np.append((data == 0x20) | (data == 0x0A), True)
    is_boundary[1:] &= data > 0x20
    # Non-ASCII whitespace in UTF-8 is 2 bytes starting with C2, or 3 starting with E1, E2 or E3.
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _tokenize_batches(
    compressed_json: Broadcast,
    max_length: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = None
    for batch in batches:
        tokenizer = tokenizer or CachingTokenizer(
            zlib.decompress(compressed_json.value).decode()
        )
        ids, offsets = tokenizer.encode(batch["text"])
        ids_with_eos = np.insert(ids, offsets[1:], end_id)
        yield _build_chunk_batch(
            batch["doc_id"], ids_with_eos, np.diff(offsets) + 1, max_length
        )
        pa.default_memory_pool().release_unused()


def _build_chunk_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    chunk_counts = -(-doc_lengths // max_length)
    row = np.arange(len(doc_lengths)).repeat(chunk_counts)
    chunk_index = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    end = doc_lengths[row] - (chunk_counts[row] - 1 - chunk_index) * max_length
    start = np.maximum(end - max_length, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(row),
            "piece": chunk_index.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": to_binary_array(ids, (end - start) * _TOKEN_ID_DTYPE.itemsize),
        }
    )
