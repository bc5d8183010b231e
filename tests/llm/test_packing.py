import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shelfmark.llm import queries, tokens
from shelfmark.llm.packing import (
    assemble_sequences,
    fill_bins,
    find_best_fill,
    pack_pieces,
)
from shelfmark.llm.recipe import TOKENIZER_FILE
from tests.helpers import make_df, sort_rows
from tests.llm.corpus import DOCS_SCHEMA, generate_prose, read_stored_rows


def read_tokenizer_definition(filename: str = TOKENIZER_FILE) -> str:
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")


def compute_reference_token_ids(
    texts, filename: str = TOKENIZER_FILE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(filename))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_pieces_match_reference_and_packing_is_near_optimal(spark, corpus):
    docs = read_stored_rows(corpus, "documents")
    expected = []
    for (doc_id, *_), ids in zip(
        docs, compute_reference_token_ids(text for _, text, _ in docs)
    ):
        ids = np.array([*ids, 0], "<u4")
        boundaries = sorted({0, *range(len(ids), 0, -2_048)})
        for piece, (start, end) in enumerate(pairwise(boundaries)):
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )

    rows = queries.packed_sequences(spark, corpus).collect()

    assert sort_rows(row[:5] for row in rows) == sort_rows(expected)
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= 2_048
    assert len(sequences) <= 1.01 * sum(row.length for row in rows) / 2_048 + 1


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_caching_tokenizer_matches_reference_token_ids(monkeypatch, name):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 5_000)
    rng = random.Random(6)
    tokenizer = tokens.CachingTokenizer(read_tokenizer_definition(name))
    fragments = [*"ab7.'é語😀    \n\n\t\r\0\x1c\x85\xa0\u1680\u2003\u2028\u3000"]
    fragments += ["'s", "<|endoftext|>", "z" * 70]
    for _ in range(5):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(400)
        ]
        ids, offsets = tokenizer.encode(pa.array([text.encode() for text in texts]))
        actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
        assert actual == compute_reference_token_ids(texts, name)


def test_multi_group_packing_preserves_document_tokens(spark):
    texts = [generate_prose(n, n % 25) for n in range(120)]
    docs_df = make_df(spark, DOCS_SCHEMA, enumerate(texts)).coalesce(1)
    pieces_df = tokens.tokenize_and_chunk(
        docs_df, tokens.get_tokenizer_path(TOKENIZER_FILE), 128
    )

    actual = {}
    for row in assemble_sequences(
        pack_pieces(pieces_df, 128, group_pieces=40)
    ).collect():
        pieces = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        actual |= {doc_id: piece.tolist() for doc_id, piece in zip(row.doc_ids, pieces)}
    assert actual == {
        n: [*ids, 0] for n, ids in enumerate(compute_reference_token_ids(texts))
    }


def test_find_best_fill_returns_optimal_subset_sum():
    rng = random.Random(7)
    for _ in range(200):
        lengths, capacity = rng.choices(range(1, 30), k=8), rng.randrange(70)
        selected = find_best_fill(sorted(set(lengths)), Counter(lengths), capacity)
        subset_sums = (
            sum(subset) for size in range(9) for subset in combinations(lengths, size)
        )
        assert Counter(selected) <= Counter(lengths)
        assert sum(selected) == max(total for total in subset_sums if total <= capacity)


def test_fill_bins_packs_exactly_where_greedy_leaves_gaps():
    length_counts = {7: 100, 5: 100, 4: 200, 3: 200}
    assert list(fill_bins(length_counts, 13)) == [([7, 3, 3], 100), ([5, 4, 4], 100)]


def test_multi_group_packing_matches_single_group_sequence_count(spark):
    lengths = random.Random(8).choices(range(1, 129), k=600)
    pieces_df = spark.createDataFrame(
        pa.table({"piece": range(600), "length": lengths})
    )

    rows = pack_pieces(pieces_df, 128, group_pieces=20).collect()

    assert sorted(row[:2] for row in rows) == list(enumerate(lengths))
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 128
    assert len(sequence_lengths) == sum(
        bin_count for _, bin_count in fill_bins(Counter(lengths), 128)
    )
