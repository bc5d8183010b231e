import hashlib
import random
import re

import numpy as np
import pytest

from shelfmark.llm import queries
from shelfmark.llm.suffix_dedup import (
    remove_indexed_duplicates,
    remove_duplicate_substrings,
)
from shelfmark.llm.suffix_index import (
    ShardLevels,
    SuffixSampler,
    build_suffix_index,
    build_keyed_texts,
)
from tests.helpers import make_df, collect_sorted_rows, sort_rows
from tests.llm.corpus import DOCS_SCHEMA, generate_prose, read_stored_rows


def brute_force_dedup(docs, width: int) -> list[tuple]:
    """Return ``(doc_id, kept_bytes, removed_spans)`` after removing previously seen byte windows."""
    seen, results = set(), {}
    for doc_id, text in sort_rows(set(docs)):
        content = (text or "").encode()
        removed_mask = bytearray(len(content))
        for start in range(len(content) - width + 1):
            if (window := content[start : start + width]) in seen:
                removed_mask[start : start + width] = b"\1" * width
            seen.add(window)
        kept_bytes = b"".join(
            content[slice(*run.span())] for run in re.finditer(b"\0+", removed_mask)
        )
        results[doc_id, text] = (
            doc_id,
            kept_bytes,
            [run.span() for run in re.finditer(b"\1+", removed_mask)],
        )
    return sort_rows(results[doc] for doc in docs)


def generate_repetitive_docs(seed: int, count: int) -> list[tuple[int, str]]:
    """Generate small-alphabet texts with overlapping repeats and near matches of varying length."""
    rng = random.Random(seed)
    source_text = "".join(rng.choices("aé", k=400)) + "ab" * 40 + "\0" * 60

    def sample_fragment() -> str:
        start = rng.randrange(len(source_text))
        return source_text[start : start + rng.randrange(60)] + "".join(
            rng.choices("xyz", k=6)
        )

    return [
        (n, "".join(sample_fragment() for _ in range(rng.randrange(5))))
        for n in range(count)
    ]


def test_removed_bytes_match_brute_force(spark, corpus):
    docs = [row[:2] for row in read_stored_rows(corpus, "documents")]
    expected = []
    for doc_id, kept_bytes, removed_spans in brute_force_dedup(docs, 100):
        removed_length = sum(end - start for start, end in removed_spans)
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (
                doc_id,
                len(kept_bytes) + removed_length,
                removed_length,
                len(removed_spans),
                digest,
            )
        )
    assert collect_sorted_rows(queries.repeated_passages(spark, corpus)) == sort_rows(
        expected
    )


def test_match_requires_full_window_within_one_document(spark):
    text = generate_prose(1, 60).encode("ascii", "ignore").decode()[:100]
    docs = [
        (1, text[:50]),
        (2, text[50:]),
        (3, text),
        (4, f"({text[:99]})"),
        (5, f"<{text}>"),
    ]
    assert collect_sorted_rows(
        remove_duplicate_substrings(
            make_df(spark, DOCS_SCHEMA, [*docs, (6, "z" * 101)]).coalesce(1)
        )
    ) == [
        *((doc_id, text.encode(), []) for doc_id, text in docs[:4]),
        (5, b"<>", [(1, 101)]),
        (6, b"z", [(1, 101)]),
    ]


@pytest.mark.parametrize("width, frequent", [(8, 4_096), (40, 5)])
def test_incrementally_built_index_matches_brute_force(spark, width, frequent):
    docs = generate_repetitive_docs(width, 300)
    index = None
    for batch in (docs[100:], [], docs[:10], docs[10:100]):
        texts_df = build_keyed_texts(make_df(spark, DOCS_SCHEMA, batch).coalesce(2))
        index = build_suffix_index(texts_df, width, index, shards=3, frequent=frequent)

    result_df = remove_indexed_duplicates(
        build_keyed_texts(make_df(spark, DOCS_SCHEMA, docs)), index
    )
    assert collect_sorted_rows(result_df) == brute_force_dedup(docs, width)


def test_levels_stay_sorted_and_merge_like_a_binary_counter():
    shard_levels = ShardLevels()
    rng = random.Random(3)
    rows = [(rng.randbytes(32), n, 0, 0, 1) for n in range(176)]
    suffixes = np.array(rows, SuffixSampler(100).suffix)
    for batch in np.split(suffixes, 11):
        assert len(shard_levels.add(batch)) == 0

    assert [len(level) for level in shard_levels.levels] == [128, 32, 16]
    assert all(
        (level["prefix"][:-1] < level["prefix"][1:]).all()
        for level in shard_levels.levels
    )
    duplicates = suffixes[[5, 170]]
    duplicates["doc"] += 1_000
    assert sorted(shard_levels.add(duplicates)["doc"]) == [5, 170, 1_005, 1_170]


def test_long_single_character_run_produces_few_matches(spark):
    texts_df = build_keyed_texts(make_df(spark, DOCS_SCHEMA, [(1, "z" * 1_000_000)]))
    index = build_suffix_index(texts_df, 100, shards=2)
    assert index.matches.count() < 20
    assert collect_sorted_rows(remove_indexed_duplicates(texts_df, index)) == [
        (1, b"z", [(1, 1_000_000)])
    ]
