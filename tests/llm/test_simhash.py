import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from shelfmark.llm import queries, simhash
from tests.brute_force import connected_sets
from tests.helpers import make_df, collect_sorted_rows, sort_rows
from tests.llm.corpus import read_stored_rows


def compute_reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[n : n + 4] for n in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def compute_reference_components(rows) -> list[tuple]:
    fingerprints = {fp for _, fp in rows}
    edges = [
        (a, b) for a, b in combinations(fingerprints, 2) if (a ^ b).bit_count() <= 4
    ]
    components = connected_sets(edges)
    roots = {fp: fp for fp in fingerprints} | {
        fp: min(component) for component in components for fp in component
    }
    rows_with_id = sorted((row for row in rows if row[0] is not None), reverse=True)
    component_ids = {roots[fp]: doc_id for doc_id, fp in rows_with_id}
    return [(doc_id, f"{fp:016x}", component_ids.get(roots[fp])) for doc_id, fp in rows]


def test_components_match_brute_force(spark, corpus):
    rows = [
        (doc_id, compute_reference_fingerprint(text))
        for doc_id, text, _ in read_stored_rows(corpus, "documents")
    ]
    assert collect_sorted_rows(queries.simhash_components(spark, corpus)) == sort_rows(
        compute_reference_components(rows)
    )


def test_clustering_preserves_edges_across_buckets_and_skewed_bucket_splits(spark):
    rng = random.Random(8)

    def flip_random_bits(fingerprint: int, distance: int) -> int:
        return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), distance))

    fingerprints = [
        flip_random_bits(2**63 + 12345, rng.randint(2, 6)) for _ in range(500)
    ]
    for _ in range(700):
        fingerprints.append(
            flip_random_bits(fingerprints[-1], rng.choice([3, 4, 4, 4, 5, 30]))
        )
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()

    clustered_df = simhash.cluster_fingerprints(
        make_df(
            spark, "doc_id BIGINT, fingerprint BIGINT", enumerate(signed_fingerprints)
        ),
        4,
        bucket_rows=40,
    )
    expected = [
        (doc_id, component_id)
        for doc_id, _, component_id in compute_reference_components(
            list(enumerate(fingerprints))
        )
    ]
    assert collect_sorted_rows(clustered_df, "doc_id", "component_id") == expected


def test_skips_only_tiles_with_distant_popcounts(monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 1)
    fingerprints = np.array([2**count - 1 for count in range(65)], np.uint64)
    pairs = [
        (*a, *b) for a, b in simhash.find_close_pairs(fingerprints, fingerprints, 4)
    ]
    assert pairs == [(a, b) for a in range(65) for b in range(a, min(a + 5, 65))]


@pytest.mark.parametrize("buckets", [1, 10**5, 10**8])
def test_at_least_one_block_mask_excludes_any_four_flipped_bits(buckets):
    rng = random.Random(9)
    masks = simhash.build_block_masks(4, buckets)
    for _ in range(2_000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in masks)
