"""Near-duplicate detection with SimHash (Charikar, 2002) and exact, tiled fingerprint comparison.

Fingerprints are sorted by popcount and split into tiles. Hamming distances between two tiles are
computed with XOR and popcount, unless their popcount ranges are more than the radius apart.

To keep the number of tile pairs linear in the corpus size, tiles are only compared within buckets
of a few thousand fingerprints. No matches are lost: if the 64 bits are split into ``radius + m``
blocks, two fingerprints within the radius agree on at least ``m`` of them, and the fingerprints are
bucketed once for every combination of ``m`` blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit

from shelfmark.graph.components import label_components
from shelfmark.llm.tasks import map_texts, prepare_workers
from shelfmark.operators.frames import repartition_for_fanout
from shelfmark.operators.joins import broadcast_if_small, skew_join
from shelfmark.scratch import save

SEED = 42
TILE = 256
ROWS_PER_BUCKET = 8_192

_SHINGLE_BATCH_SIZE = 2**15


def find_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    shingle_words: int = 4,
    radius: int = 4,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` per row. The fingerprint is a signed BIGINT.

    Documents are connected if their fingerprints are within Hamming distance ``radius``, and
    ``component_id`` is the smallest id in the connected component. Null, empty and blank texts have
    fingerprint zero. Duplicate rows are preserved. A row with a null id still connects other rows,
    but is ignored when choosing the component id. Empty input returns no rows.
    """
    fingerprint_fn = partial(fingerprint, shingle_words=shingle_words)
    fingerprint_col = map_texts(
        docs.sparkSession, fingerprint_fn, text_col, "BIGINT"
    ).alias("fingerprint")
    return cluster_fingerprints(
        save(docs.select(col(id_col).alias("doc_id"), fingerprint_col)), radius
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a text from the XXH64 hashes of its lower-cased word shingles.

    A bit is set if it is set in more than half of the hashes. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "little", signed=True
    )


def cluster_fingerprints(
    df: DataFrame, radius: int, bucket_rows: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Add ``component_id`` to materialised ``(doc_id, fingerprint)`` rows.

    Fingerprints are deduplicated before they are compared.
    """
    distinct_df = save(df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    edges = save(
        _find_spanning_edges(distinct_df.select("fingerprint"), radius, bucket_rows)
    )
    labels = label_components(edges).withColumnRenamed("node", "fingerprint")
    labelled = save(
        distinct_df.join(labels, "fingerprint", "left").withColumn(
            "label", coalesce("label", "fingerprint")
        )
    )
    component_ids = labelled.groupBy("label").agg(
        F.min("first_id").alias("component_id")
    )
    components = skew_join(labelled, component_ids, ["label"]).select(
        "fingerprint", "component_id"
    )
    return skew_join(df, components, ["fingerprint"])


def build_block_masks(radius: int, num_buckets: int) -> list[int]:
    """Build bit masks such that any two fingerprints within ``radius`` agree under at least one.

    Each mask has enough bits to fill ``num_buckets`` buckets.
    """
    blocks_per_mask = 1
    while 2 ** (64 * blocks_per_mask // (radius + blocks_per_mask)) < num_buckets:
        blocks_per_mask += 1
    num_blocks = radius + blocks_per_mask
    blocks = [
        sum(1 << bit for bit in range(first_bit, 64, num_blocks))
        for first_bit in range(num_blocks)
    ]
    masks = [sum(combination) for combination in combinations(blocks, blocks_per_mask)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _find_spanning_edges(
    distinct_df: DataFrame, radius: int, bucket_rows: int
) -> DataFrame:
    """Return ``(src, dst)`` edges that preserve the near-duplicate graph's connected components."""
    prepare_workers(distinct_df.sparkSession)
    num_buckets = max(-(-distinct_df.count() // bucket_rows), 1)
    masks = lit(build_block_masks(radius, num_buckets)).cast("array<bigint>")
    bucketed = distinct_df.withColumn("mask", explode(masks)).selectExpr(
        "*", f"pmod(xxhash64(fingerprint & mask), {num_buckets:d}) AS bucket"
    )
    # Split skewed buckets into sub-buckets (``slab``) and process each pair as a separate group.
    skewed_buckets = save(
        bucketed.groupBy("mask", "bucket")
        .agg(expr(f"ceil(count(*) / {2 * bucket_rows:d}) AS slabs"))
        .filter("slabs > 1")
    )
    replicated = (
        skew_join(
            bucketed, broadcast_if_small(skewed_buckets), ["mask", "bucket"], "left"
        )
        .fillna({"slabs": 1})
        .selectExpr("*", "pmod(hash(fingerprint), slabs) AS slab")
        .selectExpr("*", "explode(sequence(0, slabs - 1)) AS other")
        .selectExpr("*", "least(slab, other) AS low", "greatest(slab, other) AS high")
    )
    group_cols = ["mask", "bucket", "low", "high"]

    def find_group_edges(group: pa.Table) -> pa.Table:
        return _link_bucket_fingerprints(group, radius)

    partitioned = repartition_for_fanout(
        replicated.select(*group_cols, "slab", "fingerprint"), *group_cols
    )
    return partitioned.groupBy(group_cols).applyInArrow(
        find_group_edges, "src BIGINT, dst BIGINT"
    )


def _link_bucket_fingerprints(group: pa.Table, radius: int) -> pa.Table:
    """Link each fingerprint to its component's root, keeping output linear even in dense groups."""
    fingerprints, sub_buckets = (
        group["fingerprint"].to_numpy().view(np.uint64),
        group["slab"].to_numpy(),
    )
    order = np.lexsort((fingerprints, np.bitwise_count(fingerprints)))
    fingerprints, sub_buckets = fingerprints[order], sub_buckets[order]
    left, right = (
        np.flatnonzero(sub_buckets == group[side][0].as_py())
        for side in ("low", "high")
    )
    roots = np.arange(len(fingerprints))
    for left_indices, right_indices in find_close_pairs(
        fingerprints[left], fingerprints[right], radius
    ):
        _union_sets(roots, left[left_indices], right[right_indices])
    non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
    signed = fingerprints.view(np.int64)
    return pa.table({"src": signed[non_roots], "dst": signed[roots[non_roots]]})


def find_close_pairs(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of fingerprint pairs within ``radius`` for each pair of tiles compared.

    Both inputs must be sorted by popcount. If they are equal, symmetric tile pairs are skipped.
    """
    is_self_join = np.array_equal(left, right)
    right_tiles = _split_into_tiles(right)
    for left_start, left_tile, left_min_bits, left_max_bits in _split_into_tiles(left):
        for right_start, right_tile, right_min_bits, right_max_bits in right_tiles:
            exceeds_radius = (
                right_min_bits - left_max_bits > radius
                or left_min_bits - right_max_bits > radius
            )
            if exceeds_radius or (is_self_join and right_start < left_start):
                continue
            matches = np.flatnonzero(
                np.bitwise_count(left_tile[:, None] ^ right_tile) <= radius
            )
            yield left_start + matches // len(right_tile), right_start + matches % len(
                right_tile
            )


def _split_into_tiles(values: np.ndarray) -> list[tuple[int, np.ndarray, int, int]]:
    tiles = (
        (start, values[start : start + TILE]) for start in range(0, len(values), TILE)
    )
    return [
        (start, tile, tile[0].bit_count(), tile[-1].bit_count())
        for start, tile in tiles
    ]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's sets in place, in a union-find forest with full path compression."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
