"""Incremental exact deduplication against immutable snapshots.

Texts are duplicates if they are identical after removing ASCII whitespace. Each batch is stored as
a snapshot with static binary fuse filters over its digests. A new batch is probed against the
filters of earlier snapshots, so only filter hits are joined to the stored texts and compared byte
by byte. Duplicates within the batch are grouped separately. A digest match alone is never enough.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    length,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.group import GroupedData

from shelfmark.functions.sql import exprs
from shelfmark.llm.fuse_filter import FuseFilter
from shelfmark.llm.tasks import map_texts
from shelfmark.operators.frames import union_all
from shelfmark.operators.joins import broadcast_if_small, can_broadcast, skew_join
from shelfmark.scratch import create_scratch_dir, save, temporary_folder

WHITE_SPACE = b" \t\n\v\f\r"
KEYS_PER_FILTER = 1_000_000

_FILTER_SCHEMA = (
    "shard BIGINT, shards BIGINT, seed BIGINT, segment_length BIGINT, cells BINARY"
)
_ROW_LOCATION_TYPE = "STRUCT<snapshot: INT, row: BIGINT>"


@dataclass(frozen=True)
class Snapshot:
    """A stored batch. The ``place`` column uniquely identifies a row across all snapshots.

    ``texts`` holds each row's digest and normalised ``body``, ``filters`` holds one filter per
    digest shard, and ``origins`` maps each duplicate row to the first occurrence of its body.
    """

    texts: DataFrame
    filters: DataFrame
    origins: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, snapshot_dir: str) -> Snapshot:
        return cls(
            spark.read.parquet(f"{snapshot_dir}/texts"),
            spark.read.schema(_FILTER_SCHEMA).parquet(f"{snapshot_dir}/filters"),
            spark.read.schema(
                f"place {_ROW_LOCATION_TYPE}, origin {_ROW_LOCATION_TYPE}"
            ).parquet(f"{snapshot_dir}/origins"),
        )

    def screen(self, digests: DataFrame) -> DataFrame:
        """Filter distinct ``digests`` to those that may be in this snapshot.

        There are no false negatives and few false positives.
        """
        num_shards = self.filters.agg(F.max("shards")).first()[0] or 1
        cogrouped = _group_by_shard(digests, num_shards).cogroup(
            self.filters.groupBy("shard")
        )
        return cogrouped.applyInArrow(_probe_filter, "digest BINARY")


def find_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, batches: int = 2
) -> DataFrame:
    """Split ``docs`` into ``batches`` scratch snapshots and run ``build_duplicate_groups`` on them.

    The result does not depend on the number of batches.
    """
    snapshots: list[Snapshot] = []
    for batch_index in range(batches):
        batch = docs.filter(pmod(xxhash64(id_col), lit(batches)) == batch_index)
        snapshot_dir = create_scratch_dir(docs.sparkSession, "snapshot")
        snapshots.append(
            add_snapshot(normalise(batch, id_col, text_col), snapshots, snapshot_dir)
        )
    return build_duplicate_groups(snapshots)


def normalise(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``doc_id``, ``n_chars``, the ``body`` with whitespace removed, and its ``digest``."""
    body_and_digest = map_texts(
        docs.sparkSession, _normalise_and_hash, text_col, "body BINARY, digest BINARY"
    )
    return docs.select(
        col(id_col).alias("doc_id"),
        coalesce(length(text_col), lit(0)).alias("n_chars"),
        body_and_digest.alias("stripped"),
    ).select("doc_id", "n_chars", "stripped.*")


def add_snapshot(
    batch: DataFrame,
    prior_snapshots: Sequence[Snapshot],
    snapshot_dir: str,
    filter_keys: int = KEYS_PER_FILTER,
) -> Snapshot:
    """Write a batch from ``normalise`` to a new directory as the successor of ``prior_snapshots``."""
    spark = batch.sparkSession
    location_expr = f"named_struct('snapshot', {len(prior_snapshots)}, 'row', monotonically_increasing_id())"
    batch.selectExpr(f"{location_expr} AS place", "*").write.parquet(
        f"{snapshot_dir}/texts"
    )
    texts = spark.read.parquet(f"{snapshot_dir}/texts")
    with temporary_folder(spark, "screening") as scratch_dir:
        digests = save(texts.groupBy("digest").count(), scratch_dir)
        num_shards = max(-(-digests.count() // filter_keys), 1)
        filters = _group_by_shard(digests, num_shards).applyInArrow(
            _build_filter, _FILTER_SCHEMA
        )
        filters.write.parquet(f"{snapshot_dir}/filters")

        filter_hits = [
            save(snapshot.screen(digests), scratch_dir) for snapshot in prior_snapshots
        ]
        duplicate_digests = digests.filter("count > 1").select("digest")
        candidates = save(
            fetch_texts_by_digest(
                texts, union_all([duplicate_digests, *filter_hits]), scratch_dir
            ),
            scratch_dir,
        )
        prior_texts = [
            fetch_texts_by_digest(prior.texts, hits, scratch_dir)
            for prior, hits in zip(prior_snapshots, filter_hits)
        ]
        _find_first_occurrences(candidates, prior_texts).write.parquet(
            f"{snapshot_dir}/origins"
        )
    return Snapshot.open(spark, snapshot_dir)


def build_duplicate_groups(snapshots: Sequence[Snapshot]) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, digest)`` for every row of the snapshots.

    Each group keeps its longest text, breaking ties by smallest id, nulls last. A null text is
    treated as empty, so it matches whitespace-only texts. Identical rows are ordinary duplicates:
    all are returned and only one is ``kept``. Empty snapshots produce no rows.
    """
    origins = union_all(snapshot.origins for snapshot in snapshots)
    members = (
        union_all(snapshot.texts.drop("body") for snapshot in snapshots)
        .join(origins, "place", "left")
        .withColumn("origin", coalesce("origin", "place"))
    )
    canonical_expr = "min(struct(-n_chars, doc_id IS NULL, doc_id, place)) AS best"
    groups = members.groupBy("origin").agg(
        *exprs(canonical_expr, "count(*) AS group_size")
    )
    return skew_join(members, groups, ["origin"]).selectExpr(
        "doc_id",
        "best.doc_id AS keep_id",
        "group_size",
        "place = best.place AS kept",
        "digest",
    )


def fetch_texts_by_digest(
    texts: DataFrame, digests: DataFrame, scratch_dir: str
) -> DataFrame:
    """Return the rows of one snapshot's ``texts`` that match ``digests``.

    If ``digests`` is too large to broadcast, it is joined without the text bodies. Matches are
    packed into bitmasks of 64 rows each, which then filter the texts. This avoids shuffling text
    for snapshots up to about 64 times the broadcast limit, however many rows match. For larger
    snapshots, the bitmask join has no hot keys.
    """
    df = texts.select("digest", "body", "place")
    if can_broadcast(digests.count()):
        return skew_join(df, broadcast(digests), ["digest"], "left_semi")
    word_expr = "place.row DIV 64 AS word"
    bit_expr = "shiftleft(1L, INT(place.row % 64))"
    matches = skew_join(df.drop("body"), digests, ["digest"], "left_semi")
    bitmasks = save(
        matches.groupBy(expr(word_expr)).agg(expr(f"bit_or({bit_expr}) AS mask")),
        scratch_dir,
    )
    with_masks = df.selectExpr("*", word_expr).join(
        broadcast_if_small(bitmasks), "word"
    )
    return with_masks.filter(f"(mask & {bit_expr}) != 0").select(df.columns)


def _find_first_occurrences(
    candidates: DataFrame, prior_texts: Sequence[DataFrame]
) -> DataFrame:
    join_keys = ["digest", "body"]
    groups = candidates.groupBy(join_keys).agg(F.min("place").alias("origin"))
    if prior_texts:
        prior_origins = (
            union_all(prior_texts).groupBy(join_keys).agg(F.min("place").alias("known"))
        )
        groups = groups.join(prior_origins, join_keys, "left").select(
            *join_keys, coalesce("known", "origin").alias("origin")
        )
    return (
        skew_join(candidates, groups, join_keys)
        .filter("place != origin")
        .select("place", "origin")
    )


def _group_by_shard(digests: DataFrame, num_shards: int) -> GroupedData:
    keyed = digests.selectExpr(
        "digest", "xxhash64(digest) AS key", f"{num_shards:d}L AS shards"
    )
    return keyed.selectExpr("*", "pmod(key, shards) AS shard").groupBy("shard")


def _normalise_and_hash(text: bytes) -> tuple[bytes, bytes]:
    body = text.translate(None, WHITE_SPACE)
    return body, hashlib.sha256(body).digest()


def _build_filter(digests: pa.Table) -> pa.Table:
    fuse_filter = FuseFilter.build(digests["key"].to_numpy().view(np.uint64))
    return pa.table(
        {
            "shard": digests["shard"][:1],
            "shards": digests["shards"][:1],
            "seed": [fuse_filter.seed],
            "segment_length": [fuse_filter.segment_length],
            "cells": [fuse_filter.cells.astype("<u2").tobytes()],
        }
    )


def _probe_filter(digests: pa.Table, filters: pa.Table) -> pa.Table:
    hit_mask = np.zeros(len(digests), bool)
    for row in filters.to_pylist():
        fuse_filter = FuseFilter(
            row["seed"], row["segment_length"], np.frombuffer(row["cells"], "<u2")
        )
        hit_mask |= fuse_filter.contains(digests["key"].to_numpy().view(np.uint64))
    return digests.select(["digest"]).filter(hit_mask)
