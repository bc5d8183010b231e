"""Sparse suffix arrays over a corpus, stored per shard as LSM-style levels.

Each batch of new suffixes is sorted into a suffix array and merge-joined against the shard's
existing levels. It is then added as a new level, and levels of similar size are merged (the
logarithmic method of Bentley and Saxe, 1980).

Suffixes are sampled with minimizers. Each window of ``min_length`` bytes selects an *anchor*
position based only on its content, and adjacent windows usually share an anchor. Identical windows
have identical prefixes at their anchors, so indexing only those suffixes misses no match of that
length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, lit, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from shelfmark.llm.tasks import (
    to_binary_array,
    batch_by_size,
    flatten_binary_array,
    prepare_workers,
    compute_shard_count,
    to_utf8_bytes,
)
from shelfmark.scratch import save
from shelfmark.session import session_settings

SHARD_TEXT_BYTES = 24 * 2**20
FREQUENT_PREFIX_THRESHOLD = 4_096

# Each shard emits three kinds of rows: "match" (a document span), "frequent" (a prefix in content,
# with its count) and "level" (a serialized suffix array in content).
_SHARD_OUTPUT_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "doc": pa.int64(),
        "variant": pa.int32(),
        "start": pa.int32(),
        "end": pa.int32(),
        "count": pa.int32(),
        "level": pa.int32(),
        "content": pa.binary(),
    }
)
_NUM_BATCHES = 8
_WINDOW_BATCH_SIZE = 2**16
_COMBINE_BATCH_SIZE = 2**18
_POSITION_MASK = np.uint64(2**32 - 1)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
# The shuffle files are as large as the input texts and are not needed once the output is saved.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Anchors(NamedTuple):
    """Anchor positions (``place``), each selected by the windows starting at ``first..last``."""

    row: np.ndarray
    place: np.ndarray
    first: np.ndarray
    last: np.ndarray


@dataclass(frozen=True)
class SuffixSampler:
    """Selects the suffixes to index and the prefix length used to compare them."""

    min_length: int

    def __post_init__(self):
        if self.min_length < 8:
            raise ValueError("A match needs at least 8 bytes")

    @property
    def depth(self) -> int:
        return min(max(self.min_length // 3, 8), 32)

    @property
    def spacing(self) -> int:
        """The mean distance between anchors."""
        return (self.min_length - self.depth) // 2 + 1

    @property
    def suffix(self) -> np.dtype:
        """The dtype of a suffix record: its prefix, position and prefix occurrence count."""
        position_fields = [("doc", "<i8"), ("variant", "<i4"), ("start", "<i4")]
        return np.dtype(
            [("prefix", f"S{self.depth}"), *position_fields, ("count", "<i4")]
        )

    def anchors(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[Anchors]:
        """Yield each window's minimizer: the position of its 8-gram with the smallest hash."""
        num_candidates = self.min_length - self.depth + 1
        num_windows = len(data) - self.min_length + 1
        boundaries = np.union1d(offsets, offsets - self.min_length + 1)
        for low in range(0, num_windows, _WINDOW_BATCH_SIZE):
            high = min(low + _WINDOW_BATCH_SIZE, num_windows)
            keys = (
                np.ndarray(high - low + num_candidates - 1, "<u8", data, low, (1,))
                * _GOLDEN_RATIO
            )
            keys &= ~_POSITION_MASK
            keys |= np.arange(len(keys), dtype=np.uint64)
            width = 1
            while step := min(width, num_candidates - width):
                keys = np.minimum(keys[:-step], keys[step:])
                width += step
            is_first = np.append(True, keys[1:] != keys[:-1])
            is_first[
                boundaries[slice(*np.searchsorted(boundaries, [low, high]))] - low
            ] = True
            first = np.flatnonzero(is_first) + low
            row = np.searchsorted(offsets, first, "right") - 1
            positions = (keys[first - low] & _POSITION_MASK).astype(np.int64) + low
            last = np.append(first[1:], high) - 1
            in_one_text = first + self.min_length <= offsets[row + 1]
            yield Anchors(
                *(values[in_one_text] for values in (row, positions, first, last))
            )

    def prefixes(self, data: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return (
            sliding_window_view(data, self.depth)[positions]
            .view(f"S{self.depth}")
            .ravel()
        )


@dataclass
class ShardLevels:
    """One shard's immutable suffix arrays, oldest and largest first.

    Each level holds one suffix per prefix. ``untouched`` is the number of stored levels that have
    not been replaced by a merge.
    """

    levels: list[np.ndarray] = field(default_factory=list)
    untouched: int = 0

    def add(self, suffixes: np.ndarray) -> np.ndarray:
        """Insert a batch and return the new or existing suffixes that now have a match."""
        sorted_suffixes, group_starts = _sort_suffixes(suffixes)
        new_level = sorted_suffixes.take(group_starts)
        matches = []
        previous_counts = np.zeros(len(new_level), np.int64)
        for level in self.levels:
            # Both arrays are sorted, so each search resumes where the previous one ended.
            candidates = level.take(
                np.searchsorted(level["prefix"], new_level["prefix"]), mode="clip"
            )
            is_match = candidates["prefix"] == new_level["prefix"]
            previous_counts[is_match] = candidates["count"][is_match]
            matches.append(candidates.compress(is_match & (candidates["count"] == 1)))
        counts = previous_counts + np.add.reduceat(
            sorted_suffixes["count"], group_starts, dtype=np.int64
        )
        new_level["count"] = np.minimum(counts, np.iinfo(np.int32).max)
        matches.append(
            sorted_suffixes.compress(
                (counts > 1).repeat(np.diff(group_starts, append=len(sorted_suffixes)))
            )
        )

        while (
            self.levels
            and len(self.levels[-1]).bit_length() <= len(new_level).bit_length()
        ):
            merged, group_starts = _sort_suffixes(
                np.concatenate([new_level, self.levels.pop()])
            )
            new_level = merged.take(group_starts)
        self.untouched = min(self.untouched, len(self.levels))
        self.levels.append(new_level)
        return np.concatenate(matches)


@dataclass(frozen=True)
class SuffixIndex:
    """The persisted ``levels`` of all shards, and the results found while indexing.

    ``matches`` holds spans in which every anchor has a match; ``frequent`` holds common prefixes.
    """

    sampling: SuffixSampler
    shards: int
    levels: DataFrame | None
    matches: DataFrame
    frequent: DataFrame


def build_keyed_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return text bytes with the sort key ``(doc, variant)``: id (nulls last), then text hash."""
    doc_id = col(id_col).cast("long")
    return docs.select(
        doc_id.alias("doc_id"),
        coalesce(doc_id, lit(np.iinfo(np.int64).max)).alias("doc"),
        F.hash(to_utf8_bytes(text_col)).alias("variant"),
        to_utf8_bytes(text_col).alias("text"),
    )


def order_deterministically(texts: DataFrame) -> DataFrame:
    """Sort each partition so that a task combining nearby rows emits the same output on retry."""
    return texts.sortWithinPartitions("doc", "variant")


def build_suffix_index(
    texts: DataFrame,
    min_length: int,
    base_index: SuffixIndex | None = None,
    output_dir: str | None = None,
    *,
    shards: int | None = None,
    extendable: bool = True,
    frequent: int = FREQUENT_PREFIX_THRESHOLD,
) -> SuffixIndex:
    """Index the output of ``build_keyed_texts``, or add it incrementally to ``base_index``.

    Previously indexed texts are not read again. Only changed levels are written to ``output_dir``,
    and only if the index is ``extendable``. The number of ``shards`` is fixed by the first call; a
    task needs about five bytes of memory per byte of text in its shard.
    """
    spark = texts.sparkSession
    sampler = SuffixSampler(min_length)
    if base_index and (base_index.levels is None or base_index.sampling != sampler):
        raise ValueError(
            "The earlier index must be extendable and have the same min_length"
        )
    prepare_workers(spark)
    total_bytes = texts.selectExpr("sum(length(text))").first()[0] or 0
    shards = (
        base_index.shards
        if base_index
        else shards or compute_shard_count(spark, total_bytes, SHARD_TEXT_BYTES)
    )
    # A suffix that is already known to match needs no index lookup, so it can go to any shard.
    shard_expr = f"pmod(hash(IF(matched, content, substring(content, 1, {sampler.depth}))), {shards})"
    new_suffixes = order_deterministically(texts).mapInArrow(
        partial(_sample_suffixes, sampler), "matched BOOLEAN, content BINARY"
    )
    new_suffixes = new_suffixes.selectExpr(
        f"{shard_expr} AS shard", "CAST(NULL AS INT) AS level", "content"
    )
    if base_index:
        partitioned = new_suffixes.unionByName(base_index.levels).repartitionById(
            shards, "shard"
        )
        partitioned = partitioned.sortWithinPartitions(asc_nulls_last("level"))
    else:
        partitioned = new_suffixes.repartitionById(shards, "shard")
    suffixes_per_shard = total_bytes // sampler.spacing // shards
    update_shard = partial(
        _update_shard_levels,
        sampler,
        suffixes_per_shard // _NUM_BATCHES + 1,
        extendable,
        frequent,
    )
    shard_output = partitioned.mapInArrow(
        update_shard, from_arrow_schema(_SHARD_OUTPUT_SCHEMA)
    )
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        shard_output = save(
            shard_output.withColumn("shard", spark_partition_id()), output_dir
        )

    levels = shard_output.where("kind = 'level'").select("shard", "level", "content")
    matches = shard_output.where("kind = 'match'").select(
        "doc", "variant", "start", "end"
    )
    if base_index:
        lowest_rewritten = levels.groupBy("shard").agg(F.min("level").alias("lowest"))
        base_levels = base_index.levels.join(lowest_rewritten, "shard", "left")
        levels = levels.unionByName(
            base_levels.where("lowest IS NULL OR level < lowest").drop("lowest")
        )
        matches = matches.union(base_index.matches)
    prefixes = shard_output.where("kind = 'frequent'").selectExpr(
        "content AS prefix", "count"
    )
    return SuffixIndex(
        sampler, shards, levels if extendable else None, matches, prefixes
    )


def _sort_suffixes(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes sorted by prefix, and the start index of each prefix group.

    The stable sort merges runs that are already sorted.
    """
    sorted_suffixes = suffixes.take(np.argsort(suffixes["prefix"], kind="stable"))
    return sorted_suffixes, np.flatnonzero(
        np.append(True, sorted_suffixes["prefix"][1:] != sorted_suffixes["prefix"][:-1])
    )


def _sample_suffixes(
    sampler: SuffixSampler, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the anchor suffixes, combining those with the same prefix on the map side.

    The first occurrence in a batch carries the count. The rest are known matches, and each run of
    them is emitted as one record with its negated span length as ``count``.
    """
    for chunks in batch_by_size(
        _extract_suffixes(sampler, batches), _COMBINE_BATCH_SIZE
    ):
        suffixes = np.concatenate(chunks)
        codes = (
            _to_binary_records(suffixes["prefix"])
            .dictionary_encode()
            .indices.to_numpy()
        )
        is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
        is_new_text = (np.diff(suffixes["doc"]) != 0) | (
            np.diff(suffixes["variant"]) != 0
        )
        is_boundary = (
            is_new_text
            | (np.diff(suffixes["start"]) < 0)
            | is_first[1:]
            | is_first[:-1]
        )
        is_run_start = np.append(True, is_boundary)
        is_run_end = np.append(is_boundary, True)
        combined = suffixes.compress(is_run_start)
        matched = ~is_first[is_run_start]
        span_lengths = suffixes["start"][is_run_end] + 1 - combined["start"]
        combined["count"] = np.where(
            matched, -span_lengths, np.bincount(codes)[codes[is_run_start]]
        )
        yield pa.record_batch(
            {"matched": matched, "content": _to_binary_records(combined)}
        )


def _extract_suffixes(
    sampler: SuffixSampler, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    for batch in batches:
        data, offsets = flatten_binary_array(batch["text"])
        docs = batch["doc"].to_numpy()
        variants = batch["variant"].to_numpy()
        for row, positions, _, _ in sampler.anchors(data, offsets):
            suffixes = np.empty(len(row), sampler.suffix)
            suffixes["prefix"] = sampler.prefixes(data, positions)
            suffixes["doc"], suffixes["variant"] = docs[row], variants[row]
            suffixes["start"] = positions - offsets[row]
            yield suffixes


def _update_shard_levels(
    sampler: SuffixSampler,
    batch_size: int,
    extendable: bool,
    frequent: int,
    rows: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Load a shard's stored levels, which must come first, then add its new suffixes in batches."""
    shard = ShardLevels()
    for batches in batch_by_size(rows, batch_size):
        table = pa.Table.from_batches(batches)
        num_stored = len(table) - table["level"].null_count
        for content in table["content"][:num_stored]:
            shard.levels.append(np.frombuffer(content.as_py(), sampler.suffix))
        shard.untouched += num_stored
        suffixes = flatten_binary_array(table["content"][num_stored:])[0].view(
            sampler.suffix
        )
        matches = [suffixes.compress(suffixes["count"] < 0)]
        if len(new_suffixes := suffixes.compress(suffixes["count"] > 0)):
            matches += map(
                shard.add,
                np.array_split(new_suffixes, max(len(new_suffixes) // batch_size, 1)),
            )
        matched = np.concatenate(matches)
        position = {name: matched[name] for name in ("doc", "variant", "start")}
        yield _build_output_batch(
            "match", **position, end=matched["start"] + np.maximum(-matched["count"], 1)
        )
    for level_index, level in enumerate(shard.levels):
        frequent_suffixes = level.compress(level["count"] >= frequent)
        yield _build_output_batch(
            "frequent",
            count=frequent_suffixes["count"],
            content=_to_binary_records(frequent_suffixes["prefix"]),
        )
        if extendable and level_index >= shard.untouched:
            yield _build_output_batch(
                "level", level=[level_index], content=[level.tobytes()]
            )


def _build_output_batch(kind: str, **columns) -> pa.RecordBatch:
    num_rows = len(next(iter(columns.values())))
    nulls = {
        column.name: pa.nulls(num_rows, column.type) for column in _SHARD_OUTPUT_SCHEMA
    }
    return pa.record_batch(
        nulls | columns | {"kind": pa.repeat(kind, num_rows)}, _SHARD_OUTPUT_SCHEMA
    )


def _to_binary_records(values: np.ndarray) -> pa.Array:
    return to_binary_array(values, np.full(len(values), values.itemsize))
