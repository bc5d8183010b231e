"""Pack document chunks into as few sequences as possible with the minimum bin slack heuristic.

Sequences are filled one at a time. Each starts with the longest remaining chunk, as in Fleszar and
Hindi (2002), so that short chunks stay available to fill the gaps left by long ones.
A bitset subset-sum over the available lengths then finds the best fill for the remaining space.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
)

from shelfmark.llm.tasks import prepare_workers, concat_ranges
from shelfmark.operators.frames import count_by, repartition_for_fanout
from shelfmark.scratch import save

PIECES_PER_GROUP = 100_000


def pack_pieces(
    chunks: DataFrame, capacity: int, group_pieces: int = PIECES_PER_GROUP
) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and a contiguous ``offset``.

    Existing columns with those two names are replaced, and all others are kept. One global plan is
    computed from the histogram of chunk lengths. Groups of about ``group_pieces`` rows are then
    assigned to its slots in parallel, so the group size does not affect the number of sequences.
    Duplicate rows are packed separately, and empty input returns no rows. A length that is null,
    below 1 or above ``capacity`` raises ``ValueError``; ``tokens.tokenize_and_chunk`` never emits one.
    """
    prepare_workers(chunks.sparkSession)
    rows = save(
        chunks.drop("sequence_id", "offset").select(
            struct("*").alias("row"),
            coalesce(col("length").cast("long"), lit(0)).alias("length"),
            monotonically_increasing_id().alias("row_no"),
        )
    )
    lengths = rows.selectExpr(
        f"IF(length BETWEEN 1 AND {capacity:d}, length, NULL) AS length"
    )
    length_counts = dict(count_by(lengths, "length", "pieces").collect())
    if None in length_counts:
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")
    runs = _plan_runs(length_counts, capacity)

    num_groups = max(-(-sum(length_counts.values()) // group_pieces), 1)
    grouped_rows = rows.selectExpr(
        "row_no", "length", f"pmod(xxhash64(row_no), {num_groups:d}) AS lot"
    )
    slot_offset_expr = (
        "sum(count) OVER (PARTITION BY length ORDER BY lot) - count AS earlier"
    )
    slot_offsets = save(
        grouped_rows.groupBy("lot", "length")
        .count()
        .selectExpr("lot", "length", slot_offset_expr)
    )

    def assign_slots(group: pa.Table, group_offsets: pa.Table) -> pa.Table:
        return _place(group, group_offsets, runs)

    assignments = (
        repartition_for_fanout(grouped_rows, "lot")
        .groupBy("lot")
        .cogroup(repartition_for_fanout(slot_offsets, "lot").groupBy("lot"))
        .applyInArrow(assign_slots, "row_no BIGINT, sequence_id BIGINT, offset BIGINT")
    )
    return rows.join(assignments, "row_no").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into training sequences of ``(sequence_id, ids, offsets, doc_ids)``."""
    sorted_chunks = expr(
        "sort_array(collect_list(struct(offset, doc_id, ids))) AS parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (so_far, more) -> concat(so_far, more)) AS ids",
            "parts.offset AS offsets",
            "parts.doc_id AS doc_ids",
        )
    )


def fill_bins(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Pack all chunks, yielding each bin pattern (a list of lengths) and the number of bins using it."""
    remaining = Counter(length_counts)
    lengths = sorted(length_counts)
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        pattern = [longest, *find_best_fill(lengths, remaining, capacity - longest)]
        remaining[longest] += 1
        # Counts only decrease, so a pattern remains the best fill until its chunks run out.
        pattern_counts = Counter(pattern)
        num_bins = min(
            remaining[length] // count for length, count in pattern_counts.items()
        )
        for length, count in pattern_counts.items():
            remaining[length] -= num_bins * count
            if not remaining[length]:
                del lengths[bisect_right(lengths, length) - 1]
        yield pattern, num_bins


def find_best_fill(
    lengths: Sequence[int], length_counts: Mapping[int, int], capacity: int
) -> list[int]:
    """Return the lengths that best fill ``capacity``, preferring long ones. ``lengths`` must be ascending."""
    capacity_mask = (2 << capacity) - 1
    reachable_sums = 1
    steps = []
    for index in reversed(range(bisect_right(lengths, capacity))):
        length = lengths[index]
        for _ in range(min(length_counts[length], capacity // length)):
            steps.append((length, reachable_sums))
            reachable_sums |= (reachable_sums << length) & capacity_mask
        if reachable_sums >> capacity:
            break
    total = reachable_sums.bit_length() - 1
    selected = []
    for length, prev_sums in reversed(steps):
        if not (prev_sums >> total) & 1:
            selected.append(length)
            total -= length
    return selected[::-1]


def _plan_runs(length_counts: Mapping[int, int], capacity: int) -> np.ndarray:
    """Return ``(length, first sequence, sequence count, offset, chunks per sequence)`` rows by length.

    Sequences with the same pattern share rows, so the plan grows with the capacity, not the chunk count.
    """
    runs, first_sequence = [], 0
    for pattern, num_bins in fill_bins(length_counts, capacity):
        offset = 0
        for length, count in Counter(pattern).items():
            runs.append((length, first_sequence, num_bins, offset, count))
            offset += length * count
        first_sequence += num_bins
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def _place(group: pa.Table, group_offsets: pa.Table, runs: np.ndarray) -> pa.Table:
    """Assign a group's chunks to slots of their length, skipping those used by ``earlier`` groups."""
    run_lengths, first_sequences, bin_counts, offsets, chunks_per_bin = runs.T
    run_starts = np.cumsum(bin_counts * chunks_per_bin) - bin_counts * chunks_per_bin
    group = group.sort_by([("length", "ascending"), ("row_no", "ascending")])
    lengths, chunk_counts = np.unique(group["length"], return_counts=True)
    slot_offsets = group_offsets.sort_by("length")["earlier"].to_numpy()
    first_slots = run_starts[np.searchsorted(run_lengths, lengths)] + slot_offsets
    slots = concat_ranges(first_slots, chunk_counts)
    run_idx = np.searchsorted(run_starts, slots, side="right") - 1
    chunk_idx, sequence_idx = np.divmod(
        slots - run_starts[run_idx], bin_counts[run_idx]
    )
    return pa.table(
        {
            "row_no": group["row_no"],
            "sequence_id": first_sequences[run_idx] + sequence_idx,
            "offset": offsets[run_idx] + chunk_idx * run_lengths[run_idx],
        }
    )
