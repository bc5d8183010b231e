"""Exact substring deduplication: remove long substrings that occur earlier (Lee et al., 2022).

The suffix index finds anchors with matching suffixes. This module extends those matches to full
windows by comparing bytes. The windows that selected the same anchor form a *segment*. A segment
identical to an earlier one is removed whole; only distinct segments with equal anchor prefixes are
split into windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr
from pyspark.sql.pandas.types import from_arrow_schema

from shelfmark.llm.suffix_index import (
    SuffixSampler,
    SuffixIndex,
    order_deterministically,
    build_suffix_index,
    build_keyed_texts,
)
from shelfmark.llm.tasks import (
    to_binary_array,
    batch_by_size,
    flatten_binary_array,
    prepare_workers,
    concat_ranges,
    compute_shard_count,
)

SEGMENTS_PER_SHARD = 200_000
MAX_FREQUENT_PREFIXES = 500_000

_DOC_KEY_COLUMNS = ["doc", "variant"]
_SPAN_SCHEMA = pa.schema(
    {"doc": pa.int64(), "variant": pa.int32(), "start": pa.int32(), "end": pa.int32()}
)
# A span plus its text and the anchor's offset in that text. A null text marks a confirmed
# duplicate; otherwise, a null anchor marks a single window.
_SEGMENT_SCHEMA = pa.schema(
    [*_SPAN_SCHEMA, ("anchor", pa.int32()), ("text", pa.binary())]
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "kept": pa.binary(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
_SEGMENT_BATCH_SIZE = 2**17
_WINDOW_BATCH_SIZE = 2**16
_TEXT_BATCH_SIZE = 1_000


def remove_duplicate_substrings(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    min_length: int = 100,
) -> DataFrame:
    """Return ``(doc_id, kept, removed)``: the remaining UTF-8 bytes and maximal removed spans.

    A byte is removed if it is part of a ``min_length``-byte substring that also starts earlier,
    either in a document with a smaller id or at a lower offset in the same document. Substrings are
    matched against the original input and never cross document boundaries. Removal may split a
    multi-byte character; use ``make_valid_utf8`` to convert ``kept`` to valid text.

    Null texts are treated as empty, and null ids sort last. Different texts with the same id are
    separate documents, ordered by hash. Duplicate rows count as one document, but each gets an
    output row. Empty input returns no rows.
    """
    texts = build_keyed_texts(docs, id_col, text_col)
    return remove_indexed_duplicates(
        texts, build_suffix_index(texts, min_length, extendable=False)
    )


def remove_indexed_duplicates(texts: DataFrame, index: SuffixIndex) -> DataFrame:
    """Like ``remove_duplicate_substrings``, for ``build_keyed_texts`` rows already in ``index``."""
    spark = texts.sparkSession
    prepare_workers(spark)
    # Partition segments by anchor prefix. To avoid skew, segments with a frequent prefix are
    # partitioned by window instead, which spreads them over all tasks and gives the same result.
    top_prefixes = (
        index.frequent.orderBy(desc("count")).limit(MAX_FREQUENT_PREFIXES).toArrow()
    )
    frequent = np.sort(
        flatten_binary_array(top_prefixes["prefix"])[0].view(f"S{index.sampling.depth}")
    )
    match_key_expr = (
        f"coalesce(substring(text, anchor + 1, {index.sampling.depth}), text)"
    )
    partition_key = expr(
        f"IF(text IS NULL, xxhash64(doc, start), xxhash64({match_key_expr}))"
    )

    segment_count_df = index.matches.selectExpr(
        f"sum(ceil((end - start) / {index.sampling.spacing}))"
    )
    duplicate_spans = (
        order_deterministically(
            texts.join(_collect_spans_per_document(index.matches), _DOC_KEY_COLUMNS)
        )
        .mapInArrow(
            partial(_emit_candidate_segments, index.sampling, frequent),
            from_arrow_schema(_SEGMENT_SCHEMA),
        )
        .repartition(
            compute_shard_count(
                spark, segment_count_df.first()[0] or 0, SEGMENTS_PER_SHARD
            ),
            partition_key,
        )
        .mapInArrow(
            partial(_find_duplicate_spans, index.sampling),
            from_arrow_schema(_SPAN_SCHEMA),
        )
    )
    texts_with_spans = texts.join(
        _collect_spans_per_document(duplicate_spans), _DOC_KEY_COLUMNS, "left"
    )
    return texts_with_spans.mapInArrow(
        _remove_spans_from_batches, from_arrow_schema(_RESULT_SCHEMA)
    )


def _collect_spans_per_document(spans: DataFrame) -> DataFrame:
    """Collect each document's spans, packing start into the upper 32 bits and end into the lower."""
    packed_spans_expr = (
        "collect_set(shiftleft(CAST(start AS BIGINT), 32) + end) AS spans"
    )
    return spans.groupBy(_DOC_KEY_COLUMNS).agg(expr(packed_spans_expr))


def _emit_candidate_segments(
    sampler: SuffixSampler, frequent: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the matched segments, dropping the text of duplicates found within the same chunk."""
    for chunk in batch_by_size(
        _extract_segments(sampler, batches), _SEGMENT_BATCH_SIZE
    ):
        unique_segments, duplicates = _deduplicate_segments(pa.concat_tables(chunk))
        prefixes = _get_anchor_prefixes(unique_segments, sampler)
        is_frequent = frequent.searchsorted(prefixes) < frequent.searchsorted(
            prefixes, "right"
        )
        yield from pa.concat_tables(
            [duplicates, unique_segments.filter(~is_frequent)]
        ).to_batches()
        frequent_segments = unique_segments.filter(is_frequent)
        for windows in _iter_window_batches(
            frequent_segments, prefixes[is_frequent], sampler.min_length
        ):
            yield from pa.concat_tables(_deduplicate_segments(windows)).to_batches()


def _extract_segments(
    sampler: SuffixSampler, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.Table]:
    for batch in batches:
        data, offsets = flatten_binary_array(batch["text"])
        base_offsets = offsets[:-1].repeat(batch["spans"].value_lengths().to_numpy())
        span_bounds = np.sort(
            np.divmod(batch["spans"].flatten().to_numpy(), 2**32) + base_offsets
        )
        for anchors in sampler.anchors(data, offsets):
            num_started, num_ended = (
                bounds.searchsorted(anchors.place, "right") for bounds in span_bounds
            )
            row, anchor_pos, first_window, last_window = (
                values[num_started > num_ended] for values in anchors
            )
            start = first_window - offsets[row]
            lengths = last_window - first_window + sampler.min_length
            text = to_binary_array(data[concat_ranges(first_window, lengths)], lengths)
            span_columns = [
                *batch.select(_DOC_KEY_COLUMNS).take(row).columns,
                start,
                start + lengths,
            ]
            yield pa.table(
                [*span_columns, anchor_pos - first_window, text], schema=_SEGMENT_SCHEMA
            )


def _find_duplicate_spans(
    sampler: SuffixSampler, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the spans to remove. All occurrences of a window must be in the same partition."""
    unique_segments = _SEGMENT_SCHEMA.empty_table()
    for chunk in batch_by_size(batches, _SEGMENT_BATCH_SIZE):
        segments = pa.Table.from_batches(chunk).cast(_SEGMENT_SCHEMA)
        candidates = segments.filter(segments["text"].is_valid())
        unique_segments, duplicates = _deduplicate_segments(
            pa.concat_tables([unique_segments, candidates])
        )
        for spans in (segments.filter(segments["text"].is_null()), duplicates):
            yield from spans.select(_SPAN_SCHEMA.names).to_batches()
    anchored = unique_segments.filter(unique_segments["anchor"].is_valid())
    _, group_ids, group_sizes = np.unique(
        _get_anchor_prefixes(anchored, sampler), return_inverse=True, return_counts=True
    )
    shares_prefix = group_sizes[group_ids] > 1
    for windows in _iter_window_batches(
        anchored.filter(shares_prefix), group_ids[shares_prefix], sampler.min_length
    ):
        yield from _deduplicate_segments(windows)[1].select(
            _SPAN_SCHEMA.names
        ).to_batches()


def _deduplicate_segments(segments: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return the first occurrence of each text, and the spans of later ones with null text."""
    codes = segments["text"].combine_chunks().dictionary_encode().indices.to_numpy()
    doc, variant, start = (
        segments[name].to_numpy() for name in (*_DOC_KEY_COLUMNS, "start")
    )
    position_key = (variant.astype(np.int64) << 32) + start
    order = np.lexsort((position_key, doc, codes))
    first_indices = order[np.diff(codes[order], prepend=-1) > 0]
    is_duplicate = (doc != doc[first_indices][codes]) | (
        position_key != position_key[first_indices][codes]
    )
    spans = _merge_adjacent_spans(
        segments.select(_SPAN_SCHEMA.names).filter(is_duplicate)
    )
    null_columns = [pa.nulls(len(spans), pa.int32()), pa.nulls(len(spans), pa.binary())]
    return segments.take(first_indices), pa.table(
        [*spans.columns, *null_columns], schema=_SEGMENT_SCHEMA
    )


def _merge_adjacent_spans(spans: pa.Table) -> pa.Table:
    """Merge consecutive rows of a document where each span extends the previous one with no gap."""
    if not len(spans):
        return spans
    doc, variant, start, end = (column.to_numpy() for column in spans.columns)
    extends_previous = (
        (start[:-1] <= start[1:]) & (start[1:] <= end[:-1]) & (end[:-1] <= end[1:])
    )
    is_boundary = ~extends_previous | (np.diff(doc) != 0) | (np.diff(variant) != 0)
    run_starts = spans.drop_columns("end").filter(np.append(True, is_boundary))
    return run_starts.append_column("end", [end[np.append(is_boundary, True)]])


def _get_anchor_prefixes(segments: pa.Table, sampler: SuffixSampler) -> np.ndarray:
    data, offsets = flatten_binary_array(segments["text"])
    padded = data if len(data) else np.zeros(sampler.depth, np.uint8)
    return sampler.prefixes(padded, offsets[:-1] + segments["anchor"].to_numpy())


def _iter_window_batches(
    segments: pa.Table, group_keys: np.ndarray, window_size: int
) -> Iterator[pa.Table]:
    """Yield every sliding window of the segments, in batches that never split a group."""
    order = np.argsort(group_keys, kind="stable")
    segments = segments.take(order)
    group_keys = group_keys[order]
    data, offsets = flatten_binary_array(segments["text"])
    segment_starts = segments["start"].to_numpy()
    window_counts = np.diff(offsets) - window_size + 1
    batch_ids = (window_counts.cumsum() - window_counts)[
        group_keys.searchsorted(group_keys)
    ] // _WINDOW_BATCH_SIZE
    for low, high in pairwise(
        [*np.unique(batch_ids, return_index=True)[1], len(segments)]
    ):
        row = np.arange(low, high).repeat(window_counts[low:high])
        shift = concat_ranges(np.zeros(high - low, np.int64), window_counts[low:high])
        start = segment_starts[row] + shift
        window_bytes = sliding_window_view(data, window_size)[offsets[row] + shift]
        text = to_binary_array(window_bytes, np.full(len(row), window_size))
        key_columns = segments.select(_DOC_KEY_COLUMNS).take(row).columns
        null_anchors = pa.nulls(len(row), pa.int32())
        yield pa.table(
            [*key_columns, start, start + window_size, null_anchors, text],
            schema=_SEGMENT_SCHEMA,
        )


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), _TEXT_BATCH_SIZE):
            chunk = batch.slice(offset, _TEXT_BATCH_SIZE)
            results = map(
                _remove_spans_from_text,
                chunk["text"].to_pylist(),
                chunk["spans"].to_pylist(),
            )
            yield pa.record_batch(
                [chunk["doc_id"], *zip(*results)], schema=_RESULT_SCHEMA
            )


def _remove_spans_from_text(
    text: bytes, spans: list[int] | None
) -> tuple[bytes, list[tuple[int, int]]]:
    kept_parts, merged_spans, cursor = [], [], 0
    for span in sorted(spans or ()):
        start, end = divmod(span, 2**32)
        if merged_spans and start <= cursor:
            start = merged_spans.pop()[0]
        else:
            kept_parts.append(text[cursor:start])
        cursor = max(cursor, end)
        merged_spans.append((start, cursor))
    return b"".join([*kept_parts, text[cursor:]]), merged_spans
