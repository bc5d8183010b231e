from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql.functions import col

from shelfmark.llm import queries
from shelfmark.llm.mixing import mix_sources, replicate_rows
from tests.helpers import assert_same_rows, make_df, collect_sorted_rows
from tests.llm.corpus import read_stored_rows

DOC_SIZES_SCHEMA = "doc_id BIGINT, source STRING, words BIGINT"


def compute_reference_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle([5, 2, 1])))
    targets = {}
    while weights:
        budget_per_weight = (1.5 * sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if budget_per_weight * weights[source] > 2 * sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(
                budget_per_weight * weights.pop(source), 2.0 * sizes[source]
            )
    return targets


def test_sampled_size_per_source_is_within_half_a_document_of_target(spark, corpus):
    docs = [
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, source in read_stored_rows(corpus, "documents")
    ]
    sizes = Counter()
    for _, size, source in docs:
        sizes[source] += size
    targets = compute_reference_targets(sizes)

    rows = queries.source_mix(spark, corpus).collect()

    expected = [
        (doc_id, size, sizes[source], targets[source]) for doc_id, size, source in docs
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    by_source = defaultdict(list)
    for row in rows:
        assert row.taken in (0, row.size, 2 * row.size)
        by_source[row.source_size, row.target].append(row)
    for (_, target), source_rows in by_source.items():
        deviation = sum(row.taken for row in source_rows) - target
        assert abs(deviation) <= max(row.size for row in source_rows) / 2 + 1e-6


def test_rounding_is_unbiased_and_independent_of_partitioning(spark):
    # Skewed input: a single doc_id accounts for a third of all rows.
    docs = make_df(
        spark,
        DOC_SIZES_SCHEMA,
        [(n if n % 3 else 0, "s", 10 ** (n % 3)) for n in range(9_000)],
    )

    def mix_and_collect(df):
        mixed_df = mix_sources(df, col("words"), [1], budget=0.3, fan_in=24)
        return collect_sorted_rows(mixed_df, "row.doc_id", "size", "copies")

    rows = mix_and_collect(docs)
    assert mix_and_collect(docs.repartition(5)) == rows
    assert abs(sum(size * copies for _, size, copies in rows) - 0.3 * 333_000) <= 50
    for doc_size in (1, 10, 100):
        sampled_count = sum(copies for _, size, copies in rows if size == doc_size)
        assert sampled_count / 3_000 == pytest.approx(0.3, abs=0.03)


def test_accepts_weights_as_dataframe(spark):
    docs = make_df(
        spark,
        DOC_SIZES_SCHEMA,
        [(1, "a", 4), (2, None, 4), (3, "unlisted", 8), (4, "a", None)],
    )
    weights = make_df(
        spark, "source STRING, weight DOUBLE", [("a", 9.0), (None, 1.0), ("gone", 5.0)]
    )
    mixed_df = mix_sources(docs, col("words"), weights, max_copies=3)
    assert collect_sorted_rows(replicate_rows(mixed_df)) == [(1, "a", 4)] * 3 + [
        (2, None, 4)
    ]
