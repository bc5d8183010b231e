import zlib

import numpy as np
import pytest

from shelfmark.llm import queries, random_indexing
from shelfmark.llm.network import fit_temperature, fit_network, sigmoid
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    build_edge_case_tables,
    read_stored_rows,
    write_corpus,
)


def is_held_out(doc_id) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_predicts_held_out_labels(spark, sample_dir):
    labels = dict(read_stored_rows(sample_dir, "labels"))
    rows = queries.quality_scores(spark, sample_dir).collect()

    assert len(rows) == len(read_stored_rows(sample_dir, "documents"))
    assert all(row.held_out == is_held_out(row.doc_id) for row in rows)
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) > 0.98
    )
    assert (
        np.mean([(row.score - labels[row.doc_id]) ** 2 for row in held_out_rows]) < 0.01
    )


def test_scores_edge_case_rows_without_held_out_label_leakage(
    spark, odd_corpus, tmp_path
):
    tables = build_edge_case_tables()
    flipped_labels = [
        (n, int(not label) if is_held_out(n) else label)
        for n, label in tables["labels"]
    ]
    modified_corpus = write_corpus(
        tmp_path, documents=tables["documents"][::-1], labels=flipped_labels
    )

    rows = collect_sorted_rows(queries.quality_scores(spark, odd_corpus))

    assert (
        flipped_labels != tables["labels"]
        and collect_sorted_rows(queries.quality_scores(spark, modified_corpus)) == rows
    )
    assert len(rows) == len(tables["documents"]) and all(
        0 <= row[2] <= 1 for row in rows
    )
    predictions = {doc_id: prediction for doc_id, _, _, prediction in rows}
    assert [predictions[n] for n in (*range(150, 160), *range(224, 230))] == [
        1
    ] * 10 + [0] * 6


def test_empty_table_returns_no_rows(spark, empty_corpus):
    assert queries.quality_scores(spark, empty_corpus).collect() == []


def test_context_vectors_sum_neighbouring_words_within_each_document(spark):
    docs_df = make_df(
        spark,
        DOCS_SCHEMA,
        [(1, "red fox runs"), (2, "red dog runs"), (3, None), (4, "alone")],
    )
    context_vectors = random_indexing.build_context_vectors(docs_df)

    red, fox, dog, runs, alone = random_indexing.hash_words(b"red fox dog runs alone")
    neighbour_sum = random_indexing.index_vectors(random_indexing.CONTEXT_DIMENSIONS)[
        [red, runs]
    ].sum(0)
    assert np.allclose(
        context_vectors[[fox, dog]], neighbour_sum / np.linalg.norm(neighbour_sum)
    )
    assert not context_vectors[alone].any()


def test_network_learns_noisy_xor_with_calibrated_probabilities():
    rng = np.random.default_rng(1)
    inputs = rng.choice([-1.0, 1.0], (4_000, 2)) + rng.normal(0, 0.1, (4_000, 2))
    true_labels = inputs.prod(axis=1) > 0
    network = fit_network(inputs, 1.0 * (true_labels ^ (rng.random(4_000) < 0.1)), [2])
    assert (
        np.abs(network.probabilities(inputs) - np.where(true_labels, 0.9, 0.1)).mean()
        < 0.04
    )


def test_temperature_scaling_corrects_overconfidence():
    logits = np.linspace(-4, 4, 99)
    assert fit_temperature(3 * logits, sigmoid(logits)) == pytest.approx(3, rel=0.03)


@pytest.mark.parametrize(
    "labels, expected", [([], 0.5), ([1, 1, 1], 0.8), ([0], 1 / 3)]
)
def test_empty_or_single_class_labels_yield_constant_probability(labels, expected):
    network = fit_network(np.ones((len(labels), 2)), np.array(labels), [2])
    assert network.probabilities(np.array([5.0, -5.0])) == pytest.approx(expected)
