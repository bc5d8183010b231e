import math

import numpy as np
import pyarrow as pa
import pytest

from shelfmark.llm import queries
from shelfmark.llm.neighbours import build_index, search_index
from shelfmark.llm.proximity_graph import robust_prune
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import read_stored_rows


def brute_force_neighbours(rows) -> list[tuple]:
    valid_vectors = {
        vec_id: vector
        for vec_id, vector in rows
        if vec_id is not None and vector and None not in vector
        if any(vector) and all(map(math.isfinite, vector))
    }
    neighbours = []
    for query_id in sorted(vec_id for vec_id in valid_vectors if vec_id % 20 == 0):
        query = np.array(valid_vectors[query_id])
        scored = sorted(
            (-float(np.cumsum(query * vector)[-1]), vec_id)
            for vec_id, vector in valid_vectors.items()
            if vec_id != query_id and len(vector) == len(query)
        )
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:20], 1)
        ]
    return neighbours


@pytest.mark.parametrize("name", ["odd_corpus", "empty_corpus"])
def test_small_tables_match_brute_force(spark, request, name):
    data_dir = request.getfixturevalue(name)
    expected = brute_force_neighbours(read_stored_rows(data_dir, "embeddings"))
    assert collect_sorted_rows(queries.nearest_neighbours(spark, data_dir)) == expected


def test_recall_and_scores_on_sample_data(spark, sample_dir):
    exact_neighbours = brute_force_neighbours(
        read_stored_rows(sample_dir, "embeddings")
    )
    expected = {
        (query_id, vec_id, score) for query_id, _, vec_id, score in exact_neighbours
    }
    actual = collect_sorted_rows(
        queries.nearest_neighbours(spark, sample_dir), "query_id", "vec_id", "score"
    )
    assert len(actual) == len(expected) and len(expected & set(actual)) > 0.97 * len(
        expected
    )


def test_recall_across_shards_with_dense_cluster_and_varying_norms(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(6_000, 32)) * rng.lognormal(0, 0.3, (6_000, 1))
    vectors[::3] = vectors[0] + rng.normal(0, 0.05, (2_000, 32))
    embeddings_df = spark.createDataFrame(
        pa.table({"vec_id": range(6_000), "embedding": vectors.tolist()})
    )

    index = build_index(embeddings_df, shard_rows=2_500)
    result_df = search_index(
        index, embeddings_df.filter("vec_id % 20 = 0"), 20, block_queries=200
    )

    assert collect_sorted_rows(index, "explode(vec_ids)") == [
        (n,) for n in range(6_000)
    ]
    scores = vectors[::20] @ vectors.T
    scores[np.arange(300), np.arange(300) * 20] = -np.inf
    nearest = np.argsort(-scores)[:, :20]
    expected = {
        (20 * n, neighbour_id) for n, row in enumerate(nearest) for neighbour_id in row
    }
    assert len(
        expected & set(collect_sorted_rows(result_df, "query_id", "vec_id"))
    ) > 0.95 * len(expected)


@pytest.mark.parametrize("alpha, expected", [(1.2, [1, 3, 0]), (20, [1, 2, 3])])
def test_robust_prune_drops_occluded_neighbour(alpha, expected):
    angles = np.array([0.0, 0.10, 0.11, -0.3])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    neighbours = robust_prune(
        points, np.array([0]), np.array([[3, 2, 1, 0, -1]]), 3, alpha
    )
    assert neighbours.tolist() == [expected]
