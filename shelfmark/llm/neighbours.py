"""Approximate nearest neighbour search by inner product, using one robust-pruned graph per shard.

Vectors are hash-partitioned into shards so that duplicates and dense clusters spread evenly. Each
query block searches every shard, candidates are scored exactly, and Spark selects the global top k.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from shelfmark.llm.proximity_graph import beam_search, build_graph
from shelfmark.llm.tasks import to_list_array, to_matrix, prepare_workers, concat_ranges
from shelfmark.operators.frames import repartition_for_fanout
from shelfmark.operators.joins import broadcast_if_small, skew_join
from shelfmark.operators.ordering import top_k_per_group
from shelfmark.scratch import save

ROWS_PER_SHARD = 10_000
QUERIES_PER_BLOCK = 4_000

_SHARD_KEY = ["dimensions", "band", "part"]
_INDEX_SCHEMA = (
    "dimensions INT, band INT, part BIGINT, node BIGINT, vec_ids ARRAY<BIGINT>, "
    "vector ARRAY<DOUBLE>, neighbours ARRAY<INT>"
)
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_SCORING_BATCH_SIZE = 256


def build_index(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    *,
    degree: int = 32,
    beam: int = 64,
    alpha: float = 1.2,
    shard_rows: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Build a sharded graph index with one row per ``node``, holding its ids and ``neighbours``.

    Rows are dropped if the id is null, or the vector is null, empty, zero or has a null or
    non-finite component. Rows are deduplicated, and identical vectors in a shard share a node. Each
    shard holds about ``shard_rows`` vectors of the same dimension and norm ``band``, because a few
    large-norm vectors would otherwise make the small-norm ones indistinguishable. Search cost is
    proportional to the number of shards, so make them as large as task memory allows.
    """
    prepare_workers(vectors.sparkSession)
    norm_expr = "aggregate(vector, 0D, (so_far, x) -> hypot(so_far, x))"
    band_expr = f"CAST(round(log(4, least({norm_expr}, 1e308))) AS INT) AS band"
    valid_vectors = save(
        _select_valid_vectors(vectors, id_col, vector_col).selectExpr("*", band_expr)
    )
    sharded = _assign_hash_partitions(
        valid_vectors,
        _count_partitions(valid_vectors, ["dimensions", "band"], shard_rows),
        "part",
    )

    def build(shard: pa.Table) -> pa.Table:
        return _build_shard(shard, degree, beam, alpha)

    return save(
        repartition_for_fanout(sharded, *_SHARD_KEY)
        .groupBy(_SHARD_KEY)
        .applyInArrow(build, _INDEX_SCHEMA)
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    *,
    beam: int = 128,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return each query's approximate top ``k`` by inner product as ``(query_id, rank, vec_id, score)``.

    Scores use double precision, and ties are broken by the smaller id. Results exclude the query's
    own id and vectors of a different dimension. A query or index id with multiple vectors is listed
    once, with its best score. Queries that ``build_index`` would drop return no rows, as does an
    empty index. Shards with at most ``beam`` nodes are searched exhaustively.
    """
    prepare_workers(index.sparkSession)
    valid_queries = save(_select_valid_vectors(queries, id_col, vector_col))
    block_counts = _count_partitions(valid_queries, ["dimensions"], block_queries)
    shards = broadcast_if_small(save(index.select(_SHARD_KEY).distinct()))
    replicated_queries = skew_join(
        _assign_hash_partitions(valid_queries, block_counts, "block"),
        shards,
        ["dimensions"],
    )
    replicated_index = skew_join(index, block_counts, ["dimensions"]).selectExpr(
        *index.columns, "explode(sequence(0L, count - 1)) AS block"
    )
    cogroup_keys = [*_SHARD_KEY, "block"]

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, k, max(beam, k + 1))

    candidates = (
        repartition_for_fanout(replicated_index, *cogroup_keys)
        .groupBy(cogroup_keys)
        .cogroup(
            repartition_for_fanout(replicated_queries, *cogroup_keys).groupBy(
                cogroup_keys
            )
        )
        .applyInArrow(search, "query_id BIGINT, vec_id BIGINT, score DOUBLE")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    top_k = top_k_per_group(candidates, ["query_id"], "score DESC, vec_id", k)
    return top_k.selectExpr("query_id", "pos AS rank", "vec_id", "score")


def _select_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    return (
        vectors.select(
            col(id_col).cast("long").alias("vec_id"),
            col(vector_col).cast("array<double>").alias("vector"),
        )
        .filter("vec_id IS NOT NULL AND exists(vector, x -> x != 0)")
        .filter("forall(vector, x -> abs(x) < double('Infinity'))")
        .distinct()
        .selectExpr("*", "size(vector) AS dimensions")
    )


def _count_partitions(
    df: DataFrame, keys: list[str], rows_per_partition: int
) -> DataFrame:
    """Return the ``count`` of partitions each key needs at ``rows_per_partition`` rows each."""
    partition_counts = df.groupBy(keys).agg(
        expr(f"ceil(count(*) / {rows_per_partition:d}) AS count")
    )
    return broadcast_if_small(save(partition_counts))


def _assign_hash_partitions(
    df: DataFrame, partition_counts: DataFrame, output_col: str
) -> DataFrame:
    return skew_join(df, partition_counts, partition_counts.columns[:-1]).selectExpr(
        *df.columns, f"pmod(xxhash64(vec_id, vector), count) AS {output_col}"
    )


def _build_shard(shard: pa.Table, degree: int, beam: int, alpha: float) -> pa.Table:
    ids = shard["vec_id"].to_numpy()
    vectors = _to_matrix(shard)
    unique_vectors, inverse, counts = np.unique(
        vectors, axis=0, return_inverse=True, return_counts=True
    )
    offsets = np.concatenate([[0], counts.cumsum()]).astype(np.int32)
    ids_by_vector = pa.ListArray.from_arrays(offsets, ids[np.lexsort((ids, inverse))])
    order = np.random.default_rng(0).permutation(len(unique_vectors))
    graph = build_graph(
        _project_to_unit_sphere(unique_vectors[order]), degree, beam, alpha
    )
    return pa.table(
        {
            **{key: shard[key][: len(order)] for key in _SHARD_KEY},
            "node": np.arange(len(order)),
            "vec_ids": ids_by_vector.take(order),
            "vector": to_list_array(unique_vectors[order]),
            "neighbours": to_list_array(graph),
        }
    )


def _search_shard(shard: pa.Table, block: pa.Table, k: int, beam: int) -> pa.Table:
    if not len(shard) or not len(block):
        return _RESULT_SCHEMA.empty_table()
    shard = shard.sort_by("node")
    vectors = _to_matrix(shard)
    ids_by_node = shard["vec_ids"].combine_chunks()
    points = _project_to_unit_sphere(vectors)
    graph = to_matrix(shard["neighbours"], len(shard["neighbours"][0]))
    results = []
    for start in range(0, len(block), _SCORING_BATCH_SIZE):
        batch = block.slice(start, _SCORING_BATCH_SIZE)
        queries = _to_matrix(batch)
        beams = beam_search(points, graph, _normalise_queries(queries), beam)
        query_idx, beam_idx = np.nonzero(beams >= 0)
        node_idx = beams[query_idx, beam_idx]
        # Sum one dimension at a time so that identical vectors get identical scores in every shard.
        scores = sum(
            query_dim[query_idx] * vector_dim[node_idx]
            for query_dim, vector_dim in zip(queries.T, vectors.T)
        )
        results.append(
            _select_top_k(
                batch["vec_id"].to_numpy(), query_idx, ids_by_node, node_idx, scores, k
            )
        )
    return pa.concat_tables(results)


def _select_top_k(
    query_ids: np.ndarray,
    query_idx: np.ndarray,
    ids_by_node: pa.ListArray,
    node_idx: np.ndarray,
    scores: np.ndarray,
    k: int,
) -> pa.Table:
    """Expand scored nodes into each query's top ``k`` ids. A node's ids are ascending and share a score."""
    offsets = ids_by_node.offsets.to_numpy()
    counts = np.minimum(np.diff(offsets)[node_idx], k + 1)
    ids = ids_by_node.values.to_numpy()[concat_ranges(offsets[node_idx], counts)]
    query_idx = query_idx.repeat(counts)
    scores = scores.repeat(counts)
    order = np.lexsort((-scores, ids, query_idx))
    is_first = np.append(
        True, (np.diff(query_idx[order]) != 0) | (np.diff(ids[order]) != 0)
    )
    order = order[is_first & (ids != query_ids[query_idx])[order]]
    order = order[np.lexsort((-scores[order], query_idx[order]))]
    top_k = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
    return pa.table(
        [query_ids[query_idx[top_k]], ids[top_k], scores[top_k]], schema=_RESULT_SCHEMA
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    return to_matrix(table["vector"], table["dimensions"][0].as_py())


def _project_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    """Add a dimension that makes every norm 1, so the nearest point has the largest inner product."""
    scaled = vectors / np.abs(vectors).max()
    scaled /= np.linalg.norm(scaled, axis=1).max()
    extra_dim = np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))
    return np.column_stack([scaled, extra_dim]).astype(np.float32)


def _normalise_queries(queries: np.ndarray) -> np.ndarray:
    """Scale queries to unit norm and zero-pad the dimension added by ``_project_to_unit_sphere``."""
    scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
    scaled /= np.linalg.norm(scaled, axis=1, keepdims=True)
    return np.pad(scaled, ((0, 0), (0, 1))).astype(np.float32)
