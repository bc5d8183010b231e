"""Batched construction and search of one shard's Vamana graph (Subramanya et al., 2019).

Points and queries are unit vectors. The metric is cosine distance (one minus the inner product),
which is half the squared Euclidean distance. A graph is stored as an adjacency list matrix with one
row of neighbours per node; unused slots are padded with self-loops.
"""

from __future__ import annotations

import numpy as np

from shelfmark.llm.tasks import concat_ranges

NUM_ENTRY_NODES = 64

_EXPANSIONS_PER_STEP = 8
_BATCH_SIZE = 256
_MAX_VISITED_FLAGS = 2**25
# A beam entry packs the distance, node id and expanded flag into one sortable int64.
_EMPTY_ENTRY = np.iinfo(np.int64).max


def build_graph(
    points: np.ndarray, max_degree: int, beam_width: int, alpha: float
) -> np.ndarray:
    """Build the graph by inserting points in batches that double in size up to ``_BATCH_SIZE``.

    The points should be shuffled. A beam search of the partial graph finds candidate neighbours for
    each point, which are pruned to at most ``max_degree``. Reverse edges are then added, and nodes
    that exceed 1.5 times ``max_degree`` are pruned again. Finally, each node gets an edge to the
    next one, which guarantees that every node is reachable.
    """
    nodes = np.arange(len(points), dtype=np.int32)
    graph = np.repeat(nodes[:, None], max_degree + max_degree // 2, axis=1)
    num_inserted = 1
    while num_inserted < len(points):
        new_nodes = nodes[num_inserted : num_inserted + min(num_inserted, _BATCH_SIZE)]
        candidates = beam_search(
            points, graph[:num_inserted], points[new_nodes], beam_width
        )
        graph[new_nodes, :max_degree] = robust_prune(
            points, new_nodes, candidates, max_degree, alpha
        )
        _add_reverse_edges(points, graph, new_nodes, max_degree, alpha)
        num_inserted += len(new_nodes)
    return np.column_stack([graph, np.roll(nodes, -1)])


def beam_search(
    points: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return the ``beam_width`` nearest nodes found per query, nearest first and padded with -1."""
    batch_size = max(min(_BATCH_SIZE, _MAX_VISITED_FLAGS // len(graph)), 1)
    batches = (
        queries[start : start + batch_size]
        for start in range(0, len(queries), batch_size)
    )
    return np.concatenate(
        [_search_batch(points, graph, batch, beam_width) for batch in batches]
    )


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    max_degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``max_degree`` neighbours for each node from its candidates.

    Each iteration selects the nearest remaining candidate and discards those that are at least
    ``alpha`` times closer to it than to the node, in Euclidean distance.
    """
    rows = np.arange(len(nodes))
    vectors = points[candidates]
    distances = np.maximum(1 - np.einsum("nd,ncd->nc", points[nodes], vectors), 0)
    distances[(candidates < 0) | (candidates == nodes[:, None])] = np.inf
    scaled_pair_distances = alpha**2 * (1 - vectors @ vectors.transpose(0, 2, 1))
    neighbours = np.empty((len(nodes), max_degree), np.int32)
    for slot in range(max_degree):
        nearest = distances.argmin(axis=1)
        has_candidate = distances[rows, nearest] < np.inf
        neighbours[:, slot] = np.where(has_candidate, candidates[rows, nearest], nodes)
        distances[scaled_pair_distances[rows, nearest] <= distances] = np.inf
        distances[rows, nearest] = np.inf
    return neighbours


def _search_batch(
    points: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    num_nodes, num_queries = len(graph), len(queries)
    visited = np.zeros(num_queries * num_nodes, bool)
    entries = np.full((num_queries, beam_width), _EMPTY_ENTRY)
    frontier = (
        np.arange(num_queries)[:, None] * num_nodes
        + np.arange(min(num_nodes, NUM_ENTRY_NODES))
    ).ravel()
    while len(frontier):
        frontier = np.sort(frontier[~visited[frontier]])
        frontier = frontier[np.diff(frontier, prepend=-1) > 0]
        visited[frontier] = True
        query_ids, node_ids = np.divmod(frontier, num_nodes)
        similarities = np.einsum(
            "vd,vd->v", queries.take(query_ids, axis=0), points.take(node_ids, axis=0)
        )
        distance_bits = np.maximum(1 - similarities, 0).view(np.int32).astype(np.int64)
        new_entries = _to_padded_matrix(
            query_ids, distance_bits << 32 | node_ids << 1, num_queries, _EMPTY_ENTRY
        )
        entries = np.sort(np.hstack([entries, new_entries]), axis=1)[:, :beam_width]
        unexpanded = entries & 1 == 0
        query_ids, slots = np.nonzero(
            unexpanded & (unexpanded.cumsum(axis=1) <= _EXPANSIONS_PER_STEP)
        )
        entries[query_ids, slots] |= 1
        frontier = (
            query_ids[:, None] * num_nodes
            + graph[_decode_node_id(entries[query_ids, slots])]
        ).ravel()
    return np.where(entries == _EMPTY_ENTRY, -1, _decode_node_id(entries))


def _add_reverse_edges(
    points: np.ndarray,
    graph: np.ndarray,
    new_nodes: np.ndarray,
    max_degree: int,
    alpha: float,
) -> None:
    rows, slots = np.nonzero(graph[new_nodes] != new_nodes[:, None])
    order = np.argsort(graph[new_nodes[rows], slots], kind="stable")
    sources = new_nodes[rows[order]]
    slots = slots[order]
    targets, target_rows = np.unique(graph[sources, slots], return_inverse=True)
    existing = np.where(graph[targets] == targets[:, None], -1, graph[targets])
    merged = np.hstack(
        [existing, _to_padded_matrix(target_rows, sources, len(targets), -1)]
    )
    merged = np.sort(merged, axis=1)[:, ::-1]
    capacity = graph.shape[1]
    degrees = (merged >= 0).sum(axis=1)
    graph[targets] = np.where(
        merged[:, :capacity] < 0, targets[:, None], merged[:, :capacity]
    )
    overflow_rows = np.argsort(degrees, kind="stable")[
        np.count_nonzero(degrees <= capacity) :
    ]
    for start in range(0, len(overflow_rows), _BATCH_SIZE // 4):
        batch = overflow_rows[start : start + _BATCH_SIZE // 4]
        nodes = targets[batch]
        candidates = merged[batch, : degrees[batch[-1]]]
        graph[nodes] = nodes[:, None]
        graph[nodes, :max_degree] = robust_prune(
            points, nodes, candidates, max_degree, alpha
        )


def _to_padded_matrix(
    rows: np.ndarray, values: np.ndarray, num_rows: int, fill_value: int
) -> np.ndarray:
    """Scatter ``values`` into a padded matrix by row index. ``rows`` must be sorted."""
    counts = np.bincount(rows, minlength=num_rows)
    matrix = np.full((num_rows, counts.max()), fill_value, values.dtype)
    matrix[rows, concat_ranges(np.zeros_like(counts), counts)] = values
    return matrix


def _decode_node_id(entries: np.ndarray) -> np.ndarray:
    return (entries & 0xFFFFFFFF) >> 1
