"""In-memory reference implementations for testing the distributed graph algorithms."""

from collections import defaultdict


def build_adjacency(edges) -> dict[int, set[int]]:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    return adjacency


def shortest_distances(start: int, adjacency: dict[int, set[int]]) -> dict[int, int]:
    """Return the hop count from ``start`` to each reachable node, using breadth-first search."""
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbor in adjacency.get(node, ()):
            if neighbor not in distances:
                distances[neighbor] = distances[node] + 1
                queue.append(neighbor)
    return distances


def strongly_connected_sets(edges) -> set[frozenset]:
    """Return the strongly connected components with at least two nodes."""
    forward = build_adjacency(edges)
    backward = build_adjacency(edge[::-1] for edge in edges)
    components = set()
    unvisited = set(forward) & set(backward)
    while unvisited:
        node = unvisited.pop()
        component = frozenset(
            shortest_distances(node, forward).keys()
            & shortest_distances(node, backward).keys()
        )
        unvisited -= component
        components.add(component)
    return {component for component in components if len(component) > 1}


def connected_sets(edges) -> set[frozenset]:
    return strongly_connected_sets([*edges, *(edge[::-1] for edge in edges)])


def group_by_label(node_labels) -> set[frozenset]:
    """Group nodes by label and return the groups with at least two nodes."""
    nodes = [node for node, _ in node_labels]
    assert len(nodes) == len(set(nodes)), "a node has several labels"
    groups = build_adjacency((label, node) for node, label in node_labels)
    return {frozenset(group) for group in groups.values() if len(group) > 1}
