"""In-memory union-find over the edges within a single task."""

from __future__ import annotations

from collections.abc import Hashable, Iterable

import pyarrow as pa


def build_spanning_forest(
    edges: Iterable[tuple[Hashable, Hashable]],
) -> tuple[list[int], dict]:
    """Build a spanning forest by adding edges in order, skipping any that would create a cycle.

    Returns the indices of the added edges and a mapping from each node to the smallest node in its component.
    """
    parent: dict = {}

    def find_root(node: Hashable) -> Hashable:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    edge_indices = []
    for index, (u, v) in enumerate(edges):
        min_root, max_root = sorted((find_root(u), find_root(v)))
        if min_root != max_root:
            parent[max_root] = min_root
            edge_indices.append(index)
    return edge_indices, {node: find_root(node) for node in parent}


def stars(edges: pa.Table) -> pa.Table:
    """Convert each connected component to a star graph, with an edge from every node to the smallest node."""
    _, root_by_node = build_spanning_forest(
        zip(edges["source"].to_pylist(), edges["target"].to_pylist())
    )
    return pa.table(
        {"source": list(root_by_node), "target": list(root_by_node.values())},
        edges.schema,
    )


def cheapest_forest(edges: pa.Table) -> pa.Table:
    """Return the edges of the minimum spanning forest. ``cost`` is a struct, compared lexicographically."""
    costs = [tuple(cost.values()) for cost in edges["cost"].to_pylist()]
    return drop_cycle_edges(
        edges.take(sorted(range(len(costs)), key=costs.__getitem__)), "source", "target"
    )


def drop_cycle_edges(edges: pa.Table, source: str, target: str) -> pa.Table:
    """Drop edges whose endpoints are already connected by earlier edges."""
    edge_indices, _ = build_spanning_forest(
        zip(edges[source].to_pylist(), edges[target].to_pylist())
    )
    return edges.take(pa.array(edge_indices, pa.int64()))
