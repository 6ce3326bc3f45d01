"""Brute-force reference implementations of graph and vector computations, used to verify job results."""

from collections import Counter, deque
from collections.abc import Iterable

import numpy as np

from knotwork.jobs.definitions import load_sql
from tests.support.tables import read_export, run_sql


def build_neighbor_sets(
    edges: Iterable[dict], node_ids: Iterable[str] | None = None
) -> dict[str, set[str]]:
    """Build undirected adjacency sets without self-loops, restricted to `node_ids` if given."""
    neighbors = {node: set() for node in node_ids or ()}
    for edge in edges:
        source = edge["source_id"]
        target = edge["target_id"]
        if source != target and (
            node_ids is None or (source in neighbors and target in neighbors)
        ):
            neighbors.setdefault(source, set()).add(target)
            neighbors.setdefault(target, set()).add(source)
    return neighbors


def read_node_ids(export_dir: str) -> list[str]:
    return [node["id"] for node in read_export(export_dir, "graph_nodes")]


def read_node_neighbors(export_dir: str) -> dict[str, set[str]]:
    return build_neighbor_sets(
        read_export(export_dir, "graph_edges"), read_node_ids(export_dir)
    )


def bfs_distances(
    neighbors: dict[str, set[str]], start: str, max_hops: int
) -> dict[str, int]:
    """Return the hop count to each node within `max_hops` of `start`, nearest first."""
    distances, queue = {start: 0}, deque([start])
    while queue and distances[node := queue.popleft()] < max_hops:
        for neighbor in neighbors.get(node, ()):
            if neighbor not in distances:
                distances[neighbor] = distances[node] + 1
                queue.append(neighbor)
    return distances


def modularity(neighbors: dict[str, set[str]], labels: dict[str, str]) -> float:
    arcs = [
        (node, neighbor)
        for node, adjacent in neighbors.items()
        for neighbor in adjacent
    ]
    volumes = Counter(labels[node] for node, _ in arcs)
    internal_arc_count = sum(
        labels[node] == labels[neighbor] for node, neighbor in arcs
    )
    return internal_arc_count / len(arcs) - sum(
        (volume / len(arcs)) ** 2 for volume in volumes.values()
    )


def l2_normalize(vectors) -> np.ndarray:
    matrix = np.array(vectors, dtype=float)
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def read_node_vectors(export_dir: str) -> tuple[list[str], np.ndarray]:
    """Return the sorted ids and matching unit vectors of nodes with an embedding from the current model."""
    sql = f"FROM ({load_sql('current_vectors')}) WHERE node_id IN (SELECT id FROM graph_nodes) ORDER BY node_id"
    table = run_sql(export_dir, sql)
    return table["node_id"].to_pylist(), l2_normalize(table["embedding"].to_pylist())
