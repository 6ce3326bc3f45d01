"""Validate approximate and heuristic graph jobs against exact computations and simple baselines."""

import math
import re
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from knotwork.jobs.analytics import importance
from knotwork.jobs.embeddings.models import structural_embeddings
from knotwork.learning import links
from knotwork.operators.simple_graph import SimpleGraph
from knotwork.sources.exports import Exports
from knotwork.stores import EmbeddingStore
from tests.support.brute_force import (
    bfs_distances,
    build_neighbor_sets,
    read_node_neighbors,
)
from tests.support.session import get_query_plan
from tests.support.tables import read_export, collect_sorted_tuples, write_exports


def exact_betweenness(
    neighbors: dict[str, set[str]], max_hops: int
) -> dict[str, float]:
    betweenness = dict.fromkeys(neighbors, 0.0)
    for source in neighbors:
        hops = bfs_distances(neighbors, source, max_hops)
        predecessors = {
            node: [n for n in neighbors[node] if hops.get(n) == hops[node] - 1]
            for node in hops
        }
        path_counts, dependency = {}, defaultdict(float)
        for node in hops:
            path_counts[node] = (
                sum(path_counts[predecessor] for predecessor in predecessors[node]) or 1
            )
        for node in reversed(hops):
            for predecessor in predecessors[node]:
                dependency[predecessor] += (
                    path_counts[predecessor]
                    / path_counts[node]
                    * (1 + dependency[node])
                )
            betweenness[node] += dependency[node] / 2 if node != source else 0
    return betweenness


def test_betweenness_from_all_sources_is_exact(spark, awkward_dir):
    estimates = importance.bridge_node_estimates(spark, awkward_dir, tolerance=0)
    exact = exact_betweenness(read_node_neighbors(awkward_dir), 20)
    assert dict(
        collect_sorted_tuples(estimates, "node_id", "betweenness")
    ) == pytest.approx(exact)


@cache
def betweenness_in(folder: str) -> dict[str, float]:
    return exact_betweenness(read_node_neighbors(folder), 20)


def test_link_prediction_covers_nodes_linked_only_to_a_hub(spark, tmp_path):
    leaves = [f"leaf{i}" for i in range(150)]
    nodes = [{"id": node, "name": node, "type": "topic"} for node in ("hub", *leaves)]
    edges = [
        {"id": leaf, "source_id": leaf, "target_id": "hub", "type": "about"}
        for leaf in leaves
    ]
    predictions = importance.link_prediction(
        spark, write_exports(tmp_path, graph_nodes=nodes, graph_edges=edges)
    )
    assert Counter(
        node for (node,) in collect_sorted_tuples(predictions, "node_id")
    ) == dict.fromkeys(leaves, 10)


def test_candidate_pairs_broadcasts_only_bounded_tables(spark, sample_dir):
    exported = Exports(spark, sample_dir).graph()
    graph = SimpleGraph(exported.nodes, exported.edges)
    plan = get_query_plan(
        links.candidate_pairs(graph.links, graph.degrees, per_node=10)
    )
    broadcasts = re.findall(r"\) BroadcastExchange\nInput \[\d+\]: (.*)", plan)
    # The table of row-number offsets for hubs has a bounded row count, so it is safe to broadcast.
    assert all("_carry_place" in columns for columns in broadcasts)


def test_structural_embeddings_score_held_out_edges_above_random_pairs(
    spark, sample_dir, tmp_path
):
    edges = read_export(sample_dir, "graph_edges")
    train_edges = [edge for i, edge in enumerate(edges) if i % 10]
    folder = write_exports(
        tmp_path / "in",
        graph_nodes=read_export(sample_dir, "graph_nodes"),
        graph_edges=train_edges,
    )
    store = EmbeddingStore(spark, str(tmp_path / "store"), 64)
    store.load(Exports(spark, sample_dir)["node_embeddings"])
    initial_count = store.read().count()

    vectors = dict(
        collect_sorted_tuples(
            structural_embeddings(spark, folder, output_dir=store.path),
            "node_id",
            "embedding",
        )
    )
    neighbors = read_node_neighbors(folder)
    assert set(vectors) == {node for node, adjacent in neighbors.items() if adjacent}
    assert np.linalg.norm(list(vectors.values()), axis=1) == pytest.approx(1, abs=1e-5)
    assert store.read().count() == initial_count + len(vectors)

    held_out = [
        (a, b)
        for a, adjacent in build_neighbor_sets(edges, vectors).items()
        for b in adjacent - neighbors[a]
    ]
    random_pairs = np.random.default_rng(0).choice(list(vectors), (2000, 2))
    pos_scores, neg_scores = (
        [np.dot(vectors[a], vectors[b]) for a, b in pairs]
        for pairs in (held_out, random_pairs)
    )
    assert np.greater.outer(pos_scores, neg_scores).mean() > 0.85
