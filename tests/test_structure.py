"""Structural vectors are aggregated per block and match a dense matrix product."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from knotwork.learning import structure
from knotwork.operators.simple_graph import SimpleGraph
from tests.support.tables import create_df, collect_sorted_tuples


def test_vectors_have_low_block_fanout_and_match_matrix_product(spark, monkeypatch):
    monkeypatch.setattr(structure, "HUB_DEGREE", 50)
    ids = [f"node{i:03}" for i in range(402)]
    cliques = [
        pair
        for start in range(0, 400, 10)
        for pair in combinations(range(start, start + 10), 2)
    ]
    hub_edges = [(400, i) for i in range(0, 400, 2)] + [
        (401, i) for i in range(0, 401, 5)
    ]
    edge_pairs = cliques + hub_edges + [(i, i + 10) for i in range(3, 390, 10)]
    nodes = create_df(spark, "id string", *[(node_id,) for node_id in ids])
    edges = create_df(
        spark,
        "source_id string, target_id string",
        *[(ids[a], ids[b]) for a, b in edge_pairs],
    )
    captured_inboxes = []
    original_inboxes = structure._inboxes
    monkeypatch.setattr(
        structure,
        "_inboxes",
        lambda *args: captured_inboxes.append(original_inboxes(*args))
        or captured_inboxes[0],
    )

    vectors = collect_sorted_tuples(
        structure.structural_vectors(SimpleGraph(nodes, edges), 8),
        "node_id",
        "embedding",
    )
    hashes = np.array(
        [
            id_hash
            for _, id_hash in collect_sorted_tuples(
                nodes.select("id", F.xxhash64("id", F.lit(0)).alias("word"))
            )
        ]
    )
    adjacency = np.eye(len(ids))
    adjacency[tuple(zip(*edge_pairs))] = adjacency[tuple(zip(*edge_pairs))[::-1]] = 1
    sums = np.linalg.matrix_power(adjacency / adjacency.sum(axis=0), 3) @ (
        (hashes[:, None] >> np.arange(8) & 1) * 2 - 1
    )
    assert [node_id for node_id, _ in vectors] == ids
    assert np.array([v for _, v in vectors]) == pytest.approx(
        sums / np.linalg.norm(sums, axis=1)[:, None], abs=1e-7
    )
    assert (
        captured_inboxes[0].select("node", F.explode("readers")).distinct().count()
        < adjacency.sum() / 5
    )
