"""Tests for betweenness centrality on synthetic graphs that stress source sampling or block partitioning."""

import random

import pytest

from knotwork.operators import path_credits, ranking
from knotwork.operators.simple_graph import SimpleGraph
from knotwork.plans import link_blocks
from tests.support.brute_force import build_neighbor_sets
from tests.support.tables import create_df, collect_sorted_tuples
from tests.test_graph_estimates import exact_betweenness


def make_graph(spark, edges: list[tuple[str, str]]) -> SimpleGraph:
    nodes = create_df(spark, "id string", *{(node,) for edge in edges for node in edge})
    return SimpleGraph(
        nodes, create_df(spark, "source_id string, target_id string", *edges)
    )


def test_small_source_sample_detects_bridge_to_few_nodes(spark, monkeypatch):
    n_leaves, original_draw = 5_000, ranking.draw
    edges = [("hub", f"leaf{i}") for i in range(n_leaves)] + [
        ("hub", "a"),
        ("a", "b"),
        ("b", "c"),
    ]

    def draw_with_size_check(rows, column, wanted, row_count):
        assert wanted <= n_leaves / 10
        return original_draw(rows, column, wanted, row_count)

    monkeypatch.setattr(ranking, "draw", draw_with_size_check)
    estimates = ranking.betweenness(make_graph(spark, edges), top=3).filter(
        "betweenness > 0"
    )
    actual = {
        node: rest
        for node, *rest in collect_sorted_tuples(
            estimates, "node_id", "betweenness", "relative_error"
        )
    }
    exact = {
        "hub": n_leaves * (n_leaves - 1) / 2 + 3 * n_leaves,
        "a": 2 * (n_leaves + 1),
        "b": n_leaves + 2,
    }
    assert {node: estimate for node, (estimate, _) in actual.items()} == pytest.approx(
        exact, rel=0.01
    )
    assert all(error <= 0.15 for _, error in actual.values())


def test_betweenness_is_exact_with_many_blocks_pooled_hubs_and_multiple_passes(
    spark, monkeypatch
):
    monkeypatch.setattr(link_blocks, "BLOCK_ARCS", 64)
    monkeypatch.setattr(path_credits, "HUB_DEGREE", 4)
    monkeypatch.setattr(path_credits, "CELLS_PER_BLOCK", 64 * 64)
    rng = random.Random(1)
    edges = [(f"n{rng.randrange(80)}", f"n{rng.randrange(80)}") for _ in range(120)]
    edges += [("n0", f"n{i}") for i in range(1, 80, 3)] + [("x", "y"), ("y", "z")]
    neighbors = build_neighbor_sets(
        {"source_id": source, "target_id": target} for source, target in edges
    )

    estimates = ranking.betweenness(make_graph(spark, edges), tolerance=0, max_hops=4)
    expected = {node: 0 for edge in edges for node in edge} | exact_betweenness(
        neighbors, 4
    )
    assert dict(
        collect_sorted_tuples(estimates, "node_id", "betweenness")
    ) == pytest.approx(expected, rel=1e-12)


def test_graph_with_only_self_loops_has_zero_betweenness(spark):
    estimates = ranking.betweenness(make_graph(spark, [("a", "a"), ("b", "b")]))
    assert collect_sorted_tuples(
        estimates, "node_id", "betweenness", "relative_error"
    ) == [("a", 0, None), ("b", 0, None)]
