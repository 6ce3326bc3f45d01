from itertools import pairwise

import pytest

from knotwork.jobs.graph.traversal import shortest_paths
from knotwork.operators import paths
from knotwork.plans import arc_index
from knotwork.sources.requests import request_frame
from tests.support.open_results import assert_paths_are_shortest
from tests.support.session import get_query_plan
from tests.support.tables import create_df, collect_sorted_tuples


def test_paths_are_shortest_when_larger_frontier_is_always_deferred(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(paths, "NEGLIGIBLE_ARCS", 0)
    monkeypatch.setattr(arc_index, "NEGLIGIBLE_SCAN_ARCS", 0)
    assert_paths_are_shortest(
        collect_sorted_tuples(shortest_paths(spark, awkward_dir)), awkward_dir
    )


def test_small_frontier_is_pushed_down_to_arc_scan(spark, monkeypatch):
    monkeypatch.setattr(arc_index, "SCANS_BEFORE_INDEXING", 0)
    monkeypatch.setattr(arc_index, "NEGLIGIBLE_SCAN_ARCS", 0)
    arcs = create_df(
        spark, "node string, other string", ("it's\\", "b"), ("", "c"), ("b", "c")
    )
    with arc_index.SearchAdjacency(arcs) as adjacency:
        joined_df = adjacency.join(
            create_df(spark, "node string", ("it's\\",), ("",)), other_bytes=10
        )
        assert "PushedFilters: [In(slot" in get_query_plan(joined_df)
        assert collect_sorted_tuples(joined_df) == [("", "c"), ("it's\\", "b")]


def test_cheapest_paths_respects_hop_limit(spark):
    routes = [("az", 9.0), ("abcz", 2.0), ("apqrstz", 0.0)]
    weighted_edges = [
        (*pair, weight) for route, weight in routes for pair in pairwise(route)
    ]
    edges = create_df(
        spark, "source_id string, target_id string, weight double", *weighted_edges
    )
    requests = request_frame(
        spark, {"node_id": "a", "to_id": "z"}, {"node_id": "z", "to_id": "a"}
    )
    for max_hops, cost in {2: 9.0, 3: 6.0, 5: 6.0, 6: 0.0}.items():
        assert collect_sorted_tuples(
            paths.cheapest_paths(edges, requests, max_hops)
        ) == [(0, cost), (1, cost)]
