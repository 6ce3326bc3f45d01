"""Assertions for jobs that have more than one valid result."""

from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pytest

from knotwork.jobs.definitions import load_sql
from knotwork.sources.schemas import EMBEDDING_KEY
from tests.support.brute_force import bfs_distances, build_neighbor_sets
from tests.support.tables import (
    read_export,
    run_sql,
    collect_sorted_tuples,
    write_exports,
)


def assert_paths_are_shortest(steps: list[tuple], export_dir: str) -> None:
    edges = read_export(export_dir, "graph_edges")
    neighbors = build_neighbor_sets(edges)
    endpoints = {edge["id"]: {edge["source_id"], edge["target_id"]} for edge in edges}
    names = {
        node["id"]: node["name"] for node in read_export(export_dir, "graph_nodes")
    }
    paths = {
        request_id: list(path)
        for request_id, path in groupby(steps, key=lambda step: step[0])
    }

    for request in read_export(export_dir, "read_requests"):
        start, end = request["node_id"], request["to_id"]
        if request["kind"] == "path" and (
            hops := bfs_distances(neighbors, start, 20).get(end)
        ):
            _, step_numbers, lengths, nodes, actual_names, edge_ids = zip(
                *paths.pop(request["request_id"])
            )
            assert (step_numbers, set(lengths)) == (tuple(range(hops + 1)), {hops})
            assert (nodes[0], nodes[-1], edge_ids[0]) == (start, end, None)
            assert [endpoints[edge_id] for edge_id in edge_ids[1:]] == [
                set(pair) for pair in pairwise(nodes)
            ]
            assert actual_names == tuple(map(names.get, nodes))
    assert paths == {}


def assert_near_exact_search(hits: list[dict], export_dir: str) -> None:
    def hit_key(hit: dict) -> tuple:
        return tuple(hit[column] for column in ("request_id", *EMBEDDING_KEY))

    sql = load_sql("similar_top_k")
    true_scores = {
        hit_key(hit): hit["score"]
        for hit in run_sql(export_dir, sql.replace("<= top_k", "> 0")).to_pylist()
    }
    exact_hits = collect_sorted_tuples(
        run_sql(export_dir, sql), "request_id", "hit_rank", "score"
    )
    cutoff_scores = {request_id: score for request_id, _, score in exact_hits}

    sorted_hits = sorted(
        hits, key=lambda hit: (hit["request_id"], -hit["score"], hit["hit_rank"])
    )
    assert [(hit["request_id"], hit["hit_rank"]) for hit in sorted_hits] == [
        row[:2] for row in exact_hits
    ]
    assert len(set(map(hit_key, hits))) == len(hits)
    assert [hit["score"] for hit in hits] == pytest.approx(
        [true_scores[hit_key(hit)] for hit in hits], abs=1e-6
    )
    assert (
        np.mean(
            [
                true_scores[hit_key(hit)] >= cutoff_scores[hit["request_id"]]
                for hit in hits
            ]
        )
        >= 0.9
    )


def write_refreshed_tables(export_dir: str, output_dir: Path) -> str:
    """Write exports with all embedding writes applied and the requests' model filters removed.

    An exact search over these exports gives the expected results for a refreshed index.
    """
    request_overrides = {"top_k": 25, "model": None, "model_version": None}
    return write_exports(
        output_dir,
        node_embeddings=run_sql(export_dir, load_sql("merged_embeddings")).to_pylist(),
        read_requests=[
            {**row, **request_overrides}
            for row in read_export(export_dir, "read_requests")
        ],
    )
