"""Tests for embedding models, using NumPy on the full matrix as the reference."""

import hashlib

import numpy as np
import pytest
from knotwork.jobs.embeddings import models
from knotwork.learning import clusters, node_types
from tests.support.tables import (
    assert_same_rows,
    create_df,
    read_export,
    collect_sorted_tuples,
    write_exports,
)


def collect_column_arrays(df) -> list[np.ndarray]:
    return [np.array(column) for column in zip(*collect_sorted_tuples(df))]


def gaps(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points[:, None] - centers[None], axis=2)


def converged_cost(points: np.ndarray, seed: int) -> float:
    centers = np.random.default_rng(seed).choice(points, 16, replace=False)
    previous_labels = None
    while not np.array_equal(
        labels := gaps(points, centers).argmin(axis=1), previous_labels
    ):
        centers = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        previous_labels = labels
    return np.square(gaps(points, centers).min(axis=1)).sum()


@pytest.mark.parametrize("directions", [1, 3, 5])
def test_kmeans_separates_rare_directions_among_many_duplicates(spark, directions):
    vectors = [[1.0, 0.0]] * 5000 + [
        [1.0, float(slope)] for slope in range(1, directions)
    ]
    embeddings = create_df(
        spark,
        "node_id string, embedding array<float>",
        *[(f"n{n}", v) for n, v in enumerate(vectors)],
    )
    assignments, _ = clusters.fit_kmeans(embeddings, cluster_count=4, vector_size=2)
    assert assignments.select("cluster_no").distinct().count() == min(directions, 4)


def test_predictions_are_independent_of_held_out_types_and_pass_count(
    spark, awkward_dir, tmp_path, monkeypatch
):
    baseline = models.node_type_classifier(spark, awkward_dir).drop("type")
    is_held_out = dict(collect_sorted_tuples(baseline, "node_id", "is_held_out"))
    nodes = read_export(awkward_dir, "graph_nodes")
    relabelled_dir = write_exports(
        tmp_path,
        graph_nodes=[
            {**node, "type": "hidden"} if is_held_out.get(node["id"]) else node
            for node in nodes
        ],
        node_embeddings=read_export(awkward_dir, "node_embeddings"),
    )
    monkeypatch.setattr(node_types, "TYPES_PER_PASS", 3)
    assert_same_rows(
        models.node_type_classifier(spark, relabelled_dir).drop("type"), baseline
    )


def test_predictions_are_null_without_training_nodes(spark):
    nodes = create_df(
        spark, "type string, embedding array<float>", ("place", [1.0, 0.0])
    )
    predictions = node_types.predict(node_types.fit(nodes.limit(0), 2), nodes)
    assert collect_sorted_tuples(predictions, "predicted_type", "confidence") == [
        (None, None)
    ]
