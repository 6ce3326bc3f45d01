import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from knotwork.llm import jobs, neighbors
from knotwork.llm.neighbors import CollisionIndex, CollisionSettings, nearest_neighbors
from tests.support.session import settings
from tests.support.tables import create_df, read_export, records, collect_sorted_tuples

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def recall(neighbors_df, vectors: np.ndarray, query_ids: range, k: int) -> float:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T - 3 * np.eye(len(unit_vectors))
    hits = collect_sorted_tuples(neighbors_df)
    assert [hit[:2] for hit in hits] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, k + 1)
    ]
    assert [score for *_, score in hits] == pytest.approx(
        [similarities[query_id, vec_id] for query_id, _, vec_id, _ in hits], abs=1e-14
    )
    assert hits == sorted(hits, key=lambda hit: (hit[0], -hit[3], hit[2]))
    return np.mean(
        [
            vec_id in np.argsort(-similarities[query_id])[:k]
            for query_id, _, vec_id, _ in hits
        ]
    )


def test_job_meets_recall_target(spark, sample_dir):
    rows = sorted(read_export(sample_dir, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        recall(
            jobs.embedding_neighbors(spark, sample_dir),
            vectors,
            range(0, len(rows), 50),
            5,
        )
        >= 0.9
    )


@pytest.mark.parametrize("spread", [0.1, 10.0])
def test_recall_over_many_blocks_of_clustered_and_uniform_vectors(spark, spread):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((30, 32))[rng.integers(30, size=3000)] + rng.normal(
        0, spread, (3000, 32)
    )
    vectors_df = create_df(spark, VECTORS_SCHEMA, *enumerate(vectors.tolist()))
    neighbors_df = nearest_neighbors(
        vectors_df, vectors_df.filter("vec_id % 5 = 0"), 5, block_numbers=2**14
    )
    assert recall(neighbors_df, vectors, range(0, 3000, 5), 5) >= 0.95


def test_results_do_not_depend_on_parallelism_partitioning_or_batch_size(
    spark, monkeypatch
):
    vectors_df = create_df(
        spark,
        VECTORS_SCHEMA,
        *enumerate(np.random.default_rng(4).standard_normal((900, 16)).tolist())
    )
    low_recall_options = dict(
        settings=CollisionSettings(miss_chance=0.5), block_numbers=2**12
    )
    baseline = collect_sorted_tuples(
        nearest_neighbors(
            vectors_df, vectors_df.filter("vec_id < 200"), 5, **low_recall_options
        )
    )
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 61)
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        },
    ):
        assert (
            collect_sorted_tuples(
                nearest_neighbors(
                    vectors_df.repartition(5),
                    vectors_df.filter("vec_id < 200"),
                    5,
                    **low_recall_options
                )
            )
            == baseline
        )


def test_verifies_few_candidates_when_neighbors_are_close(monkeypatch):
    rng = np.random.default_rng(2)
    verified = []
    original_best = neighbors._best
    vectors = rng.standard_normal((100, 32)).repeat(20, axis=0) + rng.normal(
        0, 0.1, (2000, 32)
    )
    monkeypatch.setattr(
        neighbors,
        "_best",
        lambda *args: verified.extend(args[1]) or original_best(*args),
    )
    hits = CollisionIndex(np.arange(2000), vectors, CollisionSettings()).search(
        0, vectors[0], 5
    )
    assert len(hits) == 5 and set(hits) < set(range(1, 20))
    assert len(verified) < 40


@pytest.mark.parametrize("size", [1, 255, 256, 700])
def test_collision_counts_match_brute_force_for_small_and_large_radius_steps(size):
    vectors = np.random.default_rng(3).standard_normal((size + 1, 16))
    index_settings = CollisionSettings()
    index = CollisionIndex(np.arange(size), vectors[1:], index_settings)
    query_projections, *projections = (
        vectors @ index.lines.T / np.linalg.norm(vectors, axis=1, keepdims=True)
    )
    windows = index.windows(query_projections, 0)
    collision_counts = np.zeros(size, np.int64)
    for radius in (0.01, 0.03, 0.5, 0.51, 2, 1000):
        prev_windows = windows
        windows = index.windows(query_projections, radius)
        collision_counts = index.collisions(windows, prev_windows, collision_counts)
        assert (
            collision_counts
            == (
                np.abs(projections - query_projections)
                < index_settings.window_per_radius * radius
            ).sum(axis=1)
        ).all()


def test_block_search_stops_at_radius_limit_unless_block_contains_witness():
    query, *vectors = np.random.default_rng(5).standard_normal((500, 32))
    index = CollisionIndex(np.arange(499), np.array(vectors), CollisionSettings())
    assert index.search(-1, query, 5, limit=0.2, witnesses=[1000]) == {}
    hits = index.search(-1, query, 5, limit=0.2, witnesses=[7])
    assert 7 in hits or len(hits) == 5


def test_duplicate_vectors_across_blocks_return_smallest_ids(spark):
    vectors = np.random.default_rng(6).standard_normal((1500, 16))
    vectors[::3] = vectors[0]
    vectors_df = create_df(spark, VECTORS_SCHEMA, *enumerate(vectors.tolist()))
    neighbors_df = nearest_neighbors(
        vectors_df, vectors_df.filter("vec_id IN (3, 900)"), 3, block_numbers=2**11
    )
    assert collect_sorted_tuples(neighbors_df, "query_id", "vec_id") == [
        (3, 0),
        (3, 6),
        (3, 9),
        (900, 0),
        (900, 3),
        (900, 6),
    ]


def test_edge_case_vectors_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (4, [3e200, 0.0]),
        (3, [2e-200, 0.0]),
        (3, [2e-200, 0.0]),
        (2, [-1.0, 0.0]),
        (5, [1.0]),
    ]
    vectors_df = create_df(
        spark,
        VECTORS_SCHEMA,
        *valid_rows,
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, 10)
    )
    vectors_df = vectors_df.withColumns(
        dict.fromkeys(["rank", "score", "block", "length"], F.lit("mine"))
    )
    neighbors_df = nearest_neighbors(
        vectors_df, vectors_df.filter("vec_id NOT IN (2, 4)"), 5
    )
    assert collect_sorted_tuples(neighbors_df) == [
        (1, 1, 3, 1),
        (1, 2, 4, 1),
        (1, 3, 2, -1),
        (3, 1, 1, 1),
        (3, 2, 4, 1),
        (3, 3, 2, -1),
    ]


def test_empty_table(spark):
    assert (
        records(
            nearest_neighbors(
                create_df(spark, VECTORS_SCHEMA),
                create_df(spark, VECTORS_SCHEMA, (1, [1.0])),
                5,
            )
        )
        == []
    )
