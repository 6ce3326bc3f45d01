from collections import Counter, defaultdict

import numpy as np
import pytest

from knotwork.llm.vector_blocks import VectorBlocks
from tests.support.tables import create_df, collect_sorted_tuples

VECTORS_SCHEMA = "vec_id long, embedding array<double>, length int"


def make_clustered_vectors(count: int, dim: int, noise_std: float) -> np.ndarray:
    rng = np.random.default_rng(dim)
    centres = rng.standard_normal((10, dim))
    return centres[rng.integers(10, size=count)] + rng.normal(
        0, noise_std, (count, dim)
    )


def assign_and_route_vectors(
    spark, vectors: list, **options
) -> tuple[dict[int, int], dict[int, list[int]], dict[int, float]]:
    """Return each vector's block, plus the probed blocks and search radius for every tenth vector as a query."""
    vectors_df = create_df(
        spark,
        VECTORS_SCHEMA,
        *[(vec_id, vector, len(vector)) for vec_id, vector in enumerate(vectors)]
    )
    blocks = VectorBlocks(vectors_df, **options)
    probed_blocks = defaultdict(list)
    radii = {}
    for query, block, radius in collect_sorted_tuples(
        blocks.visits(vectors_df.filter("vec_id % 10 = 0"), 5),
        "vec_id",
        "block",
        "radius",
    ):
        probed_blocks[query].append(block)
        radii[query] = radius
    assignments = collect_sorted_tuples(blocks.rows, "vec_id", "block")
    assert [vec_id for vec_id, _ in assignments] == list(range(len(vectors)))
    assert all(0 <= block < blocks.count for _, block in assignments)
    assert sorted(probed_blocks) == list(range(0, len(vectors), 10))
    assert all(
        len(set(block_ids)) == len(block_ids) for block_ids in probed_blocks.values()
    )
    return dict(assignments), probed_blocks, radii


@pytest.mark.parametrize(
    ("length", "spread", "max_pivots"),
    [(3, 10.0, 500), (16, 0.3, 500), (16, 0.3, 7), (8, 1, 0)],
)
def test_true_neighbors_are_in_probed_blocks_and_within_radius(
    spark, length, spread, max_pivots
):
    vectors = make_clustered_vectors(3000, length, spread)
    block_by_vec_id, probed_blocks, radii = assign_and_route_vectors(
        spark, vectors.tolist(), block_numbers=50 * length, max_pivots=max_pivots
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for query, blocks in probed_blocks.items():
        distances = np.linalg.norm(unit_vectors - unit_vectors[query], axis=1)
        nearest = distances.argsort()[1:6]
        assert {block_by_vec_id[vec_id] for vec_id in nearest} <= set(blocks)
        assert distances[nearest].max() <= radii[query]


def test_queries_on_clustered_vectors_probe_few_blocks(spark):
    block_by_vec_id, probed_blocks, _ = assign_and_route_vectors(
        spark, make_clustered_vectors(6000, 16, 0.05).tolist(), block_numbers=100 * 16
    )
    assert len(set(block_by_vec_id.values())) == 60
    assert np.mean([len(blocks) for blocks in probed_blocks.values()]) < 10


def test_skewed_cell_does_not_create_oversized_block(spark):
    vectors = make_clustered_vectors(3000, 16, 1.0)
    vectors[::3] = vectors[0]
    block_by_vec_id, probed_blocks, _ = assign_and_route_vectors(
        spark, vectors.tolist(), block_numbers=200 * 16
    )
    assert max(Counter(block_by_vec_id.values()).values()) < 260
    assert {block_by_vec_id[vec_id] for vec_id in range(0, 3000, 3)} <= set(
        probed_blocks[0]
    )


def test_queries_probe_same_dimension_blocks_with_or_without_pivots(spark):
    rare_dim_vectors = [[1.0], [-2.0], [3.0], [1.0, 2.0]]
    vectors = [
        *rare_dim_vectors,
        *make_clustered_vectors(600, 4, 1.0).tolist(),
        *make_clustered_vectors(600, 6, 1.0).tolist(),
    ]
    block_by_vec_id, probed_blocks, radii = assign_and_route_vectors(
        spark, vectors, block_numbers=500
    )
    assert radii[0] == np.inf and {block_by_vec_id[1], block_by_vec_id[2]} <= set(
        probed_blocks[0]
    )
    assert all(
        block_by_vec_id[query] in blocks for query, blocks in probed_blocks.items()
    )
