"""k-means on L2-normalized vectors. Each iteration assigns rows on the executors and collects only per-cluster sums."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.functions.chance import draw, hash_uniform
from knotwork.functions.vectors import unit_matrix
from knotwork.learning.matrices import sum_over_batches
from knotwork.plans.scratch import materialize_with_metric

MAX_ITERATIONS = 100
# Stop iterating once at most this fraction of the vectors would be reassigned.
CONVERGENCE_THRESHOLD = 0.01
_SEEDING_PASSES = 3
_CANDIDATES_PER_CLUSTER_AND_PASS = 16
_SEED_TRIALS = 16
_SAME_POINT_TOLERANCE = 1e-6
_MAX_DISTANCES_PER_BATCH = 2**21


def fit_kmeans(
    vectors: DataFrame, cluster_count: int, vector_size: int
) -> tuple[DataFrame, np.ndarray]:
    """Cluster `(node_id, embedding)` rows and return `(node_id, cluster_no, distance)` rows and the cluster means.

    `distance` is from the unit vector to the exact mean of its cluster. No cluster is empty if there are at least
    `cluster_count` distinct unit vectors. Raises RuntimeError if k-means does not converge within `MAX_ITERATIONS`.
    """
    vectors, row_count = materialize_with_metric(vectors.select("node_id", "embedding"))
    centers = means = np.zeros((0, vector_size))
    if row_count:
        seeds = _init_kmeans_plus_plus(
            *_sample_seed_candidates(vectors, row_count, cluster_count), cluster_count
        )
        centers, means = _run_until_converged(vectors, row_count, seeds, cluster_count)
    assignments = vectors.select(
        "node_id", place(F.col("embedding"), centers, means).alias("place")
    )
    return assignments.select("node_id", "place.*"), means


def update_centers(
    vectors: DataFrame,
    centers: np.ndarray,
    earlier: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Run one iteration and return the cluster means, sizes and reassignment count relative to the `earlier` centers."""
    shape = (len(centers), centers.shape[1] + 2)

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        points = unit_matrix(batch["embedding"])
        labels = assign_clusters(points, centers)
        is_reassigned = labels != (
            labels if earlier is None else assign_clusters(points, earlier)
        )
        return sums_by_cluster(
            labels,
            np.column_stack([points, np.ones(len(points)), is_reassigned]),
            len(centers),
        )

    totals = sum_over_batches(vectors.select("embedding"), aggregate_batch, shape)
    sums, sizes = totals[:, :-2], totals[:, -2:-1]
    return (
        np.where(sizes > 0, sums / np.maximum(sizes, 1), centers),
        sizes.ravel(),
        int(totals[:, -1].sum()),
    )


def place(vector: Column, centers: np.ndarray, means: np.ndarray) -> Column:
    """Return a struct of the nearest center's `cluster_no` and the unit vector's `distance` to that cluster's mean."""

    @F.arrow_udf("cluster_no int, distance double")
    def nearest_cluster(vectors: pa.Array) -> pa.Array:
        points = unit_matrix(vectors)
        labels = assign_clusters(points, centers)
        distances = np.linalg.norm(points - means[labels], axis=1)
        return pa.StructArray.from_arrays(
            [labels.astype(np.int32), distances], ["cluster_no", "distance"]
        )

    return nearest_cluster(vector)


def assign_clusters(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest center."""
    half_squared_norms = np.vecdot(centers, centers) / 2
    batch_size = max(1, _MAX_DISTANCES_PER_BATCH // len(centers))
    batches = (
        points[start : start + batch_size]
        for start in range(0, len(points), batch_size)
    )
    return np.concatenate(
        [(batch @ centers.T - half_squared_norms).argmax(axis=1) for batch in batches]
    )


def sums_by_cluster(
    labels: np.ndarray, values: np.ndarray, cluster_count: int
) -> np.ndarray:
    """Sum the rows of `values` by cluster label."""
    return np.column_stack(
        [np.bincount(labels, column, cluster_count) for column in values.T]
    )


def _run_until_converged(
    vectors: DataFrame, row_count: int, centers: np.ndarray, cluster_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Iterate until convergence and return the centers used for assignment and the resulting cluster means."""
    means, sizes, _ = update_centers(vectors, centers)
    for _ in range(MAX_ITERATIONS):
        if outliers := list(
            _find_farthest_vectors(
                vectors, centers, means, cluster_count - np.count_nonzero(sizes)
            )
        ):
            centers = np.vstack([means[sizes > 0], *outliers])
            means, sizes, _ = update_centers(vectors, centers)
            continue
        next_means, sizes, reassigned_count = update_centers(
            vectors, means, earlier=centers
        )
        if reassigned_count <= CONVERGENCE_THRESHOLD * row_count:
            return centers, means
        centers, means = means, next_means
    raise RuntimeError(f"The clusters have not settled after {MAX_ITERATIONS} passes")


def _find_farthest_vectors(
    vectors: DataFrame, centers: np.ndarray, means: np.ndarray, count: int
) -> Iterator[np.ndarray]:
    """Yield up to `count` distinct vectors farthest from their cluster means, for reseeding empty clusters."""
    if count > 0:
        distances = vectors.select(
            "embedding",
            place(F.col("embedding"), centers, means)["distance"].alias("distance"),
        )
        farthest = (
            distances.filter(F.col("distance") > _SAME_POINT_TOLERANCE)
            .distinct()
            .orderBy(F.desc("distance"), "embedding")
        )
        yield from unit_matrix(farthest.limit(int(count)).toArrow()["embedding"])


def _sample_seed_candidates(
    vectors: DataFrame, row_count: int, cluster_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample weighted candidate centers that represent the dataset, using k-means|| (Bahmani et al., 2012).

    Each pass samples from all vectors, weighted by squared distance to the nearest existing candidate.
    """
    candidates = unit_matrix(
        draw(vectors, "node_id", 1, row_count).toArrow()["embedding"]
    )
    for pass_index in range(_SEEDING_PASSES):
        distances = vectors.withColumn(
            "gap", place(F.col("embedding"), candidates, candidates)["distance"]
        )
        sampling_key = (
            -F.log1p(-hash_uniform("node_id", F.lit(pass_index)))
            / (F.col("gap") + _SAME_POINT_TOLERANCE) ** 2
        )
        sample = distances.orderBy(sampling_key, "node_id").limit(
            _CANDIDATES_PER_CLUSTER_AND_PASS * cluster_count
        )
        candidates = np.unique(
            np.vstack([candidates, unit_matrix(sample.toArrow()["embedding"])]), axis=0
        )
    means, sizes, _ = update_centers(vectors, candidates)
    return means[sizes > 0], sizes[sizes > 0]


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, cluster_count: int
) -> np.ndarray:
    """Select initial centers from weighted points using greedy k-means++ (Arthur and Vassilvitskii, 2007)."""

    def squared_distances_to(index: int) -> np.ndarray:
        return np.square(points - points[index]).sum(axis=1)

    rng = np.random.default_rng(0)
    center_indices = [weights.argmax()]
    min_sq_dists = squared_distances_to(center_indices[0])
    while (
        len(center_indices) < cluster_count
        and min_sq_dists.max() > _SAME_POINT_TOLERANCE**2
    ):
        trials = rng.choice(
            len(points),
            _SEED_TRIALS,
            p=weights * min_sq_dists / (weights @ min_sq_dists),
        )
        best, min_sq_dists = min(
            ((i, np.minimum(min_sq_dists, squared_distances_to(i))) for i in trials),
            key=lambda trial: weights @ trial[1],
        )
        center_indices.append(best)
    return points[center_indices]
