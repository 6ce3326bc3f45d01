"""Linear transformations of vectors, each fitted exactly in a single pass over the rows."""

import numpy as np
from pyspark.sql import Column, DataFrame

from knotwork.functions.vectors import to_matrix, unit_matrix
from knotwork.learning.matrices import map_vectors, second_moments


def principal_components(
    vectors: DataFrame, vector_size: int, component_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean of the L2-normalized embeddings and their top `component_count` principal components as rows.

    Each component has unit length, and its largest-magnitude entry is positive.
    """
    moments = second_moments(
        vectors.select("embedding"),
        lambda batch: unit_matrix(batch["embedding"]),
        vector_size,
    )
    averages = moments / max(moments[0, 0], 1)
    mean = averages[0, 1:]
    components = np.linalg.eigh(averages[1:, 1:] - np.outer(mean, mean)).eigenvectors.T[
        ::-1
    ][:component_count]
    largest_loadings = np.take_along_axis(
        components, np.abs(components).argmax(axis=1, keepdims=True), axis=1
    )
    return mean, components * np.sign(largest_loadings)


def project(vector: Column | str, mean: np.ndarray, components: np.ndarray) -> Column:
    """Normalize and center a vector, then project it onto the principal components."""
    return map_vectors(
        vector, lambda vectors: (unit_matrix(vectors) - mean) @ components.T
    )


def fit_mapping(
    pairs: DataFrame, old_size: int, new_size: int, penalty: float
) -> tuple[np.ndarray, int]:
    """Fit a ridge regression without an intercept from the vectors in column `old` to those in `new`.

    Returns the matrix W that minimizes |old W - new|^2 + penalty |W|^2 over all rows, and the row count.
    """
    moments = second_moments(
        pairs.select("old", "new"),
        lambda batch: np.hstack([to_matrix(batch["old"]), to_matrix(batch["new"])]),
        old_size + new_size,
    )
    old = slice(1, old_size + 1)
    new = slice(old_size + 1, None)
    return np.linalg.solve(
        moments[old, old] + penalty * np.eye(old_size), moments[old, new]
    ), int(moments[0, 0])


def apply_mapping(vector: Column | str, mapping: np.ndarray) -> Column:
    """Multiply the vector by the mapping matrix in double precision."""
    return map_vectors(vector, lambda vectors: to_matrix(vectors) @ mapping)
