"""PCA whitening: project embeddings onto their principal components and scale them to identity covariance.

The covariance matrix is never materialized. Multiplying it by a block of directions takes one pass over the vectors:
each task centers its rows and does two matrix multiplications, so memory and network I/O are O(dimensions * components).
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.learning.matrices import sum_over_batches
from knotwork.llm.columns import unpack_row, pack_row
from knotwork.llm.eigenpairs import largest_eigenpairs
from knotwork.plans.scratch import materialize, release

COMPONENTS = 16
# Rescaling a component with less than this fraction of the largest variance would mostly amplify rounding errors.
MIN_VARIANCE_RATIO = 1e-11


class CompensatedMean(NamedTuple):
    """A mean stored as an estimate plus a correction, to preserve precision for vectors far from the origin."""

    rough: np.ndarray
    rest: np.ndarray | float = 0.0

    def subtract_from(self, vectors: pa.Array) -> np.ndarray:
        """Return the mean-centered vectors as the rows of a matrix."""
        return (
            vectors.flatten().to_numpy().reshape(len(vectors), len(self.rough))
            - self.rough
            - self.rest
        )


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted transform: the mean (`centre`), unit-norm `components` as columns, and their descending `variances`.

    `row_count` is the number of training vectors and `totals` holds their per-dimension sums. `identity_error` is the
    maximum absolute difference between their measured covariance after whitening and the identity matrix.
    """

    row_count: int
    totals: np.ndarray
    centre: CompensatedMean
    total_variance: float
    components: np.ndarray
    variances: np.ndarray
    identity_error: float = 0.0

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        n_components: int = COMPONENTS,
        *,
        distinct: bool = True,
        seed: int = 0,
    ) -> Self:
        """Fit the model on the full `embedding` column. If `distinct` is set, deduplicate the vectors first.

        Vectors that are null, empty or contain a null or non-finite value are excluded. If dimensions differ, only the
        most common is used, with ties going to the smallest. Rank-deficient data can yield fewer than `n_components`
        components, and empty input or a single vector yields none. Components with equal variance form an arbitrary
        orthogonal basis. Each component's largest-magnitude entry is positive. Other columns are ignored.
        """
        if n_components < 1:
            raise ValueError("components must be positive")
        valid_vectors = vectors.select(_vector().alias("embedding")).filter(
            _is_usable()
        )
        materialized = materialize(
            valid_vectors.distinct() if distinct else valid_vectors
        )
        dim_counts = materialized.groupBy(F.size("embedding").alias("size")).count()
        dim, row_count = dim_counts.orderBy(F.desc("count"), "size").first() or (0, 0)
        model = cls._fitted(
            materialized.filter(F.size("embedding") == dim),
            dim,
            row_count,
            n_components,
            seed,
        )
        release(materialized)
        return model

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def transform(self, vectors: DataFrame) -> DataFrame:
        """Add a `whitened` column, which is null where `embedding` is invalid or has the wrong dimension.

        Identical vectors get the same result. Other columns pass through, but an existing `whitened` is replaced.
        """
        model_bc = vectors.sparkSession.sparkContext.broadcast(
            (*self.centre, self._projection)
        )

        @F.arrow_udf("array<double>")
        def whiten(embeddings: pa.Array) -> pa.Array:
            *mean_terms, projection = model_bc.value
            projected = (
                CompensatedMean(*mean_terms).subtract_from(embeddings.drop_null())
                @ projection
            )
            end_offsets = (
                np.cumsum(np.asarray(embeddings.is_valid())) * projection.shape[1]
            )
            return pa.ListArray.from_arrays(
                np.append(0, end_offsets), projected.ravel(), mask=embeddings.is_null()
            )

        is_valid = _is_usable() & (F.size("embedding") == len(self.totals))
        return unpack_row(
            vectors.select(
                pack_row(), whiten(F.when(is_valid, _vector())).alias("whitened")
            ),
            "whitened",
        )

    @property
    def _projection(self) -> np.ndarray:
        return self.components / np.sqrt(self.variances)

    @classmethod
    def _fitted(
        cls, vectors: DataFrame, dim: int, row_count: int, n_components: int, seed: int
    ) -> Self:
        def sum_centered(
            mean: CompensatedMean,
            aggregate: Callable[[np.ndarray], np.ndarray],
            *shape: int,
        ) -> np.ndarray:
            if not row_count:
                return np.zeros(shape)
            return sum_over_batches(
                vectors,
                lambda batch: aggregate(mean.subtract_from(batch["embedding"])),
                shape,
            )

        totals = sum_centered(
            CompensatedMean(np.zeros(dim)), lambda x: x.sum(axis=0), 1, dim
        )[0]
        approx_mean = CompensatedMean(totals / row_count)
        correction, mean_squares = (
            sum_centered(
                approx_mean,
                lambda x: np.stack([x.sum(axis=0), (x * x).sum(axis=0)]),
                2,
                dim,
            )
            / row_count
        )
        mean = approx_mean._replace(rest=correction)
        total_variance = float((mean_squares - correction**2).sum())
        if not math.isfinite(total_variance):
            raise ArithmeticError("The variance of the vectors overflows a double")
        if total_variance <= 0:
            return cls(row_count, totals, mean, 0.0, np.empty((dim, 0)), np.empty(0))

        def apply_covariance(directions: np.ndarray) -> np.ndarray:
            return (
                sum_centered(mean, lambda x: x.T @ (x @ directions), *directions.shape)
                / row_count
                / total_variance
            )

        variance_ratios, directions = largest_eigenpairs(
            apply_covariance, dim, n_components, seed
        )
        directions = directions[
            :, variance_ratios > MIN_VARIANCE_RATIO * variance_ratios[0]
        ]
        output_dim = directions.shape[1]
        signs = np.sign(
            directions[np.abs(directions).argmax(axis=0), np.arange(output_dim)]
        )
        model = cls(
            row_count,
            totals,
            mean,
            total_variance,
            directions * signs,
            variance_ratios[:output_dim] * total_variance,
        )

        projection = model._projection
        covariance = (
            sum_centered(
                mean,
                lambda x: (whitened := x @ projection).T @ whitened,
                output_dim,
                output_dim,
            )
            / row_count
        )
        return replace(
            model, identity_error=float(np.abs(covariance - np.eye(output_dim)).max())
        )


def _vector() -> Column:
    return F.col("embedding").cast("array<double>")


def _is_usable() -> Column:
    return (F.size("embedding") > 0) & F.forall(
        _vector(), lambda x: F.abs(x) < math.inf
    )
