"""Helpers for matrices whose size depends on the vector size and settings, never on the row count."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.functions.vectors import from_matrix, to_matrix

_MAX_TASKS = 8192
_CHUNK_SIZE = 1024
_CHUNK_SCHEMA = "start long, numbers binary"


def sum_over_batches(
    df: DataFrame,
    aggregate_batch: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Apply `aggregate_batch` to each record batch and sum the results.

    Each task computes a partial sum of its batches. These are split into chunks, then shuffled and summed in parallel.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (aggregate_batch(batch) for batch in batches if batch.num_rows),
            np.zeros(shape),
        ).ravel()
        starts = range(0, len(total), _CHUNK_SIZE)
        yield pa.record_batch(
            {
                "start": starts,
                "numbers": [total[i : i + _CHUNK_SIZE].tobytes() for i in starts],
            }
        )

    def sum_chunks(chunks: pa.Table) -> pa.Table:
        total = sum(map(np.frombuffer, chunks["numbers"].to_pylist()))
        return pa.table({"start": chunks["start"][:1], "numbers": [total.tobytes()]})

    partial_sums = df.coalesce(_MAX_TASKS).mapInArrow(sum_partition, _CHUNK_SCHEMA)
    summed = (
        partial_sums.groupBy("start")
        .applyInArrow(sum_chunks, _CHUNK_SCHEMA)
        .toArrow()
        .sort_by("start")
    )
    return (
        np.frombuffer(b"".join(summed["numbers"].to_pylist())).reshape(shape)
        if len(summed)
        else np.zeros(shape)
    )


def second_moments(
    df: DataFrame,
    extract_features: Callable[[pa.RecordBatch], np.ndarray],
    feature_count: int,
) -> np.ndarray:
    """Return the Gram matrix of the `(1, *features)` rows: the row count, feature sums and sums of products."""

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        design_matrix = np.column_stack(
            [np.ones(batch.num_rows), extract_features(batch)]
        )
        return design_matrix.T @ design_matrix

    return sum_over_batches(
        df, compute_gram_matrix, (feature_count + 1, feature_count + 1)
    )


def map_vectors(
    vector: Column | str, transform: Callable[[pa.Array], np.ndarray]
) -> Column:
    """Apply `transform` to each batch of vectors. It must return a matrix with one row per input vector."""

    @F.arrow_udf("array<double>")
    def mapped_vectors(vectors: pa.Array) -> pa.Array:
        return from_matrix(transform(vectors))

    return mapped_vectors(vector)


def matrix_to_frame(spark: SparkSession, matrix: np.ndarray) -> DataFrame:
    """Convert a matrix to a single-partition `(row_no, numbers)` DataFrame so it can be written as one file."""
    table = pa.table({"row_no": np.arange(len(matrix)), "numbers": from_matrix(matrix)})
    return spark.createDataFrame(table).coalesce(1)


def frame_to_matrix(df: DataFrame) -> np.ndarray:
    """Collect a DataFrame produced by `matrix_to_frame` back into a matrix."""
    return to_matrix(df.toArrow().sort_by("row_no")["numbers"])
