"""Vector validation, parsing and similarity."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from knotwork.functions.numbers import DECIMAL, to_number
from knotwork.functions.text import trim_space, strip_delimiters

SCORE_DIGITS = 6
HASH_DIGITS = 16

_VECTOR_LITERAL = rf"\A\[ *+{DECIMAL} *+(?:, *+{DECIMAL} *+)*+\]\z"


def is_valid_vector(vector: Column, size: int) -> Column:
    """Return whether the vector contains exactly `size` finite numbers; false for null."""
    # array_contains returns false only if the array contains neither the value nor a null.
    has_no_nan_or_null = ~F.array_contains(vector, F.lit(math.nan).cast("float"))
    is_bounded = (F.array_min(vector) > -math.inf) & (F.array_max(vector) < math.inf)
    return F.coalesce(
        (F.size(vector) == size) & has_no_nan_or_null & is_bounded, F.lit(False)
    )


def is_usable(vector: Column, size: int) -> Column:
    """Return whether the vector can be normalized: it contains `size` finite numbers, not all zero."""
    return is_valid_vector(vector, size) & (
        (F.array_max(vector) > 0) | (F.array_min(vector) < 0)
    )


def parse_vector(text: Column) -> Column:
    """Parse `[0.1, -2e-3]` into an array of floats; return null unless the text matches that format exactly."""
    return F.when(
        text.rlike(_VECTOR_LITERAL),
        F.split(strip_delimiters(text, "[", "]"), ",").try_cast("array<float>"),
    )


def salvage_vector(text: Column) -> Column:
    """Parse possibly malformed vector text into one double per comma-separated element, using NaN for invalid ones."""
    body = strip_delimiters(text, "[", "]")
    elements = F.split(body, ",")
    return (
        F.when(text.rlike(_VECTOR_LITERAL), elements.try_cast("array<double>"))
        .when(trim_space(body) != "", F.transform(elements, to_number))
        .otherwise(F.array())
    )


def content_hash(content: Column) -> Column:
    """Hash the full text to get the key under which its embedding is stored."""
    return F.substring(F.sha2(content, 256), 1, HASH_DIGITS)


def cosine(left: Column, right: Column) -> Column:
    """Compute the cosine similarity of two valid nonzero vectors in double precision, rounded to `SCORE_DIGITS`."""

    @F.arrow_udf("double")
    def cosine_similarity(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        return pa.array(
            np.vecdot(unit_matrix(left_batch), unit_matrix(right_batch)).round(
                SCORE_DIGITS
            )
            + 0.0
        )

    return cosine_similarity(left, right)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length vectors to a matrix of doubles."""
    flat_values = np.asarray(pc.list_flatten(vectors), dtype=np.float64)
    return flat_values.reshape(len(vectors), len(flat_values) // max(len(vectors), 1))


def unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of valid nonzero vectors to a matrix with L2-normalized rows."""
    matrix = to_matrix(vectors)
    return matrix / np.sqrt(np.vecdot(matrix, matrix))[:, None]


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow column of vectors."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
