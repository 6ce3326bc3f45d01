"""Deterministic sampling. Pseudorandom values are hashed from the data, so task retries produce the same results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FRACTION_BITS = 32


def hash_uniform(*columns: Column | str) -> Column:
    """Hash the column values to a deterministic number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - _FRACTION_BITS) / float(
        2**_FRACTION_BITS
    )


def draw(rows: DataFrame, id_column: str, wanted: int, row_count: int) -> DataFrame:
    """Sample `wanted` of the `row_count` rows by hashing their unique id. Return all rows if there are fewer."""
    sample_key = hash_uniform(id_column)
    return (
        rows.filter(sample_key < (2 * wanted + 32) / max(row_count, 1))
        .orderBy(sample_key, id_column)
        .limit(wanted)
    )
