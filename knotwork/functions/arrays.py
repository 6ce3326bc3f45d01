"""Small helpers for array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_non_empty(values: Column) -> Column:
    """Return whether the array is neither null nor empty."""
    return F.coalesce(F.size(values) > 0, F.lit(False))


def null_if_empty(values: Column) -> Column:
    """Return the array, or null if it is empty."""
    return F.when(is_non_empty(values), values)


def distinct_non_null(values: Column) -> Column:
    """Return the distinct non-null elements in order of first appearance."""
    return F.array_except(values, F.array(F.lit(None)))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` references it multiple times."""
    return F.transform(F.array(value), func)[0]


def count_not_above(sorted_values: Column, value: Column, max_size: int) -> Column:
    """Count the elements <= `value` by binary search over an ascending array of at most `max_size` elements."""
    strides = [1 << bit for bit in reversed(range(max(max_size, 1).bit_length()))]

    def binary_search(inputs: Column) -> Column:
        def advance(count: Column, stride: Column) -> Column:
            return F.when(
                F.get(inputs.ascending, count + stride - 1) <= inputs.value,
                count + stride,
            ).otherwise(count)

        return F.aggregate(F.lit(strides), F.lit(0), advance)

    # Pass the inputs explicitly instead of capturing them in the closure. Spark 4.1 can miss a column referenced only
    # inside a lambda, and then infer a filter on it for the wrong side of a join.
    return bind_once(
        F.struct(sorted_values.alias("ascending"), value.alias("value")), binary_search
    )
