"""Skew-tolerant row numbers, running sums and previous non-null values per key.

A window partitioned by key sends a hot key to a single task. This module range-partitions the rows of hot keys into
slices of roughly equal size. Windows run per slice, and each slice gets a carry-over from the preceding ones.
"""

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from knotwork.functions.arrays import count_not_above

SLICE = "_slice"
MAX_SLICES = 32_768
_ROWS_PER_SLICE = 2_000_000
_SLICES_PER_CORE = 4
_SAMPLES_PER_SLICE = 16


class RangeSlices:
    """Range boundaries over `keys` and `order`, sorted ascending with nulls first. Keys must not be null.

    Boundaries are sampled from `reference_df`, which may be a cheaper proxy for the data that is processed later.
    They only affect where a row is processed, never the result. The `then_by` columns are tie-breakers that are not
    part of the boundaries, so they may hold large values.
    """

    def __init__(
        self,
        reference_df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_count: int | None = None,
        then_by: Sequence[str] = (),
    ):
        self.keys = list(keys)
        self.order = [*order, *then_by]
        sort_key = F.struct(*keys, *order)
        sort_keys = reference_df.select(sort_key.alias("position"))
        row_count = sort_keys.count() if row_count is None else row_count
        cores = reference_df.sparkSession.sparkContext.defaultParallelism
        target_slices = min(
            max(_SLICES_PER_CORE * cores, row_count // _ROWS_PER_SLICE), MAX_SLICES
        )

        sample = sort_keys.sample(
            min(1.0, target_slices * _SAMPLES_PER_SLICE / max(row_count, 1)), seed=0
        )
        quantiles = F.filter(
            F.sort_array(F.collect_list("position")),
            lambda _, i: i % _SAMPLES_PER_SLICE == 1,
        )
        key_hashes = F.transform(
            "cuts", lambda bound: self._key_hash([bound[key] for key in self.keys])
        )
        bounds_json, bound_keys = (
            sample.agg(quantiles.alias("cuts"))
            .select(F.to_json("cuts"), key_hashes)
            .first()
        )

        # A key is hot if it spans more than one full slice, i.e. it contains multiple boundaries.
        hot_keys = {
            key for key, bound_count in Counter(bound_keys).items() if bound_count > 1
        }
        hot_bounds = [
            bound
            for bound, key in zip(json.loads(bounds_json), bound_keys)
            if key in hot_keys
        ]
        self.has_hot_keys = bool(hot_keys) or not self.keys
        self.is_hot = (
            self._key_hash(self.keys).isin(sorted(hot_keys))
            if self.keys
            else F.lit(True)
        )
        bounds = F.from_json(
            F.lit(json.dumps(hot_bounds)),
            ArrayType(sort_keys.schema["position"].dataType),
        )
        self._slice = F.when(
            self.is_hot, count_not_above(bounds, sort_key, len(hot_bounds))
        ).otherwise(0)

    def tag(self, df: DataFrame) -> DataFrame:
        """Add the `SLICE` column, which is non-decreasing in sort order within each key."""
        return df.withColumn(SLICE, self._slice)

    def scan(
        self,
        df: DataFrame,
        *,
        sums: Mapping[str, Column] | None = None,
        latest: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add running aggregates per key. The sort order must have no ties within a key.

        `sums` are totals up to and including the current row. `latest` are the last non-null values strictly before it.
        """
        sums, latest = sums or {}, latest or {}
        sliced = self.tag(df)
        slice_window = Window.partitionBy(*self.keys, SLICE).orderBy(*self.order)
        running_window = slice_window.rowsBetween(Window.unboundedPreceding, 0)
        preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        slice_results = sliced.select(
            "*",
            *[
                F.sum(value).over(running_window).alias(name)
                for name, value in sums.items()
            ],
            *[
                F.last(value, ignorenulls=True).over(preceding_window).alias(name)
                for name, value in latest.items()
            ],
        )
        if not self.has_hot_keys:
            return slice_results.drop(SLICE)
        # Safe to broadcast: there are at most MAX_SLICES boundaries, with fewer than two carry-over rows per boundary.
        with_carry = slice_results.join(
            F.broadcast(self._carry_over(sliced, sums, latest)),
            [*self.keys, SLICE],
            "left",
        )
        return with_carry.select(
            *df.columns,
            *[
                (F.col(name) + F.coalesce(f"_carry_{name}", F.lit(0))).alias(name)
                for name in sums
            ],
            *[F.coalesce(name, f"_carry_{name}").alias(name) for name in latest],
        )

    def _carry_over(
        self,
        sliced: DataFrame,
        sums: Mapping[str, Column],
        latest: Mapping[str, Column],
    ) -> DataFrame:
        sort_key = F.struct(*self.order)
        summaries = (
            sliced.filter(self.is_hot)
            .groupBy(*self.keys, SLICE)
            .agg(
                *[F.sum(value).alias(name) for name, value in sums.items()],
                *[
                    F.max_by(value, F.when(value.isNotNull(), sort_key)).alias(name)
                    for name, value in latest.items()
                ],
            )
        )
        preceding_window = (
            Window.partitionBy(*self.keys)
            .orderBy(SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return summaries.select(
            *self.keys,
            SLICE,
            *[
                F.sum(name).over(preceding_window).alias(f"_carry_{name}")
                for name in sums
            ],
            *[
                F.last(name, ignorenulls=True)
                .over(preceding_window)
                .alias(f"_carry_{name}")
                for name in latest
            ],
        )

    @staticmethod
    def _key_hash(keys: Sequence[Column | str]) -> Column:
        return F.xxhash64(F.lit(0), *keys)


def number_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per key, in ascending order, as `output_col`."""
    return RangeSlices(df, keys, order).scan(df, sums={output_col: F.lit(1)})


def number_all_rows(
    df: DataFrame, order: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Add a global 1-based row number, in ascending order, as `output_col`; also return the row count."""
    sliced = RangeSlices(df, [], order).tag(df)
    sizes = dict(sliced.groupBy(SLICE).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(slice_id, 0) for slice_id in range(max(sizes, default=0) + 1)),
            initial=0,
        )
    )
    row_number = F.row_number().over(Window.partitionBy(SLICE).orderBy(*order))
    return (
        sliced.withColumn(
            output_col, F.lit(offsets).cast("array<long>")[F.col(SLICE)] + row_number
        ).drop(SLICE),
        offsets[-1],
    )
