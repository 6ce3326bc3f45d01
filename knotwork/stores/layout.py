"""Partitioning and bucketing for stores, so that reading or writing a few keys touches only a few partitions."""

import math
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.sources.snapshots import SECTION, section_of

MIN_BUCKETS, MAX_BUCKETS = 4, 2**14
_ROWS_PER_SQUARED_BUCKET = 1024
# Parquet tries this many Bloom filter sizes, halving from the maximum, and keeps the smallest that is still selective.
_BLOOM_FILTER_SIZES = 11


class BucketPartition(NamedTuple):
    """A partition holding the rows of a `group` whose key hashes to one `bucket` out of `bucket_count`."""

    group: str | None
    bucket: int | None
    bucket_count: int

    @classmethod
    def of(cls, folder: str) -> Self:
        """Parse the partition values from a folder name."""
        group, bucket, bucket_count = section_of(folder).split("_")
        return cls(group, int(bucket), int(bucket_count))


@dataclass(frozen=True)
class PartitionLayout:
    """A layout partitioned by a coarse `group` (a SQL expression), bucketed by `hashed` and sorted by `order`.

    `key_tells_group` is true if the group can be derived from a row's key columns alone.
    """

    group: str
    hashed: tuple[str, ...]
    order: tuple[str, ...]
    key_tells_group: bool = True

    def arrange(self, df: DataFrame, bucket_count: int) -> DataFrame:
        """Add the `SECTION` column, rebalance and sort. Each partition gets one task, or several if it is skewed."""
        partition_value = F.concat_ws(
            "_", F.expr(self.group), self._bucket(bucket_count), F.lit(bucket_count)
        )
        return (
            df.withColumn(SECTION, partition_value)
            .hint("rebalance", SECTION)
            .sortWithinPartitions(SECTION, *self.order)
        )

    def folders_with(self, keys: DataFrame, folders: Collection[str]) -> set[str]:
        """Prune `folders` to those that may contain `keys`, without scanning. A null key matches its whole group."""
        if not folders:
            return set()
        partitions = {folder: BucketPartition.of(folder) for folder in folders}
        groups, _, bucket_counts = map(set, zip(*partitions.values()))
        group_col = (
            F.expr(self.group) if self.key_tells_group else F.lit(None).cast("string")
        )
        bucket_col = F.when(
            F.col(self.hashed[0]).isNotNull(), self._bucket(max(bucket_counts))
        )
        key_buckets = (
            keys.filter(group_col.isNull() | group_col.isin(*groups))
            .select(group_col, bucket_col)
            .distinct()
            .collect()
        )
        # Bucket counts are powers of two, so a key's bucket for any smaller count can be derived by modulo.
        target_partitions = {
            BucketPartition(group, bucket and bucket % count, count)
            for group, bucket in key_buckets
            for count in bucket_counts
        }
        return {
            folder
            for folder, partition in partitions.items()
            if not target_partitions.isdisjoint(
                product(
                    (partition.group, None),
                    (partition.bucket, None),
                    [partition.bucket_count],
                )
            )
        }

    def _bucket(self, bucket_count: int) -> Column:
        return F.pmod(
            F.xxhash64(*[F.col(name).cast("string") for name in self.hashed]),
            F.lit(bucket_count),
        )


def compute_bucket_count(row_count: int, replaced_folders: Iterable[str] = ()) -> int:
    """Return a power-of-two bucket count for `row_count` rows, no lower than that of any replaced folder.

    The count grows with the square root of the row count to balance the number of partitions against their size.
    """
    target_count = min(
        max(math.sqrt(row_count / _ROWS_PER_SQUARED_BUCKET), MIN_BUCKETS), MAX_BUCKETS
    )
    return max(
        [
            2 ** math.ceil(math.log2(target_count)),
            *(BucketPartition.of(folder).bucket_count for folder in replaced_folders),
        ]
    )


def bloom_filter_options(columns: Iterable[str]) -> dict[str, str]:
    """Return Parquet write options that enable Bloom filters on `columns`, so scans can skip row groups."""
    options = {"parquet.bloom.filter.adaptive.enabled": "true"}
    for column in columns:
        options[f"parquet.bloom.filter.enabled#{column}"] = "true"
        options[f"parquet.bloom.filter.candidates.number#{column}"] = str(
            _BLOOM_FILTER_SIZES
        )
    return options
