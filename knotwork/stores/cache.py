"""Named key-value caches with TTL-based expiry."""

import hashlib
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.operators import cache
from knotwork.plans.frames import conform_to_schema
from knotwork.sources.schemas import CACHE_CALLS, CACHE_ENTRIES, CACHE_KEY
from knotwork.sources.snapshots import Snapshot
from knotwork.stores.base import ROWS
from knotwork.stores.layout import PartitionLayout, BucketPartition
from knotwork.stores.live import PENDING_CHANGES, ExpiringStore


class CacheStore(ExpiringStore):
    """A store for set, delete and clear calls. `default_ttls` maps each cache name to its default TTL in seconds.

    Entries are partitioned by cache and bucketed by key hash, so updating one key rewrites a single partition.
    """

    kind = "cache"
    schema = CACHE_ENTRIES
    rules = cache.CHANGE_RULES
    # Hash the cache name so the partition value is always a valid directory name.
    layout = PartitionLayout(
        group="sha2(coalesce(cache_name, chr(0)), 256)", hashed=("key",), order=("key",)
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        default_ttls: Mapping[str, int] | None = None,
    ):
        super().__init__(spark, path)
        self.default_ttls = default_ttls or {}

    def lookup(self, keys: DataFrame, as_of: datetime | None = None) -> DataFrame:
        """Return the value, if any, for each distinct `(cache_name, key)` at `as_of` (default: now)."""
        return cache.lookup(self._read_near(keys), keys, as_of or datetime.now(UTC))

    def set(self, entries: DataFrame) -> None:
        """Upsert whole entries in `call_id` order. Each entry's TTL starts at its `called_at`."""
        self.apply_calls(entries.withColumn("op", F.lit("set")))

    def delete(self, keys: DataFrame) -> None:
        """Delete the entries with the given `(cache_name, key)`."""
        keys = keys.select(*CACHE_KEY).distinct()
        self._remove_keys(
            keys, lambda entries: entries.join(keys, list(CACHE_KEY), "left_anti")
        )

    def clear_caches(self, *cache_names: str) -> None:
        """Delete all entries in the named caches by dropping each cache's partitions."""
        partition_groups = [
            hashlib.sha256(name.encode()).hexdigest() for name in cache_names
        ]

        def drop_partitions(before: Snapshot) -> None:
            table = before.tables[ROWS]
            remaining_table = table.without(
                {
                    folder
                    for folder in table.folders
                    if BucketPartition.of(folder).group in partition_groups
                }
            )
            if before.folders(PENDING_CHANGES):
                is_retained = ~F.col("cache_name").isin(*cache_names).eqNullSafe(True)
                self._rewrite(
                    before.draft({ROWS: remaining_table}),
                    keep=lambda entries: entries.filter(is_retained),
                )
            else:
                self._publish(before, remaining_table)

        self._change(drop_partitions)

    def _writing_calls(self, call_log: DataFrame) -> DataFrame:
        return conform_to_schema(call_log, CACHE_CALLS).filter(
            ~F.col("op").eqNullSafe("get")
        )

    def _changes_of(self, calls: DataFrame) -> tuple[DataFrame, DataFrame]:
        return cache.get_entry_changes(calls, self.default_ttls), cache.refused_calls(
            calls
        )
