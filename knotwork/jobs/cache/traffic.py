"""Cache call log analysis: hit rates, TTLs and working set sizes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from knotwork.jobs.output import output_folder
from knotwork.jobs.settings import CACHE_TTL_SECONDS
from knotwork.operators import cache, cache_replay
from knotwork.stores import Tables
from knotwork.streaming import CacheRefills


def cache_get_replay(
    spark: SparkSession,
    data_dir: str,
    *,
    default_ttls: Mapping[str, int] = CACHE_TTL_SECONDS,
) -> DataFrame:
    """Reconstruct the result of every cache read, and whether each miss was due to an expired or absent key."""
    tables = Tables(spark, data_dir)
    return cache_replay.replay_gets(
        tables["cache_entries"], tables["cache_calls"], default_ttls
    ).drop("called_at")


def cache_hit_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    default_ttls: Mapping[str, int] = CACHE_TTL_SECONDS,
) -> DataFrame:
    """Compute the hourly hit rate of each cache. Override `default_ttls` to simulate other TTLs."""
    tables = Tables(spark, data_dir)
    gets = cache_replay.replay_gets(
        tables["cache_entries"], tables["cache_calls"], default_ttls
    )
    return cache_replay.compute_hit_rates(gets)


def cache_value_history(
    spark: SparkSession,
    data_dir: str,
    *,
    default_ttls: Mapping[str, int] = CACHE_TTL_SECONDS,
) -> DataFrame:
    """Track each cached value from write to replacement or removal, with the reads it served, for TTL tuning."""
    return cache_replay.build_value_history(
        Tables(spark, data_dir)["cache_calls"], default_ttls
    )


def cache_hot_keys(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.01
) -> DataFrame:
    """Find the keys that account for at least `min_share` of their cache's reads."""
    return cache.find_hot_keys(Tables(spark, data_dir)["cache_calls"], min_share)


def cache_working_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly and cumulative distinct key counts per cache, for capacity planning."""
    return cache.estimate_working_set(Tables(spark, data_dir)["cache_calls"])


def stream_cache_refills(
    spark: SparkSession,
    data_dir: str,
    *,
    within_seconds: int = 60,
    files_per_batch: int | None = None,
    compact: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Match streaming cache reads to the write that follows within `within_seconds`, to monitor refill latency."""
    refills = CacheRefills(spark, output_folder(spark, output_dir), within_seconds)
    return refills.catch_up(
        Tables(spark, data_dir).stream("cache_calls", files_per_batch), compact=compact
    )
