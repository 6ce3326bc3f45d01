"""Jobs that update and read the cache store."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.functions.times import is_live
from knotwork.jobs.output import output_folder
from knotwork.jobs.settings import CACHE_TTL_SECONDS, EXPORTED_AT, LOGS_END_AT
from knotwork.operators import cache
from knotwork.plans.frames import union_all
from knotwork.sources.schemas import CACHE_KEY
from knotwork.stores import CacheStore, Tables
from knotwork.stores.base import DEFAULT_RETAINED
from knotwork.streaming import StoreFeed


def cache_apply_calls(
    spark: SparkSession,
    data_dir: str,
    *,
    default_ttls: Mapping[str, int] = CACHE_TTL_SECONDS,
    retain: int = DEFAULT_RETAINED,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply logged set, delete and clear calls exactly once to the cache store, which is seeded from the export."""
    tables = Tables(spark, data_dir)
    store = CacheStore(spark, output_folder(spark, output_dir), default_ttls)
    store.apply_calls(
        tables["cache_calls"],
        start_from=None if store.exists() else tables["cache_entries"],
    )
    store.reclaim(retain)
    return store.read().select(*CACHE_KEY, "value", "expires_at")


def cache_purge_expired(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = EXPORTED_AT,
    retain: int = 1,
    output_dir: str | None = None,
) -> DataFrame:
    """Reclaim space by deleting entries that expired before `as_of`, and return the remaining entries.

    A missing store is seeded from the export. Only the latest `retain` versions remain readable.
    """
    store = CacheStore(spark, output_folder(spark, output_dir))
    store.purge(as_of, start_from=Tables(spark, data_dir)["cache_entries"])
    store.reclaim(retain)
    return store.read().select(
        *CACHE_KEY, "value", "expires_at", is_live(as_of).alias("is_live")
    )


def cache_lookup(
    spark: SparkSession, data_dir: str, *, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Look up every key from logged get calls in the exported cache entries that are live at `as_of`."""
    tables = Tables(spark, data_dir)
    return cache.lookup(
        tables["cache_entries"], tables["cache_calls"].filter(cache.is_get()), as_of
    )


def stream_cache_state(
    spark: SparkSession,
    data_dir: str,
    *,
    default_ttls: Mapping[str, int] = CACHE_TTL_SECONDS,
    as_of: datetime = LOGS_END_AT,
    files_per_batch: int | None = None,
    compact: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Update the cache store from the call stream and return the entries that are live at `as_of`."""
    tables = Tables(spark, data_dir)
    store = CacheStore(spark, output_folder(spark, output_dir), default_ttls)
    store.seed(tables["cache_entries"])
    entries = StoreFeed(store).catch_up(
        tables.stream("cache_calls", files_per_batch), compact=compact
    )
    return cache.get_live_entries(entries, as_of)


def cache_store_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    start_at: datetime = EXPORTED_AT,
    hours_per_version: float = 6,
    versions: int = 4,
    retain: int = 2,
    default_ttls: Mapping[str, int] = CACHE_TTL_SECONDS,
    files_per_batch: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream calls into the cache store, periodically publish a purged version, and retain only the latest versions.

    Returns the entries of the latest `retain` versions. The store's size in bytes before and after removing older
    versions is logged and saved in its settings as `reclaimed`.
    """
    tables = Tables(spark, data_dir)
    cutoffs = [
        start_at + timedelta(hours=hours_per_version * version_no)
        for version_no in range(1, versions + 1)
    ]
    store = CacheStore(spark, output_folder(spark, output_dir), default_ttls)
    store.seed(tables["cache_entries"])
    calls = tables.stream("cache_calls", files_per_batch)
    StoreFeed(store).run_in_stages(
        calls,
        cutoffs[:-1],
        lambda stage: store.purge(cutoffs[stage - 1], version_no=stage),
    )
    store.reclaim(retain)
    return union_all(
        store.read(version_no).select(
            F.lit(version_no).alias("version_no"), *CACHE_KEY, "value", "expires_at"
        )
        for version_no in store.version_numbers()
    )
