"""Cache entry operators: apply calls, look up entries and estimate cache sizes from traffic."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from knotwork.functions.times import hour_start, is_live, add_seconds
from knotwork.operators.changes import ChangeRules
from knotwork.plans.frames import union_all
from knotwork.plans.skew import join_skewed, look_up
from knotwork.sources.schemas import CACHE_KEY

OPS = ("get", "set", "delete", "clear")
CHANGE_RULES = ChangeRules(key=CACHE_KEY, scope="cache_name")
# 2^14 HyperLogLog registers give a standard error below 1%.
_SKETCH_PRECISION = 14


def is_get() -> Column:
    """Return whether a call reads a key."""
    return (F.col("op") == "get") & F.col("key").isNotNull()


def is_set() -> Column:
    """Return whether a call is a set with a key and a value."""
    return (
        (F.col("op") == "set") & F.col("key").isNotNull() & F.col("value").isNotNull()
    )


def is_delete() -> Column:
    """Return whether a call deletes a key."""
    return (F.col("op") == "delete") & F.col("key").isNotNull()


def refused_calls(calls: DataFrame) -> DataFrame:
    """Return the distinct rejected calls (unknown ops and incomplete sets) with their `reason`."""
    reason = F.when(~F.col("op").isin(*OPS), "unknown_op").when(
        (F.col("op") == "set") & ~is_set(), "incomplete_set"
    )
    return (
        calls.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .distinct()
    )


def get_key_changes(calls: DataFrame, default_ttls: Mapping[str, int]) -> DataFrame:
    """Return valid sets and deletes as entries with `call_id` and `op`. Calls are not deduplicated.

    A set expires after its own `ttl_seconds`, even if zero or negative. If that is null, the cache's default TTL
    applies. With neither, the entry never expires.
    """
    defaults = [
        F.when(F.col("cache_name") == cache_name, ttl)
        for cache_name, ttl in default_ttls.items()
    ]
    expires_at = add_seconds(
        F.col("called_at"), F.coalesce("ttl_seconds", *defaults)
    ).alias("expires_at")
    return calls.filter(is_set() | is_delete()).select(
        *CACHE_KEY, "value", expires_at, "call_id", "op"
    )


def entries_to_changes(entries: DataFrame) -> DataFrame:
    """Convert stored entries to sets with a null `call_id`, which orders them before any call."""
    call_id = F.lit(None).cast("long")
    return entries.select(
        *CACHE_KEY,
        "value",
        "expires_at",
        call_id.alias("call_id"),
        F.lit("set").alias("op")
    )


def get_entry_changes(calls: DataFrame, default_ttls: Mapping[str, int]) -> DataFrame:
    """Return the changes from `get_key_changes`, plus the clears as changes with a null key."""
    clears = calls.filter(F.col("op") == "clear").select("cache_name", "call_id", "op")
    return union_all([get_key_changes(calls, default_ttls), clears])


def get_live_entries(entries: DataFrame, as_of: datetime) -> DataFrame:
    """Return the entries that are unexpired at `as_of`, replacing null values with empty strings."""
    return (
        entries.filter(is_live(as_of))
        .fillna({"value": ""})
        .select(*CACHE_KEY, "value", "expires_at")
    )


def lookup(entries: DataFrame, keys: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row per distinct `(cache_name, key)` in `keys`, with `is_found` and the live `value`."""
    joined = look_up(keys.select(*CACHE_KEY), get_live_entries(entries, as_of))
    return joined.select(
        *CACHE_KEY, F.col("value").isNotNull().alias("is_found"), "value"
    )


def find_hot_keys(calls: DataFrame, min_share: float) -> DataFrame:
    """Find the keys that account for at least `min_share` of their cache's reads. The counts are exact."""
    key_counts = (
        calls.filter(is_get())
        .groupBy(*CACHE_KEY)
        .agg(F.count_distinct("call_id").alias("get_estimate"))
    )
    totals = key_counts.groupBy("cache_name").agg(
        F.sum("get_estimate").alias("total_gets")
    )
    return join_skewed(key_counts, totals, "cache_name").filter(
        F.col("get_estimate") / F.col("total_gets") >= min_share
    )


def estimate_working_set(calls: DataFrame) -> DataFrame:
    """Estimate hourly and cumulative counts of the distinct keys read or set per cache, using HyperLogLog."""
    hourly_sketches = (
        calls.filter(F.col("op").isin("get", "set") & F.col("key").isNotNull())
        .groupBy("cache_name", hour_start(F.col("called_at")).alias("hour_start"))
        .agg(F.hll_sketch_agg(F.xxhash64("key"), _SKETCH_PRECISION).alias("keys"))
    )
    cumulative_sketch = F.hll_union_agg("keys").over(
        Window.partitionBy("cache_name").orderBy("hour_start")
    )
    return hourly_sketches.select(
        "cache_name",
        "hour_start",
        F.hll_sketch_estimate("keys").alias("hour_keys"),
        F.hll_sketch_estimate(cumulative_sketch).alias("keys_so_far"),
    )
