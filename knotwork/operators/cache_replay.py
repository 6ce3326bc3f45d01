"""Replay a cache's call log to derive read results, value history and the write that refilled each read.

Each of these needs the nearest earlier or later call for the same key. A hot key may account for most of the traffic,
so the log is scanned in range slices rather than partitioned by key.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.functions.arrays import count_not_above
from knotwork.functions.times import MICROS_PER_SECOND, hour_start, is_live
from knotwork.operators.cache import entries_to_changes, is_get, is_set, get_key_changes
from knotwork.plans.frames import union_all
from knotwork.plans.slices import RangeSlices
from knotwork.sources.schemas import CACHE_KEY

MAX_LISTED_CLEARS = 256
OUTCOMES = ("hit", "expired", "absent")
_GET_COLUMNS = ("call_id", "called_at", *CACHE_KEY)


def replay_gets(
    entries: DataFrame, calls: DataFrame, default_ttls: Mapping[str, int]
) -> DataFrame:
    """Return every get with its `outcome` (hit, expired or absent) and, for hits, the `value`."""
    changes = union_all(
        [get_key_changes(calls, default_ttls), entries_to_changes(entries)]
    )
    gets = _with_previous_change(changes, calls, ["value"]).filter(F.col("op") == "get")
    outcome = (
        F.when(~_previous_is_present(), "absent")
        .when(_previous_is_live(), "hit")
        .otherwise("expired")
    )
    value = F.when(outcome == "hit", F.coalesce("previous.value", F.lit("")))
    resolved_gets = gets.select(
        *_GET_COLUMNS, outcome.alias("outcome"), value.alias("value")
    )

    null_key_gets = (
        calls.filter((F.col("op") == "get") & F.col("key").isNull())
        .select(*_GET_COLUMNS)
        .distinct()
    )
    return union_all(
        [resolved_gets, null_key_gets.withColumn("outcome", F.lit("absent"))]
    )


def compute_hit_rates(gets: DataFrame) -> DataFrame:
    """Compute the outcome counts and hit rate of replayed gets, per cache and UTC hour."""
    outcome_counts = [
        F.count_if(F.col("outcome") == outcome).alias(f"{outcome}_gets")
        for outcome in OUTCOMES
    ]
    return (
        gets.groupBy("cache_name", hour_start(F.col("called_at")).alias("hour_start"))
        .agg(F.count("*").alias("gets"), *outcome_counts)
        .withColumn("hit_rate", F.col("hit_gets") / F.col("gets"))
    )


def build_value_history(calls: DataFrame, default_ttls: Mapping[str, int]) -> DataFrame:
    """Return each valid set with the call that overwrote or removed its value, and its hit and expired get counts."""
    timeline = _with_previous_change(
        get_key_changes(calls, default_ttls).drop("value"), calls, []
    )
    # Attribute each row to the value version it sees, and each set also to the one it writes, to avoid a self-join.
    versions = F.array(
        F.when(_previous_is_present(), F.col("previous")),
        F.when(
            F.col("op") == "set", F.struct(*timeline.schema["previous"].dataType.names)
        ),
    )
    is_read = F.col("op") == "get"
    is_originating_set = F.col("call_id") == F.col("stored.call_id")
    is_hit = is_live(F.col("called_at"), "stored.expires_at")
    version_stats = (
        timeline.select(
            *CACHE_KEY,
            "call_id",
            "op",
            "called_at",
            F.explode(versions).alias("stored"),
        )
        .filter(F.col("stored").isNotNull())
        .groupBy(*CACHE_KEY, "stored")
        .agg(
            F.count_if(is_read & is_hit).alias("hits"),
            F.count_if(is_read & ~is_hit).alias("expired_gets"),
            F.max(F.when(~is_read & ~is_originating_set, F.col("call_id"))).alias(
                "next_change"
            ),
            F.bool_or(F.col("op") == "delete").alias("was_deleted"),
        )
    )
    ended_by = (
        F.when(F.col("was_deleted"), "delete")
        .when(F.col("next_change").isNotNull(), "set")
        .when(F.col("stored.next_clear").isNotNull(), "clear")
    )
    return version_stats.select(
        "stored.call_id",
        *CACHE_KEY,
        "stored.expires_at",
        ended_by.alias("ended_by"),
        F.coalesce("next_change", "stored.next_clear").alias("end_call_id"),
        "hits",
        "expired_gets",
    )


def select_gets_and_sets(calls: DataFrame) -> DataFrame:
    """Select the gets and valid sets with only the columns `find_refills` needs. Calls are not deduplicated."""
    micros = F.unix_micros("called_at").alias("micros")
    return calls.filter(is_get() | is_set()).select(
        "call_id", *CACHE_KEY, micros, is_set().alias("is_set")
    )


def find_refills(traffic: DataFrame, within_seconds: int) -> DataFrame:
    """Match each get to the first strictly later set of its key, if that occurs within `within_seconds`.

    `traffic` holds rows from `select_gets_and_sets`.
    """
    # In reverse chronological order, the next set is the one most recently scanned.
    with_sort_keys = traffic.withColumns(
        {"_time": -F.col("micros"), "_call": F.bitwise_not("call_id")}
    )
    next_set = F.when(F.col("is_set"), F.struct("call_id", "micros"))
    slices = RangeSlices(with_sort_keys, CACHE_KEY, ["_time", "is_set", "_call"])
    scanned = slices.scan(with_sort_keys.distinct(), latest={"refill": next_set})
    wait_micros = F.col("refill.micros") - F.col("micros")
    is_within_window = wait_micros <= within_seconds * MICROS_PER_SECOND
    return scanned.filter(~F.col("is_set")).select(
        "call_id",
        *CACHE_KEY,
        F.when(is_within_window, F.col("refill.call_id")).alias("set_call_id"),
        F.when(is_within_window, wait_micros).alias("wait_micros"),
    )


def _with_previous_change(
    changes: DataFrame, calls: DataFrame, payload_columns: list[str]
) -> DataFrame:
    """Return the distinct changes and gets, each with the `previous` change to its key."""
    gets = calls.filter(is_get()).select(*_GET_COLUMNS, "op")
    slices = RangeSlices(union_all([changes, gets]), CACHE_KEY, ["call_id"])
    timeline = union_all([_with_next_clear(changes.distinct(), calls), gets.distinct()])
    change = F.when(
        F.col("op") != "get",
        F.struct("call_id", "op", "expires_at", "next_clear", *payload_columns),
    )
    return slices.scan(timeline, latest={"previous": change})


def _with_next_clear(changes: DataFrame, calls: DataFrame) -> DataFrame:
    """Add `next_clear` to each change: the call id of the next clear of its cache.

    Up to `MAX_LISTED_CLEARS` clears are broadcast as sorted arrays. Above that threshold, they are unioned with the
    changes and scanned in reverse order.
    """
    clears = calls.filter(F.col("op") == "clear").select("cache_name", "call_id", "op")
    clear_count = clears.count()
    if clear_count <= MAX_LISTED_CLEARS:
        clears_by_cache = clears.groupBy("cache_name").agg(
            F.sort_array(F.collect_set("call_id")).alias("clears")
        )
        next_clear = F.get(
            "clears", count_not_above(F.col("clears"), F.col("call_id"), clear_count)
        )
        joined = changes.join(F.broadcast(clears_by_cache), "cache_name", "left")
        return joined.withColumn("next_clear", next_clear).drop("clears")

    sort_keys = {
        "_is_stored": F.col("call_id").isNull(),
        "_call": F.bitwise_not("call_id"),
    }
    events = union_all([changes, clears.distinct()]).withColumns(sort_keys)
    next_clear = F.when(F.col("op") == "clear", F.col("call_id"))
    scanned = RangeSlices(events, ["cache_name"], [*sort_keys, "key"]).scan(
        events, latest={"next_clear": next_clear}
    )
    return scanned.filter(F.col("op") != "clear").drop(*sort_keys)


def _previous_is_present() -> Column:
    """Return whether the key's previous change was a set that has not been cleared since."""
    was_cleared = (F.col("previous.next_clear") < F.col("call_id")).eqNullSafe(True)
    return F.col("previous.op").eqNullSafe("set") & ~was_cleared


def _previous_is_live() -> Column:
    return is_live(F.col("called_at"), "previous.expires_at")
