"""Streaming targets derived from cache calls."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.functions.times import MICROS_PER_SECOND
from knotwork.operators import cache_replay
from knotwork.plans.frames import union_all
from knotwork.plans.skew import join_skewed
from knotwork.sources.schemas import CACHE_KEY
from knotwork.sources.snapshots import Snapshot
from knotwork.streaming.target import (
    Compactor,
    StreamTarget,
    make_log_compactor,
    read_log_in_range,
)


class CacheRefills(StreamTarget):
    """Pairs each cache get with the first subsequent set of the same key within `within_seconds`, if any.

    Each batch is matched against logged calls with the same key in the same or adjacent time buckets. A late-arriving
    set can only make a get's refill earlier, so the earliest match so far is the current result.
    """

    def __init__(self, spark: SparkSession, path: str, within_seconds: int):
        super().__init__(spark, path)
        self.within_seconds = within_seconds

    def read(self) -> DataFrame:
        return (
            self.table("pairs")
            .withColumn("wait_ms", F.expr("wait_micros div 1000"))
            .drop("wait_micros")
        )

    def _folds(self) -> Mapping[str, Compactor]:
        return {"pairs": self._earliest, "traffic": make_log_compactor("micros")}

    def _changes(self, batch: DataFrame, before: Snapshot) -> Mapping[str, DataFrame]:
        window_micros = self.within_seconds * MICROS_PER_SECOND
        period = F.floor(F.col("micros") / window_micros)
        calls = cache_replay.select_gets_and_sets(batch)
        affected_keys = calls.select(
            *CACHE_KEY, F.explode(F.sequence(period - 1, period + 1)).alias("period")
        ).distinct()
        logged_calls = read_log_in_range(
            before, "traffic", calls, "micros", window_micros
        ).withColumn("period", period)
        matching_calls = join_skewed(
            logged_calls, affected_keys, affected_keys.columns, "left_semi"
        ).drop("period")
        return {
            "pairs": cache_replay.find_refills(
                union_all([calls, matching_calls]), self.within_seconds
            ),
            "traffic": calls,
        }

    @staticmethod
    def _earliest(pairs: DataFrame) -> DataFrame:
        refill = F.when(
            F.col("set_call_id").isNotNull(), F.struct("wait_micros", "set_call_id")
        )
        earliest = pairs.groupBy("call_id", *CACHE_KEY).agg(
            F.min(refill).alias("refill")
        )
        return earliest.select(
            "call_id", *CACHE_KEY, "refill.set_call_id", "refill.wait_micros"
        )
