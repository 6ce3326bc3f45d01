"""Streaming targets derived from chat calls."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from knotwork.functions.times import hour_start, period_start, add_seconds
from knotwork.operators import chat
from knotwork.operators.attributes import node_types
from knotwork.operators.citations import explode_citations
from knotwork.plans.frames import union_all
from knotwork.plans.skew import first_per_key, join_skewed, where_in
from knotwork.sources.snapshots import Snapshot
from knotwork.streaming.target import (
    REJECTED_CALLS,
    Compactor,
    StreamTarget,
    make_log_compactor,
    read_log_in_range,
    filter_unlogged_rows,
)


class RecentTurns(StreamTarget):
    """Tracks each conversation's latest `limit` turns since its last clear, using the call id as `turn_idx`.

    The last clear is retained as a tombstone to filter out late-arriving appends.
    """

    def __init__(self, spark: SparkSession, path: str, limit: int):
        super().__init__(spark, path)
        self.limit = limit

    def read(self) -> DataFrame:
        return chat.CHANGE_RULES.written(self.table("turns"))

    def _folds(self) -> Mapping[str, Compactor]:
        return {
            "turns": self._most_recent,
            REJECTED_CALLS: make_log_compactor("call_id"),
        }

    def _changes(self, batch: DataFrame, before: Snapshot) -> Mapping[str, DataFrame]:
        return {
            "turns": chat.get_turn_changes(batch, ttl_seconds=None),
            REJECTED_CALLS: chat.refused_calls(batch),
        }

    def _most_recent(self, changes: DataFrame) -> DataFrame:
        """Return the latest `limit` changes per conversation.

        A clear precedes all surviving turns, so it is dropped only once it can no longer affect the result.
        """
        return chat.get_latest_turns(chat.CHANGE_RULES.fold(changes), self.limit)


class ChatSessions(StreamTarget):
    """Sessionizes each conversation into runs of turns at most `gap_seconds` apart, including open sessions.

    Each batch appends partial sessions and compaction merges adjacent ones, so a late turn can bridge two sessions.
    Turns are pre-aggregated into time buckets of `gap_seconds`, so even the busiest conversation has few partial sessions.
    """

    def __init__(self, spark: SparkSession, path: str, gap_seconds: int):
        super().__init__(spark, path)
        self.gap_seconds = gap_seconds

    def read(self) -> DataFrame:
        return self.table("sessions")

    def _folds(self) -> Mapping[str, Compactor]:
        return {
            "sessions": self._join_fragments,
            "counted_calls": make_log_compactor("call_id"),
        }

    def _changes(self, batch: DataFrame, before: Snapshot) -> Mapping[str, DataFrame]:
        appends = (
            batch.filter(chat.is_append())
            .select("call_id", "conversation_id", "called_at", "role")
            .distinct()
        )
        new_appends = filter_unlogged_rows(before, "counted_calls", appends, "call_id")
        period = period_start(F.col("called_at"), self.gap_seconds).alias("period")
        partial_sessions = new_appends.groupBy("conversation_id", period).agg(
            F.min("called_at").alias("first_at"),
            F.max("called_at").alias("last_at"),
            F.count("*").alias("turn_count"),
            F.count_if(chat.is_assistant()).alias("assistant_turns"),
        )
        return {
            "sessions": partial_sessions.drop("period"),
            "counted_calls": new_appends.select("call_id"),
        }

    def _join_fragments(self, partial_sessions: DataFrame) -> DataFrame:
        window = Window.partitionBy("conversation_id").orderBy("first_at")
        previous_end = F.max("last_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            partial_sessions.withColumn(
                "opens", F.col("first_at") > add_seconds(previous_end, self.gap_seconds)
            )
            .withColumn("session", F.count_if("opens").over(window))
            .groupBy("conversation_id", "session")
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                *[
                    F.sum(column).alias(column)
                    for column in ("turn_count", "assistant_turns")
                ],
            )
            .drop("session")
        )


class CitationCounts(StreamTarget):
    """Counts citing turns and distinct conversations per UTC hour and cited node id, with the node type from `nodes`.

    Each batch recomputes only the affected hours and ids. Counts never decrease, so the highest is the current one.
    """

    def __init__(self, spark: SparkSession, path: str, nodes: DataFrame):
        super().__init__(spark, path)
        self.nodes = nodes

    def read(self) -> DataFrame:
        return self.table("counts").select(
            "hour_start", "node_id", "node_type", "turn_count", "conversation_count"
        )

    def _folds(self) -> Mapping[str, Compactor]:
        return {
            "counts": lambda df: first_per_key(
                df, ["hour_start", "node_id"], F.desc("turn_count")
            ),
            "citations": make_log_compactor("hour"),
        }

    def _changes(self, batch: DataFrame, before: Snapshot) -> Mapping[str, DataFrame]:
        hour = F.unix_seconds(hour_start(F.col("called_at"))).alias("hour")
        join_keys = ["hour", "node_id"]
        citations = batch.filter(chat.is_append()).select(
            hour, explode_citations(), "conversation_id", "call_id"
        )
        logged_citations = read_log_in_range(before, "citations", citations, "hour")
        counts = (
            union_all(
                [
                    citations,
                    join_skewed(
                        logged_citations,
                        citations.select(*join_keys).distinct(),
                        join_keys,
                        "left_semi",
                    ),
                ]
            )
            .groupBy(
                F.timestamp_seconds("hour").alias("hour_start"),
                "node_id",
                "conversation_id",
            )
            .agg(F.count_distinct("call_id").alias("turns"))
            .groupBy("hour_start", "node_id")
            .agg(
                F.sum("turns").alias("turn_count"),
                F.count("*").alias("conversation_count"),
            )
        )
        cited_node_types = where_in(
            node_types(self.nodes), citations.select("node_id").distinct(), "node_id"
        )
        return {
            "counts": join_skewed(counts, cited_node_types, "node_id", "left"),
            "citations": citations,
        }
