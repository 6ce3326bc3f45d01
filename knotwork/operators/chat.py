"""Conversation turn operators: apply calls, read the latest turns and summarize conversations."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from knotwork.functions.arrays import null_if_empty
from knotwork.functions.times import is_live, add_seconds
from knotwork.operators.changes import ChangeRules
from knotwork.plans.skew import join_skewed, top_per_key, where_in
from knotwork.plans.slices import number_per_key

OPS = ("append", "read", "clear")
DEFAULT_TURN_LIMIT = 20
CHANGE_RULES = ChangeRules(key=("conversation_id", "call_id"), scope="conversation_id")


def is_append() -> Column:
    """Return whether a call is an append with a non-null `conversation_id`, `role` and `content`."""
    is_complete = (
        F.col("conversation_id").isNotNull()
        & F.col("role").isNotNull()
        & F.col("content").isNotNull()
    )
    return (F.col("op") == "append") & is_complete


def is_clear() -> Column:
    """Return whether a call clears a conversation."""
    return (F.col("op") == "clear") & F.col("conversation_id").isNotNull()


def is_assistant() -> Column:
    """Return whether a turn has the assistant role. Any other role is treated as user."""
    return F.col("role") == "assistant"


def normalized_turn_columns() -> list[Column]:
    """Return a turn's `role`, `content` and `timestamp_ms` columns, normalized for readers with defaults for nulls."""
    return [
        F.when(is_assistant(), "assistant").otherwise("user").alias("role"),
        F.coalesce("content", F.lit("")).alias("content"),
        F.coalesce(F.unix_millis("created_at"), F.lit(0)).alias("timestamp_ms"),
    ]


def refused_calls(calls: DataFrame) -> DataFrame:
    """Return the distinct rejected calls (unknown ops and incomplete appends) with their `reason`."""
    reason = F.when(~F.col("op").isin(*OPS), "unknown_op").when(
        (F.col("op") == "append") & ~is_append(), "incomplete_append"
    )
    return (
        calls.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .distinct()
    )


def get_turn_changes(calls: DataFrame, ttl_seconds: int | None) -> DataFrame:
    """Return valid appends and clears as changes, with the call id as `turn_idx`. Calls are not deduplicated."""
    return calls.filter(is_append() | is_clear()).select(
        "conversation_id",
        F.col("call_id").alias("turn_idx"),
        "role",
        "content",
        null_if_empty(F.col("retrieved_node_ids")).alias("retrieved_node_ids"),
        F.col("called_at").alias("created_at"),
        add_seconds(F.col("called_at"), ttl_seconds).alias("expires_at"),
        "call_id",
        F.when(is_clear(), "clear").otherwise("set").alias("op"),
    )


def assign_turn_indices(new_turns: DataFrame, existing_turns: DataFrame) -> DataFrame:
    """Number the new turns sequentially, continuing from their conversation's max `turn_idx` in `existing_turns`."""
    numbered = number_per_key(new_turns, ["conversation_id"], ["turn_idx"], "place")
    max_indices = existing_turns.groupBy("conversation_id").agg(
        F.max("turn_idx").alias("highest")
    )
    joined = join_skewed(numbered, max_indices, "conversation_id", "left")
    return joined.withColumn(
        "turn_idx", F.coalesce("highest", F.lit(0)) + F.col("place")
    ).drop("highest", "place")


def get_latest_turns(turns: DataFrame, limit: int) -> DataFrame:
    """Return the `limit` turns with the highest `turn_idx` in each conversation."""
    return top_per_key(
        turns, ["conversation_id"], [F.desc("turn_idx")], limit, "_age"
    ).drop("_age")


def chronological_turn_number() -> Column:
    """Return the chronological `turn_no` within each conversation. Use on turns already limited per conversation."""
    return (
        F.row_number()
        .over(Window.partitionBy("conversation_id").orderBy("turn_idx"))
        .alias("turn_no")
    )


def last_turns(
    turns: DataFrame,
    as_of: datetime,
    limit: int = DEFAULT_TURN_LIMIT,
    conversations: DataFrame | None = None,
) -> DataFrame:
    """Return the last `limit` live turns of each conversation, numbered oldest first.

    If the single-column DataFrame `conversations` is given, the result is filtered to those conversations.
    """
    if conversations is not None:
        turns = where_in(turns, conversations, "conversation_id")
    return get_latest_turns(turns.filter(is_live(as_of)), limit).select(
        "conversation_id",
        chronological_turn_number(),
        "turn_idx",
        *normalized_turn_columns(),
        null_if_empty(F.col("retrieved_node_ids")).alias("retrieved_node_ids"),
    )


def summarize_conversations(turns: DataFrame, as_of: datetime) -> DataFrame:
    """Summarize each conversation: turn counts by role and liveness, content length, cited nodes and time span."""
    totals = turns.groupBy("conversation_id").agg(
        F.count("*").alias("turn_count"),
        F.count_if(is_assistant()).alias("assistant_turns"),
        F.count_if(~is_assistant()).alias("user_turns"),
        F.count_if(is_live(as_of)).alias("live_turns"),
        F.sum(F.coalesce(F.length("content"), F.lit(0))).alias("content_chars"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
    cited_node_counts = (
        turns.select(
            "conversation_id", F.explode("retrieved_node_ids").alias("node_id")
        )
        .groupBy("conversation_id")
        .agg(F.count_distinct("node_id").alias("distinct_nodes"))
    )
    *leading_columns, first_at, last_at = totals.columns
    joined = totals.join(cited_node_counts, "conversation_id", "left").fillna(
        {"distinct_nodes": 0}
    )
    return joined.select(*leading_columns, "distinct_nodes", first_at, last_at)
