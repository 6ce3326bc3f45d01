"""Streaming jobs over the chat call log. Rerunning a job with the same `output_dir` processes only new log files.

Each micro-batch appends to the job's tables. Set `compact` to compact them at the end of the run.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.jobs.output import output_folder
from knotwork.jobs.settings import MIDDAY, NEXT_MORNING, TURN_TTL_SECONDS
from knotwork.operators import chat
from knotwork.plans.frames import union_all
from knotwork.plans.slices import number_per_key
from knotwork.stores import ConversationStore, Tables
from knotwork.streaming import ChatSessions, CitationCounts, RecentTurns, StoreFeed


def stream_chat_store(
    spark: SparkSession,
    data_dir: str,
    *,
    ttl_seconds: int | None = TURN_TTL_SECONDS,
    files_per_batch: int | None = None,
    compact: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Update a conversation store from the stream of append and clear calls."""
    feed = StoreFeed(
        ConversationStore(spark, output_folder(spark, output_dir), ttl_seconds)
    )
    return feed.catch_up(
        Tables(spark, data_dir).stream("chat_calls", files_per_batch), compact=compact
    )


def chat_store_lifecycle(
    spark: SparkSession,
    data_dir: str,
    *,
    first_purge_at: datetime = MIDDAY,
    second_purge_at: datetime = NEXT_MORNING,
    ttl_seconds: int | None = TURN_TTL_SECONDS,
    files_per_batch: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream a day of calls into a conversation store in two stages, purging expired turns after each.

    Returns a snapshot of the stored turns after each stage. All other data is deleted.
    """
    tables = Tables(spark, data_dir)
    purge_times = {1: first_purge_at, 2: second_purge_at}
    store = ConversationStore(spark, output_folder(spark, output_dir), ttl_seconds)
    store.seed(tables["chat_turns"])
    calls = tables.stream("chat_calls", files_per_batch)
    StoreFeed(store).run_in_stages(
        calls,
        [first_purge_at],
        lambda stage: store.purge(purge_times[stage], version_no=stage),
    )
    store.reclaim(retain=len(purge_times))

    snapshots = union_all(
        store.read_with_call_ids(stage).withColumn("stage_no", F.lit(stage))
        for stage in purge_times
    )
    numbered_turns = number_per_key(
        snapshots, ["stage_no", "conversation_id"], ["call_id", "turn_idx"], "turn_no"
    )
    return numbered_turns.select(
        "stage_no", "conversation_id", "turn_no", *store.schema.names[2:]
    )


def stream_chat_last_turns(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = chat.DEFAULT_TURN_LIMIT,
    files_per_batch: int | None = None,
    compact: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain each conversation's `limit` most recent turns from the call stream."""
    turn_stream = RecentTurns(spark, output_folder(spark, output_dir), limit)
    recent_turns = turn_stream.catch_up(
        Tables(spark, data_dir).stream("chat_calls", files_per_batch), compact=compact
    )
    return recent_turns.select(
        "conversation_id",
        chat.chronological_turn_number(),
        "call_id",
        *chat.normalized_turn_columns(),
    )


def stream_chat_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_seconds: int = 1800,
    files_per_batch: int | None = None,
    compact: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Sessionize each conversation's streaming turns, splitting on inactivity gaps longer than `gap_seconds`."""
    sessions = ChatSessions(spark, output_folder(spark, output_dir), gap_seconds)
    return sessions.catch_up(
        Tables(spark, data_dir).stream("chat_calls", files_per_batch), compact=compact
    )


def stream_citation_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    compact: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Count citations per node in hourly windows over the stream of answers."""
    tables = Tables(spark, data_dir)
    counts = CitationCounts(
        spark, output_folder(spark, output_dir), tables["graph_nodes"]
    )
    return counts.catch_up(
        tables.stream("chat_calls", files_per_batch), compact=compact
    )
