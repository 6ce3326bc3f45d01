"""Jobs that update and read the conversation store."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from knotwork.functions.times import is_live
from knotwork.jobs.output import output_folder
from knotwork.jobs.settings import EXPORTED_AT, TURN_TTL_SECONDS
from knotwork.operators import chat, chat_replay
from knotwork.plans.slices import number_per_key
from knotwork.stores import ConversationStore, Tables
from knotwork.stores.base import DEFAULT_RETAINED


def chat_apply_calls(
    spark: SparkSession,
    data_dir: str,
    *,
    ttl_seconds: int | None = TURN_TTL_SECONDS,
    retain: int = DEFAULT_RETAINED,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply logged append and clear calls exactly once to the conversation store, which is seeded from the export.

    New turns expire after `ttl_seconds`, or never if it is None. Returns the stored turns with a `turn_no` column.
    """
    tables = Tables(spark, data_dir)
    store = ConversationStore(spark, output_folder(spark, output_dir), ttl_seconds)
    store.apply_calls(
        tables["chat_calls"],
        start_from=None if store.exists() else tables["chat_turns"],
    )
    store.reclaim(retain)
    key_col, *other_cols = store.schema.names
    return number_per_key(store.read(), [key_col], ["turn_idx"], "turn_no").select(
        key_col, "turn_no", *other_cols
    )


def chat_purge_expired(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = EXPORTED_AT,
    retain: int = 1,
    output_dir: str | None = None,
) -> DataFrame:
    """Reclaim space by deleting turns that expired before `as_of`, and return the remaining turns.

    A missing store is seeded from the export. Only the latest `retain` versions remain readable.
    """
    store = ConversationStore(spark, output_folder(spark, output_dir))
    store.purge(as_of, start_from=Tables(spark, data_dir)["chat_turns"])
    store.reclaim(retain)
    return store.read().withColumn("is_live", is_live(as_of))


def chat_last_turns(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = chat.DEFAULT_TURN_LIMIT,
    as_of: datetime = EXPORTED_AT,
) -> DataFrame:
    """Read the last `limit` live turns of every conversation, oldest first."""
    return chat.last_turns(Tables(spark, data_dir)["chat_turns"], as_of, limit)


def chat_read_replay(
    spark: SparkSession, data_dir: str, *, ttl_seconds: int | None = TURN_TTL_SECONDS
) -> DataFrame:
    """Reconstruct the history returned by each read call from the preceding appends, clears and expirations."""
    tables = Tables(spark, data_dir)
    return chat_replay.replay_reads(
        tables["chat_turns"], tables["chat_calls"], ttl_seconds
    )


def conversation_summary(
    spark: SparkSession, data_dir: str, *, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Summarize each stored conversation: size, roles, time span, grounding and live turns."""
    return chat.summarize_conversations(Tables(spark, data_dir)["chat_turns"], as_of)
