"""Chat history: ordered conversation turns with an optional TTL."""

from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.operators import chat
from knotwork.plans.frames import conform_to_schema
from knotwork.plans.skew import prefilter_by_keys, where_not_in
from knotwork.sources.schemas import CHAT_CALLS, CHAT_TURNS
from knotwork.sources.snapshots import Snapshot
from knotwork.stores.layout import PartitionLayout
from knotwork.stores.live import APPLIED_CALLS, ExpiringStore


class ConversationStore(ExpiringStore):
    """A store for append and clear calls. New turns expire `ttl_seconds` after their call, or never if no TTL is set.

    A new turn's `turn_idx` is its call ID plus an offset that sorts it after all seeded turns, so late-arriving appends
    are ordered correctly without renumbering. Turns are partitioned by expiry date and bucketed by conversation ID:
    a purge rewrites at most one day, a clear rewrites one bucket, and an append rewrites nothing.
    """

    kind = "conversations"
    schema = CHAT_TURNS
    rules = chat.CHANGE_RULES
    layout = PartitionLayout(
        group="coalesce(string(floor(unix_seconds(expires_at) / 86400)), 'never')",
        hashed=("conversation_id",),
        order=("conversation_id", "turn_idx"),
        key_tells_group=False,
    )

    def __init__(self, spark: SparkSession, path: str, ttl_seconds: int | None = None):
        super().__init__(spark, path)
        self.ttl_seconds = ttl_seconds

    def last_turns(
        self,
        as_of: datetime | None = None,
        limit: int = chat.DEFAULT_TURN_LIMIT,
        conversations: DataFrame | None = None,
    ) -> DataFrame:
        """Return the last `limit` turns unexpired at `as_of` (default: now), for all or the given conversations."""
        ids = (
            None
            if conversations is None
            else conversations.toDF("conversation_id").distinct()
        )
        turns = (
            self.read() if ids is None else prefilter_by_keys(self._read_near(ids), ids)
        )
        return chat.last_turns(turns, as_of or datetime.now(UTC), limit, ids)

    def append(self, turns: DataFrame) -> None:
        """Append turns in `call_id` order, using `called_at` as the creation time."""
        self.apply_calls(turns.withColumn("op", F.lit("append")))

    def clear_conversations(self, conversations: DataFrame) -> None:
        """Delete all turns for the conversation IDs in a single-column DataFrame."""
        ids = conversations.toDF("conversation_id")
        self._remove_keys(
            ids, lambda turns: where_not_in(turns, ids, "conversation_id")
        )

    def _writing_calls(self, call_log: DataFrame) -> DataFrame:
        return conform_to_schema(call_log, CHAT_CALLS).filter(
            ~F.col("op").eqNullSafe("read")
        )

    def _changes_of(self, calls: DataFrame) -> tuple[DataFrame, DataFrame]:
        return chat.get_turn_changes(calls, self.ttl_seconds), chat.refused_calls(calls)

    def _delivery_settings(
        self, before: Snapshot, min_call_id: int, start_from: DataFrame | None
    ) -> dict[str, Any]:
        """Compute the turn offset. The first batch sets it; only a new lowest negative call ID can increase it."""
        if before.folders(APPLIED_CALLS):
            last_seeded_turn = before.settings["last_seeded_turn"]
            offset = before.settings["turn_offset"]
        else:
            last_seeded_turn = (
                self._settled_rows(before, start_from).agg(F.max("turn_idx")).first()[0]
            )
            offset = 0
        required_offset = (
            0
            if last_seeded_turn is None
            else last_seeded_turn + 1 - min(min_call_id, 0)
        )
        return {
            "last_seeded_turn": last_seeded_turn,
            "turn_offset": max(offset, required_offset),
        }

    def _shown_columns(self, snapshot: Snapshot) -> list[str]:
        turn_idx_expr = f"coalesce(call_id + {snapshot.settings.get('turn_offset', 0)}L, turn_idx) AS turn_idx"
        return [
            turn_idx_expr if name == "turn_idx" else name for name in self.schema.names
        ]
