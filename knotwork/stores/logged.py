"""Combined updates and record listing for the three stores that an application writes to through call logs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.plans.frames import conform_to_schema, run_concurrently, union_all
from knotwork.plans.slices import number_per_key
from knotwork.sources import schemas
from knotwork.sources.exports import Exports
from knotwork.sources.schemas import (
    CACHE_KEY,
    EMBEDDING_KEY,
    INSTANT,
    TEXT,
    TEXTS,
    VECTOR,
    columns,
)
from knotwork.stores.base import DEFAULT_RETAINED
from knotwork.stores.cache import CacheStore
from knotwork.stores.conversations import ConversationStore
from knotwork.stores.embeddings import EmbeddingStore
from knotwork.stores.provisioning import DEFAULT_PREFIX

EXPORT_NAME_BY_LOG = {
    "chat_calls": "chat_turns",
    "cache_calls": "cache_entries",
    "embedding_writes": "node_embeddings",
}
_RECORD_SCHEMA = columns(
    store_name=TEXT,
    record_key=TEXTS,
    role=TEXT,
    text_value=TEXT,
    embedding=VECTOR,
    expires_at=INSTANT,
)


class LoggedStores:
    """The `conversations`, `cache` and `embeddings` stores under `root`, at the paths used by `provision`."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        prefix: str = DEFAULT_PREFIX,
        vector_size: int = schemas.DEFAULT_VECTOR_SIZE,
        ttl_seconds: int | None = None,
        default_ttls: Mapping[str, int] | None = None,
    ):
        self.spark = spark
        self.conversations = ConversationStore(
            spark, f"{root}/{prefix}{ConversationStore.kind}", ttl_seconds
        )
        self.cache = CacheStore(
            spark, f"{root}/{prefix}{CacheStore.kind}", default_ttls
        )
        self.embeddings = EmbeddingStore(
            spark, f"{root}/{prefix}{EmbeddingStore.kind}", vector_size
        )

    def apply(
        self,
        calls_by_log: Mapping[str, DataFrame],
        exports: Exports,
        retain: int = DEFAULT_RETAINED,
    ) -> None:
        """Apply a batch of calls from some or all logs, keyed by log name, and clean up superseded data.

        `exports` is read only to seed a missing store. Each store is updated atomically; after an interruption,
        reapplying the same batch updates the remaining stores.
        """
        if unknown_logs := calls_by_log.keys() - EXPORT_NAME_BY_LOG.keys():
            raise ValueError(f"No such log: {', '.join(sorted(unknown_logs))}")
        stores = dict(
            zip(EXPORT_NAME_BY_LOG, (self.conversations, self.cache, self.embeddings))
        )

        def update_store(log_name: str) -> None:
            store = stores[log_name]
            seed = None if store.exists() else exports[EXPORT_NAME_BY_LOG[log_name]]
            if log_name in calls_by_log:
                store.apply_calls(calls_by_log[log_name], start_from=seed)
                store.reclaim(retain)
            elif seed is not None:
                store.seed(seed)

        run_concurrently(self.spark, update_store, stores)

    def records(self) -> DataFrame:
        """Return all records, including expired ones, keyed by `store_name` and `record_key`.

        A turn's key ends with its position in the conversation.
        """
        turns = number_per_key(
            self.conversations.read(), ["conversation_id"], ["turn_idx"], "position"
        )
        sources = (
            (self.conversations.kind, turns, ("conversation_id", "position")),
            (self.cache.kind, self.cache.read(), CACHE_KEY),
            (self.embeddings.kind, self.embeddings.read(), EMBEDDING_KEY),
        )
        return union_all(
            conform_to_schema(to_common_records(*source), _RECORD_SCHEMA)
            for source in sources
        )


def to_common_records(
    kind: str, df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Convert a store's rows to the common record format: `store_name`, `record_key` and, if present, `text_value`."""
    record_key = F.array(*[F.col(column).cast(TEXT) for column in key_columns])
    keyed = df.withColumns({"store_name": F.lit(kind), "record_key": record_key})
    return keyed.withColumnsRenamed(
        dict.fromkeys(("reasoning", "content", "value"), "text_value")
    )
