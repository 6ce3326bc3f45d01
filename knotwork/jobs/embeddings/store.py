"""Jobs that write to the embedding store and keep it in sync with the graph."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.jobs.output import output_folder, publish
from knotwork.jobs.settings import CURRENT_MODEL, MIDDAY, VECTOR_SIZE
from knotwork.operators import embeddings, retrieval
from knotwork.operators.embeddings import EmbeddingModel
from knotwork.sources.schemas import EMBEDDING_KEY
from knotwork.stores import EmbeddingStore, Tables
from knotwork.stores.base import DEFAULT_RETAINED
from knotwork.streaming import StoreFeed


def embedding_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    vector_size: int = VECTOR_SIZE,
    retain: int = DEFAULT_RETAINED,
    output_dir: str | None = None,
) -> DataFrame:
    """Validate the logged embedding writes and upsert each exactly once. A new store is seeded from the export."""
    tables = Tables(spark, data_dir)
    store = EmbeddingStore(spark, output_folder(spark, output_dir), vector_size)
    merged = store.upsert(
        tables["embedding_writes"],
        start_from=None if store.exists() else tables["node_embeddings"],
    )
    store.reclaim(retain)
    return merged


def stream_embedding_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    vector_size: int = VECTOR_SIZE,
    files_per_batch: int | None = None,
    compact: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert the stream of embedding writes into the embedding store."""
    tables = Tables(spark, data_dir)
    store = EmbeddingStore(spark, output_folder(spark, output_dir), vector_size)
    store.seed(tables["node_embeddings"])
    StoreFeed(store).catch_up(
        tables.stream("embedding_writes", files_per_batch), compact=compact
    )
    last_write_id = F.col("call_id").alias("last_write_id")
    return store.read_with_call_ids().select(
        *EMBEDDING_KEY, "embedding", "generated_at", last_write_id
    )


def embedding_store_lifecycle(
    spark: SparkSession,
    data_dir: str,
    *,
    first_prune_at: datetime = MIDDAY,
    top: int = retrieval.DEFAULT_TOP_K,
    retain: int = 1,
    vector_size: int = VECTOR_SIZE,
    files_per_batch: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply streamed writes and two pruning passes to an embedding store, then return each query's `top` hits.

    Storage for pruned and replaced vectors is reclaimed unless one of the latest `retain` versions references them.
    """
    tables = Tables(spark, data_dir)
    store = EmbeddingStore(spark, output_folder(spark, output_dir), vector_size)
    store.seed(tables["node_embeddings"])
    writes = tables.stream("embedding_writes", files_per_batch)
    StoreFeed(store).run_in_stages(
        writes,
        [first_prune_at],
        lambda version: store.prune(tables.graph(), version_no=version),
    )
    store.reclaim(retain)
    return store.similar(
        tables.requests("vector").select(
            "request_id", "query_vector", F.lit(top).alias("top_k")
        )
    )


def parse_vector_text(
    spark: SparkSession, data_dir: str, *, vector_size: int = VECTOR_SIZE
) -> DataFrame:
    """Parse text-encoded vectors into numeric arrays without failing on malformed input."""
    return embeddings.salvage_writes(
        Tables(spark, data_dir)["embedding_writes"], vector_size
    )


def embedding_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the logged writes by exact key and report which already exist in the store."""
    tables = Tables(spark, data_dir)
    return embeddings.lookup(tables["node_embeddings"], tables["embedding_writes"])


def embedding_backlog(
    spark: SparkSession,
    data_dir: str,
    *,
    model: EmbeddingModel = CURRENT_MODEL,
    output_dir: str | None = None,
) -> DataFrame:
    """List content with missing or stale embeddings and write it, including the text, to the `work_list` table."""
    tables = Tables(spark, data_dir)
    backlog = embeddings.find_embedding_backlog(
        tables.graph(), tables["node_embeddings"], model
    )
    return publish(spark, output_dir, work_list=backlog)["work_list"].drop("content")


def embedding_prune(
    spark: SparkSession,
    data_dir: str,
    *,
    vector_size: int = VECTOR_SIZE,
    output_dir: str | None = None,
) -> DataFrame:
    """Remove embeddings of deleted nodes and outdated content revisions so that searches no longer return them."""
    tables = Tables(spark, data_dir)
    store = EmbeddingStore(spark, output_folder(spark, output_dir), vector_size)
    outcomes = store.prune(
        tables.graph(), start_from=None if store.exists() else tables["node_embeddings"]
    )
    store.reclaim(DEFAULT_RETAINED)
    return outcomes.select(*EMBEDDING_KEY, "outcome")


def embedding_coverage(
    spark: SparkSession, data_dir: str, *, vector_size: int = VECTOR_SIZE
) -> DataFrame:
    """Report embedding coverage and freshness per model version and node type."""
    tables = Tables(spark, data_dir)
    return embeddings.compute_coverage(
        tables.graph(), tables["node_embeddings"], vector_size
    )


def embedding_revision_drift(
    spark: SparkSession, data_dir: str, *, vector_size: int = VECTOR_SIZE
) -> DataFrame:
    """Measure embedding drift between consecutive content revisions of each node."""
    return embeddings.compute_revision_drift(
        Tables(spark, data_dir)["node_embeddings"], vector_size
    )
