"""Vector similarity search jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.jobs.output import output_folder
from knotwork.jobs.settings import CURRENT_MODEL, VECTOR_SIZE
from knotwork.operators import embeddings, retrieval
from knotwork.operators.embeddings import EmbeddingModel
from knotwork.stores import Tables, VectorIndex
from knotwork.stores.vector_index import DEFAULT_RECALL
from knotwork.streaming import SearchAlerts


def similar_top_k(
    spark: SparkSession, data_dir: str, *, vector_size: int = VECTOR_SIZE
) -> DataFrame:
    """Run an exact top-k similarity search for each query vector, optionally filtered by model and version."""
    tables = Tables(spark, data_dir)
    return retrieval.similar(
        tables["node_embeddings"], tables.requests("vector"), vector_size
    )


def search_vector(
    spark: SparkSession,
    data_dir: str,
    *,
    top: int = retrieval.DEFAULT_TOP_K,
    vector_size: int = VECTOR_SIZE,
) -> DataFrame:
    """Return the `top` most similar embeddings for each query vector across all models and versions."""
    tables = Tables(spark, data_dir)
    return retrieval.search_all(
        tables["node_embeddings"], tables.requests("vector"), vector_size, top
    )


def similar_top_k_indexed(
    spark: SparkSession,
    data_dir: str,
    *,
    recall: float = DEFAULT_RECALL,
    vector_size: int = VECTOR_SIZE,
    output_dir: str | None = None,
) -> DataFrame:
    """Build and persist an approximate nearest neighbor (cosine) index, then run the vector searches against it."""
    tables = Tables(spark, data_dir)
    index = VectorIndex(spark, output_folder(spark, output_dir))
    index.build(tables["node_embeddings"], vector_size)
    return index.search(tables.requests("vector"), recall=recall)


def vector_index_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    top: int = retrieval.DEFAULT_TOP_K,
    vector_size: int = VECTOR_SIZE,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge the logged embedding writes into the index, then return the `top` hits for each query vector.

    If no index exists at `output_dir`, one is first built from the exported embeddings.
    """
    tables = Tables(spark, data_dir)
    index = VectorIndex(spark, output_folder(spark, output_dir))
    if not index.exists():
        index.build(tables["node_embeddings"], vector_size)
    validated_writes = embeddings.validate_writes(
        tables["embedding_writes"], vector_size
    )
    index.refresh(
        embeddings.get_latest_writes(embeddings.get_valid_writes(validated_writes))
    )
    requests = tables.requests("vector").select(
        "request_id", "query_vector", F.lit(top).alias("top_k")
    )
    return index.search(requests, digits=None)


def retrieval_context(
    spark: SparkSession, data_dir: str, *, vector_size: int = VECTOR_SIZE
) -> DataFrame:
    """Retrieve each query's most similar distinct nodes, with their names and content, as RAG context."""
    tables = Tables(spark, data_dir)
    return retrieval.context(
        tables.graph(),
        tables["node_embeddings"],
        tables.requests("vector"),
        vector_size,
    )


def retrieval_expand(
    spark: SparkSession,
    data_dir: str,
    *,
    top: int = 5,
    model: EmbeddingModel = CURRENT_MODEL,
) -> DataFrame:
    """Expand each query's `top` vector search hits with their one-hop neighbors in the graph."""
    tables = Tables(spark, data_dir)
    return retrieval.search_with_neighbors(
        tables.graph(), tables["node_embeddings"], tables.requests("hybrid"), model, top
    )


def hybrid_search(
    spark: SparkSession, data_dir: str, *, model: EmbeddingModel = CURRENT_MODEL
) -> DataFrame:
    """Find the most similar nodes among those that match a request's type, name and tag filters."""
    tables = Tables(spark, data_dir)
    requests = tables.requests("hybrid").drop("attribute_values")
    return retrieval.hybrid(tables.graph(), tables["node_embeddings"], requests, model)


def edge_cosine_scores(
    spark: SparkSession, data_dir: str, *, model: EmbeddingModel = CURRENT_MODEL
) -> DataFrame:
    """Score each edge by the cosine similarity of its source and target embeddings."""
    tables = Tables(spark, data_dir)
    return embeddings.score_edges(
        tables["graph_edges"],
        embeddings.get_latest_vectors(tables["node_embeddings"], model),
    )


def stream_standing_searches(
    spark: SparkSession,
    data_dir: str,
    *,
    min_score: float = 0.75,
    vector_size: int = VECTOR_SIZE,
    files_per_batch: int | None = None,
    compact: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Emit an alert when a new embedding's similarity to a saved query vector meets the `min_score` threshold."""
    tables = Tables(spark, data_dir)
    alerts = SearchAlerts(
        spark,
        output_folder(spark, output_dir),
        tables.requests("vector"),
        min_score,
        vector_size,
    )
    return alerts.catch_up(
        tables.stream("embedding_writes", files_per_batch), compact=compact
    )
