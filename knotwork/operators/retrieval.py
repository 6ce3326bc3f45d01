"""Vector search, standalone or combined with the graph's filters, content and edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.functions.vectors import is_usable
from knotwork.operators.content import with_default_type
from knotwork.operators.edges import undirected_arcs
from knotwork.operators.embeddings import (
    MODEL_KEY,
    EmbeddingModel,
    embedded_nodes,
    filter_usable_embeddings,
)
from knotwork.operators.selection import build_node_matcher
from knotwork.operators.similarity import CosineSearch
from knotwork.plans.scratch import materialize
from knotwork.plans.skew import first_per_key, join_skewed, where_in
from knotwork.sources.schemas import EMBEDDING_KEY, Graph

DEFAULT_TOP_K = 25


def prepare_queries(
    requests: DataFrame, vector_size: int, top_k: int | None = None
) -> DataFrame:
    """Filter requests to those with a usable `query_vector` and a positive `top_k`.

    The `top_k` argument, if given, overrides the per-request value. `model` and `model_version` are copied to
    `embedding_model` and `embedding_version`; missing or empty values become null.
    """
    if top_k is not None:
        requests = requests.withColumn("top_k", F.lit(top_k))
    scope_columns = {
        embedding_col: (
            F.nullif(request_col, F.lit(""))
            if request_col in requests.columns
            else F.lit(None).cast("string")
        )
        for embedding_col, request_col in zip(MODEL_KEY, ("model", "model_version"))
    }
    return requests.filter(
        is_usable(F.col("query_vector"), vector_size) & (F.col("top_k") > 0)
    ).withColumns(scope_columns)


def similar(embeddings: DataFrame, requests: DataFrame, vector_size: int) -> DataFrame:
    """Return each request's `top_k` most similar embeddings, restricted to its model and version if specified."""
    search = CosineSearch(vector_size, EMBEDDING_KEY, scope=MODEL_KEY)
    return search.top_k(
        prepare_queries(requests, vector_size),
        filter_usable_embeddings(embeddings, vector_size),
    )


def search_all(
    embeddings: DataFrame,
    requests: DataFrame,
    vector_size: int,
    top_k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the node ids of each request's `top_k` most similar embeddings across all models, one per embedding."""
    search = CosineSearch(vector_size, ("node_id",))
    return search.top_k(
        prepare_queries(requests, vector_size, top_k),
        filter_usable_embeddings(embeddings, vector_size),
    )


def context(
    graph: Graph, embeddings: DataFrame, requests: DataFrame, vector_size: int
) -> DataFrame:
    """Return each request's `top_k` most similar distinct nodes, with name, type and content."""
    search = CosineSearch(vector_size, ("node_id",), scope=MODEL_KEY, best_per_key=True)
    node_embeddings = where_in(
        filter_usable_embeddings(embeddings, vector_size),
        graph.nodes.select("id"),
        "node_id",
    )
    hits = materialize(
        search.top_k(prepare_queries(requests, vector_size), node_embeddings)
    )
    nodes = graph.nodes.select(F.col("id").alias("node_id"), "name", "type")
    hit_content = where_in(
        with_default_type(graph.content), hits.select("node_id"), "node_id"
    )
    return join_skewed(
        join_skewed(hits, nodes, "node_id"), hit_content, "node_id", "left"
    ).select(*hits.columns, "name", "type", "content", "content_type")


def search_with_neighbors(
    graph: Graph,
    embeddings: DataFrame,
    requests: DataFrame,
    model: EmbeddingModel,
    top_k: int,
) -> DataFrame:
    """Return each request's `top_k` most similar nodes (`hops` 0) and their neighbours (`hops` 1).

    A neighbour inherits the `score` of its best-ranked adjacent hit, identified by `via_id`.
    """
    search = CosineSearch(model.vector_size, ("node_id",))
    ranked = search.top_k(
        prepare_queries(requests, model.vector_size, top_k),
        embedded_nodes(graph.nodes, embeddings, model),
    )
    hits = materialize(ranked.withColumnRenamed("node_id", "via_id"))
    neighbors = join_skewed(
        undirected_arcs(graph.edges).toDF("via_id", "node_id"), hits, "via_id"
    )
    valid_neighbors = where_in(
        neighbors, graph.nodes.select("id"), "node_id"
    ).withColumn("hops", F.lit(1))
    candidates = valid_neighbors.unionByName(
        hits.withColumns({"node_id": F.col("via_id"), "hops": F.lit(0)})
    )
    deduplicated = first_per_key(
        candidates, ["request_id", "node_id"], F.asc("hops"), F.asc("hit_rank")
    )
    return deduplicated.select("request_id", "node_id", "hops", "via_id", "score")


def hybrid(
    graph: Graph, embeddings: DataFrame, requests: DataFrame, model: EmbeddingModel
) -> DataFrame:
    """Return each request's `top_k` most similar nodes, applying its filters before scoring."""
    queries = prepare_queries(requests, model.vector_size)
    nodes = embedded_nodes(graph.nodes, embeddings, model).withColumnRenamed(
        "node_id", "id"
    )
    # Put each request's matches in their own cell, so the query vector is sent once rather than with every match.
    matches = build_node_matcher(graph.properties, queries)(nodes).withColumnsRenamed(
        {"request_id": "cell", "id": "node_id"}
    )
    queries_with_cells = queries.withColumn("cells", F.array("request_id"))
    return CosineSearch(model.vector_size, ("node_id",)).top_k(
        queries_with_cells, matches
    )
