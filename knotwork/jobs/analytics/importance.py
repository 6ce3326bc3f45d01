"""Node centrality and link prediction jobs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.jobs.output import publish
from knotwork.learning import links
from knotwork.operators import ranking
from knotwork.operators.simple_graph import SimpleGraph
from knotwork.stores import Tables

LINK_TRAINING_CUTOFF = datetime(2026, 2, 1, tzinfo=UTC)


def node_pagerank(
    spark: SparkSession, data_dir: str, *, iterations: int = ranking.PAGERANK_ITERATIONS
) -> DataFrame:
    """Compute weighted PageRank for all nodes, for ordering views and search results."""
    return ranking.pagerank(Tables(spark, data_dir).graph(), iterations)


def related_nodes_by_walk(
    spark: SparkSession,
    data_dir: str,
    *,
    min_share: float = 0.01,
    tolerance: float = ranking.WALK_TOLERANCE,
) -> DataFrame:
    """Find the nodes most related to each requested node using approximate personalized PageRank."""
    tables = Tables(spark, data_dir)
    graph = SimpleGraph(tables["graph_nodes"], tables["graph_edges"])
    return ranking.personalized_pagerank(
        graph,
        tables.requests("neighbors").select("node_id"),
        min_share,
        tolerance=tolerance,
    )


def bridge_node_estimates(
    spark: SparkSession,
    data_dir: str,
    *,
    tolerance: float = ranking.BRIDGE_TOLERANCE,
    top: int = ranking.TOP_BRIDGES,
) -> DataFrame:
    """Estimate betweenness centrality to identify the nodes whose removal would most affect path search.

    Cost depends on `tolerance`, the relative standard error allowed for the `top` nodes; 0 gives exact values.
    """
    graph = Tables(spark, data_dir).graph()
    return ranking.betweenness(SimpleGraph(graph.nodes, graph.edges), tolerance, top)


def link_prediction(
    spark: SparkSession,
    data_dir: str,
    *,
    known_before: datetime = LINK_TRAINING_CUTOFF,
    per_node: int = 10,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a link prediction model on historical edges and suggest new links for every node.

    Uses only edges that are undated or older than `known_before`. Writes `model` and scores with the persisted copy.
    """
    tables = Tables(spark, data_dir)
    training_edges = tables["graph_edges"].filter(
        F.col("created_at").isNull() | (F.col("created_at") < known_before)
    )
    graph = SimpleGraph(tables["graph_nodes"], training_edges)
    return links.suggest_links(
        graph,
        publish(spark, output_dir, model=links.fit(graph, per_node))["model"],
        per_node,
    )
