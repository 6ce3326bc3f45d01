"""Graph traversal jobs: subgraph views, neighborhoods and paths."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.jobs.output import open_output, publish
from knotwork.operators import edges, paths, views
from knotwork.operators.citations import get_cited_ids
from knotwork.operators.neighborhoods import around, nearest
from knotwork.plans.frames import union_all
from knotwork.plans.scratch import materialize
from knotwork.plans.skew import join_skewed, where_in
from knotwork.stores import Tables


def initial_view(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = views.DEFAULT_VIEW_SIZE,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the initial graph view: the subgraph induced by the `limit` oldest nodes.

    Writes the view's `nodes` (attribute values) and `edges` tables.
    """
    graph = Tables(spark, data_dir).graph()
    nodes = views.get_oldest_nodes(graph, limit)
    snapshot = publish(
        spark,
        output_dir,
        **views.build_induced_view(graph, nodes.select("id"))._asdict(),
    )
    elements = {"node": nodes, "edge": snapshot["edges"]}
    return union_all(
        df.select(F.lit(kind).alias("element_kind"), "*")
        for kind, df in elements.items()
    )


def induced_subgraph(
    spark: SparkSession,
    data_dir: str,
    *,
    node_types: Sequence[str] = ("person", "group", "topic"),
) -> DataFrame:
    """Return the edges whose endpoints are both nodes of the given types."""
    graph = Tables(spark, data_dir).graph()
    node_ids = graph.nodes.filter(F.col("type").isin(*node_types)).select("id")
    return edges.get_induced_edges(
        graph.edges.select(*views.EDGE_COLUMNS), node_ids
    ).withColumnRenamed("id", "edge_id")


def incident_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the incoming and outgoing edges of each node id cited in chat answers."""
    tables = Tables(spark, data_dir)
    incident = edges.get_incident_edges(
        tables["graph_edges"],
        get_cited_ids(tables["chat_turns"]),
        "id",
        "type",
        "weight",
    )
    return incident.select(
        "node_id",
        F.col("id").alias("edge_id"),
        "direction",
        "other_id",
        "type",
        "weight",
    )


def neighborhoods(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return the nodes and edges within the requested number of hops of each requested node.

    Writes the results to `elements`, along with their deduplicated `nodes` (attribute values) and `edges` tables.
    """
    tables = Tables(spark, data_dir)
    graph = tables.graph()
    output = open_output(spark, output_dir)
    elements = output.stage(around(graph, tables.requests("neighbors")))
    view = views.build_view_from_elements(graph, output.read(elements))
    return output.supersede({"elements": elements, **view._asdict()})["elements"]


def shortest_paths(
    spark: SparkSession,
    data_dir: str,
    *,
    max_hops: int = paths.MAX_HOPS,
    output_dir: str | None = None,
) -> DataFrame:
    """Find an unweighted shortest path between each requested pair of nodes, returning one row per step.

    Writes the results to `steps`, along with their deduplicated `nodes` (attribute values) and `edges` tables.
    """
    tables = Tables(spark, data_dir)
    graph = tables.graph()
    path_steps = materialize(
        paths.shortest_paths(
            graph.edges, tables.requests("path"), max_hops, graph.edge_index
        )
    )
    node_names = where_in(
        graph.nodes.select(F.col("id").alias("node_id"), "name"),
        path_steps.select("node_id"),
        "node_id",
    )
    steps_with_names = join_skewed(path_steps, node_names, "node_id", "left")
    steps = steps_with_names.select(
        "request_id", "step_no", "hops", "node_id", "name", "edge_id"
    )
    view = views.build_view(
        graph, path_steps.select("node_id"), path_steps.select("edge_id")
    )
    return publish(spark, output_dir, steps=steps, **view._asdict())["steps"]


def cheapest_paths(
    spark: SparkSession, data_dir: str, *, max_hops: int = paths.MAX_HOPS
) -> DataFrame:
    """Find the minimum total edge weight, within `max_hops` hops, between each requested pair of nodes."""
    tables = Tables(spark, data_dir)
    return paths.cheapest_paths(
        tables["graph_edges"], tables.requests("path"), max_hops, tables.edge_index()
    )


def nearest_content_node(
    spark: SparkSession, data_dir: str, *, max_hops: int = paths.MAX_HOPS
) -> DataFrame:
    """For each node, find the nearest node with content to use as fallback context for answers."""
    graph = Tables(spark, data_dir).graph()
    nodes = graph.nodes.select(F.col("id").alias("node_id"))
    content_nodes = nodes.join(
        graph.content.filter(F.col("content") != ""), "node_id", "left_semi"
    )
    nearest_nodes = nearest(graph.edges, content_nodes, max_hops).withColumnRenamed(
        "nearest_id", "content_node_id"
    )
    return nodes.join(nearest_nodes, "node_id", "left")
