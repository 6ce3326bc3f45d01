"""Graph export and import in JSON Lines format, for tools that do not read Parquet."""

from pyspark.sql import functions as F

from knotwork.plans.frames import union_all
from knotwork.sources.schemas import Graph
from knotwork.sources.snapshots import Snapshot

_NODE_RECORDS = ("node", "property", "content")


def export_graph(graph: Graph, target: Snapshot) -> Snapshot:
    """Publish the graph as the JSON Lines tables `nodes` and `edges`, replacing any previous export.

    Each line of `nodes` holds one record under the key `node`, `property` or `content`, so line length does not grow
    with a node's property count.
    """
    records = union_all(
        df.select(F.struct("*").alias(kind))
        for kind, df in zip(
            _NODE_RECORDS, (graph.nodes, graph.properties, graph.content)
        )
    )
    return target.supersede(
        target.stage_all({"nodes": records, "edges": graph.edges}, "json")
    )


def import_graph(snapshot: Snapshot) -> Graph:
    """Read a graph written by `export_graph`, using the schemas recorded at export."""
    records = snapshot["nodes"]
    nodes, properties, content = (
        records.filter(F.col(kind).isNotNull()).select(f"{kind}.*")
        for kind in _NODE_RECORDS
    )
    return Graph(nodes, snapshot["edges"], properties, content)
