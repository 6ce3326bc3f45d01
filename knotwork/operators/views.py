"""Build subgraph views for display in applications."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.operators.attributes import decoded_values
from knotwork.operators.edges import get_induced_edges
from knotwork.plans.scratch import materialize
from knotwork.sources.schemas import ENDPOINT_COLUMNS, Graph

DEFAULT_VIEW_SIZE = 100
EDGE_COLUMNS = ("id", *ENDPOINT_COLUMNS, "type", "weight")
Describe = Callable[[Graph, DataFrame], DataFrame]


class View(NamedTuple):
    """A subgraph: `nodes` with attributes (one value per row by default), `edges` with endpoints, type and weight."""

    nodes: DataFrame
    edges: DataFrame


def get_oldest_nodes(graph: Graph, limit: int) -> DataFrame:
    """Return the `id`, `name` and `type` of the first `limit` nodes, ordered by creation time (nulls last), then id."""
    oldest = graph.nodes.orderBy(F.asc_nulls_last("created_at"), "id").limit(limit)
    return materialize(oldest.select("id", "name", "type"))


def build_induced_view(
    graph: Graph, node_ids: DataFrame, describe: Describe = decoded_values
) -> View:
    """Build a view of the subgraph induced by `node_ids`."""
    return View(
        describe(graph, node_ids),
        get_induced_edges(graph.edges.select(*EDGE_COLUMNS), node_ids),
    )


def build_view(
    graph: Graph,
    node_ids: DataFrame,
    edge_ids: DataFrame,
    describe: Describe = decoded_values,
) -> View:
    """Build a view of the given nodes and edges, ignoring duplicate ids."""
    # Edge ids are not hot keys, so this join can reuse the shuffle that deduplicated `edge_ids`.
    edges = graph.edges.select(*EDGE_COLUMNS).join(
        edge_ids.toDF("id"), "id", "left_semi"
    )
    return View(describe(graph, node_ids), edges)


def build_view_from_elements(
    graph: Graph, elements: DataFrame, describe: Describe = decoded_values
) -> View:
    """Build a view of the nodes and edges referenced by `(element_kind, id)` rows."""
    ids = (
        elements.filter(F.col("element_kind") == kind).select("id").distinct()
        for kind in ("node", "edge")
    )
    return build_view(graph, *ids, describe)
