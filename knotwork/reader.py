"""Single-request graph reads for notebooks and scripts. Each call runs a batch operator on one request."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.operators import (
    content,
    neighborhoods,
    paging,
    paths,
    selection,
    typed,
    views,
)
from knotwork.operators.documents import documents
from knotwork.operators.views import View
from knotwork.plans.scratch import materialize
from knotwork.sources.requests import property_text, request_frame
from knotwork.sources.schemas import Graph


class Page(NamedTuple):
    """A page of attribute documents with their `item_no`, the total match count, and whether more pages follow."""

    items: DataFrame
    total: int
    has_more: bool


class GraphReader:
    """Interactive graph reader. Every call runs a Spark job, so batch requests through the operators instead of looping.

    With `variants`, attributes and metadata are VARIANT values instead of JSON strings.
    """

    def __init__(self, graph: Graph, *, variants: bool = False):
        self.graph = graph
        self._requests = partial(request_frame, graph.nodes.sparkSession)
        self._documents = typed.typed_documents if variants else documents
        self._fetch = typed.typed_content if variants else content.fetch

    def initial_view(self, limit: int = views.DEFAULT_VIEW_SIZE) -> View:
        """Return the subgraph induced by the `limit` oldest nodes."""
        return views.build_induced_view(
            self.graph,
            views.get_oldest_nodes(self.graph, limit).select("id"),
            self._documents,
        )

    def nodes(self, *ids: str) -> DataFrame:
        """Return the attribute documents of the given nodes, skipping unknown IDs."""
        return self._documents(self.graph, self._ids(ids))

    def content(self, *ids: str) -> DataFrame:
        """Return the content for the given IDs, skipping those that have none."""
        content_df = self.graph.content.filter(F.col("node_id").isin(*ids))
        return (
            self._fetch(content_df, self._ids(ids)).filter("is_found").drop("is_found")
        )

    def neighbors(self, node_id: str, depth: float = 1) -> View:
        """Return the node, all nodes within `depth` hops of it, and the edges that lead to them."""
        request = self._requests({"node_id": node_id, "max_depth": depth})
        return views.build_view_from_elements(
            self.graph, neighborhoods.around(self.graph, request), self._documents
        )

    def path(self, from_id: str, to_id: str, max_hops: int = paths.MAX_HOPS) -> View:
        """Return the nodes and edges of a shortest path by hop count, with their `step_no`; empty if there is none."""
        request = self._requests({"node_id": from_id, "to_id": to_id})
        steps = materialize(
            paths.shortest_paths(
                self.graph.edges, request, max_hops, self.graph.edge_index
            )
        )
        nodes, edges = views.build_view(
            self.graph,
            steps.select("node_id"),
            steps.select("edge_id"),
            self._documents,
        )
        return View(
            nodes.join(steps.select("node_id", "step_no"), "node_id"),
            edges.join(steps.select("edge_id", "step_no").toDF("id", "step_no"), "id"),
        )

    def search(self, text: str, *, offset: int = 0, limit: int | None = None) -> Page:
        """Return a page of nodes whose name contains `text`, treating `%` and `_` as wildcards."""
        return self.filter(search=text, offset=offset, limit=limit)

    def filter(
        self,
        *,
        types: Sequence[str] = (),
        search: str | None = None,
        attributes: Mapping[str, str | float | bool | None] | None = None,
        tags: Sequence[str] = (),
        offset: int = 0,
        limit: int | None = None,
    ) -> Page:
        """Return a page of nodes matching any of `types`, any of `tags`, all `attributes`, and `search` in the name."""
        pairs = [
            {"key": key, "value": property_text(value)}
            for key, value in (attributes or {}).items()
        ]
        conditions = {
            "node_types": list(types),
            "search_text": search,
            "attribute_values": pairs,
            "tags": list(tags),
        }
        request = self._requests(
            {**conditions, "page_offset": offset, "page_limit": limit}
        )
        matcher = selection.build_node_matcher(self.graph.properties, request)
        page = materialize(
            paging.get_requested_pages(
                self.graph.nodes, matcher, request
            ).withColumnRenamed("id", "node_id")
        )
        node_documents = self._documents(self.graph, page.select("node_id"))
        items = page.select("item_no", "node_id").join(node_documents, "node_id")
        return Page(items, *page.select("total", "has_more").first())

    def _ids(self, ids: Sequence[str]) -> DataFrame:
        return self._requests(
            *[{"node_id": node_id} for node_id in dict.fromkeys(ids)]
        ).select("node_id")
