"""Job input tables, read from live stores where available and from exports otherwise."""

from pyspark.sql import DataFrame

from knotwork.plans.arc_index import ArcIndex
from knotwork.sources.exports import Exports
from knotwork.sources.schemas import GRAPH_NAMES, Graph, GraphNames
from knotwork.sources.snapshots import Snapshot
from knotwork.stores.cache import CacheStore
from knotwork.stores.conversations import ConversationStore
from knotwork.stores.embeddings import EmbeddingStore
from knotwork.stores.graph import GraphStore

GRAPH_FOLDER = "graph"
_STORE_CLASS_BY_TABLE = {
    "node_embeddings": EmbeddingStore,
    "chat_turns": ConversationStore,
    "cache_entries": CacheStore,
}


class Tables(Exports):
    """The tables under `folder`. A store in a subfolder named after a table takes precedence over that table's export.

    The same applies to a graph store in the `graph` subfolder, so one job's `output_dir` can be the next job's input.
    """

    def __getitem__(self, table: str) -> DataFrame:
        if table in GRAPH_NAMES and self._is_published(GRAPH_FOLDER):
            return self.graph()[GRAPH_NAMES.index(table)]
        if table in _STORE_CLASS_BY_TABLE and self._is_published(table):
            return _STORE_CLASS_BY_TABLE[table](
                self.spark, f"{self.folder}/{table}"
            ).read()
        return super().__getitem__(table)

    def graph(self, names: GraphNames = GRAPH_NAMES) -> Graph:
        if self._is_published(GRAPH_FOLDER):
            return GraphStore(self.spark, f"{self.folder}/{GRAPH_FOLDER}", names).read()
        return super().graph(names)

    def edge_index(self) -> ArcIndex | None:
        """Return the edge index, or None if the graph has not been published."""
        return self.graph().edge_index if self._is_published(GRAPH_FOLDER) else None

    def _is_published(self, name: str) -> bool:
        return (
            not self.is_catalog
            and Snapshot.latest(self.spark, f"{self.folder}/{name}").version > 0
        )
