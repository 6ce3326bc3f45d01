"""Storage for the four graph tables and their edge index, which are updated together atomically."""

from collections.abc import Callable, Mapping
from dataclasses import asdict, replace
from datetime import datetime
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.operators import edges, integrity
from knotwork.plans.adjacency import Hubs
from knotwork.plans.arc_index import ArcIndex
from knotwork.plans.frames import run_concurrently, union_all
from knotwork.sources.catalog import View
from knotwork.sources.schemas import GRAPH_NAMES, GRAPH_SCHEMAS, Graph, GraphNames
from knotwork.sources.snapshots import Result, Snapshot, Table, retry_on_conflict
from knotwork.stores.names import StoreViews


class PublishedGraph(Graph):
    """A graph backed by a store snapshot. Searches use that snapshot's `edge_index`."""

    @classmethod
    def of(cls, snapshot: Snapshot, names: GraphNames) -> Self:
        """Load a graph from the named tables in `snapshot`."""
        graph = cls(*[snapshot[name] for name in names])
        graph._snapshot, graph._index_name = snapshot, _index_name(names)
        return graph

    @cached_property
    def edge_index(self) -> ArcIndex | None:
        """The index of edges by both endpoints. Not available on graphs derived from this one."""
        if (
            not hasattr(self, "_snapshot")
            or self._index_name not in self._snapshot.tables
        ):
            return None
        return ArcIndex(
            self._snapshot[self._index_name],
            Hubs(**self._snapshot.settings[self._index_name]),
        )


class GraphStore:
    """A graph stored at `path`. Readers see a consistent snapshot of all four tables and the edge index.

    Each write expires the versions older than the one it replaces, and is retried if another writer commits first.
    """

    def __init__(self, spark: SparkSession, path: str, names: GraphNames = GRAPH_NAMES):
        self.spark = spark
        self.path = path
        self.names = names
        self._sql_names = StoreViews(spark, path)

    def exists(self) -> bool:
        """Return whether the graph has been published."""
        return self._is_in(self._snapshot())

    def create(self) -> Self:
        """Create any missing graph tables as empty tables."""

        def create_missing_tables(before: Snapshot) -> None:
            empty_tables = {
                name: Table(schema) for name, schema in zip(self.names, GRAPH_SCHEMAS)
            }
            self._publish(before, empty_tables | before.tables)

        self._change(
            lambda before: self._is_in(before) or create_missing_tables(before)
        )
        return self

    def seed(self, graph: Graph) -> None:
        """Publish `graph` without validation, unless a graph has already been published."""
        self._change(
            lambda before: self._is_in(before)
            or self._publish(before, dict(zip(self.names, graph)))
        )

    def register(self, database: str | None = None) -> Self:
        """Register the four tables as SQL views. Updates are atomic per view, but not across views."""
        views = {View.named(self.spark, name, database): name for name in self.names}
        self.create()._change(lambda before: self._sql_names.claim(before, views))
        return self

    def read(self) -> PublishedGraph:
        """Read the latest graph. Later writes do not affect the returned DataFrames."""
        return PublishedGraph.of(self._snapshot(), self.names)

    def refused(self) -> Graph:
        """Return the rows quarantined by the last `load`, with their original values and `outcome`."""
        snapshot = self._snapshot()
        return Graph(
            *[snapshot[f"refused_{name}"].drop("defaulted") for name in self.names]
        )

    def replace(self, graph: Graph) -> None:
        """Overwrite the stored graph without validation."""
        self._change(lambda before: self._publish(before, dict(zip(self.names, graph))))

    def load(self, graph: Graph, loaded_at: datetime) -> DataFrame:
        """Overwrite the stored graph with the valid rows of `graph`, applying defaults and quarantining invalid rows.

        Returns the written `row_count` and `defaulted_rows` per `table_name` and `outcome`.
        """
        validated_graph = integrity.validate_graph(graph, loaded_at)
        is_loaded = F.col("outcome") == integrity.LOADED

        def write_tables(before: Snapshot) -> DataFrame:
            staged_splits = run_concurrently(
                self.spark,
                lambda df: before.stage_split(df, is_loaded),
                validated_graph,
            )
            tables = {}
            for name, schema, (valid_table, rejected_table) in zip(
                self.names, GRAPH_SCHEMAS, staged_splits
            ):
                tables |= {
                    name: replace(valid_table, schema=schema),
                    f"refused_{name}": rejected_table,
                }
            self._publish(before, tables)
            return union_all(
                before.read(split).select(
                    F.lit(name).alias("table_name"), "outcome", "defaulted"
                )
                for name, splits in zip(self.names, staged_splits)
                for split in splits
            )

        outcomes = self._change(write_tables).groupBy("table_name", "outcome")
        return outcomes.agg(
            F.count("*").alias("row_count"),
            F.count_if("defaulted").alias("defaulted_rows"),
        )

    def delete_nodes(
        self, node_ids: DataFrame, *, start_from: Graph | None = None
    ) -> None:
        """Delete nodes, cascading to edges, properties and content. `start_from` is used only if no graph exists."""
        self._delete(lambda _: node_ids, start_from)

    def delete_with_property(
        self, key: str, value: str, *, start_from: Graph | None = None
    ) -> None:
        """Delete the nodes whose property `key` equals the raw `value`. See `delete_nodes`."""
        self._delete(
            lambda graph: integrity.nodes_with_property(graph, key, value), start_from
        )

    def _delete(
        self, select_node_ids: Callable[[Graph], DataFrame], start_from: Graph | None
    ) -> None:
        def cascade_delete(before: Snapshot) -> None:
            use_stored_graph = start_from is None or self._is_in(before)
            graph = (
                PublishedGraph.of(before, self.names)
                if use_stored_graph
                else start_from
            )
            if not (use_stored_graph and select_node_ids(graph).isEmpty()):
                self._publish(
                    before,
                    dict(
                        zip(
                            self.names,
                            integrity.delete_nodes(graph, select_node_ids(graph)),
                        )
                    ),
                )

        self._change(cascade_delete)

    def _publish(
        self, before: Snapshot, tables: Mapping[str, DataFrame | Table]
    ) -> None:
        staged = before.stage_all(tables)
        index_name = _index_name(self.names)
        arcs = edges.arcs(before.read(staged[self.names.edges]), *edges.INDEXED_COLUMNS)
        hubs = Hubs.of(arcs, arcs.count())
        staged[index_name] = before.stage_bucketed(*ArcIndex.layout(arcs, hubs))
        # A writer may have failed after publishing but before updating the views.
        self._sql_names.repoint()
        before.supersede(staged, **{index_name: asdict(hubs)})

    def _is_in(self, snapshot: Snapshot) -> bool:
        return snapshot.tables.keys() >= set(self.names)

    def _change(self, transaction: Callable[[Snapshot], Result]) -> Result:
        result = retry_on_conflict(self._snapshot, transaction)
        self._sql_names.repoint()
        return result

    def _snapshot(self) -> Snapshot:
        return Snapshot.latest(self.spark, self.path)


def _index_name(names: GraphNames) -> str:
    return f"index_of_{names.edges}"
