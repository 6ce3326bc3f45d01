"""Compact graph representation for whole-graph algorithms, with long string node ids encoded as integers."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.plans.scratch import materialize, materialize_with_metric
from knotwork.plans.skew import join_skewed, force_shuffle_join
from knotwork.plans.slices import number_all_rows
from knotwork.sources.schemas import ENDPOINT_COLUMNS


class NodeNumbers:
    """An order-preserving mapping between node ids and integer indices."""

    def __init__(self, nodes: DataFrame):
        indexed_nodes, self.count = number_all_rows(nodes.select("id"), ["id"], "node")
        self.table = materialize(indexed_nodes)

    def encode(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace the node ids in `columns` with indices, dropping rows with unknown ids."""
        return self._translate(df, self.table.select("id", "node"), columns)

    def decode(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace the node indices in `columns` with ids."""
        return self._translate(df, self.table.select("node", "id"), columns)

    def for_all_nodes(self, node_values: DataFrame) -> DataFrame:
        """Left join all nodes to `node_values`, returning every `node_id` with nulls where there is no match."""
        return self.table.join(node_values, "node", "left").withColumnRenamed(
            "id", "node_id"
        )

    @staticmethod
    def _translate(
        df: DataFrame, lookup: DataFrame, columns: tuple[str, ...]
    ) -> DataFrame:
        column_order = df.columns
        for column in columns:
            joined = join_skewed(df, lookup.toDF(column, "_translated"), column)
            df = joined.drop(column).withColumnRenamed("_translated", column)
        return df.select(*column_order)


class SimpleGraph:
    """An undirected graph with self-loops, duplicate edges and dangling edges removed."""

    def __init__(self, nodes: DataFrame, edges: DataFrame):
        self.numbers = NodeNumbers(nodes)
        endpoints = self.numbers.encode(
            edges.select(*ENDPOINT_COLUMNS).filter(
                F.col("source_id") != F.col("target_id")
            ),
            *ENDPOINT_COLUMNS,
        )
        links = endpoints.select(
            F.least(*ENDPOINT_COLUMNS).alias("low"),
            F.greatest(*ENDPOINT_COLUMNS).alias("high"),
        ).distinct()
        self.links, self.link_count = materialize_with_metric(links)

    @property
    def arcs(self) -> DataFrame:
        """Each link in both directions, as `node` and `other`."""
        return symmetrize_links(self.links)

    @cached_property
    def degrees(self) -> DataFrame:
        """The `degree` of each non-isolated `node`."""
        return materialize(compute_degrees(self.links))


def symmetrize_links(links: DataFrame) -> DataFrame:
    """Expand each `(low, high, ...)` link into two `(node, other, ...)` rows, one per direction."""
    extra_cols = [column for column in links.columns if column not in ("low", "high")]
    return links.select(
        F.stack(F.lit(2), "low", "high", "high", "low").alias("node", "other"),
        *extra_cols,
    )


def compute_degrees(links: DataFrame) -> DataFrame:
    """Compute the `degree` of each `node` from distinct `(low, high)` links."""
    return symmetrize_links(links).groupBy("node").agg(F.count("*").alias("degree"))


def with_degrees(df: DataFrame, degrees: DataFrame, *columns: str) -> DataFrame:
    """Add `<column>_degree` for each node index column in `columns`."""
    for column in columns:
        df = join_skewed(
            df, force_shuffle_join(degrees.toDF(column, f"{column}_degree")), column
        )
    return df
