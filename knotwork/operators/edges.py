"""One-hop views and summaries of an edge table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.functions.numbers import is_finite
from knotwork.plans.arc_index import SLOT, ArcIndex, SearchAdjacency
from knotwork.plans.skew import join_skewed, where_in
from knotwork.sources.schemas import DEFAULT_WEIGHT, ENDPOINT_COLUMNS, Graph

INDEXED_COLUMNS = ("id", "type", "weight")
_WEIGHT_DIGITS = 6


def arcs(edges: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Explode edges into one row per endpoint in a single scan: `node`, `other`, `direction` and `extra_columns`.

    The direction is `out` at the source and `in` at the target. A self-loop appears once, as `loop`.
    """
    is_loop = F.col("source_id") == F.col("target_id")
    at_source = F.col("_at_source")
    return (
        edges.withColumn("_at_source", F.explode(F.lit([True, False])))
        .filter(at_source | ~is_loop)
        .select(
            F.when(at_source, F.col("source_id"))
            .otherwise(F.col("target_id"))
            .alias("node"),
            F.when(at_source, F.col("target_id"))
            .otherwise(F.col("source_id"))
            .alias("other"),
            F.when(is_loop, "loop")
            .when(at_source, "out")
            .otherwise("in")
            .alias("direction"),
            *extra_columns,
        )
    )


def undirected_arcs(edges: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Return `arcs` without the `direction` column, for use in traversals."""
    return arcs(edges, *extra_columns).drop("direction")


def build_search_adjacency(
    edges: DataFrame,
    index: ArcIndex | None,
    *extra_columns: Column | str,
    where: Column | str = "true",
) -> SearchAdjacency:
    """Build an adjacency from the `undirected_arcs` of the edges matching `where`, using `index` if provided."""
    filtered_index = index and index.transform(
        lambda df: df.filter(where).select(SLOT, "other", *extra_columns)
    )
    return SearchAdjacency(
        undirected_arcs(edges.filter(where), *extra_columns), filtered_index
    )


def canonical_endpoints() -> dict[str, Column]:
    """Return an edge's endpoints as `low_id` and `high_id`, so that (a, b) and (b, a) share the same key."""
    return {
        "low_id": F.least(*ENDPOINT_COLUMNS),
        "high_id": F.greatest(*ENDPOINT_COLUMNS),
    }


def filter_unlinked_pairs(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the `(source_id, target_id, ...)` rows that have no matching edge in either direction."""
    endpoints = canonical_endpoints()
    links = edges.withColumns(endpoints).select(*endpoints).distinct()
    return (
        pairs.withColumns(endpoints)
        .join(links, list(endpoints), "left_anti")
        .drop(*endpoints)
    )


def get_incident_edges(
    edges: DataFrame, ids: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Return the edges incident to the single-column `ids`: `node_id`, `other_id`, `direction` and `extra_columns`."""
    return where_in(arcs(edges, *extra_columns), ids, "node").withColumnsRenamed(
        {"node": "node_id", "other": "other_id"}
    )


def get_induced_edges(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the edges with both endpoints in the single-column DataFrame `ids`."""
    return where_in(edges, ids, *ENDPOINT_COLUMNS)


def finite_weight() -> Column:
    """Return the edge weight, replacing null and non-finite values with the default."""
    return F.when(is_finite(F.col("weight")), F.col("weight")).otherwise(DEFAULT_WEIGHT)


def degrees(graph: Graph) -> DataFrame:
    """Return each node's edge counts, distinct neighbour count and total edge weight; all 0 if it has no edges."""
    direction = F.col("direction")
    aggregations = {
        "out_edges": F.count_if(direction != "in"),
        "in_edges": F.count_if(direction != "out"),
        "incident_edges": F.count("*"),
        "neighbor_count": F.count_distinct(F.when(direction != "loop", F.col("other"))),
        "total_weight": F.round(F.sum("weight"), _WEIGHT_DIGITS),
    }
    node_stats = (
        arcs(graph.edges, finite_weight().alias("weight"))
        .groupBy(F.col("node").alias("node_id"))
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
    )
    return (
        graph.nodes.select(F.col("id").alias("node_id"))
        .join(node_stats, "node_id", "left")
        .fillna(0, list(aggregations))
    )


def summarize_edge_types(graph: Graph) -> DataFrame:
    """Return edge, pair and endpoint counts and the mean weight per (source type, edge type, target type)."""
    pairs = graph.edges.groupBy(
        *ENDPOINT_COLUMNS, F.col("type").alias("edge_type")
    ).agg(F.count("*").alias("edges"), F.sum(finite_weight()).alias("weight"))
    for endpoint in ("source", "target"):
        pairs = join_skewed(
            pairs,
            graph.nodes.select("id", "type").toDF(f"{endpoint}_id", f"{endpoint}_type"),
            f"{endpoint}_id",
        )
    return pairs.groupBy("source_type", "edge_type", "target_type").agg(
        F.sum("edges").alias("edge_count"),
        F.count("*").alias("pair_count"),
        F.count_distinct("source_id").alias("source_count"),
        F.count_distinct("target_id").alias("target_count"),
        (F.sum("weight") / F.sum("edges")).alias("mean_weight"),
    )
