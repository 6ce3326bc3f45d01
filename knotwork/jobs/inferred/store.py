"""Jobs for the inferred-edge store, which holds the latest run's edges (last write wins per ordered node pair)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.functions.arrays import null_if_empty
from knotwork.functions.text import parse_text_array
from knotwork.jobs.output import output_folder, publish
from knotwork.jobs.settings import VECTOR_SIZE
from knotwork.operators import edges, inferred, neighborhoods
from knotwork.sources.schemas import ENDPOINT_COLUMNS
from knotwork.stores import InferredEdgeStore, Tables
from knotwork.stores.base import DEFAULT_RETAINED


def inferred_replace(
    spark: SparkSession,
    data_dir: str,
    *,
    vector_size: int = VECTOR_SIZE,
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite the store with each inference run's edges in order and return its final contents."""
    store = InferredEdgeStore(spark, output_folder(spark, output_dir), vector_size)
    store.apply_runs(Tables(spark, data_dir)["inferred_edge_runs"])
    store.reclaim(DEFAULT_RETAINED)
    return store.read()


def parse_text_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse brace-delimited evidence lists into arrays, converting empty arrays to null."""
    sources = F.col("sources")
    parsed = Tables(spark, data_dir)["inferred_edge_runs"].withColumn(
        "sources", parse_text_array(sources)
    )
    return parsed.select(
        "seq",
        null_if_empty(sources).alias("source_list"),
        F.size(sources).alias("source_count"),
    )


def inferred_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all stored inferred edges with their evidence and reasoning, without reading their embeddings."""
    return _stored(Tables(spark, data_dir)).select(
        *ENDPOINT_COLUMNS, "type", "score", "sources", "reasoning"
    )


def inferred_pair_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored inferred edge, if any, for every ordered pair that has an explicit edge."""
    tables = Tables(spark, data_dir)
    return inferred.lookup(_stored(tables), tables["graph_edges"]).select(
        *ENDPOINT_COLUMNS, "type", "score", "reasoning"
    )


def inferred_for_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the incoming and outgoing inferred edges stored for each node."""
    tables = Tables(spark, data_dir)
    return edges.get_incident_edges(
        _stored(tables), tables["graph_nodes"].select("id"), "type", "score"
    )


def inferred_search(
    spark: SparkSession, data_dir: str, *, vector_size: int = VECTOR_SIZE
) -> DataFrame:
    """Find the stored inferred edges whose embeddings are most similar to each query vector."""
    tables = Tables(spark, data_dir)
    return inferred.search(
        _stored(tables), tables.requests("vector"), vector_size
    ).drop("id")


def inferred_run_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the inferred edges added, removed or changed between the previous run and the latest run."""
    latest_edges, previous_edges = inferred.newest_lists(
        Tables(spark, data_dir)["inferred_edge_runs"], 2
    )
    return inferred.diff(previous_edges, latest_edges)


def merged_edges(
    spark: SparkSession,
    data_dir: str,
    *,
    min_score: float = 0.5,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge high-confidence inferred edges into the explicit graph without adding duplicates, and write `edges`."""
    tables = Tables(spark, data_dir)
    return publish(
        spark,
        output_dir,
        edges=inferred.overlay(tables.graph(), _stored(tables), min_score),
    )["edges"]


def neighborhoods_with_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which nodes become reachable from each requested node when inferred edges are also traversed."""
    tables = Tables(spark, data_dir)
    return neighborhoods.reach_with_extra_edges(
        tables.graph(), _stored(tables), tables.requests("neighbors")
    )


def _stored(tables: Tables) -> DataFrame:
    return inferred.current_list(tables["inferred_edge_runs"])
