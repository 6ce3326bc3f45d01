"""Constraint and referential integrity checks for the graph and the stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.jobs.settings import VECTOR_SIZE
from knotwork.operators import inferred, integrity
from knotwork.operators.citations import explode_citations
from knotwork.plans.frames import union_all
from knotwork.stores import Tables


def constraint_violations(
    spark: SparkSession, data_dir: str, *, vector_size: int = VECTOR_SIZE
) -> DataFrame:
    """Report graph and store records that violate a length, key, not-null or vector-size constraint."""
    tables = Tables(spark, data_dir)
    store_dfs = tables["node_embeddings"], tables["chat_turns"], tables["cache_entries"]
    return integrity.count_violations(tables.graph(), *store_dfs, vector_size)


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find node ids referenced by edges, properties or content but missing from the node table."""
    return integrity.find_orphans(Tables(spark, data_dir).graph())


def store_dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find node ids referenced by the embedding, inferred-edge or chat stores but missing from the graph."""
    tables = Tables(spark, data_dir)
    endpoints = F.stack(
        F.lit(2),
        F.lit("inferred_source"),
        "source_id",
        F.lit("inferred_target"),
        "target_id",
    )
    reference_dfs = (
        tables["node_embeddings"].select(F.lit("embedding"), "node_id"),
        inferred.current_list(tables["inferred_edge_runs"]).select(endpoints),
        tables["chat_turns"].select(F.lit("chat"), explode_citations()),
    )
    references = union_all(
        df.toDF("reference_kind", "missing_id") for df in reference_dfs
    )
    return integrity.count_missing_references(references, tables["graph_nodes"])
