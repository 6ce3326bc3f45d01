"""Jobs that analyze the nodes cited in chat answers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from knotwork.jobs.settings import EXPORTED_AT
from knotwork.operators import citations
from knotwork.operators.chat import DEFAULT_TURN_LIMIT
from knotwork.stores import Tables


def chat_context_nodes(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = DEFAULT_TURN_LIMIT,
    as_of: datetime = EXPORTED_AT,
) -> DataFrame:
    """Return the nodes and content cited in each conversation's last `limit` live turns."""
    tables = Tables(spark, data_dir)
    return citations.get_context_nodes(
        tables.graph(), tables["chat_turns"], as_of, limit
    )


def node_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count citations per node, identifying popular nodes without content and nodes that are never cited."""
    tables = Tables(spark, data_dir)
    return citations.count_citations(tables.graph(), tables["chat_turns"])


def node_co_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequently co-cited nodes and report whether they are already linked in the graph."""
    tables = Tables(spark, data_dir)
    return citations.find_co_citations(tables.graph(), tables["chat_turns"])
