"""Node citations in chat turns. A turn cites each distinct, non-null id in its `retrieved_node_ids` once."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.functions.arrays import distinct_non_null
from knotwork.functions.times import is_live
from knotwork.operators.chat import DEFAULT_TURN_LIMIT, get_latest_turns
from knotwork.operators.edges import canonical_endpoints
from knotwork.plans.scratch import materialize
from knotwork.plans.skew import join_skewed, where_in
from knotwork.sources.schemas import ENDPOINT_COLUMNS, Graph

PAIRING_CHUNK = 256


def explode_citations() -> Column:
    """Explode a turn's citations into one `node_id` per row."""
    return F.explode(distinct_non_null(F.col("retrieved_node_ids"))).alias("node_id")


def get_cited_ids(turns: DataFrame) -> DataFrame:
    """Return the distinct `node_id` values cited by any turn."""
    return turns.select(explode_citations()).distinct()


def count_citations(graph: Graph, turns: DataFrame) -> DataFrame:
    """Return each node's citing turn and conversation counts, how often it ranked first, and when it was last cited."""
    count_aggs = {
        "turn_count": F.count("*"),
        "conversation_count": F.count_distinct("conversation_id"),
        "first_place_count": F.count_if(F.col("first_id") == F.col("node_id")),
    }
    node_stats = (
        turns.withColumn("first_id", F.get("retrieved_node_ids", 0))
        .select("conversation_id", "created_at", "first_id", explode_citations())
        .groupBy("node_id")
        .agg(
            *[expr.alias(name) for name, expr in count_aggs.items()],
            F.max("created_at").alias("last_cited_at"),
        )
    )
    return (
        graph.nodes.select(F.col("id").alias("node_id"))
        .join(node_stats, "node_id", "left")
        .join(
            graph.content.select("node_id", F.lit(True).alias("has_content")),
            "node_id",
            "left",
        )
        .fillna({**dict.fromkeys(count_aggs, 0), "has_content": False})
    )


def get_context_nodes(
    graph: Graph, turns: DataFrame, as_of: datetime, limit: int = DEFAULT_TURN_LIMIT
) -> DataFrame:
    """Return the nodes cited by each conversation's last `limit` live turns, with their names and content."""
    cited_nodes = (
        get_latest_turns(turns.filter(is_live(as_of)), limit)
        .select("conversation_id", "turn_idx", explode_citations())
        .groupBy("conversation_id", "node_id")
        .agg(F.count("*").alias("turn_count"), F.max("turn_idx").alias("last_turn_idx"))
    )
    node_details = graph.nodes.select(F.col("id").alias("node_id"), "name").join(
        graph.content, "node_id", "left"
    )
    return join_skewed(cited_nodes, node_details, "node_id").select(
        *cited_nodes.columns, "name", "content"
    )


def find_co_citations(graph: Graph, turns: DataFrame) -> DataFrame:
    """Find node pairs cited in the same turn in at least two conversations, and flag whether an edge connects them.

    Such a pair shares at least two turns, so it shares one that is not the longest turn (by number of retrieved ids)
    of either node. Pair generation therefore excludes each node's longest turn, which limits the quadratic blowup
    from very long lists. At most one turn is then missing from a pair's count, and it is looked up afterwards, so the
    result is exact.
    """
    turn = F.struct(
        F.size("retrieved_node_ids").alias("length"), "conversation_id", "turn_idx"
    ).alias("turn")
    cited = turns.filter(F.size("retrieved_node_ids") > 1).select(
        turn, explode_citations()
    )
    conversation_id = F.col("turn.conversation_id")
    candidate_nodes = (
        cited.groupBy("node_id")
        .agg(
            F.max("turn").alias("longest"),
            (F.min(conversation_id) < F.max(conversation_id)).alias("recurs"),
        )
        .filter("recurs")
        .drop("recurs")
    )
    citations = materialize(
        join_skewed(
            cited,
            where_in(candidate_nodes, graph.nodes.select("id"), "node_id"),
            "node_id",
        )
    )

    pair_counts = (
        _generate_citation_pairs(citations.filter(F.col("turn") != F.col("longest")))
        .groupBy(*ENDPOINT_COLUMNS, "left_out", "other_end")
        .agg(
            F.count("*").alias("turns"),
            F.count_distinct("conversation_id").alias("conversations"),
            F.bool_and(
                F.col("conversation_id") != F.col("left_out.conversation_id")
            ).alias("is_new_conversation"),
        )
    )
    citation_lookup = citations.select("turn", "node_id", F.lit(True)).toDF(
        "left_out", "other_end", "holds_both"
    )
    edges = (
        graph.edges.select(*canonical_endpoints().values(), F.lit(True))
        .distinct()
        .toDF(*ENDPOINT_COLUMNS, "is_linked")
    )
    adds_conversation = F.col("holds_both") & F.col("is_new_conversation")
    return (
        join_skewed(pair_counts, citation_lookup, ["left_out", "other_end"], "left")
        .fillna({"holds_both": False})
        .select(
            *ENDPOINT_COLUMNS,
            (F.col("turns") + F.col("holds_both").cast("long")).alias("turn_count"),
            (F.col("conversations") + adds_conversation.cast("long")).alias(
                "conversation_count"
            ),
        )
        .filter(F.col("conversation_count") >= 2)
        .join(edges, list(ENDPOINT_COLUMNS), "left")
        .fillna({"is_linked": False})
    )


def _generate_citation_pairs(citations: DataFrame) -> DataFrame:
    """Generate each turn's node id pairs. Lists are chunked, and the chunk pairs are repartitioned across tasks.

    `left_out` is the shorter of the two endpoints' longest turns, the only one that can also cite the opposite
    endpoint (`other_end`).
    """

    def get_chunk(index: Column) -> Column:
        return F.slice("cited", index * PAIRING_CHUNK + 1, PAIRING_CHUNK)

    last_chunk_index = F.floor((F.size("cited") - 1) / PAIRING_CHUNK).cast("int")
    chunk_pairs = (
        citations.groupBy("turn")
        .agg(
            F.sort_array(F.collect_list(F.struct("node_id", "longest"))).alias("cited")
        )
        .filter(F.size("cited") > 1)
        .withColumn("first", F.explode(F.sequence(F.lit(0), last_chunk_index)))
        .withColumn("second", F.explode(F.sequence("first", last_chunk_index)))
        .select(
            "turn",
            "first",
            "second",
            get_chunk(F.col("first")).alias("lows"),
            get_chunk(F.col("second")).alias("highs"),
        )
        .repartition("turn", "first", "second")
    )
    low, high = F.col("low"), F.col("high")
    return (
        chunk_pairs.select(
            "turn.conversation_id", "highs", F.explode("lows").alias("low")
        )
        .select("conversation_id", "low", F.explode("highs").alias("high"))
        .filter(low.node_id < high.node_id)
        .select(
            low.node_id.alias("source_id"),
            high.node_id.alias("target_id"),
            "conversation_id",
            F.least(low.longest, high.longest).alias("left_out"),
            F.when(low.longest <= high.longest, high.node_id)
            .otherwise(low.node_id)
            .alias("other_end"),
        )
    )
