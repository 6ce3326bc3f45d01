"""Node embeddings from links alone, computed by smoothing random vectors over the graph (FastRP; Chen et al., 2019)."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.functions.vectors import HASH_DIGITS, from_matrix, to_matrix, unit_matrix
from knotwork.learning.matrices import map_vectors
from knotwork.operators.communities import approximate_communities
from knotwork.operators.simple_graph import SimpleGraph
from knotwork.plans.frames import choose_partition_count
from knotwork.plans.scratch import checkpoint, materialize, release
from knotwork.plans.skew import join_skewed, force_shuffle_join
from knotwork.sources.schemas import VECTOR

SMOOTHING_STEPS = 3
# Maximum number of values an average block receives per step, even if all its neighbors are in other blocks.
VALUES_PER_BLOCK = 2**23
HUB_DEGREE = 1024
_BLOCKS_PER_PARTITION, _PIECES_PER_BLOCK = 4, 4
_BITS_PER_HASH = 64
_MESSAGE_COLUMNS = ("reader", "sender", "sender_shares", "vector")
_SUMS_SCHEMA = (
    "node long, id string, shares long, readers array<int>, sums array<double>"
)


def structural_vectors(
    graph: SimpleGraph, vector_size: int, steps: int = SMOOTHING_STEPS
) -> DataFrame:
    """Compute a unit `embedding` for each non-isolated `node_id`. Nodes with similar neighborhoods get similar vectors.

    Each vector is initialized with random signs hashed from the node's id. Every step divides a node's vector evenly
    among the node and its neighbors, so a hub contributes little to each neighbor. `embedding_hash` is a fingerprint
    of the vector.

    Closely linked nodes are co-located in one block, and each vector is sent once per destination block instead of
    once per link. Block assignment only affects where the sums are computed.
    """
    inboxes = _inboxes(graph, vector_size).persist()
    try:
        vectors = _merge_hubs(inboxes).withColumn(
            "sums", F.array(*map(_random_sign, range(vector_size)))
        )
        vector_sum = F.array(
            *[F.expr(f"sum(sums[{axis}])") for axis in range(vector_size)]
        ).alias("sums")
        for _ in range(steps):
            messages = vectors.select(
                F.explode("readers"), "node", "shares", "sums"
            ).toDF(*_MESSAGE_COLUMNS)
            blocks = inboxes.groupBy("block").cogroup(messages.groupBy("reader"))
            vectors = _merge_hubs(
                checkpoint(blocks.applyInArrow(_aggregate_messages, _SUMS_SCHEMA)),
                vector_sum,
            )
    finally:
        inboxes.unpersist()

    nonzero_vectors = vectors.filter(F.exists("sums", lambda value: value != 0))
    embeddings = nonzero_vectors.select(
        "id", map_vectors("sums", unit_matrix).cast(VECTOR)
    ).toDF("node_id", "embedding")
    fingerprint = F.lower(F.lpad(F.hex(F.xxhash64("embedding")), HASH_DIGITS, "0"))
    return embeddings.withColumn("embedding_hash", fingerprint)


def _inboxes(graph: SimpleGraph, vector_size: int) -> DataFrame:
    """Build the routing table: `senders`, `shares` (degree + 1) and `readers` (destination blocks) per `(block, node)`.

    A node receives messages in its own block, and that row carries its `id`. A hub instead receives messages in its
    senders' blocks.
    """
    arc_count = 2 * graph.link_count
    partition_count = max(
        choose_partition_count(graph.links.sparkSession, arc_count), 2
    )
    block_count = max(
        _BLOCKS_PER_PARTITION * partition_count,
        math.ceil(arc_count * vector_size / VALUES_PER_BLOCK),
    )
    node_blocks = _assign_blocks(
        graph, block_count, max(arc_count / block_count / _PIECES_PER_BLOCK, 1)
    )

    links = graph.links
    for endpoint in ("low", "high"):
        endpoint_blocks = node_blocks.select("node", "degree", "home").toDF(
            endpoint, f"{endpoint}_degree", f"{endpoint}_home"
        )
        links = join_skewed(links, force_shuffle_join(endpoint_blocks), endpoint)
    low_block, high_block = (
        F.when(
            F.col(f"{endpoint}_degree") > HUB_DEGREE, F.col(f"{other}_home")
        ).otherwise(F.col(f"{endpoint}_home"))
        for endpoint, other in (("low", "high"), ("high", "low"))
    )
    to_low = (low_block, "low", "high", high_block, "low_degree")
    to_high = (high_block, "high", "low", low_block, "high_degree")
    link_routes = F.stack(F.lit(2), *to_low, *to_high)
    columns = ("block", "node", "sender", "reader", "degree", "id")
    self_loops = node_blocks.select(
        "home", "node", "node", "home", "degree", "id"
    ).toDF(*columns)
    return (
        self_loops.unionByName(
            links.select(link_routes.alias(*columns[:-1])), allowMissingColumns=True
        )
        .repartition(partition_count, "block")
        .groupBy("block", "node")
        .agg(
            F.max("id").alias("id"),
            (F.max("degree") + 1).alias("shares"),
            F.collect_set("reader").alias("readers"),
            F.sort_array(F.collect_list("sender")).alias("senders"),
        )
        .sortWithinPartitions("block")
    )


def _assign_blocks(
    graph: SimpleGraph, block_count: int, arcs_per_bucket: float
) -> DataFrame:
    """Return each linked `node` with its `id`, `degree` and `home` block, salting communities that have many arcs."""
    labels = approximate_communities(graph)
    members = labels.join(force_shuffle_join(graph.degrees), "node")
    bucket_counts = members.groupBy("label").agg(
        F.ceil(F.sum("degree") / arcs_per_bucket).alias("pieces")
    )
    salt = F.pmod(F.xxhash64("node"), F.col("pieces"))
    block = (
        F.pmod(F.xxhash64("label", salt), F.lit(block_count)).cast("int").alias("home")
    )
    assignments = join_skewed(
        members, force_shuffle_join(bucket_counts), "label"
    ).select("node", "degree", block)
    node_blocks = materialize(
        assignments.join(force_shuffle_join(graph.numbers.table), "node")
    )
    release(labels)
    return node_blocks


def _aggregate_messages(inboxes: pa.Table, sent: pa.Table) -> pa.Table:
    """Sum the incoming vectors for each node in one block into `sums`, dividing each vector by its `sender_shares`."""
    senders = np.asarray(sent["sender"])
    sender_lists = inboxes["senders"].combine_chunks()
    sort_order = np.argsort(senders)
    lengths = np.asarray(sender_lists.value_lengths())
    message_indices = sort_order[
        np.searchsorted(senders[sort_order], np.asarray(sender_lists.flatten()))
    ]
    components = to_matrix(sent["vector"]).T
    divisors = np.asarray(sent["sender_shares"])
    starts = lengths.cumsum() - lengths
    sums = np.column_stack(
        [
            np.add.reduceat((component / divisors)[message_indices], starts)
            for component in components
        ]
    )
    passthrough_columns = {name: inboxes[name] for name in ("node", "id", "shares")}
    return pa.table(
        {
            **passthrough_columns,
            "readers": inboxes["readers"].cast(pa.list_(pa.int32())),
            "sums": from_matrix(sums),
        }
    )


def _merge_hubs(rows: DataFrame, *aggregations: Column) -> DataFrame:
    """Merge each hub's per-block rows so that there is one row per node."""
    is_hub = F.col("shares") > HUB_DEGREE + 1
    readers = F.array_distinct(F.flatten(F.collect_list("readers"))).alias("readers")
    hubs = (
        rows.filter(is_hub)
        .groupBy("node", "shares")
        .agg(F.max("id").alias("id"), readers, *aggregations)
    )
    return rows.filter(~is_hub).select(*hubs.columns).union(hubs)


def _random_sign(number: int) -> Column:
    word, bit = divmod(number, _BITS_PER_HASH)
    return F.expr(f"tinyint(getbit(xxhash64(id, {word}), {bit}) * 2 - 1)")
