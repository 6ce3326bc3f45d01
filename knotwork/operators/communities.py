"""Triangle counting and community detection."""

import math
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.operators.simple_graph import SimpleGraph, with_degrees
from knotwork.operators.votes import select_winning_labels
from knotwork.plans.adjacency import Adjacency
from knotwork.plans.frames import choose_partition_count
from knotwork.plans.scratch import materialize, release
from knotwork.plans.skew import join_skewed

MIN_MODULARITY_GAIN = 0.005
# Labels are materialized after each of these two batches of rounds; modularity is evaluated after the second.
_ROUNDS_BETWEEN_WRITES = (3, 2)
# Vote weights are scaled to integers so that their sums, and thus the labels, do not depend on summation order.
_VOTE_SCALE = 1_000_000
_HUB_DEGREE_RATIO = 3
_PARTS_PER_PARTITION = 4


def count_triangles(graph: SimpleGraph) -> DataFrame:
    """Return each node's `neighbor_count`, exact number of `triangles`, and `clustering` coefficient.

    Links are oriented from the lower-degree endpoint to the higher-degree one. This limits each node to
    sqrt(2 * links) successors and leaves hubs with almost none. Each triangle is found exactly once, by intersecting
    two successor lists.
    """
    is_low_first = F.col("low_degree") <= F.col("high_degree")
    oriented_links = with_degrees(graph.links, graph.degrees, "low", "high").select(
        F.when(is_low_first, F.col("low")).otherwise(F.col("high")).alias("first"),
        F.when(is_low_first, F.col("high")).otherwise(F.col("low")).alias("second"),
    )
    successors = materialize(
        oriented_links.groupBy("first").agg(
            F.collect_list("second").alias("successors")
        )
    )
    triangles = join_skewed(
        successors.filter(F.size("successors") > 1).withColumn(
            "second", F.explode("successors")
        ),
        successors.toDF("second", "onward"),
        "second",
    ).select(
        "first",
        "second",
        F.explode(F.array_intersect("successors", "onward")).alias("third"),
    )
    triangle_nodes = triangles.select(
        F.explode(F.array("first", "second", "third")).alias("node")
    )
    counts = graph.degrees.join(
        triangle_nodes.groupBy("node").agg(F.count("*").alias("triangles")),
        "node",
        "left",
    )

    degree = F.col("degree")
    clustering = F.when(
        degree > 1, F.col("triangles") / (degree * (degree - 1.0) / 2)
    ).otherwise(0.0)
    return (
        graph.numbers.for_all_nodes(counts)
        .fillna({"degree": 0, "triangles": 0})
        .select(
            "node_id",
            degree.alias("neighbor_count"),
            "triangles",
            clustering.alias("clustering"),
        )
    )


def detect_communities(
    graph: SimpleGraph, min_gain: float = MIN_MODULARITY_GAIN
) -> DataFrame:
    """Return each node's `community_id` (the smallest node id in its community) and `community_size`.

    Uses label propagation: in each round, nodes adopt the label with the most votes among their neighbours. Two
    variants run together, and the labels with the higher modularity are kept. The plain variant weights all votes
    equally. The damped variant down-weights hubs and adds a self-vote, which prevents a hub from absorbing adjacent
    communities. Propagation stops when five more rounds improve modularity by no more than `min_gain`.
    """
    best_labels = None
    best_method = None
    best_modularity = -math.inf
    with closing(_propagate_labels(graph)) as snapshots:
        for labels in snapshots:
            plain, damped = _compute_modularities(graph, labels)
            gain = max(plain, damped) - best_modularity
            release(best_labels if gain > 0 else labels)
            if gain > 0:
                best_labels, best_modularity = labels, max(plain, damped)
                best_method = "damped" if damped >= plain else "plain"
            if gain <= min_gain * 4 * graph.link_count**2:
                break
    members = graph.numbers.for_all_nodes(best_labels).select(
        "node_id", F.coalesce(best_method, "node").alias("label")
    )
    communities = members.groupBy("label").agg(
        F.min("node_id").alias("community_id"), F.count("*").alias("community_size")
    )
    return join_skewed(members, communities, "label").drop("label")


def approximate_communities(graph: SimpleGraph) -> DataFrame:
    """Return a scratch table with the `label` of each non-isolated `node` after five rounds of damped propagation."""
    with closing(_propagate_labels(graph)) as snapshots:
        snapshot = next(snapshots)
    labels = materialize(snapshot.select("node", F.col("damped").alias("label")))
    release(snapshot)
    return labels


def _propagate_labels(graph: SimpleGraph) -> Iterator[DataFrame]:
    """Yield a scratch table of each non-isolated node's `plain` and `damped` labels after every five rounds."""
    hub_degree = (
        _HUB_DEGREE_RATIO * 2 * graph.link_count / max(graph.degrees.count(), 1)
    )
    weight = F.ceil(
        F.least(F.lit(1.0), hub_degree / F.col("node_degree")) * _VOTE_SCALE
    )
    voting_arcs = graph.arcs.union(graph.degrees.select("node", "node"))
    arcs = materialize(
        with_degrees(voting_arcs, graph.degrees, "node").select(
            "node", "other", weight.alias("weight")
        )
    )

    # When a node's plain and damped labels match, a single row holds both votes.
    methods = ("plain", "damped")
    labels_match = F.col("plain") == F.col("damped")
    plain_vote = (
        "plain",
        (F.col("node") != F.col("other")).cast("long"),
        F.when(labels_match, F.col("weight")),
    )
    damped_vote = (
        F.when(~labels_match, F.col("damped")),
        F.lit(None).cast("long"),
        "weight",
    )
    stacked_votes = F.stack(F.lit(2), *plain_vote, *damped_vote).alias(
        "label", *methods
    )
    part_count = _PARTS_PER_PARTITION * choose_partition_count(
        arcs.sparkSession, 2 * graph.link_count
    )

    def run_rounds(labels: DataFrame, round_count: int) -> DataFrame:
        for _ in range(round_count):
            votes = (
                adjacency.join(labels)
                .select(F.col("other").alias("node"), stacked_votes)
                .dropna(subset="label")
            )
            labels = select_winning_labels(
                votes, methods, part_count, adjacency.hubs.lane_count
            )
        return materialize(labels)

    current_labels = graph.degrees.select(
        "node", *[F.col("node").alias(method) for method in methods]
    )
    with Adjacency(arcs) as adjacency:
        while True:
            intermediate_labels = run_rounds(current_labels, _ROUNDS_BETWEEN_WRITES[0])
            current_labels = run_rounds(intermediate_labels, _ROUNDS_BETWEEN_WRITES[1])
            release(intermediate_labels)
            yield current_labels


def _compute_modularities(graph: SimpleGraph, labels: DataFrame) -> tuple[int, int]:
    """Return the modularities of the plain and damped labels, scaled by 4 * links^2 to give exact integers."""
    links = graph.links
    for endpoint in ("low", "high"):
        links = join_skewed(
            links,
            labels.toDF(endpoint, f"{endpoint}_plain", f"{endpoint}_damped"),
            endpoint,
        )
    internal_counts = links.agg(
        *[
            F.count_if(F.col(f"low_{method}") == F.col(f"high_{method}"))
            for method in ("plain", "damped")
        ]
    ).first()
    squared_volumes = dict(
        labels.join(graph.degrees, "node")
        .select(
            "degree", F.posexplode(F.array("plain", "damped")).alias("way", "label")
        )
        .groupBy("way", "label")
        .agg(F.sum("degree").cast("decimal(18)").alias("volume"))
        .groupBy("way")
        .agg(F.sum(F.col("volume") * F.col("volume")))
        .collect()
    )
    plain, damped = (
        4 * graph.link_count * internal_counts[i] - int(squared_volumes.get(i, 0))
        for i in (0, 1)
    )
    return plain, damped
