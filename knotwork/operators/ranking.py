"""Node centrality measures: PageRank, personalized PageRank and betweenness."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.functions.chance import draw, hash_uniform
from knotwork.functions.numbers import is_finite
from knotwork.operators.communities import count_triangles
from knotwork.operators.path_credits import PathCredits
from knotwork.operators.paths import MAX_HOPS
from knotwork.operators.simple_graph import NodeNumbers, SimpleGraph, with_degrees
from knotwork.plans.adjacency import Adjacency, JoinTable
from knotwork.plans.frames import union_all
from knotwork.plans.scratch import checkpoint, checkpoint_with_metric, materialize
from knotwork.plans.skew import join_skewed, estimate_row_bytes
from knotwork.plans.slices import number_per_key
from knotwork.sources.schemas import DEFAULT_WEIGHT, ENDPOINT_COLUMNS, Graph

DAMPING = 0.85
PAGERANK_ITERATIONS = 20
WALK_TOLERANCE = 0.005
BRIDGE_TOLERANCE, TOP_BRIDGES = 0.15, 10
_FIRST_SOURCES = 400
_SOURCE_MARGIN = 1.3
_MAX_GROWTH = 4
_VISIT_COLUMNS = ("seed", "step", "node", "degree", "mass")


def pagerank(
    graph: Graph, iterations: int = PAGERANK_ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Compute each node's `pagerank` over directed edges with finite, positive weight. The values sum to 1."""
    node_numbers = NodeNumbers(graph.nodes)
    weight = F.coalesce("weight", F.lit(DEFAULT_WEIGHT))
    weighted_edges = (
        graph.edges.filter(is_finite(weight) & (weight > 0))
        .select(*ENDPOINT_COLUMNS, weight)
        .toDF("node", "other", "weight")
    )
    encoded_edges = materialize(node_numbers.encode(weighted_edges, "node", "other"))
    transitions = join_skewed(
        encoded_edges,
        encoded_edges.groupBy("node").agg(F.sum("weight").alias("total")),
        "node",
    ).select("node", "other", (F.col("weight") / F.col("total")).alias("share"))
    # Zero-weight self-loops keep nodes without incoming edges in the result, saving a join per iteration.
    arcs = materialize(
        transitions.union(node_numbers.table.select("node", "node", F.lit(0.0)))
    )

    node_count = max(node_numbers.count, 1)
    ranks = node_numbers.table.select("node", F.lit(1 / node_count).alias("pagerank"))
    with Adjacency(arcs) as adjacency:
        for _ in range(iterations):
            inflow = F.sum(F.col("pagerank") * F.col("share")) * damping
            inflows = (
                adjacency.join(ranks)
                .groupBy("other")
                .agg(inflow)
                .toDF("node", "inflow")
            )
            inflows, total_inflow = checkpoint_with_metric(inflows, F.sum("inflow"))
            # Uniformly redistribute the rank lost to damping and dangling nodes.
            ranks = inflows.select(
                "node",
                (F.col("inflow") + (1 - (total_inflow or 0.0)) / node_count).alias(
                    "pagerank"
                ),
            )
    return node_numbers.for_all_nodes(ranks).select("node_id", "pagerank")


def personalized_pagerank(
    graph: SimpleGraph,
    seeds: DataFrame,
    min_share: float,
    damping: float = DAMPING,
    tolerance: float = WALK_TOLERANCE,
) -> DataFrame:
    """Estimate where a random walk from each seed ends, if it continues with probability `damping` before each step.

    Returns `seed_id`, `node_id` and the estimated `walk_share`, for shares of at least `min_share`. Probability mass
    is split evenly among a node's neighbours as long as each gets at least one walker; otherwise it moves in whole
    walkers to evenly spaced neighbours. The work per seed is therefore bounded by the walker count, regardless of graph
    or hub size, and the standard error stays below about 0.25 / sqrt(walker_count). The count is chosen so that three
    standard errors fit within `tolerance`, and iteration stops once less than that share of walkers is still active.
    """
    walker_count = math.ceil((3 * 0.25 / tolerance) ** 2)
    seed_nodes = graph.numbers.encode(seeds.toDF("node").distinct(), "node").join(
        graph.degrees, "node", "left"
    )
    visits = seed_nodes.select(
        "node", F.lit(0), "node", "degree", F.lit(float(walker_count))
    ).toDF(*_VISIT_COLUMNS)
    numbered_arcs = number_per_key(graph.arcs, ["node"], ["other"], "slot")
    transitions = _WalkTransitions(damping)
    visits_by_step = []
    with JoinTable(
        materialize(with_degrees(numbered_arcs, graph.degrees, "other")),
        ["node", "slot"],
    ) as arcs:
        for _ in range(max(2, math.ceil(math.log(tolerance, damping)))):
            visits, outgoing_bytes = checkpoint_with_metric(
                visits, F.sum(transitions.parts * estimate_row_bytes(visits))
            )
            visits_by_step.append(visits)
            incoming_mass = arcs.join(
                transitions.departures(visits), outgoing_bytes or 0
            )
            visits = (
                incoming_mass.groupBy("seed", "step", "other", "other_degree")
                .sum("mass")
                .toDF(*_VISIT_COLUMNS)
            )
        visits_by_step.append(checkpoint(visits))

    # Assume that unfinished walks alternate between their positions in the last two steps.
    stop_probability = (
        F.when(F.col("degree").isNull(), 1.0)
        .when(F.col("step") < len(visits_by_step) - 2, 1 - damping)
        .otherwise(1 / (1 + damping))
    )
    share = (F.sum(F.col("mass") * stop_probability) / walker_count).alias("walk_share")
    shares = union_all(visits_by_step).groupBy("seed", "node").agg(share)
    filtered_shares = materialize(shares.filter(F.col("walk_share") >= min_share))
    return graph.numbers.decode(filtered_shares, "seed", "node").toDF(
        "seed_id", "node_id", "walk_share"
    )


class _WalkTransitions:
    """Splits a node's `mass` into `parts` of at least one walker each and routes them to evenly spaced arc slots."""

    def __init__(self, damping: float):
        survival_draw, offset = (
            hash_uniform("seed", "node", "step", F.lit(salt))
            for salt in ("survival", "offset")
        )
        damped_mass = F.col("mass") * damping
        degree = F.col("degree")
        # Stochastically round mass below one walker to 0 or 1, which preserves the expected mass.
        mass = F.greatest(damped_mass, F.lit(1.0))
        self.parts = F.when(
            degree.isNotNull() & (survival_draw < damped_mass),
            F.least(degree, F.floor(mass)),
        )
        self._part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
        self._drawn = {
            "parts": self.parts,
            "offset": offset,
            "mass": mass / self.parts,
            "step": F.col("step") + 1,
        }
        self._slot = (
            F.floor((F.col("part") + F.col("offset")) * (degree / F.col("parts"))) + 1
        ).alias("slot")

    def departures(self, visits: DataFrame) -> DataFrame:
        """Return the outgoing `mass` for each `node` and arc `slot`."""
        return (
            visits.withColumns(self._drawn)
            .select("*", self._part)
            .select("seed", "step", "node", self._slot, "mass")
        )


def betweenness(
    graph: SimpleGraph,
    tolerance: float = BRIDGE_TOLERANCE,
    top: int = TOP_BRIDGES,
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """Estimate each node's betweenness centrality over shortest paths of at most `max_hops` edges.

    Each node pair contributes the fraction of its shortest paths that pass through the node; `path_share` is
    `betweenness` divided by the number of pairs of other nodes. Paths are counted from randomly sampled sources
    (Brandes and Pich, 2007). To avoid overestimating nodes near a source, a node is credited by the path endpoint on
    its side with more nodes (see `PathCredits`). Estimates are clamped to a lower bound derived from the node's
    non-adjacent neighbours, so an estimate is 0 only for a node on no shortest path.

    `relative_error` is the standard error implied by the variance across sources, divided by the estimate; it is null
    for a node that no source credited. Sources are added until it is at most `tolerance` for each of the `top` nodes,
    or until all nodes are sources; a `tolerance` of 0 gives the exact result. `share_error` bounds the standard error
    of `path_share` regardless of variance: k estimates between 0 and 2 of a share s have a standard error of at most
    sqrt(s (2 - s) / k), evaluated at the largest share within two such errors.
    """
    linked_count = max(graph.degrees.count(), 1)
    sample_size, target_size, credits = (
        0,
        min(_FIRST_SOURCES, linked_count) if tolerance else linked_count,
        [],
    )
    with PathCredits(graph, linked_count, max_hops) as path_credits:
        while sample_size < target_size:
            sample, prev_sample = (
                draw(graph.degrees, "node", count, linked_count)
                for count in (target_size, sample_size)
            )
            credits.append(
                path_credits.of(sample.join(prev_sample, "node", "left_anti"))
            )
            sample_size, estimates = target_size, _extrapolate_betweenness(
                union_all(credits), target_size, linked_count
            )
            max_error = (
                estimates.orderBy(F.desc("betweenness"), "node")
                .limit(top)
                .agg(F.max("relative_error"))
                .first()[0]
            )
            if max_error and max_error > tolerance:
                # The squared error is roughly proportional to 1 / sample_size - 1 / linked_count.
                target_variance_factor = (1 / sample_size - 1 / linked_count) * (
                    tolerance / max_error
                ) ** 2
                required_size = math.ceil(
                    _SOURCE_MARGIN / (target_variance_factor + 1 / linked_count)
                )
                target_size = min(
                    required_size, _MAX_GROWTH * sample_size, linked_count
                )

    other_pair_count = max(math.comb(max(graph.numbers.count - 1, 0), 2), 1)
    estimates_with_bounds = graph.numbers.for_all_nodes(estimates).join(
        _compute_betweenness_lower_bound(graph), "node_id"
    )
    clamped = F.greatest(
        "betweenness", F.col("at_least") * int(max_hops > 1), F.lit(0.0)
    )
    share = (clamped / float(other_pair_count)).alias("path_share")
    shares = estimates_with_bounds.select(
        "node_id", clamped.alias("betweenness"), share, "relative_error"
    )

    max_share = F.least(
        (F.sqrt(F.col("path_share") + 2 / sample_size) + math.sqrt(2 / sample_size))
        ** 2,
        F.lit(1.0),
    )
    return shares.withColumn(
        "share_error",
        F.sqrt(max_share * (2 - max_share) * (1 / sample_size - 1 / linked_count)),
    )


def _extrapolate_betweenness(
    credits: DataFrame, sources: int, linked_count: int
) -> DataFrame:
    """Estimate each `node`'s `betweenness` and `relative_error` from the credits of a sample of the linked nodes.

    The variance is underestimated if the sample underrepresents the highest-contributing sources. The error therefore
    also allows for one missed source that contributes as much as those the node's credit typically comes from.
    """
    total = F.sum("total")
    missed_share = F.try_divide(F.sum("squares"), total**2)
    relative_variance = F.abs(sources * missed_share - 1) / max(sources - 1, 1)
    error = F.sqrt(
        (relative_variance + missed_share**2) * (1 - sources / linked_count)
    ).alias("relative_error")
    return credits.groupBy("node").agg(
        (total * (linked_count / sources)).alias("betweenness"), error
    )


def _compute_betweenness_lower_bound(graph: SimpleGraph) -> DataFrame:
    """Compute a lower bound on each node's betweenness from its pairs of non-adjacent neighbours.

    Each such pair has one shortest path through the node, and no more shortest paths than either neighbour's degree.
    """
    max_neighbor_degrees = (
        with_degrees(graph.arcs, graph.degrees, "other")
        .groupBy("node")
        .agg(F.max("other_degree").alias("most"))
    )
    node_stats = count_triangles(graph).join(
        graph.numbers.for_all_nodes(max_neighbor_degrees), "node_id"
    )
    non_adjacent_pairs = F.col("neighbor_count") * (
        F.col("neighbor_count") - 1.0
    ) / 2 - F.col("triangles")
    return node_stats.select(
        "node_id", (non_adjacent_pairs / F.col("most")).alias("at_least")
    )
