"""Connected components and transitive closure, in a number of iterations logarithmic in the path length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.operators.simple_graph import symmetrize_links
from knotwork.plans.scratch import materialize, materialize_with_metric, release
from knotwork.plans.skew import broadcast_if_small, join_skewed, materialize_with_size
from knotwork.sources.schemas import ENDPOINT_COLUMNS, Graph


def connected_components(graph: Graph) -> DataFrame:
    """Return each node's `component_id` (the smallest node id in its component) and `component_size` in nodes.

    Paths may pass through ids that are missing from the node table.
    """
    leaders = component_leaders(graph.edges.select(*ENDPOINT_COLUMNS))
    members = materialize(
        _resolve_leaders(graph.nodes.select("id", "id").toDF("node", "leader"), leaders)
    )
    release(leaders)
    components = members.groupBy("leader").agg(
        F.min("node").alias("component_id"), F.count("*").alias("component_size")
    )
    return (
        join_skewed(members, components, "leader")
        .drop("leader")
        .withColumnRenamed("node", "node_id")
    )


def component_leaders(pairs: DataFrame) -> DataFrame:
    """Return a scratch table mapping each linked `node` in the two-column `pairs` to its component's `leader`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration draws a new pseudo-random ordering,
    and every node selects the minimum of itself and its neighbours, then follows that node's selection. Nodes that
    resolve to the same leader are merged.
    """
    links, link_bytes = materialize_with_size(_normalize_links(pairs))
    contractions = []
    while link_bytes or not contractions:
        # Each link has two endpoints, so twice the link table's size bounds any table with one row per node.
        node_bytes = 2 * link_bytes
        candidates = _choose_leaders(links, seed=len(contractions))
        leaders = materialize(
            _resolve_leaders(candidates, broadcast_if_small(candidates, node_bytes))
        )
        previous_links = links
        for endpoint in ("low", "high"):
            links = join_skewed(
                links,
                broadcast_if_small(
                    leaders.toDF(endpoint, f"{endpoint}_leader"), node_bytes
                ),
                endpoint,
            )
        links, link_bytes = materialize_with_size(
            _normalize_links(links.select("low_leader", "high_leader"))
        )
        release(previous_links)
        contractions.append((leaders, node_bytes))

    # Later iterations have fewer rows, so resolve the contractions in reverse order.
    resolved, resolved_bytes = contractions[-1]
    for leaders, node_bytes in reversed(contractions[:-1]):
        resolved = _resolve_leaders(
            leaders, broadcast_if_small(resolved, resolved_bytes)
        )
        resolved_bytes = node_bytes
    resolved = materialize(resolved)
    release(links, *[leaders for leaders, _ in contractions])
    return resolved


def _normalize_links(pairs: DataFrame) -> DataFrame:
    ordered = pairs.select(
        F.least(*pairs.columns).alias("low"), F.greatest(*pairs.columns).alias("high")
    )
    return ordered.filter(F.col("low") != F.col("high")).distinct()


def _choose_leaders(links: DataFrame, seed: int) -> DataFrame:
    node_rank, neighbor_rank = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("turn"), F.col(endpoint).alias("id")
        )
        for endpoint in ("node", "other")
    )
    return (
        symmetrize_links(links)
        .groupBy("node")
        .agg(F.min(F.least(node_rank, neighbor_rank))["id"].alias("leader"))
    )


def _resolve_leaders(leaders: DataFrame, next_leaders: DataFrame) -> DataFrame:
    """Replace each `leader` with its own leader from `next_leaders`, if present."""
    joined = join_skewed(
        leaders, next_leaders.toDF("leader", "next_leader"), "leader", "left"
    )
    return joined.select("node", F.coalesce("next_leader", "leader").alias("leader"))


def ancestors(parent_edges: DataFrame) -> DataFrame:
    """Return the transitive closure of child-to-parent edges as `node_id`, `ancestor_id` and minimum `hops`.

    A node on a cycle is its own ancestor. Each iteration doubles the search depth by joining the longest known
    paths to all known paths.
    """
    parents = (
        parent_edges.select(*ENDPOINT_COLUMNS).distinct().toDF("node_id", "ancestor_id")
    )
    paths, max_hops = materialize_with_metric(
        parents.withColumn("hops", F.lit(1)), F.max("hops")
    )
    depth = 1
    while max_hops == depth:
        frontier = paths.filter(F.col("hops") == depth).select(
            "node_id", F.col("ancestor_id").alias("via")
        )
        extended_paths = join_skewed(
            frontier, paths.withColumnRenamed("node_id", "via"), "via"
        ).select("node_id", "ancestor_id", (F.col("hops") + depth).alias("hops"))
        shortest_paths = (
            paths.union(extended_paths)
            .groupBy("node_id", "ancestor_id")
            .agg(F.min("hops").alias("hops"))
        )
        next_paths, max_hops = materialize_with_metric(shortest_paths, F.max("hops"))
        release(paths)
        paths, depth = next_paths, 2 * depth
    return paths
