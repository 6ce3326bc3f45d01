"""Batched bidirectional search for shortest and cheapest paths between node pairs.

Per request and node, each side tracks the lowest `cost` found so far and the cost at which the node was last expanded
(`passed`). A node is on that side's frontier until it has been expanded at its lowest cost. Each step expands the
frontier with fewer arcs by one hop, or both when that is cheap, so a hub next to one endpoint does not blow up the
search. Any undiscovered path must cross both frontiers, so a request is complete once the sum of their minimum costs
is at least the cost of the best path found.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from knotwork.functions.numbers import is_finite
from knotwork.operators.edges import build_search_adjacency
from knotwork.plans.adjacency import Adjacency
from knotwork.plans.arc_index import ArcIndex
from knotwork.plans.frames import union_all
from knotwork.plans.scratch import checkpoint_with_metric, materialize_with_metric
from knotwork.plans.skew import broadcast_if_small, join_skewed, estimate_row_bytes
from knotwork.sources.schemas import DEFAULT_WEIGHT

MAX_HOPS = 20
NEGLIGIBLE_ARCS = 500
MAX_LOCAL_BYTES = 4 * 2**20
_STATUS_BYTES = 64
_HAS_FRONTIER_SQL = "from_leaves OR to_leaves"
_OPPOSITE_SIDE = {"from": "to", "to": "from"}


def shortest_paths(
    edges: DataFrame,
    requests: DataFrame,
    max_hops: int = MAX_HOPS,
    index: ArcIndex | None = None,
) -> DataFrame:
    """Find one path with the fewest edges from each request's `node_id` to its `to_id`, ignoring direction.

    Returns one row per step: `request_id`, `step_no`, `hops`, `node_id` and the incoming `edge_id`. Requests with a
    null endpoint, identical endpoints or no path of at most `max_hops` edges produce no rows. If the `index` of a
    published graph is provided, the search reads it instead of `edges`.
    """
    with build_search_adjacency(
        edges, index, F.col("id").alias("edge_id"), F.lit(1.0).alias("length")
    ) as adjacency:
        meeting_nodes = _BidirectionalSearch(adjacency, max_hops, keep_trail=True).run(
            requests
        )
    path = F.concat(
        "from_trail", F.reverse(F.slice("to_trail", 1, F.size("to_trail") - 1))
    )
    step = F.col("step_no")
    return (
        meeting_nodes.groupBy("request_id")
        .agg(F.min(path).alias("trail"), F.min(_total_cost()).cast("int").alias("hops"))
        .withColumn("step_no", F.explode(F.sequence(F.lit(0), "hops")))
        .select(
            "request_id",
            step,
            "hops",
            F.get("trail", 2 * step),
            F.get("trail", 2 * step - 1),
        )
        .toDF("request_id", "step_no", "hops", "node_id", "edge_id")
    )


def cheapest_paths(
    edges: DataFrame,
    requests: DataFrame,
    max_hops: int = MAX_HOPS,
    index: ArcIndex | None = None,
) -> DataFrame:
    """Return the lowest `total_cost` over paths of at most `max_hops` edges, for each request that has such a path.

    An edge's cost is its weight. Edges with a negative or non-finite weight are excluded.
    """
    length = F.coalesce("weight", F.lit(DEFAULT_WEIGHT))
    with build_search_adjacency(
        edges, index, length.alias("length"), where=is_finite(length) & (length >= 0)
    ) as adjacency:
        meeting_nodes = _BidirectionalSearch(adjacency, max_hops, keep_trail=False).run(
            requests
        )
    return meeting_nodes.groupBy("request_id").agg(
        F.min(_total_cost()).alias("total_cost")
    )


class _BidirectionalSearch:
    """Bidirectional search whose column expressions are built once and reused at every step.

    `keep_trail` also tracks the alternating node and edge ids of each path, and requires arcs of length 1.
    """

    def __init__(self, adjacency: Adjacency, max_hops: int, keep_trail: bool):
        self.adjacency = adjacency
        self.max_hops = max_hops
        self.keep_trail = keep_trail

    def run(self, requests: DataFrame) -> DataFrame:
        """Return the labels of the nodes where each request's two sides meet at the lowest cost."""
        labels = self._start(requests)
        row_bytes = estimate_row_bytes(labels) + _STATUS_BYTES
        size_metrics = F.struct(
            F.sum(row_bytes),
            F.sum(F.when(_on_frontier("from") | _on_frontier("to"), row_bytes)),
        )
        while True:
            labels, (label_bytes, frontier_bytes) = checkpoint_with_metric(
                labels, size_metrics
            )
            if not frontier_bytes:
                return labels
            state = self._with_status(labels, label_bytes).withColumns(self._moves)
            labels = self._step(
                state,
                self.adjacency.join(state.filter(_HAS_FRONTIER_SQL), frontier_bytes),
            )

    def _step(self, state: DataFrame, frontier_arcs: DataFrame) -> DataFrame:
        new_labels = frontier_arcs.select(*self._arrival).dropna(
            "all", subset=["from_cost", "to_cost"]
        )
        candidates = union_all(
            [
                state.filter("is_open OR from_cost + to_cost = best").select(
                    *self._kept
                ),
                new_labels,
            ]
        )
        return candidates.groupBy("request_id", "node").agg(*self._merged)

    def _with_status(self, labels: DataFrame, label_bytes: int) -> DataFrame:
        """Add the per-request summary to each label. Small inputs use a single partition to avoid a shuffle."""
        if label_bytes <= MAX_LOCAL_BYTES:
            return labels.coalesce(1).withColumns(self._summary_by_window)
        status = labels.groupBy("request_id").agg(
            *[agg_expr.alias(name) for name, agg_expr in self._summary.items()]
        )
        status, request_count = materialize_with_metric(status)
        return join_skewed(
            labels,
            broadcast_if_small(status, request_count * _STATUS_BYTES),
            "request_id",
        )

    def _start(self, requests: DataFrame) -> DataFrame:
        columns = {"hops": F.lit(0)}
        for side, endpoint_col in (("from", "node_id"), ("to", "to_id")):
            is_start = F.col("node") == F.col(endpoint_col)
            columns[f"{side}_cost"] = F.when(is_start, 0.0)
            columns[f"{side}_passed"] = F.lit(None).cast("double")
            if self.keep_trail:
                columns[f"{side}_trail"] = F.when(is_start, F.array("node"))
        pairs = requests.filter(F.col("node_id") != F.col("to_id"))
        endpoints = pairs.withColumn("node", F.explode(F.array("node_id", "to_id")))
        return endpoints.withColumns(columns).select("request_id", "node", *columns)

    @cached_property
    def _summary(self) -> dict[str, Column]:
        """Per-request aggregates: the best path cost, and each frontier's minimum cost and approximate arc count."""
        summary = {"best": F.min(_total_cost())}
        for side in _OPPOSITE_SIDE:
            summary[f"{side}_lowest"] = F.min(
                F.when(_on_frontier(side), F.col(f"{side}_cost"))
            )
            summary[f"{side}_load"] = F.sum(
                F.when(_on_frontier(side), self.adjacency.hubs.rough_degree)
            )
        return summary

    @cached_property
    def _summary_by_window(self) -> dict[str, Column]:
        return {
            name: agg_expr.over(Window.partitionBy("request_id"))
            for name, agg_expr in self._summary.items()
        }

    @cached_property
    def _moves(self) -> dict[str, Column]:
        """Columns marking which side of an open request expands: the one with fewer arcs, or both if comparable."""
        lower_bound = F.col("from_lowest") + F.col("to_lowest")
        hops = F.col("hops")
        is_open = (
            lower_bound.isNotNull()
            & _improves_best_cost(lower_bound)
            & (hops < self.max_hops)
        )
        is_balanced = (
            F.greatest("from_load", "to_load")
            <= 2 * F.least("from_load", "to_load") + NEGLIGIBLE_ARCS
        )
        expand_both = is_balanced & (hops + 2 <= self.max_hops)
        from_is_smaller = F.col("from_load") <= F.col("to_load")
        columns = {
            "is_open": is_open,
            "hops": hops + F.when(expand_both, 2).otherwise(1),
        }
        for side, is_smaller in (("from", from_is_smaller), ("to", ~from_is_smaller)):
            columns[f"{side}_leaves"] = (
                is_open & _on_frontier(side) & (expand_both | is_smaller)
            )
        return columns

    @cached_property
    def _arrival(self) -> list[Column | str]:
        """Columns of the candidate label for an arc's target node. Costs that cannot improve the best path are null."""
        columns = ["request_id", F.col("other").alias("node"), "hops"]
        for side, opposite in _OPPOSITE_SIDE.items():
            cost = F.col(f"{side}_cost") + F.col("length")
            is_expanding = F.col(f"{side}_leaves")
            columns.append(
                F.when(
                    is_expanding
                    & _improves_best_cost(cost + F.col(f"{opposite}_lowest")),
                    cost,
                ).alias(f"{side}_cost")
            )
            if self.keep_trail:
                path = F.concat(f"{side}_trail", F.array("edge_id", "other"))
                columns.append(F.when(is_expanding, path).alias(f"{side}_trail"))
        return columns

    @cached_property
    def _kept(self) -> list[Column | str]:
        """Columns carried over from the previous step. The frontiers of a completed request are cleared."""
        columns = ["request_id", "node", "hops"]
        for side in _OPPOSITE_SIDE:
            cost_col = f"{side}_cost"
            expanded_cost_col = f"{side}_passed"
            is_done = F.col(f"{side}_leaves") | ~F.col("is_open")
            columns += [
                cost_col,
                F.when(is_done, F.col(cost_col))
                .otherwise(F.col(expanded_cost_col))
                .alias(expanded_cost_col),
            ]
            if self.keep_trail:
                # With unit-length arcs the sides first meet on a frontier, so older paths can be dropped.
                is_needed = _on_frontier(side) | _total_cost().isNotNull()
                columns.append(
                    F.when(is_needed, F.col(f"{side}_trail")).alias(f"{side}_trail")
                )
        return columns

    @cached_property
    def _merged(self) -> list[Column]:
        agg_exprs = [F.max("hops").alias("hops")]
        for side in _OPPOSITE_SIDE:
            cost_col = f"{side}_cost"
            expanded_cost_col = f"{side}_passed"
            path_col = f"{side}_trail"
            agg_exprs += [
                F.min(cost_col).alias(cost_col),
                F.min(expanded_cost_col).alias(expanded_cost_col),
            ]
            if self.keep_trail:
                agg_exprs.append(
                    F.min(
                        F.when(
                            F.col(cost_col).isNotNull(), F.struct(cost_col, path_col)
                        )
                    )[path_col].alias(path_col)
                )
        return agg_exprs


def _on_frontier(side: str) -> Column:
    return ~F.col(f"{side}_cost").eqNullSafe(F.col(f"{side}_passed"))


def _improves_best_cost(cost: Column) -> Column:
    return F.col("best").isNull() | (cost < F.col("best"))


def _total_cost() -> Column:
    return F.col("from_cost") + F.col("to_cost")
