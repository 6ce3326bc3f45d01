"""Multi-source Brandes algorithm: counts the shortest paths through each node with one shuffle per hop."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.functions.chance import draw
from knotwork.operators.simple_graph import SimpleGraph
from knotwork.plans.frames import union_all
from knotwork.plans.link_blocks import Block, LinkBlocks, SearchMatrix
from knotwork.plans.scratch import materialize, materialize_with_metric, release
from knotwork.plans.skew import join_skewed, force_shuffle_join
from knotwork.plans.slices import number_all_rows

HUB_DEGREE = 1024
CELLS_PER_BLOCK = 2**28
_LOT_SIZE, _LANDMARKS = 32, 16
# Message kinds. In the forward pass, a block stores its path counts as `level` and sends them as `paths`. In the
# backward pass, it sends per-path dependencies as `returns` and stores its nodes' `credit`.
_LEVEL = "level"
_PATHS = "paths"
_RETURNS = "returns"
_CREDIT = "credit"


class PathCredits:
    """Computes each node's betweenness credit from shortest paths of at most `max_hops` edges from given sources.

    A node's credit for a path is attributed to one of the two endpoints, so summing over all sources gives the exact
    betweenness. A node adjacent to one endpoint is credited by the other (after Geisberger, Sanders and Schultes, 2008).
    Any other node is credited by the endpoint that reaches it through the more central neighbour. A cut vertex that
    separates a small subgraph therefore gets a small credit from each of the many sources outside, rather than a large
    one from the few inside, so the source sample does not need to grow with the graph to detect it.

    Centrality is ranked by closeness to landmarks, sampled independently of the sources, and then by degree. A hub's
    neighbours of equal closeness are pooled. On a tie, each endpoint contributes half the credit.
    Use as a context manager.
    """

    def __init__(self, graph: SimpleGraph, linked_count: int, max_hops: int):
        self._graph = graph
        self._max_hops = max_hops
        self._arc_count = 2 * graph.link_count
        unranked = graph.degrees.withColumn("closeness", F.lit(0.0))
        landmarks = draw(
            unranked.withColumn("ticket", F.xxhash64("node")),
            "ticket",
            _LANDMARKS,
            linked_count,
        )
        with self._blocks_by(unranked) as blocks:
            hops = self._search(blocks, _number_sources(landmarks)[0], _LANDMARKS)
        levels = union_all(
            _filter_by_kind(hop, _LEVEL).withColumn("distance", F.lit(d))
            for d, hop in enumerate(hops)
        )
        closeness_scores = _lines(
            levels.coalesce(blocks.count),
            ["closeness"],
            partial(_compute_closeness, max_hops),
        )
        agg_exprs = [
            F.max("degree").alias("degree"),
            F.sum("closeness").alias("closeness"),
        ]
        self._standing = materialize(
            union_all([unranked, closeness_scores]).groupBy("node").agg(*agg_exprs)
        )
        self._blocks = self._blocks_by(self._standing)
        release(*hops)

    def __enter__(self) -> Self:
        self._blocks.__enter__()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._blocks.__exit__(*exc_info)
        release(self._standing)

    def of(self, sources: DataFrame) -> DataFrame:
        """Return the sum (`total`) and sum of squares (`squares`) of per-source credits for each credited `node`."""
        # Equally central sources reach most nodes in the same step, so batching them keeps the matrix rows dense.
        scored_sources = materialize(
            sources.select("node").join(force_shuffle_join(self._standing), "node")
        )
        numbered, source_count = _number_sources(scored_sources)
        sources_per_pass = _LOT_SIZE * max(
            1,
            CELLS_PER_BLOCK * self._blocks.count // max(self._arc_count * _LOT_SIZE, 1),
        )
        offsets = range(0, max(source_count, 1), sources_per_pass)
        return union_all(
            self._credit(
                numbered.filter(F.col("search").between(n, n + sources_per_pass - 1))
            )
            for n in offsets
        )

    def _blocks_by(self, centrality: DataFrame) -> LinkBlocks:
        """Partition the graph into blocks, ranking arcs by each `node`'s `closeness` and `degree`."""
        hubs = self._graph.degrees.filter(F.col("degree") > HUB_DEGREE).toDF(
            "other", "hub_degree"
        )
        arcs = join_skewed(
            join_skewed(self._graph.arcs, force_shuffle_join(centrality), "node"),
            hubs,
            "other",
            "left",
        )
        closeness = F.col("closeness")
        is_pooled = F.col("hub_degree").isNotNull()
        pool_id = -1 - (
            F.col("other") * (_LANDMARKS * (self._max_hops + 1) + 1)
            + closeness.cast("long")
        )
        slot = F.when(is_pooled, pool_id).otherwise(F.col("node")).alias("slot")
        rank = (
            F.when(is_pooled, 0.0).otherwise(1 / F.col("degree")) - closeness
        ).alias("rank")
        from_hub = (F.col("degree") > HUB_DEGREE).alias("from_hub")
        ranked_arcs = materialize(arcs.select("node", "other", slot, rank, from_hub))
        blocks = LinkBlocks(ranked_arcs, self._arc_count)
        release(ranked_arcs)
        return blocks

    def _search(
        self, blocks: LinkBlocks, sources: DataFrame, lot_size: int
    ) -> list[DataFrame]:
        """Run batched BFS. Item `d` of the result holds the level at distance `d` and its outgoing path counts."""
        batch_id = F.expr(f"search div {lot_size}").alias("lot")
        column = (F.col("search") % lot_size).alias("column")
        rows = sources.select(
            blocks.block_of("node").alias("block"), batch_id, column, "node"
        )
        compute_level = partial(_init_first_level, lot_size)
        hops = []
        while True:
            expand = partial(
                _expand_frontier, compute_level, len(hops) < self._max_hops
            )
            hop, sent_count = materialize_with_metric(
                blocks.step(rows, expand), F.count_if(F.col("kind") == _PATHS)
            )
            hops.append(hop)
            if not sent_count:
                return hops
            # Arcs are symmetric, so a reached node is either unvisited or in one of the last two levels.
            compute_level = _compute_next_level
            rows = union_all(
                [hop, *(_filter_by_kind(prev_hop, _LEVEL) for prev_hop in hops[-2:-1])]
            )

    def _credit(self, sources: DataFrame) -> DataFrame:
        """Compute credits for a set of sources small enough for a block to process in one pass."""
        hops = self._search(self._blocks, sources, _LOT_SIZE)
        backward_steps = []
        for distance in range(len(hops) - 1, 0, -1):
            dependencies = [
                _filter_by_kind(step, _RETURNS) for step in backward_steps[-1:]
            ]
            rows = union_all(
                [
                    _filter_by_kind(hops[distance], _LEVEL),
                    _filter_by_kind(hops[distance - 1], _PATHS),
                    *dependencies,
                ]
            )
            backward_steps.append(
                materialize(
                    self._blocks.step(rows, partial(_backpropagate_credits, distance))
                )
            )
            release(hops.pop())
        column_names = ["total", "squares"]
        credit_messages = _filter_by_kind(union_all(backward_steps or hops), _CREDIT)
        credit_rows = _lines(
            credit_messages.coalesce(self._blocks.count),
            column_names,
            lambda cells, _: cells.T,
        )
        credit = materialize(
            credit_rows.groupBy("node").agg(
                *(F.sum(name).alias(name) for name in column_names)
            )
        )
        release(*hops, *backward_steps)
        return credit


def _number_sources(sources: DataFrame) -> tuple[DataFrame, int]:
    """Return each source `node` with a zero-based `search` index, along with the source count."""
    numbered, count = number_all_rows(
        sources.select("node", "closeness"), ["closeness", "node"], "search"
    )
    return numbered.withColumn("search", F.col("search") - 1), count


def _filter_by_kind(parcels: DataFrame, kind: str) -> DataFrame:
    return parcels.filter(F.col("kind") == kind)


def _lines(
    parcels: DataFrame,
    column_names: Sequence[str],
    compute_columns: Callable[[np.ndarray, dict], Sequence],
) -> DataFrame:
    """Unpack each message into one row per `node`, with the values `compute_columns` derives from its matrix."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for message in (message for batch in batches for message in batch.to_pylist()):
            nodes, cells = SearchMatrix.of(message)
            yield pa.record_batch(
                [nodes, *compute_columns(cells, message)], ["node", *column_names]
            )

    return parcels.mapInArrow(
        unpack, ", ".join(["node long", *(f"{name} double" for name in column_names)])
    )


def _compute_closeness(
    max_hops: int, paths: np.ndarray, level: dict
) -> list[np.ndarray]:
    return [np.count_nonzero(paths, axis=1) * (max_hops + 1.0 - level["distance"])]


def _expand_frontier(
    find: Callable, goes_on: bool, block: Block, rows: list[dict]
) -> Iterator[dict]:
    level = find(block, rows)
    if level and len(level.ids):
        yield level.parcel(block.number, _LEVEL)
        if goes_on:
            yield from block.send(level, _PATHS)


def _init_first_level(lot_size: int, _: Block, sources: list[dict]) -> SearchMatrix:
    nodes, columns = np.array(
        sorted((source["node"], source["column"]) for source in sources)
    ).T
    return SearchMatrix(nodes, np.eye(lot_size)[columns])


def _compute_next_level(block: Block, parcels: list[dict]) -> SearchMatrix | None:
    """Count the shortest paths to each node that a search reaches for the first time."""
    if not (path_messages := _select_messages(parcels, _PATHS)):
        return None
    incoming_counts, row_indices = block.receive(path_messages)
    nodes, arc_rounds = block.turns(np.flatnonzero(row_indices))
    path_counts = np.zeros((len(nodes), incoming_counts.shape[1]))
    for arcs in arc_rounds:
        path_counts[: len(arcs)] += incoming_counts.take(row_indices[arcs], axis=0)
    for prev_level in map(SearchMatrix.of, _select_messages(parcels, _LEVEL)):
        _, current_indices, prev_indices = np.intersect1d(
            nodes, prev_level.ids, assume_unique=True, return_indices=True
        )
        path_counts[current_indices] *= prev_level.cells[prev_indices] == 0
    order = np.argsort(nodes)
    return SearchMatrix(nodes[order], path_counts[order]).without_empty_lines()


def _backpropagate_credits(
    distance: int, block: Block, parcels: list[dict]
) -> Iterator[dict]:
    """Emit a level's credits and send back each node's own and downstream per-path dependencies, side by side."""
    path_messages = _select_messages(parcels, _PATHS)
    dependency_messages = _select_messages(parcels, _RETURNS)
    for level in map(SearchMatrix.of, _select_messages(parcels, _LEVEL)):
        is_in_level = level.cells > 0
        downstream_deps = np.zeros(level.cells.shape)
        if dependency_messages:
            nodes, adjacent_deps, distant_deps, ranked_credit = (
                _accumulate_dependencies(
                    block, level.ids, path_messages, dependency_messages
                )
            )
            row_indices = np.searchsorted(level.ids, nodes)
            downstream_deps[row_indices] = (adjacent_deps + distant_deps) * is_in_level[
                row_indices
            ]
            credit = level.cells[row_indices] * adjacent_deps
            credit = (
                credit / 2
                if distance == 1
                else credit + ranked_credit * is_in_level[row_indices]
            )
            sums = np.column_stack([credit.sum(axis=1), (credit**2).sum(axis=1)])
            order = np.argsort(nodes)
            credit_matrix = SearchMatrix(
                nodes[order], sums[order]
            ).without_empty_lines()
            if len(credit_matrix.ids):
                yield credit_matrix.parcel(block.number, _CREDIT)
        if distance > 1:
            own_deps = np.divide(
                1, level.cells, out=np.zeros(level.cells.shape), where=is_in_level
            )
            yield from block.send(
                SearchMatrix(level.ids, np.hstack([own_deps, downstream_deps])),
                _RETURNS,
                answering=path_messages,
            )


def _accumulate_dependencies(
    block: Block,
    level_nodes: np.ndarray,
    paths: list[dict],
    dependency_messages: list[dict],
) -> tuple[np.ndarray, ...]:
    """Return the nodes that receive dependencies, and their per-path dependencies from adjacent and distant targets.

    The last element is their credit from paths to distant targets whose entry slot precedes their exit slot.
    """
    (path_counts, path_indices), (deps, dep_indices) = block.receive(
        paths
    ), block.receive(dependency_messages)
    receiving_nodes = block.arc_nodes[dep_indices > 0]
    active_arcs = np.flatnonzero(path_indices | dep_indices)
    nodes, arc_rounds = block.turns(
        active_arcs[
            np.isin(
                block.arc_nodes[active_arcs],
                receiving_nodes[np.isin(receiving_nodes, level_nodes)],
            )
        ]
    )
    width = path_counts.shape[1]
    (cumulative_counts, credit), dep_totals = np.zeros(
        (2, len(nodes), width)
    ), np.zeros((len(nodes), 2 * width))
    for arcs in arc_rounds:
        active_rows = slice(len(arcs))
        arc_path_counts = path_counts.take(path_indices[arcs], axis=0)
        arc_deps = deps.take(dep_indices[arcs], axis=0)
        credit[active_rows] += (
            cumulative_counts[active_rows] + arc_path_counts / 2
        ) * arc_deps[:, width:]
        cumulative_counts[active_rows] += arc_path_counts
        dep_totals[active_rows] += arc_deps
    return nodes, dep_totals[:, :width], dep_totals[:, width:], credit


def _select_messages(parcels: list[dict], kind: str) -> list[dict]:
    return [message for message in parcels if message["kind"] == kind]
