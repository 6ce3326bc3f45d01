"""Adjacency tables that iterative graph jobs can join repeatedly without reshuffling the arcs."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.plans.frames import choose_partition_count, union_all
from knotwork.plans.scratch import checkpoint_with_metric
from knotwork.plans.skew import is_broadcastable, estimate_row_bytes

MIN_LANE_SIZE = 64
_SALTS_PER_PARTITION = 16
_MAX_HUBS = 10_000
_TYPICAL_DEGREE, _NOTABLE_DEGREE = 8, 256


@dataclass(frozen=True)
class Hubs:
    """Degree statistics used to salt high-degree nodes in a graph with `arc_count` arcs.

    `degrees` holds (node hash, degree) pairs for the highest-degree nodes. A hub is a node with more arcs than
    `lane_size`, the target number of arcs per salt value, so there are fewer than `_MAX_HUBS` hubs.
    """

    arc_count: int
    lane_size: int
    degrees: Sequence[tuple[int, int]]

    @classmethod
    def of(cls, arcs: DataFrame, arc_count: int) -> Self:
        """Find the hubs in a DataFrame of `(node, ...)` arcs."""
        max_salts = min(
            _SALTS_PER_PARTITION * choose_partition_count(arcs.sparkSession, arc_count),
            _MAX_HUBS,
        )
        arcs_per_salt = max(MIN_LANE_SIZE, math.ceil(arc_count / max_salts))
        degrees = (
            arcs.groupBy(F.xxhash64("node"))
            .count()
            .filter(F.col("count") > min(arcs_per_salt, _NOTABLE_DEGREE))
        )
        return cls(
            arc_count,
            arcs_per_salt,
            [tuple(row) for row in degrees.orderBy(F.desc("count")).take(_MAX_HUBS)],
        )

    @cached_property
    def rough_degree(self) -> Column:
        """The estimated out-degree of `node`: its recorded degree if it is in `degrees`, otherwise a default."""
        default_degree = min(_TYPICAL_DEGREE, self.lane_size)
        if not self.degrees:
            return F.lit(default_degree)
        hashes, counts = (", ".join(map(str, column)) for column in zip(*self.degrees))
        degree_sql = (
            f"map_from_arrays(array({hashes}), array({counts}))[xxhash64(node)]"
        )
        return F.expr(
            f"if(xxhash64(node) IN ({hashes}), {degree_sql}, {default_degree})"
        )

    @cached_property
    def lane_count(self) -> Column:
        """The number of salt values used for the arcs of `node`."""
        return F.ceil(self.rough_degree / self.lane_size).cast("int")

    @cached_property
    def every_lane(self) -> Column:
        """A generator column that emits one row per salt value of `node`."""
        return F.explode(F.sequence(F.lit(0), self.lane_count - 1))

    def own_lane(self, arcs: DataFrame) -> Column:
        """Return each arc's salt. The hash includes the input partition id so that duplicate arcs also spread out."""
        return F.pmod(F.hash(*arcs.columns, F.spark_partition_id()), self.lane_count)


class JoinTable:
    """A table optimized for repeated joins on the same keys.

    The other side is broadcast as long as its measured size is small. The first time it cannot be broadcast, this
    table is partitioned and sorted by the join keys and cached; from then on, only the other side is shuffled. Use as
    a context manager and materialize results before exiting. The cache retains lineage, so lost blocks are recomputed.
    """

    def __init__(self, rows: DataFrame, join_keys: Sequence[str]):
        self._rows, self._keys = rows, list(join_keys)
        self._cached: DataFrame | None = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        if self._cached is not None:
            self._cached.unpersist()

    @cached_property
    def row_count(self) -> int:
        """The number of rows in the table."""
        return self._rows.count()

    def join(self, other: DataFrame, other_bytes: int | None = None) -> DataFrame:
        """Inner join with `other` on the join keys. `other_bytes` is its measured size, if known."""
        if self._cached is None and is_broadcastable(other_bytes):
            return self._rows.join(F.broadcast(other), self._keys)
        return self._join_in_place(self._rows, other, self._keys)

    def _join_in_place(
        self, rows: DataFrame, other: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        if self._cached is None:
            partition_count = choose_partition_count(rows.sparkSession, self.row_count)
            self._cached = (
                rows.repartition(max(partition_count, 2), *join_keys)
                .sortWithinPartitions(*join_keys)
                .persist()
            )
        return self._cached.join(other.hint("merge"), join_keys)


class Adjacency(JoinTable):
    """A table of `(node, other, ...)` arcs. Joining a frontier pairs each row with the outgoing arcs of its `node`.

    When the table is partitioned, hub arcs are salted and matching frontier rows are replicated for each salt value,
    so no single task processes an entire hub.
    """

    def __init__(self, arcs: DataFrame):
        super().__init__(arcs, ["node"])

    @cached_property
    def hubs(self) -> Hubs:
        """Degree statistics for the highest-degree nodes."""
        return Hubs.of(self._rows, self.row_count)

    def _join_in_place(
        self, rows: DataFrame, other: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        salted = (
            rows.withColumn("_lane", self.hubs.own_lane(rows))
            if self._cached is None
            else self._cached
        )
        return super()._join_in_place(
            salted,
            other.withColumn("_lane", self.hubs.every_lane),
            [*join_keys, "_lane"],
        )

    def levels(
        self,
        start: DataFrame,
        search_keys: Sequence[str],
        max_depth: Column | int,
        *,
        merge: Mapping[str, Callable[[str], Column]] | None = None,
        may_cross: Column | None = None,
    ) -> list[DataFrame]:
        """Run a batch of breadth-first searches over symmetric arcs. Result item `d` holds the nodes at distance `d`.

        `start` contains `node` and the `search_keys` columns that identify each search. A search stops at `max_depth`
        and traverses only arcs that satisfy `may_cross`; both may reference `search_keys`. Columns in `merge` are
        propagated along the arcs and combined with the given aggregate function when several paths reach a node.
        """
        merge = merge or {}
        agg_exprs = [
            agg_fn(name).alias(name)
            for name, agg_fn in {**merge, "distance": F.min, "step": F.max}.items()
        ]
        distance, step = F.col("distance"), F.col("step")
        should_expand = distance < F.lit(max_depth)
        is_new = distance == step
        next_distance_cols = [
            (distance + 1).alias(name) for name in ("distance", "step")
        ]
        neighbor_cols = [
            *search_keys,
            F.col("other").alias("node"),
            *merge,
            *next_distance_cols,
        ]

        level = start.withColumn("distance", F.lit(0))
        frontier_bytes_expr = F.sum(F.when(should_expand, estimate_row_bytes(level)))
        levels = []
        while True:
            level, frontier_bytes = checkpoint_with_metric(level, frontier_bytes_expr)
            levels.append(level)
            if not frontier_bytes:
                return levels
            outgoing_arcs = self.join(level.filter(should_expand), frontier_bytes)
            neighbors = (
                outgoing_arcs if may_cross is None else outgoing_arcs.filter(may_cross)
            ).select(*neighbor_cols)
            # Arcs are symmetric, so each neighbor is either unvisited or in one of the last two levels.
            reached = (
                union_all([neighbors, *levels[-2:]])
                .groupBy(*search_keys, "node")
                .agg(*agg_exprs)
            )
            level = reached.filter(is_new).drop("step")


class UnionAdjacency(Adjacency):
    """A union of adjacency tables with the same columns, each using its own join strategy."""

    def __init__(self, *parts: Adjacency):
        super().__init__(union_all(part._rows for part in parts))
        self._parts = parts

    def __exit__(self, *exc_info: object) -> None:
        for part in self._parts:
            part.__exit__(*exc_info)

    def join(self, other: DataFrame, other_bytes: int | None = None) -> DataFrame:
        return union_all(part.join(other, other_bytes) for part in self._parts)
