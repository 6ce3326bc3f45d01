"""Store arcs in a Spark bucketed table so that searches can traverse them without a shuffle or rewrite.

The bucket column, `slot`, is the arc's source node prefixed with a salt. Most nodes use only salt 0. Hubs use many
salt values, which spreads their arcs across buckets.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.plans import skew
from knotwork.plans.adjacency import Adjacency, Hubs
from knotwork.plans.frames import choose_partition_count
from knotwork.plans.scratch import make_folder_path
from knotwork.sources.catalog import Buckets
from knotwork.sources.files import Folder

SLOT = "slot"
MAX_PUSHED_BYTES = 2**18
# Building an index costs about as much as this many scans of the arcs.
SCANS_BEFORE_INDEXING = 6
# Up to this many arcs, a scan takes about as long as job startup, which an index cannot avoid.
NEGLIGIBLE_SCAN_ARCS = 2**20
_MIN_BUCKETS = 4


@dataclass(frozen=True)
class ArcIndex:
    """Bucketed arc `rows` (`SLOT`, `other` and any extra columns) and the `hubs` statistics used to salt them."""

    rows: DataFrame
    hubs: Hubs

    @staticmethod
    def layout(arcs: DataFrame, hubs: Hubs) -> tuple[DataFrame, Buckets]:
        """Return the salted rows and bucket spec for writing `(node, other, ...)` arcs."""
        salted = arcs.select(
            _slot(hubs.own_lane(arcs)).alias(SLOT), *arcs.drop("node").columns
        )
        return salted, Buckets(
            SLOT,
            max(
                choose_partition_count(arcs.sparkSession, hubs.arc_count), _MIN_BUCKETS
            ),
        )

    def arcs(self) -> DataFrame:
        """Return all arcs, replacing the salted `SLOT` key with the original `node`."""
        node = F.substr(SLOT, F.instr(SLOT, ":") + 1).alias("node")
        return self.rows.select(node, *self.rows.drop(SLOT).columns)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Self:
        """Return a copy of the index with its rows filtered or projected by `func`, which must preserve `SLOT`."""
        return replace(self, rows=func(self.rows))

    def join(self, frontier: DataFrame, frontier_bytes: int | None = None) -> DataFrame:
        """Join each frontier row to the outgoing arcs of its `node`.

        The frontier is broadcast if its measured size is small. If it is very small, its keys are also pushed down to
        prune buckets and pages. A large or unmeasured frontier is shuffled to match the bucketing.
        """
        if not skew.is_broadcastable(frontier_bytes):
            salted = frontier.withColumn(SLOT, self.hubs.every_lane).withColumn(
                SLOT, _slot(F.col(SLOT))
            )
            return self.rows.join(salted.hint("merge"), SLOT).drop(SLOT)
        pruned_index = (
            self._near(frontier) if frontier_bytes <= MAX_PUSHED_BYTES else self
        )
        return pruned_index.arcs().join(F.broadcast(frontier), "node")

    def _near(self, frontier: DataFrame) -> Self:
        salt_counts = dict(frontier.select("node", self.hubs.lane_count).collect())
        if sum(salt_counts.values()) > skew.MAX_PUSHED_VALUES:
            return self
        slots = [
            f"{salt}:{node}"
            for node, salt_count in salt_counts.items()
            for salt in range(salt_count)
        ]
        return self.transform(lambda df: df.filter(skew.is_one_of(SLOT, slots)))


class SearchAdjacency(Adjacency):
    """An adjacency table for searches that start from a few nodes, using `index` if one is provided.

    Without an index, a shallow search scans the arcs at each step. If the search runs longer or its frontier becomes
    too large to broadcast, a temporary index is built and then deleted when the `with` block exits.
    """

    def __init__(self, arcs: DataFrame, index: ArcIndex | None = None):
        super().__init__(arcs)
        self._index, self._scans = index, 0
        self._own_folder: Folder | None = None

    def __exit__(self, *_: object) -> None:
        if self._own_folder is not None:
            self._own_folder.remove()

    @cached_property
    def hubs(self) -> Hubs:
        return (
            Hubs.of(self._rows, self.row_count)
            if self._index is None
            else self._index.hubs
        )

    def join(self, other: DataFrame, other_bytes: int | None = None) -> DataFrame:
        if self._index is None:
            prefer_scan = (
                self._scans < SCANS_BEFORE_INDEXING
                or self.row_count <= NEGLIGIBLE_SCAN_ARCS
            )
            if prefer_scan and skew.is_broadcastable(other_bytes):
                self._scans += 1
                return super().join(other, other_bytes)
            self._index = self._scratch_index()
        return self._index.join(other, other_bytes)

    def _scratch_index(self) -> ArcIndex:
        spark, (salted, buckets) = self._rows.sparkSession, ArcIndex.layout(
            self._rows, self.hubs
        )
        self._own_folder = Folder(spark, make_folder_path(spark, "scratch"))
        buckets.write(salted, self._own_folder.path)
        return ArcIndex(
            buckets.read(spark, self._own_folder.path, salted.schema), self.hubs
        )


def _slot(salt: Column) -> Column:
    return F.concat(salt.cast("string"), F.lit(":"), "node")
