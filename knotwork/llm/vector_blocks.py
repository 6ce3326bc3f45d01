"""Partition vectors into blocks by proximity and route each query to the blocks it must search.

A bounded sample of the vectors serves as pivots, and each vector is assigned to its nearest pivot's Voronoi cell.
Cells are ordered by proximity and split into equal-sized blocks, so a large cell spans several blocks. Pivots are
data points too, so a query's nearest pivots give an upper bound on its search radius. For clustered data, the triangle
inequality shows that most cells lie entirely outside that radius, so they can be pruned with no loss of recall.
"""

import math
from collections.abc import Iterator
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.llm.buffers import lengths_to_offsets
from knotwork.plans.frames import repartition_small_scan
from knotwork.plans.scratch import materialize

BLOCK_ELEMENTS = 2**22
MAX_PIVOTS = 2**12
_MAX_BLOCK_ROWS = 2**13
_MAX_PIVOT_ELEMENTS = 2**22
_ROWS_PER_PIVOT = 32
_CHUNK_ROWS = 256
# Distances are square roots of cosine differences, so they lose half their significant digits near zero.
_ROUNDING_TOLERANCE = 1e-6


class Pivots:
    """Sampled unit vectors of the same dimension. Each distinct vector is the center of one of the `cells`."""

    def __init__(self, ids: np.ndarray, unit_vectors: np.ndarray, first_cell: int):
        centers, center_indices = np.unique(unit_vectors, axis=0, return_inverse=True)
        order = _order_by_nearest_neighbor(centers)
        self._centres = centers[order]
        self.cells = first_cell + np.arange(len(centers))
        self._ids, row_indices = np.unique(ids, return_index=True)
        self._centre_of = order.argsort()[center_indices[row_indices]]

    @classmethod
    def absent(cls, dim: int) -> Self:
        """Return a placeholder for an unsampled dimension. Its vectors share cell 0 and their search is unbounded."""
        return cls(np.empty(0, np.int64), np.eye(1, dim), 0)

    def place(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's cell and its distance from that cell's center."""
        cosines = unit_vectors @ self._centres.T
        nearest = cosines.argmax(axis=1)
        return self.cells[nearest], chord_distance(
            cosines[np.arange(len(unit_vectors)), nearest]
        )

    def bound(
        self, ids: np.ndarray, unit_vectors: np.ndarray, k: int, cell_radii: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each query's search radius, the IDs of `k` other vectors within it, and a mask of cells to search.

        `cell_radii` holds each cell's maximum member-to-center distance. With too few pivots, the radius is infinite.
        """
        distances = chord_distance(unit_vectors @ self._centres.T)
        radii = np.full(len(ids), math.inf)
        witness_ids = np.empty((len(ids), 0), np.int64)
        if len(self._ids) > k:
            pivot_distances = np.where(
                self._ids == ids[:, None], math.inf, distances[:, self._centre_of]
            )
            nearest = pivot_distances.argpartition(k - 1, axis=1)[:, :k]
            radii = (
                np.take_along_axis(pivot_distances, nearest, 1).max(axis=1)
                + _ROUNDING_TOLERANCE
            )
            witness_ids = self._ids[nearest]
        # Each member lies within its cell's radius and is no closer to the query's nearest center than to its own.
        lower_bounds = np.maximum(
            distances - cell_radii[self.cells],
            (distances - distances.min(axis=1, keepdims=True)) / 2,
        )
        return radii, witness_ids, lower_bounds <= radii[:, None]


class VectorBlocks:
    """Rows of `vec_id`, `embedding` and `length`, split into `count` blocks of up to about `block_numbers` elements.

    Vectors must be finite and nonzero. Block assignment depends only on the data. Only the pivots (at most `max_pivots`,
    with at most `_MAX_PIVOT_ELEMENTS` elements in total) and two statistics per pivot are collected and broadcast.
    """

    def __init__(
        self,
        vectors: DataFrame,
        block_numbers: int = BLOCK_ELEMENTS,
        max_pivots: int = MAX_PIVOTS,
    ):
        spark = vectors.sparkSession
        row_hash = F.xxhash64("vec_id", "embedding")
        row_count, element_count, max_dim = vectors.agg(
            F.count("*"), F.sum("length"), F.max("length")
        ).first()
        self.count = max(
            1,
            math.ceil(row_count / _MAX_BLOCK_ROWS),
            math.ceil((element_count or 0) / block_numbers),
        )
        block_rows = max(1, math.ceil(row_count / self.count))

        pivot_count = min(
            max_pivots,
            row_count // _ROWS_PER_PIVOT,
            _MAX_PIVOT_ELEMENTS // (max_dim or 1),
        )
        is_candidate = F.pmod(row_hash, F.lit(max(row_count, 1))) < 2 * pivot_count
        sample = (
            vectors.filter(is_candidate).orderBy(row_hash).limit(pivot_count).toArrow()
        )
        self._pivots = spark.sparkContext.broadcast(_build_pivots_by_dimension(sample))

        assigned = materialize(self._placed(repartition_small_scan(vectors, "vec_id")))
        sizes = np.zeros(pivot_count + 1, np.int64)
        self._spreads = np.full(pivot_count + 1, -math.inf)
        for cell, size, cell_radius in (
            assigned.groupBy("cell").agg(F.count("*"), F.max("gap")).collect()
        ):
            sizes[cell], self._spreads[cell] = size, cell_radius
        starts = lengths_to_offsets(sizes)[:-1]
        self._first_blocks = starts // block_rows
        self._last_blocks = (starts + sizes - 1) // block_rows

        layout = spark.createDataFrame(
            pa.table({"cell": np.arange(len(sizes)), "start": starts, "size": sizes})
        )
        block = F.floor(
            (F.col("start") + F.pmod(row_hash, F.col("size"))) / block_rows
        ).cast("int")
        self.rows = assigned.join(F.broadcast(layout), "cell").select(
            *vectors.columns, block.alias("block")
        )

    def visits(self, queries: DataFrame, k: int) -> DataFrame:
        """Return one row per query and `block` that may contain one of the query's `k` nearest neighbors.

        `radius` is an upper bound on their distance, established by the vectors whose IDs are in `witnesses`.
        """
        pivots_bc = self._pivots
        cell_radii = self._spreads
        first_blocks = self._first_blocks
        last_blocks = self._last_blocks

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows, pivots in _iter_chunks(batches, pivots_bc.value):
                radii, witness_ids, cell_mask = pivots.bound(
                    rows["vec_id"].to_numpy(), _to_unit_vectors(rows), k, cell_radii
                )
                query_idx, cell_idx = np.nonzero(cell_mask)
                starts = first_blocks[pivots.cells[cell_idx]]
                ends = last_blocks[pivots.cells[cell_idx]]
                # Consecutive cells can share a block. Trim the overlap so each query searches it only once.
                starts[1:] = np.maximum(
                    starts[1:],
                    np.where(query_idx[1:] == query_idx[:-1], ends[:-1] + 1, 0),
                )
                is_nonempty = starts <= ends
                spans = pa.StructArray.from_arrays(
                    [starts[is_nonempty], ends[is_nonempty]], ["first", "last"]
                )
                span_counts = np.bincount(query_idx[is_nonempty], minlength=len(rows))
                yield (
                    rows.append_column("radius", pa.array(radii))
                    .append_column(
                        "witnesses",
                        pa.array(witness_ids.tolist(), pa.list_(pa.int64())),
                    )
                    .append_column(
                        "spans",
                        pa.ListArray.from_arrays(
                            lengths_to_offsets(span_counts), spans
                        ),
                    )
                )

        added_fields = "radius double, witnesses array<long>, spans array<struct<first: long, last: long>>"
        routed = repartition_small_scan(queries, "vec_id").mapInArrow(
            route_queries, f"{queries.schema.toNullable().toDDL()}, {added_fields}"
        )
        blocks = F.explode(
            F.sequence(F.col("first").cast("int"), F.col("last").cast("int"))
        ).alias("block")
        return routed.select("*", F.inline("spans")).select(
            *queries.columns, blocks, "radius", "witnesses"
        )

    def _placed(self, vectors: DataFrame) -> DataFrame:
        pivots_bc = self._pivots

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, pivots in _iter_chunks(batches, pivots_bc.value):
                cells, distances = pivots.place(_to_unit_vectors(rows))
                yield rows.append_column("cell", pa.array(cells)).append_column(
                    "gap", pa.array(distances)
                )

        return vectors.mapInArrow(
            assign_cells,
            f"{vectors.schema.toNullable().toDDL()}, cell long, gap double",
        )


def to_scaled_matrix(rows: pa.RecordBatch) -> np.ndarray:
    """Return the vectors as a float64 matrix, scaled by powers of two to prevent overflow without changing cosines."""
    matrix = (
        rows["embedding"].flatten().to_numpy().astype(np.float64).reshape(len(rows), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row."""
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def chord_distance(cosines: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarities to Euclidean distances between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _to_unit_vectors(rows: pa.RecordBatch) -> np.ndarray:
    vectors = to_scaled_matrix(rows)
    return vectors / norms(vectors)[:, None]


def _group_by_dimension(rows: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    dims = rows["length"].to_numpy()
    return ((dim, rows.filter(dims == dim)) for dim in np.unique(dims).tolist())


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], pivots_by_dim: dict[int, Pivots]
) -> Iterator[tuple[pa.RecordBatch, Pivots]]:
    """Yield small chunks of rows with the same dimension, each with the pivots for that dimension."""
    for batch in batches:
        for dim, rows in _group_by_dimension(batch):
            pivots = pivots_by_dim.get(dim) or Pivots.absent(dim)
            yield from (
                (rows.slice(start, _CHUNK_ROWS), pivots)
                for start in range(0, len(rows), _CHUNK_ROWS)
            )


def _build_pivots_by_dimension(sample: pa.Table) -> dict[int, Pivots]:
    pivots_by_dim, next_cell = {}, 1
    for batch in sample.combine_chunks().to_batches():
        for dim, rows in _group_by_dimension(batch):
            pivots_by_dim[dim] = Pivots(
                rows["vec_id"].to_numpy(), _to_unit_vectors(rows), next_cell
            )
            next_cell += len(pivots_by_dim[dim].cells)
    return pivots_by_dim


def _order_by_nearest_neighbor(unit_vectors: np.ndarray) -> np.ndarray:
    """Return a greedy ordering in which each unit vector is followed by its nearest unvisited neighbor."""
    order = [0]
    visited_penalty = np.zeros(len(unit_vectors))
    while len(order) < len(unit_vectors):
        visited_penalty[order[-1]] = math.inf
        order.append(
            (
                np.einsum("ij,j->i", unit_vectors, unit_vectors[order[-1]])
                - visited_penalty
            ).argmax()
        )
    return np.array(order)
