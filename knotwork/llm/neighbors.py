"""Approximate nearest neighbors by query-aware LSH collision counting (Gan et al., 2012; Huang et al., 2015).

Unit vectors are projected onto random lines, and the projections are sorted per line. On each line, a window is
centered on the query's projection. A vector gets one collision per window that contains it, and is scored exactly once
it reaches the collision threshold. Widening the windows (virtual rehashing) lets the same sorted arrays serve a larger
search radius.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.llm.buffers import concat_ranges, runs
from knotwork.llm.vector_blocks import (
    BLOCK_ELEMENTS,
    MAX_PIVOTS,
    VectorBlocks,
    chord_distance,
    norms,
    to_scaled_matrix,
)
from knotwork.plans.skew import top_per_key

_WIDE_STEP = 1 / 16
_MAX_TASKS = 50_000
_SORT_COLUMNS = ("block", "length", "is_query")
_HIT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


@dataclass(frozen=True)
class CollisionSettings:
    """LSH parameters. `miss_chance` bounds the false negative rate; more `lines` cost time but cut false positives."""

    lines: int = 96
    miss_chance: float = 0.03
    window_per_radius: float = 1.2
    first_radius: float = 0.125
    growth: float = 2.0
    seed: int = 0

    @property
    def threshold(self) -> int:
        """The collision count that a vector within the radius reaches with probability at least 1 - `miss_chance`."""
        lines = self.lines
        hit_prob = math.erf(self.window_per_radius / math.sqrt(2))
        binomial_pmf = (
            math.comb(lines, count)
            * hit_prob**count
            * (1 - hit_prob) ** (lines - count)
            for count in range(lines)
        )
        return sum(
            cumulative_prob <= self.miss_chance
            for cumulative_prob in accumulate(binomial_pmf)
        )


class CollisionIndex:
    """Index of sorted random projections for one block of vectors."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, settings: CollisionSettings
    ):
        self._ids = ids
        self._vectors = vectors
        self._norms = norms(vectors)
        self._settings = settings
        self._threshold = settings.threshold
        self.lines = np.random.default_rng(settings.seed).standard_normal(
            (settings.lines, vectors.shape[1])
        )
        projections = self.lines @ vectors.T / self._norms
        order = projections.argsort(axis=1)
        # Concatenate the lines with offsets large enough that one binary search finds the windows on all of them.
        self._reach = 2 * norms(self.lines).max() + 1
        self._origins = 2 * self._reach * np.arange(settings.lines)
        self._projections = (
            np.take_along_axis(projections, order, axis=1) + self._origins[:, None]
        ).ravel()
        self._members = order.ravel()
        self._line_starts = len(ids) * np.arange(settings.lines)
        self._places = np.empty(order.shape, np.min_scalar_type(len(ids)))
        np.put_along_axis(self._places, order, np.arange(len(ids)), axis=1)

    def search(
        self,
        query_id: int,
        query: np.ndarray,
        count: int,
        limit: float = math.inf,
        witnesses: Sequence[int] = (),
    ) -> dict[int, float]:
        """Return cosine similarity by id for the `count` nearest vectors found, nearest first, excluding `query_id`.

        `witnesses` are ids, in any block, known to be within distance `limit`, which must be positive. The search
        radius therefore starts one step below `limit` and stops at it. It only grows further while this block has too
        few hits and contains an unscored witness, which guarantees enough results across all blocks.
        """
        norm = norms(query[None])[0]
        centers = self.lines @ query / norm
        windows = self.windows(centers, 0)
        collisions = np.zeros(len(self._ids), np.int64)
        is_pending = self._ids != query_id
        is_witness = np.isin(self._ids, witnesses, kind="sort")
        top_k = {}
        radius = (
            limit / self._settings.growth
            if limit < math.inf
            else self._settings.first_radius
        )
        while is_pending.any():
            previous_windows = windows
            windows = self.windows(centers, radius)
            collisions = self.collisions(windows, previous_windows, collisions)
            candidates = np.flatnonzero(is_pending & (collisions >= self._threshold))
            if len(candidates):
                is_pending[candidates] = False
                dot_products = np.einsum(
                    "ij,j->i", self._vectors.take(candidates, axis=0), query
                )
                top_k = _best(
                    top_k,
                    self._ids[candidates],
                    dot_products / (self._norms[candidates] * norm),
                    count,
                )

            if len(top_k) == count:
                # Vectors beyond the current k-th neighbor cannot improve the result, so cap the radius there.
                required_radius = min(chord_distance(min(top_k.values())), limit)
            else:
                required_radius = math.inf if (is_pending & is_witness).any() else limit
            if required_radius <= radius:
                break
            radius = min(self._settings.growth * radius, required_radius)
        return top_k

    def windows(self, centers: np.ndarray, radius: float) -> np.ndarray:
        """Return the start and end indices, in the sorted arrays, of the windows around a query's projections."""
        half_width = min(self._settings.window_per_radius * radius, self._reach)
        return np.searchsorted(
            self._projections, centers + self._origins + [[-half_width], [half_width]]
        )

    def collisions(
        self, windows: np.ndarray, previous_windows: np.ndarray, earlier: np.ndarray
    ) -> np.ndarray:
        """Count the `windows` containing each vector, given `earlier` counts for the narrower `previous_windows`."""
        (lows, highs), (inner_lows, inner_highs) = windows, previous_windows
        starts = np.concatenate([lows, inner_highs])
        ends = np.concatenate([inner_lows, highs])
        if (ends - starts).sum() <= _WIDE_STEP * len(self._members):
            return earlier + np.bincount(
                self._members[concat_ranges(starts, ends - starts)],
                minlength=len(earlier),
            )
        # When many vectors enter at once, comparing ranks is faster than counting incrementally. Ranks before a
        # window wrap around in the unsigned subtraction, so they compare as past its end.
        start_ranks, widths = np.array(
            [lows - self._line_starts, highs - lows], self._places.dtype
        )[..., None]
        is_inside = self._places - start_ranks < widths
        return is_inside.view(np.uint8).sum(
            axis=0, dtype=np.min_scalar_type(self._settings.lines)
        )


def nearest_neighbors(
    vectors: DataFrame,
    queries: DataFrame,
    count: int,
    *,
    settings: CollisionSettings = CollisionSettings(),
    block_numbers: int = BLOCK_ELEMENTS,
    max_pivots: int = MAX_PIVOTS,
) -> DataFrame:
    """Return each query's approximate top `count` vectors by cosine similarity: `query_id`, `rank`, `vec_id`, `score`.

    Both DataFrames need `vec_id` and `embedding`; other columns are ignored. Every vector is indexed. A sample of at
    most `max_pivots` pivots partitions nearby vectors into blocks of up to roughly `block_numbers` elements, and gives
    each query a search radius shared by all blocks. Each block sorts its projections once, then streams through the
    queries whose radius overlaps it. Scores are exact, ties go to the smaller id, and a query never matches its own id.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain a null or non-finite
    value. Vectors of different dimensions are not compared. Duplicate ids count once, with their best score. A query
    with fewer than `count` candidates returns all of them, and empty input gives an empty result.
    """
    if count < 1:
        raise ValueError("count must be positive")
    blocks = VectorBlocks(_filter_valid_vectors(vectors), block_numbers, max_pivots)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = indexed_key = None
        for (*block_key, is_query), group in groupby(
            _iter_sorted_groups(batches), itemgetter(0)
        ):
            if not is_query:
                block = pa.concat_batches([rows for _, rows in group])
                index, indexed_key = (
                    CollisionIndex(
                        block["vec_id"].to_numpy(), to_scaled_matrix(block), settings
                    ),
                    block_key,
                )
            elif block_key == indexed_key:
                yield from (
                    _search_index(index, query_batch, count) for _, query_batch in group
                )

    vector_rows = blocks.rows.withColumn("is_query", F.lit(False))
    query_rows = blocks.visits(_filter_valid_vectors(queries), count).withColumn(
        "is_query", F.lit(True)
    )
    partitioned = vector_rows.unionByName(
        query_rows, allowMissingColumns=True
    ).repartitionById(min(blocks.count, _MAX_TASKS), "block")
    hits = partitioned.sortWithinPartitions(*_SORT_COLUMNS).mapInArrow(
        search_partition, "query_id long, vec_id long, score double"
    )
    hits = hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = top_per_key(
        hits, ["query_id"], [F.desc("score"), F.asc("vec_id")], count, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _iter_sorted_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Yield `(key, rows)` for each run of consecutive rows in a batch with the same `_SORT_COLUMNS` values."""
    for batch in batches:
        keys = np.column_stack([np.asarray(batch[name]) for name in _SORT_COLUMNS])
        for run in runs(np.diff(keys, axis=0, prepend=keys[:1]).any(axis=1).cumsum()):
            yield tuple(keys[run.start]), batch[run]


def _search_index(
    index: CollisionIndex, queries: pa.RecordBatch, count: int
) -> pa.RecordBatch:
    ids, radii, witnesses = (
        queries[name].to_pylist() for name in ("vec_id", "radius", "witnesses")
    )
    hits = [
        {"query_id": query_id, "vec_id": vec_id, "score": score}
        for query_id, query, *search_args in zip(
            ids, to_scaled_matrix(queries), radii, witnesses
        )
        for vec_id, score in index.search(query_id, query, count, *search_args).items()
    ]
    return pa.RecordBatch.from_pylist(hits, _HIT_SCHEMA)


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    valid_rows = rows.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return valid_rows.select(
        F.col("vec_id").cast("long"), "embedding", F.size("embedding").alias("length")
    )


def _best(
    earlier: dict[int, float], ids: np.ndarray, scores: np.ndarray, count: int
) -> dict[int, float]:
    if len(earlier) == count:
        meets_cutoff = scores >= min(earlier.values())
        ids = ids[meets_cutoff]
        scores = scores[meets_cutoff]
    ids = np.append(ids, np.fromiter(earlier, np.int64))
    scores = np.append(scores, list(earlier.values()))
    top_k = {}
    for i in np.lexsort((ids, -scores)):
        if len(top_k) == count:
            break
        top_k.setdefault(int(ids[i]), float(scores[i]))
    return top_k
