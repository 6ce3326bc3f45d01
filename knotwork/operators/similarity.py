"""Batch cosine similarity search.

If the query batch is measured to be small, it is broadcast and the stored vectors are scored without a shuffle.
Otherwise, both sides are split into tiles and each tile pair is scored as one task of bounded size. In both cases, a
task performs a matrix multiplication and emits only its top hits per query.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from knotwork.functions.vectors import SCORE_DIGITS, unit_matrix
from knotwork.plans.frames import union_all
from knotwork.plans.skew import (
    MAX_PUSHED_VALUES,
    is_broadcastable,
    join_skewed,
    materialize_and_broadcast_if_small,
    estimate_row_bytes,
    top_per_key,
)

MAX_TILE_NUMBERS = 2**20
MIN_TILE_ROWS = 2048
NO_LIMIT = 2**31 - 1
_SCORE_BATCH_SIZE = 2**21


@dataclass(frozen=True)
class CosineSearch:
    """Cosine similarity search of `queries` against `stored` vectors.

    `queries` has `request_id`, `query_vector` and `top_k`. `stored` has `embedding` and the `keys` and `scope` columns.
    All vectors must be valid and of length `vector_size`, and `top_k` must be positive. If `stored` has a `cell` column
    and `queries` has a `cells` array, each query searches only its listed cells.

    Attributes:
        keys: Non-null columns returned with each hit and used as ascending tie-breakers.
        scope: Columns that must match between a stored row and the query. A null query value matches any row.
        min_score: Minimum score for a hit.
        digits: Decimal places to round scores to before ranking, or None to disable rounding.
        best_per_key: Whether to deduplicate hits by key, keeping the highest score.
    """

    vector_size: int
    keys: tuple[str, ...]
    scope: tuple[str, ...] = ()
    min_score: float = -math.inf
    digits: int | None = SCORE_DIGITS
    best_per_key: bool = False

    def top_k(self, queries: DataFrame, stored: DataFrame) -> DataFrame:
        """Return the `top_k` hits per query as `request_id`, a 1-based `hit_rank`, the key columns and `score`."""
        hits, max_k = self._candidates(queries, stored)
        if self.best_per_key:
            hits = hits.groupBy("request_id", "top_k", *self.keys).agg(
                F.max("score").alias("score")
            )
        return _rank_hits(hits, self.keys, max_k)

    def above_min_score(self, queries: DataFrame, stored: DataFrame) -> DataFrame:
        """Return all hits scoring at least `min_score`. The `top_k` column is not required."""
        return self._candidates(queries.withColumn("top_k", F.lit(NO_LIMIT)), stored)[
            0
        ].drop("top_k")

    def candidates_by_tile(self, queries: DataFrame, stored: DataFrame) -> DataFrame:
        """Return the `top_k` hits per query and tile. Supports query batches of any size."""
        queries, stored = self._narrow(queries, stored)
        queries = queries.withColumn("cell", F.explode("cells")).drop("cells")
        rows_per_tile = max(MIN_TILE_ROWS, MAX_TILE_NUMBERS // self.vector_size)
        sides = {"query_tile": queries, "stored_tile": stored}
        tile_counts = materialize_and_broadcast_if_small(
            union_all(
                df.select("cell", F.lit(1).alias(side)) for side, df in sides.items()
            )
            .groupBy("cell")
            .agg(
                *[
                    F.greatest(F.ceil(F.count(side) / rows_per_tile), F.lit(1)).alias(
                        side
                    )
                    for side in sides
                ]
            )
            .filter(F.greatest(*sides) > 1)
        )

        def group_by_tile(tile_col: str, other_tile_col: str) -> GroupedData:
            df = sides[tile_col]
            return (
                join_skewed(df, tile_counts, "cell", "left")
                .fillna(1, list(sides))
                .withColumn(tile_col, F.pmod(F.xxhash64(*df.columns), F.col(tile_col)))
                .withColumn(
                    other_tile_col,
                    F.explode(F.sequence(F.lit(0), F.col(other_tile_col) - 1)),
                )
                .groupBy("cell", *sides)
            )

        def score_tile(query_rows: pa.Table, stored_rows: pa.Table) -> pa.Table:
            return _Scorer(self, query_rows).best_hits(stored_rows)

        tiles = group_by_tile("query_tile", "stored_tile").cogroup(
            group_by_tile("stored_tile", "query_tile")
        )
        return tiles.applyInArrow(score_tile, self._hit_schema(queries, stored))

    def _candidates(
        self, queries: DataFrame, stored: DataFrame
    ) -> tuple[DataFrame, int]:
        queries, stored = self._narrow(queries, stored)
        total_bytes, max_k = (
            queries.agg(F.sum(estimate_row_bytes(queries)), F.max("top_k"))
            .fillna(1)
            .first()
        )
        if not is_broadcastable(total_bytes):
            return self.candidates_by_tile(queries, stored), max_k

        broadcast_queries = queries.sparkSession.sparkContext.broadcast(
            query_table := queries.toArrow()
        )
        for column in self.scope:
            if (
                not query_table[column].null_count
                and len(values := query_table[column].unique()) <= MAX_PUSHED_VALUES
            ):
                stored = stored.filter(F.col(column).isin(values.to_pylist()))

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            scorer = _Scorer(self, broadcast_queries.value)
            for batch in batches:
                yield from scorer.best_hits(pa.table(batch)).to_batches()

        return (
            stored.mapInArrow(score_partition, self._hit_schema(queries, stored)),
            max_k,
        )

    def _narrow(
        self, queries: DataFrame, stored: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        if "cell" not in stored.columns:
            queries = queries.withColumn("cells", F.lit([0]))
            stored = stored.withColumn("cell", F.lit(0))
        return (
            queries.select("request_id", "top_k", "query_vector", "cells", *self.scope),
            stored.select(
                *dict.fromkeys(("cell", *self.scope, *self.keys, "embedding"))
            ),
        )

    def _hit_schema(self, queries: DataFrame, stored: DataFrame) -> StructType:
        fields = [
            queries.schema["request_id"],
            queries.schema["top_k"],
            *[stored.schema[key] for key in self.keys],
        ]
        return StructType(
            [StructField(f.name, f.dataType) for f in fields]
            + [StructField("score", DoubleType())]
        )


def _rank_hits(hits: DataFrame, keys: tuple[str, ...], max_k: int) -> DataFrame:
    """Keep the `top_k` hits per request, ranked by descending score, then keys. No `top_k` may exceed `max_k`."""
    ranked = top_per_key(
        hits, ["request_id"], [F.desc("score"), *map(F.asc, keys)], max_k, "hit_rank"
    )
    return ranked.filter(F.col("hit_rank") <= F.col("top_k")).select(
        "request_id", "hit_rank", *keys, "score"
    )


class _Scorer:
    """Scores the stored rows of one task, tracking a running score threshold for each query."""

    def __init__(self, search: CosineSearch, queries: pa.Table):
        self.search, self.queries = search, queries
        self.vectors = unit_matrix(queries["query_vector"])
        self.limits = np.asarray(queries["top_k"], dtype=np.int64)
        self.floors = np.full(len(queries), search.min_score)
        if "cells" in queries.column_names:
            cell_lists = queries["cells"].combine_chunks()
            cells = np.asarray(cell_lists.flatten())
            query_idx = np.asarray(cell_lists.value_parent_indices())
        else:
            cells = np.asarray(queries["cell"])
            query_idx = np.arange(len(queries))
        cell_order = np.argsort(cells, kind="stable")
        self.cells = cells[cell_order]
        self.askers = query_idx[cell_order]

    def best_hits(self, stored: pa.Table) -> pa.Table:
        group_cols = ["cell", *self.search.scope]
        stored = stored.sort_by(
            [(column, "ascending") for column in (*group_cols, *self.search.keys)]
        )
        hits = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        starts = _find_run_starts(stored.select(group_cols))
        for start, end in zip(starts, [*starts[1:], len(stored)]):
            hits += [
                (query, row + start, score)
                for query, row, score in self._score_group(stored[start:end])
            ]
        query_idx, stored_idx, scores = map(np.concatenate, zip(*hits))
        requests = self.queries.select(["request_id", "top_k"]).take(query_idx)
        keys = stored.select(self.search.keys).take(stored_idx)
        return pa.table(
            [*requests.columns, *keys.columns, scores],
            [*requests.column_names, *keys.column_names, "score"],
        )

    def _score_group(
        self, stored: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield hits as (query indices, row indices, scores) for key-sorted rows with the same cell and scope."""
        query_idx = self._askers_of(stored)
        vectors = unit_matrix(stored["embedding"])
        starts = (
            _find_run_starts(stored.select(self.search.keys))
            if self.search.best_per_key
            else np.arange(len(stored))
        )
        batch_size = max(1, _SCORE_BATCH_SIZE // len(stored))
        for offset in range(0, len(query_idx), batch_size):
            batch_query_idx = query_idx[offset : offset + batch_size]
            scores = self.vectors[batch_query_idx] @ vectors.T
            if len(starts) < len(stored):
                scores = np.maximum.reduceat(scores, starts, axis=1)
            row, column, score = self._cut(batch_query_idx, scores)
            yield batch_query_idx[row], starts[column], score

    def _askers_of(self, stored: pa.Table) -> np.ndarray:
        cell = stored["cell"][0].as_py()
        query_idx = self.askers[
            np.searchsorted(self.cells, cell) : np.searchsorted(
                self.cells, cell, side="right"
            )
        ]
        for column in self.search.scope:
            in_scope = pc.equal(
                self.queries[column].take(query_idx), stored[column][0]
            ).fill_null(True)
            query_idx = query_idx[np.asarray(in_scope, dtype=bool)]
        return query_idx

    def _cut(
        self, query_idx: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Select the top entries in each row of `scores`, up to the query's limit. Ties go to the lowest column."""
        digits = self.search.digits
        limits = self.limits[query_idx]
        thresholds = self.floors[query_idx]
        for row in np.flatnonzero(
            (thresholds == self.search.min_score) & (limits < scores.shape[1])
        ):
            thresholds[row] = max(
                thresholds[row], np.partition(scores[row], -limits[row])[-limits[row]]
            )
        # A score just below the threshold may still tie with it after rounding.
        row, column = np.nonzero(
            scores >= thresholds[:, None] - (0.0 if digits is None else 10.0**-digits)
        )
        score = (
            scores[row, column]
            if digits is None
            else scores[row, column].round(digits) + 0.0
        )
        order = np.lexsort((-score, row))
        row = row[order]
        column = column[order]
        score = score[order]
        rank = np.arange(1, len(row) + 1) - np.searchsorted(row, row)
        is_kth = rank == limits[row]
        np.maximum.at(self.floors, query_idx[row[is_kth]], score[is_kth])
        mask = (rank <= limits[row]) & (score >= self.search.min_score)
        return row[mask], column[mask], score[mask]


def _find_run_starts(rows: pa.Table) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.arange(len(rows)) == 0
    for column in rows.columns if len(rows) > 1 else ():
        is_run_start[1:] |= np.asarray(pc.not_equal(column[1:], column[:-1]))
    return np.flatnonzero(is_run_start)
