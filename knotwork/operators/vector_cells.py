"""Inverted file (IVF) index operations: cluster vectors into cells and select the cells to probe for each query.

Two-level k-means over all n vectors produces about 2 sqrt(n) cells. Only the centroids of the top-level clusters
(regions) are held in a single matrix; a trillion vectors need 1,415 of them. Cell centroids are kept in a DataFrame.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.functions.chance import draw, hash_uniform
from knotwork.functions.vectors import from_matrix, to_matrix, unit_matrix
from knotwork.learning.clusters import (
    update_centers,
    assign_clusters,
    place,
    sums_by_cluster,
)
from knotwork.learning.matrices import map_vectors, matrix_to_frame
from knotwork.operators.embeddings import MODEL_KEY
from knotwork.plans.scratch import materialize, materialize_with_metric, release
from knotwork.plans.skew import apply_in_tiles, join_skewed
from knotwork.sources.schemas import EMBEDDING_KEY

TILE_ROWS = 4096
_CELLS_PER_ROOT = 2
# Stop k-means when an iteration reduces the mean squared distance to the centroids by less than this fraction.
_MIN_GAIN = 0.03
# Cells are not perfectly spherical, so inflate the average spread when estimating it along a query's direction.
_SPREAD_MARGIN = 1.3
_MIN_SPREAD = 1e-3


class Cells(NamedTuple):
    """The region centroid matrix and a DataFrame of each cell's `region`, id (`cell`) and centroid (`center`)."""

    regions: np.ndarray
    centers: DataFrame


def choose_cell_count(vector_count: int) -> int:
    """Return a cell count that balances cell selection cost against scan cost, regardless of vector size."""
    return math.ceil(_CELLS_PER_ROOT * math.sqrt(vector_count))


def train_cells(vectors: DataFrame, vector_size: int) -> Cells:
    """Train the region and cell centroids on all valid embedding rows."""
    rows, row_count = materialize_with_metric(
        vectors.select(F.xxhash64(*EMBEDDING_KEY).alias("row_id"), "embedding")
    )
    cell_count = choose_cell_count(row_count)
    regions = (
        _train_regions(rows, row_count, cell_count)
        if row_count
        else np.zeros((1, vector_size))
    )
    assigned = materialize(rows.withColumn("region", _nearest_region(regions)))
    release(rows)

    sample = assigned.filter(
        hash_uniform("row_id", F.lit("seed")) * row_count < cell_count - len(regions)
    )
    seeds = sample.select(
        "region",
        F.col("row_id").alias("cell"),
        map_vectors("embedding", unit_matrix).alias("center"),
    )
    region_seeds = matrix_to_frame(vectors.sparkSession, regions).select(
        F.col("row_no").cast("int"), "row_no", "numbers"
    )
    centers = materialize(seeds.union(region_seeds))
    inertia = math.inf
    while True:
        new_centers, new_inertia = materialize_with_metric(
            _update_centroids(assigned, centers), F.sum("scatter")
        )
        release(centers)
        if not new_inertia or new_inertia >= (1 - _MIN_GAIN) * inertia:
            release(assigned)
            return Cells(regions, new_centers.drop("scatter"))
        centers, inertia = new_centers, new_inertia


def assign_cells(vectors: DataFrame, cells: Cells) -> DataFrame:
    """Return each valid row's key and `embedding` with its assigned `cell` and `distance` to that cell's centroid."""

    def assign_tile(rows: pa.Table, centers: pa.Table) -> pa.Table:
        points, centroids = unit_matrix(rows["embedding"]), to_matrix(
            (centers := centers.sort_by("cell"))["center"]
        )
        labels = assign_clusters(points, centroids)
        with_cell = rows.drop_columns("region").append_column(
            "cell", centers["cell"].take(labels)
        )
        return with_cell.append_column(
            "distance", pa.array(np.linalg.norm(points - centroids[labels], axis=1))
        )

    rows = vectors.select(*EMBEDDING_KEY, "embedding")
    assigned = rows.withColumn("region", _nearest_region(cells.regions))
    schema = f"{rows.schema.toDDL()}, cell long, distance double"
    return apply_in_tiles(
        assigned, cells.centers, ["region"], TILE_ROWS, assign_tile, schema
    )


def compute_cell_statistics(entries: DataFrame) -> DataFrame:
    """Compute the `size` and sum of squared distances (`scatter`) of each cell, per model version."""
    return entries.groupBy(*MODEL_KEY, "cell").agg(
        F.count("*").alias("size"), F.sum(F.col("distance") ** 2).alias("scatter")
    )


def choose_cells(
    queries: DataFrame, statistics: DataFrame, centers: DataFrame, recall: float
) -> DataFrame:
    """Add a `cells` column listing the cells each query should probe to reach an expected recall of `recall`.

    A query near a dense cluster probes one or two cells, while an outlier probes more. The selected cells always
    contain at least `top_k` rows for the query's model and version, or all such rows if fewer exist.
    """
    scope = F.to_json(F.array(*MODEL_KEY)).alias("scope")
    group_cols = ["scope", "region"]
    cell_stats = materialize(
        # Nulls produced by the cube mean any model or version, just like nulls in a query.
        statistics.cube("cell", *MODEL_KEY)
        .agg(F.sum("size").alias("size"), F.sum("scatter").alias("scatter"))
        .join(centers, "cell")
        .select(scope, "region", "cell", "center", "size", "scatter")
    )

    def score_cells(query_rows: pa.Table, cells: pa.Table) -> pa.Table:
        means = (
            unit_matrix(query_rows["query_vector"])
            @ (centroids := to_matrix(cells["center"])).T
        )
        cell_ids, sizes, scatter = (
            cells[name].to_numpy() for name in ("cell", "size", "scatter")
        )
        spreads = (
            _SPREAD_MARGIN * np.sqrt(scatter / sizes / centroids.shape[1]) + _MIN_SPREAD
        )
        score_stats = {
            "cells": cell_ids,
            "means": means,
            "spreads": spreads,
            "sizes": sizes,
        }
        arrays = {
            name: from_matrix(np.broadcast_to(values, means.shape))
            for name, values in score_stats.items()
        }
        return pa.table({"request_id": query_rows["request_id"], **arrays})

    @F.arrow_udf("array<long>")
    def select_cells(limits: pa.Array, score_stats: pa.Array) -> pa.Array:
        selected = []
        for limit, query_stats in zip(limits.to_pylist(), score_stats):
            cells, *distribution_params = (
                np.asarray(values.values) for values in query_stats.values()
            )
            selected.append(
                cells[_select_best_cells(*distribution_params, limit, recall)]
            )
        return pa.array(selected, pa.list_(pa.int64()))

    query_regions = join_skewed(
        queries.select("request_id", "query_vector", scope),
        cell_stats.select(*group_cols).distinct(),
        "scope",
    )
    schema = "request_id long, cells array<long>, means array<double>, spreads array<double>, sizes array<long>"
    scored = apply_in_tiles(
        query_regions, cell_stats, group_cols, TILE_ROWS, score_cells, schema
    )
    array_cols = scored.columns[1:]
    by_request = scored.groupBy("request_id").agg(
        F.sort_array(F.collect_list(F.struct(*array_cols))).alias("regions")
    )
    score_stats = F.struct(
        *[F.flatten(f"regions.{name}").alias(name) for name in array_cols]
    )
    return (
        queries.join(by_request, "request_id")
        .withColumn("cells", select_cells("top_k", score_stats))
        .drop("regions")
    )


def _train_regions(rows: DataFrame, row_count: int, cell_count: int) -> np.ndarray:
    """Train the region centroids with k-means, dropping empty clusters."""
    seeds = draw(rows, "row_id", math.ceil(math.sqrt(cell_count)), row_count).toArrow()[
        "embedding"
    ]
    centers = np.unique(unit_matrix(seeds), axis=0)
    inertia = math.inf
    while True:
        means, sizes, _ = update_centers(rows, centers)
        if (new_inertia := _compute_scatter(means, sizes).sum()) >= (
            1 - _MIN_GAIN
        ) * inertia:
            return centers[sizes > 0]
        centers, inertia = means, new_inertia


def _nearest_region(regions: np.ndarray) -> Column:
    return place(F.col("embedding"), regions, regions)["cluster_no"]


def _update_centroids(assigned: DataFrame, centers: DataFrame) -> DataFrame:
    """Run one k-means iteration per region and return the non-empty cells with updated `center` and `scatter`."""

    def sum_tile(rows: pa.Table, cells: pa.Table) -> pa.Table:
        points = unit_matrix(rows["embedding"])
        cells = cells.sort_by("cell")
        labels = assign_clusters(points, to_matrix(cells["center"]))
        sums = sums_by_cluster(
            labels, np.column_stack([points, np.ones(len(points))]), len(cells)
        )
        return (
            cells.select(["region", "cell"])
            .append_column("sums", from_matrix(sums))
            .filter(sums[:, -1] > 0)
        )

    def compute_centroids(partials: pa.Table) -> pa.Table:
        cells, labels = np.unique(partials["cell"], return_inverse=True)
        sums = sums_by_cluster(labels, to_matrix(partials["sums"]), len(cells))
        means = sums[:, :-1] / sums[:, -1:]
        region = partials["region"][: len(cells)]
        scatter = _compute_scatter(means, sums[:, -1])
        return pa.table(
            {
                "region": region,
                "cell": cells,
                "center": from_matrix(means),
                "scatter": scatter,
            }
        )

    partials = apply_in_tiles(
        assigned,
        centers,
        ["region"],
        TILE_ROWS,
        sum_tile,
        "region int, cell long, sums array<double>",
    )
    # Split each region's cells into several groups so that no task receives all of the region's partial sums.
    groups = partials.groupBy(
        "region",
        F.pmod("cell", F.lit(assigned.sparkSession.sparkContext.defaultParallelism)),
    )
    return groups.applyInArrow(
        compute_centroids, "region int, cell long, center array<double>, scatter double"
    )


def _compute_scatter(means: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute each cluster's inertia: the sum of squared distances from its unit vectors to their mean."""
    return (sizes * (1 - np.vecdot(means, means))).clip(0)


def _select_best_cells(
    means: np.ndarray, spreads: np.ndarray, sizes: np.ndarray, limit: int, recall: float
) -> np.ndarray:
    """Return the indices of the cells to probe to reach the target recall.

    Models each cell's scores as normally distributed, estimates the top-`limit` score threshold by bisection, and
    selects the cells most likely to exceed it.
    """
    low, high = -2.0, 2.0
    for _ in range(20):
        threshold = (low + high) / 2
        tail_probs = _normal_tail((threshold - means) / spreads)
        low, high = (
            (threshold, high) if tail_probs @ sizes >= limit else (low, threshold)
        )
    order = np.argsort((threshold - means) / spreads)
    hits = (tail_probs * sizes)[order]
    row_counts = sizes[order]
    return order[
        (hits.cumsum() - hits < recall * hits.sum())
        | (row_counts.cumsum() - row_counts < limit)
    ]


def _normal_tail(z_scores: np.ndarray) -> np.ndarray:
    """Approximate the standard normal survival function, P(Z > z), for each z-score (Page, 1977)."""
    return (
        1 - np.tanh(math.sqrt(2 / math.pi) * (z_scores + 0.044715 * z_scores**3))
    ) / 2
