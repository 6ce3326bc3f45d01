"""Tests for the edge index that is published with a graph."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from knotwork.jobs import catalog
from knotwork.plans import adjacency
from knotwork.plans.arc_index import SearchAdjacency
from knotwork.plans.frames import conform_to_schema
from knotwork.sources.exports import Exports
from knotwork.sources.schemas import EDGES
from knotwork.stores import GraphStore
from tests.support.session import get_query_plan
from tests.support.tables import collect_sorted_tuples

SEARCHES = ["neighborhoods", "cheapest_paths", "shortest_paths"]


def fail_on_index_write(*_):
    raise AssertionError("no index may be written")


def test_hub_edges_are_balanced_across_buckets_and_join_shuffles_only_frontier(
    spark, empty_dir, tmp_path
):
    star_edges_df = spark.range(30_000).selectExpr(
        "id", "'1:hub' AS source_id", "id AS target_id"
    )
    store = GraphStore(spark, str(tmp_path))
    store.seed(
        Exports(spark, empty_dir)
        .graph()
        ._replace(edges=conform_to_schema(star_edges_df, EDGES))
    )
    index = store.read().edge_index
    row_counts = [
        pq.ParquetFile(Path(uri.removeprefix("file:"))).metadata.num_rows
        for uri in index.rows.inputFiles()
    ]
    assert sum(row_counts) == 60_000 and max(row_counts) < 2 * 60_000 / len(row_counts)

    joined_df = index.join(
        spark.range(3).selectExpr("if(id = 0, '1:hub', string(id)) AS node")
    )
    assert get_query_plan(joined_df).count(
        "ENSURE_REQUIREMENTS"
    ) == 1 and "Bucketed: true" in get_query_plan(joined_df)
    assert collect_sorted_tuples(joined_df.groupBy("node").count()) == [
        ("1", 1),
        ("1:hub", 30_000),
        ("2", 1),
    ]
    assert store.read()._replace(edges=star_edges_df).edge_index is None
