"""Shuffle and storage costs of views and search indexes when inputs are too large to broadcast."""

import re

import pyarrow.parquet as pq

from knotwork.operators import views
from knotwork.sources.catalog import Buckets
from knotwork.sources.exports import Exports
from tests.support.session import get_query_plan, settings
from tests.support.tables import create_df, read_export, collect_sorted_tuples


def test_view_edge_ids_are_shuffled_once(spark, small_dir):
    ids = sorted(edge["id"] for edge in read_export(small_dir, "graph_edges"))[:5]
    elements = create_df(
        spark,
        "element_kind string, id string",
        *[("edge", edge_id) for edge_id in ids * 2]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        edges = views.build_view_from_elements(
            Exports(spark, small_dir).graph(), elements
        ).edges
        assert len(re.findall(r"\) Exchange\n", get_query_plan(edges))) == 2
        assert edges.columns == list(views.EDGE_COLUMNS) and collect_sorted_tuples(
            edges, "id"
        ) == [(edge_id,) for edge_id in ids]


def test_buckets_use_zstd_compression(spark, tmp_path):
    Buckets("slot", 2).write(
        create_df(spark, "slot string", ("0:a",), ("0:b",)), str(tmp_path / "index")
    )
    files = (tmp_path / "index").glob("*.parquet")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}
