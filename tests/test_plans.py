"""Tests that plan helpers return correct results, balance tasks under key skew and produce the expected plans."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from knotwork.jobs import catalog
from knotwork.operators import connectivity, selection
from knotwork.plans.adjacency import Adjacency
from knotwork.plans.scratch import (
    materialize,
    materialize_with_metric,
    get_shared_folder,
)
from knotwork.plans.skew import join_skewed, look_up
from knotwork.plans.slices import SLICE, RangeSlices, number_all_rows
from tests.support.session import get_query_plan, settings
from tests.support.tables import assert_same_rows, collect_sorted_tuples

ROW_COUNT = 60_000


@pytest.fixture(scope="module")
def skewed(spark) -> DataFrame:
    """Return a skewed DataFrame in which a third of the rows have the key `hot`."""
    row_id = F.col("id")
    return spark.range(ROW_COUNT, numPartitions=8).select(
        F.when(row_id % 3 == 0, "hot")
        .otherwise((row_id % 500).cast("string"))
        .alias("key"),
        F.xxhash64(row_id).alias("order"),
        F.when(row_id % 4001 == 0, row_id).alias("rare"),
    )


def max_group_size(df: DataFrame, *columns) -> int:
    return df.groupBy(*columns).count().agg(F.max("count")).first()[0]


def test_sliced_scan_matches_window_partitioned_by_key(skewed):
    slices = RangeSlices(skewed, ["key"], ["order"])
    # Filter out a range of the sort key so that some slices are empty.
    df = skewed.filter(~F.col("order").between(0, 2**62))
    key_window = Window.partitionBy("key").orderBy("order")
    previous_value = F.last("rare", ignorenulls=True).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    assert_same_rows(
        slices.scan(df, sums={"place": F.lit(1)}, latest={"earlier": F.col("rare")}),
        df.withColumns(
            {"place": F.row_number().over(key_window), "earlier": previous_value}
        ),
    )
    assert max_group_size(slices.tag(skewed), "key", SLICE) < ROW_COUNT / 12


def test_global_row_numbering_avoids_single_partition(skewed):
    numbered_df, total = number_all_rows(skewed, ["order"], "place")
    assert total == ROW_COUNT
    assert numbered_df.toArrow().sort_by("order")["place"].to_pylist() == list(
        range(1, ROW_COUNT + 1)
    )
    assert "SinglePartition" not in get_query_plan(numbered_df)


def test_skewed_join_key_is_split_between_aggregations_on_same_key(spark, skewed):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }

    def uses_skew_join(join_fn) -> bool:
        result = (
            join_fn(skewed, skewed.groupBy("key").count(), "key")
            .groupBy("key")
            .max("order", "count")
        )
        result.collect()
        return "skew=true" in get_query_plan(result)

    with settings(spark, skew_conf):
        assert uses_skew_join(join_skewed)
        assert not uses_skew_join(type(skewed).join)


def test_hub_is_distributed_across_tasks_without_reshuffling_arcs(spark, skewed):
    arcs = skewed.select(F.col("key").alias("node"), F.col("order").alias("other"))
    frontier, _ = materialize_with_metric(arcs.select("node").distinct())
    cached_before = len(spark.sparkContext._jsc.getPersistentRDDs())
    with Adjacency(arcs) as adjacency:
        joined_df = adjacency.join(frontier).select("node", "other")
        assert_same_rows(joined_df, arcs)
        partitions = min(spark.sparkContext.defaultParallelism, 8)
        assert (
            max_group_size(
                joined_df.select(F.spark_partition_id().alias("task")), "task"
            )
            < 2 * ROW_COUNT / partitions
        )
        assert (
            get_query_plan(adjacency.join(frontier)).count("ENSURE_REQUIREMENTS") == 1
        )
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_duplicate_arcs_are_distributed_across_tasks(skewed):
    duplicate_arcs = skewed.select(
        F.col("key").alias("node"), F.col("key").alias("other")
    )
    with Adjacency(duplicate_arcs) as adjacency:
        joined_df = adjacency.join(duplicate_arcs.select("node").distinct()).withColumn(
            "task", F.spark_partition_id()
        )
        assert joined_df.count() == ROW_COUNT
        assert joined_df.filter("node = 'hot'").select("task").distinct().count() > 1


def test_small_lookup_does_not_shuffle_table(spark):
    table = spark.range(5_000_000).withColumn("twice", F.col("id") * 2)
    result = look_up(spark.range(-1, 2), table)
    assert "BroadcastHashJoin LeftSemi" in get_query_plan(result)
    assert collect_sorted_tuples(result) == [(-1, None), (0, 0), (1, 2)]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    df, count = materialize_with_metric(spark.range(5))
    assert count == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path for path in df.inputFiles()
    )


@pytest.mark.parametrize(
    "loop", [connectivity.component_leaders, connectivity.ancestors]
)
def test_iterative_algorithm_leaves_only_its_result_in_checkpoint_dir(spark, loop):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    dirs_before = set(checkpoint_dir.glob("knotwork-scratch-*"))
    assert not loop(
        spark.range(12).selectExpr("id AS source_id", "id + 1 AS target_id")
    ).isEmpty()
    assert len(set(checkpoint_dir.glob("knotwork-scratch-*")) - dirs_before) == 1


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize(
    "name",
    [
        "incident_edges",
        "facet_counts",
        "hybrid_search",
        "embedding_coverage",
        "similar_top_k",
        "cache_get_replay",
    ],
)
def test_plans_avoid_cartesian_products_and_row_at_a_time_udfs(spark, sample_dir, name):
    plan = get_query_plan(catalog()[name](spark, sample_dir))
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython|SinglePartition", plan)


@pytest.mark.parametrize("name", ["filter_pages", "facet_counts", "hybrid_search"])
def test_property_matching_pushes_down_key_filter_and_materializes_once(
    spark, sample_dir, monkeypatch, name
):
    plans = []
    monkeypatch.setattr(
        selection,
        "materialize",
        lambda df: plans.append(get_query_plan(df)) or materialize(df),
    )
    catalog()[name](spark, sample_dir)
    (plan,) = plans
    assert re.search(r"PushedFilters: .*[\[ ](In|EqualTo)\(key,[^)]*tags", plan)


def test_last_turns_pushes_down_filter_and_limits_before_single_shuffle(
    spark, sample_dir
):
    plan = get_query_plan(catalog()["chat_last_turns"](spark, sample_dir))
    assert re.search(r"PushedFilters: .*GreaterThan\(expires_at", plan)
    assert "20, Partial" in plan
    assert plan.count("ENSURE_REQUIREMENTS") == 1


def test_listing_inferred_edges_reads_one_run_and_no_embeddings(spark, sample_dir):
    plan = get_query_plan(catalog()["inferred_all"](spark, sample_dir))
    assert "EqualTo(run_no" in plan
    assert "embedding" not in plan
