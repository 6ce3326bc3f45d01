"""Tests for the plans jobs use on large inputs, triggered on small tables by lowering the size thresholds."""

import pytest

from knotwork.jobs import catalog
from knotwork.operators import (
    cache_replay,
    chat_replay,
    citations,
    paths,
    similarity,
    vector_cells,
)
from knotwork.plans import adjacency, arc_index, skew
from knotwork.stores import vector_index
from tests.support.session import settings
from tests.support.tables import assert_matches_sql, records

LOWERED_LIMITS = [
    (skew, "MAX_BROADCAST_BYTES", -1),
    (adjacency, "MIN_LANE_SIZE", 4),
    (similarity, "MAX_TILE_NUMBERS", 1),
    (similarity, "MIN_TILE_ROWS", 12),
    (skew, "MAX_PUSHED_VALUES", 0),
    (arc_index, "MAX_PUSHED_BYTES", -1),
    (vector_cells, "TILE_ROWS", 9),
    (vector_index, "MAX_CHANGED_KEYS", 0),
    (paths, "MAX_LOCAL_BYTES", 0),
    (cache_replay, "MAX_LISTED_CLEARS", 0),
    (chat_replay, "BLOCK_BITS", 2),
    (citations, "PAIRING_CHUNK", 7),
]
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.optimizer.windowGroupLimitThreshold": "2",
}
NON_EXACT_JOBS = ["shortest_paths", "similar_top_k_indexed", "vector_index_refresh"]


@pytest.mark.parametrize(
    "name", ["similar_top_k", "search_vector", "retrieval_context"]
)
def test_ties_across_arrow_batches_in_one_task_are_broken_by_key(
    spark, awkward_dir, name
):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "31"}):
        assert_matches_sql(catalog()[name](spark, awkward_dir), awkward_dir, name)
