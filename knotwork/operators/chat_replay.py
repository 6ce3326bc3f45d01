"""Replay chat read calls without joining each read to every turn of its conversation.

Each turn has a 0-based position (`place`) in its conversation, and the turns between two clears form a thread. A read
returns the last `turn_limit` turns of its thread that were live at read time, and any number of expired turns may lie
in between. Turns are therefore aggregated into a hierarchy of blocks, and each read descends only into the latest
blocks that contain enough live turns to satisfy its limit.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from knotwork.functions.times import add_seconds
from knotwork.operators.chat import normalized_turn_columns, is_append, is_clear
from knotwork.plans.frames import union_all
from knotwork.plans.scratch import materialize_with_metric
from knotwork.plans.skew import join_skewed
from knotwork.plans.slices import RangeSlices

BLOCK_BITS = 6
_THREAD_KEY = ["conversation_id", "clears"]
_NEVER_EXPIRES = 2**63 - 1


def replay_reads(
    turns: DataFrame, calls: DataFrame, ttl_seconds: int | None = None
) -> DataFrame:
    """Return one row per read (`call_id`) and turn that it returned, with a 1-based `turn_no`, oldest first."""
    timeline, max_position = materialize_with_metric(
        _build_timeline(turns, calls, ttl_seconds), F.max("place")
    )
    appends = timeline.filter(F.col("op") == "append")
    reads = timeline.filter((F.col("op") == "read") & (F.col("place") >= 0)).select(
        *_THREAD_KEY,
        F.col("seq").alias("call_id"),
        "place",
        "turn_limit",
        F.unix_micros("created_at").alias("read_at")
    )

    # Each read starts at the lowest level whose first block covers its position.
    top_level = max((max_position or 0).bit_length() - 1, 0) // BLOCK_BITS
    start_level = F.floor((F.length(F.bin("place")) - 1) / BLOCK_BITS)
    frontier = []
    for level in range(top_level, -1, -1):
        starting_reads = reads.filter(start_level == level).withColumn(
            "block", F.lit(0).cast("long")
        )
        frontier = [
            _expand_child_blocks(
                union_all([*frontier, starting_reads]), _blocks(appends, level), level
            )
        ]

    turn_no = F.row_number().over(Window.partitionBy("call_id").orderBy("block"))
    selected = frontier[0].select(
        *_THREAD_KEY, F.col("block").alias("place"), "call_id", turn_no.alias("turn_no")
    )
    return join_skewed(selected, appends, [*_THREAD_KEY, "place"]).select(
        "call_id", "turn_no", *normalized_turn_columns()
    )


def _build_timeline(
    turns: DataFrame, calls: DataFrame, ttl_seconds: int | None
) -> DataFrame:
    """Union stored turns and calls, adding each conversation's running `clears` count and latest turn's `place`."""
    is_read = (
        (F.col("op") == "read")
        & F.col("conversation_id").isNotNull()
        & (F.col("turn_limit") > 0)
    )
    stored = turns.withColumns(
        {"is_call": F.lit(False), "seq": F.col("turn_idx"), "op": F.lit("append")}
    )
    valid_calls = calls.filter(is_append() | is_clear() | is_read).select(
        "conversation_id",
        F.lit(True).alias("is_call"),
        F.col("call_id").alias("seq"),
        "op",
        "role",
        "content",
        F.col("called_at").alias("created_at"),
        add_seconds(F.col("called_at"), ttl_seconds).alias("expires_at"),
        "turn_limit",
    )
    stored = stored.select(*valid_calls.drop("turn_limit").columns)
    slices = RangeSlices(
        union_all([valid_calls, stored]), ["conversation_id"], ["is_call", "seq"]
    )
    counts = {
        name: (F.col("op") == op).cast("int")
        for name, op in (("clears", "clear"), ("place", "append"))
    }
    return slices.scan(
        union_all([valid_calls.distinct(), stored]), sums=counts
    ).withColumn("place", F.col("place") - 1)


def _blocks(appends: DataFrame, level: int) -> DataFrame:
    """Compute the turn count and min/max expiry of each block at `level`. At level 0 a block is a single turn."""
    expiry = F.coalesce(F.unix_micros("expires_at"), F.lit(_NEVER_EXPIRES))
    child = F.shiftright("place", BLOCK_BITS * level).alias("child")
    if level == 0:
        blocks = appends.select(*_THREAD_KEY, child, F.lit(1), expiry, expiry)
    else:
        blocks = appends.groupBy(*_THREAD_KEY, child).agg(
            F.count("*"), F.min(expiry), F.max(expiry)
        )
    block_stats = blocks.toDF(
        *_THREAD_KEY, "child", "size", "first_expiry", "last_expiry"
    )
    return block_stats.withColumn("block", F.shiftright("child", BLOCK_BITS))


def _expand_child_blocks(
    reads: DataFrame, child_blocks: DataFrame, level: int
) -> DataFrame:
    """Expand each read's candidate blocks into their children, pruning those that cannot contribute to its result."""
    boundary_child = F.shiftright("place", BLOCK_BITS * level)
    min_live_turns = (
        # The block containing the read's position may also hold later turns, so its lower bound is zero.
        F.when(F.lit(level > 0) & (F.col("child") == boundary_child), 0)
        .when(F.col("first_expiry") > F.col("read_at"), F.col("size"))
        .otherwise(1)
    )
    newest_first = (
        Window.partitionBy("call_id")
        .orderBy(F.desc("child"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        join_skewed(reads, child_blocks, [*_THREAD_KEY, "block"])
        .filter(
            (F.col("child") <= boundary_child)
            & (F.col("last_expiry") > F.col("read_at"))
        )
        .withColumn(
            "found_later", F.sum(min_live_turns).over(newest_first) - min_live_turns
        )
        .filter(F.col("found_later") < F.col("turn_limit"))
        .withColumn("block", F.col("child"))
        .select(*reads.columns)
    )
