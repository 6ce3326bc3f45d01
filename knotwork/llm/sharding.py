"""Split a corpus into equal-sized shards stratified by source, using only DataFrame operations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.functions.chance import hash_uniform
from knotwork.llm.columns import ROW, nulls_last_key, unpack_row, pack_row
from knotwork.plans.scratch import materialize
from knotwork.plans.skew import join_skewed, materialize_and_broadcast_if_small
from knotwork.plans.slices import number_all_rows, number_per_key


def assign_shards(
    df: DataFrame,
    shard_count: int,
    *,
    key: str = "doc_id",
    stratum: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Assign each row a `shard` and a `slot`, its contiguous zero-based position within that shard.

    Rows are ranked within each source by a seeded hash of `key`. Rank r of n maps to the fraction (r + phase) / n,
    where a seeded per-source phase prevents small sources from clustering. All rows are sorted by that fraction and
    split into shards whose sizes differ by at most one. Every shard, and every contiguous range of slots within it,
    therefore preserves the source proportions. The result is independent of input order and partitioning.

    Null sources and null keys are treated as ordinary values. Duplicate rows and identical texts each get their own
    slot. Text is only used to break ties between equal keys. All columns pass through, except that existing `shard`
    and `slot` columns are replaced. With fewer rows than shards, some shards stay empty. Empty input returns an empty
    result.
    """
    if shard_count < 1:
        raise ValueError("shard_count must be positive")
    sort_hash = F.xxhash64(F.lit(seed), key).alias("draw")
    hashed_df = df.select(
        pack_row(), nulls_last_key(F.col(stratum)).alias("stratum"), sort_hash
    )
    # Materialize to make row IDs stable. They only break ties between identical rows, so their order does not matter.
    tiebreakers = {
        "digest": F.xxhash64(F.col(ROW).cast("string")),
        "row_no": F.monotonically_increasing_id(),
    }
    materialized_df = materialize(hashed_df.withColumns(tiebreakers))

    ranked_df = number_per_key(
        materialized_df.drop(ROW), ["stratum"], ["draw", *tiebreakers], "rank"
    )
    with_counts_df = join_skewed(
        ranked_df,
        materialize_and_broadcast_if_small(materialized_df.groupBy("stratum").count()),
        "stratum",
    )
    phase = hash_uniform(F.lit(seed), "stratum")
    fraction = ((F.col("rank") - 1 + phase) / F.col("count")).alias("fraction")
    interleaved_df = materialize(with_counts_df.select("row_no", "stratum", fraction))
    ordered_df, row_count = number_all_rows(
        interleaved_df, ["fraction", "stratum"], "place"
    )

    row_index = F.col("place") - 1
    row_count = max(row_count, 1)
    shard = _floor_divide(row_index * shard_count, row_count)
    slot = row_index - _floor_divide(shard * row_count + shard_count - 1, shard_count)
    assignments_df = ordered_df.select(
        "row_no", shard.cast("int").alias("shard"), slot.alias("slot")
    )
    return unpack_row(
        materialized_df.select(ROW, "row_no").join(assignments_df, "row_no"),
        "shard",
        "slot",
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned into `shard=<n>` directories. Reading files in name order yields rows in slot order."""
    ordered_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered_df.write.partitionBy("shard").parquet(path)


def _floor_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor).cast("long"))
