"""General-purpose DataFrame utilities."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")
_CONCURRENT_ACTIONS = 4
_MIN_PARTITION_ROWS = 5_000
_MAX_PARTITION_ROWS = 2_000_000
_MAX_PARTITIONS = 50_000
_MIN_BYTES_PER_CORE = 2 * 2**20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match `schema`, filling missing columns with nulls."""
    existing_cols = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in existing_cols else F.lit(None))
            .cast(f.dataType)
            .alias(f.name)
            for f in schema
        ]
    )


def with_expensive_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, rather than re-evaluated in each filter that references it."""
    return df.withColumn(name, F.explode(F.array(expr)))


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with `schema` that the optimizer recognizes as empty."""
    return conform_to_schema(spark.range(0).select(), schema).limit(0)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a table scan by `key` if it is too small to use all cores. Call before expensive per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        df.repartition(cores, key)
        if estimated_bytes <= cores * _MIN_BYTES_PER_CORE
        else df
    )


def choose_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return a partition count for `row_count` narrow rows.

    Uses one partition per core once there are enough rows, and more if the partitions would be too large.
    """
    cores = spark.sparkContext.defaultParallelism
    partition_count = max(
        1,
        min(cores, row_count // _MIN_PARTITION_ROWS),
        row_count // _MAX_PARTITION_ROWS,
    )
    return min(partition_count, _MAX_PARTITIONS)
