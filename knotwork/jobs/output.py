"""Helpers for resolving output directories and publishing job results."""

from pyspark.sql import DataFrame, SparkSession

from knotwork.plans.scratch import make_folder_path
from knotwork.sources.snapshots import Snapshot


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if set, otherwise a new path under the cluster's shared directory."""
    return output_dir or make_folder_path(spark, "output")


def open_output(spark: SparkSession, output_dir: str | None) -> Snapshot:
    """Return the latest output snapshot, which a job uses as the base for staging and publishing its tables."""
    return Snapshot.latest(spark, output_folder(spark, output_dir))


def publish(
    spark: SparkSession, output_dir: str | None, **tables: DataFrame
) -> Snapshot:
    """Write a job's tables, atomically replacing the previous run's output, and delete the output of older runs."""
    return open_output(spark, output_dir).supersede(tables)
