"""Lineage truncation using shared storage, so that losing an executor recomputes one step rather than the whole job."""

import re
import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from knotwork.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SCRATCH_FOLDER_ATTR = "_scratch_folder"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="knotwork-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def make_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder without creating it."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/knotwork-{purpose}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write `df` to a scratch table and read it back. The table is kept until `release` or application exit.

    Use this for data that several plans read or join: Spark can then prune columns and has accurate size statistics.
    """
    spark = df.sparkSession
    folder = Folder(spark, make_folder_path(spark, "scratch"))
    writer = df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(folder.path, partitionBy=partition_by)
    folder.remove_at_exit()
    table = spark.read.schema(df.schema).parquet(folder.path)
    setattr(table, _SCRATCH_FOLDER_ATTR, folder)
    return table


def release(*tables: DataFrame | None) -> None:
    """Delete scratch tables that will not be read again. Arguments not returned by `materialize` are ignored."""
    for table in tables:
        if table is not None and (
            folder := vars(table).pop(_SCRATCH_FOLDER_ATTR, None)
        ):
            folder.remove()


def checkpoint(df: DataFrame) -> DataFrame:
    """Take a reliable checkpoint. Cheaper than `materialize` for loop state that the next iteration reads in full."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_metric(
    df: DataFrame, metric: Column | None = None
) -> tuple[DataFrame, Any]:
    """Materialize `df` and compute an aggregate metric (the row count by default) in the same pass."""
    observed, observation = _observe(df, metric)
    return materialize(observed), observation.get["measure"]


def checkpoint_with_metric(
    df: DataFrame, metric: Column | None = None
) -> tuple[DataFrame, Any]:
    """Checkpoint `df` and compute an aggregate metric (the row count by default) in the same pass."""
    observed, observation = _observe(df, metric)
    return checkpoint(observed), observation.get["measure"]


def _observe(df: DataFrame, metric: Column | None) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return (
        df.observe(
            observation, (F.count("*") if metric is None else metric).alias("measure")
        ),
        observation,
    )
