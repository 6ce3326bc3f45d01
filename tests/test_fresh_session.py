"""Tests for cases that need a fresh Spark application: the first columns' expression ids, and workers without the package."""

import os
import subprocess
import sys
from pathlib import Path

import knotwork

SCRIPT = """
import sys

sys.path.insert(0, sys.argv[1])

from pyspark.sql import functions as F

from knotwork.functions.arrays import count_not_above
from knotwork.functions.vectors import cosine
from knotwork.session import build_session
from knotwork.sources.exports import Exports

spark = build_session("local[2]", {"spark.sql.shuffle.partitions": "2"})
table = Exports(spark, sys.argv[2])["read_requests"]
counts = spark.range(2).select(F.col("id").cast("int").alias("count"))
for column in table.schema:
    nothing = F.array(F.lit(None).cast(column.dataType))
    counted = table.withColumn("count", count_not_above(nothing, F.col(column.name), 1)).repartition(2)
    assert len(counted.join(counts, "count").select(column.name).collect()) == table.count()
assert spark.range(1).select(cosine(F.lit([3.0, 4.0]), F.lit([1.0, 0.0]))).first()[0] == 0.6
"""


def test_binary_search_join_key_and_numpy_udf_work_in_fresh_application(
    awkward_dir, tmp_path
):
    package_parent = str(Path(knotwork.__file__).parents[1])
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    command = [sys.executable, "-c", SCRIPT, package_parent, awkward_dir]
    result = subprocess.run(
        command, cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300
    )
    assert result.returncode == 0, result.stderr[-2000:]
