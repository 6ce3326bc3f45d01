"""Test helpers for overriding Spark session configuration and inspecting query plans."""

import io
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout

from pyspark.sql import DataFrame, SparkSession


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()
