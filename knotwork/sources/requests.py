"""Build read requests from Python values, for callers that have no request table."""

from collections.abc import Mapping
from decimal import Decimal
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from knotwork.sources.schemas import READ_REQUESTS


def request_frame(spark: SparkSession, *requests: Mapping[str, Any]) -> DataFrame:
    """Create a request DataFrame with one row per mapping. `request_id` defaults to the zero-based position."""
    if unknown_columns := {name for request in requests for name in request} - set(
        READ_REQUESTS.names
    ):
        raise ValueError(
            f"Requests have no column {', '.join(sorted(unknown_columns))}"
        )
    rows = [{"request_id": index, **request} for index, request in enumerate(requests)]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(READ_REQUESTS)), READ_REQUESTS
    )


def property_text(value: str | float | bool | None) -> str:
    """Serialize a property value the way JavaScript stringifies it, e.g. `true`, `412`, `0.5`, `1e+21`."""
    if isinstance(value, str):
        return value
    if value is None or isinstance(value, bool):
        return {None: "null", True: "true", False: "false"}[value]
    number = Decimal(repr(float(value) + 0.0)).normalize()
    return format(number, "f" if -7 < number.adjusted() < 21 else "e")
