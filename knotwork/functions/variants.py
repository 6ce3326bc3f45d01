"""Conversion of JSON text to Spark's VARIANT type, for path queries with `variant_get`."""

import json

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def to_variant(valid_json: Column) -> Column:
    """Convert text validated by `is_json` to VARIANT; null if it is null or exceeds VARIANT's size or depth limits.

    Duplicate keys keep the last value. Spark's parser rejects them, so only values that fail to parse are normalized.
    """

    @F.arrow_udf("string")
    def deduplicate_keys(texts: pa.Array) -> pa.Array:
        if texts.null_count == len(texts):
            return texts
        return pa.array(
            [text and _normalize_json(text) for text in texts.to_pylist()], texts.type
        )

    parsed = F.try_parse_json(valid_json)
    return F.coalesce(
        parsed, F.try_parse_json(deduplicate_keys(F.when(parsed.isNull(), valid_json)))
    )


def _normalize_json(text: str) -> str | None:
    try:
        return json.dumps(json.loads(text))
    except (RecursionError, ValueError):
        return None
