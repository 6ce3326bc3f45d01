"""Expose attributes and metadata as typed VARIANT values instead of JSON strings.

Spark's JSON parser is more lenient than RFC 8259, so only strings that pass strict validation are converted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.functions.json_text import is_json
from knotwork.functions.numbers import to_number
from knotwork.functions.variants import to_variant
from knotwork.operators import content
from knotwork.operators.attributes import to_boolean, value_kind
from knotwork.operators.documents import documents
from knotwork.sources.schemas import Graph


def typed_properties(properties: DataFrame) -> DataFrame:
    """Return the `node_id`, `key`, `kind` and decoded `value` of each property.

    Malformed JSON decodes to null, with `is_valid` set to false.
    """
    value, kind = F.col("value"), F.col("kind")
    classified = properties.withColumn("kind", value_kind()).withColumn(
        "is_json", (kind == "json") & is_json(value)
    )
    decoded = (
        F.when(kind == "number", to_number(value).cast("variant"))
        .when(kind == "boolean", to_boolean(value).cast("variant"))
        .when(kind == "json", to_variant(F.when(F.col("is_json"), value)))
        .otherwise(value.cast("variant"))
    )
    is_valid = (kind != "json") | value.isNull() | F.col("is_json")
    return classified.select(
        "node_id", "key", kind, decoded.alias("value"), is_valid.alias("is_valid")
    )


def typed_documents(graph: Graph, ids: DataFrame | None = None) -> DataFrame:
    """Return the result of `documents` with `attributes` parsed as a VARIANT object."""
    return documents(graph, ids).withColumn(
        "attributes", to_variant(F.col("attributes"))
    )


def typed_content(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the result of `content.fetch` with `metadata` parsed as a VARIANT."""
    return content.fetch(texts, ids).withColumn(
        "metadata", to_variant(F.col("metadata"))
    )


def extract_fields_by_path(fields: Mapping[str, Sequence[str]]) -> list[Column]:
    """Build columns from a mapping of output name to (VARIANT column, JSON path, SQL type).

    Missing paths and failed casts produce null.
    """
    return [
        F.try_variant_get(source, path, sql_type).alias(name)
        for name, (source, path, sql_type) in fields.items()
    ]
