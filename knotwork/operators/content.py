"""Node content lookup and JSON metadata extraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.functions.json_text import is_json, json_members, json_type
from knotwork.sources.schemas import DEFAULT_CONTENT_TYPE


def with_default_type(content: DataFrame) -> DataFrame:
    """Fill null `content_type` values with the default."""
    return content.fillna({"content_type": DEFAULT_CONTENT_TYPE})


def fetch(content: DataFrame, ids: DataFrame) -> DataFrame:
    """Look up the content for each id in `ids`, a single-column DataFrame of distinct ids.

    `metadata_state` is `none`, `ok` or `bad`. Malformed metadata is set to null, but the content is still returned.
    """
    metadata = F.col("metadata")
    state = (
        F.when(metadata.isNull() | (metadata == ""), "none")
        .when(is_json(metadata), "ok")
        .otherwise("bad")
    )
    validated_content = with_default_type(content).withColumn("metadata_state", state)
    return (
        ids.toDF("node_id")
        .join(validated_content, "node_id", "left")
        .select(
            "node_id",
            F.col("metadata_state").isNotNull().alias("is_found"),
            "content",
            "content_type",
            "metadata_state",
            F.when(F.col("metadata_state") == "ok", metadata).alias("metadata"),
        )
    )


def extract_metadata_fields(content: DataFrame) -> DataFrame:
    """Explode metadata into one typed row per top-level field, skipping anything that is not a valid JSON object."""
    metadata = F.col("metadata")
    field_type = F.col("json_type")
    text = F.col("text")
    fields = content.filter(json_type(metadata) == "object").select(
        "node_id", F.inline(json_members(metadata))
    )
    return fields.select(
        "node_id",
        F.col("name").alias("field_name"),
        "json_type",
        F.when(field_type == "string", text).alias("text_value"),
        F.when(field_type == "number", text.try_cast("double")).alias("number_value"),
        F.when(field_type == "boolean", text == "true").alias("bool_value"),
    )
