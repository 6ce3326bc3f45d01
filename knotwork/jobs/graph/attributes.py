"""Jobs that process node attributes and content."""

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.jobs.output import open_output, publish
from knotwork.operators import attributes, content, typed
from knotwork.operators.citations import get_cited_ids
from knotwork.operators.documents import (
    PART_LENGTH,
    build_document_parts,
    documents,
    edges_with_attributes,
)
from knotwork.stores import Tables

DECLARED_COLUMNS = MappingProxyType(
    {
        "era": "string",
        "status": "string",
        "year": "number",
        "rating": "number",
        "verified": "boolean",
    }
)
DECLARED_FIELDS = MappingProxyType(
    {
        "year": ("attributes", "$.year", "double"),
        "verified": ("attributes", "$.verified", "boolean"),
        "first_alias": ("attributes", "$.aliases[0]", "string"),
        "grid_x": ("attributes", "$.grid.x", "long"),
        "revision": ("metadata", "$.revision", "long"),
        "sections": ("metadata", "$.sections", "array<string>"),
    }
)


def decode_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each property's text value as a number, boolean, JSON or string according to its type tag."""
    return attributes.decode(Tables(spark, data_dir)["node_properties"])


def node_documents(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build one JSON document per node from its name, type and decoded properties.

    Writes valid documents to `documents`. Nodes with malformed JSON go to `broken` and are returned without a document.
    """
    output = open_output(spark, output_dir)
    valid, invalid = output.stage_split(
        documents(Tables(spark, data_dir).graph()), F.col("is_valid")
    )
    snapshot = output.supersede({"documents": valid, "broken": invalid})
    return snapshot["documents"].unionByName(
        snapshot["broken"].drop("attributes"), allowMissingColumns=True
    )


def node_document_parts(
    spark: SparkSession,
    data_dir: str,
    *,
    part_length: int = PART_LENGTH,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each node's JSON document to `parts` in numbered chunks of bounded length, regardless of property count."""
    return publish(
        spark,
        output_dir,
        parts=build_document_parts(Tables(spark, data_dir).graph(), None, part_length),
    )["parts"]


def node_typed_fields(
    spark: SparkSession,
    data_dir: str,
    *,
    fields: Mapping[str, Sequence[str]] = DECLARED_FIELDS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish attributes and content metadata as VARIANT values and return the extracted `fields` for every node.

    Writes `nodes` (with `attributes` and `metadata`) and `properties` (a decoded `value` per row). Each entry in
    `fields` specifies a source column (`attributes` or `metadata`), a JSON path and a SQL type.
    """
    graph = Tables(spark, data_dir).graph()
    metadata = typed.typed_content(graph.content, graph.nodes.select("id"))[
        "node_id", "metadata_state", "metadata"
    ]
    nodes = (
        typed.typed_documents(graph)
        .select("node_id", "is_valid", "attributes")
        .join(metadata, "node_id")
    )
    snapshot = publish(
        spark,
        output_dir,
        nodes=nodes,
        properties=typed.typed_properties(graph.properties),
    )
    return snapshot["nodes"].select(
        "node_id", "is_valid", "metadata_state", *typed.extract_fields_by_path(fields)
    )


def edge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each edge to accompany the node documents, with its id, endpoints and a JSON object of attributes."""
    return edges_with_attributes(Tables(spark, data_dir)["graph_edges"])


def nodes_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the attributes of every node cited in chat answers, one value per row."""
    tables = Tables(spark, data_dir)
    return attributes.get_numbered_values(
        tables.graph(), get_cited_ids(tables["chat_turns"])
    )


def node_attributes_wide(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Mapping[str, str] = DECLARED_COLUMNS,
) -> DataFrame:
    """Pivot declared property keys into typed columns, one row per node."""
    return attributes.pivot_attributes(Tables(spark, data_dir).graph(), columns)


def node_attribute_parts(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Mapping[str, str] = DECLARED_COLUMNS,
    tags_per_part: int = attributes.TAGS_PER_PART,
) -> DataFrame:
    """Pivot declared property keys into typed columns, splitting long tag lists into numbered rows of bounded size."""
    return attributes.pivot_attributes_in_parts(
        Tables(spark, data_dir).graph(), columns, tags_per_part
    )


def property_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the attributes of each node type, including their data types and how often they repeat."""
    return attributes.profile_attributes(Tables(spark, data_dir).graph())


def property_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each numeric attribute per node type."""
    return attributes.compute_quantiles(Tables(spark, data_dir).graph())


def content_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the content of every node, applying the default content type and validating the metadata."""
    graph = Tables(spark, data_dir).graph()
    return content.fetch(graph.content, graph.nodes.select("id"))


def content_metadata_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the JSON metadata of all content into typed fields."""
    return content.extract_metadata_fields(Tables(spark, data_dir)["node_content"])
