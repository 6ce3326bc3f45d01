"""Schemas, keys, length limits and defaults for all tables."""

from typing import TYPE_CHECKING, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

if TYPE_CHECKING:
    from knotwork.plans.arc_index import ArcIndex

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
INSTANT = TimestampType()
TEXTS = ArrayType(TEXT)
VECTOR = ArrayType(FLOAT)


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


NODES = columns(id=TEXT, name=TEXT, type=TEXT, created_at=INSTANT, updated_at=INSTANT)
EDGES = columns(
    id=TEXT,
    source_id=TEXT,
    target_id=TEXT,
    type=TEXT,
    weight=DOUBLE,
    created_at=INSTANT,
)
PROPERTIES = columns(node_id=TEXT, key=TEXT, value=TEXT, value_type=TEXT)
CONTENT = columns(
    node_id=TEXT, content=TEXT, content_type=TEXT, metadata=TEXT, updated_at=INSTANT
)

_PROVENANCE = {
    "embedding_model": TEXT,
    "embedding_version": TEXT,
    "embedding_hash": TEXT,
}
EMBEDDING_KEY = ("node_id", *_PROVENANCE)
EMBEDDINGS = columns(
    node_id=TEXT, embedding=VECTOR, **_PROVENANCE, generated_at=INSTANT
)
EMBEDDING_WRITES = columns(
    write_id=LONG,
    called_at=INSTANT,
    node_id=TEXT,
    embedding=TEXT,
    **_PROVENANCE,
    generated_at=INSTANT
)
REJECTED_WRITES = StructType([*EMBEDDING_WRITES, *columns(reason=TEXT)])

ENDPOINT_COLUMNS = ("source_id", "target_id")
_INFERENCE = {"source_id": TEXT, "target_id": TEXT, "type": TEXT, "score": FLOAT}
INFERRED_EDGES = columns(
    id=TEXT,
    **_INFERENCE,
    sources=TEXTS,
    reasoning=TEXT,
    embedding=VECTOR,
    **_PROVENANCE
)
INFERRED_EDGE_RUNS = columns(
    seq=LONG,
    run_no=INT,
    **_INFERENCE,
    sources=TEXT,
    reasoning=TEXT,
    embedding=VECTOR,
    **_PROVENANCE
)

_CALL = {"call_id": LONG, "called_at": INSTANT, "op": TEXT}
_MESSAGE = {"role": TEXT, "content": TEXT, "retrieved_node_ids": TEXTS}
CHAT_TURNS = columns(
    conversation_id=TEXT,
    turn_idx=LONG,
    **_MESSAGE,
    created_at=INSTANT,
    expires_at=INSTANT
)
CHAT_CALLS = columns(
    **_CALL, conversation_id=TEXT, **_MESSAGE, client_time_ms=LONG, turn_limit=INT
)

CACHE_KEY = ("cache_name", "key")
CACHE_ENTRIES = columns(key=TEXT, cache_name=TEXT, value=TEXT, expires_at=INSTANT)
CACHE_CALLS = columns(**_CALL, cache_name=TEXT, key=TEXT, value=TEXT, ttl_seconds=INT)

READ_REQUESTS = columns(
    request_id=LONG,
    kind=TEXT,
    node_id=TEXT,
    to_id=TEXT,
    max_depth=DOUBLE,
    search_text=TEXT,
    node_types=TEXTS,
    tags=TEXTS,
    attribute_values=ArrayType(columns(key=TEXT, value=TEXT)),
    page_offset=INT,
    page_limit=INT,
    query_vector=VECTOR,
    top_k=INT,
    model=TEXT,
    model_version=TEXT,
)

# Maximum length in code points, by column name, across the four graph tables.
MAX_LENGTHS = {
    "id": 255,
    "source_id": 255,
    "target_id": 255,
    "node_id": 255,
    "key": 255,
    "name": 500,
    "type": 100,
    "value_type": 50,
    "content_type": 50,
}

# Defaults for missing values and settings.
DEFAULT_WEIGHT = 1.0
DEFAULT_VALUE_TYPE = "string"
DEFAULT_CONTENT_TYPE = "markdown"
DEFAULT_VECTOR_SIZE = 3072

# The property key that holds a node's tags, one row per tag.
TAGS_KEY = "tags"


class Graph(NamedTuple):
    """A property graph made up of nodes, edges, node properties and node content."""

    nodes: DataFrame
    edges: DataFrame
    properties: DataFrame
    content: DataFrame

    @property
    def edge_index(self) -> "ArcIndex | None":
        """The index of edges by both endpoints. Only available on a published graph."""
        return None


class GraphNames(NamedTuple):
    """The names under which the four tables of a graph are stored."""

    nodes: str = "graph_nodes"
    edges: str = "graph_edges"
    properties: str = "node_properties"
    content: str = "node_content"


GRAPH_NAMES = GraphNames()
GRAPH_SCHEMAS = (NODES, EDGES, PROPERTIES, CONTENT)
