"""Embedding table operations: key lookups, upserts, and synchronization with the graph's content."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.functions.vectors import (
    content_hash,
    cosine,
    is_usable,
    is_valid_vector,
    parse_vector,
    salvage_vector,
)
from knotwork.operators.attributes import node_types
from knotwork.plans.frames import conform_to_schema, with_expensive_column
from knotwork.plans.skew import (
    first_per_key,
    join_skewed,
    materialize_and_broadcast_if_small,
    look_up,
    where_in,
)
from knotwork.plans.slices import RangeSlices, number_all_rows
from knotwork.sources import schemas
from knotwork.sources.schemas import (
    DEFAULT_VECTOR_SIZE,
    EMBEDDING_KEY,
    ENDPOINT_COLUMNS,
    Graph,
)

MODEL_KEY = ("embedding_model", "embedding_version")


@dataclass(frozen=True)
class EmbeddingModel:
    """One version of an embedding model. Only vectors of the same version can be compared meaningfully."""

    name: str
    version: str
    vector_size: int = DEFAULT_VECTOR_SIZE

    def made_row(self) -> Column:
        """Return a predicate matching the embedding rows generated by this model version."""
        return (F.col("embedding_model") == self.name) & (
            F.col("embedding_version") == self.version
        )


def filter_usable_embeddings(embeddings: DataFrame, vector_size: int) -> DataFrame:
    """Return the rows whose `embedding` is usable for similarity search."""
    return embeddings.filter(is_usable(F.col("embedding"), vector_size))


def get_latest_vectors(embeddings: DataFrame, model: EmbeddingModel) -> DataFrame:
    """Return the model's latest usable `embedding` for each `node_id`.

    Null timestamps count as oldest, and ties are broken by the highest hash.
    """
    usable = filter_usable_embeddings(
        embeddings.filter(model.made_row()), model.vector_size
    )
    latest = first_per_key(
        usable, ["node_id"], F.desc_nulls_last("generated_at"), F.desc("embedding_hash")
    )
    return latest.select("node_id", "embedding")


def embedded_nodes(
    nodes: DataFrame, embeddings: DataFrame, model: EmbeddingModel
) -> DataFrame:
    """Return `node_id`, `name`, `type` and the latest `embedding` for nodes with a usable vector from the model."""
    node_details = nodes.select(F.col("id").alias("node_id"), "name", "type")
    return node_details.join(get_latest_vectors(embeddings, model), "node_id")


def lookup(embeddings: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row per distinct, fully non-null key, with `is_found`. Stored null vectors become empty arrays."""
    stored = embeddings.select(
        *EMBEDDING_KEY,
        F.coalesce("embedding", F.array()).alias("embedding"),
        "generated_at",
    )
    joined = look_up(keys.select(*EMBEDDING_KEY).dropna(), stored)
    return joined.select(
        *EMBEDDING_KEY,
        F.col("embedding").isNotNull().alias("is_found"),
        "embedding",
        "generated_at",
    )


def vector_rejection_reason(vector: Column, vector_size: int) -> Column:
    """Return the reason a vector cannot be stored, or null if the vector is valid or null."""
    return F.when(
        vector.isNull() | is_valid_vector(vector, vector_size), None
    ).otherwise(
        F.when(F.size(vector) != vector_size, "wrong_size").otherwise("not_finite")
    )


def has_full_key() -> Column:
    """Return whether all embedding key columns are non-null."""
    return ~F.array_contains(
        F.array(*[F.col(column).isNull() for column in EMBEDDING_KEY]), True
    )


def validate_writes(writes: DataFrame, vector_size: int) -> DataFrame:
    """Parse each write's `embedding` (string or array) into `vector` and add a rejection `reason`, null if valid."""
    is_text = writes.schema["embedding"].dataType == schemas.TEXT
    vector = (
        parse_vector(F.col("embedding"))
        if is_text
        else F.col("embedding").cast(schemas.VECTOR)
    )
    reason = (
        F.when(~has_full_key(), "null_key")
        .when(F.col("embedding").isNull(), "null_vector")
        .when(F.col("vector").isNull(), "malformed_vector")
        .otherwise(vector_rejection_reason(F.col("vector"), vector_size))
    )
    return with_expensive_column(writes, "vector", vector).withColumn("reason", reason)


def get_valid_writes(validated_writes: DataFrame) -> DataFrame:
    """Return the writes that passed validation as embedding rows with their `write_id`, without deduplicating."""
    valid = validated_writes.filter(F.col("reason").isNull()).withColumn(
        "embedding", F.col("vector")
    )
    return valid.select(*schemas.EMBEDDINGS.names, "write_id")


def get_rejected_writes(validated_writes: DataFrame) -> DataFrame:
    """Return the distinct writes that failed validation, with their vector as text and their `reason`."""
    return conform_to_schema(
        validated_writes.filter(F.col("reason").isNotNull()), schemas.REJECTED_WRITES
    ).distinct()


def get_latest_writes(writes: DataFrame) -> DataFrame:
    """Deduplicate by embedding key, keeping the row with the highest `write_id` (nulls last)."""
    return first_per_key(writes, EMBEDDING_KEY, F.desc_nulls_last("write_id"))


def with_upsert_outcomes(
    merged: DataFrame, existing: DataFrame, written_keys: DataFrame
) -> DataFrame:
    """Add each merged row's `outcome`: `updated` or `inserted` for the distinct `written_keys`, otherwise `kept`."""
    join_keys = list(EMBEDDING_KEY)
    updated = existing.select(*join_keys, F.lit("updated").alias("outcome")).join(
        written_keys, join_keys, "left_semi"
    )
    outcomes = (
        written_keys.select(*join_keys)
        .join(updated, join_keys, "left")
        .fillna({"outcome": "inserted"})
    )
    return merged.join(
        materialize_and_broadcast_if_small(outcomes), join_keys, "left"
    ).fillna({"outcome": "kept"})


def salvage_writes(writes: DataFrame, vector_size: int) -> DataFrame:
    """Extract the parseable `numbers` from each write's vector text and flag whether they form a usable vector."""
    numbers = F.col("numbers")
    return (
        writes.select("write_id", "embedding")
        .distinct()
        .select("write_id", salvage_vector(F.col("embedding")).alias("numbers"))
        .withColumns(
            {
                "vector_size": F.size(numbers),
                "is_usable": is_usable(numbers, vector_size),
            }
        )
    )


def score_edges(edges: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute the cosine similarity `score` of each edge with both endpoints in `vectors`."""
    joined = edges.select(F.col("id").alias("edge_id"), *ENDPOINT_COLUMNS)
    for endpoint in ENDPOINT_COLUMNS:
        joined = join_skewed(
            joined, vectors.toDF(endpoint, f"{endpoint}_vector"), endpoint
        )
    return joined.select(
        "edge_id",
        *ENDPOINT_COLUMNS,
        cosine(*[F.col(f"{endpoint}_vector") for endpoint in ENDPOINT_COLUMNS]).alias(
            "score"
        ),
    )


def find_embedding_backlog(
    graph: Graph, embeddings: DataFrame, model: EmbeddingModel
) -> DataFrame:
    """Return the `content` whose current hash has no usable vector from the model.

    The `reason` is `unusable` (the current hash has a row, but no usable vector), `stale` (only previous hashes have
    rows) or `missing`.
    """
    model_embeddings = embeddings.filter(model.made_row())
    embedded_hashes = model_embeddings.select(
        "node_id",
        F.col("embedding_hash").alias("content_hash"),
        is_usable(F.col("embedding"), model.vector_size).alias("is_usable"),
    )
    reason = (
        F.when(~F.col("is_usable"), "unusable")
        .when(F.col("has_rows"), "stale")
        .otherwise("missing")
    )
    # Identify the backlog from hashes alone, then join the text back for those rows only.
    backlog = (
        where_in(_compute_content_hashes(graph), graph.nodes.select("id"), "node_id")
        .join(embedded_hashes, ["node_id", "content_hash"], "left")
        .filter(~F.col("is_usable").eqNullSafe(True))
        .join(
            model_embeddings.select(
                "node_id", F.lit(True).alias("has_rows")
            ).distinct(),
            "node_id",
            "left",
        )
        .select("node_id", "content_hash", reason.alias("reason"))
    )
    texts = graph.content.select(
        "node_id", F.length("content").cast("long").alias("content_chars"), "content"
    )
    return backlog.join(texts, "node_id")


def with_prune_outcomes(graph: Graph, embeddings: DataFrame) -> DataFrame:
    """Add each row's `outcome`: `orphan` (its node is missing), `stale` (its node's content changed) or `kept`."""
    outcome = (
        F.when(F.col("node_type").isNull(), "orphan")
        .when(F.col("content_hash") != F.col("embedding_hash"), "stale")
        .otherwise("kept")
    )
    joined = join_skewed(
        embeddings, _get_node_types_and_hashes(graph), "node_id", "left"
    )
    return joined.select(*embeddings.columns, outcome.alias("outcome"))


def compute_coverage(
    graph: Graph, embeddings: DataFrame, vector_size: int
) -> DataFrame:
    """Count all nodes, embedded nodes and nodes with an up-to-date embedding per model version and node type."""
    is_current = F.col("content_hash") == F.col("embedding_hash")
    counts = (
        join_skewed(
            filter_usable_embeddings(embeddings, vector_size).drop("embedding"),
            _get_node_types_and_hashes(graph),
            "node_id",
        )
        .groupBy(*MODEL_KEY, "node_type", "node_id")
        .agg(F.bool_or(is_current).alias("is_current"))
        .groupBy(*MODEL_KEY, "node_type")
        .agg(
            F.count("*").alias("embedded_nodes"),
            F.count_if("is_current").alias("current_nodes"),
        )
    )
    # Report every combination of node type and model version, including those with no embeddings.
    versions, version_count = number_all_rows(
        embeddings.select(*MODEL_KEY).distinct(), MODEL_KEY, "version_no"
    )
    type_version_pairs = (
        node_types(graph.nodes)
        .groupBy("node_type")
        .agg(F.count("*").alias("node_count"))
        .withColumn(
            "version_no", F.explode(F.sequence(F.lit(1), F.lit(max(version_count, 1))))
        )
        .join(versions, "version_no")
        .drop("version_no")
    )
    return (
        type_version_pairs.join(counts, [*MODEL_KEY, "node_type"], "left")
        .fillna({"embedded_nodes": 0, "current_nodes": 0})
        .withColumn("embedded_share", F.col("embedded_nodes") / F.col("node_count"))
    )


def compute_revision_drift(embeddings: DataFrame, vector_size: int) -> DataFrame:
    """Compute the cosine similarity `score` between consecutive usable vectors of each node and model version."""
    slices = RangeSlices(
        embeddings, ["node_id", *MODEL_KEY], ["generated_at", "embedding_hash"]
    )
    revisions = slices.scan(
        filter_usable_embeddings(embeddings, vector_size),
        sums={"revision_no": F.lit(1)},
        latest={"previous": F.struct("embedding_hash", "embedding")},
    )
    return revisions.filter(F.col("revision_no") > 1).select(
        *EMBEDDING_KEY,
        F.col("revision_no").cast("int"),
        F.col("previous.embedding_hash").alias("previous_hash"),
        cosine(F.col("embedding"), F.col("previous.embedding")).alias("score"),
    )


def _compute_content_hashes(graph: Graph) -> DataFrame:
    return graph.content.select(
        "node_id", content_hash(F.col("content")).alias("content_hash")
    )


def _get_node_types_and_hashes(graph: Graph) -> DataFrame:
    return node_types(graph.nodes).join(
        _compute_content_hashes(graph), "node_id", "left"
    )
