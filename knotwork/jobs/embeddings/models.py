"""Jobs that train models on embeddings or learn embeddings from the graph."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.jobs.output import output_folder, publish
from knotwork.jobs.settings import (
    CURRENT_MODEL,
    EXPORTED_AT,
    PREVIOUS_MODEL,
    STRUCTURE_MODEL,
)
from knotwork.learning import clusters, linear, node_types, structure
from knotwork.learning.matrices import matrix_to_frame
from knotwork.operators.embeddings import (
    EmbeddingModel,
    embedded_nodes,
    get_latest_vectors,
)
from knotwork.operators.simple_graph import SimpleGraph
from knotwork.plans.scratch import materialize
from knotwork.stores import EmbeddingStore, Tables
from knotwork.stores.base import DEFAULT_RETAINED

AXES = ("x", "y", "z")


def embedding_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    cluster_count: int = 16,
    model: EmbeddingModel = CURRENT_MODEL,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster node embeddings with k-means and write the centroids to the `means` table."""
    assignments, centroids = clusters.fit_kmeans(
        _load_embedded_nodes(spark, data_dir, model), cluster_count, model.vector_size
    )
    publish(spark, output_dir, means=matrix_to_frame(spark, centroids))
    return assignments


def embedding_reduction(
    spark: SparkSession,
    data_dir: str,
    *,
    model: EmbeddingModel = CURRENT_MODEL,
    output_dir: str | None = None,
) -> DataFrame:
    """Project node embeddings to 3D with PCA for visualization, and write the `mean` and `components` tables."""
    nodes = materialize(
        _load_embedded_nodes(spark, data_dir, model).select("node_id", "embedding")
    )
    mean, components = linear.principal_components(nodes, model.vector_size, len(AXES))
    publish(
        spark,
        output_dir,
        mean=matrix_to_frame(spark, mean[None]),
        components=matrix_to_frame(spark, components),
    )
    projected = nodes.withColumn("point", linear.project("embedding", mean, components))
    return projected.select(
        "node_id", *[F.col("point")[i].alias(axis) for i, axis in enumerate(AXES)]
    )


def embedding_version_mapping(
    spark: SparkSession,
    data_dir: str,
    *,
    old_model: EmbeddingModel = PREVIOUS_MODEL,
    new_model: EmbeddingModel = CURRENT_MODEL,
    penalty: float = 0.01,
    output_dir: str | None = None,
) -> DataFrame:
    """Map old-version vectors into the new version's space so that nodes stay searchable until they are re-embedded.

    Fits on the node ids that have vectors for both versions and writes the `mapping` matrix.
    """
    embeddings = Tables(spark, data_dir)["node_embeddings"]
    old_vectors = get_latest_vectors(embeddings, old_model).toDF("node_id", "old")
    pairs = materialize(
        old_vectors.join(
            get_latest_vectors(embeddings, new_model).toDF("node_id", "new"),
            "node_id",
            "left",
        )
    )
    mapping, training_count = linear.fit_mapping(
        pairs.dropna(), old_model.vector_size, new_model.vector_size, penalty
    )
    publish(spark, output_dir, mapping=matrix_to_frame(spark, mapping))
    return pairs.filter(F.col("new").isNull()).select(
        "node_id",
        linear.apply_mapping("old", mapping).alias("mapped_vector"),
        F.lit(training_count).cast("long").alias("training_nodes"),
    )


def node_type_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    model: EmbeddingModel = CURRENT_MODEL,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a classifier on embeddings to predict node types and flag possibly mislabeled nodes.

    A quarter of the nodes is held out of training. Writes the `model` table and predicts with the persisted model.
    """
    nodes = materialize(
        _load_embedded_nodes(spark, data_dir, model).select(
            "node_id",
            "type",
            node_types.is_held_out(F.col("node_id")).alias("is_held_out"),
            "embedding",
        )
    )
    classifier = node_types.fit(nodes.filter(~F.col("is_held_out")), model.vector_size)
    return node_types.predict(
        publish(spark, output_dir, model=classifier)["model"], nodes
    ).drop("embedding")


def structural_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    model: EmbeddingModel = STRUCTURE_MODEL,
    generated_at: datetime = EXPORTED_AT,
    output_dir: str | None = None,
) -> DataFrame:
    """Learn embeddings from the graph structure alone so that nodes without content are also searchable.

    Overwrites the rows for `model` in the embedding store at `output_dir`. Rows for other models are preserved.
    """
    graph = Tables(spark, data_dir).graph()
    vectors = structure.structural_vectors(
        SimpleGraph(graph.nodes, graph.edges), model.vector_size
    )
    store = EmbeddingStore(spark, output_folder(spark, output_dir), model.vector_size)
    store.replace_model(model, vectors.withColumn("generated_at", F.lit(generated_at)))
    store.reclaim(DEFAULT_RETAINED)
    return store.read().filter(model.made_row())


def _load_embedded_nodes(
    spark: SparkSession, data_dir: str, model: EmbeddingModel
) -> DataFrame:
    tables = Tables(spark, data_dir)
    return embedded_nodes(tables["graph_nodes"], tables["node_embeddings"], model)
