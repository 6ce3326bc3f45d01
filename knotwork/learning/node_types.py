"""Node type classification from L2-normalized embeddings, using linear discriminant analysis (LDA)."""

from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from knotwork.functions.vectors import to_matrix, unit_matrix
from knotwork.learning.matrices import map_vectors, second_moments
from knotwork.plans.scratch import materialize

TYPES_PER_PASS = 1024
_MIN_VARIANCE = 1e-9
_PREDICTION_SCHEMA = "struct<type:string, best:double, total:double>"


def is_held_out(node_id: Column) -> Column:
    """Return whether a node is in the 25% holdout set, which is excluded from training and used to measure accuracy."""
    return F.sha2(node_id, 256) < "4"


def fit(training_df: DataFrame, vector_size: int) -> DataFrame:
    """Fit LDA on `(type, embedding)` rows and return the log-likelihood `weights` and `bias` for each `type`."""
    types = materialize(
        training_df.select(
            "type",
            F.posexplode(map_vectors("embedding", unit_matrix)).alias(
                "place", "number"
            ),
        )
        .groupBy("type", "place")
        .agg(F.count("*").alias("members"), F.avg("number").alias("number"))
        .groupBy("type", "members")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "number")))["number"].alias(
                "mean"
            )
        )
    )
    precision = np.linalg.inv(
        _estimate_within_class_covariance(training_df, types, vector_size)
    )
    products = F.zip_with("mean", "weights", lambda mean, weight: mean * weight)
    bias = (
        F.log("members")
        - F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product) / 2
    )
    weighted = types.withColumn(
        "weights", map_vectors("mean", lambda means: to_matrix(means) @ precision)
    )
    return weighted.select("type", "weights", bias.alias("bias"))


def predict(model: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add the most likely type as `predicted_type` and its probability as `confidence`.

    Each pass loads the weights of at most `TYPES_PER_PASS` types, so larger models need multiple passes.
    """
    predictions = nodes.withColumn("verdict", F.lit(None).cast(_PREDICTION_SCHEMA))
    types = model.toLocalIterator()
    for pass_index, batch in enumerate(
        iter(lambda: list(islice(types, TYPES_PER_PASS)), [])
    ):
        predictions = (
            materialize(predictions) if pass_index else predictions
        ).withColumn("verdict", _update_prediction(batch))
    confidence = F.exp(F.col("verdict.best") - F.col("verdict.total"))
    return predictions.select(
        *nodes.columns,
        F.col("verdict.type").alias("predicted_type"),
        confidence.alias("confidence")
    )


def _estimate_within_class_covariance(
    training_df: DataFrame, types: DataFrame, size: int
) -> np.ndarray:
    """Estimate the within-class covariance of the unit vectors, shrunk toward a scaled identity to handle small samples.

    Uses the oracle approximating shrinkage (OAS) of Chen, Wiesel, Eldar and Hero (2010).
    """

    def compute_weighted_means(batch: pa.RecordBatch) -> np.ndarray:
        return to_matrix(batch["mean"]) * np.sqrt(np.asarray(batch["members"]))[:, None]

    moments = second_moments(
        training_df.select("embedding"),
        lambda batch: unit_matrix(batch["embedding"]),
        size,
    )
    row_count = max(moments[0, 0], 1)
    covariance = (moments - second_moments(types, compute_weighted_means, size))[
        1:, 1:
    ] / row_count
    variance = np.trace(covariance) / size
    mean_square = np.mean(covariance**2)
    denominator = (row_count + 1) * (mean_square - variance**2 / size)
    shrinkage = (
        min((mean_square + variance**2) / denominator, 1.0) if denominator > 0 else 1.0
    )
    return (1 - shrinkage) * covariance + (
        shrinkage * variance + _MIN_VARIANCE
    ) * np.eye(size)


def _update_prediction(types: list[Row]) -> Column:
    """Update `verdict` with the most likely type so far, its log-likelihood and the running log-sum-exp over all types."""
    names = pa.array([row.type for row in types])
    weights = np.array([row.weights for row in types])
    biases = np.array([row.bias for row in types])

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict_type(vectors: pa.Array, predictions: pa.Array) -> pa.Array:
        previous_type, *previous_scores = predictions.flatten()
        previous_max, log_sum_exp = (
            np.asarray(score.fill_null(-np.inf)) for score in previous_scores
        )
        scores = unit_matrix(vectors) @ weights.T + biases
        current_max = scores.max(axis=1)
        updated = [
            pc.if_else(
                current_max > previous_max,
                names.take(scores.argmax(axis=1)),
                previous_type,
            ),
            np.maximum(current_max, previous_max),
            np.logaddexp(np.logaddexp.reduce(scores, axis=1), log_sum_exp),
        ]
        return pa.StructArray.from_arrays(updated, ["type", "best", "total"])

    return predict_type("embedding", "verdict")
