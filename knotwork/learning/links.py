"""Link prediction based on the neighborhood overlap of node pairs."""

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.functions.chance import hash_uniform
from knotwork.operators.inference import MAX_WITNESS_DEGREE, overlap, witnessed_pairs
from knotwork.operators.simple_graph import (
    SimpleGraph,
    symmetrize_links,
    compute_degrees,
    with_degrees,
)
from knotwork.plans.frames import union_all
from knotwork.plans.scratch import materialize
from knotwork.plans.skew import join_skewed, force_shuffle_join, top_per_key
from knotwork.plans.slices import number_per_key

HOLDOUT_FRACTION = 0.2
_PAIR_COLUMNS = ("low", "high", "low_degree", "high_degree")
_FEATURE_DIGITS = 2
_REGULARISATION = 1e-4
_MAX_ITERATIONS = 25


def features() -> dict[str, Column]:
    """Return the feature expressions for a node pair with common neighbors, keyed by name."""
    return {
        "log_witnesses": F.log1p("witness_count"),
        "log_hubs": F.log1p("hub_count"),
        "overlap": overlap(),
        "log_smaller_degree": F.log(F.least("low_degree", "high_degree")),
        "log_larger_degree": F.log(F.greatest("low_degree", "high_degree")),
    }


def candidate_pairs(links: DataFrame, degrees: DataFrame, per_node: int) -> DataFrame:
    """Return unlinked `(low, high)` pairs that have common neighbors, with degrees, `witness_count` and `hub_count`.

    A non-hub node generates all pairs of its neighbors. That is too expensive for a hub, so each neighbor is paired only
    with the hub's k highest-degree neighbors, where k is that neighbor's degree plus `per_node`. This keeps the cost
    linear in each hub's degree.
    """
    hub_links = with_degrees(symmetrize_links(links), degrees, "node", "other").filter(
        F.col("node_degree") > MAX_WITNESS_DEGREE
    )
    hub_links = materialize(hub_links.withColumn("obscurity", -F.col("other_degree")))
    ranked = number_per_key(hub_links, ["node"], ["obscurity", "other"], "place")
    targets = ranked.select(
        "node", "place", F.struct("other", "other_degree").alias("offered")
    )
    target_ranks = F.explode(
        F.sequence(F.lit(1), F.least(F.col("other_degree") + per_node, "node_degree"))
    ).alias("place")
    sources = hub_links.select(
        "node", F.struct("other", "other_degree").alias("taker"), target_ranks
    )
    low = F.least("taker", "offered")
    high = F.greatest("taker", "offered")
    hub_pairs = (
        join_skewed(sources, force_shuffle_join(targets), ["node", "place"])
        .filter(F.col("taker") != F.col("offered"))
        .groupBy(low["other"], high["other"], low["other_degree"], high["other_degree"])
        .agg(F.count_distinct("node"))
        .toDF(*_PAIR_COLUMNS, "hub_count")
        .join(force_shuffle_join(links), ["low", "high"], "left_anti")
    )
    counts = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("witness_count", "hub_count")
    ]
    return (
        union_all([witnessed_pairs(links, degrees), hub_pairs])
        .groupBy(*_PAIR_COLUMNS)
        .agg(*counts)
    )


def fit(graph: SimpleGraph, per_node: int) -> DataFrame:
    """Train a classifier to separate held-out links from other unlinked pairs; return `(feature, coefficient)` rows."""
    is_holdout = hash_uniform("low", "high") < HOLDOUT_FRACTION
    observed_links = graph.links.filter(~is_holdout)
    holdout_links = graph.links.filter(is_holdout).withColumn("label", F.lit(1.0))
    scale = 10**_FEATURE_DIGITS
    # Aggregate pairs with identical features into weighted rows so each training iteration scans only a small table.
    examples = (
        candidate_pairs(
            observed_links, materialize(compute_degrees(observed_links)), per_node
        )
        .join(force_shuffle_join(holdout_links), ["low", "high"], "left")
        .fillna({"label": 0.0})
        .groupBy(
            "label",
            *[
                (F.rint(value * scale) / scale).alias(name)
                for name, value in features().items()
            ]
        )
        .agg(F.count("*").cast("double").alias("weight"))
    )
    model = _train(materialize(examples))
    coefficients = (
        [model.intercept, *model.coefficients]
        if model
        else [0.0, 1.0, 0.0, 0.0, 0.0, 0.0]
    )
    table = pa.table(
        {"feature": ["intercept", *features()], "coefficient": coefficients}
    )
    return examples.sparkSession.createDataFrame(table).coalesce(1)


def suggest_links(graph: SimpleGraph, model: DataFrame, per_node: int) -> DataFrame:
    """Return each node's top predicted links: `node_id`, `suggestion_no`, `suggested_id` and a `score` from 0 to 1."""
    coefficients = dict(model.collect())
    log_odds = sum(
        (value * coefficients[name] for name, value in features().items()),
        F.lit(coefficients["intercept"]),
    )
    score = (1 / (1 + F.exp(-log_odds))).alias("score")
    scored = candidate_pairs(graph.links, graph.degrees, per_node).select(
        "low", "high", score
    )
    top_links = top_per_key(
        symmetrize_links(scored),
        ["node"],
        [F.desc("score"), F.asc("other")],
        per_node,
        "suggestion_no",
    )
    decoded = graph.numbers.decode(
        top_links.select("node", "suggestion_no", "other", "score"), "node", "other"
    )
    return decoded.toDF("node_id", "suggestion_no", "suggested_id", "score")


def _train(examples: DataFrame) -> LogisticRegressionModel | None:
    """Fit a logistic regression, or return None if there are fewer than two classes.

    Without a model, the caller falls back to ranking pairs by common neighbor count.
    """
    if examples.select("label").distinct().count() < 2:
        return None
    estimator = LogisticRegression(
        weightCol="weight", regParam=_REGULARISATION, maxIter=_MAX_ITERATIONS, tol=1e-4
    )
    return estimator.fit(
        examples.withColumn("features", array_to_vector(F.array(*features())))
    )
