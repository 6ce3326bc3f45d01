"""Node attributes: a node's name and type, and its `(key, value, value_type)` property rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.functions.json_text import json_type
from knotwork.functions.numbers import is_finite, to_number
from knotwork.plans.frames import with_expensive_column
from knotwork.plans.scratch import materialize
from knotwork.plans.skew import join_skewed, where_in, where_not_in
from knotwork.plans.slices import number_per_key
from knotwork.sources.catalog import quoted
from knotwork.sources.schemas import DEFAULT_VALUE_TYPE, TAGS_KEY, Graph

BUILTIN_KEYS = ("name", "type")
TYPED_KINDS = ("number", "boolean", "json")
TAGS_PER_PART = 100
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_QUANTILE_ACCURACY = 10_000


def value_kind() -> Column:
    """Return a property's kind: its `value_type` if that is exactly number, boolean or json, otherwise string."""
    return F.when(
        F.col("value_type").isin(*TYPED_KINDS), F.col("value_type")
    ).otherwise("string")


def to_boolean(text: Column) -> Column:
    """Parse text as a boolean. Only the exact string `true` is true; anything else, including null, is false."""
    return text.eqNullSafe("true")


def decode(properties: DataFrame, *extra_columns: str) -> DataFrame:
    """Decode each property into its kind and typed columns, followed by `extra_columns`.

    Of `number_value`, `bool_value` and `json_type`, only the column matching the kind is populated.
    """
    value = F.col("value")
    value_type = F.col("value_type")
    return properties.select(
        "node_id",
        "key",
        "value",
        value_kind().alias("kind"),
        F.when(value_type == "number", to_number(value)).alias("number_value"),
        F.when(value_type == "boolean", to_boolean(value)).alias("bool_value"),
        F.when(value_type == "json", json_type(value)).alias("json_type"),
        *extra_columns,
    )


def get_node_tags(properties: DataFrame) -> DataFrame:
    """Return the distinct `(node_id, tag)` pairs, with tags as raw text."""
    tag_rows = properties.filter(
        (F.col("key") == TAGS_KEY) & F.col("value").isNotNull()
    )
    return tag_rows.select("node_id", F.col("value").alias("tag")).distinct()


def node_types(nodes: DataFrame) -> DataFrame:
    """Return the `(node_id, node_type)` of each node."""
    return nodes.select(F.col("id").alias("node_id"), F.col("type").alias("node_type"))


def attribute_values(graph: Graph, ids: DataFrame | None = None) -> DataFrame:
    """Return the property rows, plus each node's name and type as rows with `is_property` false.

    If the single-column DataFrame `ids` is given, the result is filtered to those nodes.
    """
    nodes, properties = graph.nodes, graph.properties
    if ids is not None:
        nodes = where_in(nodes, ids, "id")
        properties = where_in(properties, nodes.select("id"), "node_id")
    builtin_pairs = F.array(
        *[
            F.struct(F.lit(key).alias("key"), F.col(key).alias("value"))
            for key in BUILTIN_KEYS
        ]
    )
    builtin_rows = nodes.select(
        F.col("id").alias("node_id"),
        F.inline(builtin_pairs),
        F.lit("string").alias("value_type"),
    )
    return builtin_rows.withColumn("is_property", F.lit(False)).unionByName(
        properties.select(
            "node_id", "key", "value", "value_type", F.lit(True).alias("is_property")
        )
    )


def decoded_values(graph: Graph, ids: DataFrame) -> DataFrame:
    """Return the name, type and decoded properties of the given nodes.

    Each row holds one value, so row size stays bounded for nodes with many properties.
    """
    return decode(attribute_values(graph, ids), "is_property")


def get_numbered_values(graph: Graph, ids: DataFrame) -> DataFrame:
    """Return one row per attribute value of the given nodes, numbered per node and key with built-in values first."""
    key_columns = ["node_id", "key"]
    values = materialize(
        attribute_values(graph, ids)
        .fillna({"value_type": DEFAULT_VALUE_TYPE})
        .withColumn("copy", F.monotonically_increasing_id())
    )
    numbered = number_per_key(
        values, key_columns, ["is_property", "value_type", "value", "copy"], "value_no"
    )
    repeated_keys = values.groupBy(*key_columns).count().filter(F.col("count") > 1)
    return join_skewed(numbered, repeated_keys, key_columns, "left").select(
        *key_columns,
        F.col("value_no").cast("int"),
        "value_type",
        "value",
        F.col("count").isNotNull().alias("is_repeated"),
    )


def pivot_attributes(graph: Graph, column_types: Mapping[str, str]) -> DataFrame:
    """Pivot attributes to one row per node, with a typed column per declared key and a sorted array of tags.

    `column_types` maps each key to string, number or boolean. If a key has several values, the lexicographically
    smallest is used. Number and boolean columns only consider values with a matching `value_type`.
    """
    return _pivot_declared_keys(graph, column_types, with_tags=True)


def pivot_attributes_in_parts(
    graph: Graph, column_types: Mapping[str, str], tags_per_part: int = TAGS_PER_PART
) -> DataFrame:
    """Pivot like `pivot_attributes`, but split each node's tags across rows numbered by a 1-based `part_no`.

    This way no single row or task has to hold all the tags of a heavily tagged node.
    """
    if tags_per_part < 1:
        raise ValueError("tags_per_part must be positive")
    tags = number_per_key(
        materialize(get_node_tags(graph.properties)), ["node_id"], ["tag"], "tag_no"
    )
    part_no = F.ceil(F.col("tag_no") / tags_per_part).cast("int").alias("part_no")
    parts = tags.groupBy("node_id", part_no).agg(
        F.sort_array(F.collect_list("tag")).alias("tags")
    )
    nodes = _pivot_declared_keys(graph, column_types, with_tags=False).drop("tags")
    untagged = where_not_in(
        graph.nodes.select("id"), parts.filter("part_no = 1").select("node_id"), "id"
    )
    parts = parts.union(
        untagged.select("id", F.lit(1), F.array().cast("array<string>"))
    )
    return join_skewed(parts, nodes, "node_id").select(
        "node_id", "part_no", *BUILTIN_KEYS, *map(quoted, column_types), "tags"
    )


def _pivot_declared_keys(
    graph: Graph, column_types: Mapping[str, str], with_tags: bool
) -> DataFrame:
    converters = {
        "string": lambda text: text,
        "number": to_number,
        "boolean": to_boolean,
    }
    if unknown_types := set(column_types.values()) - set(converters):
        raise ValueError(
            f"Columns can be declared as {', '.join(converters)}, not as {', '.join(sorted(unknown_types))}"
        )

    def matches_column(key: str) -> Column:
        has_key = F.col("key") == key
        return (
            has_key
            if column_types[key] == "string"
            else has_key & (F.col("value_type") == column_types[key])
        )

    def to_typed_column(index: int, key: str) -> Column:
        text = F.col(f"text_{index}")
        return F.when(text.isNotNull(), converters[column_types[key]](text)).alias(key)

    text_aggs = [
        F.min(F.when(matches_column(key), F.col("value"))).alias(f"text_{i}")
        for i, key in enumerate(column_types)
    ]
    is_tag = (F.col("key") == TAGS_KEY) & F.lit(with_tags)
    tags = F.sort_array(F.collect_set(F.when(is_tag, F.col("value")))).alias("tags")
    by_node = (
        graph.properties.filter(is_tag | F.col("key").isin(*column_types))
        .groupBy("node_id")
        .agg(tags, *text_aggs)
    )
    return (
        graph.nodes.select(F.col("id").alias("node_id"), *BUILTIN_KEYS)
        .join(by_node, "node_id", "left")
        .select(
            "node_id",
            *BUILTIN_KEYS,
            *[to_typed_column(index, key) for index, key in enumerate(column_types)],
            F.coalesce("tags", F.array()).alias("tags"),
        )
    )


def profile_attributes(graph: Graph) -> DataFrame:
    """Profile the frequency and cardinality of each property key and kind per node type."""
    types = node_types(graph.nodes)
    group_columns = ["node_type", "key", "kind"]
    value_counts = graph.properties.groupBy(
        "node_id", "key", value_kind().alias("kind"), "value"
    ).count()
    values = materialize(join_skewed(value_counts, types, "node_id"))

    node_stats = (
        values.groupBy(*group_columns, "node_id")
        .agg(F.sum("count").alias("count"))
        .groupBy(*group_columns)
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("node_count"),
            F.count_if(F.col("count") > 1).alias("repeated_nodes"),
        )
    )
    value_stats = values.groupBy(*group_columns).agg(
        F.sum(F.when(F.col("value").isNull(), F.col("count")).otherwise(0)).alias(
            "null_values"
        ),
        F.count_distinct("value").alias("distinct_values"),
        F.max(F.length("value")).alias("longest_value"),
    )
    return (
        join_skewed(
            node_stats.join(value_stats, group_columns),
            types.groupBy("node_type").count(),
            "node_type",
        )
        .withColumn("node_share", F.col("node_count") / F.col("count"))
        .drop("count")
    )


def compute_quantiles(graph: Graph) -> DataFrame:
    """Compute the exact count, min and max and the approximate quantiles of each numeric attribute per node type."""
    numeric_rows = graph.properties.filter(F.col("value_type") == "number")
    numbers = with_expensive_column(
        numeric_rows, "number", to_number(F.col("value"))
    ).filter(is_finite(F.col("number")))
    approx_quantiles = F.percentile_approx(
        "number", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        join_skewed(numbers, node_types(graph.nodes), "node_id")
        .groupBy("node_type", "key")
        .agg(
            F.count("*").alias("value_count"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
            *[
                approx_quantiles[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ],
        )
    )
