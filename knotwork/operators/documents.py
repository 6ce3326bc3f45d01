"""Serialize each node's decoded attributes as a JSON object.

A key with multiple values becomes an array: the node's own name or type first, then its properties sorted by value
type and text. If the first value is already an array, the remaining values are appended to it.

Values are processed as *runs*: one or more consecutive values of a key, stored as comma-separated JSON in `text`. If
a run starts with an array, `opened` holds the same text without that array's brackets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.functions.json_text import is_json, json_number, json_string, trim_json
from knotwork.functions.numbers import to_number
from knotwork.operators.attributes import attribute_values, to_boolean
from knotwork.plans.frames import choose_partition_count, union_all
from knotwork.plans.scratch import materialize, materialize_with_metric, release
from knotwork.plans.skew import join_skewed
from knotwork.plans.slices import SLICE, RangeSlices
from knotwork.sources.schemas import ENDPOINT_COLUMNS, Graph

# A single task can handle this many values, even if they all belong to the same node.
MAX_UNSLICED_VALUES = 100_000
PART_LENGTH = 65_536
_SORT_COLUMNS = ("key", "is_property", "value_type", "value")


def documents(graph: Graph, ids: DataFrame | None = None) -> DataFrame:
    """Return `attributes`, `attribute_keys` and `value_count` for all nodes, or those in the single-column `ids`.

    Malformed JSON becomes null and sets `is_valid` to false. To mitigate skew, a hot node's values are decoded, sorted
    and concatenated per slice, so the task that builds its document only has to combine a few prebuilt runs.
    """
    values = attribute_values(graph, ids)
    values, value_count = (
        (values, values.count()) if ids is None else materialize_with_metric(values)
    )

    def assemble_unsliced(df: DataFrame) -> DataFrame:
        repartitioned = df.repartition(
            choose_partition_count(df.sparkSession, value_count), "node_id"
        )
        return _assemble_documents(
            _counts_to_runs(repartitioned.withColumn("count", F.lit(1).cast("long")))
        )

    if (
        value_count > MAX_UNSLICED_VALUES
        and (
            slices := RangeSlices(values, ["node_id"], _SORT_COLUMNS, value_count)
        ).has_hot_keys
    ):
        return assemble_unsliced(values.filter(~slices.is_hot)).union(
            _assemble_documents(_build_hot_node_runs(values, slices))
        )
    return assemble_unsliced(values)


def build_document_parts(
    graph: Graph, ids: DataFrame | None = None, part_length: int = PART_LENGTH
) -> DataFrame:
    """Build the JSON of `documents` in parts of `part_length` characters, so no row or task holds an entire hub.

    Returns `node_id`, `part_no` (1-based), `is_last`, `is_valid` (false if any value in the part was malformed JSON)
    and `text`. Concatenating a node's parts in order reproduces its `attributes` exactly.
    """
    if part_length < 1:
        raise ValueError("part_length must be positive")
    values = attribute_values(graph, graph.nodes.select("id") if ids is None else ids)
    values = materialize(values.withColumn("copy", F.monotonically_increasing_id()))
    fragments, fragment_count = materialize_with_metric(_build_fragments(values))
    release(values)

    slices = RangeSlices(
        fragments, ["node_id"], ["is_last", *_SORT_COLUMNS, "copy"], fragment_count
    )
    with_offsets = slices.scan(fragments, sums={"end": F.length("text")}).withColumn(
        "start", F.col("end") - F.length("text")
    )
    part_numbers = F.sequence(
        *[
            F.expr(f"{offset} div {part_length} + 1")
            for offset in ("start", "(end - 1)")
        ]
    )
    relative_offset = (F.col("part_no") - 1) * part_length - F.col("start")
    segment = F.substr(
        "text",
        F.greatest(relative_offset, F.lit(0)) + 1,
        F.least(relative_offset, F.lit(0)) + part_length,
    )
    segments = F.sort_array(F.collect_list(F.struct("start", segment.alias("piece"))))[
        "piece"
    ]
    parts = with_offsets.withColumn("part_no", F.explode(part_numbers)).groupBy(
        "node_id", "part_no"
    )
    flags = F.bool_or("is_last").alias("is_last"), F.bool_and("is_valid").alias(
        "is_valid"
    )
    return parts.agg(*flags, F.array_join(segments, "").alias("text"))


def edges_with_attributes(edges: DataFrame) -> DataFrame:
    """Return each edge's `edge_id`, endpoints, and a node-style JSON `attributes` object with its type and weight."""
    members = (
        F.lit('{"type":'),
        json_string(F.col("type")),
        F.lit(',"weight":'),
        json_number(F.col("weight")),
    )
    return edges.select(
        F.col("id").alias("edge_id"),
        *ENDPOINT_COLUMNS,
        F.concat(*members, F.lit("}")).alias("attributes"),
    )


def _counts_to_runs(value_counts: DataFrame) -> DataFrame:
    """Convert each value into a run that repeats it `count` times."""
    value = F.col("value")
    value_type = F.col("value_type")
    json = F.col("json")
    decoded = (
        F.when(value_type == "number", json_number(to_number(value)))
        .when(value_type == "boolean", to_boolean(value).cast("string"))
        .when(
            (value_type == "json") & value.isNotNull(),
            F.when(is_json(value), trim_json(value)),
        )
        .otherwise(json_string(value))
    )
    first_value = F.coalesce(json, F.lit("null"))
    repeats = F.repeat(
        F.concat(F.lit(","), first_value), (F.col("count") - 1).cast("int")
    )
    elements = F.when(
        json.startswith("["), trim_json(F.substr(json, F.lit(2), F.length(json) - 2))
    )
    return value_counts.withColumn("json", decoded).withColumns(
        {
            "is_valid": json.isNotNull(),
            "text": F.concat(first_value, repeats),
            "opened": F.concat(elements, repeats),
        }
    )


def _build_fragments(values: DataFrame) -> DataFrame:
    """Return a JSON `text` fragment for each value, including delimiters, plus a closing brace for each node."""
    member_key = ["node_id", "key"]
    sort_key = F.struct(*_SORT_COLUMNS, "copy")
    bounds = values.groupBy(*member_key).agg(
        F.min(sort_key)["copy"].alias("first"), F.max(sort_key)["copy"].alias("last")
    )
    first_keys = values.groupBy("node_id").agg(F.min("key").alias("first_key"))
    with_bounds = join_skewed(
        values, join_skewed(bounds, first_keys, "node_id"), member_key
    )
    runs = _counts_to_runs(with_bounds.withColumn("count", F.lit(1)))

    is_first = F.col("copy") == F.col("first")
    is_last = F.col("copy") == F.col("last")
    key_prefix = F.concat(
        F.expr("if(key = first_key, '{', ',')"), json_string(F.col("key")), F.lit(":")
    )
    elements = F.coalesce("opened", "text")
    text = (
        F.when(is_first & is_last, F.concat(key_prefix, "text"))
        .when(
            is_first,
            F.concat(
                key_prefix,
                F.lit("["),
                elements,
                F.when(elements == "", "").otherwise(","),
            ),
        )
        .otherwise(F.concat("text", F.when(is_last, "]").otherwise(",")))
    )
    fragments = runs.select(
        "node_id",
        F.lit(False).alias("is_last"),
        *_SORT_COLUMNS,
        "copy",
        "is_valid",
        text.alias("text"),
    )
    return union_all(
        [
            fragments,
            first_keys.selectExpr(
                "node_id", "true AS is_last", "true AS is_valid", "'}' AS text"
            ),
        ]
    )


def _build_hot_node_runs(values: DataFrame, slices: RangeSlices) -> DataFrame:
    """Build one run per key and slice for each hot node."""
    runs = slices.tag(
        _counts_to_runs(
            values.filter(slices.is_hot).groupBy("node_id", *_SORT_COLUMNS).count()
        )
    )
    first_run = F.col("runs")[0]
    remaining_text = _concat_remaining_runs(F.col("runs"))
    return _collect_runs(runs, "node_id", "key", SLICE).withColumns(
        {
            **{column: first_run[column] for column in _SORT_COLUMNS},
            "text": F.concat(first_run["text"], remaining_text),
            "opened": F.concat(first_run["opened"], remaining_text),
        }
    )


def _collect_runs(runs: DataFrame, *group: str) -> DataFrame:
    return runs.groupBy(*group).agg(
        F.sort_array(
            F.collect_list(F.struct(*_SORT_COLUMNS, "count", "text", "opened"))
        ).alias("runs"),
        F.sum("count").alias("count"),
        F.bool_and("is_valid").alias("is_valid"),
    )


def _concat_remaining_runs(runs: Column) -> Column:
    """Concatenate the text of every run after the first, prefixing each with a comma."""
    return F.concat_ws(",", F.lit(""), F.slice(runs, 2, F.size(runs))["text"])


def _assemble_documents(runs: DataFrame) -> DataFrame:
    sorted_runs = F.col("runs")
    keys = F.col("keys")
    starts = F.col("starts")

    def serialize_member(start: Column, index: Column) -> Column:
        first_run = sorted_runs[start]
        run_count = F.coalesce(F.get(starts, index + 1), F.size(sorted_runs)) - start
        remaining_text = _concat_remaining_runs(
            F.slice(sorted_runs, start + 1, run_count)
        )
        elements = F.concat(
            F.coalesce(first_run["opened"], first_run["text"]), remaining_text
        )
        json_array = F.concat(F.lit("["), F.ltrim(elements, F.lit(",")), F.lit("]"))
        is_single = (run_count == 1) & (first_run["count"] == 1)
        return F.concat(
            json_string(keys[start]),
            F.lit(":"),
            F.when(is_single, first_run["text"]).otherwise(json_array),
        )

    key_starts = F.filter(
        F.sequence(F.lit(0), F.size(keys) - 1),
        lambda i: ~keys[i].eqNullSafe(F.get(keys, i - 1)),
    )
    return (
        _collect_runs(runs, "node_id")
        # Drop orphaned properties: only ids in the node table have non-property values.
        .filter(F.array_contains("runs.is_property", False))
        .withColumn("keys", F.col("runs.key"))
        .withColumn("starts", key_starts)
        .select(
            "node_id",
            F.array_distinct(keys).alias("attribute_keys"),
            F.col("count").alias("value_count"),
            "is_valid",
            F.concat(
                F.lit("{"),
                F.array_join(F.transform(starts, serialize_member), ","),
                F.lit("}"),
            ).alias("attributes"),
        )
    )
