"""Integrity constraints: length limits, unique keys, foreign keys, defaults and cascading deletes."""

import operator
from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.functions.json_text import is_json
from knotwork.functions.vectors import is_valid_vector
from knotwork.plans.frames import union_all
from knotwork.plans.scratch import materialize
from knotwork.plans.skew import join_skewed, where_in, where_not_in
from knotwork.sources import schemas
from knotwork.sources.schemas import ENDPOINT_COLUMNS, GRAPH_NAMES, MAX_LENGTHS, Graph

LOADED = "loaded"

# The columns of each graph table that hold node ids.
_NODE_ID_COLUMNS = (("id",), ENDPOINT_COLUMNS, ("node_id",), ("node_id",))


def validate_graph(graph: Graph, loaded_at: datetime) -> Graph:
    """Add a validation `outcome` and a `defaulted` flag to every row.

    The outcome is the first match among `too_long`, `orphan` (references a node that is not loaded), `bad_json` and
    `loaded`. Nulls in loaded rows are filled with defaults; rejected rows are left unchanged.
    """
    defaults = {
        "weight": schemas.DEFAULT_WEIGHT,
        "value_type": schemas.DEFAULT_VALUE_TYPE,
        "content_type": schemas.DEFAULT_CONTENT_TYPE,
        "created_at": loaded_at,
        "updated_at": loaded_at,
    }
    loaded_ids = graph.nodes.filter(
        ~_any_true(_length_violation_conditions(graph.nodes).values())
    ).select("id", F.lit(True))

    def validate_table(
        df: DataFrame,
        node_columns: tuple[str, ...] = (),
        has_invalid_json: Column | bool = False,
    ) -> DataFrame:
        joined = df
        for column in node_columns:
            joined = join_skewed(
                joined, loaded_ids.toDF(column, f"{column}_is_loaded"), column, "left"
            )
        outcome = (
            F.when(_any_true(_length_violation_conditions(df).values()), "too_long")
            .when(
                _any_true(
                    F.col(f"{column}_is_loaded").isNull() for column in node_columns
                ),
                "orphan",
            )
            .when(F.lit(has_invalid_json), "bad_json")
            .otherwise(LOADED)
        )
        is_loaded = F.col("outcome") == LOADED
        optional_columns = [column for column in df.columns if column in defaults]
        filled = {
            column: F.coalesce(column, F.when(is_loaded, defaults[column]))
            for column in optional_columns
        }
        is_defaulted = is_loaded & _any_true(
            F.col(column).isNull() for column in optional_columns
        )
        return joined.select(*df.columns, outcome.alias("outcome")).withColumns(
            {**filled, "defaulted": is_defaulted}
        )

    value = F.col("value")
    metadata = F.col("metadata")
    return Graph(
        validate_table(graph.nodes),
        validate_table(graph.edges, ENDPOINT_COLUMNS),
        validate_table(
            graph.properties,
            ("node_id",),
            (F.col("value_type") == "json") & value.isNotNull() & ~is_json(value),
        ),
        validate_table(
            graph.content, ("node_id",), (metadata != "") & ~is_json(metadata)
        ),
    )


def nodes_with_property(graph: Graph, key: str, *values: str) -> DataFrame:
    """Return the ids of the nodes whose property `key` has one of the raw `values`."""
    matching_ids = (
        graph.properties.filter((F.col("key") == key) & F.col("value").isin(*values))
        .select("node_id")
        .distinct()
    )
    return where_in(graph.nodes.select("id"), matching_ids, "id")


def delete_nodes(graph: Graph, ids: DataFrame) -> Graph:
    """Return the graph without the given nodes and their edges, properties and content. Unknown ids are ignored."""
    ids_to_delete = materialize(where_in(graph.nodes.select("id"), ids, "id"))
    return Graph(
        *[
            where_not_in(df, ids_to_delete, *columns)
            for df, columns in zip(graph, _NODE_ID_COLUMNS)
        ]
    )


def keep_nodes(graph: Graph, ids: DataFrame) -> Graph:
    """Return the subgraph induced by the given nodes, including their properties and content."""
    ids_to_keep = materialize(where_in(graph.nodes.select("id"), ids, "id"))
    return Graph(
        *[
            where_in(df, ids_to_keep, *columns)
            for df, columns in zip(graph, _NODE_ID_COLUMNS)
        ]
    )


def count_missing_references(references: DataFrame, nodes: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct row in `references` whose `missing_id` is not in the node table."""
    reference_counts = references.groupBy(*references.columns).agg(
        F.count("*").alias("row_count")
    )
    return where_not_in(reference_counts, nodes.select("id"), "missing_id")


def find_orphans(graph: Graph) -> DataFrame:
    """Return the ids referenced by edges, properties or content but missing from the node table, with row counts."""

    def extract_references(
        table: str, df: DataFrame, columns: tuple[str, ...]
    ) -> DataFrame:
        ids = [
            F.struct(
                F.lit(column).alias("column_name"), F.col(column).alias("missing_id")
            )
            for column in columns
        ]
        return df.select(F.lit(table).alias("table_name"), F.inline(F.array(*ids)))

    return count_missing_references(
        union_all(
            map(extract_references, GRAPH_NAMES[1:], graph[1:], _NODE_ID_COLUMNS[1:])
        ),
        graph.nodes,
    )


def count_violations(
    graph: Graph,
    embeddings: DataFrame,
    chat_turns: DataFrame,
    cache_entries: DataFrame,
    vector_size: int,
) -> DataFrame:
    """Count the rows that violate each length, uniqueness, not-null or vector constraint, per record and column."""

    def find_violations(
        table: str,
        df: DataFrame,
        rule: str,
        conditions: Mapping[str, Column],
        row_count: Column,
    ) -> DataFrame:
        columns = F.array_compact(
            F.array(
                *[F.when(condition, column) for column, condition in conditions.items()]
            )
        )
        return df.filter(_any_true(conditions.values())).select(
            F.lit(table).alias("table_name"),
            F.col(df.columns[0]).alias("record_id"),
            F.explode(columns).alias("column_name"),
            F.lit(rule).alias("rule_name"),
            row_count.alias("row_count"),
        )

    unit_count, vector = F.lit(1), F.col("embedding")
    is_invalid_vector = vector.isNotNull() & ~is_valid_vector(vector, vector_size)
    key_counts = graph.properties.groupBy("node_id", "key").count()
    violations = [
        *[
            find_violations(
                table, df, "too_long", _length_violation_conditions(df), unit_count
            )
            for table, df in zip(GRAPH_NAMES, graph)
        ],
        find_violations(
            GRAPH_NAMES.properties,
            key_counts,
            "repeated_key",
            {"key": F.col("count") > 1},
            F.col("count"),
        ),
        find_violations(
            "chat_turns",
            chat_turns,
            "null_value",
            {"content": F.col("content").isNull()},
            unit_count,
        ),
        find_violations(
            "cache_entries",
            cache_entries,
            "null_value",
            {"value": F.col("value").isNull()},
            unit_count,
        ),
        find_violations(
            "node_embeddings",
            embeddings,
            "bad_vector",
            {"embedding": is_invalid_vector},
            unit_count,
        ),
    ]
    return (
        union_all(violations)
        .groupBy("table_name", "record_id", "column_name", "rule_name")
        .agg(F.sum("row_count").alias("row_count"))
    )


def _length_violation_conditions(df: DataFrame) -> dict[str, Column]:
    return {
        column: F.length(column) > MAX_LENGTHS[column]
        for column in df.columns
        if column in MAX_LENGTHS
    }


def _any_true(conditions) -> Column:
    """Return whether any of the conditions is true, treating null as false."""
    return reduce(operator.or_, conditions, F.lit(False)).eqNullSafe(True)
