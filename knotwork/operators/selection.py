"""Match a batch of searches and filters against all nodes with a single equi-join.

Each condition is encoded as a term: `key=value` for a type, tag or attribute, or a name n-gram for a text search.
Requests are indexed by the terms of their most selective condition, and each node probes that index with all of its
terms. Only the resulting candidate pairs are evaluated against the full request.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from knotwork.functions.arrays import null_if_empty
from knotwork.functions.text import (
    has_wildcards,
    longest_literal,
    substrings,
    wildcard_regex,
)
from knotwork.operators.attributes import BUILTIN_KEYS, get_node_tags
from knotwork.plans.frames import conform_to_schema, union_all, repartition_small_scan
from knotwork.plans.scratch import materialize
from knotwork.plans.skew import (
    broadcast_if_small,
    collect_pushdown_values,
    join_skewed,
    materialize_with_size,
    where_in,
)
from knotwork.sources.schemas import READ_REQUESTS, TAGS_KEY, Graph

CONDITIONS = ("search_text", "node_types", "tags", "attribute_values")
_NGRAM_LENGTH = 3
_PIECE_MARK, _EVERY_NODE, _NO_NODE = "~", "*", "!"


def build_node_matcher(
    properties: DataFrame, requests: DataFrame
) -> Callable[[DataFrame], DataFrame]:
    """Build a function that returns one row per request and matching node, with `request_id` and the node's columns.

    Properties are read once and reused across calls, and only for keys referenced by a request.
    A node must satisfy every request condition that is present and neither null nor empty:

    * `search_text` occurs in its name, where `%` matches any sequence of characters and `_` matches one;
    * its type is one of `node_types`;
    * it has one of the `tags`;
    * it has all `attribute_values`, compared as raw text. The keys `name` and `type` test the node's own columns.
    """
    filters, filter_bytes = materialize_with_size(_index_requests_by_term(requests))
    hinted_filters = broadcast_if_small(filters, filter_bytes)
    builtin_terms = F.array(
        *[_encode_term(F.lit(key), F.col(key)) for key in BUILTIN_KEYS]
    )
    requested_ngrams = collect_pushdown_values(
        filters.filter(F.col("term").startswith(_PIECE_MARK)).select("term")
    )
    property_conditions = {"tags", "attribute_values"} & set(requests.columns)
    property_terms = (
        materialize(_collect_requested_property_terms(properties, hinted_filters))
        if property_conditions
        else None
    )

    def match_nodes(nodes: DataFrame) -> DataFrame:
        if property_terms is None:
            nodes_with_terms = nodes.withColumn("terms", builtin_terms)
        else:
            joined = join_skewed(nodes, property_terms, "id", "left")
            nodes_with_terms = joined.withColumn(
                "terms", F.concat(builtin_terms, F.coalesce("terms", F.array()))
            )
        candidates = join_skewed(
            _generate_lookup_terms(nodes_with_terms, requested_ngrams),
            hinted_filters,
            "term",
        )
        return candidates.filter(_matches_request()).select(
            "request_id", *nodes.columns
        )

    return match_nodes


def facet_counts(graph: Graph, requests: DataFrame) -> DataFrame:
    """Count each request's matching nodes by type and by tag.

    Nodes are expanded to one row per facet before matching, so matches are aggregated map-side and never shuffled.
    """
    nodes = repartition_small_scan(graph.nodes.select("id", *BUILTIN_KEYS), "id")
    tagged_nodes = join_skewed(
        get_node_tags(graph.properties).toDF("id", "facet_value"), nodes, "id"
    )
    facets = {
        "type": nodes.withColumn("facet_value", F.col("type")),
        "tag": tagged_nodes,
    }
    facet_rows = union_all(
        facet_df.withColumn("facet", F.lit(facet)) for facet, facet_df in facets.items()
    )
    matches = build_node_matcher(graph.properties, requests)(facet_rows)
    return matches.groupBy("request_id", "facet", "facet_value").agg(
        F.count("*").alias("node_count")
    )


def _encode_term(key: Column, value: Column) -> Column:
    """Encode a key-value pair as a term, length-prefixed to avoid collisions. A null key or value matches no node."""
    return F.coalesce(
        F.concat(F.length(key).cast("string"), F.lit(":"), key, F.lit("="), value),
        F.lit(_NO_NODE),
    )


def _index_requests_by_term(requests: DataFrame) -> DataFrame:
    """Return one row per request and index `term`, with the request's conditions. Unset conditions are null."""

    def encode_terms(key: str, values_col: str) -> Column:
        return null_if_empty(
            F.array_distinct(
                F.transform(values_col, lambda value: _encode_term(F.lit(key), value))
            )
        )

    fields = [
        requests.schema["request_id"],
        *[READ_REQUESTS[name] for name in CONDITIONS],
    ]
    pattern = F.btrim("search_text", F.lit("%"))
    literal = F.nullif(longest_literal(pattern), F.lit(""))
    conditions = conform_to_schema(requests, StructType(fields)).select(
        "request_id",
        null_if_empty(F.col("node_types")).alias("any_type"),
        encode_terms(TAGS_KEY, "tags").alias("any_tag"),
        null_if_empty(
            F.transform(
                "attribute_values", lambda pair: _encode_term(pair.key, pair.value)
            )
        ).alias("required"),
        F.col("attribute_values.key").alias("required_keys"),
        F.length(F.replace(pattern, F.lit("%"))).alias("min_length"),
        literal.alias("literal"),
        F.when(
            has_wildcards(pattern) & pattern.rlike("[^%_]"), wildcard_regex(pattern)
        ).alias("regex"),
    )
    ngram = F.substring("literal", 1, _NGRAM_LENGTH)
    index_terms = F.coalesce(
        F.slice("required", 1, 1),
        "any_tag",
        F.when(ngram.isNotNull(), F.array(F.concat(F.lit(_PIECE_MARK), ngram))),
        encode_terms("type", "any_type"),
        F.array(F.lit(_EVERY_NODE)),
    )
    return conditions.withColumn("filed_under", index_terms).withColumn(
        "term", F.explode("filed_under")
    )


def _collect_requested_property_terms(
    properties: DataFrame, filters: DataFrame
) -> DataFrame:
    """Collect each node's property terms, keeping only those referenced by a request to bound the array size."""
    requested_terms = F.concat(
        F.coalesce("any_tag", F.array()), F.coalesce("required", F.array())
    )
    requested_keys = F.array_append(
        F.coalesce("required_keys", F.array()),
        F.when(F.col("any_tag").isNotNull(), TAGS_KEY),
    )
    if (
        pushdown_keys := collect_pushdown_values(
            filters.select(F.explode(F.array_compact(requested_keys)))
        )
    ) is not None:
        properties = properties.filter(F.col("key").isin(pushdown_keys))
    node_terms = properties.filter(
        F.col("value").isNotNull() & ~F.col("key").isin(*BUILTIN_KEYS)
    ).select(
        F.col("node_id").alias("id"),
        _encode_term(F.col("key"), F.col("value")).alias("term"),
    )
    matched_terms = where_in(
        node_terms, filters.select(F.explode(requested_terms)), "term"
    )
    return matched_terms.groupBy("id").agg(F.collect_set("term").alias("terms"))


def _generate_lookup_terms(
    nodes_with_terms: DataFrame, requested_ngrams: list[str] | None
) -> DataFrame:
    """Return one row per node and lookup `term`. Probe names for `requested_ngrams` if given, else emit all n-grams."""
    term = F.col("term")
    if requested_ngrams is not None:
        probes = nodes_with_terms.withColumn(
            "term",
            F.explode(F.concat("terms", F.lit([_EVERY_NODE, *requested_ngrams]))),
        )
        return probes.filter(
            ~term.startswith(_PIECE_MARK)
            | F.col("name").contains(F.substr(term, F.lit(2)))
        )
    ngram_terms = F.transform(
        substrings(F.col("name"), _NGRAM_LENGTH),
        lambda ngram: F.concat(F.lit(_PIECE_MARK), ngram),
    )
    return nodes_with_terms.withColumn(
        "term", F.explode(F.concat("terms", F.lit([_EVERY_NODE]), ngram_terms))
    )


def _matches_request() -> Column:
    def check_if_set(condition_col: str, predicate: Column) -> Column:
        return F.col(condition_col).isNull() | predicate

    # A node with several of a request's tags joins once per tag; deduplicate by keeping the smallest matching term.
    is_first_match = (F.size("filed_under") == 1) | (
        F.col("term") == F.array_min(F.array_intersect("filed_under", "terms"))
    )
    return (
        check_if_set("any_type", F.array_contains("any_type", F.col("type")))
        & check_if_set("min_length", F.length("name") >= F.col("min_length"))
        & check_if_set("literal", F.col("name").contains(F.col("literal")))
        & check_if_set("any_tag", F.arrays_overlap("any_tag", "terms"))
        & check_if_set(
            "required",
            (F.size("required") == 1)
            | (F.size(F.array_except("required", "terms")) == 0),
        )
        & check_if_set("regex", F.regexp_like("name", "regex"))
        & is_first_match
    )
