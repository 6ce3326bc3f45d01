"""Tests for splitting documents into size-bounded parts and converting attributes to typed values."""

import json
from collections import defaultdict

import pytest

from knotwork.jobs.graph.attributes import DECLARED_COLUMNS, node_typed_fields
from knotwork.operators import attributes, typed
from knotwork.operators.documents import build_document_parts, documents
from knotwork.sources.exports import Exports
from tests.support.tables import collect_sorted_tuples


@pytest.mark.parametrize("part_length", [7, 500])
def test_parts_are_bounded_and_reassemble_into_documents(
    spark, awkward_dir, part_length
):
    graph = Exports(spark, awkward_dir).graph()
    parts = defaultdict(list)
    for node_id, *part in collect_sorted_tuples(
        build_document_parts(graph, part_length=part_length)
    ):
        parts[node_id].append(part)
    full_documents = collect_sorted_tuples(
        documents(graph), "node_id", "is_valid", "attributes"
    )
    assert len(parts) == len(full_documents) and max(map(len, parts.values())) > 1
    for node_id, is_valid, text in full_documents:
        part_numbers, last_flags, valid_flags, texts = zip(*parts[node_id])
        assert list(texts) == [
            text[start : start + part_length]
            for start in range(0, len(text), part_length)
        ]
        assert (
            part_numbers == tuple(range(1, len(texts) + 1))
            and all(valid_flags) == is_valid
        )
        assert last_flags == (False,) * (len(texts) - 1) + (True,)


def test_tag_parts_are_bounded_and_reassemble_into_pivoted_rows(spark, awkward_dir):
    graph, expected = Exports(spark, awkward_dir).graph(), []
    for node_id, *columns, tags in collect_sorted_tuples(
        attributes.pivot_attributes(graph, DECLARED_COLUMNS)
    ):
        starts = range(0, max(len(tags), 1), 2)
        expected += [
            (node_id, part_no, *columns, tags[start : start + 2])
            for part_no, start in enumerate(starts, 1)
        ]
    assert max(row[1] for row in expected) > 1
    assert repr(
        collect_sorted_tuples(
            attributes.pivot_attributes_in_parts(
                graph, DECLARED_COLUMNS, tags_per_part=2
            )
        )
    ) == repr(expected)


def test_variants_match_json_documents(spark, sample_dir):
    graph = Exports(spark, sample_dir).graph()
    converted = dict(
        collect_sorted_tuples(
            typed.typed_documents(graph).selectExpr("node_id", "to_json(attributes)")
        )
    )
    for node_id, text in collect_sorted_tuples(
        documents(graph), "node_id", "attributes"
    ):
        assert json.loads(converted[node_id], parse_int=float) == json.loads(
            text, parse_int=float
        )
