import json
import math
from collections import defaultdict

import pytest

from knotwork.jobs.definitions import load_sql
from knotwork.jobs.graph.attributes import edge_documents, node_documents
from knotwork.operators import documents
from tests.support.tables import (
    read_export,
    records,
    run_sql,
    collect_sorted_tuples,
    write_exports,
)


def expected_documents(export_dir: str) -> dict[str, tuple]:
    decoded = run_sql(export_dir, load_sql("decode_properties")).to_pylist()
    parsed_numbers = {
        row["value"]: row["number_value"] for row in decoded if row["kind"] == "number"
    }
    malformed_nodes = {
        row["node_id"] for row in decoded if row["json_type"] == "malformed"
    }

    def decode_value(row: dict):
        match row["value_type"]:
            case "number":
                return (
                    parsed_numbers[row["value"]]
                    if math.isfinite(parsed_numbers[row["value"]])
                    else None
                )
            case "boolean":
                return row["value"] == "true"
            case "json" if (
                row["value"] is not None and row["node_id"] not in malformed_nodes
            ):
                return json.loads(row["value"])
        return row["value"]

    def merge_values(first, *rest):
        return (
            [*(first if isinstance(first, list) else [first]), *rest] if rest else first
        )

    def nulls_first_key(row: dict) -> list:
        return [
            (row[column] is not None, row[column]) for column in ("value_type", "value")
        ]

    nodes = read_export(export_dir, "graph_nodes")
    values_by_node = {
        node["id"]: defaultdict(list, name=[node["name"]], type=[node["type"]])
        for node in nodes
    }
    for row in sorted(read_export(export_dir, "node_properties"), key=nulls_first_key):
        if row["node_id"] in values_by_node:
            values_by_node[row["node_id"]][row["key"]].append(decode_value(row))
    return {
        node: (
            sorted(values_by_key),
            sum(map(len, values_by_key.values())),
            node not in malformed_nodes,
            (
                None
                if node in malformed_nodes
                else {
                    key: merge_values(*values) for key, values in values_by_key.items()
                }
            ),
        )
        for node, values_by_key in values_by_node.items()
    }


def parse_documents(df) -> dict[str, tuple]:
    return {
        doc_id: (*fields, text and json.loads(text))
        for doc_id, *fields, text in collect_sorted_tuples(df)
    }


@pytest.fixture(params=["whole", "sliced"])
def either_plan(request, monkeypatch):
    if request.param == "sliced":
        monkeypatch.setattr(documents, "MAX_UNSLICED_VALUES", 0)


@pytest.mark.usefixtures("either_plan")
def test_merge_extends_first_array_and_nests_later_arrays(spark, tmp_path):
    values = [("empty", "[ ]", "json")] * 2 + [("list", "[1]", "json")] * 2
    values += [("list", "x", "string"), ("name", "[2]", "json")]
    values += [("many", str(number), "number") for number in range(100, 200)]
    properties = [
        dict(zip(("key", "value", "value_type"), value), node_id="n")
        for value in values
    ]
    export_dir = write_exports(
        tmp_path,
        graph_nodes=[{"id": "n", "name": "[own]", "type": ""}],
        node_properties=properties,
    )
    assert json.loads(node_documents(spark, export_dir).first().attributes) == {
        "empty": [[]],
        "list": [1, [1], "x"],
        "many": list(range(100, 200)),
        "name": ["[own]", [2]],
        "type": "",
    }


def test_edge_documents(spark, awkward_dir):
    def build_expected_document(edge: dict) -> tuple:
        weight = edge["weight"] if math.isfinite(edge["weight"] or 0) else None
        return (
            edge["source_id"],
            edge["target_id"],
            {"type": edge["type"], "weight": weight},
        )

    expected = {
        edge["id"]: build_expected_document(edge)
        for edge in read_export(awkward_dir, "graph_edges")
    }
    assert parse_documents(edge_documents(spark, awkward_dir)) == expected
