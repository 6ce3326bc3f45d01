import json

import pytest

from knotwork.reader import GraphReader
from knotwork.sources import schemas
from knotwork.sources.requests import property_text, request_frame
from knotwork.sources.schemas import Graph
from tests.support.tables import create_df, collect_sorted_tuples


@pytest.fixture(scope="module")
def reader(spark) -> GraphReader:
    nodes = [
        ("a", "Mara", "person"),
        ("b", "Marsh", "place"),
        ("c", "Tor", "person"),
        ("d", "Weir", "place"),
    ]
    edges = [("ab", "a", "b", "lives_in", 0.8), ("ca", "c", "a", "knows")]
    edges += [("bc", "b", "c", "near"), ("cd", "c", "d", "near")]
    properties = [
        ("a", "age", "41", "number"),
        ("a", "notable", "true", "boolean"),
        ("c", "tags", "river"),
    ]
    tables = nodes, edges, properties, [("a", "# Mara", None, '{"source": "archive"}')]
    return GraphReader(
        Graph(
            *[
                create_df(spark, schema, *rows)
                for schema, rows in zip(schemas.GRAPH_SCHEMAS, tables)
            ]
        )
    )


def ids(view) -> tuple[str, list[str]]:
    return "".join(node for (node,) in collect_sorted_tuples(view.nodes, "node_id")), [
        edge for (edge,) in collect_sorted_tuples(view.edges, "id")
    ]


def test_nodes_and_content(reader):
    (node,) = reader.nodes("a", "a", "unknown").collect()
    assert json.loads(node.attributes) == {
        "name": "Mara",
        "type": "person",
        "age": 41,
        "notable": True,
    }
    assert collect_sorted_tuples(reader.content("a", "b")) == [
        ("a", "# Mara", "markdown", "ok", '{"source": "archive"}')
    ]


def test_initial_view(reader):
    assert ids(reader.initial_view(2)) == ("ab", ["ab"])


def test_neighbors_excludes_edges_between_nodes_at_max_depth(reader):
    assert ids(reader.neighbors("a")) == ("abc", ["ab", "ca"])
    assert ids(reader.neighbors("a", 2)) == ("abcd", ["ab", "bc", "ca", "cd"])


def test_paths(reader):
    path = reader.path("d", "a")
    assert collect_sorted_tuples(path.nodes, "step_no", "node_id") == [
        (0, "d"),
        (1, "c"),
        (2, "a"),
    ]
    assert collect_sorted_tuples(path.edges, "step_no", "id") == [(1, "cd"), (2, "ca")]
    assert ids(reader.path("a", "a")) == ("", [])


def test_search_and_filter(reader):
    items, total, has_more = reader.search("r", offset=1, limit=2)
    assert (collect_sorted_tuples(items, "item_no", "node_id"), total, has_more) == (
        [(2, "b"), (3, "c")],
        4,
        True,
    )
    items, total, has_more = reader.filter(
        types=["person"], attributes={"age": 41.0, "notable": True}
    )
    assert (collect_sorted_tuples(items, "node_id"), total, has_more) == (
        [("a",)],
        1,
        False,
    )
    assert reader.filter(tags=["river"], search="Mar").total == 0


def test_property_text_matches_javascript_formatting():
    values = [
        True,
        None,
        412,
        412.0,
        -0.0,
        0.5,
        1e20,
        1e21,
        1e-6,
        1.5e-7,
        float("inf"),
        float("nan"),
    ]
    texts = [
        "true",
        "null",
        "412",
        "412",
        "0",
        "0.5",
        "1" + "0" * 20,
        "1e+21",
        "0.000001",
        "1.5e-7",
        "Infinity",
        "NaN",
    ]
    assert list(map(property_text, values)) == texts


def test_unknown_request_column_raises(spark):
    with pytest.raises(ValueError, match="topk"):
        request_frame(spark, {"topk": 3})
