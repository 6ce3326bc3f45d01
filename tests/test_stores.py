"""Tests for individual store operations. Chat turns and cached values are synthetic."""

from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import AnalysisException
from knotwork.jobs.upkeep.stores import stores_clear, stores_dump_restore
from knotwork.sources import schemas
from knotwork.sources.exports import Exports
from knotwork.sources.requests import request_frame
from knotwork.sources.schemas import Graph, GraphNames
from knotwork.stores import (
    CacheStore,
    ConversationStore,
    EmbeddingStore,
    GraphStore,
    provision,
)
from knotwork.stores.base import REJECTED_CALLS, REJECTED_ROWS
from tests.support.tables import assert_same_rows, create_df, collect_sorted_tuples

NOW = datetime(2026, 5, 6, tzinfo=UTC)
KEY = {
    "node_id": "n1",
    "embedding_model": "m",
    "embedding_version": "1",
    "embedding_hash": "h",
}


def seconds_after_now(seconds: int) -> datetime:
    return NOW + timedelta(seconds=seconds)


def make_calls(spark, schema, *rows: dict, **defaults):
    """Create a DataFrame of calls with sequential IDs in input order, all timestamped `NOW`."""
    calls = [
        {schema.names[0]: call_id, "called_at": NOW, **defaults, **row}
        for call_id, row in enumerate(rows)
    ]
    return create_df(spark, schema, *calls)


def test_provision_creates_only_missing_enabled_stores(spark, tmp_path):
    assert provision(spark, str(tmp_path)) == {}
    store = provision(
        spark, str(tmp_path), prefix="app_", vector_size=2, embeddings=True
    )["app_embeddings"]
    rows = [
        {**KEY, "node_id": node, "embedding": vector}
        for node, vector in (("a", [1, 2]), ("b", [1]), ("c", None))
    ]
    store.load(create_df(spark, schemas.EMBEDDINGS, *rows))

    reprovisioned = provision(
        spark, str(tmp_path), prefix="app_", embeddings=True, inferred_edges=True
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "app_embeddings",
        "app_inferred_edges",
    ]
    assert [store.vector_size for store in reprovisioned.values()] == [2, 3072]
    assert collect_sorted_tuples(reprovisioned["app_embeddings"].read(), "node_id") == [
        ("a",),
        ("c",),
    ]
    assert collect_sorted_tuples(
        store.snapshot()[REJECTED_ROWS], "node_id", "reason"
    ) == [("b", "wrong_size")]


def test_clearing_unknown_store_raises(spark, empty_dir):
    with pytest.raises(ValueError, match="embedings"):
        stores_clear(spark, empty_dir, clear=["embedings"])


def test_graph_load_fills_defaults_and_quarantines_invalid_rows_unchanged(
    spark, tmp_path
):
    graph = Graph(
        create_df(spark, schemas.NODES, ("a", "A", "place"), ("b", "B", "t" * 101)),
        create_df(
            spark, schemas.EDGES, ("e1", "a", "a", "knows"), ("e2", "a", "b", "knows")
        ),
        create_df(
            spark, schemas.PROPERTIES, ("a", "era", "ash"), ("a", "grid", "{", "json")
        ),
        create_df(spark, schemas.CONTENT, ("a", "text")),
    )
    store = GraphStore(spark, str(tmp_path), GraphNames("v", "e", "p", "c")).create()
    assert all(df.isEmpty() for df in store.read())
    assert collect_sorted_tuples(store.load(graph, NOW)) == collect_sorted_tuples(
        store.load(graph, NOW)
    )

    assert [collect_sorted_tuples(df) for df in store.read()] == [
        [("a", "A", "place", NOW, NOW)],
        [("e1", "a", "a", "knows", 1.0, NOW)],
        [("a", "era", "ash", "string")],
        [("a", "text", "markdown", None, NOW)],
    ]
    assert [collect_sorted_tuples(df) for df in store.refused()] == [
        [("b", "B", "t" * 101, None, None, "too_long")],
        [("e2", "a", "b", "knows", None, None, "orphan")],
        [("a", "grid", "{", "json", "bad_json")],
        [],
    ]


def test_second_dump_overwrites_first(spark, awkward_dir, tmp_path):
    for _ in range(2):
        stores_dump_restore(
            spark,
            awkward_dir,
            embeddings=False,
            inferred_edges=False,
            output_dir=str(tmp_path),
        )
    names = sorted(
        path.name.partition("-")[2] for path in (tmp_path / "dump" / "data").iterdir()
    )
    assert names == ["kg_cache", "kg_conversations"]


def test_embedding_store(spark, tmp_path):
    store = EmbeddingStore(spark, str(tmp_path), vector_size=2)
    texts = ["[0,1]", "[1, 0]", "[1]", "[1,1e39]", "1,0", None]
    writes = [{"embedding": text} for text in texts] + [
        {"embedding": "[1,1]", "node_id": None}
    ]
    assert collect_sorted_tuples(
        store.upsert(make_calls(spark, schemas.EMBEDDING_WRITES, *writes, **KEY)),
        "outcome",
    ) == [("inserted",)]
    reasons = [
        reason
        for _, reason in collect_sorted_tuples(
            store.snapshot()[REJECTED_CALLS], "write_id", "reason"
        )
    ]
    assert reasons == [
        "wrong_size",
        "not_finite",
        "malformed_vector",
        "null_vector",
        "null_key",
    ]

    other_model_row = {
        **KEY,
        "node_id": "n2",
        "embedding_model": "other",
        "embedding": [0.75, 1.0],
    }
    store.upsert(
        create_df(spark, schemas.EMBEDDINGS, other_model_row).selectExpr(
            "*", "9L AS write_id"
        )
    )
    assert len(collect_sorted_tuples(store.snapshot()[REJECTED_CALLS])) == 5
    keys = create_df(spark, schemas.EMBEDDINGS, KEY, {**KEY, "embedding_version": ""})
    assert collect_sorted_tuples(store.lookup(keys), "is_found", "embedding") == [
        (False, None),
        (True, [1.0, 0.0]),
    ]

    request = request_frame(
        spark, {"query_vector": [2, 0], "top_k": 1, "model": "other"}
    )
    assert collect_sorted_tuples(store.similar(request), "node_id", "score") == [
        ("n2", 0.6)
    ]
    assert collect_sorted_tuples(
        store.search(request), "hit_rank", "node_id", "score"
    ) == [(1, "n1", 1.0), (2, "n2", 0.6)]

    store.clear()
    assert (store.read().count(), store.read().dtypes) == (0, keys.dtypes)
    store.upsert(
        make_calls(
            spark,
            schemas.EMBEDDING_WRITES,
            *writes,
            {**writes[0], "write_id": 10, "node_id": "n3"},
            **KEY
        )
    )
    assert collect_sorted_tuples(store.read(), "node_id") == [("n3",)]


def test_prune_is_idempotent(spark, awkward_dir, tmp_path):
    exports = Exports(spark, awkward_dir)
    store = EmbeddingStore(spark, str(tmp_path), 64)
    retained_df = store.prune(
        exports.graph(), start_from=exports["node_embeddings"]
    ).filter("outcome = 'kept'")
    assert_same_rows(store.read(), retained_df.drop("outcome"))
    assert_same_rows(store.prune(exports.graph()), retained_df)


def test_failed_first_write_does_not_create_empty_store(spark, tmp_path):
    store = CacheStore(spark, str(tmp_path))
    with pytest.raises(AnalysisException):
        store.purge(NOW, start_from=spark.range(1))
    assert store.snapshot().version == 0


def test_conversation_store(spark, tmp_path):
    store = ConversationStore(spark, str(tmp_path), ttl_seconds=60)
    turns = [
        {
            "conversation_id": "c1",
            "role": "system",
            "content": "one",
            "retrieved_node_ids": [],
        },
        {
            "conversation_id": "c1",
            "role": "assistant",
            "content": "two",
            "retrieved_node_ids": ["a,b"],
        },
        {"conversation_id": "c2", "role": "user", "content": ""},
        {"conversation_id": "c2", "role": "user"},
    ]
    for _ in range(2):
        store.append(make_calls(spark, schemas.CHAT_CALLS, *turns))
    non_expiring_turn = {
        "call_id": 4,
        "conversation_id": "c1",
        "role": "user",
        "content": "three",
    }
    ConversationStore(spark, store.path).append(
        make_calls(spark, schemas.CHAT_CALLS, non_expiring_turn)
    )

    c1 = create_df(spark, "id string", ("c1",))
    assert collect_sorted_tuples(
        store.last_turns(NOW, conversations=c1),
        "turn_no",
        "role",
        "content",
        "retrieved_node_ids",
    ) == [
        (1, "user", "one", None),
        (2, "assistant", "two", ["a,b"]),
        (3, "user", "three", None),
    ]
    assert collect_sorted_tuples(store.last_turns(NOW, limit=1), "content") == [
        ("",),
        ("three",),
    ]
    assert collect_sorted_tuples(
        store.last_turns(seconds_after_now(60)), "content"
    ) == [("three",)]
    assert collect_sorted_tuples(
        store.snapshot()[REJECTED_CALLS], "call_id", "reason"
    ) == [(3, "incomplete_append")]

    store.purge(seconds_after_now(60))
    store.clear_conversations(c1)
    assert collect_sorted_tuples(store.read(), "conversation_id") == [("c2",)]
    store.purge(seconds_after_now(61))
    assert store.read().isEmpty()


def test_cache_store(spark, tmp_path):
    store = CacheStore(spark, str(tmp_path), {"answers": 120})
    entries = [
        {"key": "default"},
        {"key": "own", "ttl_seconds": 30},
        {"key": "zero", "ttl_seconds": 0},
        {"key": "reset", "ttl_seconds": 5, "cache_name": "layout"},
        {"key": "reset", "cache_name": "layout"},
        {"key": "own", "value": None},
    ]
    calls = make_calls(
        spark, schemas.CACHE_CALLS, *entries, cache_name="answers", value="v"
    )
    store.set(calls)
    expected_expiries = {
        "default": seconds_after_now(120),
        "own": seconds_after_now(30),
        "zero": NOW,
        "reset": None,
    }
    assert (
        dict(collect_sorted_tuples(store.read(), "key", "expires_at"))
        == expected_expiries
    )
    expected_values = {"default": "v", "own": None, "zero": None, "reset": "v"}
    assert (
        dict(
            collect_sorted_tuples(
                store.lookup(calls, seconds_after_now(30)), "key", "value"
            )
        )
        == expected_values
    )
    assert collect_sorted_tuples(
        store.snapshot()[REJECTED_CALLS], "call_id", "reason"
    ) == [(5, "incomplete_set")]

    store.delete(calls.filter("key = 'own'"))
    files = set(store.read().inputFiles())
    store.clear_caches("layout", "unknown")
    assert set(store.read().inputFiles()) < files
    assert collect_sorted_tuples(store.read(), "key") == [("default",), ("zero",)]
