"""Tests for stores shared by streams, batch jobs and readers. Chat turns and cached values are synthetic."""

import shutil
from datetime import UTC, datetime, timedelta

import pytest

from knotwork.jobs import catalog
from knotwork.jobs.cache.store import cache_store_retention
from knotwork.jobs.chat.store import (
    chat_apply_calls,
    chat_last_turns,
    chat_purge_expired,
)
from knotwork.jobs.settings import LOGS_END_AT
from knotwork.jobs.upkeep.deliveries import stores_compact
from knotwork.sources import schemas
from knotwork.sources.exports import Exports
from knotwork.sources.requests import request_frame
from knotwork.stores import CacheStore, ConversationStore, EmbeddingStore
from knotwork.stores.base import ROWS
from knotwork.streaming import StoreFeed
from tests.support.session import get_query_plan
from tests.support.tables import (
    assert_same_rows,
    create_df,
    records,
    collect_sorted_tuples,
    write_exports,
)

NOW = datetime(2026, 5, 6, tzinfo=UTC)
TOMORROW = NOW + timedelta(days=1)


def chat_calls(spark, *calls: tuple):
    return create_df(
        spark,
        schemas.CHAT_CALLS,
        *[(call_id, NOW, op, "c", "user", text) for call_id, op, text in calls],
    )


def cache_calls(spark, *calls: tuple):
    return create_df(
        spark,
        schemas.CACHE_CALLS,
        *[(call_id, NOW, op, "c", *rest) for call_id, op, *rest in calls],
    )


def make_embedding_writes(spark, *rows: tuple):
    return create_df(
        spark,
        schemas.EMBEDDING_WRITES,
        *[(write_id, NOW, *rest, "1", "h") for write_id, *rest in rows],
    )


def test_conversation_store_resumes_streaming_after_purge(spark, tmp_path):
    store = ConversationStore(spark, str(tmp_path))
    ttl_store = ConversationStore(spark, str(tmp_path), ttl_seconds=60)

    def read_history() -> list[str]:
        return [
            content
            for _, content in collect_sorted_tuples(
                store.last_turns(NOW), "turn_no", "content"
            )
        ]

    store.seed(create_df(spark, schemas.CHAT_TURNS, ("c", 500, "user", "seeded")))
    StoreFeed(store).apply(
        chat_calls(spark, (10, "append", "ten"), (30, "append", "thirty"))
    )
    StoreFeed(ttl_store).apply(chat_calls(spark, (40, "append", "brief")))
    assert read_history() == ["seeded", "ten", "thirty", "brief"]

    store.purge(TOMORROW)
    StoreFeed(ttl_store).apply(
        chat_calls(spark, (40, "append", "brief"), (20, "clear", None))
    )
    store.append(chat_calls(spark, (35, "append", "by batch")))
    StoreFeed(store).apply(
        chat_calls(spark, (15, "append", "too late"), (31, "append", "late"))
    )
    assert read_history() == ["thirty", "late", "by batch"]


def test_stale_set_is_ignored_after_cache_entry_is_purged(spark, tmp_path):
    store = CacheStore(spark, str(tmp_path))
    store.seed(
        create_df(
            spark,
            schemas.CACHE_ENTRIES,
            ("a", "c", "seeded"),
            ("b", "c", "seeded"),
            ("a", "d", "other"),
        )
    )
    StoreFeed(store).apply(
        cache_calls(spark, (10, "set", "a", "brief", 5), (12, "set", "x", "lasting"))
    )
    store.purge(TOMORROW)
    assert collect_sorted_tuples(store.read(), "value") == [
        ("lasting",),
        ("other",),
        ("seeded",),
    ]
    StoreFeed(store).apply(
        cache_calls(
            spark, (7, "set", "a", "older"), (5, "clear"), (13, "set", "y", "new")
        )
    )
    assert collect_sorted_tuples(store.read(), "value") == [
        ("lasting",),
        ("new",),
        ("other",),
    ]
    store.clear_caches("c")
    assert collect_sorted_tuples(store.read(), "value") == [("other",)]


def test_embedding_store_resumes_streaming_after_prune(spark, tmp_path):
    graph = Exports(
        spark,
        write_exports(tmp_path / "in", graph_nodes=[{"id": "n", "type": "topic"}]),
    ).graph()
    store = EmbeddingStore(spark, str(tmp_path / "store"), vector_size=1)
    StoreFeed(store).apply(
        make_embedding_writes(spark, (5, "n", "[5]", "m"), (6, "gone", "[6]", "m"))
    )
    assert collect_sorted_tuples(store.prune(graph), "node_id", "outcome") == [
        ("gone", "orphan"),
        ("n", "kept"),
    ]
    StoreFeed(store).apply(
        make_embedding_writes(
            spark,
            (4, "n", "[4]", "m"),
            (6, "gone", "[6]", "m"),
            (7, "n", "[7]", "other"),
        )
    )
    assert collect_sorted_tuples(store.read(), "embedding") == [([5.0],), ([7.0],)]


def test_upsert_and_search_skip_files_of_other_models(spark, tmp_path):
    store = EmbeddingStore(spark, str(tmp_path), vector_size=1)
    store.upsert(
        make_embedding_writes(spark, (1, "n", "[1]", "m"), (2, "n", "[2]", "other"))
    )
    files = set(store.read().inputFiles())
    assert collect_sorted_tuples(
        store.upsert(make_embedding_writes(spark, (3, "n", "[3]", "m"))),
        "embedding",
        "outcome",
    ) == [
        ([2.0], "kept"),
        ([3.0], "updated"),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(*files & set(store.read().inputFiles())), "embedding_model"
    ) == [("other",)]
    hits = store.similar(
        request_frame(spark, {"query_vector": [1], "top_k": 1, "model": "m"})
    )
    assert "EqualTo(embedding_model,m)" in get_query_plan(hits)


def test_appended_files_are_not_rewritten_until_compaction(spark, tmp_path):
    store = ConversationStore(spark, str(tmp_path / "chat"))
    folders = [()]
    for call_id, text in enumerate("abc", 1):
        store.append(chat_calls(spark, (call_id, "append", text)))
        folders.append(store.snapshot().folders(ROWS))
        assert folders[-1][:-1] == folders[-2]
    (report,) = records(stores_compact(spark, str(tmp_path)))
    assert (
        report["store_name"],
        report["folders_before"],
        report["folders_after"],
    ) == ("chat", 6, 2)
    assert report["bytes_after"] < report["bytes_before"] and report["left_over"] == []
    store.append(chat_calls(spark, (2, "append", "b")))
    assert collect_sorted_tuples(store.read(), "turn_idx", "content") == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]


def test_chained_jobs_preserve_appends_and_purge_reclaims_storage(
    spark, awkward_dir, tmp_path
):
    folder = str(shutil.copytree(awkward_dir, tmp_path / "tables"))
    store = ConversationStore(spark, f"{folder}/chat_turns")
    applied = chat_apply_calls(spark, folder, output_dir=store.path).drop("turn_no")
    assert_same_rows(
        chat_apply_calls(spark, folder, output_dir=store.path).drop("turn_no"), applied
    )
    expected = applied.filter(
        applied.expires_at.isNull() | (applied.expires_at >= LOGS_END_AT)
    ).toArrow()

    after_purge = chat_purge_expired(
        spark, awkward_dir, as_of=LOGS_END_AT, output_dir=store.path
    )
    assert_same_rows(after_purge.drop("is_live"), expected)
    reclaimed = store.snapshot().settings["reclaimed"]
    assert reclaimed["bytes_after"] < reclaimed["bytes_before"]
    assert len(
        list((tmp_path / "tables" / "chat_turns").glob("data/*/*/*.parquet"))
    ) == len(store.read().inputFiles())
    assert_same_rows(
        chat_last_turns(spark, folder, as_of=LOGS_END_AT), store.last_turns(LOGS_END_AT)
    )
