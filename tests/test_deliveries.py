"""Tests that calls are applied exactly once, however they are delivered. Chat turns and cached values are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from knotwork.jobs.upkeep.deliveries import stores_apply_delivery, stores_compact
from knotwork.sources import schemas
from knotwork.sources.exports import Exports
from knotwork.stores import CacheStore, ConversationStore, EmbeddingStore, LoggedStores
from knotwork.stores.base import REJECTED_CALLS, ROWS
from knotwork.stores.layout import BucketPartition, compute_bucket_count
from knotwork.stores.logged import EXPORT_NAME_BY_LOG
from tests.support.tables import (
    assert_matches_sql,
    create_df,
    read_export,
    collect_sorted_tuples,
    write_exports,
)

NOW = datetime(2026, 5, 6, tzinfo=UTC)
TOMORROW = NOW + timedelta(days=1)


def cache_calls(spark, *calls: tuple):
    return create_df(
        spark,
        schemas.CACHE_CALLS,
        *[(call_id, NOW, op, "c", *rest) for call_id, op, *rest in calls],
    )


def test_late_overlapping_and_redelivered_logs_apply_exactly_once(
    spark, awkward_dir, tmp_path
):
    rng = random.Random(4)
    root = str(tmp_path / "stores")
    seed_tables = {
        name: read_export(awkward_dir, name) for name in EXPORT_NAME_BY_LOG.values()
    }
    logs = {log: read_export(awkward_dir, log) for log in EXPORT_NAME_BY_LOG}
    newest_first = {
        log: sorted(calls, key=lambda call: -next(iter(call.values())))
        for log, calls in logs.items()
    }
    deliveries = [
        {log: calls[: len(calls) // 3] for log, calls in newest_first.items()},
        {log: rng.sample(calls, len(calls) // 2) for log, calls in logs.items()},
        logs,
    ]
    for index, delivery in enumerate(deliveries):
        delivery_dir = write_exports(
            tmp_path / f"delivery-{index}", **delivery, **({} if index else seed_tables)
        )
        cumulative_logs = {
            log: [call for batch in deliveries[: index + 1] for call in batch[log]]
            for log in logs
        }
        cumulative_dir = write_exports(
            tmp_path / f"so-far-{index}", **cumulative_logs, **seed_tables
        )
        assert_matches_sql(
            stores_apply_delivery(spark, delivery_dir, output_dir=root),
            cumulative_dir,
            "stores_apply_delivery",
        )
        if index == 1:
            stores_compact(spark, root)

    stores = LoggedStores(spark, root)
    tables_before = [
        store.snapshot().tables
        for store in (stores.conversations, stores.cache, stores.embeddings)
    ]
    stores_apply_delivery(spark, awkward_dir, output_dir=root)
    for store, expected_tables in zip(
        (stores.conversations, stores.cache, stores.embeddings), tables_before
    ):
        assert store.snapshot().tables == expected_tables
        rejected_ids = [
            row[0] for row in collect_sorted_tuples(store.snapshot()[REJECTED_CALLS])
        ]
        assert rejected_ids and len(rejected_ids) == len(set(rejected_ids))


def test_delivery_allows_missing_logs_and_rejects_unknown_logs(
    spark, awkward_dir, tmp_path
):
    stores = LoggedStores(spark, str(tmp_path / "stores"), vector_size=64)
    for store in (stores.conversations, stores.cache, stores.embeddings):
        store.create()
    cache_calls(spark, (1, "set", "k", "v")).write.parquet(
        str(tmp_path / "in" / "cache_calls.parquet")
    )
    result_df = stores_apply_delivery(
        spark, str(tmp_path / "in"), output_dir=str(tmp_path / "stores")
    )
    assert collect_sorted_tuples(result_df, "store_name", "record_key") == [
        ("cache", ["c", "k"])
    ]
    with pytest.raises(ValueError, match="cache_cals"):
        stores.apply({"cache_cals": result_df}, Exports(spark, awkward_dir))


def test_call_with_reused_id_is_quarantined_once_and_not_applied(spark, tmp_path):
    store = CacheStore(spark, str(tmp_path))
    store.take_in(cache_calls(spark, (5, "set", "a", "first")))
    store.take_in(
        cache_calls(
            spark,
            (5, "set", "b", "impostor"),
            (4, "set", "b", "late"),
            (None, "delete", "a"),
        )
    )
    store.take_in(
        cache_calls(spark, (5, "set", "b", "impostor"), (5, "set", "a", "first"))
    )
    assert collect_sorted_tuples(store.read(), "key", "value") == [
        ("a", "first"),
        ("b", "late"),
    ]
    assert collect_sorted_tuples(
        store.snapshot()[REJECTED_CALLS], "call_id", "reason"
    ) == [(None, "no_call_id"), (5, "reused_call_id")]


def test_log_can_be_replayed_after_restore(spark, tmp_path):
    store = ConversationStore(spark, str(tmp_path))
    for last_turn_idx in (3, 900):
        store.restore(
            create_df(spark, schemas.CHAT_TURNS, ("c", last_turn_idx, "user", "seeded"))
        )
        store.take_in(
            create_df(
                spark, schemas.CHAT_CALLS, (7, NOW, "append", "c", "user", "logged")
            )
        )
        assert collect_sorted_tuples(store.read(), "turn_idx", "content") == [
            (last_turn_idx, "seeded"),
            (last_turn_idx + 8, "logged"),
        ]


def test_single_key_change_rewrites_one_bucket(spark, sample_dir, tmp_path):
    exports = Exports(spark, sample_dir)
    embedding_store = EmbeddingStore(spark, str(tmp_path / "v"), 64)
    cache_store = CacheStore(spark, str(tmp_path / "c"))
    embedding_store.seed(exports["node_embeddings"])
    cache_store.seed(exports["cache_entries"])
    write_call = {
        **read_export(sample_dir, "node_embeddings")[0],
        "write_id": 1,
        "embedding": str([1] * 64),
    }
    set_call, delete_call = (
        {**row, "call_id": 1, "value": "v"}
        for row in read_export(sample_dir, "cache_entries")[:2]
    )
    cases = [
        (
            embedding_store,
            embedding_store.apply_calls,
            create_df(spark, schemas.EMBEDDING_WRITES, write_call),
            0,
        ),
        (
            cache_store,
            cache_store.set,
            create_df(spark, schemas.CACHE_CALLS, set_call),
            0,
        ),
        (
            cache_store,
            cache_store.delete,
            create_df(spark, schemas.CACHE_CALLS, delete_call),
            -1,
        ),
    ]
    for store, apply_change, calls_df, row_delta in cases:
        dirs_before = set(store.snapshot().folders(ROWS))
        row_count = store.read().count()
        apply_change(calls_df)
        dirs_after = set(store.snapshot().folders(ROWS))
        (old_dir,), (new_dir,) = dirs_before - dirs_after, dirs_after - dirs_before
        assert (
            BucketPartition.of(old_dir) == BucketPartition.of(new_dir)
            and len(dirs_after) == 12
        )
        assert len(list(Path(store.path, new_dir).glob("*.parquet"))) == 1
        assert store.read().count() == row_count + row_delta


def test_bucket_count_scales_with_rows_and_lookup_handles_mixed_bucket_counts(
    spark, tmp_path
):
    assert [
        compute_bucket_count(row_count) for row_count in (0, 10**6, 10**9, 10**13)
    ] == [4, 32, 1024, 2**14]
    store = CacheStore(spark, str(tmp_path))
    keys_df = spark.range(80_000).selectExpr(
        "'c' AS cache_name", "string(id) AS key", "id AS call_id"
    )
    store.seed(keys_df.filter("call_id < 40").selectExpr("*", "'old' AS value"))
    store.set(
        keys_df.filter("pmod(xxhash64(key), 4) = 1").selectExpr("*", "'new' AS value")
    )
    assert {
        BucketPartition.of(bucket_dir).bucket_count
        for bucket_dir in store.snapshot().folders(ROWS)
    } == {4, 8}
    result_df = store.lookup(keys_df.filter("call_id < 40"), NOW)
    assert {value for (value,) in collect_sorted_tuples(result_df, "value")} == {
        "old",
        "new",
    } and result_df.count() == 40
