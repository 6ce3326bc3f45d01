"""Tests for registering stores as SQL views. Chat turns and cached values are synthetic."""

import pytest

from knotwork.jobs import catalog
from knotwork.jobs.settings import LOGS_END_AT
from knotwork.sources import schemas
from knotwork.stores import CacheStore, ConversationStore, EmbeddingStore
from knotwork.stores.names import StoreViews
from tests.support.tables import create_df, collect_sorted_tuples

STORES = {
    "chat_calls": lambda spark, path: ConversationStore(spark, path, ttl_seconds=60),
    "cache_calls": CacheStore,
    "embedding_writes": lambda spark, path: EmbeddingStore(spark, path, 64),
}


def entries(spark, *values: str):
    return create_df(
        spark, schemas.CACHE_ENTRIES, *[(value, "c", value) for value in values]
    )


def test_latest_registration_takes_precedence_but_never_replaces_user_view(
    spark, tmp_path
):
    first, second = (
        CacheStore(spark, str(tmp_path / name)) for name in ("first", "second")
    )
    second.seed(entries(spark, "second"))
    first.register("contested")
    version = second.register("contested").snapshot().version
    first.restore(entries(spark, "first"))
    assert collect_sorted_tuples(spark.table("contested"), "value") == [("second",)]
    assert second.register("contested").snapshot().version == version

    spark.sql("CREATE VIEW mine AS SELECT 1 AS one")
    for name in ("mine", "no name"):
        with pytest.raises(ValueError, match=name):
            first.register(name)
    assert spark.table("mine").columns == ["one"]


def test_stale_view_from_interrupted_write_is_repointed_before_files_are_deleted(
    spark, tmp_path
):
    store = CacheStore(spark, str(tmp_path)).register("left_behind")
    store.restore(entries(spark, "old"))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StoreViews, "repoint", lambda _: None)
        store.restore(entries(spark, "new"))
        store.purge(LOGS_END_AT)
    assert collect_sorted_tuples(spark.table("left_behind"), "value") == [("old",)]
    store.reclaim()
    assert collect_sorted_tuples(spark.table("left_behind"), "value") == [("new",)]
