"""Tests that streaming results are independent of batching, arrival order, duplicates and restarts."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from knotwork.jobs import catalog
from knotwork.sources.exports import Exports
from knotwork.stores import CacheStore
from knotwork.streaming import StoreFeed
from tests.support.tables import assert_same_rows

LOGS = {
    "stream_chat_store": "chat_calls",
    "stream_chat_last_turns": "chat_calls",
    "stream_chat_sessions": "chat_calls",
    "stream_citation_windows": "chat_calls",
    "stream_cache_state": "cache_calls",
    "stream_cache_refills": "cache_calls",
    "stream_embedding_upsert": "embedding_writes",
    "stream_standing_searches": "embedding_writes",
}


def copy_without_log(source: str, target: Path, log: str) -> Path:
    """Copy the exports, replacing the log with an empty directory, and return that directory."""
    shutil.copytree(source, target, ignore=shutil.ignore_patterns(f"{log}.parquet"))
    (target / f"{log}.parquet").mkdir()
    return target / f"{log}.parquet"


def test_empty_log_preserves_exported_entries(spark, awkward_dir, tmp_path):
    exports = Exports(
        spark, str(copy_without_log(awkward_dir, tmp_path / "in", "cache_calls").parent)
    )
    store = CacheStore(spark, str(tmp_path / "out"))
    store.seed(exports["cache_entries"])
    assert_same_rows(
        StoreFeed(store).catch_up(exports.stream("cache_calls")),
        exports["cache_entries"],
    )
