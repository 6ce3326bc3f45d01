"""Tests for range-partitioned JDBC reads, using embedded databases."""

import sqlite3
import uuid

import pytest
from knotwork.jobs.upkeep.stores import stores_import_database
from knotwork.sources import schemas
from knotwork.stores import CacheStore, ConversationStore, EmbeddingStore
from tests.support.tables import create_df, collect_sorted_tuples


@pytest.fixture
def url(spark, tmp_path) -> str:
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true"


def write_jdbc_table(df, url: str, table: str, *string_key_columns: str) -> None:
    column_types = ", ".join(f"{column} VARCHAR(2000)" for column in string_key_columns)
    df.coalesce(1).write.jdbc(
        url, table, properties={"createTableColumnTypes": column_types}
    )


def test_import_copies_stores_and_parses_vector_and_array_strings(spark, url, tmp_path):
    key_ddl = ", ".join(f"{column} string" for column in schemas.EMBEDDING_KEY)
    embeddings_df = create_df(
        spark,
        f"{key_ddl}, embedding string",
        ("a", "m", "1", "h", "[0.5,2]"),
        ("b", "m", "1", "h", None),
    )
    turns_df = create_df(
        spark,
        "conversation_id string, turn_idx long, retrieved_node_ids string",
        ("c", 1, "{a,b}"),
    )
    write_jdbc_table(embeddings_df, url, "kg_embeddings", *schemas.EMBEDDING_KEY)
    write_jdbc_table(turns_df, url, "kg_conversations", "conversation_id")
    write_jdbc_table(
        create_df(spark, "key string, value string", ("k", "v")), url, "kg_cache", "key"
    )

    kinds = ["embeddings", "conversations", "cache"]
    stores_import_database(
        spark,
        url,
        kinds=kinds,
        vector_size=2,
        cache_name="answers",
        output_dir=str(tmp_path),
    )
    assert collect_sorted_tuples(
        EmbeddingStore(spark, f"{tmp_path}/kg_embeddings").read(), "embedding"
    ) == [(None,), ([0.5, 2.0],)]
    assert ConversationStore(
        spark, f"{tmp_path}/kg_conversations"
    ).read().first().retrieved_node_ids == ["a", "b"]
    assert collect_sorted_tuples(CacheStore(spark, f"{tmp_path}/kg_cache").read()) == [
        ("k", "answers", "v", None)
    ]


def test_import_rejects_non_jdbc_source(spark, awkward_dir):
    with pytest.raises(ValueError, match="JDBC URL"):
        stores_import_database(spark, awkward_dir)
