import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from knotwork.llm import jobs, token_encoding, token_store
from knotwork.llm.perfect_hash import PerfectHash
from knotwork.llm.recipe import TOKENIZER_NAME
from knotwork.llm.token_encoding import WordEncoder
from knotwork.llm.token_store import TokenReader, TokenStore
from tests.llm.corpus import (
    make_edge_case_documents,
    document,
    create_documents_df,
    sorted_row_reprs,
)
from tests.support.tables import create_df, read_export, records, collect_sorted_tuples

EDGE_CASE_FRAGMENTS = [
    *"aZ9 \n\t.'|<\x1c\0é×😀\u0085\u00a0\u2028\u2029\u202f\u3000",
    "'s",
    "'ll",
    "  ",
    "word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text, end_id=2: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


@pytest.mark.parametrize("name", [TOKENIZER_NAME, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer_under_cache_eviction(name, monkeypatch):
    monkeypatch.setattr(token_encoding, "_MAX_REMEMBERED_BYTES", 2000)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    encoder = WordEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join)
            | st.text(),
            min_size=1,
            max_size=5,
        )
    )
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    assert_ids_match()


@pytest.mark.parametrize("count", [0, 1, 64, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.column_stack([np.arange(count) // 2, np.arange(count) % 2]).astype(
        np.uint64
    )
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized).slots(keys)) == list(range(count))
    assert len(serialized) < 200 + count


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 2), np.uint64))


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_round_trip(spark, tmp_path, tokenizer_file, ids_of, end_id):
    rows = make_edge_case_documents()
    store_dir = tmp_path / "a store"
    documents = create_documents_df(
        spark, rows, "shard", "offset", "copy", "digest", "origin"
    )
    store = TokenStore.write(
        documents,
        str(store_dir),
        tokenizer_file,
        end_id=end_id,
        shard_bytes=2**16,
        keys_per_part=20,
    )
    fetched = sorted(records(store.fetch(store.keys())), key=lambda row: row["start"])

    expected = [(row["doc_id"], ids_of(row["text"], end_id)) for row in rows]
    assert sorted_row_reprs(
        (row["doc_id"], row["ids"]) for row in fetched
    ) == sorted_row_reprs(expected)
    assert [row["doc_id"] for row in fetched] == [
        None,
        None,
        *sorted(key for key, _ in expected if key is not None),
    ]
    assert [row["start"] for row in fetched] == [
        0,
        *accumulate(row["n_tokens"] for row in fetched[:-1]),
    ]
    assert [row["copy"] for row in fetched if row["doc_id"] == 103] == [0, 1, 2]

    manifest = store.manifest
    shards = [
        np.fromfile(store_dir / manifest.folder / name, manifest.id_type)
        for name in manifest.shard_files
        if name
    ]
    assert np.concatenate(shards).tolist() == [
        token_id for row in fetched for token_id in row["ids"]
    ]
    with TokenReader(store.uri) as reader:
        assert all(
            reader.get(row["doc_id"], row["copy"]).tolist() == row["ids"]
            for row in fetched
        )
        assert all(reader.get(missing_id) is None for missing_id in range(1000, 1300))


def test_point_lookups_in_large_index_partitions(
    spark, tmp_path, tokenizer_file, ids_of
):
    documents = spark.range(9000).selectExpr("id AS doc_id", "string(id) AS text")
    store = TokenStore.write(documents, str(tmp_path), tokenizer_file, end_id=2)
    lookup_keys_df = create_df(
        spark, "doc_id long", (7,), (7,), (8999,), (9000,), (None,)
    )
    assert collect_sorted_tuples(store.fetch(lookup_keys_df), "doc_id", "ids") == [
        (7, ids_of("7")),
        (7, ids_of("7")),
        (8999, ids_of("8999")),
    ]


def test_shard_numbering_uses_actual_partition_count(
    spark, tmp_path, tokenizer_file, monkeypatch
):
    original_in_order = token_store._in_order
    monkeypatch.setattr(
        token_store,
        "_in_order",
        lambda texts, count: original_in_order(texts, count + 3),
    )
    documents = spark.range(500).selectExpr("id AS doc_id", "'a' AS text")
    store = TokenStore.write(documents, str(tmp_path), tokenizer_file, end_id=2)
    assert collect_sorted_tuples(store.fetch(store.keys()), "doc_id", "start") == [
        (doc_id, 2 * doc_id) for doc_id in range(500)
    ]


def test_empty_store_is_readable_and_not_overwritten(spark, tmp_path, tokenizer_file):
    store = TokenStore.write(
        create_documents_df(spark, []), str(tmp_path), tokenizer_file, end_id=2
    )
    assert (
        records(store.fetch(store.keys()))
        == records(store.fetch(create_df(spark, "doc_id long", (1,))))
        == []
    )
    with pytest.raises(FileExistsError):
        TokenStore.write(
            create_documents_df(spark, [document(1, "a")]),
            str(tmp_path),
            tokenizer_file,
            end_id=2,
        )


def test_job_reports_offsets_and_checksums(spark, small_dir, ids_of):
    encoded = sorted(
        (row["doc_id"], ids_of(row["text"]))
        for row in read_export(small_dir, "documents")
    )
    starts = accumulate((len(ids) for _, ids in encoded), initial=0)
    assert collect_sorted_tuples(
        jobs.token_shards(spark, small_dir), "doc_id", "start", "n_tokens", "ids_crc32"
    ) == [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, ids), start in zip(encoded, starts)
    ]
