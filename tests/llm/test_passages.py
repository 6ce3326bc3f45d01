import hashlib
import random
import re
from os.path import commonprefix

import numpy as np
import pyarrow.compute as pc
import pytest
from hypothesis import given
from hypothesis import strategies as st

from knotwork.llm import jobs, parcels
from knotwork.llm.passages import (
    AnchorCountQuery,
    DuplicateWindowQuery,
    remove_repeated_passages,
)
from knotwork.llm.suffix_array import longest_previous_factors, sort_suffixes
from tests.llm.corpus import (
    make_edge_case_documents,
    document,
    create_documents_df,
    sorted_row_reprs,
)
from tests.support.session import get_query_plan
from tests.support.tables import read_export, records, collect_sorted_tuples


def reference_remove_passages(rows: list[dict], min_bytes: int) -> list[dict]:
    texts = [(row["doc_id"], (row["text"] or "").encode()) for row in rows]
    min_doc_id_by_window = {}
    for doc_id, text in sorted(
        (pair for pair in texts if pair[0] is not None), reverse=True
    ):
        min_doc_id_by_window.update(
            (text[start : start + min_bytes], doc_id)
            for start in range(len(text) - min_bytes + 1)
        )
    deduplicated_rows = []
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - min_bytes + 1 if doc_id is not None else 0):
            if min_doc_id_by_window[text[start : start + min_bytes]] < doc_id:
                duplicate_mask[start : start + min_bytes] = b"\1" * min_bytes
        removed_spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", duplicate_mask)
        ]
        retained_text = b"".join(
            text[run.start() : run.end()] for run in re.finditer(b"\0+", duplicate_mask)
        )
        deduplicated_rows.append(
            {
                "doc_id": doc_id,
                "n_bytes": len(text),
                "removed": removed_spans,
                "kept": retained_text,
            }
        )
    return deduplicated_rows


@given(
    st.lists(st.sampled_from(b"\0a\xff"), max_size=120).map(bytes),
    st.integers(1, 20),
    st.integers(1, 9),
)
def test_suffix_order_and_longest_previous_factors_match_brute_force(
    text, depth, starts_per_position
):
    starts = np.arange(max(len(text) - depth + 1, 0))
    prefixes = [text[start : start + depth] for start in starts]
    positions = starts // starts_per_position
    order, lcp_lengths = sort_suffixes(np.frombuffer(text, np.uint8), starts, depth)
    sorted_prefixes = [prefixes[index] for index in order]
    assert sorted_prefixes == sorted(prefixes)
    assert lcp_lengths.tolist() == [
        len(commonprefix(pair))
        for pair in zip([b"", *sorted_prefixes], sorted_prefixes)
    ]
    assert longest_previous_factors(
        np.frombuffer(text, np.uint8), starts, positions, depth
    ).tolist() == [
        max(
            (
                len(commonprefix([prefix, other]))
                for other, other_position in zip(prefixes, positions)
                if other_position < position
            ),
            default=0,
        )
        for prefix, position in zip(prefixes, positions)
    ]


def test_keeps_first_occurrence_and_respects_document_boundaries(spark):
    rows = [
        document(1, "abcdef"),
        document(2, "xxbcdefxabcd"),
        document(3, "efxx"),
        document(4, "qrstqrst"),
    ]
    deduplicated_df = remove_repeated_passages(
        create_documents_df(spark, rows), min_bytes=4
    )
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "kept") == [
        (1, b"abcdef"),
        (2, b"xxx"),
        (3, b"efxx"),
        (4, b"qrstqrst"),
    ]


@pytest.mark.parametrize("block_bytes", [2**22, 2**15])
def test_edge_cases_match_reference(spark, block_bytes):
    rows = make_edge_case_documents()
    documents_df = create_documents_df(
        spark, rows, "block", "content", "kept", "address"
    )
    deduplicated_df = remove_repeated_passages(documents_df, block_bytes=block_bytes)
    assert sorted_row_reprs(records(deduplicated_df)) == sorted_row_reprs(
        reference_remove_passages(rows, 50)
    )


@pytest.mark.parametrize("size", [2, 13, 50, 90])
def test_hot_anchors_match_reference(spark, size):
    rng = random.Random(size)
    fragments = [
        "ab",
        "a" * 30,
        "the same long stretch of text, again and again",
        "b",
        "ba" * 20,
    ]
    rows = [
        document(
            rng.randrange(60), "".join(rng.choices(fragments, k=rng.randrange(14)))
        )
        for _ in range(90)
    ]
    deduplicated_df = remove_repeated_passages(
        create_documents_df(spark, rows), min_bytes=size, block_bytes=4096
    )
    assert sorted_row_reprs(records(deduplicated_df)) == sorted_row_reprs(
        reference_remove_passages(rows, size)
    )


@pytest.mark.parametrize("max_fan_out", [parcels.MAX_FAN_OUT, 3])
@pytest.mark.parametrize("rows", [[], [document(1, None)]])
def test_empty_table_and_null_text(spark, rows, max_fan_out):
    deduplicated_df = remove_repeated_passages(
        create_documents_df(spark, rows), max_fan_out=max_fan_out
    )
    assert records(deduplicated_df) == reference_remove_passages(rows, 50)


@pytest.mark.parametrize(("size", "max_fan_out"), [(50, 8), (13, 3)])
def test_multi_hop_routing_matches_reference(spark, size, max_fan_out):
    rng = random.Random(size)
    fragments = [
        "ab",
        "a" * 30,
        "the same long stretch of text, again and again",
        "b",
        "ba" * 20,
    ]
    rows = [
        document(
            rng.randrange(60), "".join(rng.choices(fragments, k=rng.randrange(14)))
        )
        for _ in range(90)
    ]
    rows += make_edge_case_documents()
    documents_df = create_documents_df(spark, rows)
    deduplicated_df = remove_repeated_passages(
        documents_df, min_bytes=size, block_bytes=2**14, max_fan_out=max_fan_out
    )
    assert sorted_row_reprs(records(deduplicated_df)) == sorted_row_reprs(
        reference_remove_passages(rows, size)
    )


def test_passage_in_every_document_does_not_skew_shuffle_groups(spark, monkeypatch):
    rng = random.Random(0)
    shuffle_inputs = []
    dataframe_cls = type(spark.range(0))
    passage = rng.randbytes(150).hex()
    rows = [
        document(doc_id, passage + rng.randbytes(10).hex()) for doc_id in range(300)
    ]

    def spy_group_by(df, *keys, original_group_by=dataframe_cls.groupBy):
        if keys == ("address",):
            shuffle_inputs.append(df)
        return original_group_by(df, *keys)

    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 64)
    monkeypatch.setattr(dataframe_cls, "groupBy", spy_group_by)
    deduplicated_df = remove_repeated_passages(
        create_documents_df(spark, rows).coalesce(2), max_fan_out=8
    )
    assert sorted_row_reprs(records(deduplicated_df)) == sorted_row_reprs(
        reference_remove_passages(rows, 50)
    )
    assert (
        get_query_plan(deduplicated_df)
        .partition("== Initial Plan ==")[0]
        .count("ReusedExchange")
        >= 4
    )

    # Each query type groups messages by address five times; the second grouping is at the target buckets.
    for messages_df, query_dtype in zip(
        shuffle_inputs[1::5],
        [AnchorCountQuery.question, DuplicateWindowQuery(50).question],
        strict=True,
    ):
        bucket_messages = messages_df.toArrow()
        assert (
            max(pc.value_counts(bucket_messages["address"]).field("counts").to_pylist())
            <= 8
        )
        queries = parcels.unpack_messages(bucket_messages, query_dtype)
        query_keys = queries["content" if "content" in query_dtype.names else "anchor"]
        assert np.unique(query_keys, axis=0, return_counts=True)[1].max() == 8


def test_merged_counts_distinguish_duplicates_from_hot_anchors():
    count_query = AnchorCountQuery(crowd=10)
    anchors, segments, digests = np.array(
        [*[(1, 1, 7)] * 6, *[(2, 1, i) for i in range(6)], *[(3, 6, 7)] * 2]
    ).T
    merged = count_query.merge(
        parcels.build_records(
            count_query.question, anchor=anchors, segments=segments, digest=digests
        )
    )
    assert count_query.answer(merged)[1].tolist() == [(1, False), (2, False), (3, True)]
    assert (
        count_query.answer(np.tile(merged, 2))[1].tolist()
        == [(1, False), (2, True), (3, True)] * 2
    )


def test_window_query_merge_is_order_independent():
    window_query = DuplicateWindowQuery(4)
    rng = np.random.default_rng(0)
    keys = rng.integers(5, size=60)
    fields = dict(
        anchor=keys,
        sender=np.arange(60) % 7,
        start=np.arange(60),
        doc_id=rng.integers(3, size=60),
    )
    queries = parcels.build_records(
        window_query.question, **fields, windows=np.ones(60), content=keys[:, None]
    )
    merged = window_query.merge(queries)
    assert (
        len(merged) == 5
        and merged.tobytes() == window_query.merge(rng.permutation(queries)).tobytes()
    )


def test_job_reports_removed_passages_and_scans_input_once(spark, small_dir):
    report_df = jobs.repeated_passages(spark, small_dir)
    assert collect_sorted_tuples(report_df) == sorted(
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_text),
            len(removed_spans),
            hashlib.sha256(retained_text).hexdigest(),
        )
        for doc_id, n_bytes, removed_spans, retained_text in map(
            dict.values,
            reference_remove_passages(read_export(small_dir, "documents"), 50),
        )
    )
    assert (
        get_query_plan(report_df)
        .partition("== Initial Plan ==")[0]
        .count("Scan parquet")
        == 1
    )
