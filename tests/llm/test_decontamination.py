import hashlib
import re
from collections import defaultdict

import pytest

from knotwork.llm import jobs
from knotwork.llm.decontamination import measure_contamination, drop_contaminated
from knotwork.llm.phrase_index import PhraseIndex, build_postings
from tests.llm.corpus import (
    make_edge_case_documents,
    document,
    create_documents_df,
    sorted_row_reprs,
)
from tests.support.tables import create_df, read_export, records, collect_sorted_tuples

BENCHMARK_SCHEMA = "item_id long, text string"


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_overlap(
    rows: list[dict], items: list[tuple], ngram_size: int = 10
) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            item_ids_by_ngram[words[start : start + ngram_size]].add(item_id)
    overlaps = []
    for row in rows:
        words = split_words(row["text"])
        hit_positions = set()
        matched_item_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    hit_positions |= set(range(start, start + length))
                    matched_item_ids |= item_ids_by_ngram[words[start : start + length]]
        overlaps.append(
            (
                row["doc_id"],
                len(words),
                sorted(hit_positions),
                sorted(matched_item_ids - {None}),
            )
        )
    return overlaps


def make_edge_case_items(rows: list[dict]) -> list[tuple]:
    texts = {row["doc_id"]: row["text"] for row in rows}
    excerpts = [
        (2, texts[2**62].upper()),
        (10, texts[103][:150]),
        (10, texts[103][:150]),
        (9, texts[2**62][:200]),
    ]
    return [
        *excerpts,
        (3, "TWO, words!"),
        (4, "ab " * 30),
        (5, None),
        (6, "..."),
        (7, "école"),
        (None, texts[150]),
    ]


def test_edge_cases_match_reference(spark):
    rows = make_edge_case_documents()
    items = make_edge_case_items(rows)
    documents_df = create_documents_df(
        spark, rows, "term", "position", "digest", "document", "n_words"
    )
    expected = reference_overlap(rows, items)
    overlap_df = measure_contamination(
        documents_df, create_df(spark, BENCHMARK_SCHEMA, *items)
    )
    assert sorted_row_reprs(
        collect_sorted_tuples(
            overlap_df, "doc_id", "n_words", "hit_positions", "item_ids"
        )
    ) == sorted_row_reprs(expected)

    clean_df = drop_contaminated(
        documents_df, create_df(spark, BENCHMARK_SCHEMA, *items)
    )
    assert clean_df.columns == documents_df.columns
    expected_clean = [
        (row["doc_id"], row["text"])
        for row, (_, _, hit_positions, _) in zip(rows, expected)
        if not hit_positions
    ]
    assert 0 < len(expected_clean) < len(rows)
    assert sorted_row_reprs(
        collect_sorted_tuples(clean_df, "doc_id", "text")
    ) == sorted_row_reprs(expected_clean)


@pytest.mark.parametrize(
    ("common", "slop", "near"),
    [("one", 1, [1]), ("one", 2, [1, 2]), ("one two", 2, [1, 2])],
)
def test_stored_index_finds_proximity_matches_regardless_of_rarest_term(
    spark, tmp_path, common, slop, near
):
    texts = [
        "x one two three four",
        "one two x three four",
        "two one three four",
        "one x two three x x four",
        common,
    ]
    documents_df = create_documents_df(
        spark, [document(doc_id, text) for doc_id, text in enumerate(texts)]
    )
    build_postings(documents_df).write.parquet(str(tmp_path / "postings"))
    index = PhraseIndex(spark.read.parquet(str(tmp_path / "postings")))
    overlap_df = measure_contamination(
        documents_df,
        create_df(spark, BENCHMARK_SCHEMA, (8, "One two three four")),
        slop=slop,
        index=index,
    )
    assert collect_sorted_tuples(
        overlap_df, "doc_id", "hit_positions", "item_ids", "near_item_ids"
    ) == [
        (0, [1, 2, 3, 4], [8], []),
        *[
            (doc_id, [], [], [8] if doc_id in near else [])
            for doc_id in range(1, len(texts))
        ],
    ]


def test_empty_tables(spark):
    assert (
        records(
            measure_contamination(
                create_documents_df(spark, []),
                create_df(spark, BENCHMARK_SCHEMA, (1, "a")),
            )
        )
        == []
    )
    overlap_df = measure_contamination(
        create_documents_df(spark, [document(1, "a b")]),
        create_df(spark, BENCHMARK_SCHEMA),
    )
    assert collect_sorted_tuples(overlap_df) == [(1, 2, [], [], [])]


def test_job_matches_reference(spark, small_dir):
    items = [
        (item["item_id"], item["text"]) for item in read_export(small_dir, "benchmark")
    ]
    expected = []
    for doc_id, n_words, hit_positions, item_ids in reference_overlap(
        read_export(small_dir, "documents"), items
    ):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                n_words,
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions),
            )
        )
    assert any(row[-1] for row in expected)
    assert collect_sorted_tuples(
        jobs.benchmark_overlap(spark, small_dir).drop("n_near_items")
    ) == sorted(expected)
