import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from knotwork.functions.chance import hash_uniform
from knotwork.llm import jobs
from knotwork.llm.columns import nulls_last_key
from knotwork.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    make_edge_case_documents,
    create_documents_df,
    sorted_row_reprs,
    write_tables,
)
from tests.support.tables import records, collect_sorted_tuples


def assert_shards_balanced_and_contiguous(
    assignments: list[tuple], shard_count: int
) -> None:
    sizes = [
        sum(shard == shard_id for shard, _ in assignments)
        for shard_id in range(shard_count)
    ]
    assert max(sizes) - min(sizes) <= 1
    assert assignments == [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]


def test_assignments_match_sort_based_reference(spark):
    df = spark.range(1003).selectExpr(
        "id AS doc_id", "string(int(sqrt(id % 90))) AS source"
    )
    ordering_cols = (
        F.xxhash64(F.lit(7), "doc_id"),
        "doc_id",
        hash_uniform(F.lit(7), nulls_last_key(F.col("source"))),
    )
    shuffled = collect_sorted_tuples(df.select("source", *ordering_cols))
    fractional_ranks = []
    for source, size in Counter(source for source, *_ in shuffled).items():
        source_rows = [row for row in shuffled if row[0] == source]
        fractional_ranks += [
            ((rank + offset) / size, source, doc_id)
            for rank, (*_, doc_id, offset) in enumerate(source_rows)
        ]
    expected, shard_sizes = {}, Counter()
    for position, (*_, doc_id) in enumerate(sorted(fractional_ranks)):
        shard = position * 8 // len(fractional_ranks)
        expected[doc_id] = (shard, shard_sizes[shard])
        shard_sizes[shard] += 1
    assignments = collect_sorted_tuples(
        assign_shards(df, 8, seed=7), "doc_id", "shard", "slot"
    )
    assert {doc_id: (shard, slot) for doc_id, shard, slot in assignments} == expected


def test_shards_and_half_shards_preserve_source_proportions(spark):
    source = "CASE WHEN id < 3000 THEN 'hot' WHEN id < 4600 THEN NULL WHEN id < 4760 THEN 'small' ELSE 'other' END"
    df = spark.range(6003).selectExpr("id AS doc_id", f"{source} AS source")
    assignments = assign_shards(df, 8).toArrow()
    assert_shards_balanced_and_contiguous(
        collect_sorted_tuples(assignments, "shard", "slot"), 8
    )
    source_counts = Counter(assignments["source"].to_pylist())
    half_shard_counts = Counter(
        (row["source"], row["shard"], row["slot"] < 375) for row in records(assignments)
    )
    assert len(half_shard_counts) == 16 * len(source_counts)
    assert all(
        abs(count - source_counts[source] / 16) < 3
        for (source, *_), count in half_shard_counts.items()
    )
    first_shard_doc_ids = [
        row["doc_id"]
        for row in records(assignments)
        if (row["shard"], row["source"]) == (0, "hot")
    ]
    assert 1300 < sum(first_shard_doc_ids) / len(first_shard_doc_ids) < 1700


def test_edge_case_rows_are_preserved_and_assigned_deterministically(spark):
    documents = create_documents_df(
        spark, make_edge_case_documents(), "Shard", "rank", "stratum", "draw", "row_no"
    )
    assignments = assign_shards(documents, 8).toArrow()
    assert_shards_balanced_and_contiguous(
        collect_sorted_tuples(assignments, "shard", "slot"), 8
    )
    assert sorted_row_reprs(
        records(assignments.drop(["shard", "slot"]))
    ) == sorted_row_reprs(records(documents.drop("Shard")))
    assert collect_sorted_tuples(
        assign_shards(documents.repartition(5, "text"), 8)
    ) == collect_sorted_tuples(assignments)
    assert collect_sorted_tuples(
        assign_shards(documents, 8, seed=1)
    ) != collect_sorted_tuples(assignments)


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, count):
    assignments = collect_sorted_tuples(
        assign_shards(
            create_documents_df(spark, make_edge_case_documents()[:count]), 8
        ),
        "shard",
        "slot",
    )
    assert len(assignments) == count
    assert_shards_balanced_and_contiguous(assignments, 8)


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    df = spark.range(100).selectExpr("id AS doc_id", "id % 3 AS source")
    write_shards(assign_shards(df, 4), str(tmp_path / "out"))
    files = sorted((tmp_path / "out" / "shard=2").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(25))


def test_job_reports_size_and_checksum_of_every_document(spark, tmp_path):
    rows = make_edge_case_documents()
    input_dir = write_tables(
        tmp_path, documents=create_documents_df(spark, rows, "size")
    )
    report = jobs.stratified_shards(spark, input_dir).toArrow()
    contents = [(row["doc_id"], (row["text"] or "").encode()) for row in rows]
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content), "rows", None)
        for doc_id, content in contents
    ]
    assert sorted_row_reprs(
        collect_sorted_tuples(
            report, "doc_id", "size", "text_crc32", "law", "grown_shard"
        )
    ) == sorted_row_reprs(expected)
    assert_shards_balanced_and_contiguous(
        collect_sorted_tuples(report, "shard", "slot"), 8
    )
