import random
from itertools import product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from knotwork.llm import jobs
from knotwork.llm.pigeonhole import (
    BitPartitions,
    allocate_thresholds,
    choose_partition_count,
)
from knotwork.llm.simhash import (
    drop_near_duplicates,
    find_hamming_links,
    find_near_duplicate_groups,
    simhash,
)
from knotwork.plans import skew
from tests.llm.corpus import (
    make_edge_case_documents,
    document,
    create_documents_df,
    generate_text,
    sorted_row_reprs,
)
from tests.support.session import get_query_plan, settings
from tests.support.tables import create_df, read_export, records, collect_sorted_tuples


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 3]), 42)
        for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def components(nodes, edges) -> dict[int, frozenset]:
    groups = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if groups[left] is not groups[right]:
            groups |= dict.fromkeys(merged := groups[left] | groups[right], merged)
    return groups


def reference_components(
    values: set[int], max_distance: int = 3
) -> dict[int, frozenset]:
    return components(
        values,
        (
            pair
            for pair in product(values, values)
            if (pair[0] ^ pair[1]).bit_count() <= max_distance
        ),
    )


def reference_groups(rows: list[dict]) -> list[tuple]:
    fingerprints = [(row["doc_id"], reference_fingerprint(row["text"])) for row in rows]
    groups = reference_components({value for _, value in fingerprints})
    rows_with_id = [
        (doc_id, value) for doc_id, value in fingerprints if doc_id is not None
    ]
    return [
        (
            doc_id,
            fingerprint,
            min(
                (
                    other_id
                    for other_id, value in rows_with_id
                    if value in groups[fingerprint]
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in fingerprints
    ]


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def make_skewed_fingerprints() -> set[int]:
    """Generate random fingerprints, a dense Hamming ball, a long chain, and many that share their low 24 bits."""
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    values = {rng.getrandbits(64) for _ in range(100)}
    values |= {
        centre ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), i % 7))
        for i in range(300)
    }
    values |= {(1 << bits) - 1 for bits in range(0, 65, 3)}
    hot_bucket = [rng.getrandbits(40) << 24 for _ in range(1200)]
    return values | {
        *hot_bucket,
        *(
            value ^ sum(1 << bit for bit in rng.sample(range(64), 3))
            for value in hot_bucket[:200]
        ),
    }


def test_edge_case_rows_match_brute_force(spark):
    rows = make_edge_case_documents()
    documents = create_documents_df(
        spark, rows, "fingerprint", "document", "leader", "first"
    )
    expected = reference_groups(rows)
    actual = collect_sorted_tuples(find_near_duplicate_groups(documents))
    assert sorted_row_reprs(actual) == sorted_row_reprs(
        (doc_id, to_signed_int64(value), group_id)
        for doc_id, value, group_id in expected
    )

    deduplicated_df = drop_near_duplicates(documents)
    groups = reference_components({value for _, value, _ in expected})
    assert deduplicated_df.columns == documents.columns
    representatives = [
        (doc_id, min(groups[reference_fingerprint(text)]))
        for doc_id, text in collect_sorted_tuples(deduplicated_df, "doc_id", "text")
    ]
    assert sorted_row_reprs(representatives) == sorted_row_reprs(
        {(group_id, min(groups[value])) for _, value, group_id in expected}
    )


@pytest.mark.parametrize("broadcast_bytes", [skew.MAX_BROADCAST_BYTES, -1])
def test_texts_are_shuffled_only_if_dropped_keys_exceed_broadcast_limit(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    texts = [generate_text(random.Random(seed), 50) for seed in range(3)]
    rows = [
        (1, texts[0]),
        (1, texts[0]),
        (2, texts[0]),
        (3, texts[1]),
        (None, texts[2]),
        (None, texts[2]),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = drop_near_duplicates(
            create_df(spark, "doc_id long, text string", *rows)
        )
        assert ("SortMergeJoin" in get_query_plan(deduplicated_df)) == (
            broadcast_bytes < 0
        )
        assert sorted_row_reprs(
            collect_sorted_tuples(deduplicated_df)
        ) == sorted_row_reprs([(1, texts[0]), (3, texts[1]), (None, texts[2])])


def test_multi_chunk_texts_match_reference_fingerprints(spark):
    texts = [
        generate_text(random.Random(1), 400_000),
        f"a{' ' * 2**21}b",
        f"a b {'c' * 2**21} d{' ' * 2**21}e",
    ]
    result_df = create_documents_df(
        spark, [document(*row) for row in enumerate(texts)]
    ).select("doc_id", simhash("text"))
    assert collect_sorted_tuples(result_df) == [
        (doc_id, to_signed_int64(reference_fingerprint(text)))
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    ("distance", "partitions"), [(3, None), (3, 2), (3, 6), (0, None), (5, None)]
)
def test_hamming_link_components_match_brute_force(spark, distance, partitions):
    values = make_skewed_fingerprints()
    fingerprints_df = create_df(
        spark, "fingerprint long", *[(to_signed_int64(value),) for value in values]
    )
    links = collect_sorted_tuples(
        find_hamming_links(
            fingerprints_df, distance, partition_count=partitions, lane_rows=100
        )
    )
    actual = components(values, [(low % 2**64, high % 2**64) for low, high in links])
    assert actual == reference_components(values, distance)


def test_correlated_bits_are_grouped_and_skewed_partition_is_skipped(spark):
    rng = random.Random(0)
    correlated_mask = sum(1 << bit for bit in range(0, 64, 4))
    values = [
        to_signed_int64(
            rng.getrandbits(64) & ~correlated_mask | correlated_mask * (i % 2)
        )
        for i in range(4000)
    ]
    bit_partitions = BitPartitions.fit(
        create_df(spark, "fingerprint long", *zip(values)), max_distance=3
    )
    thresholds = bit_partitions.thresholds(np.array(values))
    assert bit_partitions.masks[0] == correlated_mask
    assert (thresholds[0] == -1).all() and (thresholds.sum(axis=0) == 0).all()


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(0).random((4, 5, 30))
    allocations = [units for units in product(range(5), repeat=4) if sum(units) == 4]
    for row, thresholds in enumerate(allocate_thresholds(costs).T):
        assert tuple(thresholds + 1) == min(
            allocations, key=lambda units: costs[range(4), units, row].sum()
        )


def test_partition_count_decreases_as_corpus_grows():
    assert [choose_partition_count(10**power, 3) for power in (5, 8, 11)] == [4, 3, 2]


def test_empty_table(spark):
    assert records(find_near_duplicate_groups(create_documents_df(spark, []))) == []


def test_job_matches_brute_force(spark, small_dir):
    expected = reference_groups(read_export(small_dir, "documents"))
    assert collect_sorted_tuples(jobs.simhash_groups(spark, small_dir)) == sorted(
        (doc_id, f"{value:016x}", group_id) for doc_id, value, group_id in expected
    )
