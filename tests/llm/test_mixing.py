from collections import Counter
from fractions import Fraction

import pytest

from knotwork.llm import jobs
from knotwork.llm.mixing import (
    apply_mixture,
    assign_shards,
    plan_mixture,
    allocate_sainte_lague,
)
from knotwork.llm.recipe import assign_cyclic_weights
from tests.llm.corpus import (
    make_edge_case_documents,
    document,
    create_documents_df,
    sorted_row_reprs,
    write_tables,
)
from tests.support.tables import create_df, records, collect_sorted_tuples


def count_words(text: str | None) -> int:
    return len((text or "").encode().split())


def sum_by_key(pairs) -> Counter:
    totals = Counter()
    for key, amount in pairs:
        totals[key] += amount
    return totals


def reference_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights, targets = {
        source: i % 3 + 1 for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        capped = {
            source: 3 * sizes[source]
            for source in uncapped_weights
            if shares[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | shares
        targets, uncapped_weights = targets | capped, {
            source: uncapped_weights[source]
            for source in uncapped_weights
            if source not in capped
        }


def test_sainte_lague_allocates_seats_by_highest_quotient(spark):
    votes = {"a": 53_000, "b": 24_000, "c": 23_000, "d": 24_000, "e": 0, "f": 800}
    seat_totals = [0, 1, 2, 7, 8, 100, 1234]
    quotients = sorted(
        (-Fraction(votes[party], 2 * seat + 1), party)
        for party in votes
        for seat in range(1234)
    )
    expected = [
        Counter(party for _, party in quotients[:total]) for total in seat_totals
    ]
    allocations_df = allocate_sainte_lague(
        create_df(spark, "party string, votes double", *votes.items()), seat_totals
    )
    assert collect_sorted_tuples(allocations_df) == [
        (party, [allocation[party] for allocation in expected]) for party in votes
    ]


def test_job_meets_capped_targets_on_edge_cases(spark, tmp_path):
    rows = [
        *make_edge_case_documents(),
        document(700, "just three words", source="tiny"),
        document(701, " ", source="mute"),
    ]
    mixture_table = jobs.source_mixture(
        spark, write_tables(tmp_path, documents=create_documents_df(spark, rows))
    ).toArrow()
    source_sizes = sum_by_key((row["source"], count_words(row["text"])) for row in rows)
    targets = reference_targets(source_sizes)
    sampled_words = sum_by_key(collect_sorted_tuples(mixture_table, "source", "taken"))
    expected = [
        (row["doc_id"], count_words(row["text"]), source_sizes[row["source"]])
        for row in rows
    ]
    assert sorted_row_reprs(
        collect_sorted_tuples(mixture_table, "doc_id", "size", "source_size")
    ) == sorted_row_reprs(expected)
    assert dict(
        collect_sorted_tuples(mixture_table, "source", "target")
    ) == pytest.approx(targets)
    assert (targets["tiny"], targets["mute"]) == (9, 0)
    assert sampled_words == pytest.approx(targets, rel=0.01)
    assert all(
        0 <= n_words <= 3 * size
        for n_words, size in collect_sorted_tuples(mixture_table, "taken", "size")
    )


def test_shards_meet_quotas_and_mixed_corpus_matches_plan(spark):
    documents_df = create_documents_df(
        spark,
        make_edge_case_documents(),
        "size",
        "taken",
        "left",
        "stratum",
        "document",
    )
    weights_df = create_df(
        spark,
        "source string, weight double",
        ("web", 3.0),
        ("long", 2.0),
        (None, 0.5),
        ("é", 0.0),
    )
    mixture = plan_mixture(documents_df, weights_df, budget_share=0.8, shard_count=5)
    planned_rows = records(mixture.documents)
    allocated_words = sum_by_key(
        ((row["source"], p["shard"]), p["end"] - p["start"])
        for row in planned_rows
        for p in row["pieces"]
    )
    quotas = {
        (source, shard): blocks
        for source, shard, blocks in collect_sorted_tuples(mixture.quotas)
        if blocks
    }
    assert mixture.block_words == 2048 and {source for source, _ in quotas} == {
        "web",
        "long",
        None,
    }
    assert {
        key: -(-n_words // mixture.block_words)
        for key, n_words in allocated_words.items()
    } == quotas
    blocks_per_shard = sum_by_key(
        (shard, blocks) for (_, shard), blocks in quotas.items()
    ).values()
    assert max(blocks_per_shard) - min(blocks_per_shard) <= 1

    mixed_df = apply_mixture(documents_df, mixture)
    assert mixed_df.columns == documents_df.columns
    assert set(collect_sorted_tuples(mixed_df)) <= set(
        collect_sorted_tuples(documents_df)
    )
    copy_counts = Counter(
        (doc_id, count_words(text))
        for doc_id, text in collect_sorted_tuples(mixed_df, "doc_id", "text")
    )
    sampled_words = +sum_by_key(
        ((row["doc_id"], row["size"]), row["taken"]) for row in planned_rows
    )
    assert copy_counts == +Counter(
        {key: int(n_words / key[1] + 0.5) for key, n_words in sampled_words.items()}
    )

    repartitioned_mixture = plan_mixture(
        documents_df.repartition(5, "text"), weights_df, budget_share=0.8, shard_count=5
    )
    assert sorted_row_reprs(
        records(repartitioned_mixture.documents)
    ) == sorted_row_reprs(planned_rows)
    reseeded_mixture = plan_mixture(
        documents_df, weights_df, budget_share=0.8, shard_count=5, seed=1
    )
    assert sorted_row_reprs(records(reseeded_mixture.documents)) != sorted_row_reprs(
        planned_rows
    )


def test_block_sampling_matches_reference_and_tiny_source_gets_one_partial_block(spark):
    rows = [document(i, "w " * (i % 37), source="ab"[i % 3 == 0]) for i in range(900)]
    documents_df = create_documents_df(
        spark, [*rows, document(900, "just three words", source="tiny")]
    )
    mixture = plan_mixture(
        documents_df, assign_cyclic_weights(documents_df), block_words=64
    )
    planned_rows = collect_sorted_tuples(
        mixture.documents.selectExpr(
            "source", "xxhash64(0, document)", "doc_id", "size", "taken"
        )
    )
    targets = reference_targets(
        sum_by_key((source, size) for source, *_, size, _ in planned_rows)
    )
    total_blocks = round(sum(targets.values()) / 64)
    quotients = sorted(
        (-targets[source] / (2 * block + 1), source)
        for source in targets
        for block in range(total_blocks)
    )
    blocks_per_source = Counter(source for _, source in quotients[:total_blocks])
    expected = Counter({900: 9})
    for source in "ab":
        word_doc_ids = [
            doc_id
            for row_source, _, doc_id, size, _ in planned_rows
            if row_source == source
            for _ in range(size)
        ]
        expected.update((word_doc_ids * 3)[: 64 * blocks_per_source[source]])
    assert {
        doc_id: sampled_words
        for _, _, doc_id, _, sampled_words in planned_rows
        if sampled_words
    } == expected
    assert sum_by_key(
        collect_sorted_tuples(mixture.quotas, "source", "blocks")
    ) == blocks_per_source + Counter(tiny=1)
    assert mixture.block_words == 64


def test_assign_shards_preserves_rows_and_stratifies_by_source(spark):
    rows = [
        document(i % 500, "w " * 8, source="ab"[i % 4 == 0]) for i in range(800)
    ] + [document(None, None)]
    documents_df = create_documents_df(spark, rows, "place", "copy")
    sharded_table = assign_shards(documents_df, shard_count=4, block_words=16).toArrow()
    assert collect_sorted_tuples(
        sharded_table, "doc_id", "text", "copy"
    ) == collect_sorted_tuples(documents_df, "doc_id", "text", "copy")
    row_counts = Counter(collect_sorted_tuples(sharded_table, "source", "shard"))
    assert [row_counts[source, shard] for source in "ab" for shard in range(4)] == [
        150
    ] * 4 + [50] * 4
    assert len(set(collect_sorted_tuples(sharded_table, "shard", "place"))) == len(rows)


@pytest.mark.parametrize("rows", [[], [document(1, None)]])
def test_empty_table_and_null_text(spark, rows):
    documents_df = create_documents_df(spark, rows)
    mixture = plan_mixture(documents_df, assign_cyclic_weights(documents_df))
    assert collect_sorted_tuples(mixture.documents, "size", "target", "taken") == [
        (0, 0.0, 0)
    ] * len(rows)
    assert records(apply_mixture(documents_df, mixture)) == []
