"""Vote counts stay exact when votes are packed into messages for the shuffle."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from knotwork.operators import votes
from tests.support.tables import create_df, collect_sorted_tuples


def test_selects_most_voted_label_and_breaks_ties_by_smallest_label(spark):
    rng = np.random.default_rng(0)
    nodes = rng.integers(-200, 200, 4000).clip(0) * 2**40
    labels = rng.integers(1, 30, 4000) * 2**33
    rows = list(
        zip(
            nodes.tolist(),
            labels.tolist(),
            rng.choice([None, 1], 4000),
            rng.choice([1, 2**35], 4000),
        )
    )
    tallies = defaultdict(lambda: (Counter(), Counter()))
    for node, label, *vote_counts in rows:
        for tally, count in zip(tallies[node], vote_counts):
            tally[label] += count or 0
    expected = [
        (
            node,
            *[
                min((-count, label) for label, count in tally.items())[1]
                for tally in node_tallies
            ],
        )
        for node, node_tallies in sorted(tallies.items())
    ]

    votes_df = create_df(
        spark, "node long, label long, plain long, damped long", *rows
    ).repartition(3)
    salt_count = F.when(F.col("node") == 0, 7).otherwise(1)
    assert (
        collect_sorted_tuples(
            votes.select_winning_labels(votes_df, ["plain", "damped"], 5, salt_count)
        )
        == expected
    )


def test_messages_use_under_five_bytes_per_vote(monkeypatch):
    monkeypatch.setattr(votes, "BALLOTS_AT_ONCE", 40_000)
    nodes, labels = np.random.default_rng(0).integers(1, 10**6, (2, 100_000))
    ones = np.ones_like(nodes)
    votes_table = pa.table(
        [nodes % 4, nodes, labels, ones, ones * 10**6],
        ["part", "node", "label", "plain", "damped"],
    )
    messages = pa.Table.from_batches(
        votes._build_messages(votes_table.to_batches(10_000))
    )
    assert len(messages) == 3 * 4 and messages.nbytes < 5 * len(votes_table)
    assert sum(
        votes._unpack_tallies(**message)[3].sum() for message in messages.to_pylist()
    ) == len(votes_table)
