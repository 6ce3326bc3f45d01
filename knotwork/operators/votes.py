"""Aggregate label votes per node while shuffling only a few bytes per vote."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BALLOTS_AT_ONCE = 2**20
_KEYS = ("part", "node", "label")
_MESSAGE_SCHEMA = "part long, size long, tallies binary"


def select_winning_labels(
    votes: DataFrame, vote_cols: Sequence[str], part_count: int, salt_count: Column
) -> DataFrame:
    """Return the `label` with the most votes for each `node` and vote column. Ties go to the smallest label.

    Each input row has a `node`, a `label` and an integer count in each of `vote_cols`, with null treated as zero.
    Nodes are hashed into `part_count` partitions, and hubs are salted by label into `salt_count` groups so that no
    task aggregates an entire hub. Each task pre-aggregates its votes and sends them to each partition as a compressed
    message instead of individual rows.
    """
    part = F.pmod(
        F.xxhash64("node", F.pmod(F.xxhash64("label"), salt_count)), F.lit(part_count)
    )
    counts = [
        F.coalesce(column, F.lit(0)).cast("long").alias(column) for column in vote_cols
    ]
    winner_schema = ", ".join(
        ["node long", *(f"{column} long, {column}_votes long" for column in vote_cols)]
    )

    def select_partition_winners(messages: pa.Table) -> pa.Table:
        _, nodes, labels, *totals = _sum_votes(
            np.hstack([_unpack_tallies(**message) for message in messages.to_pylist()])
        )
        starts = _find_run_starts(nodes[None])
        result = {"node": nodes[starts]}
        for column, total in zip(vote_cols, totals):
            max_votes = np.maximum.reduceat(total, starts)
            max_idx = np.flatnonzero(
                total == max_votes.repeat(np.diff(starts, append=len(nodes)))
            )
            result |= {
                column: labels[max_idx[np.searchsorted(max_idx, starts)]],
                f"{column}_votes": max_votes,
            }
        return pa.table(result)

    messages = votes.select(part.alias("part"), "node", "label", *counts).mapInArrow(
        _build_messages, _MESSAGE_SCHEMA
    )
    winners = [
        F.max_by(column, F.struct(f"{column}_votes", -F.col(column))).alias(column)
        for column in vote_cols
    ]
    return (
        messages.groupBy("part")
        .applyInArrow(select_partition_winners, winner_schema)
        .groupBy("node")
        .agg(*winners)
    )


def _build_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for votes in _stack_batches(batches):
        tallies = _sum_votes(votes)
        yield pa.RecordBatch.from_pylist(
            list(
                map(
                    _pack_tallies, np.hsplit(tallies, _find_run_starts(tallies[:1])[1:])
                )
            )
        )


def _stack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Buffer batches into matrices of shape (columns, records), with about `BALLOTS_AT_ONCE` records each."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(
            np.array([column.to_numpy() for column in batch.columns], np.int64)
        )
        row_count += batch.num_rows
        if row_count >= BALLOTS_AT_ONCE:
            yield np.hstack(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield np.hstack(buffer)


def _sum_votes(votes: np.ndarray) -> np.ndarray:
    """Sum votes by `(part, node, label)` and return the totals sorted by that key."""
    keys, counts = np.vsplit(
        votes[:, np.lexsort(votes[: len(_KEYS)][::-1])], [len(_KEYS)]
    )
    starts = _find_run_starts(keys)
    return np.vstack([keys[:, starts], np.add.reduceat(counts, starts, axis=1)])


def _find_run_starts(keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))


def _pack_tallies(tallies: np.ndarray) -> dict:
    """Serialize and compress one partition's tallies.

    Nodes are delta-encoded to keep values small, and bytes are grouped by significance to improve compression.
    """
    values = np.ascontiguousarray(
        np.vstack([np.diff(tallies[1], prepend=0), tallies[2:]]), "<i8"
    )
    byte_planes = (
        values.view(np.uint8)
        .reshape(len(values), -1, values.itemsize)
        .transpose(0, 2, 1)
        .tobytes()
    )
    return {
        "part": tallies[0, 0],
        "size": values.shape[1],
        "tallies": pa.compress(byte_planes, "zstd", asbytes=True),
    }


def _unpack_tallies(part: int, size: int, tallies: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.input_stream(pa.py_buffer(tallies), "zstd").read(), np.uint8
    ).reshape(-1, 8, size)
    node_deltas, *labels_and_counts = np.ascontiguousarray(
        byte_planes.transpose(0, 2, 1)
    ).view("<i8")[:, :, 0]
    return np.vstack([np.full(size, part), node_deltas.cumsum(), *labels_and_counts])
