"""A graph partitioned into cached blocks that exchange the values of many concurrent searches by message passing."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.plans.frames import choose_partition_count
from knotwork.plans.scratch import materialize, release

BLOCK_ARCS = 2**19
_MESSAGE_DDL = (
    "block int, lot long, kind string, ids binary, numbers binary, codes binary"
)
_MESSAGE_TYPES = (
    pa.int32(),
    pa.int64(),
    pa.string(),
    pa.binary(),
    pa.binary(),
    pa.binary(),
)
_MESSAGE_SCHEMA = pa.schema(
    zip((column.split()[0] for column in _MESSAGE_DDL.split(", ")), _MESSAGE_TYPES)
)
_LENGTH_BYTES = 8


class SearchMatrix(NamedTuple):
    """A matrix of `cells` with one row per entry of `ids` (sorted ascending) and one column per search in a batch."""

    ids: np.ndarray
    cells: np.ndarray

    def without_empty_lines(self) -> Self:
        """Return the matrix without its all-zero rows."""
        is_nonzero = self.cells.any(axis=1)
        return self._make([self.ids[is_nonzero], self.cells[is_nonzero]])

    def parcel(self, block: int, kind: str) -> dict:
        """Serialize the matrix losslessly as a message to `block`, dictionary-encoding its low-cardinality cells."""
        encoded = pa.array(self.cells.ravel()).dictionary_encode()
        dictionary = encoded.dictionary.to_numpy()
        codes = encoded.indices.to_numpy().astype(np.min_scalar_type(len(dictionary)))
        arrays = {
            "ids": np.diff(self.ids, prepend=0),
            "numbers": dictionary,
            "codes": codes,
        }
        return {"block": block, "kind": kind} | {
            name: _compress_array(array) for name, array in arrays.items()
        }

    @classmethod
    def of(cls, message: dict) -> Self:
        """Deserialize a matrix from a message."""
        ids = _decompress_array(message["ids"], np.int64).cumsum()
        dictionary = _decompress_array(message["numbers"], np.float64)
        codes = _decompress_array(message["codes"], np.min_scalar_type(len(dictionary)))
        return cls(ids, dictionary.take(codes).reshape(len(ids), -1))


class Block(NamedTuple):
    """One task's graph partition: the slots its nodes receive neighbour values in, and their outgoing routes."""

    number: int
    slots: np.ndarray
    arc_nodes: np.ndarray
    arc_slots: np.ndarray
    arc_answers: np.ndarray
    route_nodes: np.ndarray
    route_slots: np.ndarray
    route_blocks: np.ndarray
    hub_routes: np.ndarray

    def send(
        self, matrix: SearchMatrix, kind: str, answering: Sequence[dict] | None = None
    ) -> Iterator[dict]:
        """Yield messages that deliver each matrix row once to every block in which its node has a neighbour.

        When replying to the messages in `answering`, a row only needs to reach the blocks of the sending neighbours.
        """
        is_active = np.isin(self.route_nodes, matrix.ids)
        if answering is not None:
            reply_routes = self.arc_answers[
                self._lines(answering)[1][self.arc_slots] > 0
            ]
            is_active &= (
                np.bincount(
                    np.append(reply_routes[reply_routes >= 0], self.hub_routes),
                    minlength=len(is_active),
                )
                > 0
            )
        active_routes = np.flatnonzero(is_active)
        row_indices = np.searchsorted(matrix.ids, self.route_nodes[active_routes])
        slots = self.route_slots[active_routes]
        blocks = self.route_blocks[active_routes]
        for start, end in pairwise(
            [*_find_run_starts(2 * blocks + (slots < 0)), len(active_routes)]
        ):
            ids = slots[start:end]
            cells = matrix.cells[row_indices[start:end]]
            if ids[0] < 0:
                slot_starts = _find_run_starts(ids)
                ids = ids[slot_starts]
                cells = np.add.reduceat(cells, slot_starts)
            yield SearchMatrix(ids, cells).parcel(int(blocks[start]), kind)

    def receive(self, messages: Sequence[dict]) -> tuple[np.ndarray, np.ndarray]:
        """Return the received cells and each arc's row index. Arcs that received nothing map to the all-zero row 0."""
        slot_indices, row_indices = self._lines(messages)
        cells = None
        for indices, matrix in zip(slot_indices, map(SearchMatrix.of, messages)):
            if cells is None:
                cells = np.zeros((row_indices.max() + 1, matrix.cells.shape[1]))
            cells[row_indices[indices]] = (
                cells[row_indices[indices]] + matrix.cells
                if matrix.ids[0] < 0
                else matrix.cells
            )
        return cells, row_indices[self.arc_slots]

    def _lines(self, messages: Sequence[dict]) -> tuple[list[np.ndarray], np.ndarray]:
        """Return each message's slot indices, and each slot's 1-based row index (0 if it received nothing)."""
        slot_indices = [
            np.searchsorted(
                self.slots, _decompress_array(message["ids"], np.int64).cumsum()
            )
            for message in messages
        ]
        is_received = np.zeros(len(self.slots), bool)
        for indices in slot_indices:
            is_received[indices] = True
        return slot_indices, is_received * is_received.cumsum(dtype=np.int32)

    def turns(self, arcs: np.ndarray) -> tuple[np.ndarray, Iterator[np.ndarray]]:
        """Return the nodes of `arcs` by descending arc count, and rounds holding their first, second, ... arcs.

        `arcs` must be ascending. A round of n arcs maps to the first n nodes, so summing it needs no scatter-add.
        """
        nodes = self.arc_nodes[arcs]
        starts = _find_run_starts(nodes)
        counts = np.diff(starts, append=len(nodes))
        starts = starts[np.argsort(-counts, kind="stable")]
        round_sizes = len(counts) - np.bincount(counts).cumsum()[:-1]
        return nodes[starts], (
            arcs[starts[:size] + offset] for offset, size in enumerate(round_sizes)
        )


class LinkBlocks:
    """Context manager that packs and caches symmetric arcs `(node, other, slot, rank, from_hub)` by block.

    `other` receives values from `node` in `slot`, and processes its slots in `rank` order. A slot is the node's number
    or, if `other` is a hub, a negative number shared by several neighbours. Shared slots are summed before sending,
    so a hub with few of them costs no more than any other node. `from_hub` indicates whether `node` is a hub.
    """

    def __init__(self, arcs: DataFrame, arc_count: int):
        num_partitions = choose_partition_count(arcs.sparkSession, arc_count)
        self.count = num_partitions * max(
            1, math.ceil(arc_count / (num_partitions * BLOCK_ARCS))
        )
        src_block = self.block_of("node").alias("block")
        dst_block = self.block_of("other")
        origin = (
            F.when(F.col("from_hub") | (F.col("slot") < 0), -1)
            .otherwise(self.block_of("node"))
            .alias("origin")
        )
        incoming = arcs.select(
            dst_block.alias("block"), "other", "slot", "rank", origin
        ).distinct()
        routes = arcs.select(
            src_block, "node", "slot", dst_block.alias("to_block")
        ).distinct()
        incoming, routes = (
            df.repartitionById(self.count, "block").groupBy("block")
            for df in (incoming, routes)
        )
        self._stored = materialize(
            incoming.cogroup(routes).applyInArrow(
                _pack_block, "block int, parts array<binary>"
            )
        )
        self._cached = self._stored.repartitionById(self.count, "block").persist()

    def __enter__(self) -> Self:
        # Spark only uses a cached DataFrame's partitioning once the cache is populated.
        self._cached.count()
        return self

    def __exit__(self, *_: object) -> None:
        self._cached.unpersist()
        release(self._stored)

    def block_of(self, node: str) -> Column:
        """Return the ID of the block that a node hashes to."""
        return F.pmod(F.xxhash64(node), F.lit(self.count)).cast("int")

    def step(
        self, rows: DataFrame, func: Callable[[Block, list[dict]], Iterator[dict]]
    ) -> DataFrame:
        """Apply `func` per `block` and batch (`lot`) and return the messages it emits. Only `rows` is shuffled."""

        def process_batches(packed: pa.Table, incoming: pa.Table) -> pa.Table:
            batches = defaultdict(list)
            for row in incoming.to_pylist():
                batches[row["lot"]].append(row)
            block = _unpack_block(**packed.to_pylist()[0]) if batches else None
            outgoing = [
                message | {"lot": batch_id}
                for batch_id, batch in batches.items()
                for message in func(block, batch)
            ]
            return pa.Table.from_pylist(outgoing, _MESSAGE_SCHEMA)

        partitioned = rows.repartitionById(self.count, "block")
        return (
            self._cached.groupBy("block")
            .cogroup(partitioned.groupBy("block"))
            .applyInArrow(process_batches, _MESSAGE_DDL)
        )


def _pack_block(key: tuple, heard: pa.Table, routes: pa.Table) -> pa.Table:
    heard = heard.sort_by(
        [(column, "ascending") for column in ("other", "rank", "slot")]
    )
    routes = routes.sort_by(
        [(column, "ascending") for column in ("to_block", "slot", "node")]
    )
    arc_nodes, incoming_slots, origins = (
        heard[column].to_numpy() for column in ("other", "slot", "origin")
    )
    nodes, route_slots, blocks = (
        routes[column].to_numpy().astype(np.int64)
        for column in ("node", "slot", "to_block")
    )
    slots, arc_slots = np.unique(incoming_slots, return_inverse=True)

    # An arc between two non-hub nodes has exactly one reply route. Routes from or to a hub are always used.
    direct_routes = np.flatnonzero(route_slots >= 0)
    stride = nodes.max() + 1
    is_non_hub = origins >= 0
    reply_routes = np.full(len(arc_nodes), -1)
    reply_keys = origins[is_non_hub] * np.int64(stride) + arc_nodes[is_non_hub]
    reply_routes[is_non_hub] = direct_routes[
        np.searchsorted(
            blocks[direct_routes] * stride + nodes[direct_routes], reply_keys
        )
    ]
    hub_routes = np.flatnonzero(
        (route_slots < 0) | np.isin(nodes, arc_nodes[incoming_slots < 0])
    )

    arrays = [
        slots,
        arc_nodes,
        arc_slots,
        reply_routes,
        nodes,
        route_slots,
        blocks,
        hub_routes,
    ]
    packed = [
        _compress_array(np.diff(np.asarray(array, np.int64), prepend=0))
        for array in arrays
    ]
    return pa.table(
        {"block": pa.array([key[0].as_py()], pa.int32()), "parts": [packed]}
    )


def _unpack_block(block: int, parts: list[bytes]) -> Block:
    return Block(block, *(_decompress_array(part, np.int64).cumsum() for part in parts))


def _compress_array(numbers: np.ndarray) -> bytes:
    return numbers.nbytes.to_bytes(_LENGTH_BYTES) + pa.compress(
        pa.py_buffer(numbers), "zstd", asbytes=True
    )


def _decompress_array(packed: bytes, dtype: np.dtype | type) -> np.ndarray:
    length = int.from_bytes(packed[:_LENGTH_BYTES])
    return np.frombuffer(
        pa.decompress(memoryview(packed)[_LENGTH_BYTES:], length, "zstd"), dtype
    )


def _find_run_starts(keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
