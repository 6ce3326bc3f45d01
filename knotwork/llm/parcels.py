"""Group small request records by bucket with a tree aggregation, then route the replies back down the same tree.

A record is only a few bytes, less than the overhead of a Spark row, so records are batched into compressed messages:
one row per sender and destination address. If every block sent directly to every bucket, messages would shrink to one
record as the corpus grows, and a hot key present in all blocks would overload one group. Each sender therefore has a
bounded fan-out and reaches further buckets through relays. A relay merges duplicate requests on the forward pass and
distributes the reply to every requester on the return pass.
"""

from dataclasses import dataclass
from itertools import count
from typing import Protocol, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

from knotwork.llm.buffers import runs
from knotwork.llm.segments import get_bucket_ids

MESSAGE_SCHEMA = "address long, records binary"
# Two hops at this fan-out reach 36 million buckets, while still batching dozens of a block's records per message.
MAX_FAN_OUT = 6000

Replies = tuple[np.ndarray, np.ndarray]


class BucketQuery(Protocol):
    """Protocol for merging and answering one type of request.

    `question` is the request dtype. It must include an `anchor` field, which determines the bucket, and a `sender`
    field. Replies are returned as a pair of arrays: the destination sender ids and their reply records.
    """

    question: np.dtype
    reply: np.dtype

    def merge(self, requests: np.ndarray) -> np.ndarray:
        """Return the merged requests for a relay to forward. The result must not depend on message arrival order."""

    def answer(self, requests: np.ndarray) -> Replies:
        """Return the replies to all requests in one bucket."""

    def hand_down(self, requests: np.ndarray, replies: np.ndarray) -> Replies:
        """Return the replies to a relay's incoming `requests`, given the `replies` to the ones it forwarded."""


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes messages from senders to buckets. Both are numbered in base `fan_out`, and each hop sets one digit."""

    fan_out: int
    hops: int

    @classmethod
    def among(cls, address_count: int, max_fan_out: int = MAX_FAN_OUT) -> Self:
        """Create a router for `address_count` senders and buckets with the fewest hops that `max_fan_out` allows."""
        if max_fan_out < 2:
            raise ValueError("max_fan_out must be at least 2")
        hops = next(hops for hops in count(1) if max_fan_out**hops >= address_count)
        return cls(
            next(fan_out for fan_out in count(1) if fan_out**hops >= address_count),
            hops,
        )

    def send(self, sender: int, requests: np.ndarray, hop: int = 1) -> pa.Table:
        """Set `sender` on the requests in place and pack them into messages for their next hop."""
        span = self.fan_out**hop
        requests["sender"] = sender
        return pack_messages(
            sender - sender % span + get_bucket_ids(requests["anchor"]) % span, requests
        )

    def replies_to(self, request_messages: DataFrame, query: BucketQuery) -> DataFrame:
        """Route `request_messages` to their buckets and return reply messages addressed to the original senders."""

        def forward_requests(messages: DataFrame, hop: int) -> DataFrame:
            def merge_requests(request_table: pa.Table) -> pa.Table:
                return self.send(
                    request_table["address"][0].as_py(),
                    query.merge(unpack_messages(request_table, query.question)),
                    hop,
                )

            return _group_by_address(messages).applyInArrow(
                merge_requests, MESSAGE_SCHEMA
            )

        def answer_requests(request_table: pa.Table) -> pa.Table:
            return pack_messages(
                *query.answer(unpack_messages(request_table, query.question))
            )

        def distribute_replies(
            request_table: pa.Table, reply_table: pa.Table
        ) -> pa.Table:
            return pack_messages(
                *query.hand_down(
                    unpack_messages(request_table, query.question),
                    unpack_messages(reply_table, query.reply),
                )
            )

        requests_by_hop = [request_messages]
        for hop in range(2, self.hops + 1):
            requests_by_hop.append(forward_requests(requests_by_hop[-1], hop))
        replies = _group_by_address(requests_by_hop.pop()).applyInArrow(
            answer_requests, MESSAGE_SCHEMA
        )
        for hop_requests in reversed(requests_by_hop):
            replies = (
                _group_by_address(hop_requests)
                .cogroup(_group_by_address(replies))
                .applyInArrow(distribute_replies, MESSAGE_SCHEMA)
            )
        return replies


def build_records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from the given fields, filling the remaining fields with zeros."""
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def pack_messages(addresses: np.ndarray, records: np.ndarray) -> pa.Table:
    """Group records by address and compress each group into one message."""
    order = addresses.argsort()
    addresses, records, compressor = (
        addresses[order].astype(np.int64),
        records.take(order),
        ZstdCompressor(level=1),
    )
    payloads = [compressor.compress(records[run].tobytes()) for run in runs(addresses)]
    return pa.table(
        {"address": np.unique(addresses), "records": pa.array(payloads, pa.binary())}
    )


def unpack_messages(messages: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Decompress the messages into a single array of records."""
    return np.frombuffer(
        b"".join(map(ZstdDecompressor().decompress, messages["records"].to_pylist())),
        dtype,
    )


def _group_by_address(messages: DataFrame) -> GroupedData:
    # Replies share lineage with the requests, so re-alias the columns to avoid ambiguous references in the cogroup.
    return messages.select(
        *[F.col(name).alias(name) for name in messages.columns]
    ).groupBy("address")
