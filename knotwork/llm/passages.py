"""Exact cross-document substring deduplication using longest-previous-factor arrays.

A single suffix array would be eight times the size of the corpus, so suffixes are partitioned across many small ones:

1. Documents are hash-partitioned into blocks, and each block emits the anchors of its segments (see `segments`).
2. Anchors are counted. An anchor that occurs once cannot be part of a duplicate, which rules out most of the corpus.
3. The remaining segments are shuffled by anchor, so identical windows land in the same bucket. Each bucket sorts its
   suffixes and finds those with a previous factor of the full window length.
4. The results are sent back to the blocks, which remove the covered bytes.

Anchors and segments are merged at intermediate relays (see `parcels`), so a group receives a passage a bounded number
of times regardless of how many blocks contain it. An anchor with very many distinct segments is a hot key
(`is_crowded`): to avoid skew, its windows are partitioned individually by their own hashes.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.llm.buffers import to_binary_array, lengths_to_offsets
from knotwork.llm.columns import utf8_bytes
from knotwork.llm.parcels import (
    MAX_FAN_OUT,
    MESSAGE_SCHEMA,
    Replies,
    ShuffleRouter,
    build_records,
    unpack_messages,
)
from knotwork.llm.segments import (
    MAX_WINDOWS,
    DuplicateSegments,
    Segments,
    TextBlock,
    extract_segment_bytes,
    deduplicate_segments,
)
from knotwork.llm.suffix_array import longest_previous_factors

MIN_PASSAGE_BYTES = 50
BLOCK_BYTES = 4 * 2**20
_ROW_BYTES = 64
_BLOCK_BYTES_PER_HOT_SEGMENT = 1024
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_repeated_passages(
    documents: DataFrame,
    *,
    min_bytes: int = MIN_PASSAGE_BYTES,
    block_bytes: int = BLOCK_BYTES,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Remove every substring of `min_bytes` bytes that also occurs in a document with a smaller `doc_id`.

    Returns one row per input row: `doc_id`, the `n_bytes` of its UTF-8 `text`, the maximal `removed` byte spans (end
    exclusive) and the `kept` bytes, which may split a multi-byte character. Substrings are matched against the original
    input, may overlap, and never cross documents. `block_bytes` sets the task size and `max_fan_out` limits how many
    groups each task sends to or receives from; neither affects the result.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other, so duplicate rows get
    identical output and repeats within a document are kept. Rows with a null id are left intact and never cause
    removals elsewhere. A very long text enlarges only its own block. Other columns are ignored, and empty input
    produces an empty result.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    texts = documents.select(
        F.col("doc_id").cast("long"), utf8_bytes().alias("content")
    )
    corpus_bytes = (
        texts.agg(F.sum(F.length("content").cast("long") + _ROW_BYTES)).first()[0] or 0
    )
    num_blocks = max(
        documents.sparkSession.sparkContext.defaultParallelism,
        math.ceil(corpus_bytes / block_bytes),
    )
    route = ShuffleRouter.among(num_blocks, max_fan_out)
    # Exact duplicates alone reach a group at most once per sender, so they do not benefit from hot-key splitting.
    hot_anchor_threshold = max(
        block_bytes // _BLOCK_BYTES_PER_HOT_SEGMENT, 2 * route.fan_out
    )
    make_block = partial(TextBlock, window=min_bytes, buckets=num_blocks)

    def apply_per_block(
        func: Callable[..., pa.Table], schema: str, parcels: DataFrame | None = None
    ) -> DataFrame:
        # All three steps use the same grouping, so Spark shuffles the texts once and reuses the exchange.
        grouped = texts.select(
            F.pmod(F.xxhash64("doc_id", "content"), F.lit(num_blocks)).alias("block"),
            *[F.col(name).alias(name) for name in texts.columns],
        ).groupBy("block")
        if parcels is None:
            return grouped.applyInArrow(lambda rows: func(make_block(rows)), schema)
        cogrouped = grouped.cogroup(parcels.groupBy("address"))
        return cogrouped.applyInArrow(
            lambda rows, messages: func(make_block(rows), messages), schema
        )

    shared_anchors = route.replies_to(
        apply_per_block(partial(_send_anchor_counts, route=route), MESSAGE_SCHEMA),
        AnchorCountQuery(hot_anchor_threshold),
    )
    segments = apply_per_block(
        partial(_send_segments, route=route), MESSAGE_SCHEMA, shared_anchors
    )
    duplicate_windows = route.replies_to(segments, DuplicateWindowQuery(min_bytes))
    replies = shared_anchors.withColumn("is_answer", F.lit(False)).union(
        duplicate_windows.withColumn("is_answer", F.lit(True))
    )
    return apply_per_block(_remove_block_passages, _RESULT_SCHEMA, replies)


class AnchorCountQuery:
    """Finds anchors that occur more than once, and hot anchors that would send over `crowd` segments to one group.

    Each request holds the number of `segments` its sender has for the anchor. Its `digest` lets a relay predict which
    segments it will merge. This only affects how segments are partitioned, so digest collisions never change results.
    """

    question = np.dtype(
        [
            ("anchor", "u8"),
            ("sender", "u4"),
            ("segments", "u4"),
            ("is_shared", "?"),
            ("digest", "u2"),
        ]
    )
    reply = np.dtype([("anchor", "u8"), ("is_crowded", "?")])

    def __init__(self, crowd: int):
        self._crowd = crowd

    def merge(self, requests: np.ndarray) -> np.ndarray:
        """Merge requests into one per anchor. An anchor that is hot at this relay is reported as hot to its bucket."""
        anchors, anchor_indices, incoming_counts, is_shared = self._tally(requests)
        variants, variant_indices = np.unique(
            anchor_indices << 16 | requests["digest"], return_inverse=True
        )
        sizes = np.zeros(len(variants), np.uint32)
        np.maximum.at(sizes, variant_indices, requests["segments"])
        outgoing_counts = np.where(
            incoming_counts > self._crowd,
            self._crowd + 1,
            np.bincount(variants >> 16, sizes),
        )
        digests = np.bincount(variants >> 16, variants.astype(np.uint16)) % 2**16
        return build_records(
            self.question,
            anchor=anchors,
            segments=outgoing_counts,
            is_shared=is_shared,
            digest=digests,
        )

    def answer(self, requests: np.ndarray) -> Replies:
        """Return a reply for each request whose anchor occurs more than once."""
        _, anchor_indices, incoming_counts, is_shared = self._tally(requests)
        shared_requests = requests[is_shared[anchor_indices]]
        is_hot = (incoming_counts > self._crowd)[
            anchor_indices[is_shared[anchor_indices]]
        ]
        return shared_requests["sender"], build_records(
            self.reply, anchor=shared_requests["anchor"], is_crowded=is_hot
        )

    def hand_down(self, requests: np.ndarray, replies: np.ndarray) -> Replies:
        """Forward each reply to every sender that requested its anchor."""
        reply_indices = (
            pc.index_in(requests["anchor"], pa.array(replies["anchor"]))
            .fill_null(-1)
            .to_numpy()
        )
        return (
            requests["sender"][reply_indices >= 0],
            replies[reply_indices[reply_indices >= 0]],
        )

    @staticmethod
    def _tally(
        requests: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct anchors, each request's anchor index, and per-anchor segment counts and shared flags."""
        anchors, anchor_indices = np.unique(requests["anchor"], return_inverse=True)
        incoming_counts = np.bincount(anchor_indices, requests["segments"])
        return (
            anchors,
            anchor_indices,
            incoming_counts,
            incoming_counts + np.bincount(anchor_indices, requests["is_shared"]) > 1,
        )


class DuplicateWindowQuery:
    """Finds the windows of a segment that occur in an earlier document. Senders identify segments by `start`."""

    reply = np.dtype(
        [("start", "u4"), ("repeated_windows", "u1", math.ceil(MAX_WINDOWS / 8))]
    )

    def __init__(self, window: int):
        self._window = window
        self._width = window + MAX_WINDOWS - 1
        fields = [
            ("anchor", "u8"),
            ("sender", "u4"),
            ("doc_id", "i8"),
            ("start", "u4"),
            ("windows", "u1"),
        ]
        self.question = np.dtype([*fields, ("content", "u1", (self._width,))])

    def about(self, text: np.ndarray, segments: Segments) -> np.ndarray:
        """Build a request for each of the given segments of `text`."""
        return build_records(
            self.question,
            anchor=segments.anchors,
            doc_id=segments.doc_ids,
            start=segments.starts,
            windows=segments.windows,
            content=extract_segment_bytes(text, segments, self._window),
        )

    @staticmethod
    def repeated_in(text: np.ndarray, replies: np.ndarray) -> np.ndarray:
        """Return a mask over the queried text marking the start of each window that a reply flags as a duplicate."""
        reply_indices, window_indices = np.nonzero(
            np.unpackbits(replies["repeated_windows"], axis=1)
        )
        is_duplicate = np.zeros(len(text), bool)
        is_duplicate[replies["start"][reply_indices] + window_indices] = True
        return is_duplicate

    def merge(self, requests: np.ndarray) -> np.ndarray:
        """Deduplicate identical segments, keeping the one with the smallest `doc_id`."""
        text, distinct, _ = self._laid_out(self._in_order(requests))
        return self.about(text, distinct)

    def answer(self, requests: np.ndarray) -> Replies:
        """Reply to each request that has a duplicate window, using a suffix array over all segments in the bucket."""
        text, distinct, duplicates = self._laid_out(requests)
        # Use the document id as the suffix position, so only matches in earlier documents count as previous factors.
        starts = distinct.window_starts()
        positions = np.repeat(distinct.doc_ids, distinct.windows)
        is_duplicate = np.zeros(len(text), bool)
        is_duplicate[starts] = (
            longest_previous_factors(text, starts, positions, self._window)
            >= self._window
        )
        return self._replies(requests, duplicates, is_duplicate)

    def hand_down(self, requests: np.ndarray, replies: np.ndarray) -> Replies:
        """Propagate replies to the senders of the forwarded segments and of their duplicates."""
        requests = self._in_order(requests)
        text, _, duplicates = self._laid_out(requests)
        return self._replies(requests, duplicates, self.repeated_in(text, replies))

    @staticmethod
    def _in_order(requests: np.ndarray) -> np.ndarray:
        return requests.take(np.lexsort((requests["start"], requests["sender"])))

    def _laid_out(
        self, requests: np.ndarray
    ) -> tuple[np.ndarray, Segments, DuplicateSegments]:
        text = requests["content"].ravel()
        starts = np.arange(len(requests)) * self._width
        segments = Segments(
            starts, requests["windows"], requests["anchor"], requests["doc_id"]
        )
        return text, *deduplicate_segments(text, segments, self._window)

    def _replies(
        self,
        requests: np.ndarray,
        duplicates: DuplicateSegments,
        is_duplicate: np.ndarray,
    ) -> Replies:
        duplicates.inherit(is_duplicate)
        flags = np.packbits(
            is_duplicate.reshape(-1, self._width)[:, :MAX_WINDOWS], axis=1
        )
        has_duplicate = flags.any(axis=1)
        replies = build_records(
            self.reply,
            start=requests["start"][has_duplicate],
            repeated_windows=flags[has_duplicate],
        )
        return requests["sender"][has_duplicate], replies


def _send_anchor_counts(block: TextBlock, route: ShuffleRouter) -> pa.Table:
    segments, _ = block.distinct_segments()
    anchors, counts = np.unique(segments.anchors, return_counts=True)
    requests = build_records(AnchorCountQuery.question, anchor=anchors, segments=counts)
    if route.hops > 1:
        # Digests do not compress, so populate them only when there are relays to read them.
        np.add.at(
            requests["digest"],
            anchors.searchsorted(segments.anchors),
            block.digests(segments),
        )
    return route.send(block.number, requests)


def _select_outgoing_segments(
    block: TextBlock, parcels: pa.Table
) -> tuple[Segments, list[DuplicateSegments]]:
    """Return the segments to send to the buckets and the duplicates that reuse their results, in propagation order."""
    shared_anchors = unpack_messages(parcels, AnchorCountQuery.reply)
    distinct, duplicates = block.distinct_segments()
    regular_segments, hot_segments = (
        distinct.take(
            pc.is_in(
                distinct.anchors, pa.array(shared_anchors["anchor"][mask])
            ).to_numpy(zero_copy_only=False)
        )
        for mask in (~shared_anchors["is_crowded"], shared_anchors["is_crowded"])
    )
    hot_windows, window_duplicates = block.distinct_windows(hot_segments)
    return Segments(*map(np.concatenate, zip(regular_segments, hot_windows))), [
        window_duplicates,
        duplicates,
    ]


def _send_segments(
    block: TextBlock, parcels: pa.Table, route: ShuffleRouter
) -> pa.Table:
    segments, _ = _select_outgoing_segments(block, parcels)
    return route.send(
        block.number, DuplicateWindowQuery(block.window).about(block.text, segments)
    )


def _remove_block_passages(block: TextBlock, parcels: pa.Table) -> pa.Table:
    replies = unpack_messages(
        parcels.filter(pc.field("is_answer")), DuplicateWindowQuery.reply
    )
    is_duplicate = DuplicateWindowQuery.repeated_in(block.text, replies)
    for duplicates in _select_outgoing_segments(
        block, parcels.filter(~pc.field("is_answer"))
    )[1]:
        duplicates.inherit(is_duplicate)

    row_indices, starts, ends = _covered_spans(block, is_duplicate)
    span_offsets = np.searchsorted(row_indices, np.arange(len(block.offsets)))
    spans = pa.StructArray.from_arrays(
        [starts - block.offsets[row_indices], ends - block.offsets[row_indices]],
        ["start", "end"],
    )
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(block.text)
    )
    retained_bytes = block.text[
        np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    ]
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": np.diff(block.offsets),
            "removed": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            "kept": to_binary_array(
                retained_bytes,
                block.offsets - lengths_to_offsets(ends - starts)[span_offsets],
            ),
        }
    )


def _covered_spans(
    block: TextBlock, is_duplicate: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge duplicate windows into maximal spans per document and return their row indices, starts and ends."""
    starts, stops = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    row_indices = np.searchsorted(block.offsets, starts, "right") - 1
    ends = stops + block.window - 1
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (starts[1:] > ends[:-1]) | (row_indices[1:] != row_indices[:-1])
    return (
        row_indices[is_span_start],
        starts[is_span_start],
        ends[np.roll(is_span_start, -1)],
    )
