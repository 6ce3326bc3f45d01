"""Split a block of texts into short overlapping segments so that identical byte windows can be grouped together.

A window's anchor is the minimum hash of its substrings of a fixed shorter length (its minimizer; Roberts et al., 2004).
Identical windows have the same anchor at any position. A segment is a run of consecutive windows sharing an anchor.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from knotwork.llm.buffers import flatten_to_bytes, mix_bits, concat_ranges
from knotwork.llm.suffix_array import WORD_BYTES, read_words

MAX_WINDOWS = 31
_HASH_BATCH_SIZE = 2**15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Segments(NamedTuple):
    """Parallel arrays holding each segment's start offset, window count, anchor and document ID."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    doc_ids: np.ndarray

    def take(self, selection: np.ndarray) -> Self:
        """Return the segments selected by a boolean mask or an index array."""
        return type(self)(*(column[selection] for column in self))

    def window_starts(self) -> np.ndarray:
        """Return the start offset of every window."""
        return concat_ranges(self.starts, self.windows)


class DuplicateSegments(NamedTuple):
    """Duplicate segments, each paired with its original: the identical segment with the smallest `doc_id`."""

    segments: Segments
    originals: Segments

    def inherit(self, is_repeated: np.ndarray) -> None:
        """Flag duplicate windows in place: always in a later document, otherwise only if the original is flagged."""
        is_later_doc = np.repeat(
            self.segments.doc_ids > self.originals.doc_ids, self.segments.windows
        )
        is_repeated[self.segments.window_starts()] = (
            is_later_doc | is_repeated[self.originals.window_starts()]
        )


def get_bucket_ids(anchors: np.ndarray) -> np.ndarray:
    """Return the bucket ID stored in the high 32 bits of each anchor."""
    return anchors >> 32


def extract_segment_bytes(
    text: np.ndarray, segments: Segments, window: int
) -> np.ndarray:
    """Return one zero-padded row of bytes per segment."""
    width = window + MAX_WINDOWS - 1
    rows = sliding_window_view(np.pad(text, (0, width)), width)[segments.starts]
    rows[:, window:] *= (
        np.arange(1, MAX_WINDOWS, dtype=np.uint8)
        < segments.windows.astype(np.uint8)[:, None]
    )
    return rows


def deduplicate_segments(
    text: np.ndarray, segments: Segments, window: int
) -> tuple[Segments, DuplicateSegments]:
    """Deduplicate segments by content, keeping the smallest `doc_id`. Return the distinct segments and duplicates."""
    _, anchor_indices, anchor_counts = np.unique(
        segments.anchors, return_inverse=True, return_counts=True
    )
    candidate_indices = np.flatnonzero(anchor_counts[anchor_indices] > 1)
    candidate_indices = candidate_indices[
        segments.doc_ids[candidate_indices].argsort(kind="stable")
    ]
    candidates = segments.take(candidate_indices)
    rows = np.column_stack(
        [
            candidates.windows.astype(np.uint8),
            extract_segment_bytes(text, candidates, window),
        ]
    )
    contents = pa.Array.from_buffers(
        pa.binary(rows.shape[1]), len(rows), [None, pa.py_buffer(rows.ravel())]
    )
    content_ids = contents.dictionary_encode().indices.to_numpy()
    originals = candidate_indices[np.unique(content_ids, return_index=True)[1]][
        content_ids
    ]
    duplicates = candidate_indices[originals != candidate_indices]
    originals = originals[originals != candidate_indices]
    distinct_indices = np.delete(np.arange(len(segments.starts)), duplicates)
    return segments.take(distinct_indices), DuplicateSegments(
        segments.take(duplicates), segments.take(originals)
    )


class TextBlock:
    """The concatenated texts of one block, sorted so that the result is independent of input row order.

    The high 32 bits of an anchor are its bucket ID, so only the low 32 bits vary within a bucket.
    """

    def __init__(self, documents: pa.Table, window: int, buckets: int):
        documents = documents.sort_by(
            [("doc_id", "ascending"), ("content", "ascending")]
        )
        self.number = documents["block"][0].as_py()
        self.window = window
        self._buckets = buckets
        self.doc_ids = documents["doc_id"].combine_chunks()
        self.text, self.offsets = flatten_to_bytes(
            documents["content"].combine_chunks()
        )

    def distinct_segments(self) -> tuple[Segments, DuplicateSegments]:
        """Return the distinct segments and their duplicates.

        Together they cover each window of every document with a non-null ID exactly once.
        """
        change_offsets, anchors = map(np.concatenate, zip(*self._anchor_changes()))
        doc_starts = self.offsets[:-1]
        has_id = self.doc_ids.is_valid().to_numpy(zero_copy_only=False)
        ends = doc_starts + has_id * np.maximum(
            np.diff(self.offsets) - self.window + 1, 0
        )

        boundaries = np.sort(np.concatenate([change_offsets, self.offsets, ends]))
        doc_indices = np.searchsorted(doc_starts, boundaries[:-1], "right") - 1
        run_lengths = np.diff(boundaries) * (boundaries[:-1] < ends[doc_indices])
        # Only periodic text keeps one anchor for more than MAX_WINDOWS windows. Empty runs yield no segment.
        segment_counts = -(-run_lengths // MAX_WINDOWS)
        run_ids = np.repeat(np.arange(len(segment_counts)), segment_counts)
        offsets_in_run = concat_ranges(0, segment_counts) * MAX_WINDOWS
        starts = boundaries[run_ids] + offsets_in_run
        segments = Segments(
            starts,
            np.minimum(run_lengths[run_ids] - offsets_in_run, MAX_WINDOWS),
            self._in_buckets(
                anchors[np.searchsorted(change_offsets, starts, "right") - 1]
            ),
            self.doc_ids.fill_null(0).to_numpy()[doc_indices[run_ids]],
        )
        return deduplicate_segments(self.text, segments, self.window)

    def distinct_windows(
        self, segments: Segments
    ) -> tuple[Segments, DuplicateSegments]:
        """Split segments into single-window segments, each anchored by its full content hash, and deduplicate them."""
        starts = segments.window_starts()
        words = read_words(self.text, "<")
        hashes = _hash_words(
            words[starts + offset] << unused_bits
            for offset, unused_bits in _get_word_layout(self.window)
        )
        doc_ids = np.repeat(segments.doc_ids, segments.windows)
        window_segments = Segments(
            starts, np.ones_like(starts), self._in_buckets(hashes), doc_ids
        )
        return deduplicate_segments(self.text, window_segments, self.window)

    def digests(self, segments: Segments) -> np.ndarray:
        """Return a 16-bit hash of each segment's bytes."""
        rows = extract_segment_bytes(self.text, segments, self.window)
        words = np.pad(rows, [(0, 0), (0, -rows.shape[1] % WORD_BYTES)]).view("<u8")
        return (_hash_words(iter(words.T)) >> 48).astype(np.uint16)

    def _in_buckets(self, hashes: np.ndarray) -> np.ndarray:
        return mix_bits(hashes) % self._buckets << 32 | hashes.astype(np.uint32)

    def _anchor_changes(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per batch, the offsets where the anchor differs from the previous window's, and the new anchors."""
        kmer_count = min(MAX_WINDOWS, self.window - max(1, 2 * self.window // 5) + 1)
        word_layout = _get_word_layout(self.window - kmer_count + 1)
        all_words = read_words(
            np.pad(self.text, (0, _HASH_BATCH_SIZE + self.window)), "<"
        )
        hash_count = _HASH_BATCH_SIZE + kmer_count - 1
        last_anchor = None
        for start in range(0, len(self.text) + 1, _HASH_BATCH_SIZE):
            words = all_words[start : start + _HASH_BATCH_SIZE + self.window].copy()
            minimizers = _hash_words(
                words[offset : offset + hash_count] << unused_bits
                for offset, unused_bits in word_layout
            )
            span = 1
            while step := min(span, kmer_count - span):
                minimizers = np.minimum(minimizers[:-step], minimizers[step:])
                span = span + step
            change_offsets = np.flatnonzero(
                np.concatenate(
                    [[minimizers[0] != last_anchor], minimizers[1:] != minimizers[:-1]]
                )
            )
            change_offsets = change_offsets[start + change_offsets < len(self.text)]
            last_anchor = minimizers[-1]
            yield start + change_offsets, minimizers[change_offsets]


def _get_word_layout(length: int) -> list[tuple[int, int]]:
    """Return the byte offset and number of unused high bits for each word needed to cover `length` bytes."""
    if length < WORD_BYTES:
        return [(0, 8 * (WORD_BYTES - length))]
    return [
        (min(offset, length - WORD_BYTES), 0) for offset in range(0, length, WORD_BYTES)
    ]


def _hash_words(columns: Iterator[np.ndarray]) -> np.ndarray:
    hashes = _HASH_MULTIPLIER
    for words in columns:
        hashes = (hashes ^ words) * _HASH_MULTIPLIER
        hashes ^= hashes >> 29
    return hashes * _HASH_MULTIPLIER
