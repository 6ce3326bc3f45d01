"""Represent texts as sets of n-grams up to a maximum length, the features of a blended-spectrum presence kernel."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from knotwork.llm.buffers import flatten_to_bytes, iter_batch_slices, runs

SLOT_BITS = 20
_ROW_BITS = 8
_BATCH_BYTES = 2**18
_SLOTS_PER_PRODUCT = 2**12
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class Spectra:
    """A sparse matrix of hashed byte n-gram presence features for a small batch of texts, with L2-normalized rows.

    The dot product of two rows is the normalized kernel: the number of shared n-grams divided by the geometric mean
    of the two n-gram counts.
    """

    def __init__(self, texts: pa.Array, max_length: int):
        space = pa.scalar(" ", texts.type)
        content, offsets = flatten_to_bytes(
            pc.binary_join_element_wise(
                space, space, pc.utf8_lower(texts.fill_null(""))
            )
        )
        row_ids = np.repeat(np.arange(len(texts), dtype=np.uint8), np.diff(offsets))
        entries = np.empty(0, np.uint32)
        for start in range(0, len(content), 2 * _BATCH_BYTES):
            chunk = slice(start, start + 2 * _BATCH_BYTES + max_length - 1)
            entries = np.sort(
                np.concatenate(
                    [
                        entries,
                        *_iter_ngram_entries(
                            content[chunk], row_ids[chunk], max_length
                        ),
                    ]
                )
            )
            entries = entries[_is_first_occurrence(entries)]
        self.slots = entries >> _ROW_BITS
        self.rows = entries.astype(np.uint8)
        self.lengths = np.sqrt(np.bincount(self.rows, minlength=len(texts)))

    def times(self, get_matrix_rows: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Multiply by a matrix with one row per hash slot, using dense block products over the occupied slots."""
        is_first = _is_first_occurrence(self.slots)
        slots = self.slots[is_first]
        columns = np.cumsum(is_first, dtype=np.int32) - 1
        product = 0
        for block_slice in runs(columns // _SLOTS_PER_PRODUCT):
            first_column = columns[block_slice.start]
            matrix_block = get_matrix_rows(
                slots[first_column : first_column + _SLOTS_PER_PRODUCT]
            )
            presence = np.zeros(
                (len(matrix_block), len(self.lengths)), matrix_block.dtype
            )
            presence[columns[block_slice] - first_column, self.rows[block_slice]] = 1
            product = product + presence.T @ matrix_block
        return product / self.lengths[:, None]


def iter_spectra(texts: pa.Array, max_length: int) -> Iterator[tuple[slice, Spectra]]:
    """Yield the row slice and `Spectra` for each batch of texts."""
    for batch_slice in iter_batch_slices(
        texts, _BATCH_BYTES, row_bytes=_BATCH_BYTES >> _ROW_BITS
    ):
        yield batch_slice, Spectra(texts[batch_slice], max_length)


def _iter_ngram_entries(
    content: np.ndarray, row_ids: np.ndarray, max_length: int
) -> Iterator[np.ndarray]:
    """Yield bit-packed (slot, row) entries for each n-gram length, skipping n-grams that cross a text boundary."""
    hashes = np.full(len(content) + 1, _HASH_MULTIPLIER)
    for offset in range(max_length):
        hashes = (hashes[:-1] ^ hashes[:-1] >> 15 ^ content[offset:]) * _HASH_MULTIPLIER
        yield (hashes >> 32 - SLOT_BITS << _ROW_BITS | row_ids[offset:])[
            row_ids[: len(hashes)] == row_ids[offset:]
        ]


def _is_first_occurrence(sorted_values: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]])
