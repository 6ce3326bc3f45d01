"""A minimal perfect hash function that maps n distinct keys to slots 0 to n - 1 using about three bits per key.

Keys are hashed into a bit array. Keys without a collision set their bit, and the rest are retried at the next, smaller
level (Limasset, Rizk, Chikhi and Peterlongo, 2017). A key's slot is its bit's rank: the number of set bits before it.
"""

from typing import NamedTuple, Self

import numpy as np

from knotwork.llm.buffers import mix_bits, lengths_to_offsets

_BITS_PER_UNPLACED_KEY = 2
_MAX_LEVELS = 64


def hash_keys(keys: np.ndarray, seed: int) -> np.ndarray:
    """Hash each row of a uint64 matrix. Different seeds give independent hashes."""
    hashes = mix_bits(np.full(len(keys), seed + 1, np.int64).view(np.uint64))
    for column in keys.T:
        hashes = mix_bits(hashes + column)
    return hashes


class PerfectHash(NamedTuple):
    """Stores each level's word offset, the packed bits of all levels, and the number of set bits before each word."""

    levels: np.ndarray
    words: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> Self:
        """Build the hash function for `keys`, a uint64 matrix whose rows must be distinct."""
        bitmaps = []
        while len(keys) or not bitmaps:
            if len(bitmaps) == _MAX_LEVELS:
                raise ValueError("The keys of a perfect hash must be distinct")
            num_bits = 64 * (_BITS_PER_UNPLACED_KEY * len(keys) // 64 + 1)
            positions = (hash_keys(keys, len(bitmaps)) % num_bits).astype(np.int64)
            has_single_key = np.bincount(positions, minlength=num_bits) == 1
            bitmaps.append(np.packbits(has_single_key, bitorder="little").view("<u8"))
            keys = keys[~has_single_key[positions]]
        words = np.concatenate(bitmaps)
        return cls(
            lengths_to_offsets([len(bitmap) for bitmap in bitmaps]),
            words,
            lengths_to_offsets(np.bitwise_count(words))[:-1],
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up the slot of each key. A key outside the build set maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (offset, num_words) in enumerate(
            zip(self.levels.tolist(), np.diff(self.levels).tolist())
        ):
            word, bit = np.divmod(
                hash_keys(keys[pending], level) % (64 * num_words), 64
            )
            prefix_bits = self.words[offset + word] << 63 - bit
            is_set = prefix_bits >> 63 == 1
            slots[pending[is_set]] = (
                self.ranks[offset + word] + np.bitwise_count(prefix_bits) - 1
            )[is_set]
            if not (pending := pending[~is_set]).size:
                break
        return slots

    def to_bytes(self) -> bytes:
        """Serialize as little-endian 64-bit integers: the number of levels plus one, then the three arrays."""
        return b"".join(
            np.asarray(part).astype("<u8").tobytes()
            for part in ([len(self.levels)], *self)
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialize the output of `to_bytes` without copying."""
        values = np.frombuffer(data, "<i8")
        levels, rest = np.split(values[1:], [values[0]])
        words, ranks = np.split(rest, 2)
        return cls(levels, words.view("<u8"), ranks)
