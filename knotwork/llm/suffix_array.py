"""Suffix and longest-previous-factor arrays (Crochemore and Ilie, 2008) for the suffixes assigned to one task."""

import numpy as np

WORD_BYTES = 8


def read_words(text: np.ndarray, byte_order: str = ">") -> np.ndarray:
    """Return the 64-bit word starting at each byte offset, zero-padded past the end of the text."""
    padded = np.concatenate([text, np.zeros(WORD_BYTES, np.uint8)])
    return np.ndarray(len(text), f"{byte_order}u8", padded, strides=1)


def sort_suffixes(
    text: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` by their first `depth` bytes, which must lie within the text.

    Returns the sort order and each sorted suffix's longest common prefix (LCP) length with its predecessor. Each pass
    sorts only the groups that are still tied, using as many additional bytes as fit in a word alongside the group ID.
    """
    words = read_words(text)
    order = np.arange(len(starts))
    lcp = np.zeros(len(starts), np.int32)
    tied_ranks = np.arange(len(starts))
    group_ids = np.zeros(len(starts), np.uint64)
    sorted_bytes = 0
    while tied_ranks.size and sorted_bytes < depth:
        step = min((63 - int(group_ids[-1]).bit_length()) // 8, depth - sorted_bytes)
        suffix_indices = order[tied_ranks]
        keys = (
            group_ids << 8 * step
            | words[starts[suffix_indices] + sorted_bytes].astype(np.uint64)
            >> 64 - 8 * step
        )
        key_order = keys.argsort()
        order[tied_ranks], keys = suffix_indices[key_order], keys[key_order]

        differing_bytes = np.searchsorted(
            256 ** np.arange(step + 1, dtype=np.uint64), keys[1:] ^ keys[:-1], "right"
        )
        lcp[tied_ranks[1:]] += np.maximum(step - differing_bytes, 0)
        equals_previous = np.concatenate([[False], differing_bytes == 0, [False]])
        is_tied = equals_previous[:-1] | equals_previous[1:]
        tied_ranks = tied_ranks[is_tied]
        group_ids = np.cumsum(~equals_previous[:-1][is_tied], dtype=np.uint64)
        sorted_bytes += step
    return order, lcp


def longest_previous_factors(
    text: np.ndarray, starts: np.ndarray, positions: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's maximum LCP length, capped at `depth`, with any suffix at a strictly smaller position.

    The longest earlier match is at either the previous or the next smaller position in suffix order.
    """
    order, lcp = sort_suffixes(text, starts, depth)
    positions = positions[order]
    previous_lcp = _match_with_previous_smaller(positions, lcp)
    next_lcp = _match_with_previous_smaller(positions[::-1], np.roll(lcp, -1)[::-1])[
        ::-1
    ]
    factors = np.empty_like(lcp)
    factors[order] = np.maximum(previous_lcp, next_lcp)
    return factors


def _match_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Find each previous smaller position by pointer jumping and return the minimum LCP length along the path."""
    previous = np.arange(len(positions)) - 1
    match_lengths = lcp.copy()
    active = np.arange(len(positions))
    while active.size:
        active = active[
            (match_lengths[active] > 0)
            & (positions[previous[active]] >= positions[active])
        ]
        skipped = previous[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[skipped]
        )
        previous[active] = previous[skipped]
    return match_lengths
