"""Encode batches of text with the tokenizers library, caching the token IDs of each distinct word."""

import json
import os
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from knotwork.llm.buffers import (
    to_binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    iter_batch_slices,
)

_MAX_REMEMBERED_BYTES = 24 * 2**20
_BYTES_PER_LIBRARY_CALL = 2**12


class WordEncoder:
    """A caching encoder that returns the same IDs as the tokenizer, several times faster. Adds no special tokens.

    Byte-level BPE never merges across word boundaries, so texts are split there and each piece's token IDs are
    cached. For any other tokenizer type, each text is a single piece.

    `cache` holds the encoded pieces. Its size is bounded, and it can outlive the encoder for reuse by later tasks.
    """

    def __init__(self, tokenizer_json: str, cache: dict | None = None):
        self._memory = {} if cache is None else cache
        if not self._memory:
            # Spark already runs a task on every core, so tokenizer threads would only increase memory usage.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = Tokenizer.from_str(tokenizer_json)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            cache_table = pa.table(
                {
                    "piece": pa.array([], pa.binary()),
                    "ids": pa.array([], pa.list_(pa.uint32())),
                }
            )
            self._memory.update(
                tokenizer=tokenizer,
                cuts=_build_safe_split_table(json.loads(tokenizer_json)),
                known=cache_table,
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode valid, non-null UTF-8 texts.

        Returns the concatenated token IDs and an array of each text's start offset, followed by the total token count.
        """
        pa.default_memory_pool().release_unused()
        content, offsets = flatten_to_bytes(texts)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-1] = self._memory["cuts"][
            content[:-1].astype(np.uint16) << 8 | content[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = to_binary_array(content, boundaries).dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        return (
            ids.flatten().to_numpy(),
            lengths_to_offsets(ids.value_lengths().to_numpy())[
                np.searchsorted(boundaries, offsets)
            ],
        )

    def _ids_of(self, pieces: pa.Array) -> pa.ListArray:
        cache_table = self._memory["known"]
        piece_indices = (
            pc.index_in(cache_table["piece"], pieces).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(pieces), -1)
        cache_indices[piece_indices[piece_indices >= 0]] = np.flatnonzero(
            piece_indices >= 0
        )

        cache_misses = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cache_table) + np.arange(
            len(cache_misses)
        )
        new_entries = [
            self._ask_library(cache_misses[batch_slice])
            for batch_slice in iter_batch_slices(cache_misses, _BYTES_PER_LIBRARY_CALL)
        ]
        cache_table = pa.concat_tables([cache_table, *new_entries]).combine_chunks()
        # Frequent words tend to be cached early, so evict the newer half when the cache is full.
        is_full = cache_table.nbytes > _MAX_REMEMBERED_BYTES
        self._memory["known"] = (
            cache_table.take(np.arange(len(cache_table) // 2))
            if is_full
            else cache_table
        )
        return cache_table["ids"].take(cache_indices).combine_chunks()

    def _ask_library(self, pieces: pa.Array) -> pa.Table:
        texts = pieces.cast(pa.string()).to_pylist()
        ids = [
            encoding.ids
            for encoding in self._memory["tokenizer"].encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return pa.table({"piece": pieces, "ids": pa.array(ids, pa.list_(pa.uint32()))})


def _build_safe_split_table(settings: dict) -> np.ndarray:
    """Build a lookup table marking the byte pairs between which a text can be split without changing its token IDs."""
    can_split = np.zeros((256, 256), bool)
    pre_tokenizer = settings["pre_tokenizer"] or {}
    added_tokens = settings["added_tokens"]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    uses_context = settings["normalizer"] or pre_tokenizer.get("add_prefix_space")
    if (
        is_byte_level
        and not uses_context
        and not any(
            t["lstrip"] or t["rstrip"] or t["single_word"] for t in added_tokens
        )
    ):
        visible, letters, punctuation, whitespace = (
            list(characters.encode())
            for characters in (
                string.printable.strip(),
                string.ascii_letters,
                string.punctuation,
                string.whitespace,
            )
        )
        can_split[np.ix_(visible, whitespace)] = can_split[
            np.ix_(letters, punctuation)
        ] = True
        # No non-ASCII whitespace character ends in one of these bytes.
        can_split[
            np.ix_(
                [*range(0xA1, 0xA8), *range(0xAA, 0xAF), *range(0xB0, 0xC0)], whitespace
            )
        ] = True
        for content in (token["content"].encode() for token in added_tokens):
            can_split[list(content[:-1]), list(content[1:])] = False
    return can_split.ravel()
