"""Read and write token store files from individual tasks and data loaders.

A `*.bin` file contains raw little-endian token IDs and can be memory-mapped. A `*.idx` file is one index partition: an
eight-byte length header, a serialized minimal perfect hash function, and one `SLOT_DTYPE` record per key.
"""

import re
import uuid
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from knotwork.llm.perfect_hash import PerfectHash, hash_keys

SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<i4"), ("offset", "<i8"), ("n_tokens", "<u4")]
)
_FINGERPRINT_SEED, _PART_SEED = -2, -3
_HEADER_BYTES = 8
_SLOTS_PER_SEEK = 512


def build_key_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Encode each row's nullable `doc_id` and its `copy` as a pair of unsigned 64-bit integers."""
    is_null = np.asarray(rows["doc_id"].is_null())
    columns = [
        np.asarray(rows["doc_id"].fill_null(0)),
        2 * np.asarray(rows["copy"]) + is_null,
    ]
    return np.column_stack(columns).astype(np.int64).view(np.uint64)


def get_part_numbers(keys: np.ndarray, part_count: int) -> np.ndarray:
    """Return the index partition number for each key."""
    return (hash_keys(keys, _PART_SEED) % part_count).astype(np.int32)


def write_file(
    folder_uri: str, stem: str, extension: str, chunks: Iterable[bytes | np.ndarray]
) -> str:
    """Write a file and return its name, which is unique to avoid collisions between retried or speculative tasks."""
    filename = f"{stem}-{uuid.uuid4().hex[:12]}.{extension}"
    filesystem, folder = _resolve_uri(folder_uri)
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(
        f"{folder}/{filename}", compression=None
    ) as stream:
        for chunk in chunks:
            stream.write(pa.py_buffer(chunk))
    return filename


def open_file(folder_uri: str, filename: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, folder = _resolve_uri(folder_uri)
    return filesystem.open_input_file(f"{folder}/{filename}")


def serialize_index_part(entries: pa.Table) -> list[bytes]:
    """Serialize rows of `doc_id`, `copy`, `shard`, `offset` and `n_tokens` into an index partition."""
    keys = build_key_matrix(entries)
    perfect_hash = PerfectHash.build(keys)
    slot_indices = perfect_hash.slots(keys)
    slots = np.zeros(len(keys), SLOT_DTYPE)
    slots["fingerprint"][slot_indices] = hash_keys(keys, _FINGERPRINT_SEED)
    for field in SLOT_DTYPE.names[1:]:
        slots[field][slot_indices] = entries[field].to_numpy()
    serialized_hash = perfect_hash.to_bytes()
    return [
        len(serialized_hash).to_bytes(_HEADER_BYTES, "little"),
        serialized_hash,
        slots.tobytes(),
    ]


class IndexPart:
    """Reader for one index partition. Only the hash function is held in memory, and each key needs one slot read."""

    def __init__(self, file: pa.NativeFile):
        hash_function_size = int.from_bytes(file.read_at(_HEADER_BYTES, 0), "little")
        self._function = PerfectHash.from_bytes(
            file.read_at(hash_function_size, _HEADER_BYTES)
        )
        self._file = file
        self._first_slot = _HEADER_BYTES + hash_function_size
        self._slot_count = (file.size() - self._first_slot) // SLOT_DTYPE.itemsize

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the keys found and their slots. The fingerprint's false positive rate is 2**-64."""
        slot_indices = self._function.slots(keys).clip(0)
        if len(keys) * _SLOTS_PER_SEEK >= self._slot_count:
            slots = self._read_slots(0, self._slot_count)[slot_indices]
        else:
            slots = np.concatenate(
                [
                    self._read_slots(slot_index, 1)
                    for slot_index in slot_indices.tolist()
                ]
            )
        is_found = slots["fingerprint"] == hash_keys(keys, _FINGERPRINT_SEED)
        return is_found, slots[is_found]

    def _read_slots(self, start: int, count: int) -> np.ndarray:
        return np.frombuffer(
            self._file.read_at(
                count * SLOT_DTYPE.itemsize,
                self._first_slot + start * SLOT_DTYPE.itemsize,
            ),
            SLOT_DTYPE,
        )


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and a path within it."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
