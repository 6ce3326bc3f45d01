"""Store a corpus as shards of raw token IDs, with a minimal perfect hash index from document keys to locations."""

import json
import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass
from functools import cache
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from knotwork.llm.buffers import (
    to_binary_array,
    lengths_to_offsets,
    iter_batch_slices,
    runs,
)
from knotwork.llm.columns import text_or_empty
from knotwork.llm.token_encoding import WordEncoder
from knotwork.llm.token_files import (
    IndexPart,
    serialize_index_part,
    build_key_matrix,
    open_file,
    get_part_numbers,
    write_file,
)
from knotwork.plans.scratch import materialize, release
from knotwork.plans.slices import number_per_key
from knotwork.sources.files import Folder

SHARD_BYTES = 64 * 2**20
KEYS_PER_PART = 2**18
MAX_FILES = 2**17
_MANIFEST_FILE = "manifest.json"
_KEY_COLUMNS = ["doc_id", "copy"]
_PORTION_BYTES, _PORTION_TOKENS = 2 * 2**20, 2**20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@dataclass(frozen=True)
class Manifest:
    """Metadata listing a store's files. Unlisted files are orphans from failed tasks and are never read.

    The lists are indexed by shard or part number and capped at `MAX_FILES` entries; beyond that, file sizes grow.
    """

    folder: str
    id_type: str
    shard_files: list[str | None]
    shard_starts: list[int]
    part_files: list[str | None]


class TokenStore:
    """A directory of token shards on a file system accessible to both Spark and PyArrow.

    Documents are keyed by `doc_id` and `copy`, a zero-based index among rows with the same ID.
    """

    def __init__(self, spark: SparkSession, path: str):
        root = Folder(spark, path)
        self._spark, self.uri = spark, root.uri
        self.manifest = Manifest(**json.loads(root.read_text(_MANIFEST_FILE)))
        self._folder = Folder(spark, f"{root.path}/{self.manifest.folder}")

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        path: str,
        tokenizer_file: str,
        *,
        end_id: int,
        order_by: Sequence[str] = (),
        shard_bytes: int = SHARD_BYTES,
        keys_per_part: int = KEYS_PER_PART,
    ) -> Self:
        """Tokenize each `text` in full, append `end_id`, and write a store with about `shard_bytes` of text per shard.

        Documents are sorted by the `order_by` columns, then by `doc_id`. Token IDs use two bytes if the vocabulary
        fits, otherwise four. The manifest is written last, so an interrupted job commits no store and is safe to
        rerun. A committed store is never overwritten.

        Null or empty text is encoded as just `end_id`, and invalid UTF-8 is replaced with U+FFFD. Null document IDs
        sort first. Rows with duplicate IDs are all stored, ordered by a hash of their text. Other columns are ignored,
        and empty input produces an empty store.
        """
        spark = documents.sparkSession
        root = Folder(documents.sparkSession, path)
        if root.has(_MANIFEST_FILE):
            raise FileExistsError(f"{path} holds a token store already")
        tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
        id_type = (
            "<u2"
            if max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
            < 2**16
            else "<u4"
        )
        data_dir = f"data-{uuid.uuid4().hex}"
        folder = Folder(spark, f"{root.path}/{data_dir}")

        sort_keys = [
            F.col(column).alias(f"rank_{index}")
            for index, column in enumerate(order_by)
        ]
        texts = documents.select(
            *sort_keys, F.col("doc_id").cast("long"), text_or_empty().alias("text")
        )
        row_count, text_bytes = texts.agg(
            F.count("*"), F.sum(F.octet_length("text"))
        ).first()
        shard_count = _choose_file_count(spark, (text_bytes or 0) / shard_bytes)
        part_count = _choose_file_count(spark, row_count / keys_per_part)

        # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
        encoder = spark.sparkContext.broadcast((tokenizer_json, {}))
        with _limit_arrow_batch_size(spark):
            written = materialize(
                _write_shards(
                    _in_order(texts, shard_count), folder.uri, encoder, end_id, id_type
                )
            )
        encoder.unpersist()
        shards = (
            written.groupBy("shard")
            .agg(F.max("file").alias("file"), F.sum("n_tokens").alias("size"))
            .collect()
        )
        files, sizes = (
            {shard["shard"]: shard[column] for shard in shards}
            for column in ("file", "size")
        )

        entries = _number_duplicates(written.filter(F.col("file").isNull()))
        entries.write.parquet(f"{folder.path}/keys")
        release(written)
        parts = _write_index(
            spark.read.schema(entries.schema).parquet(f"{folder.path}/keys"),
            folder.uri,
            part_count,
        )

        shard_numbers = range(max(files, default=-1) + 1)
        starts = lengths_to_offsets(
            [sizes.get(shard, 0) for shard in shard_numbers]
        ).tolist()
        shard_files = list(map(files.get, shard_numbers))
        part_files = list(map(parts.get, range(part_count)))
        root.create_text(
            _MANIFEST_FILE,
            json.dumps(
                asdict(Manifest(data_dir, id_type, shard_files, starts, part_files))
            ),
        )
        return cls(spark, path)

    def keys(self) -> DataFrame:
        """Return the `doc_id` and `copy` of every stored document. The index itself stores only key fingerprints."""
        return self._spark.read.schema("doc_id long, copy long").parquet(
            f"{self._folder.path}/keys"
        )

    def locate(self, keys: DataFrame) -> DataFrame:
        """Return the `shard`, `offset` and `n_tokens` of each key found. A missing or null `copy` defaults to 0."""
        uri = self._folder.uri
        part_files = self.manifest.part_files

        def look_up_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, key_batch in _iter_batch_groups(batches, "part"):
                if part_files[part]:
                    with open_file(uri, part_files[part]) as file:
                        is_stored, slots = IndexPart(file).look_up(
                            build_key_matrix(key_batch)
                        )
                    locations = {
                        name: slots[name].astype(np.int64)
                        for name in ("shard", "offset", "n_tokens")
                    }
                    yield pa.record_batch(
                        {
                            name: key_batch[name].filter(is_stored)
                            for name in _KEY_COLUMNS
                        }
                        | locations
                    )

        copy = F.coalesce("copy", F.lit(0)) if "copy" in keys.columns else F.lit(0)
        keys = keys.select(
            F.col("doc_id").cast("long"), copy.cast("long").alias("copy")
        )
        by_part = (
            keys.withColumn("part", _part(len(part_files)))
            .hint("rebalance", "part")
            .sortWithinPartitions("part")
        )
        return by_part.mapInArrow(
            look_up_keys,
            "doc_id long, copy long, shard long, offset long, n_tokens long",
        )

    def fetch(self, keys: DataFrame, *, packed: bool = False) -> DataFrame:
        """Return the `locate` columns, plus the global token offset `start` and the token `ids` read from the shards.

        `ids` is an array or, if `packed`, a binary value of little-endian unsigned 32-bit integers.
        """
        uri = self._folder.uri
        id_type = np.dtype(self.manifest.id_type)
        shard_files = self.manifest.shard_files
        shard_starts = self.manifest.shard_starts

        def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard, locations in _iter_batch_groups(batches, "shard"):
                with open_file(uri, shard_files[shard]) as file:
                    for chunk in runs(
                        lengths_to_offsets(locations["n_tokens"].to_numpy())[:-1]
                        // _PORTION_TOKENS
                    ):
                        offsets, lengths = (
                            locations[name][chunk].to_numpy()
                            for name in ("offset", "n_tokens")
                        )
                        ids, bounds = _read_ids(file, id_type, offsets, lengths).astype(
                            "<i4"
                        ), lengths_to_offsets(lengths)
                        ids_column = (
                            to_binary_array(ids, 4 * bounds)
                            if packed
                            else pa.ListArray.from_arrays(bounds, ids)
                        )
                        with_start = locations[chunk].append_column(
                            "start", pa.array(offsets + shard_starts[shard])
                        )
                        yield with_start.append_column("ids", ids_column)

        locations = (
            self.locate(keys)
            .hint("rebalance", "shard")
            .sortWithinPartitions("shard", "offset")
        )
        ids_type = "binary" if packed else "array<int>"
        return locations.mapInArrow(
            read_tokens, f"{locations.schema.toDDL()}, start long, ids {ids_type}"
        )


class TokenReader(ExitStack):
    """Key lookups without Spark, for data loaders. Each document takes two reads, regardless of store size."""

    def __init__(self, uri: str):
        super().__init__()
        with open_file(uri, _MANIFEST_FILE) as file:
            self._manifest = Manifest(**json.loads(file.read()))
        self._file = cache(
            lambda name: self.enter_context(
                open_file(f"{uri}/{self._manifest.folder}", name)
            )
        )
        self._part = cache(lambda name: IndexPart(self._file(name)))

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token IDs, or None if the key is not found."""
        key = build_key_matrix(
            pa.record_batch({"doc_id": pa.array([doc_id], pa.int64()), "copy": [copy]})
        )
        part_file = self._manifest.part_files[
            get_part_numbers(key, len(self._manifest.part_files))[0]
        ]
        if not part_file or not len(slots := self._part(part_file).look_up(key)[1]):
            return None
        shard = self._file(self._manifest.shard_files[slots["shard"][0]])
        return _read_ids(
            shard, np.dtype(self._manifest.id_type), slots["offset"], slots["n_tokens"]
        )


@contextmanager
def _limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the Arrow batch size, since the JVM and Python each hold several copies of a batch."""
    previous_limit = spark.conf.get(_BATCH_BYTES_SETTING)
    spark.conf.set(_BATCH_BYTES_SETTING, _PORTION_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES_SETTING, previous_limit)


def _choose_file_count(spark: SparkSession, wanted: float) -> int:
    return min(max(spark.sparkContext.defaultParallelism, math.ceil(wanted)), MAX_FILES)


def _in_order(texts: DataFrame, shard_count: int) -> DataFrame:
    """Range-partition and sort the texts. The input partition ID breaks ties so duplicates can span partitions."""
    sort_keys = [*texts.drop("text").columns, "digest", "origin"]
    keyed = texts.withColumns(
        {"digest": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sorted_texts = keyed.repartitionByRange(
        shard_count, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    return sorted_texts.select("doc_id", F.make_valid_utf8("text").alias("text"))


def _write_shards(
    sorted_texts: DataFrame,
    uri: str,
    encoder_state: Broadcast,
    end_id: int,
    id_type: str,
) -> DataFrame:
    """Write one shard per partition. Return one location row per document and one `file` row per shard."""
    schema = pa.schema(
        dict.fromkeys(["doc_id", "shard", "offset", "n_tokens"], pa.int64())
        | {"file": pa.string()}
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        doc_ids = []
        lengths = []

        def encode_batches(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
            encoder = WordEncoder(*encoder_state.value)
            while batch is not None:
                doc_ids.append(pa.concat_arrays([batch["doc_id"]]))
                for chunk in iter_batch_slices(batch["text"], _PORTION_BYTES):
                    ids, offsets = encoder.encode(batch["text"][chunk])
                    lengths.append(np.diff(offsets) + 1)
                    yield np.insert(ids.astype(id_type), offsets[1:], end_id)
                batch = next(batches, None)

        if (first_batch := next(batches, None)) is not None:
            file = write_file(
                uri, f"shard-{shard:06}", "bin", encode_batches(first_batch)
            )
            sizes = np.concatenate(lengths)
            locations = [
                pa.concat_arrays(doc_ids),
                np.full(len(sizes), shard),
                lengths_to_offsets(sizes)[:-1],
                sizes,
            ]
            yield pa.record_batch(
                [*locations, pa.nulls(len(sizes), pa.string())], schema=schema
            )
            yield pa.RecordBatch.from_pylist([{"shard": shard, "file": file}], schema)

    return sorted_texts.mapInArrow(
        write_partition,
        "doc_id long, shard long, offset long, n_tokens long, file string",
    )


def _number_duplicates(locations: DataFrame) -> DataFrame:
    keyed = locations.withColumns(
        {
            "id_or_zero": F.coalesce("doc_id", F.lit(0)),
            "has_id": F.col("doc_id").isNotNull(),
        }
    )
    numbered = number_per_key(
        keyed, ["id_or_zero", "has_id"], ["shard", "offset"], "number"
    )
    return numbered.select(
        "doc_id", (F.col("number") - 1).alias("copy"), "shard", "offset", "n_tokens"
    )


def _part(part_count: int) -> Column:
    @F.arrow_udf("int")
    def assign_index_part(doc_ids: pa.Array, copies: pa.Array) -> pa.Array:
        return pa.array(
            get_part_numbers(
                build_key_matrix(pa.record_batch([doc_ids, copies], _KEY_COLUMNS)),
                part_count,
            )
        )

    return assign_index_part(*_KEY_COLUMNS)


def _write_index(entries: DataFrame, uri: str, part_count: int) -> dict[int, str]:
    def write_part(part: pa.Table) -> pa.Table:
        file = write_file(
            uri,
            f"index-{part['part'][0].as_py():06}",
            "idx",
            serialize_index_part(part),
        )
        return pa.table({"part": part["part"][:1], "file": [file]})

    by_part = entries.withColumn("part", _part(part_count)).groupBy("part")
    return dict(by_part.applyInArrow(write_part, "part int, file string").collect())


def _iter_batch_groups(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for run in runs(batch[column].to_numpy()):
            yield batch[column][run.start].as_py(), batch[run]


def _read_ids(
    file: pa.NativeFile, id_type: np.dtype, offsets: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the documents' concatenated token IDs, coalescing reads of adjacent documents."""
    contiguous_runs = runs(offsets - lengths_to_offsets(lengths)[:-1])
    spans = [
        (int(lengths[run].sum()), int(offsets[run.start])) for run in contiguous_runs
    ]
    itemsize = id_type.itemsize
    return np.frombuffer(
        b"".join(
            file.read_at(length * itemsize, offset * itemsize)
            for length, offset in spans
        ),
        id_type,
    )
