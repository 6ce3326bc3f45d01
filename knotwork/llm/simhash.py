"""Near-duplicate detection by SimHash fingerprints (Charikar, 2002) and an exact Hamming self-join."""

import math
import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from knotwork.llm.buffers import lengths_to_offsets, concat_ranges, runs
from knotwork.llm.columns import document_key, unpack_row, utf8_bytes, pack_row
from knotwork.llm.pigeonhole import BITS, BitPartitions, to_bit_matrix
from knotwork.operators.connectivity import component_leaders
from knotwork.plans.frames import repartition_small_scan
from knotwork.plans.scratch import materialize, materialize_with_metric, release
from knotwork.plans.skew import (
    broadcast_if_small,
    join_skewed,
    materialize_and_broadcast_if_small,
    materialize_with_size,
    where_in,
    where_not_in,
)

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
ROWS_PER_SALT = 1024
_ROWS_PER_TASK = 2**20
_PAIR_BATCH_SIZE = 2**20
_TEXT_CHUNK_PATTERN = re.compile(rb".{1,1048576}\S*", re.DOTALL)
_LINK_SCHEMA = "low long, high long"


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash fingerprint: a bit is set if it is set in the XXH64 of more than half of the shingles.

    ASCII letters are lowercased and words are split on ASCII whitespace. A shingle is `shingle_words` words joined by
    spaces, and every occurrence counts. A text with fewer words forms a single shingle. Null texts and texts with no
    words have a fingerprint of zero.
    """

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_fingerprint(value.as_py(), shingle_words) for value in texts
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return compute_fingerprints(utf8_bytes(text))


def find_near_duplicate_groups(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest ID in its connected component.

    Fingerprints are linked if their Hamming distance is at most `max_distance`, with no false negatives. Null and
    empty texts have a fingerprint of zero and are linked normally. Very long texts are hashed in chunks without
    truncation. Duplicate rows produce identical output. Rows with a null ID are linked normally, and a component with
    only null IDs has a null `component_id`. Other columns are ignored. Empty input returns an empty result.
    """
    components_df = _assign_components(documents, shingle_words, max_distance)
    return components_df.select(
        "document.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row, with the smallest ID, per group from `find_near_duplicate_groups`.

    Documents are anti-joined against the keys to drop, so texts are shuffled only if those keys are too large to
    broadcast. If a retained row has exact duplicates, its key is dropped too and a second scan restores one copy.
    """
    components_df = _assign_components(documents, shingle_words, max_distance)
    key_counts_df = components_df.groupBy(
        "document", (F.col("document") == F.col("first")).alias("stays")
    ).count()
    drop_keys_df, size = materialize_with_size(
        key_counts_df.filter(~F.col("stays") | (F.col("count") > 1))
    )
    restore_keys_df = drop_keys_df.filter("stays").select("document")

    keyed_df = documents.select(document_key(), pack_row())
    deduplicated_df = where_not_in(
        keyed_df, broadcast_if_small(drop_keys_df.select("document"), size), "document"
    )
    if not restore_keys_df.isEmpty():
        deduplicated_df = deduplicated_df.union(
            where_in(
                keyed_df,
                materialize_and_broadcast_if_small(restore_keys_df),
                "document",
            ).dropDuplicates(["document"])
        )
    return unpack_row(deduplicated_df)


def find_hamming_links(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    *,
    partition_count: int | None = None,
    lane_rows: int = ROWS_PER_SALT,
) -> DataFrame:
    """Return edges (`low`, `high`) spanning the connected components of distinct fingerprints within `max_distance`.

    Probes are matched to indexed fingerprints by bucket. A bucket with more than `lane_rows` rows on either side is
    salted into a grid of cells spread across tasks. Each task verifies its candidate pairs and returns only a
    spanning forest.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must lie between 0 and {BITS - 1}")
    bit_partitions = BitPartitions.fit(fingerprints, max_distance, partition_count)

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from bit_partitions.probes(batch["fingerprint"].to_numpy())

    keys = F.array(
        *[
            F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long"))
            for mask in bit_partitions.masks
        ]
    )
    index_df = fingerprints.select(
        F.posexplode(keys).alias("part", "key"), "fingerprint"
    )
    probes_df = fingerprints.select("fingerprint").mapInArrow(
        generate_probes, "part int, key long, fingerprint long"
    )
    entries_df = index_df.withColumn("is_probe", F.lit(False)).union(
        probes_df.withColumn("is_probe", F.lit(True))
    )
    entries_df, entry_count = materialize_with_metric(
        entries_df.select(
            F.xxhash64("part", "key").alias("bucket"), "fingerprint", "is_probe"
        )
    )

    task_count = max(
        fingerprints.sparkSession.sparkContext.defaultParallelism,
        math.ceil(entry_count / _ROWS_PER_TASK),
    )
    by_task = (
        _salt_skewed_buckets(entries_df, lane_rows)
        .withColumn("task", F.pmod("cell", F.lit(task_count)))
        .groupBy("task")
    )
    edges_df = materialize(
        by_task.applyInArrow(
            lambda entries: _verify_candidates(entries, max_distance), _LINK_SCHEMA
        )
    )
    release(entries_df)
    return edges_df


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `document` key, `fingerprint` and `first`, the key of its component's representative."""
    texts_df = repartition_small_scan(documents.select("doc_id", "text"), "doc_id")
    fingerprints_df = materialize(
        texts_df.select(
            document_key(), simhash("text", shingle_words).alias("fingerprint")
        )
    )
    distinct_df = materialize(fingerprints_df.select("fingerprint").distinct())
    edges_df = find_hamming_links(distinct_df, max_distance)
    leaders_df = component_leaders(edges_df)
    release(distinct_df, edges_df)

    members_df = join_skewed(
        fingerprints_df, leaders_df.toDF("fingerprint", "leader"), "fingerprint", "left"
    )
    members_df = members_df.withColumn("leader", F.coalesce("leader", "fingerprint"))
    nulls_last_order = F.struct(F.col("document.doc_id").isNull(), "document")
    return join_skewed(
        members_df,
        members_df.groupBy("leader").agg(
            F.min(nulls_last_order)["document"].alias("first")
        ),
        "leader",
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    bit_counts, shingle_count, words = np.zeros(BITS, np.int64), 0, []
    for chunk in _TEXT_CHUNK_PATTERN.finditer(text):
        words = (
            words[max(len(words) - shingle_words + 1, 0) :] + chunk[0].lower().split()
        )
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts += to_bit_matrix(hashes).sum(axis=0, dtype=np.int32)
        shingle_count += len(hashes)
    if words and not shingle_count:
        return xxh64_intdigest(b" ".join(words), HASH_SEED).to_bytes(
            BITS // 8, "little"
        )
    return np.packbits(2 * bit_counts > shingle_count, bitorder="little").tobytes()


def _salt_skewed_buckets(entries_df: DataFrame, lane_rows: int) -> DataFrame:
    """Salt both sides of each skewed bucket and replicate every entry across the other side's salt values."""
    is_probe = F.col("is_probe")
    salt_count_cols = ("probe_lanes", "index_lanes")
    salt_count_exprs = [
        F.ceil(F.count_if(side_filter) / lane_rows)
        for side_filter in (is_probe, ~is_probe)
    ]
    salt_counts_df = (
        entries_df.groupBy("bucket")
        .agg(*salt_count_exprs)
        .toDF("bucket", *salt_count_cols)
        .filter(F.greatest(*salt_count_cols) > 1)
    )
    probe_salt_count, index_salt_count = (
        F.greatest(column, F.lit(1)) for column in salt_count_cols
    )

    salt = F.pmod(
        F.xxhash64("fingerprint"),
        F.when(is_probe, probe_salt_count).otherwise(index_salt_count),
    )
    other_salts = F.explode(
        F.sequence(
            F.lit(0), F.when(is_probe, index_salt_count).otherwise(probe_salt_count) - 1
        )
    )
    replicated_df = join_skewed(
        entries_df, materialize_and_broadcast_if_small(salt_counts_df), "bucket", "left"
    ).withColumn("other", other_salts)
    salted_key = F.when(is_probe, F.xxhash64("bucket", salt, "other")).otherwise(
        F.xxhash64("bucket", "other", salt)
    )
    return replicated_df.select(salted_key.alias("cell"), "fingerprint", "is_probe")


def _verify_candidates(entries: pa.Table, max_distance: int) -> pa.Table:
    salted_keys = entries["cell"].to_numpy()
    is_probe = entries["is_probe"].to_numpy()
    fingerprints, nodes = np.unique(
        entries["fingerprint"].to_numpy().view(np.uint64), return_inverse=True
    )
    order = salted_keys[~is_probe].argsort()
    index_keys = salted_keys[~is_probe][order]
    index_nodes = nodes[~is_probe][order]
    probe_nodes = nodes[is_probe]
    match_starts = np.searchsorted(index_keys, salted_keys[is_probe], "left")
    match_counts = (
        np.searchsorted(index_keys, salted_keys[is_probe], "right") - match_starts
    )

    roots = np.arange(len(fingerprints))
    for batch_slice in runs(lengths_to_offsets(match_counts)[:-1] // _PAIR_BATCH_SIZE):
        probes = probe_nodes[batch_slice].repeat(match_counts[batch_slice])
        candidates = index_nodes[
            concat_ranges(match_starts[batch_slice], match_counts[batch_slice])
        ]
        is_within_distance = (
            np.bitwise_count(fingerprints[probes] ^ fingerprints[candidates])
            <= max_distance
        )
        roots = _union_components(
            roots, probes[is_within_distance], candidates[is_within_distance]
        )
    child_nodes = np.flatnonzero(roots != np.arange(len(fingerprints)))
    signed_fingerprints = fingerprints.view(np.int64)
    return pa.table(
        {
            "low": signed_fingerprints[roots[child_nodes]],
            "high": signed_fingerprints[child_nodes],
        }
    )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the union-find trees of each node pair. `roots` is fully path-compressed on both input and output."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
