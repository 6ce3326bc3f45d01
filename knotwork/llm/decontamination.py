"""Detect benchmark contamination in training documents using a positional inverted index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.llm.columns import document_key, unpack_row, pack_row
from knotwork.llm.phrase_index import PhraseIndex, build_postings, extract_terms
from knotwork.plans.frames import repartition_small_scan
from knotwork.plans.scratch import materialize, release
from knotwork.plans.skew import (
    join_skewed,
    materialize_and_broadcast_if_small,
    where_not_in,
)

WINDOW_WORDS = 10
SLOP = 1


def measure_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    slop: int = SLOP,
    index: PhraseIndex | None = None,
) -> DataFrame:
    """Report the overlap of each row of `documents` (`doc_id`, `text`) with `benchmark` (`item_id`, `text`).

    Each item is split into sliding windows of `window_words` words; a shorter item is one window. The result has
    `doc_id`, `n_words`, `hit_positions` (positions of words in any exact window match), `item_ids` (items with an
    exact match) and `near_item_ids` (items with only proximity matches, where words occur up to `slop` positions
    later). Arrays are sorted. Pass a stored `index` of these documents to check another benchmark without reindexing.

    Null and empty texts have no words. Duplicate rows get identical results, and different texts with the same id or
    a null id are evaluated separately. Duplicate items count once; an item with a null id contributes hit positions
    but is not listed. Texts are indexed without truncation. Other columns are ignored. An empty benchmark produces no
    matches.
    """
    windows = _build_benchmark_windows(benchmark, window_words)
    postings = None if index else _build_window_postings(documents, windows)
    index = index or PhraseIndex(postings)
    matches = index.search(windows.drop("item_id").distinct(), slop)
    word_counts = materialize(index.word_counts())
    release(postings)

    word_positions = F.explode(
        F.sequence("start", F.col("start") + F.col("length") - 1)
    )
    hits = matches.filter("is_exact").select(
        "document", word_positions.alias("position")
    )
    hits = hits.groupBy("document").agg(
        F.sort_array(F.collect_set("position")).alias("hit_positions")
    )

    matched_items = join_skewed(
        matches.select("phrase_id", "document", "is_exact").distinct(),
        windows,
        "phrase_id",
    )
    exact_items = F.collect_set(F.when(F.col("is_exact"), F.col("item_id")))
    matched_items = matched_items.groupBy("document").agg(
        F.sort_array(exact_items).alias("item_ids"),
        F.sort_array(F.array_except(F.collect_set("item_id"), exact_items)).alias(
            "near_item_ids"
        ),
    )

    overlap = word_counts.join(hits, "document", "left").join(
        matched_items, "document", "left"
    )
    document_keys = documents.select("doc_id", document_key())
    return join_skewed(document_keys, overlap, "document", "left").select(
        "doc_id",
        F.coalesce("n_words", F.lit(0)).alias("n_words"),
        *[
            F.coalesce(name, F.array()).alias(name)
            for name in ("hit_positions", "item_ids", "near_item_ids")
        ],
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, *, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows in which `measure_contamination` finds no exact match, preserving all columns."""
    windows = _build_benchmark_windows(benchmark, window_words)
    postings = _build_window_postings(documents, windows)
    matches = PhraseIndex(postings).search(windows.drop("item_id").distinct())
    contaminated_keys = materialize_and_broadcast_if_small(
        matches.select("document").distinct()
    )
    release(postings, matches)
    keyed_documents = documents.select(pack_row(), document_key())
    return unpack_row(where_not_in(keyed_documents, contaminated_keys, "document"))


def _build_window_postings(documents: DataFrame, windows: DataFrame) -> DataFrame:
    repartitioned = repartition_small_scan(documents.select("doc_id", "text"), "doc_id")
    return materialize(
        build_postings(repartitioned, windows.select(F.explode("terms")))
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return `item_id` and `terms` for each distinct window of each item. Identical windows share a `phrase_id`."""
    if window_words < 1:
        raise ValueError("window_words must be positive")
    items = benchmark.select("item_id", extract_terms("text").alias("words")).filter(
        F.size("words") > 0
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    windows = F.transform(starts, lambda start: F.slice("words", start, window_words))
    windows = items.select("item_id", F.explode(windows).alias("terms")).distinct()
    return windows.withColumn("phrase_id", F.xxhash64("terms"))
