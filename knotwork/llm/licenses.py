"""Detect license text in documents by diagonal voting, using only DataFrame operations.

Each word n-gram in a document is joined to its positions in the templates. An exact copy of a template puts all its
hits on one diagonal (document position minus template position), and each inserted or deleted word shifts later hits
to an adjacent diagonal. Adjacent diagonals are therefore merged into overlapping bands, so that one band contains all
hits of a match. An edit changes at most n n-grams, which determines the minimum vote count for a band (Rasmussen,
Stoye and Myers, 2006). Candidate spans are then verified by word-level edit distance.

Each hit carries the next few words as context, from which its span is reconstructed. The corpus is therefore read once
and never shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from knotwork.llm.columns import ascii_lower, text_or_empty
from knotwork.plans.frames import repartition_small_scan
from knotwork.plans.scratch import materialize
from knotwork.plans.skew import (
    broadcast_if_small,
    join_skewed,
    materialize_and_broadcast_if_small,
    materialize_with_size,
)

NGRAM_WORDS = 3
CONTEXT_WORDS = 12
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_CHUNK_WORDS = 256
_BASE_CODE_POINT = 0x10000


def scan_licenses(
    documents: DataFrame,
    templates: DataFrame,
    *,
    gram_words: int = NGRAM_WORDS,
    reach_words: int = CONTEXT_WORDS,
) -> DataFrame:
    """Match `templates` (name, label, text, min_similarity) against the full `text` of each document.

    Returns one row per input row with `doc_id`, `n_words` and sorted `spans`. Each span has `start` and `end`
    (zero-based word offsets, end exclusive), the template's `name` and `label`, and a `similarity` of
    1 - edits / template word count. Words are runs of digits, case-insensitive ASCII letters and non-ASCII characters.
    A word more than `reach_words` past the start of the previous matching n-gram counts as an edit.

    Every occurrence of an exact-match template is returned. When fuzzy matches overlap by half or more, only the one
    that accounts for the most words is kept, with ties broken by name. A template shorter than `gram_words` is treated
    as a single n-gram, an empty template matches nothing, and a null `min_similarity` requires an exact match.

    Null or empty text has no words. Duplicate rows and rows with a null id are treated as separate documents. Cost is
    linear in text length, even for very long texts. Other columns are ignored, and empty input gives an empty result.
    """
    if not 1 <= gram_words <= reach_words:
        raise ValueError("gram_words must be positive, and at most reach_words")
    prepared_templates, template_bytes = materialize_with_size(
        _prepare_templates(templates, gram_words)
    )
    ngram_sizes = sorted(
        size for (size,) in prepared_templates.select("gram_size").distinct().collect()
    ) or [gram_words]
    template_ngrams = _extract_ngrams(
        prepared_templates, ngram_sizes, reach_words
    ).filter("k = gram_size AND position + k <= n_words")
    ngram_index = template_ngrams.select(
        "gram", "template", "max_edits", "min_votes", F.col("position").alias("place")
    )

    texts = repartition_small_scan(documents.select("doc_id", "text"), "doc_id")
    tokenized = texts.select(
        "doc_id", F.monotonically_increasing_id().alias("row_no"), _tokenize()
    )
    ngrams = _extract_ngrams(tokenized, ngram_sizes, reach_words)
    ngrams = ngrams.withColumn(
        "is_first",
        (F.coalesce("position", F.lit(0)) == 0) & (F.col("k") == ngram_sizes[0]),
    )
    # Keep each document's first n-gram even if it is unmatched, so the same pass also lists every document.
    joined = ngrams.join(
        materialize_and_broadcast_if_small(ngram_index), "gram", "left"
    ).filter("is_first OR template IS NOT NULL")
    hits = materialize(joined.drop("gram", "k"))

    candidates = _find_candidate_bands(hits.filter(F.col("template").isNotNull()))
    spans = _verify_candidates(
        join_skewed(
            candidates,
            broadcast_if_small(prepared_templates, template_bytes),
            "template",
        )
    )
    span = F.struct("start", "end", "name", "label", "similarity")
    spans_by_document = (
        _deduplicate_spans(spans)
        .groupBy("row_no")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )
    scanned = (
        hits.filter("is_first")
        .select("row_no", "doc_id", "n_words")
        .distinct()
        .join(spans_by_document, "row_no", "left")
    )
    return scanned.select(
        "doc_id",
        F.col("n_words").cast("long"),
        F.coalesce("spans", F.array()).alias("spans"),
    )


def _tokenize() -> Column:
    return F.regexp_extract_all(ascii_lower(text_or_empty()), F.lit(_WORD), 0).alias(
        "words"
    )


def _prepare_templates(templates: DataFrame, gram_words: int) -> DataFrame:
    """Tokenize and deduplicate templates, and compute each one's maximum edit distance and minimum vote count."""
    length = F.size("words")
    max_edit_ratio = 1 - F.least(
        F.greatest(F.coalesce("min_similarity", F.lit(1.0)), F.lit(0.0)), F.lit(1.0)
    )
    max_edits = F.floor(F.round(max_edit_ratio * length, 9)).cast("int")
    ngram_size = F.least(length, F.lit(gram_words))
    distinct_templates = (
        templates.select("name", "label", "min_similarity", _tokenize())
        .filter(length > 0)
        .distinct()
    )
    return distinct_templates.select(
        F.monotonically_increasing_id().alias("template"),
        "name",
        "label",
        "words",
        ngram_size.alias("gram_size"),
        max_edits.alias("max_edits"),
        F.greatest(length + 1 - ngram_size * (max_edits + 1), F.lit(1)).alias(
            "min_votes"
        ),
    )


def _extract_ngrams(
    df: DataFrame, ngram_sizes: list[int], context_words: int
) -> DataFrame:
    """Return the n-gram hash (`gram`) and the `context` words starting at each `position`, for each size `k`.

    `words` is first split into overlapping chunks, so the exploded rows never carry the full text of a long document.
    """
    passthrough_columns = [*(name for name in df.columns if name != "words"), "n_words"]
    chunk_starts = F.sequence(
        F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(_CHUNK_WORDS)
    )
    chunks = F.transform(
        chunk_starts,
        lambda start: F.slice("words", start + 1, _CHUNK_WORDS + context_words),
    )
    index, k = F.col("index"), F.col("k")
    ngram_hash = F.xxhash64(
        k,
        *[
            F.when(k > offset, F.get("stretch", index + offset))
            for offset in range(max(ngram_sizes))
        ],
    )
    return (
        df.withColumn("n_words", F.size("words"))
        .select(
            *passthrough_columns,
            F.posexplode_outer(chunks).alias("stretch_no", "stretch"),
        )
        .select("*", F.posexplode_outer("stretch").alias("index", "word"))
        .filter(index.isNull() | (index < _CHUNK_WORDS))
        .withColumn("k", F.explode(F.lit(ngram_sizes)))
        .select(
            *passthrough_columns,
            k,
            (F.col("stretch_no") * _CHUNK_WORDS + index).alias("position"),
            ngram_hash.alias("gram"),
            F.slice("stretch", index + 1, context_words).alias("context"),
        )
    )


def _find_candidate_bands(hits: DataFrame) -> DataFrame:
    """Return the sorted `hits` of each band that reaches `min_votes`. For exact matches, a band is one diagonal."""
    group_keys = ["row_no", "template", "max_edits", "min_votes"]
    diagonals = (
        hits.repartition("row_no", "template")
        .groupBy(*group_keys, (F.col("position") - F.col("place")).alias("diagonal"))
        .agg(
            F.count("*").alias("votes"),
            F.collect_list(F.struct("position", "context")).alias("hits"),
        )
    )
    base_band = F.floor(F.col("diagonal") / (F.col("max_edits") + 1))
    bands = F.sequence(base_band - F.least("max_edits", F.lit(1)), base_band)
    grouped = diagonals.withColumn("band", F.explode(bands)).groupBy(
        *group_keys, "band"
    )
    band_votes = grouped.agg(
        F.sum("votes").alias("votes"), F.flatten(F.collect_list("hits")).alias("hits")
    )
    return band_votes.filter("votes >= min_votes").select(
        "row_no", "template", F.sort_array("hits").alias("hits")
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Return the spans within `max_edits` of their template. Words are encoded as characters for `levenshtein`."""

    def to_char(word_id: Column) -> Column:
        return F.decode(
            F.unhex(F.lpad(F.hex(word_id + _BASE_CODE_POINT), 8, "0")), "UTF-32"
        )

    def encode_words(words: Column) -> Column:
        return F.array_join(
            F.transform(words, lambda word: to_char(F.array_position("words", word))),
            "",
        )

    def encode_until_next_hit(hit: Column, index: Column) -> Column:
        width = F.coalesce(
            F.get("hits", index + 1)["position"] - hit["position"], "gram_size"
        )
        return F.rpad(
            encode_words(F.slice(hit["context"], 1, width)), width, to_char(F.lit(0))
        )

    encoded_span = F.array_join(F.transform("hits", encode_until_next_hit), "")
    edits = F.col("edits")
    scored = candidates.withColumn(
        "edits",
        F.explode(F.array(F.levenshtein(encoded_span, encode_words(F.col("words"))))),
    )
    return scored.filter(edits <= F.col("max_edits")).select(
        "row_no",
        "name",
        "label",
        F.array_min("hits.position").cast("long").alias("start"),
        (F.array_max("hits.position") + F.col("gram_size")).cast("long").alias("end"),
        (1 - edits / F.size("words")).alias("similarity"),
        (F.size("words") - 2 * edits).alias("explained"),
        (F.col("max_edits") == 0).alias("is_exact"),
    )


def _deduplicate_spans(spans: DataFrame) -> DataFrame:
    """Keep all spans of exact-match templates, and the best span from each group of overlapping fuzzy matches.

    Duplicates occur when two bands, or the notices of related licenses, match the same text.
    """
    position_window = Window.partitionBy("row_no", "is_exact").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        position_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    rank_window = Window.partitionBy("row_no", "is_exact", "site").orderBy(
        F.desc("explained"), "name", "start", "end"
    )
    return (
        spans.repartition("row_no")
        .withColumn("opens", F.col("start") + F.col("end") > 2 * previous_max_end)
        .withColumn("site", F.count_if("opens").over(position_window))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter("is_exact OR rank = 1")
    )
