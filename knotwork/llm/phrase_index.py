"""A positional inverted index for batch phrase search over a corpus, using only DataFrame operations."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from knotwork.llm.columns import ascii_lower, document_key, text_or_empty
from knotwork.plans.scratch import materialize, release
from knotwork.plans.skew import (
    broadcast_if_small,
    join_skewed,
    materialize_and_broadcast_if_small,
    materialize_with_size,
    where_in,
)

# Words are runs of ASCII letters, digits and non-ASCII characters.
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_CANDIDATE_KEY = ["phrase_id", "document", "start"]


def extract_terms(text: Column | str) -> Column:
    """Tokenize text into index terms: 64-bit hashes of the ASCII-lowercased words. Null text yields no terms."""
    return F.transform(_tokenize(text), _hash_term)


def build_postings(
    documents: DataFrame, vocabulary: DataFrame | None = None
) -> DataFrame:
    """Return one posting per word occurrence: its `term`, the document's `doc_id` and `digest`, and its `position`.

    If queries will only use a known `vocabulary`, pass it to drop the postings of all other terms. The last posting of
    each document is always kept, because it gives the document's length.
    """
    tokenized = documents.select(
        "doc_id",
        document_key()["digest"].alias("digest"),
        _tokenize("text").alias("words"),
    )
    # With a non-outer explode, Spark would tokenize each text two more times to filter out those with no words.
    exploded_words = F.posexplode_outer("words").alias("position", "word")
    words = tokenized.withColumn("last", F.size("words") - 1).select(
        "doc_id", "digest", "last", exploded_words
    )
    postings = words.filter(F.col("position").isNotNull()).withColumn(
        "term", _hash_term(F.col("word"))
    )
    if vocabulary is not None:
        vocabulary_terms = materialize_and_broadcast_if_small(
            vocabulary.toDF("term").distinct().withColumn("is_wanted", F.lit(True))
        )
        postings = postings.join(vocabulary_terms, "term", "left").filter(
            "is_wanted OR position = last"
        )
    return postings.select("term", "doc_id", "digest", "position")


@dataclass(frozen=True)
class PhraseIndex:
    """Phrase search over the stored output of `build_postings`. One table can serve any number of benchmarks.

    The postings stay partitioned by document, as they were written, so frequent terms do not cause skew.
    A search scans them and shuffles only the posting lists of rare terms and the postings of candidate documents.
    """

    postings: DataFrame

    def word_counts(self) -> DataFrame:
        """Return `n_words` for each `document` with at least one word."""
        counts = self.postings.groupBy("doc_id", "digest").agg(
            (F.max("position") + 1).cast("long").alias("n_words")
        )
        return _with_document_key(counts)

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return a scratch table of matches for `phrases`, each of which has a unique `phrase_id` and a `terms` array.

        A match has the `phrase_id`, the `document`, a `start` and the phrase's `length`. Each term occurs at its
        expected offset from `start` or up to `slop` words later, so an insertion costs 1 and a transposition 2.
        `is_exact` is true if no term is shifted, and false for a proximity match.
        """
        if slop < 0:
            raise ValueError("slop must not be negative")
        start = F.col("start")
        terms, term_bytes = materialize_with_size(self._ranked_terms(phrases))
        rare_terms = broadcast_if_small(terms.filter(F.col("rarity") <= 2), term_bytes)
        rare_postings = materialize(_filter_by_terms(self.postings, rare_terms))

        def find_candidate_starts(rarity: Column | int) -> DataFrame:
            matched = _with_document_key(
                join_skewed(
                    rare_postings, rare_terms.filter(F.col("rarity") == rarity), "term"
                )
            )
            return matched.withColumn(
                "start", F.col("position") - F.col("offset")
            ).select(*_CANDIDATE_KEY)

        rarest = find_candidate_starts(1).withColumn(
            "nearby", F.explode(F.sequence(start - slop, start + slop))
        )
        second_rarest = find_candidate_starts(
            F.least("length", F.lit(2))
        ).withColumnRenamed("start", "nearby")
        intersection = join_skewed(
            rarest, second_rarest, ["phrase_id", "document", "nearby"], "left_semi"
        )
        expanded_starts = intersection.withColumn(
            "start", F.explode(F.sequence(start - slop, start))
        )
        candidates = materialize(expanded_starts.select(*_CANDIDATE_KEY).distinct())

        # The remaining posting lists are long, so filter them to the candidate documents before intersecting.
        expected = join_skewed(
            candidates, broadcast_if_small(terms, term_bytes), "phrase_id"
        )
        expected = expected.withColumn(
            "shift", F.explode(F.sequence(F.lit(0), F.lit(slop)))
        )
        expected = expected.withColumn(
            "position", start + F.col("offset") + F.col("shift")
        )
        candidate_postings = self.postings.join(
            materialize_and_broadcast_if_small(
                candidates.select("document.digest").distinct()
            ),
            "digest",
            "semi",
        )
        candidate_postings = _with_document_key(
            _filter_by_terms(candidate_postings, broadcast_if_small(terms, term_bytes))
        )
        matched_terms = expected.join(
            candidate_postings, ["document", "position", "term"]
        )
        min_shifts = matched_terms.groupBy(*_CANDIDATE_KEY, "length", "offset").agg(
            F.min("shift").alias("shift")
        )
        is_match = ((F.count("*") == F.col("length")) & (F.min("shift") == 0)).alias(
            "is_match"
        )
        evaluated = min_shifts.groupBy(*_CANDIDATE_KEY, "length").agg(
            is_match, (F.max("shift") == 0).alias("is_exact")
        )
        matches = materialize(evaluated.filter("is_match").drop("is_match"))
        release(terms, rare_postings, candidates)
        return matches

    def _ranked_terms(self, phrases: DataFrame) -> DataFrame:
        """Return each phrase `term` with its `offset` and `rarity` rank (1 is the phrase's rarest in the corpus)."""
        exploded_terms = F.posexplode("terms").alias("offset", "term")
        terms = phrases.select(
            "phrase_id", F.size("terms").alias("length"), exploded_terms
        )
        vocabulary = materialize_and_broadcast_if_small(terms.select("term").distinct())
        frequencies = (
            _filter_by_terms(self.postings, vocabulary).groupBy("term").count()
        )
        rarity_window = Window.partitionBy("phrase_id").orderBy(
            F.asc_nulls_first("count"), "offset"
        )
        terms_with_counts = join_skewed(terms, frequencies, "term", "left")
        return terms_with_counts.withColumn(
            "rarity", F.row_number().over(rarity_window)
        ).drop("count")


def _tokenize(text: Column | str) -> Column:
    return F.regexp_extract_all(text_or_empty(text), F.lit(_WORD), 0)


def _hash_term(word: Column) -> Column:
    return F.xxhash64(ascii_lower(word))


def _filter_by_terms(postings: DataFrame, terms: DataFrame) -> DataFrame:
    return where_in(postings, terms.select("term"), "term")


def _with_document_key(df: DataFrame) -> DataFrame:
    return df.withColumn("document", F.struct("doc_id", "digest")).drop(
        "doc_id", "digest"
    )
