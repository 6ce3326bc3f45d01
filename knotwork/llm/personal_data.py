"""Personal data (PII) detection by pattern bootstrapping (Agichtein and Gravano, 2000; Yangarber, 2003).

Addresses and numbers in known formats are the seeds, and their surrounding words become context patterns. A pattern is
trusted for a kind if most identifiers it matches are of that kind. Unknown identifiers that match trusted patterns then
become new seeds. Both steps are aggregations over the corpus-wide graph of patterns and identifiers.
"""

from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_128_digest

from knotwork.llm.columns import text_or_empty
from knotwork.llm.identifiers import (
    KINDS,
    find_seed_spans,
    find_candidate_spans,
    extract_context_patterns,
)
from knotwork.plans.frames import repartition_small_scan
from knotwork.plans.scratch import materialize, materialize_with_metric, release
from knotwork.plans.skew import (
    broadcast_if_small,
    join_skewed,
    materialize_with_size,
    where_not_in,
)

_SPAN_FIELDS = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
_MENTIONS_TYPE = pa.list_(
    pa.struct(
        [
            *_SPAN_FIELDS,
            ("identifier", pa.binary()),
            ("patterns", pa.list_(pa.string())),
        ]
    )
)
_Z_SCORE_ONE_SIDED_95 = 1.645


@dataclass(frozen=True)
class BootstrapThresholds:
    """Thresholds for accepting patterns and identifiers during bootstrapping.

    A pattern's confidence is the lower 95% bound of its precision over distinct identifiers. An identifier of another
    kind counts as a false positive, and an unknown one as `unknown_weight` of a false positive. A pattern is trusted if
    its confidence is at least `min_confidence`. An identifier is accepted if at least `min_trusted_share` of its
    patterns are trusted, which excludes generic strings. It is then weighted by the confidence of its best pattern.
    """

    min_confidence: float = 0.65
    unknown_weight: float = 0.25
    min_trusted_share: float = 0.05


class PersonalDataResult(NamedTuple):
    """`documents` has each row's `doc_id` and its `spans`; `patterns` has each trusted `pattern`, `kind`, `confidence`.

    A span has a `kind`, a `start` and an exclusive `end` in code points, a `confidence`, and an `is_base` flag that
    is true if it matches a known format. Spans are ordered by start and then by kind.
    """

    documents: DataFrame
    patterns: DataFrame


def find_personal_data(
    documents: DataFrame, thresholds: BootstrapThresholds = BootstrapThresholds()
) -> PersonalDataResult:
    """Find email addresses, IP addresses, card and phone numbers in each `text`, iterating until convergence.

    Spans in known formats are always kept, and may overlap if their kinds differ. A discovered identifier is marked
    wherever it occurs, unless it overlaps such a span. Null and empty texts have no spans. Duplicate rows get identical
    output and add no evidence, and rows with a null id are processed normally. Ties go to the kind that sorts last.
    Very long texts are scanned in full, in linear time. Other columns are ignored; empty input produces empty results.
    """
    texts = repartition_small_scan(documents.select("doc_id", "text"), "doc_id")
    scanned = texts.select(
        "doc_id",
        _extract_mentions(F.make_valid_utf8(text_or_empty())).alias("mentions"),
    )
    scanned = materialize(scanned.withColumn("row_no", F.monotonically_increasing_id()))
    mentions = scanned.select("row_no", F.inline("mentions"))

    is_seed = F.col("kind").isNotNull()
    full_confidence = F.lit(1.0).alias("confidence")
    seeds = (
        mentions.where(is_seed)
        .groupBy("identifier")
        .agg(F.max("kind").alias("kind"), full_confidence)
    )
    edges = materialize(
        mentions.select("identifier", F.explode("patterns").alias("pattern")).distinct()
    )
    known_identifiers, patterns = _bootstrap(edges, seeds, thresholds)
    release(edges)

    location_cols = ["row_no", "start", "end"]
    seed_spans = mentions.where(is_seed).select(
        *location_cols, "kind", full_confidence, F.lit(True).alias("is_base")
    )
    discovered_spans = join_skewed(
        mentions.where(~is_seed).select(*location_cols, "identifier"),
        known_identifiers,
        "identifier",
    )
    spans = seed_spans.union(
        discovered_spans.select(*location_cols, "kind", "confidence", F.lit(False))
    )
    span = F.struct("kind", "start", "end", "confidence", "is_base").alias("span")
    kind_order = F.array_position(F.lit(list(KINDS)), F.col("kind"))
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", kind_order, span)))
    spans_by_row = spans.groupBy("row_no").agg(sorted_spans["span"].alias("spans"))
    annotated = scanned.select("doc_id", "row_no").join(spans_by_row, "row_no", "left")
    return PersonalDataResult(
        annotated.select("doc_id", F.coalesce("spans", F.array()).alias("spans")),
        patterns,
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in the text with its kind in angle brackets. Overlapping spans share one placeholder."""

    def make_state(output: Column, offset: Column) -> Column:
        return F.struct(output.alias("done"), offset.alias("reach"))

    def redact_span(acc: Column, span: Column) -> Column:
        output, offset = acc["done"], acc["reach"]
        redacted = F.concat(
            output,
            text.substr(offset + 1, span["start"] - offset),
            F.lit("<"),
            span["kind"],
            F.lit(">"),
        )
        return make_state(
            F.when(span["start"] >= offset, redacted).otherwise(output),
            F.greatest(offset, span["end"]),
        )

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc["done"], text.substr(acc["reach"] + 1, F.length(text)))

    return F.aggregate(
        spans, make_state(F.lit(""), F.lit(0)), redact_span, append_remainder
    )


def _extract_mentions(text: Column) -> Column:
    """Extract seed and candidate mentions from a text. Identifiers are emitted only as hashes."""

    def scan(text: str) -> list[tuple]:
        seed_spans = find_seed_spans(text)
        return [
            (
                *span,
                xxh3_128_digest(text[span.start : span.end].lower().encode()),
                extract_context_patterns(text, span),
            )
            for span in (*seed_spans, *find_candidate_spans(text, seed_spans))
        ]

    @F.arrow_udf(from_arrow_type(_MENTIONS_TYPE))
    def extract_mentions_udf(texts: pa.Array) -> pa.Array:
        return pa.array([scan(value.as_py()) for value in texts], _MENTIONS_TYPE)

    return extract_mentions_udf(text)


def _bootstrap(
    edges: DataFrame, seeds: DataFrame, thresholds: BootstrapThresholds
) -> tuple[DataFrame, DataFrame]:
    """Return all known identifiers and trusted patterns. Iterations only add identifiers, so the loop terminates."""
    known_identifiers, known_count = materialize_with_metric(seeds)
    while True:
        patterns, pattern_bytes = materialize_with_size(
            _select_trusted_patterns(edges, known_identifiers, thresholds)
        )
        if not pattern_bytes:
            return known_identifiers, patterns
        accepted = _select_accepted_identifiers(
            edges, broadcast_if_small(patterns, pattern_bytes), thresholds
        )
        new_identifiers = where_not_in(
            accepted, known_identifiers.select("identifier"), "identifier"
        )
        updated_identifiers, count = materialize_with_metric(
            known_identifiers.union(new_identifiers)
        )
        release(known_identifiers)
        if count == known_count:
            return updated_identifiers, patterns
        release(patterns)
        known_identifiers = updated_identifiers
        known_count = count


def _select_trusted_patterns(
    edges: DataFrame, known_identifiers: DataFrame, thresholds: BootstrapThresholds
) -> DataFrame:
    kind = F.col("kind")
    hits_by_kind = [
        F.struct(
            F.sum(F.when(kind == kind_name, F.col("confidence"))).alias("hits"),
            F.lit(kind_name).alias("kind"),
        )
        for kind_name in KINDS
    ]
    identifier_confidence = F.coalesce("confidence", F.lit(0.0))
    trials = F.sum(
        identifier_confidence + (1 - identifier_confidence) * thresholds.unknown_weight
    )
    stats = join_skewed(edges, known_identifiers, "identifier", "left").groupBy(
        "pattern"
    )
    stats = stats.agg(F.greatest(*hits_by_kind).alias("best"), trials.alias("trials"))
    confidence = _wilson_lower_bound(F.col("best.hits"), F.col("trials")).alias(
        "confidence"
    )
    return stats.select("pattern", "best.kind", confidence).where(
        F.col("confidence") >= thresholds.min_confidence
    )


def _select_accepted_identifiers(
    edges: DataFrame, patterns: DataFrame, thresholds: BootstrapThresholds
) -> DataFrame:
    best_match = F.max(F.struct("confidence", "kind"))
    trusted_share = F.count("kind") / F.count("*")
    stats = join_skewed(edges, patterns, "pattern", "left").groupBy("identifier")
    stats = stats.agg(best_match.alias("best"), trusted_share.alias("share"))
    accepted = stats.where(
        (F.col("share") > 0) & (F.col("share") >= thresholds.min_trusted_share)
    )
    return accepted.select("identifier", "best.kind", "best.confidence")


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval for a proportion."""
    z = _Z_SCORE_ONE_SIDED_95
    return (
        successes
        + z**2 / 2
        - z * F.sqrt(successes * F.try_divide(trials - successes, trials) + z**2 / 4)
    ) / (trials + z**2)
