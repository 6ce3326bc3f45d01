"""All addresses, card numbers and phone numbers in these tests are synthetic."""

import hashlib
import math
import random
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from knotwork.llm import jobs
from knotwork.llm.identifiers import (
    find_seed_spans,
    find_candidate_spans,
    extract_context_patterns,
)
from knotwork.llm.personal_data import BootstrapThresholds, find_personal_data, redact
from tests.llm.corpus import (
    make_edge_case_documents,
    document,
    create_documents_df,
    generate_text,
    sorted_row_reprs,
    write_tables,
)
from tests.support.tables import read_export, records, collect_sorted_tuples

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a1 .-_@+()é٣😀",
    "0",
    "256",
    "0000",
    "1.2",
    "b@c.d",
    "4111 1111 1111 1111",
    "+1 (555) 010",
    "10.0.0.1",
]


def is_valid(kind: str, match: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", match)]
    if kind == "card":
        doubled = [2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]]
        return 12 <= len(digits) <= 19 and (sum(doubled) + sum(digits[::-2])) % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in match.split("."))
    return kind == "email" or 9 <= len(digits) <= 15


def reference_spans(text: str | None) -> list[tuple]:
    matches = [
        (kind, match)
        for kind, regex in PII_PATTERNS.items()
        for match in re.finditer(regex, text or "")
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda s: s[1],
    )


def reference_bootstrap(
    texts: list[str], thresholds: BootstrapThresholds = BootstrapThresholds()
) -> dict[tuple[str, str], float]:
    """Run the bootstrap in memory and return the confidence of each trusted (pattern, kind) pair."""
    known = {}
    patterns_by_identifier = {}
    identifiers_by_pattern = {}
    for text in texts:
        for span in [
            *find_seed_spans(text),
            *find_candidate_spans(text, find_seed_spans(text)),
        ]:
            identifier = text[span.start : span.end].lower()
            if span.kind:
                known[identifier] = max(
                    known.get(identifier, (1.0, "")), (1.0, span.kind)
                )
            for pattern in extract_context_patterns(text, span):
                patterns_by_identifier.setdefault(identifier, set()).add(pattern)
                identifiers_by_pattern.setdefault(pattern, set()).add(identifier)
    while True:
        trusted, known_count = {}, len(known)
        for pattern, identifiers in identifiers_by_pattern.items():
            evidence = [
                known.get(identifier, (0.0, None)) for identifier in identifiers
            ]
            hits, kind = max(
                (sum(score for score, label in evidence if label == kind), kind)
                for kind in PII_PATTERNS
            )
            trials = sum(
                score + (1 - score) * thresholds.unknown_weight for score, _ in evidence
            )
            z = 1.645
            margin = z * math.sqrt(
                hits / trials * (1 - hits / trials) / trials + (z / trials / 2) ** 2
            )
            confidence = (hits / trials + z * z / trials / 2 - margin) / (
                1 + z * z / trials
            )
            if confidence >= thresholds.min_confidence:
                trusted[pattern] = confidence, kind
        for identifier, patterns in patterns_by_identifier.items():
            votes = [trusted[pattern] for pattern in patterns & trusted.keys()]
            if votes and len(votes) / len(patterns) >= thresholds.min_trusted_share:
                known.setdefault(identifier, max(votes))
        if len(known) == known_count:
            return {
                (pattern, kind): confidence
                for pattern, (confidence, kind) in trusted.items()
            }


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_seed_spans_match_reference_regexes(text):
    assert find_seed_spans(text) == reference_spans(text)


def test_long_runs_take_linear_time():
    start_time = time.process_time()
    for text in (
        "a" * 10**6 + "@",
        "1" * 10**6,
        "1 " * 10**5,
        "9" * 9000 + ".1.1.1",
        "+1" * 10**5,
        " @a.b" * 10**5,
    ):
        assert find_seed_spans(text) == []
        list(find_candidate_spans(text, []))
    assert time.process_time() - start_time < 20


def test_bootstrap_finds_unseen_identifiers_over_two_iterations(spark):
    rng = random.Random(5)
    texts = [f"Phone: +1 (555) 010-{number:04}" for number in range(40)]
    texts += [
        f"Phone: 555-{number:04} ok. Please ring me on 555-{number:04}"
        for number in range(25)
    ]
    texts += [f"Please ring me on +1 (555) 011-{number:04}" for number in range(3)]
    texts += [f"Write to user{number}@mail.example" for number in range(20)]
    texts += [f"Order {number:07}" for number in range(60)] + [
        f"Order 10.0.0.{number}" for number in range(5)
    ]
    texts = [
        f"{generate_text(rng, 5)} {text} {generate_text(rng, 5)}" for text in texts
    ]
    expected_redactions = {
        "Please ring me on (020) 7946 0001.": "Please ring me on <phone>.",
        "😀 write to jo@localhost, or not": "😀 write to <email>, or not",
        "unrelated 555-0003": "unrelated <phone>",
        "Order 7654321 from 2024-01-15": "Order 7654321 from 2024-01-15",
        "a 10.0.0.1@mail.example b": "a <email> b",
    }
    documents = create_documents_df(
        spark,
        [document(*row) for row in enumerate([*texts, *expected_redactions])],
        "mentions",
        "row_no",
    )
    findings = find_personal_data(documents)
    redacted_df = documents.join(findings.documents, "doc_id").select(
        "text", redact(F.col("text"), F.col("spans"))
    )
    assert {
        text: masked
        for text, masked in collect_sorted_tuples(redacted_df)
        if text in expected_redactions
    } == expected_redactions
    trusted = dict(collect_sorted_tuples(findings.patterns, "pattern", "kind"))
    assert (
        trusted["phone : {}"],
        trusted["ring me on {}"],
        trusted["write to {}"],
    ) == ("phone", "phone", "email")
    assert "order {}" not in trusted
    confidences = {
        (pattern, kind): confidence
        for pattern, kind, confidence in collect_sorted_tuples(findings.patterns)
    }
    assert confidences == pytest.approx(
        reference_bootstrap([*texts, *expected_redactions])
    )


def test_tie_resolves_to_last_kind_in_sort_order(spark):
    texts = [
        f"contact {identifier}"
        for n in range(12)
        for identifier in (f"user{n}@mail.example", f"+1 (555) 010-00{n:02}")
    ]
    documents = create_documents_df(spark, [document(*row) for row in enumerate(texts)])
    assert collect_sorted_tuples(
        find_personal_data(documents, BootstrapThresholds(0.3)).patterns,
        "pattern",
        "kind",
    ) == [("contact {}", "phone")]


def test_duplicates_of_one_seed_yield_no_trusted_patterns(spark):
    rows = [document(doc_id, "Phone: +1 (555) 010-0000") for doc_id in range(50)] + [
        document(50, "Phone: 555-0101")
    ]
    assert records(find_personal_data(create_documents_df(spark, rows)).patterns) == []


def test_empty_table(spark):
    assert records(find_personal_data(create_documents_df(spark, [])).documents) == []


def test_job_reports_all_seed_spans_and_none_for_clean_documents(
    spark, sample_dir, tmp_path
):
    duplicate_row = document(None, "😀 1.2.3.4@a.example +1 555 010 0000")
    rows = [
        *read_export(sample_dir, "documents"),
        *make_edge_case_documents(),
        duplicate_row,
        duplicate_row,
    ]
    expected = []
    for row in rows:
        spans = reference_spans(row["text"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PII_PATTERNS]
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    result_df = jobs.personal_data_spans(
        spark,
        write_tables(tmp_path, documents=create_documents_df(spark, rows, "spans")),
    )
    assert sorted_row_reprs(collect_sorted_tuples(result_df)) == sorted_row_reprs(
        expected
    )
