import random
import re

import pytest

from knotwork.llm import jobs
from knotwork.llm.license_templates import (
    BASE_PHRASES,
    LICENSE_NAMES,
    NOTICES,
    build_template_table,
)
from knotwork.llm.licenses import scan_licenses
from knotwork.plans import skew
from tests.llm.corpus import (
    make_edge_case_documents,
    document,
    create_documents_df,
    generate_text,
    sorted_row_reprs,
    write_tables,
)
from tests.support.session import get_query_plan
from tests.support.tables import create_df, records, collect_sorted_tuples

TEMPLATES_SCHEMA = "name string, label string, text string, min_similarity double"


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def find_phrase_matches(
    words: list[str], phrases: dict[str, str]
) -> list[tuple[int, str]]:
    tokenized_phrases = [
        (split_words(phrase), label) for phrase, label in phrases.items()
    ]
    return [
        (start, label)
        for start in range(len(words))
        for tokens, label in tokenized_phrases
        if words[start : start + len(tokens)] == tokens
    ]


def edit_distance(template: list[str], words: list[str], anywhere: bool = False) -> int:
    row = [0] * (len(words) + 1) if anywhere else list(range(len(words) + 1))
    for template_word in template:
        prev_row, row = row, [row[0] + 1]
        for i, word in enumerate(words):
            row.append(
                min(
                    prev_row[i] + (word != template_word),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def test_job_finds_all_phrase_occurrences_in_edge_cases(spark, tmp_path):
    rng = random.Random(2)
    texts = [
        "CC-BY",
        "cc by cc cc by_nc",
        "cc",
        "by cc",
        "All Rights\nReserved.",
        "all rights reservedé",
        "ｃｃ by",
    ]
    texts += [
        "GNU Lesser General Public License; MIT license",
        "general public",
        "ALL RİGHTS RESERVED",
    ]
    texts += ["cc by " * 3000]
    texts += [
        f"{generate_text(rng, prefix_length)} all rights reserved"
        for prefix_length in (253, 254, 255, 256, 511, 30_000)
    ]
    license_rows = [document(1000 + i, text) for i, text in enumerate(texts)]
    rows = [
        *make_edge_case_documents(),
        *license_rows,
        license_rows[1],
        document(None, "cc by"),
        document(1000, "mit license"),
    ]
    documents_df = create_documents_df(
        spark, rows, "words", "position", "gram", "template", "row_no", "spans"
    )
    labelled_df = jobs.license_labels(
        spark, write_tables(tmp_path, documents=documents_df)
    )

    expected = []
    for row in rows:
        words = split_words(row["text"])
        base_matches, all_matches = find_phrase_matches(
            words, BASE_PHRASES
        ), find_phrase_matches(words, BASE_PHRASES | LICENSE_NAMES)
        starts = [start for start, _ in base_matches]
        labels = [
            ",".join(sorted({label for _, label in matches}))
            for matches in (base_matches, all_matches)
        ]
        start_bounds = min(starts, default=None), max(starts, default=None)
        expected.append(
            (
                row["doc_id"],
                len(words),
                len(base_matches),
                *start_bounds,
                *labels,
                float(bool(all_matches)),
            )
        )
    assert sorted_row_reprs(collect_sorted_tuples(labelled_df)) == sorted_row_reprs(
        expected
    )
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD",
        get_query_plan(labelled_df) + get_query_plan(build_template_table(spark)),
    )


@pytest.mark.parametrize("broadcast_bytes", [skew.MAX_BROADCAST_BYTES, -1])
def test_fuzzy_matches_notices_with_correct_edit_distance(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(5)
    notices = {
        label: NOTICES[label] for label in ("apache", "bsd", "isc", "mit", "mpl")
    }
    rows, expected_labels = [], {}
    for doc_id in range(150):
        expected_labels[doc_id] = label = rng.choice(list(notices))
        words = split_words(notices[label])
        for _ in range(doc_id % 12):
            position = rng.randrange(3, len(words) - 4)
            words[position : position + rng.randint(0, 1)] = ["changed"] * rng.randint(
                0, 1
            )
        rows.append(
            document(
                doc_id,
                f"{generate_text(rng, rng.randint(0, 300))} {' '.join(words)} {generate_text(rng, 9)}",
            )
        )
    scanned_df = scan_licenses(
        create_documents_df(spark, rows, "hits", "k"),
        build_template_table(spark, {}, notices),
    )

    spans_by_doc_id = dict(
        collect_sorted_tuples(scanned_df.selectExpr("doc_id", "to_json(spans)"))
    )
    assert 100 < sum(spans != "[]" for spans in spans_by_doc_id.values()) < len(rows)
    for row in records(scanned_df):
        words = split_words(rows[row["doc_id"]]["text"])
        template = split_words(notices[expected_labels[row["doc_id"]]])
        distance = edit_distance(template, words, anywhere=True)
        assert len(row["spans"]) == (5 * distance <= len(template))
        for span in row["spans"]:
            assert (span["label"], span["similarity"]) == (
                expected_labels[row["doc_id"]],
                1 - distance / len(template),
            )
            assert (
                edit_distance(template, words[span["start"] : span["end"]]) == distance
            )


def test_selects_best_overlapping_match_and_keeps_adjacent_duplicates_separate(spark):
    text = " ".join(
        [
            NOTICES["lgpl"],
            NOTICES["gpl"].replace("3", "2"),
            NOTICES["mit"],
            NOTICES["mit"],
        ]
    )
    (row,) = records(
        scan_licenses(
            create_documents_df(spark, [document(1, text)]),
            build_template_table(spark, phrases={}),
        )
    )
    assert [span["label"] for span in row["spans"]] == ["lgpl", "gpl", "mit", "mit"]
    assert [span["end"] for span in row["spans"]] == [
        *(span["start"] for span in row["spans"][1:]),
        row["n_words"],
    ]


def test_edge_case_templates_and_empty_tables(spark):
    edge_case_templates = [
        ("one", "a", "Copyleft", None),
        ("one", "a", "copyleft!", None),
        ("none", "b", None, 0.5),
    ]
    templates_df = create_df(
        spark,
        TEMPLATES_SCHEMA,
        *edge_case_templates,
        ("echo", None, "la la la la", 1.0),
    )
    documents_df = create_documents_df(spark, [document(1, "copyleft la la la la la")])
    (row,) = records(scan_licenses(documents_df, templates_df))
    assert [(span["name"], span["start"]) for span in row["spans"]] == [
        ("one", 0),
        ("echo", 1),
        ("echo", 2),
    ]
    assert collect_sorted_tuples(
        scan_licenses(documents_df, build_template_table(spark, {}, {}))
    ) == [(1, 6, [])]
    assert records(scan_licenses(create_documents_df(spark, []), templates_df)) == []
