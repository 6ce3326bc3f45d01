import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from knotwork.llm import jobs
from knotwork.llm.language import LanguageModel
from knotwork.llm.spectrum import Spectra
from tests.llm.corpus import (
    SYLLABLES,
    make_edge_case_documents,
    document,
    create_documents_df,
    generate_text,
    write_tables,
)
from tests.support.tables import read_export, records, collect_sorted_tuples


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    return LanguageModel.fit(
        create_documents_df(spark, make_edge_case_documents(), "draw", "turn"),
        landmarks=50,
    )


def test_spectra_dot_products_match_presence_kernel():
    texts = [
        "The cat sat",
        "the CAT the cat",
        "",
        "a",
        "Üben übt",
        "ab" * 400_000 + " the end",
    ]
    padded = [f" {text.lower()} ".encode() for text in texts]
    ngram_sets = [
        {
            text[start : start + size]
            for size in (1, 2, 3, 4)
            for start in range(len(text) - size + 1)
        }
        for text in padded
    ]
    spectra = Spectra(pa.array(texts), 4)
    for row, ngrams in enumerate(ngram_sets):
        row_slots = spectra.slots[spectra.rows == row]
        kernel = (
            spectra.times(lambda slots: 1.0 * np.isin(slots, row_slots)[:, None])
            / spectra.lengths[row]
        )
        assert kernel[:, 0] == pytest.approx(
            [
                len(ngrams & other) / math.sqrt(len(ngrams) * len(other))
                for other in ngram_sets
            ]
        )


def test_scores_match_reference_nystrom_ridge_regression(spark):
    rng = random.Random(8)
    languages = sorted(SYLLABLES)
    rows = [
        document(i, generate_text(rng, 12, lang), lang)
        for i, lang in enumerate(languages * 12)
    ]
    train_df = create_documents_df(spark, rows)
    test_texts = [
        f"{generate_text(rng, 4, primary)} {generate_text(rng, 2, secondary)}"
        for primary in languages
        for secondary in languages
    ]
    hash_ordered_rows = collect_sorted_tuples(
        train_df.select("lang", F.xxhash64(F.lit(0), "text"), "text")
    )
    landmarks = [text for i, (*_, text) in enumerate(hash_ordered_rows) if i % 12 < 3]

    def compute_kernel(texts: list[str]) -> np.ndarray:
        text_slots, landmark_slots = (
            [set(Spectra(pa.array([text]), 4).slots) for text in batch]
            for batch in (texts, landmarks)
        )
        return np.array(
            [
                [
                    len(left & right) / math.sqrt(len(left) * len(right))
                    for right in landmark_slots
                ]
                for left in text_slots
            ]
        )

    features = compute_kernel([row["text"] for row in rows])
    targets = np.tile(np.eye(3), (12, 1))
    outputs = compute_kernel(test_texts) @ np.linalg.solve(
        features.T @ features + 0.3 * compute_kernel(landmarks), features.T @ targets
    )
    test_df = create_documents_df(
        spark, [document(*id_and_text) for id_and_text in enumerate(test_texts)]
    )
    predictions_df = LanguageModel.fit(train_df, landmarks=9).predict(test_df)
    _, predicted_langs, scores = zip(
        *collect_sorted_tuples(predictions_df, "doc_id", "lang_pred", "score")
    )
    assert list(predicted_langs) == [
        languages[index] for index in outputs.argmax(axis=1)
    ]
    assert scores == pytest.approx(
        np.exp(6 * outputs.max(axis=1)) / np.exp(6 * outputs).sum(axis=1), abs=1e-5
    )


def test_breaks_language_ties_alphabetically(spark):
    duplicates_df = create_documents_df(
        spark,
        [document(1, "the same words", "zz"), document(2, "the same words", "yy")],
    )
    assert (
        collect_sorted_tuples(
            LanguageModel.fit(duplicates_df).predict(duplicates_df),
            "lang_pred",
            "score",
        )
        == [("yy", 0.5)] * 2
    )


def test_predicts_unseen_and_edge_case_texts(spark, model):
    rng = random.Random(99)
    monolingual_cases = [
        (generate_text(rng, n_words, lang), lang)
        for lang in SYLLABLES
        for n_words in (3, 10, 200)
    ]
    misleading_prefix_text = (
        generate_text(rng, 3, "aa") + " " * 100_000 + generate_text(rng, 100_000, "cc")
    )
    cases = [
        *monolingual_cases,
        monolingual_cases[0],
        (misleading_prefix_text, "cc"),
        (None, "und"),
        ("", "und"),
        ("12 + 3 😀", "und"),
    ]
    documents_df = create_documents_df(
        spark, [document(None, text, lang) for text, lang in cases], "score", "found"
    )
    predictions_df = model.predict(documents_df)
    assert predictions_df.columns == [
        *documents_df.drop("score").columns,
        "lang_pred",
        "score",
    ]
    for row in records(predictions_df):
        assert row["lang_pred"] == row["lang"]
        assert row["score"] == 0 if row["lang"] == "und" else 0.5 < row["score"] <= 1


def test_unknown_script_scores_low(spark, model):
    ((score,),) = collect_sorted_tuples(
        model.predict(
            create_documents_df(spark, [document(1, "これは作り物の文章です")])
        ),
        "score",
    )
    assert score < 0.45


def test_predicts_undetermined_without_usable_labels(spark, model):
    unlabelled_df = create_documents_df(
        spark, [document(1, "some text", None), document(2, "123", "aa")]
    )
    assert (
        collect_sorted_tuples(
            LanguageModel.fit(unlabelled_df).predict(unlabelled_df),
            "lang_pred",
            "score",
        )
        == [("und", 0.0)] * 2
    )
    assert records(model.predict(create_documents_df(spark, []))) == []


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = {
        row["doc_id"]: row["lang"] for row in read_export(sample_dir, "documents")
    }
    held_out_ids = [
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    predictions = collect_sorted_tuples(
        jobs.document_languages(spark, sample_dir), "doc_id", "held_out", "lang_pred"
    )
    assert [doc_id for doc_id, is_held_out, _ in predictions if is_held_out] == sorted(
        held_out_ids
    )
    assert (
        np.mean(
            [
                labels[doc_id] == lang
                for doc_id, is_held_out, lang in predictions
                if is_held_out
            ]
        )
        > 0.9
    )

    corrupted_lang = F.when(F.col("doc_id").isin(held_out_ids), "zz").otherwise(
        F.col("lang")
    )
    relabelled_df = spark.read.parquet(f"{sample_dir}/documents.parquet").withColumn(
        "lang", corrupted_lang
    )
    rerun_df = jobs.document_languages(
        spark, write_tables(tmp_path, documents=relabelled_df)
    )
    assert (
        collect_sorted_tuples(rerun_df, "doc_id", "held_out", "lang_pred")
        == predictions
    )
