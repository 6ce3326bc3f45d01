import random
from itertools import pairwise

import pytest

import corpus_pipeline
from knotwork.llm.language import LanguageModel
from knotwork.plans.scratch import materialize
from tests.llm.corpus import (
    SYLLABLES,
    make_edge_case_documents,
    document,
    create_documents_df,
    generate_text,
    write_tables,
)
from tests.support.tables import create_df, records, collect_sorted_tuples

BENCHMARK_SCHEMA = "item_id long, text string"


def test_each_stage_drops_expected_rows_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(11)
    clean_rows = [
        document(n, generate_text(rng, 400, lang), lang, "ab"[n % 4 == 0])
        for n, lang in enumerate([*SYLLABLES] * 20)
    ]
    question = generate_text(rng, 30)
    dropped_by_stage = {
        "language_id": [document(100, None), document(101, "12345 ?!")],
        "near_duplicates": [
            document(200, clean_rows[0]["text"].upper()),
            document(201, clean_rows[3]["text"] + " ka"),
            clean_rows[6],
        ],
        "decontamination": [
            document(
                300, f"{generate_text(rng, 100)} {question} {generate_text(rng, 100)}"
            )
        ],
    }
    rows = clean_rows + [
        row for dropped_rows in dropped_by_stage.values() for row in dropped_rows
    ]
    docs = create_documents_df(spark, rows, "score", "lang_pred", "size")
    input_dir = write_tables(
        tmp_path,
        documents=docs,
        benchmark=create_df(spark, BENCHMARK_SCHEMA, (1, question)),
    )
    *filters, (_, mix), (_, write) = corpus_pipeline.STAGES

    for name, stage in filters:
        filtered_df = materialize(stage(spark, docs, input_dir))
        for row in dropped_by_stage[name]:
            rows.remove(row)
        assert filtered_df.columns == docs.columns
        assert collect_sorted_tuples(filtered_df, "doc_id", "text") == sorted(
            (row["doc_id"], row["text"]) for row in rows
        )
        docs = filtered_df

    mixed_df = materialize(mix(spark, docs, input_dir))
    assert mixed_df.columns == docs.columns
    word_counts = [
        sum(
            len(row["text"].split())
            for row in records(mixed_df)
            if row["source"] == source
        )
        for source in "ab"
    ]
    assert word_counts == [8000, 16000]
    stored_ids = [
        doc_id
        for _, doc_id in collect_sorted_tuples(
            write(spark, mixed_df, input_dir), "start", "doc_id"
        )
    ]
    assert [(doc_id,) for doc_id in sorted(stored_ids)] == collect_sorted_tuples(
        mixed_df, "doc_id"
    )
    assert (
        sum(left == right for left, right in pairwise(stored_ids))
        < (len(stored_ids) - len(set(stored_ids))) / 4
    )


def test_unlabelled_corpus_skips_language_filter_with_warning_unless_model_is_given(
    spark, tmp_path, caplog
):
    rng = random.Random(12)
    docs = create_documents_df(
        spark, [document(1, generate_text(rng, 50), None), document(2, "12345", None)]
    )
    assert (
        corpus_pipeline.keep_identified_languages(spark, docs, str(tmp_path)).count()
        == 2
    )
    assert "language label" in caplog.text
    model = LanguageModel.fit(
        create_documents_df(
            spark, [document(n, generate_text(rng, 50)) for n in range(9)]
        )
    )
    assert collect_sorted_tuples(
        corpus_pipeline.keep_identified_languages(spark, docs, str(tmp_path), model),
        "doc_id",
    ) == [(1,)]


def test_filtered_out_source_does_not_change_other_source_weights(spark, tmp_path):
    docs = create_documents_df(
        spark, [document(n, f"word {n}", source="abc"[n % 3]) for n in range(150)]
    )
    mixed_df = corpus_pipeline.mix_sources(
        spark, docs.filter("source != 'a'"), write_tables(tmp_path, documents=docs)
    )
    assert collect_sorted_tuples(mixed_df.groupBy("source").count()) == [
        ("b", 40),
        ("c", 60),
    ]


@pytest.mark.parametrize("language_count", [1, 2, 3])
def test_unknown_scripts_are_dropped_regardless_of_language_count(
    spark, tmp_path, language_count
):
    rng = random.Random(11)
    languages = [*SYLLABLES][:language_count]
    clean_rows = [
        document(n, generate_text(rng, 3 + 100 * (n % 5), lang), lang)
        for n, lang in enumerate(languages * 20)
    ]
    # Synthetic data: sentences in scripts absent from the labelled texts, plus a very short string.
    unknown_texts = [
        "これは作り物の文章です",
        "αυτό είναι ένα φτιαχτό κείμενο, για δοκιμή. " * 30,
        "xq",
    ]
    docs = create_documents_df(
        spark,
        clean_rows
        + [document(100 + n, text, None) for n, text in enumerate(unknown_texts)],
    )
    filtered_df = corpus_pipeline.keep_identified_languages(spark, docs, str(tmp_path))
    assert collect_sorted_tuples(filtered_df, "doc_id") == [
        (row["doc_id"],) for row in clean_rows
    ]


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        documents=create_documents_df(spark, make_edge_case_documents(), "document"),
        benchmark=create_df(spark, BENCHMARK_SCHEMA, (1, "two words"), (None, None)),
    )
    token_spans = collect_sorted_tuples(
        corpus_pipeline.run(spark, input_dir, output_dir=str(tmp_path / "tokens")),
        "start",
        "n_tokens",
    )
    assert [start for start, _ in token_spans] == [
        0,
        *(start + size for start, size in token_spans[:-1]),
    ]
    assert list((tmp_path / "tokens").glob("*/*.bin"))


def test_empty_tables(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        documents=create_documents_df(spark, []),
        benchmark=create_df(spark, BENCHMARK_SCHEMA),
    )
    assert records(corpus_pipeline.run(spark, input_dir)) == []
