"""Small test corpora. All texts, addresses and numbers in these tests are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.tables import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "na", "tu", "ri", "sa", "po"],
    "bb": ["sch", "ung", "ver", "keit", "ü", "zwa", "berg", "ß"],
    "cc": ["да", "но", "ски", "ра", "мо", "ве", "жу", "лы"],
}


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "aa",
    source: str | None = "web",
) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or None,
    }


def make_edge_case_documents() -> list[dict]:
    """Build regular documents plus edge cases: exact and near duplicates, shared passages, nulls, ties, duplicate rows and a very long text."""
    rng = random.Random(7)
    rows = []
    for doc_id in range(100, 220):
        lang = rng.choice(list(SYLLABLES))
        source = rng.choice(["web", "web", "web", "Books", "é", "", None])
        rows.append(
            document(
                doc_id, generate_text(rng, rng.randint(20, 300), lang), lang, source
            )
        )
    passage = generate_text(rng, 60)
    base_text = generate_text(rng, 500)
    rows += [document(300 + i, rows[0]["text"], rows[0]["lang"]) for i in range(40)]
    rows += [
        document(400 + i, f"{base_text} {generate_text(rng, 2)}") for i in range(20)
    ]
    rows += [
        document(
            500 + i, f"{generate_text(rng, 30)}\n{passage} {generate_text(rng, i)}"
        )
        for i in range(20)
    ]
    edge_case_texts = [
        None,
        "",
        " \t\n",
        "One",
        "two Words",
        "123 456",
        "ÉCOLE École\u00a0x",
    ]
    edge_case_texts += ["a" * 500, "ab " * 400, "\0" * 99]
    rows += [document(-5 + i, text, None) for i, text in enumerate(edge_case_texts)]
    rows += [
        document(20, "a" * 70),
        document(21, "😀" * 40),
        document(22, "x" + "😀" * 13),
        document(2**62, passage),
    ]
    rows += [rows[3], rows[3], document(104, generate_text(rng, 40))]
    rows += [document(None, passage), document(None, None, None, None)]
    rows.append(
        document(
            600, f"{generate_text(rng, 60_000)} {passage} {passage}", source="long"
        )
    )
    rng.shuffle(rows)
    return rows


def create_documents_df(
    spark: SparkSession, rows: list[dict], *conflicting_columns: str
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns whose names collide with an operator's internal columns."""
    extra_columns = {
        name: F.lit("mine")
        for name in (*conflicting_columns, "row", "count", "odd.name")
    }
    return (
        create_df(spark, DOCUMENTS_SCHEMA, *rows)
        .repartition(3)
        .withColumns(extra_columns)
    )


def write_tables(output_dir: Path, **tables: DataFrame | pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(
            table.toArrow() if isinstance(table, DataFrame) else table,
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def sorted_row_reprs(rows) -> list[str]:
    return sorted(map(repr, rows))
