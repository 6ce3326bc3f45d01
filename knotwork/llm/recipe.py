"""Table helpers and settings shared by the corpus jobs and the corpus pipeline."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.llm.columns import nulls_last_key
from knotwork.llm.token_store import TokenStore
from knotwork.llm.url_filter import ALLOW, BLOCK
from knotwork.plans.scratch import materialize, make_folder_path
from knotwork.plans.slices import number_all_rows

TOKENIZER_NAME = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
WEIGHT_CYCLE = (1, 2, 3)
# A language's regression outputs about 1 for prose in that language. Unknown scripts score up to about 0.1 because of
# spaces and punctuation.
MIN_LANGUAGE_OUTPUT = 0.15
# Minimum ratio of the top language's score to the uniform baseline, where a text fits all languages equally.
MIN_LANGUAGE_LIFT = 4 / 3

# Rules that match a host and a path prefix.
SITE_RULES = (
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
)

# URL patterns for gambling and adult sites, advertising, account pages, sessions and downloads.
PATTERN_RULES = (
    (BLOCK, "^casino^"),
    (BLOCK, "^porn^"),
    (BLOCK, "^xxx^"),
    (BLOCK, "||ads."),
    (BLOCK, "/ads/"),
    (BLOCK, "/banner/*/click^"),
    (BLOCK, "/login^"),
    (BLOCK, "/wp-admin/"),
    (BLOCK, "/cart/"),
    (BLOCK, "^sessionid="),
    (BLOCK, ".exe|"),
    (BLOCK, ".zip|"),
)


def read_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read the file or directory `<name>.parquet`, selecting `columns` or all columns if none are given."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*columns or ["*"])


def is_held_out() -> Column:
    """Return a predicate for the 25% holdout split that no model trains on. Documents with a null id are not in it."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def min_language_score(language_count: int) -> float:
    """Return the minimum score for a reliable prediction among this many languages. A sole language always scores 1."""
    return MIN_LANGUAGE_LIFT / language_count if language_count > 1 else 1.0


def assign_cyclic_weights(documents: DataFrame) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `WEIGHT_CYCLE`, in code point order with nulls last."""
    sources = materialize(documents.select("source").distinct()).withColumn(
        "key", nulls_last_key(F.col("source"))
    )
    numbered, _ = number_all_rows(sources, ["key"], "number")
    weight = F.lit(list(WEIGHT_CYCLE))[(F.col("number") - 1) % len(WEIGHT_CYCLE)]
    return numbered.select("source", weight.alias("weight"))


def write_and_audit_tokens(
    documents: DataFrame,
    output_dir: str | None,
    tokenizer_file: str | None,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Write a token store, read every document back through its index, and return each one's location and checksum.

    `output_dir` defaults to a new directory under the cluster's shared directory. `tokenizer_file` defaults to
    `TOKENIZER_NAME` in the directory given by the TOKENIZER_DIR environment variable.
    """
    path = output_dir or make_folder_path(documents.sparkSession, "tokens")
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    store = TokenStore.write(
        documents, path, tokenizer_file, end_id=EOS_TOKEN_ID, order_by=order_by
    )
    fetched = store.fetch(store.keys(), packed=True)
    return fetched.select(
        "doc_id",
        "start",
        "n_tokens",
        F.crc32("ids").alias("ids_crc32"),
        "copy",
        "shard",
        "offset",
    )
