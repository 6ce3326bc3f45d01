"""Build token shards from raw documents: language filtering, deduplication, decontamination, mixing, tokenization.

Each stage takes the Spark session, the previous stage's output, and the input table directory. Every stage except the
last returns a DataFrame with the `documents` schema.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.llm import recipe
from knotwork.llm.columns import unpack_row, pack_row
from knotwork.llm.decontamination import drop_contaminated
from knotwork.llm.language import LanguageModel
from knotwork.llm.mixing import apply_mixture, assign_shards, plan_mixture
from knotwork.llm.simhash import drop_near_duplicates
from knotwork.plans.frames import repartition_small_scan
from knotwork.plans.scratch import materialize, release


def keep_identified_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Drop documents whose language `model` cannot identify. By default, the model is fitted on their own labels.

    If there are no usable training labels, log a warning and return all rows. Otherwise, drop texts that are null,
    empty or contain no letters. A tie across all languages counts as unidentified. Long texts are not truncated, and
    duplicate rows get the same result. Other columns are preserved regardless of name; empty input gives empty output.
    """
    model = model or LanguageModel.fit(docs.filter(~recipe.is_held_out()))
    if not model.languages:
        logging.getLogger(__name__).warning(
            "No document has a usable language label, so none is filtered by language"
        )
        return docs
    predictions = model.predict(
        repartition_small_scan(docs, "doc_id").select("text", pack_row()),
        recipe.MIN_LANGUAGE_OUTPUT,
    )
    return unpack_row(
        predictions.filter(
            F.col("score") >= recipe.min_language_score(len(model.languages))
        )
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of exact and near duplicates.

    Null and empty texts count as duplicates of each other, and identical rows are reduced to one. Long texts are not
    truncated. Other columns are preserved regardless of name; empty input gives empty output.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text.

    Null and empty texts are kept. Long texts are not truncated, and duplicate rows get the same result. Other columns
    are preserved regardless of name; empty input gives empty output, and an empty benchmark drops nothing.
    """
    return drop_contaminated(
        docs, recipe.read_table(spark, sf_dir, "benchmark", "item_id", "text")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the source weights. Upsampled copies keep their `doc_id`.

    Weights come from the unfiltered corpus, so filtering out an entire source does not change the other weights. Null
    is treated as its own source. Null and empty texts are excluded, long texts are not truncated, and duplicate rows
    count separately. Other columns are preserved regardless of name; empty input gives empty output.
    """
    sources = recipe.read_table(spark, sf_dir, "documents", "source").union(
        docs.select("source")
    )
    return apply_mixture(
        docs, plan_mixture(docs, recipe.assign_cyclic_weights(sources))
    )


def write_token_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write documents to a token store, then read it back and return each document's position and checksum.

    Documents are ordered by mixture shard, then in seeded order. Null or empty text is encoded as just the end token.
    Long texts are not truncated, and duplicate rows are all stored. Other columns are ignored; empty input gives an
    empty store.
    """
    sharded_docs = materialize(assign_shards(docs.select("doc_id", "text", "source")))
    audit = recipe.write_and_audit_tokens(
        sharded_docs, output_dir, tokenizer_file=None, order_by=("shard", "place")
    )
    release(sharded_docs)
    return audit


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("token_output", write_token_shards),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    *,
    output_dir: str | None = None,
    language_model: LanguageModel | None = None,
) -> DataFrame:
    """Run all stages on `documents`, materializing intermediate results as Parquet. Write tokens to `output_dir`.

    Pass a pretrained `language_model` to filter a corpus that has no language labels.
    """
    options = {
        "language_id": {"model": language_model},
        "token_output": {"output_dir": output_dir},
    }
    *transform_stages, write_stage = [
        partial(stage, **options.get(name, {})) for name, stage in STAGES
    ]
    docs = recipe.read_table(spark, sf_dir, "documents")
    for stage in transform_stages:
        stage_output = materialize(stage(spark, docs, sf_dir))
        release(docs)
        docs = stage_output
    audit = write_stage(spark, docs, sf_dir)
    release(docs)
    return audit
