"""Runnable corpus jobs. Each applies one operator to a full table in a data directory and returns a row per input row.

The tables are `documents` (doc_id, text, lang, source), `embeddings` (vec_id, embedding), `pages` (page_id, url),
`benchmark` (item_id, text) and `conversations` (conv_id, turn, role, text). Large outputs are reported as checksums to
make runs easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.llm import recipe
from knotwork.llm.columns import utf8_bytes
from knotwork.llm.conversations import repair_conversations, repaired_turns
from knotwork.llm.decontamination import WINDOW_WORDS, measure_contamination
from knotwork.llm.identifiers import KINDS
from knotwork.llm.language import LanguageModel
from knotwork.llm.license_templates import BASE_PHRASES, build_template_table
from knotwork.llm.licenses import scan_licenses
from knotwork.llm.mixing import MAX_REPEATS, SHARD_COUNT, plan_mixture
from knotwork.llm.neighbors import nearest_neighbors
from knotwork.llm.passages import MIN_PASSAGE_BYTES, remove_repeated_passages
from knotwork.llm.personal_data import find_personal_data
from knotwork.llm.recipe import read_table
from knotwork.llm.sharding import assign_shards
from knotwork.llm.simhash import MAX_DISTANCE, find_near_duplicate_groups
from knotwork.llm.url_filter import PATTERN, SITE, classify_urls, build_rule_table
from knotwork.llm.whitening import COMPONENTS, WhiteningModel
from knotwork.plans.frames import repartition_small_scan


def embedding_neighbors(
    spark: SparkSession, data_dir: str, *, count: int = 5, query_every: int = 50
) -> DataFrame:
    """Search all embeddings for the nearest neighbors of each one whose id is divisible by `query_every`."""
    vectors = read_table(spark, data_dir, "embeddings", "vec_id", "embedding")
    return nearest_neighbors(
        vectors, vectors.filter(F.col("vec_id") % query_every == 0), count
    )


def token_shards(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all documents as indexed shards of token ids, and read each back by its key."""
    documents = read_table(spark, data_dir, "documents", "doc_id", "text")
    return recipe.write_and_audit_tokens(documents, output_dir, tokenizer_file)


def simhash_groups(
    spark: SparkSession, data_dir: str, *, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    documents = read_table(spark, data_dir, "documents", "doc_id", "text")
    groups = find_near_duplicate_groups(documents, max_distance=max_distance)
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its URL, and report the site `rule` or `pattern` that determined the verdict."""
    rules = build_rule_table(spark, recipe.SITE_RULES, recipe.PATTERN_RULES)
    classified = classify_urls(
        read_table(spark, data_dir, "pages", "page_id", "url"), rules
    )
    site_rule, pattern_rule = (
        F.when(F.col("kind") == kind, F.col("rule")) for kind in (SITE, PATTERN)
    )
    return classified.select(
        "page_id",
        "host",
        "path",
        site_rule.alias("rule"),
        "verdict",
        pattern_rule.alias("pattern"),
    )


def stratified_shards(
    spark: SparkSession, data_dir: str, *, shards: int = SHARD_COUNT, seed: int = 0
) -> DataFrame:
    """Assign all documents to shards with equal row counts, stratified by source.

    The sharding strategy (`law`) is `rows`. Adding a shard would move rows between all shards, so `grown_shard` is null.
    """
    metric_columns = [
        (F.length(utf8_bytes()).cast("long") + 1).alias("size"),
        F.crc32(utf8_bytes()).alias("text_crc32"),
    ]
    document_metrics = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", *metric_columns
    )
    assigned = assign_shards(document_metrics, shards, seed=seed)
    strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard, "source"
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, *, min_bytes: int = MIN_PASSAGE_BYTES
) -> DataFrame:
    """Remove passages that occur in an earlier document, and summarize each document's removed and retained text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents", "doc_id", "text"), min_bytes=min_bytes
    )
    removed_bytes = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    span_count = F.size("removed").cast("long").alias("n_spans")
    digest = F.sha2("kept", 256).alias("kept_sha256")
    return deduplicated.select(
        "doc_id", "n_bytes", removed_bytes.alias("n_removed"), span_count, digest
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on three quarters of the documents, and predict the language of all of them."""
    documents = read_table(spark, data_dir, "documents", "doc_id", "text", "lang")
    model = LanguageModel.fit(documents.filter(~recipe.is_held_out()))
    predictions = model.predict(
        repartition_small_scan(documents.select("doc_id", "text"), "doc_id")
    )
    return predictions.select(
        "doc_id", recipe.is_held_out().alias("held_out"), "lang_pred", "score"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's personal data: matches of known formats, counted by kind, and spans inferred from context."""
    annotated = find_personal_data(
        read_table(spark, data_dir, "documents", "doc_id", "text")
    ).documents
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column | str) -> Column:
        labels = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(labels, ",")

    digest = F.sha2(format_spans(base_spans), 256).alias("base_sha256")
    return annotated.select(
        "doc_id", *map(count_spans, KINDS), digest, format_spans("spans").alias("spans")
    )


def source_mixture(
    spark: SparkSession, data_dir: str, *, max_repeats: int = MAX_REPEATS, seed: int = 0
) -> DataFrame:
    """Compute how many words to sample from each document so that the sources match their target weights."""
    documents = read_table(spark, data_dir, "documents", "doc_id", "text", "source")
    mixture = plan_mixture(
        documents,
        recipe.assign_cyclic_weights(documents),
        max_repeats=max_repeats,
        seed=seed,
    )
    return mixture.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def benchmark_overlap(
    spark: SparkSession, data_dir: str, *, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Measure each document's exact overlap with the benchmark, and count items with only proximity matches."""
    documents = read_table(spark, data_dir, "documents", "doc_id", "text")
    benchmark = read_table(spark, data_dir, "benchmark", "item_id", "text")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return measure_contamination(
        documents, benchmark, window_words=window_words
    ).select(
        "doc_id",
        "n_words",
        F.size("hit_positions").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.size("hit_positions") > 0).alias("contaminated"),
        F.size("near_item_ids").cast("long").alias("n_near_items"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it names or quotes, and locate the base phrase matches.

    The `score` is the similarity of the document's best match, or 0 if there is no match.
    """
    scanned = scan_licenses(
        read_table(spark, data_dir, "documents", "doc_id", "text"),
        build_template_table(spark),
    )
    base_spans = F.filter("spans", lambda span: span["name"].isin(*BASE_PHRASES))

    def format_labels(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(spans["label"])), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_spans).cast("long").alias("n_base"),
        F.array_min(base_spans["start"]).alias("first_word"),
        F.array_max(base_spans["start"]).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max("spans.similarity"), F.lit(0.0)).alias("score"),
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair all conversations with minimum-cost edits so that user and assistant alternate; return a row per turn."""
    return repaired_turns(
        repair_conversations(read_table(spark, data_dir, "conversations"))
    )


def whitened_embeddings(
    spark: SparkSession, data_dir: str, *, components: int = COMPONENTS
) -> DataFrame:
    """Project each embedding onto the principal components of the distinct embeddings, scaled to unit variance."""
    vectors = read_table(spark, data_dir, "embeddings", "vec_id", "embedding")
    return WhiteningModel.fit(vectors, components).transform(vectors).drop("embedding")
