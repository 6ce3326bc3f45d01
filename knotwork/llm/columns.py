"""Column expressions shared by the corpus operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW = "row"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def pack_row() -> Column:
    """Pack all columns into a single `ROW` struct so their names cannot collide with intermediate columns."""
    return F.struct("*").alias(ROW)


def unpack_row(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Expand the `ROW` struct and append `extra_columns`, which replace any fields of the same name."""
    field_names = [
        name
        for name in df.schema[ROW].dataType.names
        if name.lower() not in extra_columns
    ]
    return df.select(
        *[F.col(ROW)[name].alias(name) for name in field_names], *extra_columns
    )


def document_key(*extra_columns: Column | str) -> Column:
    """Build the `document` join key, a struct of `doc_id` and `digest` that identifies a row without copying it.

    The key is never null. It distinguishes rows with the same or a null id whose text or `extra_columns` differ.
    """
    return F.struct(
        "doc_id", F.xxhash64("doc_id", "text", *extra_columns).alias("digest")
    ).alias("document")


def deduplicate_by_document_key(
    documents: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Return one complete `ROW` struct per `document_key`, partitioned by that key."""
    keyed = documents.select(document_key(*extra_columns), pack_row())
    # Keys read from a table are nullable. Match that type now, or a join with them would cast this key and shuffle again.
    nullable_key = F.col("document").cast(
        keyed.schema.toNullable()["document"].dataType
    )
    return keyed.withColumn("document", nullable_key).dropDuplicates(["document"])


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text, replacing null with an empty string."""
    return F.coalesce(text, F.lit(""))


def utf8_bytes(text: Column | str = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return text_or_empty(text).cast("binary")


def word_count(text: Column | str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(text_or_empty(text), F.lit(WORD_PATTERN)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z and leave other characters unchanged. `translate` is slow, so it is only used as a fallback."""
    lowered = F.lower(text)
    can_use_lower = (lowered == text) | (F.octet_length(text) == F.length(text))
    return F.when(can_use_lower, lowered).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def nulls_last_key(value: Column) -> Column:
    """Build a non-null string key that compares and sorts like the value cast to a string, with nulls last."""
    return F.coalesce(F.concat(F.lit("0"), value.cast("string")), F.lit("1"))
