"""Lossless CSV encoding for relational databases, with vectors as `[0.1,-2]` and string arrays as `{a,"b,c",NULL}`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from knotwork.functions.text import strip_delimiters
from knotwork.functions.vectors import parse_vector
from knotwork.sources.schemas import TEXTS, VECTOR

_NEEDS_QUOTES_PATTERN = r'(?i)\A(?:null)?\z|[{}",\\\s]'
_ARRAY_ELEMENT_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"|[^,]++'


def serialize_array_columns(df: DataFrame) -> DataFrame:
    """Serialize vector and string array columns to strings. Vectors must be finite and non-empty."""
    serializers = {VECTOR: _format_vector, TEXTS: _format_string_array}
    fields = df.schema.toNullable()
    return df.withColumns(
        {
            f.name: serializers[f.dataType](F.col(f.name))
            for f in fields
            if f.dataType in serializers
        }
    )


def deserialize_array_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the vector and string array columns of `schema`. The inverse of `serialize_array_columns`."""
    parsers = {VECTOR: parse_vector, TEXTS: _parse_string_array}
    return df.withColumns(
        {
            f.name: parsers[f.dataType](F.col(f.name))
            for f in schema
            if f.dataType in parsers
        }
    )


def _format_vector(vector: Column) -> Column:
    return F.concat(F.lit("["), F.array_join(vector.cast(TEXTS), ","), F.lit("]"))


def _format_string_array(texts: Column) -> Column:
    def quote_if_needed(text: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.regexp_replace(text, r'["\\]', r"\\$0"), F.lit('"')
        )
        return F.when(text.rlike(_NEEDS_QUOTES_PATTERN), quoted).otherwise(text)

    return F.concat(
        F.lit("{"),
        F.array_join(F.transform(texts, quote_if_needed), ",", "NULL"),
        F.lit("}"),
    )


def _parse_string_array(text: Column) -> Column:
    def parse_element(element: Column) -> Column:
        unescaped = F.regexp_replace(
            F.substr(element, F.lit(2), F.length(element) - 2), r"(?s)\\(.)", "$1"
        )
        return F.when(element.startswith('"'), unescaped).when(
            element != "NULL", element
        )

    return F.transform(
        F.regexp_extract_all(
            strip_delimiters(text, "{", "}"), F.lit(_ARRAY_ELEMENT_PATTERN), 0
        ),
        parse_element,
    )
