"""Strict (RFC 8259) JSON validation, parsing and serialization, executed entirely in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from knotwork.functions.arrays import bind_once
from knotwork.functions.numbers import is_finite

_NO_LIMIT = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": _NO_LIMIT,
    "maxNumLen": _NO_LIMIT,
}
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_MARKER = "s"
_NEEDS_ESCAPE = r'["\\\x00-\x1f]'
_MAX_EXACT_INTEGER = 2**53


def trim_json(text: Column) -> Column:
    """Strip leading and trailing JSON whitespace."""
    return F.btrim(text, F.lit(" \t\n\r"))


def is_json(text: Column) -> Column:
    """Return whether the text is exactly one valid JSON value; false for null.

    Spark's parsers stop after the first value and ignore trailing content. Only a single value is valid both as an
    object member and as an array body, so the text is parsed in both contexts.
    """

    def parses_when_wrapped(prefix: str, suffix: str) -> Column:
        document = F.concat(
            F.lit('{"value":' + prefix), text, F.lit(suffix + ',"end":true}')
        )
        return F.from_json(document, "end boolean", _STRICT_JSON_OPTIONS).eqNullSafe(
            F.struct(F.lit(True).alias("end"))
        )

    return parses_when_wrapped("", "") & parses_when_wrapped("[", "]")


def json_type(text: Column) -> Column:
    """Return the type of the top-level value: object, array, string, number, boolean, null, or malformed."""
    return (
        F.when(text.isNull(), "null")
        .when(is_json(text), _valid_json_type(trim_json(text)))
        .otherwise("malformed")
    )


def json_members(text: Column) -> Column:
    """Extract a valid JSON object's top-level members as `(name, json_type, text)`. Duplicate keys keep the last value.

    The `text` field holds the unescaped content for strings and the JSON text for all other values.
    """
    # Prefix each string with a marker, since "12" and 12 would otherwise be indistinguishable in a map of strings.
    marked_json = F.regexp_replace(text, _STRING_LITERAL, f'"{_STRING_MARKER}$1"')
    entries = F.reverse(
        F.map_entries(
            F.from_json(marked_json, "map<string,string>", _STRICT_JSON_OPTIONS)
        )
    )

    def deduplicate_keys(members: Column) -> Column:
        return F.filter(
            members,
            lambda member, i: F.array_position(members["key"], member["key"]) == i + 1,
        )

    def parse_member(member: Column) -> Column:
        value = F.coalesce(member["value"], F.lit("null"))
        is_string = value.startswith(_STRING_MARKER)
        # The parser quotes numbers that overflow to infinity.
        unquoted = F.btrim(value, F.lit('"'))
        return F.struct(
            F.substr(member["key"], F.lit(2)).alias("name"),
            F.when(is_string, "string")
            .otherwise(_valid_json_type(unquoted))
            .alias("json_type"),
            F.when(is_string, F.substr(value, F.lit(2)))
            .otherwise(unquoted)
            .alias("text"),
        )

    return F.transform(bind_once(entries, deduplicate_keys), parse_member)


def json_string(text: Column) -> Column:
    """Serialize the text as a JSON string, or as `null` for null input."""
    escaped = F.btrim(F.to_json(F.array(text)), F.lit("[]"))
    return F.when(
        ~text.rlike(_NEEDS_ESCAPE), F.concat(F.lit('"'), text, F.lit('"'))
    ).otherwise(escaped)


def json_number(number: Column) -> Column:
    """Serialize the number as JSON, writing integers without a fractional part and non-finite values as `null`."""
    is_exact_integer = (F.abs(number) <= _MAX_EXACT_INTEGER) & (
        number == F.rint(number)
    )
    return (
        F.when(is_exact_integer, number.try_cast("long").cast("string"))
        .when(is_finite(number), number.cast("string"))
        .otherwise("null")
    )


def _valid_json_type(trimmed: Column) -> Column:
    first_char = F.substring(trimmed, 1, 1)
    return (
        F.when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char == '"', "string")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char == "n", "null")
        .otherwise("number")
    )
