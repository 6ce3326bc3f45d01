"""String trimming, array literal parsing and wildcard search."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# ECMAScript whitespace and line terminator characters, in code point order.
WHITESPACE = (
    "\t\n\v\f\r \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000\ufeff"
)


def trim_space(text: Column) -> Column:
    """Strip leading and trailing whitespace, as defined by ECMAScript."""
    return F.btrim(text, F.lit(WHITESPACE))


def strip_delimiters(text: Column, opening: str, closing: str) -> Column:
    """Strip one leading `opening` and one trailing `closing` delimiter, each only if present."""
    return F.regexp_replace(text, rf"\A{re.escape(opening)}|{re.escape(closing)}\z", "")


def parse_text_array(text: Column) -> Column:
    """Parse `{a, b}` into an array of trimmed strings; null or blank text gives an empty array.

    Braces are optional, empty elements are kept, and quotes are treated as literal characters.
    """
    body = strip_delimiters(text, "{", "}")
    elements = F.transform(F.split(body, ","), trim_space)
    return F.when(trim_space(body) != "", elements).otherwise(F.array())


def has_wildcards(pattern: Column) -> Column:
    """Return whether the pattern contains `%` (any sequence of characters) or `_` (one code point)."""
    return pattern.rlike("[%_]")


def wildcard_regex(pattern: Column) -> Column:
    """Build a regular expression that matches any text containing the wildcard `pattern`.

    Only `%` and `_` are special. Each `%`-delimited segment is an atomic group, so matching never backtracks
    into earlier segments, regardless of the number of wildcards.
    """
    escaped = F.regexp_replace(pattern, r"[\\.\[\]{}()*+?^$|]", r"\\$0")
    segments = F.replace(F.translate(escaped, "_", "."), F.lit("%"), F.lit(")(?>.*?"))
    return F.concat(F.lit(r"(?s)\A(?>.*?"), segments, F.lit(")"))


def longest_literal(pattern: Column) -> Column:
    """Return the longest wildcard-free segment of the pattern, which every match must contain."""
    segments = F.transform(
        F.split(pattern, "[%_]"),
        lambda text: F.struct(F.length(text), text.alias("text")),
    )
    return F.array_max(segments)["text"]


def substrings(text: Column, max_length: int) -> Column:
    """Return all distinct substrings of 1 to `max_length` code points."""
    ngrams_by_length = [
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}}))"))
        for n in range(1, max_length + 1)
    ]
    return F.array_distinct(F.concat(*ngrams_by_length))
