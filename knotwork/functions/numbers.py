"""Numeric string parsing with JavaScript semantics."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from knotwork.functions.arrays import bind_once
from knotwork.functions.text import trim_space

# An optionally signed decimal with an optional exponent: 7, -3., .5, 4.12e2.
DECIMAL = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# Unsigned binary, octal and hexadecimal integers.
_PREFIXED_INTEGER = "0[bB][01]+|0[oO][0-7]+|0[xX][0-9a-fA-F]+"
_EXACT_BITS = 60


def is_finite(number: Column) -> Column:
    """Return whether the number is neither NaN nor infinite; null for null input."""
    return F.abs(number) < math.inf


def to_number(text: Column) -> Column:
    """Convert text to a number using ECMAScript rules: null or blank text is 0, and unparseable text is NaN."""
    is_decimal = text.rlike(rf"\A{DECIMAL}\z")
    return F.when(is_decimal, text.try_cast("double")).otherwise(
        bind_once(trim_space(text), _parse_trimmed_number)
    )


def _parse_trimmed_number(text: Column) -> Column:
    return (
        F.when(text.isNull() | (text == ""), 0.0)
        .when(text.rlike(rf"\A(?:{DECIMAL}|[+-]?Infinity)\z"), text.try_cast("double"))
        .when(
            text.rlike(rf"\A(?:{_PREFIXED_INTEGER})\z"), _parse_prefixed_integer(text)
        )
        .otherwise(math.nan)
    )


def _parse_prefixed_integer(text: Column) -> Column:
    """Parse an integer of any length to the nearest double. Digits beyond a long only affect scale and tie-breaking."""
    bits_per_digit = (
        F.when(text.ilike("0b%"), 1).when(text.ilike("0o%"), 3).otherwise(4)
    )
    base = F.pow(2, bits_per_digit)
    max_digits = (_EXACT_BITS / bits_per_digit).cast("int")
    digits = F.regexp_replace(text, r"\A0.0*(?=.)", "")
    high_bits = F.call_function(
        "conv", F.left(digits, max_digits), base.cast("int"), F.lit(10)
    ).cast("long")
    low_digits = F.substr(digits, max_digits + 1)
    return high_bits.bitwiseOR(low_digits.rlike("[^0]").cast("long")).cast(
        "double"
    ) * F.pow(base, F.length(low_digits))
