"""Tests for column expressions. All malformed numbers and JSON strings are synthetic test data."""

import json
import math
import random
import re
from datetime import UTC, datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from knotwork.functions.arrays import count_not_above
from knotwork.functions.json_text import is_json, json_members, json_number, json_string
from knotwork.functions.numbers import to_number
from knotwork.functions.text import parse_text_array, wildcard_regex
from knotwork.functions.times import hour_start, is_live, is_retained_after_purge
from knotwork.functions.vectors import (
    is_usable,
    is_valid_vector,
    parse_vector,
    salvage_vector,
)
from tests.support.awkward import BROKEN_JSON, EMOJI, NO_BREAK, VALID_JSON
from tests.support.tables import create_df


def evaluate(spark, expression, values, data_type="string") -> list:
    df = create_df(spark, f"value {data_type}", *[(value,) for value in values])
    return df.select(expression(F.col("value"))).toArrow()[0].to_pylist()


def parses_as_json(text: str) -> bool:
    try:
        json.loads(text, parse_constant=int, parse_int=str)
    except ValueError:
        return False
    return True


def test_to_number_matches_javascript_parsing(spark):
    valid = {
        None: 0,
        "": 0,
        f" {NO_BREAK}\n": 0,
        " 412.0 ": 412,
        "3.": 3,
        "-.5": -0.5,
        "4.12e2": 412,
        "0x1F": 31,
    }
    valid |= {
        "0o17": 15,
        "0B101": 5,
        "0x0": 0,
        "-Infinity": -math.inf,
        "1e400": math.inf,
    }
    valid["0x" + "f" * 300] = math.inf
    invalid = [
        "1,204",
        "12d",
        "1f",
        "inf",
        "NaN",
        "-",
        ".",
        "1e",
        "-0x1F",
        "0x",
        "0b2",
        "1_000",
        "0x1p3",
        "\x1c1",
    ]
    assert evaluate(spark, to_number, valid) == list(valid.values())
    assert all(map(math.isnan, evaluate(spark, to_number, invalid)))


def test_large_prefixed_integers_round_to_nearest_double(spark):
    near_ties = [
        ((2**53 + odd) << shift) + offset
        for odd in (1, 3)
        for shift in (0, 9, 90)
        for offset in (0, 1)
    ]
    for formatter in (hex, oct, bin):
        assert evaluate(spark, to_number, map(formatter, near_ties)) == [
            float(number) for number in near_ties
        ]


def test_is_json_matches_strict_parser_on_fuzzed_input(spark):
    rng = random.Random(0)

    def mutate(text: str) -> str:
        pos = rng.randrange(len(text) + 1)
        return (
            text[:pos]
            + rng.choice(["", *"{}[],:\"\\' 0-.eu\t\f\x00/"])
            + text[pos + rng.randrange(2) :]
        )

    edge_cases = [
        "9" * 5000,
        '"' + "\\n" * 50_000 + '"',
        '{"end": false}',
        '1,"end":true}',
        '1],"end":true}',
    ]
    texts = [
        *VALID_JSON,
        *BROKEN_JSON,
        *edge_cases,
        *[mutate(rng.choice(VALID_JSON)) for _ in range(3000)],
    ]
    results = evaluate(spark, is_json, texts)
    assert [
        text
        for text, is_valid in zip(texts, results)
        if is_valid != parses_as_json(text)
    ] == []
    assert evaluate(spark, is_json, [None, "[" * 3000 + "]" * 3000]) == [False, True]


def test_json_members_preserves_types_and_keeps_last_duplicate_key(spark):
    long_text = "x\n" * 20_000
    text = (
        f'{{"a": 1, "b": "1", "a": [2], "q\\"": null, "long": {json.dumps(long_text)}}}'
    )
    (members,) = evaluate(spark, json_members, [text])
    assert sorted(tuple(member.values()) for member in members) == [
        ("a", "array", "[2]"),
        ("b", "string", "1"),
        ("long", "string", long_text),
        ('q"', "null", "null"),
    ]


def test_json_members_that_overflow_a_double_are_still_numbers(spark):
    (members,) = evaluate(
        spark, json_members, ['{"a": -1e999, "b": "Infinity", "c": 1E-2}']
    )
    actual = {
        member["name"]: (member["json_type"], float(member["text"]))
        for member in members
    }
    assert actual == {
        "a": ("number", -math.inf),
        "b": ("string", math.inf),
        "c": ("number", 0.01),
    }


def test_json_serialization_round_trips(spark):
    texts = [None, "", "[plain]", '["q"]\\', "\x00\n\x7f", EMOJI]
    assert [json.loads(text) for text in evaluate(spark, json_string, texts)] == texts
    numbers = [930.0, -0.0, 0.1, 1e300, math.inf, math.nan, None]
    assert evaluate(spark, json_number, numbers, "double") == [
        "930",
        "0",
        "0.1",
        "1.0E300",
        "null",
        "null",
        "null",
    ]


def test_parse_text_array(spark):
    cases = {
        "{a, b}": ["a", "b"],
        "a": ["a"],
        "{a,}": ["a", ""],
        '{"a,b"}': ['"a', 'b"'],
        "{ }": [],
        None: [],
    }
    assert evaluate(spark, parse_text_array, cases) == list(cases.values())


def test_wildcard_regex_matches_reference_regex(spark):
    rng = random.Random(0)
    alphabet = f"ab%_\\.\n[^{EMOJI}"
    pairs = [
        tuple(
            "".join(rng.choices(alphabet, k=rng.randrange(limit))) for limit in (5, 14)
        )
        for _ in range(3000)
    ]
    df = create_df(spark, "search string, name string", *pairs)
    matched = (
        df.select(F.regexp_like("name", wildcard_regex(F.col("search"))))
        .toArrow()[0]
        .to_pylist()
    )
    patterns = [
        "".join({"%": ".*", "_": "."}.get(c, re.escape(c)) for c in search)
        for search, _ in pairs
    ]
    assert matched == [
        bool(re.search(pattern, name, re.DOTALL))
        for pattern, (_, name) in zip(patterns, pairs)
    ]


def test_many_wildcards_do_not_backtrack(spark):
    name = F.lit("a" * 5000)
    assert evaluate(
        spark,
        lambda search: F.regexp_like(name, wildcard_regex(search)),
        ["a%" * 40 + "b"],
    ) == [False]


def test_vector_validation(spark):
    vectors = [
        [1.0, -2.0],
        [0.0, -0.0],
        [1.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
        [],
        None,
    ]
    assert (
        evaluate(spark, lambda v: is_valid_vector(v, 2), vectors, "array<float>")
        == [True] * 2 + [False] * 6
    )
    assert (
        evaluate(spark, lambda v: is_usable(v, 2), vectors, "array<float>")
        == [True] + [False] * 7
    )


def test_strict_and_lenient_vector_parsing(spark):
    texts = ["[0.5, -2e0 ]", "0.5,1", "[1,,oops]", "[1]\n", "[]", None]
    assert evaluate(spark, parse_vector, texts) == [
        [0.5, -2.0],
        None,
        None,
        None,
        None,
        None,
    ]
    expected_lenient = [
        [0.5, -2.0],
        [0.5, 1.0],
        [1.0, 0.0, math.nan],
        [math.nan],
        [],
        [],
    ]
    np.testing.assert_equal(evaluate(spark, salvage_vector, texts), expected_lenient)
    assert evaluate(spark, parse_vector, [str([0.25] * 16_000)]) == [[0.25] * 16_000]


def test_row_at_expiry_boundary_is_neither_live_nor_purged(spark):
    now = datetime(2026, 3, 1, tzinfo=UTC)
    epsilon = timedelta(microseconds=1)
    df = create_df(
        spark,
        "expires_at timestamp",
        (now - epsilon,),
        (now,),
        (now + epsilon,),
        (None,),
    )
    results = df.select(is_live(now), is_retained_after_purge(now)).collect()
    assert results == [(False, False), (False, True), (True, True), (True, True)]


def test_hour_start_truncates_pre_epoch_timestamps_in_utc(spark):
    timestamp = datetime(1969, 12, 31, 23, 5, tzinfo=UTC)
    assert evaluate(spark, hour_start, [timestamp], "timestamp") == [
        timestamp.replace(minute=0)
    ]


def test_binary_search(spark):
    ascending = F.lit([1, 3, 3, 7, 9])
    assert evaluate(
        spark, lambda n: count_not_above(ascending, n, 5), [0, 1, 3, 8, 9, 99], "int"
    ) == [0, 1, 3, 4, 5, 5]
