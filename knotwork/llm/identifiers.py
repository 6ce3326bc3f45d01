"""Scan a text for personal data (PII) in known formats, and for other candidate identifiers and their context.

All searches run in time linear in the text length, even on long runs of letters or digits.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from string import ascii_letters, digits
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = ascii_letters + digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_NUMERIC_RUN = re.compile(r"[+0-9][\x20().0-9+-]{6,}")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9]++(?:[\x20-][0-9]++)*")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_IDENTIFIER_TAIL = re.compile(
    r"[0-9@_](?:[A-Za-z0-9@_.%+/-]++|(?<=[0-9])[\x20()]{1,2}(?=[0-9]))*"
)
_MIN_IDENTIFIER_LENGTH = 6
_CONTEXT_TOKEN = re.compile(r"[^\W\d]+|\d+|\S")
_CONTEXT_LENGTH = 64


class Span(NamedTuple):
    """A range of code points from `start` to `end` (exclusive). `kind` is None for an unclassified span."""

    kind: str | None
    start: int
    end: int


def find_seed_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, sorted by start, then `KINDS` order."""
    spans = list(_find_emails(text))
    for numeric_run in _NUMERIC_RUN.finditer(text):
        for kind, pattern, is_valid in (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        ):
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text, *numeric_run.span())
                if is_valid(match[0])
            ]
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def find_candidate_spans(text: str, known_spans: list[Span]) -> Iterator[Span]:
    """Yield identifier-like tokens and digit groups that contain a digit, `@` or `_` and overlap no known span."""
    starts = [span.start for span in known_spans]
    prefix_max_ends = list(
        accumulate((span.end for span in known_spans), max, initial=0)
    )
    cursor = 0
    for tail_match in _IDENTIFIER_TAIL.finditer(text):
        start = _find_mailbox_start(text, cursor, tail_match.start())
        cursor = tail_match.end()
        token = text[start:cursor].lstrip(".%-")
        start = cursor - len(token)
        end = cursor - len(token) + len(token.rstrip(".%+/-"))
        if ")" in token.partition("(")[0] and text[start - 1 : start] == "(":
            start -= 1
        if (
            end - start >= _MIN_IDENTIFIER_LENGTH
            and prefix_max_ends[bisect_left(starts, end)] <= start
        ):
            yield Span(None, start, end)


def extract_context_patterns(text: str, span: Span) -> list[str]:
    """Return the lexical patterns around a span, such as `phone : {}`. Each pattern contains at least one word."""
    left_tokens = _tokenize_context(
        text[max(span.start - _CONTEXT_LENGTH, 0) : span.start]
    )
    right_tokens = _tokenize_context(text[span.end : span.end + _CONTEXT_LENGTH])
    windows = [
        (left_tokens[-1:], []),
        (left_tokens[-2:], []),
        (left_tokens[-3:], []),
        (left_tokens[-1:], right_tokens[:1]),
        ([], right_tokens[:2]),
    ]
    patterns = (
        " ".join([*left, "{}", *right])
        for left, right in windows
        if any(map(str.isalpha, left + right))
    )
    return list(dict.fromkeys(patterns))


def _tokenize_context(context: str) -> list[str]:
    return [
        "0" if token.isdigit() else token
        for token in _CONTEXT_TOKEN.findall(context.lower())
    ]


def _find_emails(text: str) -> Iterator[Span]:
    """Match each `@domain`, then scan back for the local part, no further than the previous address or `@`."""
    min_start = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        if (
            start := _find_mailbox_start(text, min_start, domain.start())
        ) < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start()


def _find_mailbox_start(text: str, min_start: int, end: int) -> int:
    return min_start + len(text[min_start:end].rstrip(_MAILBOX_CHARACTERS))


def _is_ip(match: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in match.split(".")
    )


def _is_card(match: str) -> bool:
    number = match.replace(" ", "").replace("-", "")
    luhn_terms = (
        sum(divmod(int(digit) * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(number))
    )
    return 12 <= len(number) <= 19 and sum(luhn_terms) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15
