"""Regex-based PII detection: validated base patterns and looser heuristics for training labels."""

from collections.abc import Callable
from typing import NamedTuple

import regex

PII_KINDS = ("email", "ip", "card", "phone", "secret")


class Span(NamedTuple):
    """A labelled range of code points [start, end) in a text."""

    kind: str
    start: int
    end: int


class _PiiPattern(NamedTuple):
    kind: str
    mark: str
    expression: str
    accepts: Callable[[str], bool] = bool


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_ip_address(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _has_card_length(match: str) -> bool:
    return 12 <= len(_extract_digits(match)) <= 19


def _is_card(match: str) -> bool:
    digits = _extract_digits(match)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return _has_card_length(match) and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


def _is_secret(match: str) -> bool:
    return 4 <= len(_extract_digits(match)) <= len(match) - 4


# A pattern's ``mark`` is a prefilter regex found in every match. (*SKIP) avoids retrying within a
# run that failed to match, which keeps the search linear on very long runs without changing results.
_IP_PATTERN = _PiiPattern(
    "ip", "[0-9]", r"[0-9]+(*SKIP)(?:\.[0-9]+){3}", _is_ip_address
)
_PHONE_PATTERN = _PiiPattern("phone", "[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone)
_CARD_PATTERN = _PiiPattern("card", "[0-9]", r"[0-9]+(?:[\x20-][0-9]+)*+", _is_card)
_BASE_PATTERNS = (
    _PiiPattern(
        "email", "@", r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
    ),
    _IP_PATTERN,
    _CARD_PATTERN,
    _PHONE_PATTERN,
)
_HEURISTIC_PATTERNS = (
    _PiiPattern("email", "@", r"[\w.%+-]+(*SKIP)@[\w-]+(?:\.[\w-]+)+"),
    _PiiPattern("secret", "[0-9]", r"[A-Za-z0-9]{24,}", _is_secret),
    _IP_PATTERN,
    _PHONE_PATTERN,
    _PiiPattern("phone", "[0-9]", r"(?:\+[0-9]{1,3} )?\([0-9]{3}\) [0-9]{3}-[0-9]{4}"),
    _PiiPattern(
        "card",
        "[0-9]",
        r"[0-9]{12,}|[0-9]{4}(?:[\x20-][0-9]{4,6}){2,3}",
        _has_card_length,
    ),
)


def base_spans(text: str) -> list[Span]:
    """Find email and IP addresses, Luhn-valid card numbers and international phone numbers.

    Matches of each kind are leftmost and non-overlapping. Matches that fail validation are dropped.
    """
    return _match_patterns(text, _BASE_PATTERNS)


def find_heuristic_spans(text: str) -> list[Span]:
    """Find non-overlapping spans that resemble PII or access tokens, whether valid or not."""
    spans, covered = [], set()
    for span in _match_patterns(text, _HEURISTIC_PATTERNS):
        if covered.isdisjoint(range(span.start, span.end)):
            covered.update(range(span.start, span.end))
            spans.append(span)
    return spans


def _match_patterns(text: str, patterns: tuple[_PiiPattern, ...]) -> list[Span]:
    prefilter_hits = {
        mark
        for mark in {pattern.mark for pattern in patterns}
        if regex.search(mark, text)
    }
    return [
        Span(pattern.kind, *match.span())
        for pattern in patterns
        if pattern.mark in prefilter_hits
        for match in regex.finditer(pattern.expression, text)
        if pattern.accepts(match[0])
    ]
