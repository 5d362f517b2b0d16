"""Rule-based detection of common PII formats using regex patterns and check digits."""

from __future__ import annotations

from typing import NamedTuple

import regex

PII_KINDS = ("email", "ip", "card", "phone")

# The lookbehinds skip start positions that cannot match, keeping the search linear in text length.
_PATTERNS = {
    "email": regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
    ),
    "ip": regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9](?:[ -]?[0-9]++)++"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_DIGITS = regex.compile("[0-9]+")


class Span(NamedTuple):
    """A PII match of a given ``kind`` over the code point range ``[start, end)``."""

    kind: str
    start: int
    end: int


def in_order(spans: list[Span]) -> list[Span]:
    """Return ``spans`` sorted by start, then kind (in ``PII_KINDS`` order), then end."""
    return sorted(
        spans, key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end)
    )


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass validation, sorted."""
    has_digits = _DIGITS.search(text) is not None
    return in_order(
        [
            Span(kind, *match.span())
            for kind, pattern in _PATTERNS.items()
            if ("@" in text if kind == "email" else has_digits)
            for match in pattern.finditer(text)
            if is_plausible(kind, match[0])
        ]
    )


def is_plausible(kind: str, value: str) -> bool:
    """Return whether ``value`` passes validation for ``kind``, regardless of its separators."""
    numbers = _DIGITS.findall(value)
    digits = "".join(numbers)
    if kind == "ip":
        octets = [number.lstrip("0") or "0" for number in numbers]
        return len(numbers) == 4 and all(len(n) <= 3 and int(n) <= 255 for n in octets)
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0
    if kind == "phone":
        return 10 <= len(digits) <= 15
    return regex.search(r"(?is).(@|[(\[]at[)\]]).", value) is not None


def luhn_sum(digits: str) -> int:
    """Compute the Luhn checksum, which is a multiple of ten for a valid card number."""
    return sum(
        sum(divmod(int(digit) << index % 2, 10))
        for index, digit in enumerate(digits[::-1])
    )
