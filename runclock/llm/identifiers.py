"""Detect direct identifiers (PII): email addresses, IP addresses, card and phone numbers."""

import re
from collections.abc import Iterable
from typing import NamedTuple


class Span(NamedTuple):
    """A code point range from ``start`` to ``end`` (exclusive) and its replacement text."""

    kind: str
    start: int
    end: int
    replacement: str


def _is_ip_address(found: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in found.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet) <= 255 for octet in octets
    )


def _extract_digits(found: str) -> str:
    return re.sub(r"[^0-9]", "", found)


def _is_card_number(found: str) -> bool:
    digits = [int(digit) for digit in reversed(_extract_digits(found))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


# Maps each kind to (required character, regex, validator). The first two patterns also consume
# prefixes that do not complete a match, which avoids rescanning and keeps the search linear.
_DETECTION_RULES = {
    "email": (
        "@",
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
        lambda found: "@" in found,
    ),
    "ip": (".", re.compile(r"[0-9]++(?:\.[0-9]++\.[0-9]++\.[0-9]++)?"), _is_ip_address),
    "card": ("", re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card_number),
    "phone": (
        "+",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda found: 8 <= len(_extract_digits(found)) <= 15,
    ),
}
IDENTIFIER_KINDS = tuple(_DETECTION_RULES)


def find_identifiers(text: str) -> list[Span]:
    """Return each kind's valid leftmost non-overlapping matches, ordered by kind, then start."""
    if not any(character in text for character in "@0123456789"):
        return []
    return [
        Span(kind, *match.span(), f"[{kind.upper()}]")
        for kind, (required_char, pattern, is_valid) in _DETECTION_RULES.items()
        if required_char in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def find_adjacent_identifiers(text: str, found: list[Span]) -> list[Span]:
    """Find identifiers that only pass validation once the spans in ``found`` are masked.

    For example, the initial match for a card number directly after an IP address also includes the
    last digits of that address.
    """
    if not found:
        return []
    characters = list(text)
    for span in found:
        characters[span.start : span.end] = "\n" * (span.end - span.start)
    return sorted(
        span._replace(kind="adjoining")
        for span in find_identifiers("".join(characters))
    )


def normalize_entity(text: str, span: Span) -> str:
    """Return a span's canonical value: digits only for cards and phones, otherwise lowercase."""
    value = text[span.start : span.end]
    return _extract_digits(value) if span.kind in ("card", "phone") else value.lower()


def replace_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace each span in ``text``, skipping spans that are fully covered by others."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.end > cursor:
            parts += [text[cursor : span.start], span.replacement]
            cursor = span.end
    return "".join([*parts, text[cursor:]])
