"""Detect emails, IP addresses, card numbers and phone numbers with regexes and validators."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple


class Span(NamedTuple):
    """A PII entity's kind and zero-based character offsets; `end` is exclusive."""

    kind: str
    start: int
    end: int


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def _is_ipv4_address(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card_number(text: str) -> bool:
    """Return whether the text has 16 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(text)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and checksum % 10 == 0


# Each entry is (kind, required character, pattern, validator). The email pattern also consumes runs
# with no domain, and the IP pattern starts only at the first digit of a run. Neither changes the
# results, but both avoid rescanning a long run from each of its characters.
_DETECTORS: tuple[tuple[str, str, re.Pattern, Callable[[str], bool]], ...] = (
    (
        "email",
        "@",
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
        lambda text: "@" in text,
    ),
    ("ip", ".", re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ipv4_address),
    ("card", "", re.compile(r"[0-9](?:[\x20-]?[0-9])++"), _is_card_number),
    (
        "phone",
        "+",
        re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
        lambda text: 8 <= len(_extract_digits(text)) <= 15,
    ),
)
_DIGIT_OR_AT = re.compile("[0-9@]")

PATTERN_KINDS = tuple(kind for kind, *_ in _DETECTORS)


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield each PII kind's leftmost non-overlapping matches, skipping any that fail validation."""
    if not _DIGIT_OR_AT.search(text):
        return
    for kind, required_char, pattern, is_valid in _DETECTORS:
        if required_char in text:
            yield from (
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            )
