"""Regex detection of fixed-format PII: email and IP addresses, card and phone numbers.

Matches of each kind are leftmost and non-overlapping, and those that fail validation are dropped.
Matching runs in linear time, even on long runs of letters or digits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from faresift.llm.texts import byte_class

PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_BYTES = byte_class(rb"[A-Za-z0-9._%+-]")
_NOT_DIGITS = byte_class(rb"[^0-9]")
_DOMAIN = re.compile(rb"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(rb"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(rb"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(rb"\+[0-9][\x20().0-9-]+[0-9]")
# Maps each digit d to the digit sum of 2 * d.
_LUHN_DOUBLE_TABLE = bytes.maketrans(b"0123456789", b"0246813579")


def find_pattern_spans(text: bytes) -> Iterator[tuple[str, int, int]]:
    """Yield (kind, start, end) for every valid match, using byte offsets."""
    yield from _find_emails(text)
    if not _extract_digits(text):
        return
    for match in _IP.finditer(text):
        octets = (octet.lstrip(b"0") for octet in match[0].split(b"."))
        if all((len(octet), octet) <= (3, b"255") for octet in octets):
            yield "ip", *match.span()
    for match in _CARD.finditer(text):
        digits = _extract_digits(match[0])
        if 12 <= len(digits) <= 19 and _passes_luhn(digits):
            yield "card", *match.span()
    for match in _PHONE.finditer(text):
        if 9 <= len(_extract_digits(match[0])) <= 15:
            yield "phone", *match.span()


def _find_emails(text: bytes) -> Iterator[tuple[str, int, int]]:
    """Yield email spans by matching the domain first, then scanning backwards for the local part."""
    min_start = 0
    for match in _DOMAIN.finditer(text):
        at_sign_pos, end = match.span()
        start = min_start + len(text[min_start:at_sign_pos].rstrip(_LOCAL_PART_BYTES))
        if start < at_sign_pos:
            yield "email", start, end
        min_start = end if start < at_sign_pos else at_sign_pos


def _extract_digits(text: bytes) -> bytes:
    return text.translate(None, _NOT_DIGITS)


def _passes_luhn(digits: bytes) -> bool:
    weighted = digits[-1::-2] + digits[-2::-2].translate(_LUHN_DOUBLE_TABLE)
    return (sum(weighted) - ord("0") * len(digits)) % 10 == 0
