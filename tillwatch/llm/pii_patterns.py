"""Regex detectors for structured PII: email and IPv4 addresses, card numbers and international phone numbers."""

import re
from collections.abc import Iterator

# In _EMAIL and _IP, the second alternative consumes the rest of a failed candidate to keep the search linear.
_EMAIL = re.compile(
    r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)|[A-Za-z0-9._%+-]++"
)
_IP = re.compile(r"([0-9]++(?:\.[0-9]++){3})|[0-9]++")
_CARD = re.compile(r"([0-9](?:[ -]?[0-9])+)")
_PHONE = re.compile(r"(\+[0-9][ ().0-9-]+[0-9])")

_LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def _is_ip(found: str) -> bool:
    return all(
        len(octet := padded.lstrip("0")) <= 3 and int(octet or 0) <= 255
        for padded in found.split(".")
    )


def _is_card(found: str) -> bool:
    digits = [int(digit) for digit in reversed(found) if digit.isdigit()]
    return (
        13 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(_LUHN_DOUBLED[d] for d in digits[1::2])) % 10 == 0
    )


def _is_phone(found: str) -> bool:
    return 9 <= sum(map(str.isdigit, found)) <= 15


# Maps each kind to (prefilter characters, pattern, validator). A match must contain at least one prefilter character.
_DETECTORS = {
    "email": ("@", _EMAIL, bool),
    "ip": ("0123456789", _IP, _is_ip),
    "card": ("0123456789", _CARD, _is_card),
    "phone": ("+", _PHONE, _is_phone),
}
BASE_KINDS = tuple(_DETECTORS)


def find_base_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the kind, start and exclusive end of each kind's leftmost non-overlapping matches that pass validation."""
    for kind, (prefilter_chars, pattern, is_valid) in _DETECTORS.items():
        if any(character in text for character in prefilter_chars):
            yield from (
                (kind, *match.span())
                for match in pattern.finditer(text)
                if match[1] and is_valid(match[1])
            )
