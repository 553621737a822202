"""Strict patterns for email addresses, IPv4 addresses, card numbers and international phone numbers.

Each kind is matched independently, taking leftmost non-overlapping matches and dropping those that fail validation.
All patterns run in time linear in the text length.
"""

import re
from collections.abc import Iterator
from string import ascii_letters, digits

KINDS = ("email", "ip", "card", "phone")
PREFILTER_PATTERN = "[0-9@]"

_LOCAL_PART = ascii_letters + digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_A_DIGIT = re.compile(r"[^0-9]")
# Lookup table: the digit sum of 2 * d for each digit d.
_LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def find_strict_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield (kind, start, end) for each valid match."""
    yield from (("email", start, end) for start, end in _find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def luhn_sum(number: str) -> int:
    """Return the Luhn sum, which is a multiple of ten if the check digit is valid."""
    return sum(map(int, number[::-2])) + sum(
        _LUHN_DOUBLED[int(digit)] for digit in number[-2::-2]
    )


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email offsets by scanning backwards from each ``@``, since a forward scan is quadratic on long words."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(_LOCAL_PART))
        if start < domain.start():
            yield start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start()


def _is_ip(match: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match.split("."))


def _is_card(match: str) -> bool:
    number = _NOT_A_DIGIT.sub("", match)
    return 12 <= len(number) <= 19 and luhn_sum(number) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_NOT_A_DIGIT.sub("", match)) <= 15
