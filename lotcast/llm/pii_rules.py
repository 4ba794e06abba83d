"""Regex-based PII detection for e-mail addresses, IP addresses, card numbers and international phone numbers."""

import re
from collections.abc import Iterator

RULE_KINDS = ("email", "ip", "card", "phone")

# The first two patterns consume each candidate prefix in full and make the suffix optional. This finds the same matches
# as requiring the suffix, but takes linear time on long runs of letters or digits.
_EMAIL_PATTERN = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP_PATTERN = re.compile(r"[0-9][0-9]*((?:\.[0-9]+){3})?")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT_PATTERN = re.compile(r"[0-9]")

# Luhn lookup table: the digit sum of 2 * d for each digit d.
LUHN_DOUBLES = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` ends in a valid Luhn check digit."""
    return (
        sum(map(int, digits[::-2]))
        + sum(LUHN_DOUBLES[int(digit)] for digit in digits[-2::-2])
    ) % 10 == 0


def find_rule_spans(text: str) -> Iterator[tuple[int, str, int]]:
    """Yield (start, kind, end) for each kind's leftmost non-overlapping matches. Invalid matches aren't retried."""
    if "@" in text:
        yield from (
            (match.start(), "email", match.end())
            for match in _EMAIL_PATTERN.finditer(text)
            if match[1]
        )
    if first_digit := _DIGIT_PATTERN.search(text):
        for kind, pattern, is_valid in (
            ("ip", _IP_PATTERN, _is_ip),
            ("card", _CARD_PATTERN, _is_card),
            ("phone", _PHONE_PATTERN, _is_phone),
        ):
            matches = pattern.finditer(text, max(first_digit.start() - 1, 0))
            yield from (
                (match.start(), kind, match.end())
                for match in matches
                if is_valid(match)
            )


def _is_ip(match: re.Match) -> bool:
    return bool(match[1]) and all(float(octet) <= 255 for octet in match[0].split("."))


def _is_card(match: re.Match) -> bool:
    digits = "".join(_DIGIT_PATTERN.findall(match[0]))
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(match: re.Match) -> bool:
    return 10 <= len(_DIGIT_PATTERN.findall(match[0])) <= 15
