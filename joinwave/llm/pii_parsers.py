"""Parsers that expand an anchor in a text into a PII span and validate it.

Each parser takes the text, the anchor's start and end, and ``settled``, the offset up to which the text
has already been scanned for its PII kind. It returns the updated offset and the span, or ``None`` if there
is no valid match. Each kind therefore reads a character a bounded number of times and produces the
leftmost non-overlapping matches.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable

Span = tuple[int, int]
ParseResult = tuple[int, Span | None]
Parser = Callable[[str, int, int, int], ParseResult]

# Characters allowed in the local part of an email address and in an IPv6 address.
_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_IPV6_CHARS = string.hexdigits + ":"

# Patterns for the text at or after each anchor. They are only matched at a given offset, never searched for.
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED_NUMBERS = re.compile(r"[0-9]++(?:\.[0-9]++){0,3}")
_SPACED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_STANDARD_CARD = re.compile(r"(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])")
_STANDARD_PHONE = re.compile(
    r"\+[0-9]{1,3} ?\([0-9]{2,4}\) ?[0-9]{3}[ -][0-9]{4}(?=[ ().-]{1,3}[0-9])"
)
_DIGITS = re.compile(r"[0-9]*+")
_NEXT_GROUP = re.compile(r"[ -][0-9]")
_IPV6_REST = re.compile(r"[0-9A-Fa-f:]*+(?:\.[0-9]++)*+")
_USER_AND_PASSWORD = re.compile(r"([^\s/:@]++:[^\s/@]++)@")
_ASSIGNED_VALUE = re.compile(
    r"""["']?[ \t]{0,3}[=:][ \t]{0,3}["']?([A-Za-z0-9_+/=~!@#$%^&*.-]{7,}[A-Za-z0-9=])"""
)
_LABEL_END = r"(?i: ?(?:number|no\.?|nr\.?|#))?[ :=]{1,3}"
_ACCOUNT_NUMBER = re.compile(
    _LABEL_END + r"([0-9](?:[ -]?[0-9]){5,23})(?![ -]?[0-9])(?!\w)"
)
_IBAN = re.compile(
    _LABEL_END + r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?!\w)"
)


def parse_email(text: str, start: int, end: int, settled: int) -> ParseResult:
    span_start = settled + len(text[settled:start].rstrip(_LOCAL_PART_CHARS))
    if span_start < start and (domain := _DOMAIN.match(text, end)):
        return domain.end(), (span_start, domain.end())
    return end, None


def parse_ip(text: str, start: int, end: int, settled: int) -> ParseResult:
    match = _DOTTED_NUMBERS.match(text, start)
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    is_valid = len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )
    return match.end(), match.span() if is_valid else None


def parse_card(text: str, start: int, end: int, settled: int) -> ParseResult:
    match = _SPACED_DIGITS.match(text, start)
    digits = _extract_digits(match[0])
    return match.end(), (
        match.span() if 13 <= len(digits) <= 19 and _passes_luhn(digits) else None
    )


def parse_phone(text: str, start: int, end: int, settled: int) -> ParseResult:
    if not (match := _PHONE.match(text, start)):
        return end, None
    return match.end(), (
        match.span() if 9 <= len(_extract_digits(match[0])) <= 15 else None
    )


def parse_crowded_number(text: str, start: int, end: int, settled: int) -> ParseResult:
    """Parse a standard-format card or phone number that the parsers above would merge with an adjacent number."""
    if text[start] == "+":
        match = _STANDARD_PHONE.match(text, start)
        return (match.end(), match.span()) if match else (end, None)
    if (match := _STANDARD_CARD.match(text, start)) and _passes_luhn(
        _extract_digits(match[0])
    ):
        adjacent = _NEXT_GROUP.match(text, match.end()) or _NEXT_GROUP.match(
            text[max(0, start - 2) : start][::-1]
        )
        return match.end(), match.span() if adjacent else None
    return _DIGITS.match(text, end).end(), None


def parse_ipv6(text: str, start: int, end: int, settled: int) -> ParseResult:
    """Parse a standalone IPv6 address, requiring at least three groups to exclude code such as ``add::face``."""
    span_start = settled + len(text[settled:start].rstrip(_IPV6_CHARS))
    span_end = _IPV6_REST.match(text, end).end()
    address = text[span_start:span_end]
    adjacent = text[span_start - 1 : span_start] + text[span_end : span_end + 1]
    if sum(map(bool, address.split(":"))) < 3 or any(map(str.isalnum, adjacent)):
        return span_end, None
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return span_end, None
    return span_end, (span_start, span_end)


def parse_login(text: str, start: int, end: int, settled: int) -> ParseResult:
    """Parse the username and password between a URL's scheme and host."""
    match = _USER_AND_PASSWORD.match(text, end)
    return (match.end(), match.span(1)) if match else (end, None)


def parse_secret(text: str, start: int, end: int, settled: int) -> ParseResult:
    """Parse a value assigned to a key such as ``password``, requiring at least eight characters, including a digit."""
    if not (match := _ASSIGNED_VALUE.match(text, end)):
        return end, None
    return match.end(), match.span(1) if _extract_digits(match[1]) else None


def parse_account(text: str, start: int, end: int, settled: int) -> ParseResult:
    """Parse a labelled account number of 6 to 24 digits, or a labelled IBAN with a valid checksum."""
    if not text[start - 1 : start].isalpha():
        if match := _ACCOUNT_NUMBER.match(text, end):
            return match.end(), match.span(1)
        if (match := _IBAN.match(text, end)) and _passes_mod_97(
            match[1].replace(" ", "")
        ):
            return match.end(), match.span(1)
    return end, None


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _passes_luhn(digits: str) -> bool:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + doubled_sum) % 10 == 0


def _passes_mod_97(iban: str) -> bool:
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )
