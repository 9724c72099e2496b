"""Detect personal data (PII) in a single text by anchor expansion.

A single Aho-Corasick pass finds the anchors: at-signs, URL schemes, digits, and keywords that precede an
identifier. A small parser for each kind then expands its anchor in both directions and validates the
candidate. Parsers never rescan text they have accepted or rejected, which keeps the runtime linear.
"""

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

import ahocorasick

BASE_KINDS = ("email", "ip", "card", "phone")

# Keywords that precede an identifier, and street name suffixes.
_PHONE_CUES = ("tel", "sms", "fax", "phone", "telephone", "telefon", "mobile")
_ACCOUNT_CUES = ("account", "acct", "a/c", "konto", "compte", "cuenta")
_IDENTITY_CUES = (
    "ssn",
    "social security",
    "passport",
    "tax id",
    "driver's license",
    "driving licence",
)
_STREET_WORDS = (
    "Street",
    "St.",
    "Avenue",
    "Ave",
    "Road",
    "Rd",
    "Boulevard",
    "Blvd",
    "Lane",
    "Drive",
    "Court",
)

_LOCAL_PART = frozenset(string.ascii_letters + string.digits + "._%+-")
_IPV6_PART = frozenset(string.hexdigits + ":")
_STREET_NAME_LOOKBACK = 80

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_UNICODE_DOMAIN = re.compile(r"[\w-]+(?:\.[\w-]+)+")
_OBFUSCATED_DOMAIN = re.compile(
    r" ?[\w-]+(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]+)+", re.IGNORECASE
)
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_IPV6 = re.compile(r"[0-9A-Fa-f:]*[0-9A-Fa-f]|:*")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"[^\s/:@]+:[^\s/@]+(?=@)")
_HOUSE_AND_STREET = re.compile(
    r"\b[0-9]{1,5}[A-Za-z]?(?: (?:[A-Z][\w'.-]*|[0-9]+(?:st|nd|rd|th))){1,3} \Z"
)

_LABEL = r"(?i:\.? ?(?:number|no|nr|id)\b)?[ .:#=-]{1,4}"
_LOCAL_PHONE = re.compile(_LABEL + r"(\(?[0-9][ ()./0-9-]{5,20}[0-9])\b")
_IDENTIFIER = re.compile(_LABEL + r"([A-Z]{0,3}[0-9](?:[A-Z]|[ -]?[0-9]){5,24})\b")
_IBAN = re.compile(
    r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b"
)


class Span(NamedTuple):
    """A PII match covering the code point range [`start`, `end`)."""

    kind: str
    start: int
    end: int


# A parser takes the text, the anchor's start and end, and the end of its previous candidate (`floor`).
# It returns the candidate's (start, end, is_valid), or None if there is no candidate at the anchor.
_ParseResult = tuple[int, int, bool] | None


def _scan_left(
    text: str, start: int, floor: int, predicate: Callable[[str], bool]
) -> int:
    while start > floor and predicate(text[start - 1]):
        start -= 1
    return start


def _is_unicode_local_char(character: str) -> bool:
    return character.isalnum() or character in _LOCAL_PART


def _parse_email(text: str, start: int, end: int, floor: int) -> _ParseResult:
    span_start = _scan_left(text, start, floor, _LOCAL_PART.__contains__)
    domain = _DOMAIN.match(text, end)
    return (span_start, domain.end(), True) if domain and span_start < start else None


def _parse_international_email(
    text: str, start: int, end: int, floor: int
) -> _ParseResult:
    span_start = _scan_left(text, start, floor, _is_unicode_local_char)
    domain = _UNICODE_DOMAIN.match(text, end)
    return (
        (span_start, domain.end(), not text[span_start : domain.end()].isascii())
        if domain and span_start < start
        else None
    )


def _parse_obfuscated_email(
    text: str, start: int, end: int, floor: int
) -> _ParseResult:
    """Parse an address such as `name [at] host [dot] org` or the URL-encoded `name%40host.org`."""
    start -= text[start - 1 : start] == " "
    span_start = _scan_left(
        text,
        start,
        floor,
        lambda character: character != "%" and _is_unicode_local_char(character),
    )
    domain = _OBFUSCATED_DOMAIN.match(text, end)
    return (span_start, domain.end(), True) if domain and span_start < start else None


def _parse_number(
    shape: re.Pattern, is_valid: Callable[[str], bool], text: str, start: int, *_: int
) -> _ParseResult:
    """Parse a number starting at the anchor, skipping digit anchors that follow another digit."""
    if start and text[start] in string.digits and text[start - 1] in string.digits:
        return None
    match = shape.match(text, start)
    return match and (start, match.end(), is_valid(match[0]))


def _parse_after_cue(
    shape: re.Pattern, least_digits: int, text: str, start: int, end: int, _: int
) -> _ParseResult:
    match = None if text[start - 1 : start].isalnum() else shape.match(text, end)
    return match and (*match.span(1), len(_extract_digits(match[1])) >= least_digits)


def _parse_login(text: str, _: int, end: int, *__: int) -> _ParseResult:
    login = _LOGIN.match(text, end)
    return login and (*login.span(), True)


def _parse_iban(text: str, start: int, *_: int) -> _ParseResult:
    """Parse an IBAN anchored on its check digits. Retry with fewer groups, as a short uppercase word can match as one."""
    match = _IBAN.match(text, start - 2) if start >= 2 else None
    candidate = match[0] if match else ""
    while len(iban := candidate.replace(" ", "")) >= 15:
        if (
            int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4]))
            % 97
            == 1
        ):
            return start - 2, start - 2 + len(candidate), True
        candidate = candidate.rpartition(" ")[0]
    return None


def _parse_ipv6(text: str, start: int, end: int, floor: int) -> _ParseResult:
    span_start = _scan_left(text, start, floor, _IPV6_PART.__contains__)
    span_end = _IPV6.match(text, end).end()
    candidate = text[span_start:span_end]
    adjacent_chars = text[span_start - 1 : span_start] + text[span_end : span_end + 1]
    # With fewer than three groups, this is more likely a `::` scope operator in source code.
    if sum(map(bool, candidate.split(":"))) < 3 or any(
        map(str.isalnum, adjacent_chars)
    ):
        return span_start, span_end, False
    try:
        ipaddress.IPv6Address(candidate)
    except ValueError:
        return span_start, span_end, False
    return span_start, span_end, True


def _parse_street_address(text: str, start: int, end: int, floor: int) -> _ParseResult:
    match = _HOUSE_AND_STREET.search(
        text, max(floor, start - _STREET_NAME_LOOKBACK), start
    )
    return (
        (match.start(), end, True)
        if match and not text[end : end + 1].isalnum()
        else None
    )


def _extract_digits(written: str) -> list[int]:
    return [int(character) for character in written if character in string.digits]


def _is_ip(written: str) -> bool:
    octets = (octet.lstrip("0") for octet in written.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(written: str) -> bool:
    """Return whether the value has 14 to 19 digits and a valid Luhn checksum."""
    digits = _extract_digits(written)[::-1]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 14 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone(written: str) -> bool:
    return 10 <= len(_extract_digits(written)) <= 15


def _case_variants(words: Iterable[str]) -> set[str]:
    return {
        variant
        for word in words
        for variant in (word, word.capitalize(), word.title(), word.upper())
    }


# Maps each kind to (anchors, parser). This order breaks ties between spans with the same start.
_PARSERS = {
    "email": ("@", _parse_email),
    "ip": (string.digits, partial(_parse_number, _IP, _is_ip)),
    "card": (string.digits, partial(_parse_number, _CARD, _is_card)),
    "phone": ("+", partial(_parse_number, _PHONE, _is_phone)),
    "international_email": ("@", _parse_international_email),
    "masked_email": (_case_variants(["[at]", "(at)", "%40"]), _parse_obfuscated_email),
    "login": (["://"], _parse_login),
    "ipv6": (":", _parse_ipv6),
    "local_phone": (
        _case_variants(_PHONE_CUES),
        partial(_parse_after_cue, _LOCAL_PHONE, 7),
    ),
    "iban": (string.digits, _parse_iban),
    "account": (
        _case_variants(_ACCOUNT_CUES),
        partial(_parse_after_cue, _IDENTIFIER, 6),
    ),
    "identity": (
        _case_variants(_IDENTITY_CUES),
        partial(_parse_after_cue, _IDENTIFIER, 5),
    ),
    "address": (_STREET_WORDS, _parse_street_address),
}
KINDS = tuple(_PARSERS)


class SpanFinder:
    """Detects PII spans of all kinds. Spans can overlap only if they are of different kinds."""

    def __init__(self):
        parsers_by_anchor = defaultdict(list)
        for kind, (anchors, parser) in _PARSERS.items():
            for anchor in anchors:
                parsers_by_anchor[anchor].append((kind, parser))
        self._parsers = list(parsers_by_anchor.items())
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for anchor_index, anchor in enumerate(parsers_by_anchor):
            self._automaton.add_word(anchor, anchor_index)
        self._automaton.make_automaton()

    def find(self, text: str) -> list[Span]:
        """Return the spans in `text`, sorted by start and then by `KINDS` order."""
        spans, cursors = [], dict.fromkeys(KINDS, 0)
        for last_pos, anchor_index in self._automaton.iter(text):
            anchor, parsers = self._parsers[anchor_index]
            start = last_pos + 1 - len(anchor)
            for kind, parse in parsers:
                if start >= cursors[kind] and (
                    result := parse(text, start, last_pos + 1, cursors[kind])
                ):
                    span_start, cursors[kind], is_valid = result
                    if is_valid:
                        spans.append(Span(kind, span_start, cursors[kind]))
        return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))

    def redact(self, text: str) -> str:
        """Replace each span with a tag such as `<EMAIL>`. Overlapping spans are merged under the first span's tag."""
        parts, cursor = [], 0
        for kind, start, end in self.find(text):
            if start >= cursor:
                parts += [text[cursor:start], f"<{kind.upper()}>"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])
