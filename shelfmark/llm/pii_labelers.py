"""PII candidate span extraction, and the weak labelers that vote on the candidates.

Each labeler returns 1 for PII, -1 for non-PII or 0 to abstain. Individual labelers may be noisy.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone", "iban", "national_id", "name")


def _words(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Gazetteers: positive and negative evidence for each kind of span.
TOP_LEVEL_DOMAINS = _words(
    "at au be br ca ch com de edu es eu fr gov io it mx net nl org uk us"
)
ROLE_MAILBOXES = _words(
    "abuse admin contact info no-reply noreply postmaster sales support"
)
NON_PUBLIC_NETWORKS = ("0.", "10.", "127.", "169.254.", "192.168.", "255.", "fe80:")
CARD_ISSUERS = (
    "34",
    "35",
    "36",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "62",
    "65",
)
CALLING_CODES = (
    "+1",
    "+31",
    "+33",
    "+34",
    "+39",
    "+41",
    "+43",
    "+44",
    "+49",
    "+52",
    "+55",
    "+61",
)
TOLL_FREE_AREAS = ("800", "833", "844", "855", "866", "877", "888")
IBAN_COUNTRIES = _words("AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT SE")
UNISSUED_ID_AREAS = ("000", "666", "9")
GIVEN_NAMES = _words(
    """Ahmed Alice Ana Andreas Anna Antonio Barbara Carlos Carmen Claire Daniel David Elizabeth
    Emily Emma Fatima Francisco Hans Isabel Jacques James Jane Javier Jean Jennifer John José Juan
    Julia Jürgen Klaus Laura Linda Luis Manuel Maria Marie Mary María Michael Michel Mohammed
    Nathalie Patricia Paul Peter Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas
    Ursula Wei William Wolfgang"""
)
SURNAME_STOPWORDS = _words(
    "Airport Avenue College Company Foundation Hospital Inc License Park Street University"
)

# Keywords shortly before a span that indicate its kind, or that it is not PII.
CONTEXT_KEYWORDS = {
    "email": _words("contact correo courriel email mail mailto reach write"),
    "ip": _words("address client host ip ipv login logged"),
    "card": _words(
        "amex card carte credit karte kreditkarte mastercard paid tarjeta visa"
    ),
    "phone": _words(
        "call cell fax mobile móvil phone tel telefon telephone teléfono téléphone"
    ),
    "iban": _words("account bank compte cuenta iban konto transfer"),
    "national_id": _words("security social ssn taxpayer"),
    "name": _words(
        "dear dr frau herr madame mme monsieur mr mrs ms name named prof señor señora"
    ),
}
NON_PII_KEYWORDS = _words(
    "build invoice isbn order release serial sku ticket tracking version"
)
CONTEXT_CHARACTERS = 32

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_BASE_PATTERNS = {
    # The lookbehind rejects matches starting inside a run of digits, which keeps the search linear.
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_EXTENDED_PATTERNS = {
    "ip": re.compile(r"(?:[0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}"),
    "card": re.compile(r"[0-9]{4}([ .-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}"),
    "phone": re.compile(r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"),
    "iban": re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
    "national_id": re.compile(r"[0-9]{3}-[0-9]{2}-[0-9]{4}"),
}
_OBFUSCATED_EMAIL_PATTERN = re.compile(
    r"[\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]{1,63}(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]{1,63})+"
)
# Only the first word is consumed, so overlapping pairs match: "Dear Jane Doe" also yields "Jane Doe".
_TWO_CAPITALISED_WORDS = re.compile(r"[A-Z][a-zß-ÿ]{1,20} (?=([A-Z][a-zß-ÿ]{1,30}))")
_REST_OF_LINE_FROM_DIGIT = re.compile(r"[0-9].*")
_STANDARD_LAYOUTS = {
    "card": re.compile(r"[0-9]{4}([ .-])[0-9]{4,6}\1[0-9]{4,5}(\1[0-9]{4})?"),
    "phone": re.compile(
        r"(\+[0-9]{1,3} ?)?(\([0-9]{3}\) ?|[0-9]{3}-)[0-9]{3}-[0-9]{4}"
    ),
    "iban": re.compile(r"(\w{4} )+\w{1,4}"),
    "national_id": _EXTENDED_PATTERNS["national_id"],
}
_LETTERS = re.compile(r"[^\W\d_]+")


class Candidate(NamedTuple):
    """A candidate span over code points ``[start, end)``. Base spans are always treated as PII."""

    start: int
    kind: str
    end: int
    is_base: bool = False


def find_candidates(text: str) -> list[Candidate]:
    """Return all base spans, plus the other PII candidates that do not overlap a base span."""
    candidates = set(_generate_candidates(text))
    base_spans = {span for span in candidates if span.is_base}
    covered = bytearray(len(text) if base_spans else 0)
    for span in base_spans:
        covered[span.start : span.end] = b"\1" * (span.end - span.start)
    other_spans = (
        span
        for span in candidates - base_spans
        if covered.find(1, span.start, span.end) < 0
    )
    return sorted(
        [*base_spans, *other_spans],
        key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end),
    )


def is_well_formed(kind: str, value: str) -> bool:
    """Return whether a value passes the checksum, range or length validation for its kind, if any."""
    digits = [int(character) for character in value if character in string.digits]
    if kind == "ip" and "." in value:
        octets = [octet.lstrip("0").zfill(3) for octet in value.split(".")]
        return all(len(octet) == 3 and octet <= "255" for octet in octets)
    if kind == "card":
        doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        return 14 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0
    if kind == "phone":
        return 10 <= len(digits) <= 15
    if kind == "iban":
        rearranged = (value[4:] + value[:4]).replace(" ", "")
        return (
            int("".join(str(int(character, 36)) for character in rearranged)) % 97 == 1
        )
    return True


def vote_on_format(text: str, span: Candidate) -> int:
    """Vote on checksum and range validity, abstaining if no check applies."""
    if span.kind in ("name", "national_id") or (
        span.kind == "phone" and text[span.start] != "+"
    ):
        return 0
    return 1 if is_well_formed(span.kind, text[span.start : span.end]) else -1


def vote_on_layout(text: str, span: Candidate) -> int:
    """Vote for standard digit grouping, and against spans embedded in a longer token."""
    before = text[max(span.start - 2, 0) : span.start]
    after = text[span.end : span.end + 2]
    if re.search(r"(\w|\d[.-])\Z", before) or re.match(r"\w|[.-]\d", after):
        return -1
    if span.kind == "name":
        return 0 if len(set(text[span.start : span.end].split())) > 1 else -1
    layout_pattern = _STANDARD_LAYOUTS.get(span.kind)
    return int(
        bool(layout_pattern and layout_pattern.fullmatch(text, span.start, span.end))
    )


def vote_by_gazetteer(text: str, span: Candidate) -> int:
    """Vote by looking up known names, domains and number prefixes."""
    value = text[span.start : span.end]
    if span.kind == "name":
        given_name, surname = value.split()
        return -1 if surname in SURNAME_STOPWORDS else int(given_name in GIVEN_NAMES)
    if span.kind == "email":
        if re.split(r"[@\[( ]", value.lower())[0] in ROLE_MAILBOXES:
            return -1
        return int(re.split(r"\W", value.lower())[-1] in TOP_LEVEL_DOMAINS)
    if span.kind == "phone":
        is_toll_free = (
            value.removeprefix("+1").lstrip(" (-.").startswith(TOLL_FREE_AREAS)
        )
        return -1 if is_toll_free else int(value.startswith(CALLING_CODES))
    if span.kind == "card":
        return 1 if value.startswith(CARD_ISSUERS) else -1
    if span.kind == "iban":
        return 1 if value[:2] in IBAN_COUNTRIES else -1
    return -value.startswith(
        NON_PUBLIC_NETWORKS if span.kind == "ip" else UNISSUED_ID_AREAS
    )


def vote_on_context(text: str, span: Candidate) -> int:
    """Vote using the nearest context keyword among the three words before the span."""
    before = text[max(span.start - CONTEXT_CHARACTERS, 0) : span.start]
    for word in _LETTERS.findall(before.lower())[:-4:-1]:
        if word in CONTEXT_KEYWORDS[span.kind] or word in NON_PII_KEYWORDS:
            return 1 if word in CONTEXT_KEYWORDS[span.kind] else -1
    return 0


LABELERS = (vote_on_format, vote_on_layout, vote_by_gazetteer, vote_on_context)
# Number of possible values for each span feature.
FEATURE_CARDINALITIES = (len(PII_KINDS), 4, 2, 2)


def extract_span_features(text: str, span: Candidate) -> tuple[int, int, int, int]:
    """Return the features no labeler covers: kind, length bucket, has separators, follows a colon."""
    return (
        PII_KINDS.index(span.kind),
        bisect_left((10, 15, 20), span.end - span.start),
        int(not text[span.start : span.end].isalnum()),
        int(":" in text[max(span.start - 2, 0) : span.start]),
    )


def _generate_candidates(text: str) -> Iterator[Candidate]:
    yield from _find_email_candidates(text)
    if "[at]" in text or "(at)" in text:
        for match in _OBFUSCATED_EMAIL_PATTERN.finditer(text):
            yield Candidate(match.start(), "email", match.end())
    for match in _TWO_CAPITALISED_WORDS.finditer(text):
        yield Candidate(match.start(), "name", match.end(1))
    if any(digit in text for digit in string.digits):
        for line_match in _REST_OF_LINE_FROM_DIGIT.finditer(text):
            yield from _find_numeric_candidates(
                text, text.rfind("\n", 0, line_match.start()) + 1, line_match.end()
            )


def _find_email_candidates(text: str) -> Iterator[Candidate]:
    """Yield leftmost email matches, scanning back from each "@" to avoid quadratic time on long words."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        min_start = domain.start() + 1
        if start < domain.start():
            yield Candidate(start, "email", domain.end(), is_base=True)
            min_start = domain.end()


def _find_numeric_candidates(
    text: str, line_start: int, line_end: int
) -> Iterator[Candidate]:
    for kind, pattern in _BASE_PATTERNS.items():
        for match in pattern.finditer(text, line_start, line_end):
            is_base = is_well_formed(kind, match[0])
            if is_base or 12 <= len(match[0]) <= 24:
                yield Candidate(match.start(), kind, match.end(), is_base)
    for kind, pattern in _EXTENDED_PATTERNS.items():
        for match in pattern.finditer(text, line_start, line_end):
            yield Candidate(match.start(), kind, match.end())
