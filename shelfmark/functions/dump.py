"""SQL expressions for parsing dump lines. A record looks like this::

    Id:   1
    ASIN: 0000000011
      title: Rivers: A Field Guide
      group: Book
      salesrank: 396
      similar: 2  B000000022  0000000000
      categories: 1
       |Books[10]|Subjects[11]|Nature[12]
      reviews: total: 1  downloaded: 1  avg rating: 5
        2000-7-28  cutomer: AAAAAAAAAAAAA1  rating: 5  votes:  10  helpful:   9

All functions except ``may_match_kinds`` expect trimmed input.
"""

from __future__ import annotations

from collections.abc import Collection

from shelfmark.functions.text import try_parse, trim_whitespace

# The prefix of each line kind. Any other line is a review if it contains both review keywords.
# The misspelling "cutomer" is part of the dump format.
LINE_PREFIXES = {
    "id": "Id:",
    "asin": "ASIN:",
    "title": "title:",
    "group": "group:",
    "salesrank": "salesrank:",
    "similar": "similar:",
    "categories": "categories:",
    "summary": "reviews:",
    "path": "|",
}
REVIEW_KEYWORDS = ("cutomer", "helpful")

# Line kinds expected once per record. If one is repeated, the last occurrence is used.
ATTRIBUTE_KINDS = tuple(kind for kind in LINE_PREFIXES if kind != "path")


def classify_line(text: str) -> str:
    """Return the line's kind: a key of ``LINE_PREFIXES``, 'review', or null if unrecognized."""
    prefix_cases = " ".join(
        f"WHEN startswith({text}, '{prefix}') THEN '{kind}'"
        for kind, prefix in LINE_PREFIXES.items()
    )
    is_review = " AND ".join(
        f"contains({text}, '{keyword}')" for keyword in REVIEW_KEYWORDS
    )
    return f"CASE {prefix_cases} WHEN {is_review} THEN 'review' END"


def may_match_kinds(line: str, kinds: Collection[str]) -> str:
    """Build a cheap prefilter for untrimmed lines of ``kinds``.

    It has no false negatives and few false positives.
    """
    markers = {"review": REVIEW_KEYWORDS[0], **LINE_PREFIXES}
    conditions = (
        f"contains({line}, '{marker}')"
        for kind, marker in markers.items()
        if kind in kinds
    )
    return f"({' OR '.join(conditions)})"


def extract_short_value(text: str) -> str:
    """Extract the trimmed text after the first colon, up to the second colon if there is one."""
    return trim_whitespace(f"split_part({text}, ':', 2)")


def extract_full_value(text: str) -> str:
    """Extract all text after the first colon, trimmed."""
    return trim_whitespace(f"substr({text}, instr({text}, ':') + 1)")


def split_category_path(text: str) -> str:
    """Split a pipe-delimited category path into an array of trimmed, non-empty segments."""
    content_char = r"[^|\p{IsWhite_Space}]"
    return f"regexp_extract_all({text}, r'{content_char}(?:[^|]*{content_char})?', 0)"


def extract_category_name(segment: str) -> str:
    """Extract the name from ``Name[id]``: the text before the first bracket, or null if empty."""
    return try_parse(trim_whitespace(f"substring_index({segment}, '[', 1)"), "STRING")


def extract_category_id(segment: str) -> str:
    """Extract the id from ``Name[id]``: the integer after the last ``[``, or null if invalid."""
    return try_parse(f"btrim(substring_index({segment}, '[', -1), ']')", "BIGINT")
