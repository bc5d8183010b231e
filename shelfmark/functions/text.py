"""SQL expressions for trimming, tokenizing and strictly parsing strings."""

from __future__ import annotations

# The code points with Unicode's White_Space property.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))
BYTE_ORDER_MARK = "\ufeff"

# The regex a string must match to parse as each type. A plain cast is too lenient: it accepts
# '2000' as a date, and '1e3' or 'NaN' as a number.
_TYPE_PATTERNS = {
    "INT": "[+-]?[0-9]+",
    "BIGINT": "[+-]?[0-9]+",
    "DOUBLE": r"[+-]?[0-9]+(?:\.[0-9]+)?",
    "DATE": "(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}",
}

_NUMBER_WIDTH = 20


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace. ASCII spaces are trimmed first for speed."""
    return f"btrim(trim({text}), '{WHITE_SPACE}')"


def split_tokens(text: str) -> str:
    """Split ``text`` on spaces into an array of non-empty tokens."""
    return f"array_remove(split({text}, ' '), '')"


def try_parse(text: str, sql_type: str) -> str:
    """Parse ``text`` as ``sql_type``; null if empty or invalid. Non-strings may be space-padded."""
    if sql_type == "STRING":
        return f"nullif({text}, '')"
    pattern = rf"\A *{_TYPE_PATTERNS[sql_type]} *\z"
    return (
        f"CASE WHEN {text} RLIKE r'{pattern}' THEN try_cast({text} AS {sql_type}) END"
    )


def natural_sort_keys(text: str) -> str:
    """Return sort keys that compare embedded numbers by value: 'day-9' before 'day-10'."""
    padded = f"regexp_replace({text}, '([0-9]+)', '{'0' * _NUMBER_WIDTH}$1')"
    return f"regexp_replace({padded}, '0*([0-9]{{{_NUMBER_WIDTH},}})', '$1'), {text}"
