"""SQL expressions for parsing and formatting single lines of the staging CSV dialect.

A field either contains no commas or double quotes, or is wrapped in double quotes with embedded
quotes doubled. Spark's CSV parser repairs malformed lines; these expressions detect them instead.
"""

from __future__ import annotations

from shelfmark.functions.text import BYTE_ORDER_MARK
from shelfmark.schemas import Field

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = '(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'

# Enough decimal places for the smallest double.
_MAX_DECIMAL_PLACES = 325


def is_well_formed(line: str, field_count: int) -> str:
    """Check that ``line`` consists of exactly ``field_count`` valid fields."""
    return rf"{line} RLIKE r'\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{field_count - 1}}}\z'"


def split_fields(line: str) -> str:
    """Split a well-formed line into an array of fields, preserving their quotes."""
    quote_aware_split = (
        f"regexp_extract_all(concat({line}, ','), r'({_FIELD_PATTERN}),', 1)"
    )
    return f"""IF(contains({line}, '"'), {quote_aware_split}, split({line}, ','))"""


def unquote(field: str) -> str:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    inner = f"substr({field}, 2, length({field}) - 2)"
    return f"""IF(startswith({field}, '"'), replace({inner}, '""', '"'), {field})"""


def to_csv_value(field: Field) -> str:
    """Format a column for staging CSV: empty strings as null, numbers in fixed-point notation."""
    if field.type == "STRING":
        return f"nullif({field.name}, '')"
    if field.type == "DOUBLE":
        text = f"CAST({field.name} AS STRING)"
        fixed_point = rf"regexp_replace(format_string('%.{_MAX_DECIMAL_PLACES}f', {field.name}), r'\.?0+$', '')"
        return f"IF(contains({text}, 'E'), {fixed_point}, {text})"
    return field.name


def format_single_field_line(text: str) -> str:
    """Format a CSV line with a single text field, quoting it when needed.

    Empty values and values starting with a BOM (U+FEFF) are also quoted, since a reader would
    otherwise skip the line or strip the BOM.
    """
    quoted = f"""concat_ws('', '"', replace({text}, '"', '""'), '"')"""
    is_safe_unquoted = rf"""{text} RLIKE r'\A(?!{BYTE_ORDER_MARK})[^,"\r\n]++\z'"""
    return f"IF({is_safe_unquoted}, {text}, {quoted})"
