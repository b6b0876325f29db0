"""Reading numbers, dates and delimited records out of text. Whatever is unreadable becomes null.

Each cast is guarded by a pattern, because a failed ``try_cast`` costs a Java exception per value.
"""

from __future__ import annotations

from marginloom.functions.sql import case_when, literal
from marginloom.functions.text import matches

# Field separators, in order of preference when a header holds equally many of two.
SEPARATORS = (";", "\t", ",")
# Date layouts: the shape of the text and the pattern that reads it.
ISO_DATE = (r"^\d{4}-\d\d?-\d\d?$", "yyyy-M-d")
DAY_FIRST_DATE = (r"^\d\d?/\d\d?/\d{4}$", "d/M/yyyy")
COMPACT_DATE = (r"^\d{8}$", "yyyyMMdd")

_DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)$"
_INTEGER_PATTERN = r"^ *[+-]?\d{1,9}(\.0*)? *$"
_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"'
# A code point that is no character marks where a field's quoted part ends.
_QUOTE_END_SENTINEL = "\uffff"
_ESCAPED_QUOTE_PATTERN = (
    rf'"(")(?=[^\n{_QUOTE_END_SENTINEL}]*+{_QUOTE_END_SENTINEL})|{_QUOTE_END_SENTINEL}'
)
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# Dots, currency signs, spaces and non-breaking spaces carry no meaning in an Italian amount.
_ITALIAN_FORMATTING_CHARS = ".€ \N{NO-BREAK SPACE}"
_ITALIAN_NUMBER_PATTERN = f"^[-+,0-9{_ITALIAN_FORMATTING_CHARS}]+$"


def parse_plain_number(text: str, data_type: str) -> str:
    """A number with a decimal point and no grouping."""
    return (
        f"IF({matches(text, _DECIMAL_PATTERN)}, try_cast({text} AS {data_type}), NULL)"
    )


def parse_integer(text: str) -> str:
    """An integer, which a spreadsheet may have exported as ``3.0``."""
    return f"IF({matches(text, _INTEGER_PATTERN)}, int(substring_index({text}, '.', 1)), NULL)"


def italian_number(text: str, data_type: str) -> str:
    """A number in which dots always group thousands: ``€ 2.340,00`` is 2340 and ``1.5`` is 15."""
    digits = f"translate({text}, {literal(',' + _ITALIAN_FORMATTING_CHARS)}, '.')"
    return f"IF({matches(text, _ITALIAN_NUMBER_PATTERN)}, try_cast({digits} AS {data_type}), NULL)"


def number_with_either_mark(text: str, data_type: str) -> str:
    """A number with a decimal comma or a decimal point: ``1.234,5`` is 1234.5 and ``1.5`` is 1.5."""
    has_decimal_comma = matches(text, r"^[^,]*,[^,.]*$")
    return parse_plain_number(
        f"IF({has_decimal_comma}, translate({text}, ',.', '.'), {text})", data_type
    )


def parse_decimal_comma_number(text: str, data_type: str) -> str:
    """A number in which a comma, wherever it stands, is the decimal mark and makes every dot a thousands mark."""
    return parse_plain_number(
        f"IF(contains({text}, ','), translate({text}, ',.', '.'), {text})", data_type
    )


def parse_date(text: str, *layouts: tuple[str, str]) -> str:
    """A valid date in one of the given layouts."""
    branches = " ".join(
        f"WHEN {matches(text, shape)} THEN try_to_date({text}, {literal(pattern)})"
        for shape, pattern in layouts
    )
    return f"CASE {branches} END"


def strip_bom(text: str) -> str:
    """The text without the mark that some editors put in front of a UTF-8 file."""
    return f"IF(startswith({text}, {literal(_BYTE_ORDER_MARK)}), substring({text}, 2), {text})"


def detect_separator(header: str) -> str:
    """The separator that occurs most often in a header line."""
    remaining = {
        separator: f"length(replace({header}, {literal(separator)}))"
        for separator in SEPARATORS
    }
    shortest = f"least({', '.join(remaining.values())})"
    return case_when(
        {separator: f"{length} = {shortest}" for separator, length in remaining.items()}
    )


def split_csv_line(line: str, separator: str) -> str:
    """The fields of one CSV line whose separator is itself a column, so that files may differ in it.

    A line with quotes is first rewritten without them, with line feeds as separators: no field can contain one.
    """
    field = f"concat({separator}, {literal(f'(?:{_QUOTED_FIELD_PATTERN})?([^')}, {separator}, ']*)')"
    marked = f"regexp_replace({separator} || {line}, {field}, '\\n$1{_QUOTE_END_SENTINEL}$2')"
    unquoted = f"regexp_replace({marked}, {literal(_ESCAPED_QUOTE_PATTERN)}, '$1')"
    return f"""IF(contains({line}, '"'), split(substring({unquoted}, 2), '\\n'), split({line}, {separator}))"""
