"""Parse daily exchange-rate files: XML in which a dated ``Cube`` element contains one ``Cube`` per currency."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marginloom.functions import parsing
from marginloom.functions.sql import literal, aliased_exprs
from marginloom.operators.frames import max_by_key
from marginloom.sources.landed import compute_once, filter_files_by_kind

RATE_KEYS = ("rate_date", "currency")
RATE_VERSION_COLUMNS = ("loaded_at", "file_id", "position")

_CUBE_XPATH = "*[local-name() = 'Cube']"
_FIRST_DAY_XPATH = f"(//{_CUBE_XPATH}[@time])[1]"
_QUOTES_XPATH = f"{_FIRST_DAY_XPATH}//{_CUBE_XPATH}[@currency and @rate]"
# XML prolog patterns. The DOCTYPE is stripped unparsed to prevent entity expansion and external entity (XXE) fetches.
_COMMENT_OR_PI_PATTERN = r"<!--(?:[^-]++|-[^-])*+-->|<\?(?:[^?]++|\?(?!>))*+\?>"
_QUOTED_STRING_PATTERN = r""""[^"]*+"|'[^']*+'"""
_INTERNAL_SUBSET_PATTERN = (
    rf"""\[(?:[^\]"'<]++|{_QUOTED_STRING_PATTERN}|{_COMMENT_OR_PI_PATTERN}|<)*+\]\s*+"""
)
_DOCTYPE_PATTERN = rf"""<!DOCTYPE(?:[^>\["']++|{_QUOTED_STRING_PATTERN})*+(?:{_INTERNAL_SUBSET_PATTERN})?>"""
_PROLOG_PATTERN = (
    rf"\A(?:<\?xml\s[^>]*>)?(?:(?:\s++|{_COMMENT_OR_PI_PATTERN})*+{_DOCTYPE_PATTERN})?"
)
# XPath fails the job on malformed XML, and permissive from_xml ignores content after the root. Wrap each file in an
# element that ends in a sentinel: the file is well-formed only if the parser reaches it. Then check for a single root.
_XML_CONTENT = f"regexp_replace(body, {literal(_PROLOG_PATTERN)}, '')"
_WRAPPED_XML = (
    f"'<landed_file>' || {_XML_CONTENT} || '<landed_end>1</landed_end></landed_file>'"
)
_PARSED_XML = "from_xml(wrapped, 'landed_end INT, _corrupt_record STRING')"
_IS_WELL_FORMED = "parsed.landed_end = 1 AND parsed._corrupt_record IS NULL AND NOT contains(body, '</landed_')"
_HAS_SINGLE_ROOT = "count(/*/*) = 2 and not(/*/text()[normalize-space()])"


def parse_quotes(landed_files: DataFrame) -> DataFrame:
    """Parse the valid quotes from all readable files. Rates are in currency units per euro."""
    return (
        _extract_first_day_quotes(landed_files)
        .filter("rate_date IS NOT NULL")
        .selectExpr(
            "*", "posexplode_outer(arrays_zip(currency, rate)) AS (position, quote)"
        )
        .selectExpr(
            "rate_date",
            *aliased_exprs(
                currency="quote.currency",
                rate=parsing.parse_plain_number("quote.rate", "DECIMAL(18, 6)"),
            ),
            "file_id",
            "position",
            "received_at AS loaded_at",
        )
        .filter("currency <> '' AND rate IS NOT NULL")
    )


def get_latest_quotes(quotes: DataFrame) -> DataFrame:
    """Deduplicate quotes by date and currency, keeping the last occurrence in the latest file."""
    return max_by_key(quotes, RATE_KEYS, [*RATE_VERSION_COLUMNS, "rate"])


def mark_current(rates: DataFrame) -> DataFrame:
    """Flag each currency's latest rate with ``is_current``. Expects one row per currency and day."""
    is_current = "rate_date = max(rate_date) OVER (PARTITION BY currency)"
    return rates.selectExpr(
        *RATE_KEYS, "rate", "file_id", *aliased_exprs(is_current=is_current)
    )


def unreadable_files(landed_files: DataFrame) -> DataFrame:
    """Return the files rejected because they are malformed or have no valid date."""
    reason = "IF(well_formed, 'no valid date', 'not well-formed XML')"
    return (
        _extract_first_day_quotes(landed_files)
        .filter("rate_date IS NULL")
        .selectExpr("file_id", "int(NULL) AS record_no", *aliased_exprs(reason=reason))
    )


def _extract_first_day_quotes(landed_files: DataFrame) -> DataFrame:
    """Extract the date and the currency and rate arrays from each file's first dated element, at any depth."""

    def xpath_expr(path: str, function: str = "xpath") -> str:
        return f"IF(well_formed, {function}(wrapped, {literal(path)}), NULL)"

    return (
        filter_files_by_kind(landed_files, "fx")
        .selectExpr("*", *aliased_exprs(wrapped=_WRAPPED_XML))
        .transform(compute_once, "parsed", _PARSED_XML)
        .transform(
            compute_once,
            "well_formed",
            f"IF({_IS_WELL_FORMED}, xpath_boolean(wrapped, '{_HAS_SINGLE_ROOT}'), false)",
        )
        .transform(
            compute_once, "day", xpath_expr(f"{_FIRST_DAY_XPATH}/@time", "xpath_string")
        )
        .selectExpr(
            "file_id",
            "received_at",
            "well_formed",
            *aliased_exprs(
                rate_date=parsing.parse_date("day", parsing.ISO_DATE),
                currency=xpath_expr(f"{_QUOTES_XPATH}/@currency"),
                rate=xpath_expr(f"{_QUOTES_XPATH}/@rate"),
            ),
        )
    )
