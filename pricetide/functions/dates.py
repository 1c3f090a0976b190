"""Parse dates from strings.

A value in a supported format is normalized to ``year-month-day`` and then cast. Times and time
zones are dropped rather than applied, so the result does not depend on session settings.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricetide.functions.text import full_match_pattern

_MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

_YEAR = "(?!0000)[0-9]{4}"
_MONTH = "(?:0?[1-9]|1[0-2])"
_DAY = "[0-9]{1,2}"
_MONTH_ABBR = "[A-Za-z]{3}"
_TIME = "(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]"
_ISO_DATE = f"{_YEAR}-[0-9]{{2}}-[0-9]{{2}}"
_ISO_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]+)?(?:Z|[+-][0-9]{2}:[0-9]{2})?"

# Supported date formats. For ambiguous dates, month-first takes precedence over day-first.
YEAR_FIRST_PATTERNS = (
    f"{_YEAR}-{_MONTH}-{_DAY}(?: {_TIME})?",
    f"{_YEAR}/{_MONTH}/{_DAY}(?: {_TIME})?",
    f"{_YEAR}[0-9]{{4}}",
    rf"{_YEAR}\.{_MONTH}\.{_DAY}",
    f"{_ISO_DATE}T{_ISO_TIME}",
)
MONTH_FIRST_PATTERNS = (f"{_MONTH}/{_DAY}/{_YEAR}",)
DAY_FIRST_PATTERNS = (f"{_DAY}/{_MONTH}/{_YEAR}",)
MONTH_NAME_PATTERNS = (
    f"{_MONTH_ABBR} {_DAY}, {_YEAR}",
    f"{_DAY} {_MONTH_ABBR} {_YEAR}",
)

_YEAR_FIRST_FIELDS = r"(?s)\D*(\d{4})\D?(\d\d?)\D?(\d\d?).*"
_YEAR_LAST_FIELDS = r"\D*(\d+)\D(\d+)\D(\d+)\D*"
_DAY_AND_YEAR_FIELDS = r"\D*(\d+)\D+(\d+)\D*"


def to_date(cell: Column) -> Column:
    """Parse a date string, returning null for an unsupported format or an invalid date."""

    def matches_any(patterns: Sequence[str]) -> Column:
        return cell.rlike(full_match_pattern("|".join(patterns)))

    month = F.array_position(
        F.lit(list(_MONTH_NAMES)), F.lower(F.regexp_extract(cell, _MONTH_ABBR, 0))
    )
    replacement = F.concat(F.lit("$2-"), month.cast("string"), F.lit("-$1"))
    return (
        F.when(cell.rlike(rf"\A{_ISO_DATE}\z"), cell)
        .when(
            matches_any(YEAR_FIRST_PATTERNS),
            F.regexp_replace(cell, _YEAR_FIRST_FIELDS, "$1-$2-$3"),
        )
        .when(
            matches_any(MONTH_FIRST_PATTERNS),
            F.regexp_replace(cell, _YEAR_LAST_FIELDS, "$3-$1-$2"),
        )
        .when(
            matches_any(DAY_FIRST_PATTERNS),
            F.regexp_replace(cell, _YEAR_LAST_FIELDS, "$3-$2-$1"),
        )
        .when(
            matches_any(MONTH_NAME_PATTERNS),
            F.regexp_replace(cell, _DAY_AND_YEAR_FIELDS, replacement),
        )
        .try_cast("date")
    )


def date_in_key(key: Column) -> Column:
    """Parse the first eight consecutive digits of a file key as ``YYYYMMDD``, or return null."""
    digits = F.regexp_extract(key, r"\d{8}", 0)
    iso_text = F.regexp_replace(digits, _YEAR_FIRST_FIELDS, "$1-$2-$3")
    return F.when(iso_text.rlike(_ISO_DATE), iso_text.try_cast("date"))
