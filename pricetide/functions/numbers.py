"""Parse numbers from strings. Invalid values become null and never fail a job.

A cast alone is not enough: it accepts ``1d``, ``0x1p3`` and ``inf``, and rejects ``1_000`` and
full-width digits. Values are validated by regex instead, and plain numbers skip normalization.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricetide.functions.measures import finite_or_null
from pricetide.functions.text import WHITESPACE, full_match_pattern

_DIGITS = "[0-9０-９]++(?:_[0-9０-９]++)*+"
_INTEGER = full_match_pattern(f"[+-]?{_DIGITS}")
_NUMBER = full_match_pattern(
    rf"[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?"
)
_PLAIN_INTEGER = r"\A[0-9]{1,18}\z"
_PLAIN_NUMBER = r"\A[0-9]{1,18}(?:\.[0-9]++)?\z"


def _normalize_numeric_text(cell: Column) -> Column:
    """Convert full-width digits to ASCII and remove underscores and whitespace."""
    return F.translate(cell, f"０１２３４５６７８９_{WHITESPACE}", "0123456789")


def to_double(cell: Column) -> Column:
    """Parse a string to the nearest double, returning null if it is not numeric or overflows."""
    return F.when(cell.rlike(_PLAIN_NUMBER), cell.cast("double")).when(
        cell.rlike(_NUMBER),
        finite_or_null(_normalize_numeric_text(cell).cast("double")),
    )


def to_integer(cell: Column) -> Column:
    """Parse a bigint: exactly for integer strings, otherwise as a double truncated toward zero."""
    # The cast clamps the double 2^63 to the maximum bigint, although it is out of range by one.
    value = F.nullif(_normalize_numeric_text(cell).cast("double"), F.lit(2.0**63))
    return (
        F.when(cell.rlike(_PLAIN_INTEGER), cell.cast("bigint"))
        .when(cell.rlike(_INTEGER), _normalize_numeric_text(cell).try_cast("bigint"))
        .when(cell.rlike(_NUMBER), value.try_cast("bigint"))
    )
