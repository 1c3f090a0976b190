"""String expressions for trimming, missing-value handling and tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# All characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Missing-value markers used by suppliers. Case-sensitive: 'Null' and 'N/A' are ordinary text.
NULL_MARKERS = ("", "null", "NULL", "None", "none", "nan", "NaN", "NAN", "NA", "#N/A")


def full_match_pattern(pattern: str) -> str:
    """Build a Java regex that matches the entire value, ignoring surrounding whitespace."""
    return rf"\A\p{{IsWhite_Space}}*+(?:{pattern})\p{{IsWhite_Space}}*+\z"


def strip(cell: Column) -> Column:
    """Trim Unicode whitespace from both ends; Spark's ``trim`` removes only plain spaces."""
    return F.btrim(cell, F.lit(WHITESPACE))


def is_missing(cell: Column) -> Column:
    """Check whether a value is null, blank or a null marker. Never returns null."""
    return F.coalesce(strip(cell).isin(*NULL_MARKERS), F.lit(True))


def to_text(cell: Column) -> Column:
    """Return the trimmed value, or ``''`` if it is missing."""
    return F.when(is_missing(cell), "").otherwise(strip(cell))


def distinct_words(text: Column) -> Column:
    """Split on ASCII whitespace and return the distinct tokens in order of appearance."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"\S+"), 0))
