"""Extract model features from product titles."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def title_words(title: Column) -> Column:
    """Extract the distinct lowercase alphanumeric tokens."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(title), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )


def han_bigrams(title: Column) -> Column:
    """Extract the distinct Han character bigrams, since Chinese has no spaces between words."""
    return F.array_distinct(
        F.regexp_extract_all(title, F.lit(r"(?=(\p{IsHan}{2}))"), 1)
    )
