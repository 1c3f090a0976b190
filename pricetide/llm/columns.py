"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, returning an empty array for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark would otherwise recompute an array each time a lambda accesses one of its elements.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def indices(count: Column) -> Column:
    """Return 0 to ``count - 1``, or an empty array where ``sequence`` would count downwards."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def pack_columns(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with temporary columns."""
    aliased = [column.alias(name) for name, column in extra_columns.items()]
    return rows.select(F.struct("*").alias("row"), *aliased)


def unpack_columns(packed_df: DataFrame, **results: Column) -> DataFrame:
    """Reverse `pack_columns` and add ``results``, replacing columns of the same name in place."""
    row_columns = [
        results.pop(name.lower(), F.col("row")[name]).alias(name)
        for name in packed_df.schema["row"].dataType.names
    ]
    return packed_df.select(
        *row_columns, *(column.alias(name) for name, column in results.items())
    )
