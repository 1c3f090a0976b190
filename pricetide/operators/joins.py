"""Join strategy selection based on measured sizes instead of planner estimates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 64 * 2**20

# Upper bound for a row of a few fixed-width numeric columns, including hash table overhead.
NUMERIC_ROW_BYTES = 100

# Skew threshold: a group with more rows than this is never sent to a single task.
HOT_GROUP_ROWS = 1_000_000


def with_join_hint(df: DataFrame, max_bytes: int) -> DataFrame:
    """Hint a broadcast join if the lookup's size bound is within the limit, else a sort-merge join.

    Without table statistics, Spark sizes a filtered or aggregated DataFrame from its source files.
    It would shuffle the full history to join one day's basket, or broadcast the wrong side.
    """
    return F.broadcast(df) if max_bytes <= BROADCAST_LIMIT_BYTES else df.hint("merge")


def estimate_text_key_bytes(column: str) -> Column:
    """Return an aggregate that bounds the byte size of a lookup table with one string column."""
    return F.coalesce(F.sum(F.octet_length(column) + NUMERIC_ROW_BYTES), F.lit(0))


def is_hot_group() -> Column:
    return F.col("group_rows") > HOT_GROUP_ROWS


def skew_join(
    rows: DataFrame, group_stats: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to per-group statistics, handling skewed join keys.

    If the statistics are too large to broadcast in full, only those for the few hot keys are
    broadcast, and only the rows for the remaining keys are shuffled.

    Args:
        group_stats: A materialized numeric table with ``keys`` and ``group_rows``, the group size.
        how: ``inner`` or ``left``.
    """
    keys, is_hot = list(keys), is_hot_group()
    group_count, hot_count = group_stats.agg(F.count("*"), F.count_if(is_hot)).first()
    if group_count * NUMERIC_ROW_BYTES <= BROADCAST_LIMIT_BYTES:
        return rows.join(F.broadcast(group_stats), keys, how)
    hot_stats = with_join_hint(
        group_stats.filter(is_hot), hot_count * NUMERIC_ROW_BYTES
    )
    non_skewed = rows.join(hot_stats, keys, "left_anti").join(
        group_stats.hint("merge"), keys, how
    )
    return rows.join(hot_stats, keys).unionByName(non_skewed)
