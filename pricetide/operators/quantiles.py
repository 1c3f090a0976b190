"""Exact weighted quantiles per group, without sorting a group in one task.

Each pass builds a histogram per group using map-side aggregation and keeps the bucket containing
the quantile (its bracket). Later passes subdivide that bucket until it holds a single value. A task
processes at most a group's histogram, regardless of the group's size. Two passes usually suffice.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.operators.joins import skew_join
from pricetide.session import materialize_and_count

# Lets a cumulative weight exactly at the threshold reach it despite floating-point error.
_TOLERANCE_FACTOR = 1 - 1e-12

# A bracket that would average at most this many rows per bucket is resolved in a single pass.
_SMALL_ROWS_PER_BAND = 32


def weighted_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    probabilities: Sequence[float],
    num_buckets: int = 2048,
) -> DataFrame:
    """Return each group's smallest value whose cumulative weight share reaches each probability.

    Args:
        df: Rows with fixed-width ``keys``, a positive ``value`` and a positive weight, ``mass``.
            Scanned once per pass, so it should be materialized.
        num_buckets: The number of buckets each pass splits a range into.

    Returns:
        The keys, ``group_rows``, ``share`` (the probability) and ``quantile``.
    """
    group_window = Window.partitionBy(*keys)
    histogram = (
        _build_histogram(
            df.withColumn("band", F.floor(F.ln("value") * num_buckets)), keys
        )
        .withColumns(
            {
                "total": F.sum("mass").over(group_window),
                "group_rows": F.sum("rows").over(group_window),
            }
        )
        .withColumn("share", F.explode(F.lit(list(probabilities))))
        .withColumn("wanted", F.col("share") * F.col("total") * _TOLERANCE_FACTOR)
    )
    is_unresolved = F.col("low") < F.col("high")
    resolved = []
    while True:
        brackets, unresolved_count = materialize_and_count(
            _find_quantile_bracket(histogram, keys), "brackets", is_unresolved
        )
        resolved.append(brackets.filter(~is_unresolved))
        if not unresolved_count:
            break
        histogram = _refine_histogram(
            df, brackets.filter(is_unresolved), keys, num_buckets
        )
    quantile = F.col("low").alias("quantile")
    return reduce(DataFrame.unionByName, resolved).select(
        *keys, "group_rows", "share", quantile
    )


def _build_histogram(bucketed: DataFrame, keys: Sequence[str]) -> DataFrame:
    return bucketed.groupBy(*keys, "band").agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count("*").alias("rows"),
        F.sum("mass").alias("mass"),
    )


def _find_quantile_bracket(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the bucket that reaches the target weight ``wanted``, and the residual target in it."""
    window = Window.partitionBy(*keys, "share").orderBy("band")
    cum_weight = F.col("reached")
    target = F.col("wanted")
    prev_cum_weight = F.lag(cum_weight).over(window)
    is_last = F.lead(cum_weight).over(window).isNull()
    has_quantile = ((cum_weight >= target) | is_last) & (
        prev_cum_weight.isNull() | (prev_cum_weight < target)
    )
    return (
        histogram.withColumn("reached", F.sum("mass").over(window))
        .withColumns(
            {
                "is_cut": has_quantile,
                "rest": target - F.coalesce(prev_cum_weight, F.lit(0)),
            }
        )
        .filter("is_cut")
        .select(
            *keys,
            "group_rows",
            "share",
            "low",
            "high",
            "rows",
            F.col("rest").alias("wanted")
        )
    )


def _refine_histogram(
    df: DataFrame, brackets: DataFrame, keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Build a finer histogram for each bracket. Small brackets get a bucket per distinct value."""
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    equal_width_bucket = F.floor((value - low) / (high - low) * num_buckets)
    bracket_rows = skew_join(df, brackets, keys).filter(value.between(low, high))
    is_small = F.col("rows") <= num_buckets * _SMALL_ROWS_PER_BAND
    bucketed = bracket_rows.withColumn(
        "band", F.when(is_small, value).otherwise(equal_width_bucket)
    )
    return _build_histogram(bucketed, [*keys, "group_rows", "share", "wanted"])
