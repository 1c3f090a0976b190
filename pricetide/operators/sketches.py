"""Approximate distinct product counts and price quantiles using mergeable sketches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.operators.daily import filter_valid_prices
from pricetide.operators.levels import SERIES_KEY, expand_to_index_levels
from pricetide.parameters import DateLike, as_date

# 2^13 registers give a standard error of about 1.1% in at most 8 KB per sketch.
_HLL_PRECISION_BITS = 13

# Keeps the rank error near 0.3% in about 25 KB per sketch; groups below this size are exact.
_QUANTILE_SKETCH_SIZE = 1024
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def compute_product_sketches(prices: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the products with a valid price per date and category."""
    return (
        filter_valid_prices(prices)
        .groupBy(F.col("change_date").alias("date"), "category_id")
        .agg(F.hll_sketch_agg("product_id", _HLL_PRECISION_BITS).alias("sketch"))
    )


def estimate_products_between(
    sketches: DataFrame, start_date: DateLike, end_date: DateLike
) -> DataFrame:
    """Estimate distinct ``products`` per category and in total over an inclusive date range."""
    sketches_in_range = sketches.filter(
        F.col("date").between(as_date(start_date), as_date(end_date))
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        expand_to_index_levels(sketches_in_range)
        .groupBy(*SERIES_KEY)
        .agg(estimate.alias("products"))
    )


def estimate_trailing_products(sketches: DataFrame, window_days: int) -> DataFrame:
    """Estimate distinct ``products`` per series and date over the trailing ``window_days`` days."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy(F.unix_date("date"))
    trailing_window = series_window.rangeBetween(1 - window_days, 0)
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch").over(trailing_window))
    return (
        expand_to_index_levels(sketches)
        .groupBy("date", *SERIES_KEY)
        .agg(F.hll_union_agg("sketch").alias("sketch"))
        .select("date", *SERIES_KEY, estimate.alias("products"))
    )


def monthly_price_quantiles(prices: DataFrame) -> DataFrame:
    """Estimate the monthly 10th, 50th and 90th price percentiles per category and overall.

    Each observation is added only to its category's KLL sketch. Those sketches are then merged
    to get the overall percentiles.
    """
    category_sketches = (
        filter_valid_prices(prices)
        .groupBy("category_id", F.trunc("change_date", "month").alias("month"))
        .agg(F.kll_sketch_agg_double("price", _QUANTILE_SKETCH_SIZE).alias("sketch"))
    )
    merged_sketch = F.kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE)
    quantiles = (
        F.kll_sketch_get_quantile_double(merged_sketch, F.lit(probability)).alias(name)
        for name, probability in _QUANTILES.items()
    )
    return (
        expand_to_index_levels(category_sketches)
        .groupBy("month", *SERIES_KEY)
        .agg(F.kll_sketch_get_n_double(merged_sketch).alias("sightings"), *quantiles)
    )
