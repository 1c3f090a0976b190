"""Aggregate price observations and snapshots to one price or weight per product and day.

Every index builds on these aggregates. Map-side partial aggregation reduces a heavily skewed
product to a few rows per task before the shuffle, and downstream steps see one row per day for it.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.functions.measures import geometric_mean, is_positive_finite


def filter_valid_prices(prices: DataFrame) -> DataFrame:
    """Return observations with a positive, finite price."""
    return prices.filter(is_positive_finite("price"))


def filter_valid_weights(products: DataFrame) -> DataFrame:
    """Return snapshot rows with a positive, finite weight."""
    return products.filter(is_positive_finite("weight"))


def filter_on_date(prices: DataFrame, day: dt.date) -> DataFrame:
    return prices.filter(F.col("change_date") == day)


def filter_since_date(prices: DataFrame, start_date: dt.date | Column) -> DataFrame:
    return prices.filter(F.col("change_date") >= start_date)


def daily_prices(prices: DataFrame) -> DataFrame:
    """Compute the geometric mean ``price`` and observation count per date, product and category."""
    return (
        filter_valid_prices(prices)
        .groupBy(F.col("change_date").alias("date"), "product_id", "category_id")
        .agg(geometric_mean("price").alias("price"), F.count("*").alias("sightings"))
    )


def pooled_prices(prices: DataFrame) -> DataFrame:
    """Compute the geometric mean ``price`` per date and product, across all categories."""
    return (
        filter_valid_prices(prices)
        .groupBy(F.col("change_date").alias("date"), "product_id")
        .agg(geometric_mean("price").alias("price"))
    )


def weight_sum_aggs() -> list[Column]:
    """Return sum and count aggregates for a product's snapshot weights, including duplicates."""
    return [F.sum("weight").alias("weight"), F.count("weight").alias("weight_rows")]


def snapshot_weights(products: DataFrame) -> DataFrame:
    """Aggregate valid weights by snapshot ``date`` and product using `weight_sum_aggs`."""
    snapshot_date = F.col("dt").alias("date")
    return (
        filter_valid_weights(products)
        .groupBy(snapshot_date, "product_id")
        .agg(*weight_sum_aggs())
    )
