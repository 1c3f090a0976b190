"""Decompose Laspeyres index changes into price effects and basket turnover."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.measures import ratio_of_sums
from pricetide.operators import basket
from pricetide.operators.levels import SERIES_KEY, expand_to_index_levels


def decompose_changes(
    prices: DataFrame, products: DataFrame, base_date: dt.date
) -> DataFrame:
    """Decompose each series' change since its previous date into price, entry and exit effects.

    An item is a product-category pair. ``price_effect`` covers items priced on both dates; the
    entry and exit effects cover items priced on only one. The three multiply to ``index_ratio``
    and are null if there are no continuing items. Items are pre-aggregated by their own previous
    date, so each series' window partition has at most one row per pair of dates.
    """
    item_window = Window.partitionBy("product_id", "category_id").orderBy("date")
    item_values = basket.basket_values(prices, products, [base_date]).withColumns(
        {
            "last_seen": F.lag("date").over(item_window),
            "last_value": F.lag("current_value").over(item_window),
            "items": F.lit(1),
        }
    )
    sum_aggs = [
        F.sum(name).alias(name)
        for name in ("items", "current_value", "last_value", "base_value")
    ]
    series_window = Window.partitionBy(*SERIES_KEY).orderBy(F.unix_date("date"))
    preceding_window = series_window.rangeBetween(Window.unboundedPreceding, -1)

    def if_continuing(name: str) -> Column:
        return F.when(F.col("last_seen") == F.col("previous_date"), F.col(name))

    item_count = F.col("items")
    continuing_count = F.col("continuing_items")
    previous_value = F.lag("value").over(series_window)
    return (
        expand_to_index_levels(item_values)
        .groupBy(*SERIES_KEY, "date", "last_seen")
        .agg(*sum_aggs)
        .withColumn("previous_date", F.max("date").over(preceding_window))
        .groupBy(*SERIES_KEY, "date", "previous_date")
        .agg(
            F.sum(item_count).alias("items"),
            F.coalesce(F.sum(if_continuing("items")), F.lit(0)).alias(
                "continuing_items"
            ),
            ratio_of_sums("current_value", "base_value").alias("value"),
            ratio_of_sums(
                if_continuing("current_value"), if_continuing("base_value")
            ).alias("kept_now"),
            ratio_of_sums(
                if_continuing("last_value"), if_continuing("base_value")
            ).alias("kept_before"),
        )
        .select(
            "date",
            *SERIES_KEY,
            "previous_date",
            continuing_count,
            (item_count - continuing_count).alias("entering_items"),
            (F.lag(item_count).over(series_window) - continuing_count).alias(
                "leaving_items"
            ),
            F.try_divide("value", previous_value).alias("index_ratio"),
            F.try_divide("kept_now", "kept_before").alias("price_effect"),
            F.try_divide("value", "kept_now").alias("entry_effect"),
            F.try_divide("kept_before", previous_value).alias("exit_effect"),
        )
        .filter(F.isnotnull("previous_date"))
    )
