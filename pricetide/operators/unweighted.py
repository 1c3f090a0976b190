"""Unweighted indices, which also cover products that do not appear in any snapshot."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.measures import geometric_mean, ratio_of_sums
from pricetide.operators import daily
from pricetide.operators.dynamics import with_previous_price
from pricetide.operators.levels import SERIES_KEY, expand_to_index_levels
from pricetide.session import materialize


def elementary_indices(prices: DataFrame, base_date: dt.date) -> DataFrame:
    """Compute the Jevons, Dutot and Carli indices per day and category.

    Only products with a base-date price in the same category are included.
    """
    base_prices = daily.daily_prices(daily.filter_on_date(prices, base_date)).select(
        "product_id", "category_id", F.col("price").alias("base_price")
    )
    price_relative = F.col("price") / F.col("base_price")
    return (
        daily.daily_prices(daily.filter_since_date(prices, base_date))
        .join(materialize(base_prices, "base-prices"), ["product_id", "category_id"])
        .groupBy("date", "category_id")
        .agg(
            F.count("*").alias("matched"),
            geometric_mean(price_relative).alias("jevons"),
            ratio_of_sums("price", "base_price").alias("dutot"),
            F.avg(price_relative).alias("carli"),
        )
    )


def chained_index(prices: DataFrame, base_date: dt.date) -> DataFrame:
    """Compute the chained Jevons index for the total and each category.

    Links connect consecutive dates with prices, skipping dates with no data. New products are
    included from their second day.
    """
    link_sums = (
        with_previous_price(
            daily.daily_prices(daily.filter_since_date(prices, base_date))
        )
        .groupBy("date", "previous_date", "category_id")
        .agg(F.count("*").alias("products"), F.sum(F.ln("ratio")).alias("log_sum"))
    )
    link_sums = materialize(link_sums, "steps")
    # An unpartitioned window is safe here because there is only one row per day.
    previous_priced_day = (
        F.lag("date").over(Window.orderBy("date")).alias("priced_day_before")
    )
    calendar = link_sums.select("date").distinct().select("date", previous_priced_day)
    is_match = F.col("previous_date") == F.col("priced_day_before")
    log_link = F.coalesce(F.try_divide("log_sum", "matched"), F.lit(0.0))
    cumulative_window = Window.partitionBy(*SERIES_KEY).orderBy("date")
    return (
        expand_to_index_levels(link_sums.join(calendar, "date"))
        .groupBy("date", *SERIES_KEY)
        .agg(
            F.sum(F.when(is_match, F.col("products")).otherwise(0)).alias("matched"),
            F.sum(F.when(is_match, F.col("log_sum"))).alias("log_sum"),
        )
        .withColumns(
            {
                "link": F.exp(log_link),
                "index_value": F.exp(F.sum(log_link).over(cumulative_window)),
            }
        )
        .drop("log_sum")
    )
