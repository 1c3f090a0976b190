"""Total indices that use weights from both the base date and later snapshots."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.measures import finite_or_null, ratio_of_sums
from pricetide.operators import base_dates, basket, daily


def _find_latest_day_before(sorted_days: list[dt.date]) -> Column:
    """Build a binary search expression for the latest of ``sorted_days`` before ``date``."""
    if len(sorted_days) <= 1:
        return F.lit(sorted_days[0] if sorted_days else None).cast("date")
    mid = len(sorted_days) // 2
    right_branch = _find_latest_day_before(sorted_days[mid:])
    return F.when(F.col("date") > sorted_days[mid], right_branch).otherwise(
        _find_latest_day_before(sorted_days[:mid])
    )


def reweighted_index(prices: DataFrame, products: DataFrame) -> DataFrame:
    """Compute a chain-linked total Laspeyres index with a new basket at each valid snapshot.

    Each day is joined only to its own segment's basket. The series is null after a missing link.
    """
    link_dates = base_dates.list_valid_base_dates(prices, products)
    segments = (
        daily.daily_prices(
            prices.filter(F.col("change_date") > min(link_dates, default=dt.date.max))
        )
        .withColumn("base_date", _find_latest_day_before(link_dates))
        .join(
            basket.build_base_baskets(prices, products, link_dates),
            ["base_date", "product_id"],
        )
        .withColumns(basket.values_at_price(F.col("price")))
        .groupBy("date", F.col("base_date").alias("link_date"))
        .agg(
            finite_or_null(ratio_of_sums("current_value", "base_value")).alias(
                "segment_value"
            )
        )
        .filter(F.isnotnull("segment_value"))
    )
    link_date_array = F.lit(link_dates).cast("array<date>")
    base_row = (
        prices.sparkSession.tvf.explode(F.slice(link_date_array, 1, 1))
        .toDF("date")
        .withColumns({"link_date": F.col("date"), "segment_value": F.lit(1.0)})
    )

    # An unpartitioned window is safe here because there is only one row per day.
    preceding_window = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    link_value = F.when(F.col("date").isin(*link_dates), F.col("segment_value"))
    expected_link_count = F.size(
        F.filter(link_date_array, lambda day: day < F.col("date"))
    )
    level_at_link = F.coalesce(F.product(link_value).over(preceding_window), F.lit(1.0))
    has_all_links = F.count(link_value).over(preceding_window) == expected_link_count
    return base_row.unionByName(segments).withColumn(
        "index_value", F.when(has_all_links, level_at_link * F.col("segment_value"))
    )


def current_weight_indices(
    prices: DataFrame, products: DataFrame, base_date: dt.date
) -> DataFrame:
    """Compute Laspeyres, true Paasche, Fisher and Tornqvist totals using weights as of each day.

    Prices and weights are unioned into one timeline per product, so a single window can look up the
    base price, base weight and latest weight. This avoids three joins.
    """
    events = daily.pooled_prices(
        daily.filter_since_date(prices, base_date)
    ).unionByName(
        daily.snapshot_weights(products.filter(F.col("dt") >= base_date)),
        allowMissingColumns=True,
    )
    cumulative_window = Window.partitionBy("product_id").orderBy("date")
    is_base_date = F.col("date") == base_date
    matched = events.select(
        "date",
        F.col("price").alias("p"),
        F.max(F.when(is_base_date, F.col("price"))).over(cumulative_window).alias("p0"),
        F.max(F.when(is_base_date, F.col("weight"))).over(cumulative_window).alias("w"),
        F.last("weight", ignorenulls=True).over(cumulative_window).alias("q"),
    )
    p = F.col("p")
    p0 = F.col("p0")
    w = F.col("w")
    q = F.col("q")
    log_relative = F.ln(p / p0)
    laspeyres = ratio_of_sums(p * w, p0 * w)
    paasche = ratio_of_sums(p * q, p0 * q)
    base_weighted_log = ratio_of_sums(p0 * w * log_relative, p0 * w)
    current_weighted_log = ratio_of_sums(p * q * log_relative, p * q)
    return (
        matched.filter(p.isNotNull() & p0.isNotNull() & w.isNotNull())
        .groupBy("date")
        .agg(
            F.count("*").alias("products"),
            laspeyres.alias("laspeyres"),
            paasche.alias("paasche"),
            F.sqrt(laspeyres * paasche).alias("fisher"),
            F.exp((base_weighted_log + current_weighted_log) / 2).alias("tornqvist"),
        )
    )
