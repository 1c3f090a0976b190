"""Detect structural breaks: dates on which a category's index has a persistent level shift.

Three other effects move a published index, and each is removed at its source:

* Promotions and outliers. A product's *regular* value is its observed value clamped between the
  medians of the previous and next two weeks. This tracks a persistent change from the day it is
  first observed, however sparse the prices, and ignores one that reverts within about a week.
* Basket turnover. Each product is compared with its own previous regular value, so products
  entering or leaving the basket have no effect.
* Longer promotions and normal drift. A jump must be large relative to the category's typical daily
  changes, and the levels before and after it must stay separated.
"""

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pricetide.functions.measures import round_float
from pricetide.operators import basket

_MEDIAN_WINDOW_DAYS = 14
_MIN_OBSERVED_DAYS = 7

# Some products are priced only weekly, so a shift can take this many extra days to fully appear.
_PEAK_WINDOW_DAYS = 6

# Converts a median absolute deviation to a standard deviation, assuming normal noise.
_MAD_TO_STDDEV = 1.4826


def _day_range_window(start: int, end: int) -> WindowSpec:
    """Return a per-category window from ``start`` to ``end`` calendar days relative to each row."""
    return Window.partitionBy("category_id").orderBy("day").rangeBetween(start, end)


def _sorted_array_median(array_col: str) -> Column:
    """Return the median of a sorted array, or null if it holds only the current row's value."""
    count = F.size(array_col)
    middle_values = (F.get(array_col, F.shiftright(n, 1)) for n in (count - 1, count))
    return F.when(count > 1, sum(middle_values) / 2)


def _regular_values(
    prices: DataFrame, products: DataFrame, base_date: dt.date
) -> DataFrame:
    """Compute each product's daily ``regular`` value, with its ``previous`` and ``next`` values.

    The median windows are truncated at the ends of a history; an empty one falls back to the other.
    """
    product_window = Window.partitionBy("product_id", "category_id").orderBy("day")
    current = F.col("current_value")
    median_before = _sorted_array_median("before")
    median_after = _sorted_array_median("after")
    bounds = F.coalesce(median_before, median_after, current), F.coalesce(
        median_after, median_before, current
    )

    def collect_sorted(start: int, end: int) -> Column:
        return F.sort_array(
            F.collect_list(current).over(product_window.rangeBetween(start, end))
        )

    return (
        basket.basket_values(prices, products, [base_date])
        .withColumn("day", F.unix_date("date"))
        .withColumns(
            {
                "before": collect_sorted(-_MEDIAN_WINDOW_DAYS, 0),
                "after": collect_sorted(0, _MEDIAN_WINDOW_DAYS),
            }
        )
        .withColumn(
            "regular",
            F.greatest(F.least(*bounds), F.least(F.greatest(*bounds), current)),
        )
        .withColumns(
            {
                "previous": F.lag("regular").over(product_window),
                "next": F.lead("regular").over(product_window),
            }
        )
    )


def _regular_levels(regular_values: DataFrame) -> DataFrame:
    """Compute each category's daily log change in regular value, ``link``, and running sum, ``level``.

    The daily change is relative to all products between their first and last observation. Using
    only those observed that day would double-count a shift as the other products are observed.
    """
    regular = F.col("regular")
    change = regular - F.coalesce("previous", regular)
    net_change = F.col("change") + F.col("entering") - F.col("leaving")
    value_before = F.sum(net_change).over(
        _day_range_window(Window.unboundedPreceding, -1)
    )
    return (
        regular_values.groupBy("category_id", "date", "day")
        .agg(
            F.sum(change).alias("change"),
            F.max(change).alias("largest_rise"),
            F.min(change).alias("largest_fall"),
            F.sum(F.when(F.isnull("previous"), regular).otherwise(0)).alias("entering"),
            F.sum(F.when(F.isnull("next"), regular).otherwise(0)).alias("leaving"),
            F.count("previous").alias("products"),
            F.count_if(round_float(F.try_divide(regular, "previous")) != 1).alias(
                "repriced_products"
            ),
        )
        .withColumn(
            "link",
            F.coalesce(F.log1p(F.try_divide("change", value_before)), F.lit(0.0)),
        )
        .withColumn(
            "level", F.sum("link").over(_day_range_window(Window.unboundedPreceding, 0))
        )
    )


def _is_break(min_shift: float, min_deviations: float, lasting_days: int) -> Column:
    before = _day_range_window(-lasting_days, -1)
    after = _day_range_window(0, lasting_days - 1)

    def level_gap(upper: WindowSpec, lower: WindowSpec) -> Column:
        return F.min("level").over(upper) - F.max("level").over(lower)

    day = F.col("day")
    jump = F.abs("link")
    is_increase = F.col("link") > 0
    median_jump = F.median(jump).over(Window.partitionBy("category_id"))
    is_large = F.signum("link") * F.col("step") >= math.log1p(min_shift)
    is_significant = jump >= min_deviations * _MAD_TO_STDDEV * median_jump
    is_peak = day == F.max_by(day, F.struct(jump, -day)).over(
        _day_range_window(-_PEAK_WINDOW_DAYS, _PEAK_WINDOW_DAYS)
    )
    is_persistent = (
        F.when(is_increase, level_gap(after, before)).otherwise(
            level_gap(before, after)
        )
        >= jump / 2
    )
    observed_days = F.least(day - F.min(day).over(before), F.max(day).over(after) - day)
    return (
        is_large
        & is_significant
        & is_peak
        & is_persistent
        & (observed_days >= _MIN_OBSERVED_DAYS)
    )


def detect_index_breaks(
    prices: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    base_date: dt.date,
    min_shift: float = 0.05,
    min_deviations: float = 4.0,
    lasting_days: int = 21,
) -> DataFrame:
    """Return one row per persistent level shift in a category's Laspeyres index.

    Args:
        min_shift: Minimum step size, as a fraction of the level.
        min_deviations: Minimum single-day jump, in robust standard deviations of the category's
            daily changes.
        lasting_days: Number of days on each side over which the levels before and after must stay
            at least half the jump apart. Prices must span at least a week of it on each side.

    Returns:
        A DataFrame with ``date``, the day of the largest jump; the category id and name;
        ``step_ratio``, the change within a week of that day; ``level_ratio``, the ratio of the mean
        level after to the mean level before; ``products`` and ``repriced_products``, the number of
        products compared and repriced that day; ``top_product_share``, the fraction of the step
        explained by the largest single repricing; and ``extent``, which is ``one product`` if that
        fraction exceeds half and ``broad`` otherwise.
    """
    peak_window = _day_range_window(-_PEAK_WINDOW_DAYS, _PEAK_WINDOW_DAYS)
    mean_after = F.avg("level").over(_day_range_window(0, lasting_days - 1))
    mean_before = F.avg("level").over(_day_range_window(-lasting_days, -1))
    largest_change = F.when(
        F.col("link") > 0, F.max("largest_rise").over(peak_window)
    ).otherwise(F.min("largest_fall").over(peak_window))
    extent = F.when(F.col("top_product_share") > 0.5, "one product").otherwise("broad")
    category_names = categories.groupBy("category_id").agg(
        F.min("category").alias("name")
    )
    return (
        _regular_levels(_regular_values(prices, products, base_date))
        .withColumn("step", F.sum("link").over(peak_window))
        .withColumn("level_ratio", F.exp(mean_after - mean_before))
        .withColumn(
            "top_product_share",
            round_float(
                F.try_divide(largest_change, F.sum("change").over(peak_window))
            ),
        )
        .withColumn("is_break", _is_break(min_shift, min_deviations, lasting_days))
        .filter("is_break")
        .join(category_names, "category_id", "left")
        .select(
            "date",
            "category_id",
            F.coalesce("name", F.lit("")).alias("category_name"),
            F.exp("step").alias("step_ratio"),
            "level_ratio",
            "products",
            "repriced_products",
            "top_product_share",
            extent.alias("extent"),
        )
    )
