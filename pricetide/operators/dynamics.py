"""Product-level price dynamics: changes, price spells, spell durations and temporary discounts.

Windows run over daily prices, so even a heavily skewed product has at most one row per day in
each window partition.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pricetide.functions.measures import geometric_mean, round_float
from pricetide.operators.daily import daily_prices, pooled_prices
from pricetide.operators.levels import SERIES_KEY, expand_to_index_levels


def _price_history_window() -> WindowSpec:
    return Window.partitionBy("product_id", "category_id").orderBy(F.unix_date("date"))


def with_previous_price(daily_df: DataFrame) -> DataFrame:
    """Add the ``previous_date`` with a price and the ``ratio`` of current to previous price."""
    return daily_df.withColumns(
        {
            "previous_date": F.lag("date").over(_price_history_window()),
            "ratio": F.col("price") / F.lag("price").over(_price_history_window()),
        }
    )


def price_change_statistics(prices: DataFrame) -> DataFrame:
    """Compute the count and size of day-over-day price rises and falls per date and category."""
    ratio = F.col("ratio")
    is_rise = round_float(ratio) > 1
    is_fall = round_float(ratio) < 1
    return (
        with_previous_price(daily_prices(prices))
        .filter(F.datediff("date", "previous_date") == 1)
        .groupBy("date", "category_id")
        .agg(
            F.count("*").alias("compared"),
            F.count_if(is_rise).alias("rises"),
            F.count_if(is_fall).alias("falls"),
            geometric_mean(F.when(is_rise, ratio)).alias("rise_ratio"),
            geometric_mean(F.when(is_fall, ratio)).alias("fall_ratio"),
        )
    )


def price_spells(prices: DataFrame) -> DataFrame:
    """Return one row per spell (run of unchanged daily prices). Missing days don't end a spell."""
    is_change = round_float(F.col("ratio")) != 1
    return (
        with_previous_price(daily_prices(prices))
        .withColumn("spell", F.count_if(is_change).over(_price_history_window()))
        .groupBy("product_id", "category_id", "spell")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("priced_days"),
            F.min_by("price", "date").alias("price"),
        )
        .drop("spell")
    )


def price_survival(prices: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of price spells by age in days.

    A product's first spell is excluded because its start is unobserved. Its last spell is
    right-censored and is ``at_risk`` only while observed. Only ages with changes produce a row.
    """
    spell_window = Window.partitionBy("product_id", "category_id").orderBy("start_date")
    age = F.datediff(F.coalesce("changed_on", "end_date"), "start_date").alias(
        "age_days"
    )
    counts_by_age = (
        price_spells(prices)
        .withColumn("number", F.row_number().over(spell_window))
        .withColumn("changed_on", F.lead("start_date").over(spell_window))
        .filter(F.col("number") > 1)
        .groupBy("category_id", age)
        .agg(F.count("*").alias("spells"), F.count("changed_on").alias("changes"))
    )
    series_window = Window.partitionBy(*SERIES_KEY)
    survival = F.product(1 - F.col("changes") / F.col("at_risk")).over(
        series_window.orderBy("age_days")
    )
    return (
        expand_to_index_levels(counts_by_age)
        .groupBy(*SERIES_KEY, "age_days")
        .agg(F.sum("spells").alias("spells"), F.sum("changes").alias("changes"))
        .withColumn(
            "at_risk", F.sum("spells").over(series_window.orderBy(F.desc("age_days")))
        )
        .filter(F.col("changes") > 0)
        .select(
            *SERIES_KEY, "age_days", "at_risk", "changes", survival.alias("survival")
        )
    )


def temporary_discounts(
    prices: DataFrame, reach: int = 7, max_ratio: float = 0.9
) -> DataFrame:
    """Find daily prices at or below ``max_ratio`` times the regular price.

    The regular price is the lower of the maximum prices in the ``reach`` days before and after.
    """
    rolling_max_df = daily_prices(prices).withColumns(
        {
            "before": F.max("price").over(
                _price_history_window().rangeBetween(-reach, -1)
            ),
            "after": F.max("price").over(
                _price_history_window().rangeBetween(1, reach)
            ),
        }
    )
    return (
        rolling_max_df.filter(F.isnotnull("before") & F.isnotnull("after"))
        .withColumn("regular_price", F.least("before", "after"))
        .withColumn("price_ratio", F.col("price") / F.col("regular_price"))
        .filter(round_float(F.col("price_ratio")) <= max_ratio)
        .select(
            "date", "product_id", "category_id", "price", "regular_price", "price_ratio"
        )
    )


def pricing_behaviour(prices: DataFrame, min_days: int = 14) -> DataFrame:
    """Compute each product's frequency of price rises and falls and its max-to-min price ratio."""
    previous_price = F.lag("price").over(
        Window.partitionBy("product_id").orderBy("date")
    )
    ratio = F.col("ratio")
    return (
        pooled_prices(prices)
        .withColumn("ratio", round_float(F.col("price") / previous_price))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("days"),
            F.avg((ratio > 1).cast("double")).alias("rise_share"),
            F.avg((ratio < 1).cast("double")).alias("fall_share"),
            (F.max("price") / F.min("price")).alias("range_ratio"),
        )
        .filter(F.col("days") >= min_days)
        .drop("days")
    )
