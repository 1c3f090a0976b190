"""Total Laspeyres indices that impute missing prices for basket products.

The fixed-base index excludes a product on days without a price, which changes the product mix. This
module provides three standard methods: carry-forward, class-mean and successor substitution.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.measures import geometric_mean, ratio_of_sums
from pricetide.operators import base_dates, basket, daily
from pricetide.operators.joins import NUMERIC_ROW_BYTES, with_join_hint
from pricetide.operators.relaunches import relaunch_chains
from pricetide.session import materialize, materialize_and_count, size_tasks_by_rows


def _value_sum_aggs() -> list[Column]:
    return [
        F.sum(F.col("price") * F.col("weight")).alias("current_value"),
        F.sum(F.col("base_price") * F.col("weight")).alias("base_value"),
    ]


def carry_forward_index(
    prices: DataFrame, products: DataFrame, base_date: dt.date, max_age_days: int = 14
) -> DataFrame:
    """Compute the total Laspeyres index, forward-filling prices for up to ``max_age_days``.

    Prices are aggregated by validity interval before the intervals are exploded into days.
    """
    current_prices = daily.filter_since_date(prices, base_date)
    next_price_date = F.lead("date").over(
        Window.partitionBy("product_id").orderBy("date")
    )
    intervals = (
        daily.pooled_prices(current_prices)
        .join(basket.build_pooled_basket(prices, products, base_date), "product_id")
        .withColumn(
            "until",
            F.least(F.date_sub(next_price_date, 1), F.date_add("date", max_age_days)),
        )
        .groupBy(F.col("date").alias("seen"), "until")
        .agg(F.count("*").alias("products"), *_value_sum_aggs())
    )
    with size_tasks_by_rows(current_prices):
        intervals = materialize(intervals, "spans")
    # The series ends on the latest date with any price, which may be after the last basket price.
    last_basket_date = intervals.agg(F.max("seen")).first()[0] or dt.date.max
    end_date = base_dates.latest_price_date(
        daily.filter_since_date(prices, last_basket_date)
    )
    observed_count = F.when(
        F.col("date") == F.col("seen"), F.col("products")
    ).otherwise(0)
    return (
        intervals.withColumn(
            "date", F.explode(F.sequence("seen", F.least("until", F.lit(end_date))))
        )
        .groupBy("date")
        .agg(
            ratio_of_sums("current_value", "base_value").alias("laspeyres"),
            F.sum(observed_count).alias("observed_products"),
            F.sum(F.col("products") - observed_count).alias("carried_products"),
        )
    )


def class_mean_index(
    prices: DataFrame, products: DataFrame, base_date: dt.date
) -> DataFrame:
    """Compute the total Laspeyres index, imputing missing prices from their category's change.

    This equals weighting each category by its full base value, so no per-product price is imputed.
    A category with no prices on a day falls back to the unadjusted ``laspeyres``, also returned.
    ``imputed_share`` is the fraction of the basket's total base value that was imputed.
    """
    base_date_value = F.when(F.col("date") == base_date, F.col("base_value"))
    price_relative = F.try_divide("current_value", "base_value")
    # Every basket product is priced on the base date. The global window has only one row per day.
    basket_value = F.max(base_date_value).over(Window.partitionBy())
    imputed_value = (
        F.col("moved_value") + (basket_value - F.col("full_value")) * price_relative
    )
    current_prices = daily.filter_since_date(prices, base_date)
    sums = (
        daily.pooled_prices(current_prices)
        .join(basket.build_pooled_basket(prices, products, base_date), "product_id")
        .groupBy("category_id", "date")
        .agg(*_value_sum_aggs())
    )
    with size_tasks_by_rows(current_prices):
        sums = materialize(sums, "class-values")
    return (
        sums.withColumn(
            "full_value", F.max(base_date_value).over(Window.partitionBy("category_id"))
        )
        .groupBy("date")
        .agg(
            F.sum(F.col("full_value") * price_relative).alias("moved_value"),
            *(
                F.sum(name).alias(name)
                for name in ("current_value", "base_value", "full_value")
            ),
        )
        .select(
            "date",
            price_relative.alias("laspeyres"),
            F.try_divide(imputed_value, basket_value).alias("imputed_laspeyres"),
            (1 - F.try_divide("base_value", basket_value)).alias("imputed_share"),
        )
    )


def relaunch_adjusted_index(
    prices: DataFrame, products: DataFrame, base_date: dt.date
) -> DataFrame:
    """Compute the total Laspeyres index, substituting relaunched products for their originals.

    This captures price increases masked by a new product id. A product's own price takes priority,
    then the geometric mean of its successors. The unadjusted ``laspeyres`` is also returned.
    """
    current_prices = daily.filter_since_date(prices, base_date)
    is_original = F.col("is_own")
    price = F.col("price")
    weight = F.col("weight")
    base_value = F.col("base_price") * weight
    # Products without successors have a null original_id, so they aggregate to one row per day.
    sums = (
        daily.pooled_prices(current_prices)
        .join(_basket_with_successors(prices, products, base_date), "product_id")
        .groupBy("date", "original_id")
        .agg(
            F.sum(F.when(is_original, price * weight)).alias("own_value"),
            F.sum(F.when(is_original, base_value)).alias("own_base_value"),
            (geometric_mean(F.when(~is_original, price)) * F.max(weight)).alias(
                "successor_value"
            ),
            F.max(base_value).alias("original_base_value"),
        )
    )
    with size_tasks_by_rows(current_prices):
        sums = materialize(sums, "relaunch-values")
    adjusted_value = F.coalesce("own_value", "successor_value")
    adjusted_base_value = F.coalesce("own_base_value", "original_base_value")
    return sums.groupBy("date").agg(
        ratio_of_sums("own_value", "own_base_value").alias("laspeyres"),
        ratio_of_sums(adjusted_value, adjusted_base_value).alias("adjusted_laspeyres"),
        F.count_if(F.isnull("own_value")).alias("replaced_products"),
    )


def _basket_with_successors(
    prices: DataFrame, products: DataFrame, base_date: dt.date
) -> DataFrame:
    """Extend the basket with successors, which inherit the original ``base_price`` and ``weight``.

    ``is_own`` is false for successors. ``original_id`` identifies the basket product on both kinds
    of row, but is null if that product has no successor. The result includes a join hint.
    """
    successors = relaunch_chains(prices).select("product_id", "original_id")
    basket_df = basket.build_pooled_basket(prices, products, base_date).drop(
        "category_id"
    )
    basket_df = materialize(basket_df, "basket")
    original_ids = successors.select("original_id").distinct()
    original_rows = basket_df.join(
        original_ids, F.col("product_id") == F.col("original_id"), "left"
    )
    successor_rows = successors.join(
        basket_df.withColumnRenamed("product_id", "original_id"), "original_id"
    )
    combined = original_rows.withColumn("is_own", F.lit(True)).unionByName(
        successor_rows.withColumn("is_own", F.lit(False))
    )
    combined, row_count = materialize_and_count(combined, "stand-ins", F.lit(True))
    return with_join_hint(combined, row_count * NUMERIC_ROW_BYTES)
