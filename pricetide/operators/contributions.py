"""Category and product contributions to the total Laspeyres index, and core inflation measures."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.measures import (
    ratio_of_sums,
    round_float,
    round_to_significant_digits,
)
from pricetide.operators import basket, daily
from pricetide.operators.joins import skew_join
from pricetide.operators.quantiles import weighted_quantiles
from pricetide.session import materialize

_ZERO_CHANGE_TOLERANCE = 1e-8


def category_contributions(
    prices: DataFrame, products: DataFrame, base_date: dt.date
) -> DataFrame:
    """Decompose each day's total change since the base date into additive category contributions."""
    share = F.try_divide(
        "base_value", F.sum("base_value").over(Window.partitionBy("date"))
    )
    change = F.col("laspeyres") - 1
    contribution = F.when(F.abs(change) <= _ZERO_CHANGE_TOLERANCE, 0.0).otherwise(
        F.col("base_share") * change
    )
    return (
        basket.category_values(prices, products, [base_date])
        .select(
            "date",
            "category_id",
            share.alias("base_share"),
            F.try_divide("current_value", "base_value").alias("laspeyres"),
        )
        .withColumn("contribution", contribution)
    )


def top_product_movers(
    prices: DataFrame, products: DataFrame, base_date: dt.date, top: int = 10
) -> DataFrame:
    """Return the products with the largest absolute contribution to each day's total change.

    Contributions are compared to nine significant digits, with ties broken by lowest id. Spark
    applies the top-N limit per partition before the ranking shuffle, so no task gets a whole day.
    """
    values = materialize(
        basket.product_values(prices, products, base_date).drop(
            "imputed_value", "terms"
        ),
        "values",
    )
    totals = values.groupBy("date").agg(
        F.count("*").alias("group_rows"), F.sum("base_value").alias("total")
    )
    abs_contribution = round_to_significant_digits(F.abs("contribution"), 9)
    rank_window = Window.partitionBy("date").orderBy(
        abs_contribution.desc(), "product_id"
    )
    return (
        skew_join(values, materialize(totals, "totals"), ["date"])
        .withColumn("price_ratio", F.try_divide("current_value", "base_value"))
        .filter(round_float(F.col("price_ratio")) != 1)
        .withColumn(
            "contribution",
            (F.col("current_value") - F.col("base_value")) / F.col("total"),
        )
        .withColumn("mover_rank", F.row_number().over(rank_window))
        .filter(F.col("mover_rank") <= top)
        .select("date", "mover_rank", "product_id", "price_ratio", "contribution")
    )


def core_index(
    prices: DataFrame, products: DataFrame, base_date: dt.date, trim: float = 0.1
) -> DataFrame:
    """Compute the exact daily median and trimmed mean of price relatives, weighted by base value.

    Winsorizing moves exactly the ``trim`` fraction of the weight onto each cutoff. Subtracting
    those contributions gives the trimmed mean without sorting the terms.
    """
    if not 0 < trim < 0.5:
        raise ValueError("trim must lie between 0 and 0.5")
    # Duplicate snapshot rows yield the same price relative, so pre-aggregate their weights.
    weights = daily.snapshot_weights(products).withColumnRenamed("date", "dt")
    terms = materialize(
        basket.matched_terms(prices, weights, base_date).select(
            "date",
            (F.col("price") / F.col("base_price")).alias("value"),
            (F.col("base_price") * F.col("weight")).alias("mass"),
        ),
        "relatives",
    )
    probabilities = {"low_cut": trim, "median_index": 0.5, "high_cut": 1 - trim}

    def select_quantile(name: str) -> Column:
        return F.max(
            F.when(F.col("share") == probabilities[name], F.col("quantile"))
        ).alias(name)

    quantiles = weighted_quantiles(terms, ["date"], list(probabilities.values()))
    cutoffs = quantiles.groupBy("date", "group_rows").agg(
        *map(select_quantile, probabilities)
    )
    value, weight = F.col("value"), F.col("mass")
    winsorized = F.least(F.greatest(value, "low_cut"), "high_cut")
    trimmed = (winsorized - trim * (F.col("low_cut") + F.col("high_cut"))) / (
        1 - 2 * trim
    )
    return (
        skew_join(terms, cutoffs, ["date"])
        .groupBy("date", "median_index")
        .agg(
            ratio_of_sums(trimmed * weight, weight).alias("trimmed_index"),
            ratio_of_sums(value * weight, weight).alias("laspeyres"),
        )
    )
