"""Sightings far from their product's usual price, such as slipped decimal points.

The usual price is the exact lower median of the product's usable prices in the calendar month.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.operators.daily import filter_valid_prices
from pricetide.operators.joins import is_hot_group, skew_join
from pricetide.operators.quantiles import weighted_quantiles
from pricetide.session import materialize

_OBSERVATION_COLUMNS = ("product_id", "category_id", "change_date", "price")


@dataclass(frozen=True)
class OutlierSplit:
    """Valid prices split into inliers and outliers. Outliers add ``median_price`` and ``direction``."""

    kept: DataFrame
    outliers: DataFrame


def split_price_outliers(prices: DataFrame, factor: float = 4.0) -> OutlierSplit:
    """Split out prices above ``median * factor`` or below ``median / factor`` as outliers.

    A product-month can contain an outlier only if its max/min price ratio exceeds the factor. A
    cheap first pass finds those few groups, which avoids computing a median for every group.
    """
    keys = ["product_id", "month"]
    observations = filter_valid_prices(prices).withColumn(
        "month", F.trunc("change_date", "month")
    )
    monthly_stats = observations.groupBy(*keys).agg(
        F.count("*").alias("group_rows"),
        (F.max("price") > F.min("price") * factor).alias("is_wide"),
    )
    # Always keep hot groups so that `skew_join` can detect them and avoid shuffling their rows.
    candidate_months = materialize(
        monthly_stats.filter(F.col("is_wide") | is_hot_group()), "wide-months"
    )
    candidates = skew_join(observations, candidate_months, keys).select(
        *_OBSERVATION_COLUMNS, "month"
    )
    candidates = materialize(candidates, "suspects")

    values = candidates.select(
        *keys, F.col("price").alias("value"), F.lit(1).alias("mass")
    )
    medians = weighted_quantiles(values, keys, [0.5]).withColumnRenamed(
        "quantile", "median_price"
    )
    price = F.col("price")
    median = F.col("median_price")
    direction = F.when(price > median * factor, "high").when(
        price < median / factor, "low"
    )
    inliers = skew_join(observations, medians, keys, "left").filter(direction.isNull())
    outliers = skew_join(candidates, medians, keys).filter(direction.isNotNull())
    return OutlierSplit(
        inliers.select(*prices.columns),
        outliers.select(
            *_OBSERVATION_COLUMNS, "median_price", direction.alias("direction")
        ),
    )


def find_outliers(prices: DataFrame, factor: float = 4.0) -> DataFrame:
    """Return prices more than ``factor`` times above or below their product's monthly median."""
    return split_price_outliers(prices, factor).outliers
