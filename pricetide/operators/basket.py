"""Join daily prices to the base basket.

A *term* pairs a daily price ``p`` with one base price ``p0`` and one base weight ``w`` of the same
product. A product with multiple categories or duplicate snapshot rows on the base date produces
multiple terms. Prices are not forward-filled: a product without a price has no term that day.

The indices need only three sums over terms, and each factors into a daily part and a base part:

    current_value = sum(p * w)          = p * sum(w)
    base_value    = sum(p0 * w)
    imputed_value = sum(p * p * w / p0) = p * p * sum(w / p0)

The basket is therefore pre-aggregated to one row per product, which avoids join fan-out.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.operators import daily
from pricetide.operators.joins import NUMERIC_ROW_BYTES, with_join_hint
from pricetide.session import materialize_and_count

VALUE_COLUMNS = ("current_value", "base_value", "imputed_value", "terms")


def value_sum_aggs() -> list[Column]:
    """Return a sum aggregate for each value column, preserving the column name."""
    return [F.sum(name).alias(name) for name in VALUE_COLUMNS]


def with_basket_join_hint(df: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add a join hint to ``df``, assuming at most one row per valid row of ``snapshots``."""
    return with_join_hint(
        df, daily.filter_valid_weights(snapshots).count() * NUMERIC_ROW_BYTES
    )


def base_price_aggs() -> list[Column]:
    """Return the per-product base price aggregates required by `weighted_base_values`."""
    return [
        F.count("price").alias("base_prices"),
        F.sum("price").alias("price_sum"),
        F.sum(1 / F.col("price")).alias("inverse_sum"),
    ]


def weighted_base_values() -> list[Column]:
    """Return the base factors of the three sums from `base_price_aggs` and a snapshot weight."""
    weight = F.col("weight")
    return [
        (weight * F.col("base_prices")).alias("quantity"),
        (weight * F.col("price_sum")).alias("base_value"),
        (weight * F.col("inverse_sum")).alias("quantity_per_price"),
        (F.col("weight_rows") * F.col("base_prices")).alias("terms"),
    ]


def build_base_baskets(
    prices: DataFrame, products: DataFrame, base_dates: Sequence[dt.date]
) -> DataFrame:
    """Build one row per ``base_date`` and product with a price and weight, and add a join hint."""
    snapshots = products.filter(F.col("dt").isin(*base_dates))
    base_prices = daily.daily_prices(
        prices.filter(F.col("change_date").isin(*base_dates))
    )
    weights = daily.filter_valid_weights(snapshots).select(
        F.col("dt").alias("date"), "product_id", "weight"
    )
    baskets = (
        base_prices.unionByName(weights, allowMissingColumns=True)
        .groupBy(F.col("date").alias("base_date"), "product_id")
        .agg(*base_price_aggs(), *daily.weight_sum_aggs())
        .filter((F.col("base_prices") > 0) & (F.col("weight_rows") > 0))
        .select("base_date", "product_id", *weighted_base_values())
    )
    return with_basket_join_hint(baskets, snapshots)


def values_at_price(price: Column) -> dict[str, Column]:
    """Return the two price-dependent value expressions for rows joined to the basket."""
    return {
        "current_value": price * F.col("quantity"),
        "imputed_value": price * price * F.col("quantity_per_price"),
    }


def basket_values(
    prices: DataFrame,
    products: DataFrame,
    base_dates: Sequence[dt.date],
    days: Sequence[dt.date] | None = None,
) -> DataFrame:
    """Compute the value columns per ``base_date``, ``date`` on or after it, product and category.

    If ``days`` is given, only those days and the base dates are read.
    """
    current_prices = daily.filter_since_date(
        prices, min(base_dates, default=dt.date.max)
    )
    if days is not None:
        current_prices = current_prices.filter(F.col("change_date").isin(*days))
    return (
        daily.daily_prices(current_prices)
        .join(build_base_baskets(prices, products, base_dates), "product_id")
        .filter(F.col("date") >= F.col("base_date"))
        .withColumns(values_at_price(F.col("price")))
        .select("base_date", "date", "product_id", "category_id", *VALUE_COLUMNS)
    )


def category_values(
    prices: DataFrame,
    products: DataFrame,
    base_dates: Sequence[dt.date],
    days: Sequence[dt.date] | None = None,
) -> DataFrame:
    """Sum the value columns by ``base_date``, ``date`` and the current price's category."""
    values = basket_values(prices, products, base_dates, days)
    return values.groupBy("base_date", "date", "category_id").agg(*value_sum_aggs())


def product_values(
    prices: DataFrame, products: DataFrame, base_date: dt.date
) -> DataFrame:
    """Sum the value columns by ``date`` and product, partitioned by ``product_id``."""
    values = basket_values(prices, products, [base_date]).repartition("product_id")
    return values.groupBy("date", "product_id").agg(*value_sum_aggs())


def build_pooled_basket(
    prices: DataFrame, products: DataFrame, base_date: dt.date
) -> DataFrame:
    """Build one row per basket product and add a join hint.

    Each row has the ``base_price`` pooled across categories, the total ``weight``, and the
    product's lowest ``category_id`` in the snapshot.
    """
    snapshot = products.filter(F.col("dt") == base_date)
    product_weights = (
        daily.filter_valid_weights(snapshot)
        .groupBy("product_id")
        .agg(F.sum("weight").alias("weight"), F.min("category_id").alias("category_id"))
    )
    basket = (
        daily.pooled_prices(daily.filter_on_date(prices, base_date))
        .join(product_weights, "product_id")
        .select(
            "product_id", F.col("price").alias("base_price"), "weight", "category_id"
        )
    )
    return with_basket_join_hint(basket, snapshot)


def matched_terms(
    prices: DataFrame, products: DataFrame, base_date: dt.date
) -> DataFrame:
    """Return one row per term, for tracing an index value back to its prices and weights."""
    base_prices = daily.daily_prices(daily.filter_on_date(prices, base_date)).select(
        "product_id",
        F.col("category_id").alias("base_category_id"),
        F.col("price").alias("base_price"),
    )
    weights = daily.filter_valid_weights(products.filter(F.col("dt") == base_date))
    base_terms = base_prices.join(weights.select("product_id", "weight"), "product_id")
    base_terms, base_row_count = materialize_and_count(
        base_terms, "base-terms", F.lit(True)
    )
    return (
        daily.daily_prices(daily.filter_since_date(prices, base_date))
        .join(
            with_join_hint(base_terms, base_row_count * NUMERIC_ROW_BYTES), "product_id"
        )
        .select(
            "date",
            "product_id",
            "category_id",
            "base_category_id",
            "price",
            "base_price",
            "weight",
        )
    )
