"""Validate and resolve the base date for an index computation.

Resolution starts at the requested date. If it has no valid weights, fall back to the earliest
snapshot that does. If that date has no valid prices, fall back to the earliest date that does.
Fail if no fallback exists or the resolved date has no weights, since no index can be computed.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions.measures import is_positive_finite
from pricetide.operators import daily
from pricetide.session import materialize


class NoBaseDateError(RuntimeError):
    """Raised when no valid base date can be resolved from the data."""


def _weight_dates(products: DataFrame) -> DataFrame:
    return daily.filter_valid_weights(products).select(F.col("dt").alias("date"))


def _price_dates(prices: DataFrame) -> DataFrame:
    return daily.filter_valid_prices(prices).select(F.col("change_date").alias("date"))


def _contains_date(dates: DataFrame, day: dt.date | None) -> bool:
    return day is not None and not dates.filter(F.col("date") == day).isEmpty()


def _requested_or_earliest_date(
    dates: DataFrame, day: dt.date | None, label: str
) -> dt.date:
    resolved_date = (
        day if _contains_date(dates, day) else dates.agg(F.min("date")).first()[0]
    )
    if resolved_date is None:
        raise NoBaseDateError(f"there are no usable {label}")
    return resolved_date


def is_valid_base_date(prices: DataFrame, products: DataFrame, day: dt.date) -> bool:
    """Return whether the date has at least one valid weight and one valid price."""
    return _contains_date(_weight_dates(products), day) and _contains_date(
        _price_dates(prices), day
    )


def resolve_base_date(
    prices: DataFrame, products: DataFrame, requested: dt.date | None
) -> dt.date:
    """Resolve one base date, starting at the earliest snapshot if none is requested."""
    weight_date = _requested_or_earliest_date(
        _weight_dates(products), requested, "weights"
    )
    price_date = _requested_or_earliest_date(
        _price_dates(prices), weight_date, "prices"
    )
    if price_date != weight_date and not _contains_date(
        _weight_dates(products), price_date
    ):
        raise NoBaseDateError(
            f"{weight_date} has no usable prices and {price_date} has no usable weights"
        )
    return price_date


def resolve_base_dates(
    prices: DataFrame, products: DataFrame, requests: DataFrame
) -> DataFrame:
    """Resolve each ``requested_date`` to a ``base_date`` and a resolution ``status``."""
    date_flags = (
        _weight_dates(products)
        .withColumn("weighted", F.lit(True))
        .unionByName(_price_dates(prices).withColumn("weighted", F.lit(False)))
        .groupBy("date")
        .agg(
            F.bool_or("weighted").alias("weighted"),
            F.bool_or(~F.col("weighted")).alias("priced"),
        )
    )
    calendar = materialize(date_flags, "calendar")
    weight_dates = calendar.filter("weighted").select("date")
    price_dates = calendar.filter("priced").select("date")

    def join_dates(df: DataFrame, valid_dates: DataFrame) -> DataFrame:
        return df.join(valid_dates, F.col("base_date") == F.col("date"), "left")

    def apply_fallback(df: DataFrame, valid_dates: DataFrame) -> DataFrame:
        base_date = F.coalesce("date", valid_dates.agg(F.min("date")).scalar())
        return join_dates(df, valid_dates).select(
            "requested_date", base_date.alias("base_date")
        )

    initial = requests.select(
        "requested_date", F.col("requested_date").alias("base_date")
    )
    resolved = join_dates(
        apply_fallback(apply_fallback(initial, weight_dates), price_dates), weight_dates
    )
    status = (
        F.when(F.col("date").isNull(), "failed")
        .when(F.col("date") == F.col("requested_date"), "kept")
        .otherwise("moved")
    )
    return resolved.select(
        "requested_date", F.col("date").alias("base_date"), status.alias("status")
    )


def list_valid_base_dates(prices: DataFrame, products: DataFrame) -> list[dt.date]:
    """Return all dates with both valid weights and valid prices, in ascending order.

    The price table is scanned only for snapshot dates, and only dates are collected to the driver.
    """
    snapshot_dates = [row.date for row in _weight_dates(products).distinct().collect()]
    valid_dates = (
        _price_dates(prices).filter(F.col("date").isin(*snapshot_dates)).distinct()
    )
    return sorted(row.date for row in valid_dates.collect())


def price_date_range(prices: DataFrame) -> DataFrame:
    """Return one row with the first and last dates that have a valid price, or nulls if none do."""
    return _price_dates(prices).agg(
        F.min("date").alias("first_price_date"), F.max("date").alias("last_price_date")
    )


def latest_price_date(prices: DataFrame) -> dt.date | None:
    """Return the latest date with a valid price."""
    return _price_dates(prices).agg(F.max("date")).first()[0]


def base_coverage(prices: DataFrame, products: DataFrame) -> DataFrame:
    """Count valid weights and priced products per date in either table; add the price date range."""
    weight_counts = products.groupBy(F.col("dt").alias("date")).agg(
        F.count_if(is_positive_finite("weight")).alias("weight_rows")
    )
    product_counts = prices.groupBy(F.col("change_date").alias("date")).agg(
        F.count_distinct(
            F.when(is_positive_finite("price"), F.col("product_id"))
        ).alias("priced_products")
    )
    coverage = materialize(
        weight_counts.join(product_counts, "date", "full").fillna(0), "calendar"
    )
    price_dates = coverage.filter(F.col("priced_products") > 0)
    return coverage.withColumns(
        {
            "first_price_date": price_dates.agg(F.min("date")).scalar(),
            "last_price_date": price_dates.agg(F.max("date")).scalar(),
        }
    )
