"""Fixed-base Laspeyres, Paasche and Fisher indices, normalized to 1 at the base date.

Weights act as quantities and need not sum to 1. Current quantities are not observed, so Paasche
imputes them as ``w * p / p0``. It follows that Laspeyres <= Fisher <= Paasche always holds, the
reverse of the usual order; `weighted.current_weight_indices` uses later snapshots instead.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.functions.measures import finite_or_null
from pricetide.operators import basket
from pricetide.operators.base_dates import list_valid_base_dates
from pricetide.operators.levels import SERIES_KEY, expand_to_index_levels, is_total
from pricetide.schemas import INDEX_TYPES, RESULTS, TOTAL_NAME

_PAIR_KEY = ("base_date", "date", *SERIES_KEY, "category_name")


def index_formulas() -> dict[str, Column]:
    """Return the three index expressions over summed value columns; non-finite results are null."""
    laspeyres = F.try_divide("current_value", "base_value")
    paasche = F.try_divide("imputed_value", "current_value")
    return {
        "laspeyres": finite_or_null(laspeyres),
        "paasche": finite_or_null(paasche),
        "fisher": finite_or_null(F.sqrt(laspeyres * paasche)),
    }


def build_index_table(
    prices: DataFrame,
    products: DataFrame,
    base_dates: Sequence[dt.date],
    days: Sequence[dt.date] | None = None,
) -> DataFrame:
    """Build a wide table of the three indices per base date, date and series.

    The history is scanned once regardless of the number of base dates. Totals are rolled up from
    category sums rather than category indices, so category weights have no effect.
    """
    group_keys = ("base_date", "date", *SERIES_KEY)
    return (
        expand_to_index_levels(
            basket.category_values(prices, products, base_dates, days)
        )
        .groupBy(*group_keys)
        .agg(*basket.value_sum_aggs())
        .withColumns(index_formulas())
        .select(*group_keys, *INDEX_TYPES)
    )


def indices_for_all_bases(prices: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the indices for every base date with both valid weights and valid prices."""
    return build_index_table(prices, products, list_valid_base_dates(prices, products))


def to_result_rows(indices: DataFrame, categories: DataFrame) -> DataFrame:
    """Unpivot the output of `build_index_table` to the result table schema.

    Rows are emitted once per distinct category name; unmatched categories are named ``''``.
    """
    category_names = categories.select("category_id", "category").distinct()
    join_condition = (
        indices["category_id"] == category_names["category_id"]
    ) & ~is_total()
    display_name = F.when(is_total(), TOTAL_NAME).otherwise(
        F.coalesce("category", F.lit(""))
    )
    return (
        indices.join(category_names, join_condition, "left")
        .drop(category_names["category_id"])
        .withColumn("category_name", display_name)
        .unpivot(list(_PAIR_KEY), list(INDEX_TYPES), "index_type", "index_value")
        .filter(F.col("index_value").isNotNull())
        .select(*RESULTS.columns)
    )


def index_results(
    prices: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    base_date: dt.date,
    days: Sequence[dt.date] | None = None,
) -> DataFrame:
    """Compute result rows from the base date onward, optionally restricted to ``days``."""
    return to_result_rows(
        build_index_table(prices, products, [base_date], days), categories
    )


def compute_fisher_index(results: DataFrame) -> DataFrame:
    """Join stored Laspeyres and Paasche rows on base date, date and series, and add ``fisher``."""

    def select_index(index_type: str) -> DataFrame:
        df = results.filter(
            (F.col("index_type") == index_type) & (F.col("index_value") > 0)
        )
        return df.select(*_PAIR_KEY, F.col("index_value").alias(index_type))

    return (
        select_index("laspeyres")
        .join(select_index("paasche"), list(_PAIR_KEY))
        .withColumn(
            "fisher", finite_or_null(F.sqrt(F.col("laspeyres") * F.col("paasche")))
        )
        .filter(F.col("fisher").isNotNull())
    )
