"""Sample-based estimates and bootstrap errors for the total Laspeyres index.

All randomness comes from hashing the product id, so a product is sampled consistently across
dates and results are deterministic regardless of row order or task retries.
"""

import datetime as dt
import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions.measures import ratio_of_sums
from pricetide.operators import basket

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])
_REPLICATE_SCHEMA = (
    "day int, replicate int, products double, current_value double, base_value double"
)


def sampled_index(
    prices: DataFrame,
    products: DataFrame,
    base_date: dt.date,
    share: float = 0.1,
    min_products: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Estimate the index series from a sample of the basket.

    The sampling fraction is ``share``, raised if needed to yield about ``min_products`` products.
    Sampling is applied at scan time, so unsampled products are never aggregated or shuffled.
    """
    basket_size = basket.build_base_baskets(prices, products, [base_date]).count()
    probability = max(share, min_products / max(basket_size, 1))
    is_sampled = F.xxhash64("product_id", F.lit(seed)) / 2.0**64 + 0.5 <= probability
    return (
        basket.product_values(
            prices.filter(is_sampled), products.filter(is_sampled), base_date
        )
        .groupBy("date")
        .agg(
            F.count("*").alias("sampled_products"),
            ratio_of_sums("current_value", "base_value").alias("estimate"),
        )
    )


def _draw_counts(product_hashes: np.ndarray, replicates: int) -> np.ndarray:
    """Draw a Poisson(1) count per product and replicate. Replicate 0 is the original data."""
    # SplitMix64 (Steele, Lea and Flood, 2014) gives each product its own random number stream.
    offsets = np.arange(replicates + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    bits = product_hashes.view(np.uint64)[:, None] + offsets
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    counts = np.searchsorted(_POISSON_CDF, bits / 2.0**64).astype(np.float64)
    counts[:, 0] = 1
    return counts


def _compute_replicate_sums(
    batches: Iterator[pa.RecordBatch], replicates: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's partial sums per day and replicate, with one matrix product per batch."""
    sums_by_day: dict[int, np.ndarray] = {}
    for batch in batches:
        days, day_idx = np.unique(batch["day"].to_numpy(), return_inverse=True)
        hashes, product_idx = np.unique(
            batch["product_hash"].to_numpy(), return_inverse=True
        )
        values = np.zeros((len(days), 3, len(hashes)))
        values[day_idx, 0, product_idx] = 1
        values[day_idx, 1, product_idx] = batch["current_value"].to_numpy()
        values[day_idx, 2, product_idx] = batch["base_value"].to_numpy()
        batch_sums = values.reshape(-1, len(hashes)) @ _draw_counts(hashes, replicates)
        for day, partial_sums in zip(
            days.tolist(), batch_sums.reshape(len(days), 3, -1)
        ):
            sums_by_day[day] = sums_by_day.get(day, 0) + partial_sums
    replicate_ids = np.arange(replicates + 1, dtype=np.int32)
    for day, (product_counts, current_value, base_value) in sums_by_day.items():
        yield pa.record_batch(
            [
                np.full_like(replicate_ids, day),
                replicate_ids,
                product_counts,
                current_value,
                base_value,
            ],
            names=["day", "replicate", "products", "current_value", "base_value"],
        )


def bootstrap_index_error(
    prices: DataFrame,
    products: DataFrame,
    base_date: dt.date,
    replicates: int = 500,
    seed: int = 0,
) -> DataFrame:
    """Compute the exact daily total Laspeyres index, standard error and 95% confidence interval.

    Uses the Poisson bootstrap: each product appears in each replicate a Poisson(1) number of times,
    which approximates sampling with replacement while handling each product independently.
    """
    values = basket.product_values(prices, products, base_date).select(
        F.unix_date("date").alias("day"),
        F.xxhash64(F.lit(seed), "product_id").alias("product_hash"),
        "current_value",
        "base_value",
    )
    is_original = F.col("replicate") == 0
    bootstrap_estimate = F.when(~is_original, F.col("laspeyres"))
    return (
        values.sortWithinPartitions("product_hash")
        .mapInArrow(
            lambda batches: _compute_replicate_sums(batches, replicates),
            _REPLICATE_SCHEMA,
        )
        .groupBy(F.date_from_unix_date("day").alias("date"), "replicate")
        .agg(
            F.sum("products").cast("bigint").alias("products"),
            ratio_of_sums("current_value", "base_value").alias("laspeyres"),
        )
        .groupBy("date")
        .agg(
            F.max(F.when(is_original, F.col("products"))).alias("products"),
            F.max(F.when(is_original, F.col("laspeyres"))).alias("laspeyres"),
            F.stddev(bootstrap_estimate).alias("std_error"),
            F.percentile(bootstrap_estimate, 0.025).alias("low_value"),
            F.percentile(bootstrap_estimate, 0.975).alias("high_value"),
        )
    )
