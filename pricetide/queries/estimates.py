"""Queries that produce estimates using sketches, sampling and fitted models."""

from pyspark.sql import DataFrame, SparkSession

from pricetide.models import breaks, classification, clustering, forecasting, hedonic
from pricetide.operators import sampling, sketches
from pricetide.plans import curation
from pricetide.queries.common import BASE_DATE, get_computed_results
from pricetide.sources.dataset import Dataset


def approx_priced_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of products priced in the trailing 30 days using sketches."""
    store = Dataset(spark, data_dir).new_store()
    estimates = curation.trailing_priced_products(store, trailing_days=30)
    return estimates.withColumnRenamed("products", "products_30d")


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly lower, median and upper price quantiles, by category and overall."""
    return sketches.monthly_price_quantiles(Dataset(spark, data_dir).prices)


def sampled_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the total Laspeyres series from a 10% sample of the basket."""
    dataset = Dataset(spark, data_dir)
    return sampling.sampled_index(dataset.prices, dataset.products, BASE_DATE)


def bootstrap_index_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily total Laspeyres index with a bootstrap standard error and 95% interval."""
    dataset = Dataset(spark, data_dir)
    return sampling.bootstrap_index_error(dataset.prices, dataset.products, BASE_DATE)


def classify_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories from titles for held-out and uncategorized products."""
    return classification.classify_products(Dataset(spark, data_dir).products)


def hedonic_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict price levels from title and category for held-out and never-priced products."""
    dataset = Dataset(spark, data_dir)
    return hedonic.hedonic_prices(dataset.products, dataset.prices)


def forecast_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the held-out last week of each Fisher series from the preceding weeks."""
    return forecasting.forecast_indices(
        get_computed_results(spark, data_dir), hold_out=True
    )


def cluster_pricing_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to five clusters by the frequency and magnitude of their price changes."""
    return clustering.cluster_pricing_behaviour(Dataset(spark, data_dir).prices)


def detect_index_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the dates of persistent level shifts in each category's index."""
    dataset = Dataset(spark, data_dir)
    tables = (dataset.prices, dataset.products, dataset.categories)
    return breaks.detect_index_breaks(*tables, BASE_DATE)
