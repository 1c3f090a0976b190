"""Shared query parameters and helpers."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pricetide.plans import computation
from pricetide.sources.dataset import Dataset
from pricetide.sources.store import Store

BASE_DATE = dt.date(2025, 5, 17)
LATER_BASE_DATE = dt.date(2025, 7, 1)


def build_computed_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a transient store from the dataset's typed tables and compute its indices."""
    store = Dataset(spark, data_dir).new_store()
    computation.compute_all(store, BASE_DATE)
    return store


def read_result_rows(store: Store) -> DataFrame:
    """Read the result table, excluding its audit column."""
    return store.results.read().select(*store.results.spec.columns)


def get_computed_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dataset's indices and return the result table used by all reports."""
    return read_result_rows(build_computed_store(spark, data_dir))


def read_loaded_prices(store: Store) -> DataFrame:
    """Read the price table, including each row's source file."""
    return store.prices.read(lineage=True).select(
        "source_file", *store.prices.spec.columns
    )
