"""Queries that compute and store fixed-base indices or return their intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.operators import base_dates, basket, daily, fixed_base
from pricetide.parameters import as_date
from pricetide.plans import computation, imports
from pricetide.queries import definitions as sql
from pricetide.queries.cleaning import PRICES_WITH_DELIVERY_SQL
from pricetide.queries.common import (
    BASE_DATE,
    LATER_BASE_DATE,
    get_computed_results,
    build_computed_store,
    read_result_rows,
)
from pricetide.sources.dataset import Dataset

SINGLE_DAY = as_date("2025-06-18")
FIRST_REQUEST = as_date("2025-04-25")
LAST_REQUEST = as_date("2025-09-05")


def daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the geometric mean price per day, product and category."""
    prices = daily.daily_prices(Dataset(spark, data_dir).prices)
    return prices.withColumnsRenamed({"date": "dt", "price": "price_geom_avg"})


DAILY_PRICES_SQL = f"""
    SELECT date AS dt, product_id, category_id, price AS price_geom_avg, sightings
    FROM ({sql.DAILY_PRICES})
"""


def matched_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each daily price to its base price and base weight to form the index terms."""
    dataset = Dataset(spark, data_dir)
    return basket.matched_terms(dataset.prices, dataset.products, BASE_DATE)


MATCHED_BASKET_SQL = f"SELECT * EXCLUDE (base_date) FROM ({sql.MATCHED_TERMS})"


def base_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the usable weights and priced products for each candidate base date."""
    dataset = Dataset(spark, data_dir)
    return base_dates.base_coverage(dataset.prices, dataset.products)


BASE_COVERAGE_SQL = f"""
    SELECT date,
           (SELECT count(*) FROM product_full
            WHERE dt = days.date AND {sql.USABLE_WEIGHT}) AS weight_rows,
           (SELECT count(DISTINCT product_id) FROM product_price
            WHERE change_date = days.date AND {sql.USABLE_PRICE}) AS priced_products,
           (SELECT min(date) FROM ({sql.price_days()})) AS first_price_date,
           (SELECT max(date) FROM ({sql.price_days()})) AS last_price_date
    FROM (SELECT dt AS date FROM product_full UNION SELECT change_date FROM product_price) AS days
"""


def price_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last dates with a usable price, as reported in base date validation."""
    return base_dates.price_date_range(Dataset(spark, data_dir).prices)


PRICE_DATE_RANGE_SQL = f"""
    SELECT min(date) AS first_price_date, max(date) AS last_price_date FROM ({sql.price_days()})
"""


def resolve_base_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the effective base date for each requested date in a range."""
    dataset = Dataset(spark, data_dir)
    date_range = F.sequence(F.lit(FIRST_REQUEST), F.lit(LAST_REQUEST))
    requested_dates = spark.tvf.explode(date_range).toDF("requested_date")
    return base_dates.resolve_base_dates(
        dataset.prices, dataset.products, requested_dates
    )


RESOLVE_BASE_DATE_SQL = f"""
    SELECT *, CASE WHEN base_date IS NULL THEN 'failed'
                   WHEN base_date = requested_date THEN 'kept'
                   ELSE 'moved' END AS status
    FROM ({sql.resolved_bases(FIRST_REQUEST, LAST_REQUEST)})
"""


def compute_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store daily Laspeyres, Paasche and Fisher indices, overall and per category."""
    return get_computed_results(spark, data_dir)


COMPUTE_INDICES_SQL = sql.RESULTS


def recompute_with_new_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the result table with indices recomputed against a later base date."""
    store = build_computed_store(spark, data_dir)
    computation.compute_all(store, LATER_BASE_DATE, recompute=True)
    return read_result_rows(store)


RECOMPUTE_WITH_NEW_BASE_SQL = sql.index_results(
    sql.resolved_bases(LATER_BASE_DATE, LATER_BASE_DATE)
)


def compute_for_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store one day's indices using only data from that day and the base date."""
    store = Dataset(spark, data_dir).new_store()
    computation.compute_days(store, [SINGLE_DAY], BASE_DATE)
    return read_result_rows(store)


COMPUTE_FOR_DATE_SQL = f"""
    SELECT * FROM ({sql.index_results(sql.EXPLICIT_BASE)}) WHERE date = DATE '{SINGLE_DAY}'
"""


def compute_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store the indices for the latest date with a usable price."""
    store = Dataset(spark, data_dir).new_store()
    computation.compute_latest(store, BASE_DATE)
    return read_result_rows(store)


COMPUTE_LATEST_SQL = f"""
    SELECT * FROM ({sql.RESULTS}) WHERE date = (SELECT max(date) FROM ({sql.price_days()}))
"""


def daily_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a price delivery, compute only the latest date and return the result table."""
    store = build_computed_store(spark, data_dir)
    computation.daily_update(store, Dataset(spark, data_dir).raw_prices, BASE_DATE)
    return read_result_rows(store)


DAILY_UPDATE_SQL = f"""
    WITH enlarged AS MATERIALIZED {PRICES_WITH_DELIVERY_SQL},
    latest AS (SELECT max(date) AS date FROM ({sql.price_days("enlarged")}))
    SELECT * FROM ({sql.RESULTS}) ANTI JOIN latest USING (date)
    UNION ALL
    SELECT *
    FROM ({sql.index_results(sql.resolved_bases(BASE_DATE, BASE_DATE, "enlarged"), "enlarged")})
    SEMI JOIN latest USING (date)
"""


def refresh_stale_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a price delivery, recompute all affected dates and return the result table."""
    store = build_computed_store(spark, data_dir)
    imports.append_delivery(store, Dataset(spark, data_dir).raw_prices)
    computation.compute_stale(store)
    return read_result_rows(store)


REFRESH_STALE_INDICES_SQL = f"""
    WITH enlarged AS MATERIALIZED {PRICES_WITH_DELIVERY_SQL}
    SELECT * FROM ({sql.index_results(sql.RESOLVED_BASE, "enlarged")})
"""


def indices_for_all_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute indices against every usable snapshot date to show sensitivity to the base date."""
    dataset = Dataset(spark, data_dir)
    return fixed_base.indices_for_all_bases(dataset.prices, dataset.products)


INDICES_FOR_ALL_BASES_SQL = sql.index_table(sql.USABLE_BASES)
