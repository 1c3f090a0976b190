"""Queries that replay a table through a streaming job and return the job's stored output."""

import math

from pyspark.sql import DataFrame, SparkSession

from pricetide.plans import computation
from pricetide.queries import definitions as sql
from pricetide.queries.cleaning import CLEAN_PRICES_SQL, PRICES_WITH_DELIVERY_SQL
from pricetide.queries.common import BASE_DATE, read_loaded_prices, read_result_rows
from pricetide.queries.indices import DAILY_PRICES_SQL
from pricetide.sources.dataset import Dataset
from pricetide.sources.feed import FileFeed, replay_table
from pricetide.sources.store import Store
from pricetide.streaming import alerts, loading, summaries, upserts

BATCHES = 3


def _sightings(spark: SparkSession, data_dir: str) -> FileFeed:
    return replay_table(Dataset(spark, data_dir).prices.drop("name"), BATCHES)


def stream_import_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the bucket's objects as a stream and return the price table."""
    dataset = Dataset(spark, data_dir)
    store = Store.transient(spark)
    files_per_batch = math.ceil(dataset.objects.count() / BATCHES)
    loading.start_price_import(
        dataset.new_bucket(), store, files_per_batch
    ).awaitTermination()
    return read_loaded_prices(store)


def stream_index_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream new and late-arriving prices and return the refreshed indices."""
    dataset = Dataset(spark, data_dir)
    store = dataset.new_store()
    computation.compute_history(store, BASE_DATE)
    price_feed = replay_table(dataset.raw_prices, BATCHES)
    loading.start_index_refresh(price_feed, store, BASE_DATE).awaitTermination()
    return read_result_rows(store)


STREAM_INDEX_REFRESH_SQL = f"""
    WITH enlarged AS MATERIALIZED {PRICES_WITH_DELIVERY_SQL}
    SELECT * FROM ({sql.index_results(sql.EXPLICIT_BASE, "enlarged")})
"""


def stream_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's daily geometric mean price from the stream of price observations."""
    store = Store.transient(spark)
    summaries.start_daily_prices(_sightings(spark, data_dir), store).awaitTermination()
    return store.derived(summaries.DAILY_PRICES).read().drop("log_sum")


STREAM_DAILY_PRICES_SQL = DAILY_PRICES_SQL


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's latest price, upserted from the stream of price observations."""
    store = Store.transient(spark)
    summaries.start_latest_prices(_sightings(spark, data_dir), store).awaitTermination()
    return upserts.read_current(store, summaries.LATEST_PRICES)


STREAM_LATEST_PRICES_SQL = f"""
    SELECT DISTINCT ON (product_id) product_id, category_id, price, change_date, load_time
    FROM product_price WHERE {sql.USABLE_PRICE}
    ORDER BY change_date DESC, load_time DESC, price DESC, category_id DESC
"""


def stream_availability_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the stream of price observations into availability periods per product."""
    store = Store.transient(spark)
    summaries.start_availability_spells(
        _sightings(spark, data_dir), store
    ).awaitTermination()
    return upserts.read_current(store, summaries.AVAILABILITY_SPELLS).drop("day_bits")


STREAM_AVAILABILITY_SPELLS_SQL = f"""
    WITH gaps AS (
        SELECT *, date - lag(date) OVER (PARTITION BY product_id ORDER BY date) AS gap
        FROM ({sql.POOLED_PRICES})
    ),
    spells AS (
        SELECT *, count(*) FILTER (gap > 3) OVER (PARTITION BY product_id ORDER BY date) AS spell
        FROM gaps
    )
    SELECT product_id, min(date) AS start_date, max(date) AS end_date, count(*) AS sale_days
    FROM spells GROUP BY product_id, spell
"""


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nightly load's total, unusable and late rows in 10-minute windows."""
    store = Store.transient(spark)
    summaries.start_load_monitor(_sightings(spark, data_dir), store).awaitTermination()
    return store.derived(summaries.LOAD_WINDOWS).read().drop("month")


STREAM_LOAD_MONITOR_SQL = f"""
    SELECT time_bucket(INTERVAL 10 MINUTE, load_time) AS window_start, count(*) AS row_count,
           count(*) FILTER (({sql.USABLE_PRICE}) IS NOT TRUE) AS unusable_rows,
           count(*) FILTER ({sql.IS_LATE}) AS late_rows,
           min(change_date) AS oldest_date, max(change_date) AS newest_date
    FROM product_price GROUP BY window_start
"""


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed prices that deviate sharply from the product's latest stored price."""
    dataset = Dataset(spark, data_dir)
    store = dataset.new_store()
    alerts.start_price_alerts(
        replay_table(dataset.raw_prices, BATCHES), store
    ).awaitTermination()
    return alerts.read_alerts(store)


STREAM_PRICE_ALERTS_SQL = f"""
    WITH stored AS (
        SELECT DISTINCT ON (product_id) product_id, date AS reference_date, price AS reference_price
        FROM ({sql.POOLED_PRICES}) ORDER BY date DESC
    )
    SELECT row_id, product_id, change_date, price, reference_date, reference_price,
           price / reference_price AS price_ratio
    FROM ({CLEAN_PRICES_SQL}) JOIN stored USING (product_id)
    WHERE price > 0 AND change_date > reference_date
      AND round(price_ratio, 6) NOT BETWEEN 0.8 AND 1.25
"""
