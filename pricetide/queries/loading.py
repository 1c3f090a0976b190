"""Queries that inspect the bucket, set up a store and load it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.operators import files
from pricetide.parameters import as_date
from pricetide.plans import (
    computation,
    curation,
    imports,
    load_log,
    maintenance,
    reporting,
    verification,
)
from pricetide.queries import definitions as sql
from pricetide.queries.cleaning import CLEAN_CATEGORIES_SQL
from pricetide.queries.common import BASE_DATE, read_loaded_prices, read_result_rows
from pricetide.schemas import RAW_PRICE_FIELDS
from pricetide.sources import layout
from pricetide.sources.dataset import Dataset
from pricetide.sources.store import Store

DELIVERY_DAY = as_date("2025-05-20")
FAULTY_DAY = as_date("2025-05-25")
BACKFILL_KEY = "daily_price/late/backfill.csv"


def list_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bucket's price files by key, with size, arrival time and filename date."""
    objects = Dataset(spark, data_dir).objects
    size_bytes = F.octet_length("content").cast("bigint")
    return files.list_price_files(objects.withColumn("size_bytes", size_bytes))


LIST_PRICE_FILES_SQL = r"""
    SELECT object_key, row_number() OVER (ORDER BY object_key) AS position,
           octet_length(content) AS size_bytes, last_modified,
           try_strptime(regexp_extract(object_key, '\d{8}'), '%Y%m%d')::DATE AS key_date
    FROM store_objects
    WHERE starts_with(object_key, 'daily_price/') AND ends_with(object_key, '.csv')
"""


def delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates with missing or late price files for each supplier feed."""
    return files.find_delivery_gaps(Dataset(spark, data_dir).objects)


DELIVERY_GAPS_SQL = rf"""
    WITH delivered AS (
        SELECT regexp_extract(object_key, '\d_(.*)\.csv', 1) AS feed, key_date AS date,
               last_modified::DATE AS arrival_date
        FROM ({LIST_PRICE_FILES_SQL})
        WHERE regexp_full_match(object_key, 'daily_price/daily_prices_\d{{8}}(_[^/]+)?\.csv')
          AND key_date IS NOT NULL
    ),
    pauses AS (
        SELECT feed, date,
               coalesce(lead(date) OVER (PARTITION BY feed ORDER BY date), max(date) OVER () + 1)
                   - date AS days
        FROM delivered
    )
    SELECT *, 'late' AS status FROM delivered WHERE arrival_date > date + 1
    UNION ALL SELECT feed, date + unnest(range(1, days))::INT, NULL, 'missing' FROM pauses
"""


def audit_store_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit objects before loading: role, encoding, missing columns and source of duplicates."""
    return files.audit_objects(Dataset(spark, data_dir).objects)


def scan_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all price files as string columns, handling differing encodings and headers."""
    price_files = Dataset(spark, data_dir).new_bucket().files(layout.price_files())
    return price_files.cells(RAW_PRICE_FIELDS).drop("record_number")


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each price file's date, record count and number of records accepted on import."""
    return reporting.ingest_report(Dataset(spark, data_dir).new_bucket())


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate the tables, rerun table creation and count non-nulls per column."""
    dataset = Dataset(spark, data_dir)
    store = Store.transient(spark)
    store.create_tables()
    store.categories.append(dataset.categories)
    store.products.append(dataset.products)
    store.prices.append(dataset.prices)
    store.create_tables()
    return verification.count_non_nulls(store)


CREATE_TABLES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, column_name,
           (SELECT count(*) FROM {relation}) AS row_count, filled_count
    FROM (SELECT count(COLUMNS(*)) FROM {relation})
         UNPIVOT (filled_count FOR column_name IN (COLUMNS(*)))
    """
    for table, relation in {
        "category": "category",
        "product_full": "product_full",
        "product_price": "product_price",
        "index_result": f"(SELECT *, now() AS compute_time FROM ({sql.RESULTS}) LIMIT 0)",
    }.items()
)


def verify_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per table before and after index computation, using -1 for a missing table."""
    store = Dataset(spark, data_dir).new_store()

    def get_stage_counts(stage: str) -> DataFrame:
        date_count = F.when(
            F.col("table_name") == store.results.spec.name, F.col("date_count")
        )
        return verification.table_counts(store).select(
            F.lit(stage).alias("stage"),
            "table_name",
            "row_count",
            date_count.alias("date_count"),
        )

    loaded_counts = get_stage_counts("loaded")
    computation.compute_all(store, BASE_DATE)
    return loaded_counts.unionByName(get_stage_counts("computed"))


VERIFY_TABLES_SQL = f"""
    WITH inputs AS (
        SELECT 'category' AS table_name, count(*) AS row_count FROM category
        UNION ALL SELECT 'product_full', count(*) FROM product_full
        UNION ALL SELECT 'product_price', count(*) FROM product_price
    )
    SELECT unnest(['loaded', 'computed']) AS stage, *, NULL::BIGINT AS date_count FROM inputs
    UNION ALL SELECT 'loaded', 'index_result', -1, NULL
    UNION ALL SELECT 'computed', 'index_result', count(*), count(DISTINCT date) FROM ({sql.RESULTS})
"""


def import_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bucket's category file into an empty store and return the category table."""
    store = Store.transient(spark)
    imports.import_categories(Dataset(spark, data_dir).new_bucket(), store)
    return store.categories.read().select(*store.categories.spec.columns)


def import_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bucket's product files as the base date snapshot and return the product table."""
    bucket = Dataset(spark, data_dir).new_bucket()
    store = Store.transient(spark)
    imports.import_products(bucket, store, BASE_DATE)
    return store.products.read().select(*store.products.spec.columns)


def import_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all of the bucket's price files into an empty store and return the price table."""
    store = Store.transient(spark)
    imports.import_prices(Dataset(spark, data_dir).new_bucket(), store)
    return read_loaded_prices(store)


def import_prices_for_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a single day's price files and return the price table."""
    bucket = Dataset(spark, data_dir).new_bucket()
    store = Store.transient(spark)
    imports.import_prices(bucket, store, DELIVERY_DAY)
    return read_loaded_prices(store)


def import_price_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a single backfill file from the bucket by object key and return the price table."""
    store = Store.transient(spark)
    imports.import_price_file(
        Dataset(spark, data_dir).new_bucket(), store, BACKFILL_KEY
    )
    return read_loaded_prices(store)


def full_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load into an empty store and return each table's row count and date range."""
    store = Store.transient(spark)
    imports.import_all(Dataset(spark, data_dir).new_bucket(), store, BASE_DATE)
    return verification.table_counts(store).drop("date_count")


def import_and_compute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end on the bucket's files and return the stored indices."""
    bucket = Dataset(spark, data_dir).new_bucket()
    store = Store.transient(spark)
    computation.import_and_compute(
        bucket, store, snapshot_date=BASE_DATE, base_date=BASE_DATE
    )
    return read_result_rows(store)


def retract_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline, retract one day's price files and return the stored indices."""
    bucket = Dataset(spark, data_dir).new_bucket()
    store = Store.transient(spark)
    computation.import_and_compute(bucket, store, BASE_DATE, BASE_DATE)
    is_faulty = F.col("object_key").startswith(layout.price_files(FAULTY_DAY).prefix)
    keys = [
        row.object_key
        for row in load_log.get_loaded_files(store).filter(is_faulty).collect()
    ]
    maintenance.retract_price_files(store, keys)
    return read_result_rows(store)


def merge_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming categories and return the category table with the action taken per ID."""
    dataset = Dataset(spark, data_dir)
    store = Store.transient(spark)
    store.categories.replace(dataset.categories, keep_stamps=True)
    return curation.merge_category_edition(store, dataset.raw_categories)


MERGE_CATEGORIES_SQL = f"""
    WITH edition AS (
        SELECT DISTINCT ON (category_id) * EXCLUDE (row_id)
        FROM ({CLEAN_CATEGORIES_SQL}) ORDER BY row_id DESC
    ),
    stored AS (
        SELECT DISTINCT ON (category_id) * EXCLUDE (load_time) FROM category
        ORDER BY load_time DESC, category DESC, hierarchy DESC, weight DESC,
                 price DESC NULLS LAST, parent DESC NULLS LAST
    )
    SELECT *, if(category_id IN (SELECT category_id FROM stored), 'replaced', 'inserted') AS action
    FROM edition
    UNION ALL SELECT *, 'kept' FROM stored ANTI JOIN edition USING (category_id)
"""


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history from product snapshots, with a validity range per version."""
    return curation.build_product_history(Dataset(spark, data_dir).new_store())


PRODUCT_HISTORY_SQL = f"""
    WITH snapshots AS (
        SELECT dt, row_number() OVER (ORDER BY dt) AS number, lead(dt) OVER (ORDER BY dt) AS next_dt
        FROM (SELECT DISTINCT dt FROM product_full)
    ),
    states AS (
        SELECT DISTINCT ON (product_id, dt) *
        FROM (SELECT * REPLACE ({sql.replace_nan("weight", "0")}) FROM product_full)
        ORDER BY weight DESC, category_id DESC, name DESC
    ),
    runs AS (
        SELECT *, number - row_number() OVER (
                   PARTITION BY product_id, category_id, name, weight ORDER BY dt) AS run
        FROM states JOIN snapshots USING (dt)
    )
    SELECT product_id,
           (row_number() OVER (PARTITION BY product_id ORDER BY min(dt)))::INT AS version,
           category_id, name, weight, min(dt) AS valid_from, last(next_dt ORDER BY dt) AS valid_to
    FROM runs GROUP BY product_id, category_id, name, weight, run
"""
