"""Queries that parse raw string columns into typed values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.functions.dates import to_date
from pricetide.functions.numbers import to_double, to_integer
from pricetide.functions.text import is_missing, to_text
from pricetide.operators import cleaning
from pricetide.plans import curation
from pricetide.queries import definitions as sql
from pricetide.sources.dataset import Dataset
from pricetide.sources.store import Store

SNAPSHOT_DATE = "2025-09-01"


def coerce_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim raw product names and flag those that represent a missing value."""
    name = F.col("name")
    return Dataset(spark, data_dir).raw_prices.select(
        "row_id", to_text(name).alias("name"), is_missing(name).alias("was_missing")
    )


COERCE_TEXT_SQL = f"""
    SELECT row_id, {sql.as_text("name")} AS name, {sql.is_missing("name")} AS was_missing
    FROM raw_prices
"""


def coerce_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw ids and prices as numbers, showing both defaults for invalid values: 0 and null."""
    category_id = to_integer(F.col("category_id"))
    price = to_double(F.col("price"))
    return Dataset(spark, data_dir).raw_prices.select(
        "row_id",
        cleaning.null_to_zero(to_integer(F.col("product_id"))).alias("product_id"),
        cleaning.null_to_zero(category_id).alias("category_id"),
        category_id.alias("category_id_or_null"),
        price.alias("price"),
        cleaning.null_to_zero(price).alias("price_or_zero"),
    )


COERCE_NUMBERS_SQL = f"""
    SELECT row_id,
           coalesce({sql.as_integer("product_id")}, 0) AS product_id,
           coalesce({sql.as_integer("category_id")}, 0) AS category_id,
           {sql.as_integer("category_id")} AS category_id_or_null,
           {sql.as_double("price")} AS price,
           coalesce({sql.as_double("price")}, 0) AS price_or_zero
    FROM raw_prices
"""


def coerce_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw dates in any supported format, returning null for missing or invalid values."""
    change_date = to_date(F.col("change_date")).alias("change_date")
    return Dataset(spark, data_dir).raw_prices.select("row_id", change_date)


COERCE_DATES_SQL = (
    f"SELECT row_id, {sql.as_day('change_date')} AS change_date FROM raw_prices"
)


def clean_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw category list into typed rows, dropping those without a valid id."""
    return cleaning.clean_categories(
        Dataset(spark, data_dir).raw_categories, keep=["row_id"]
    )


CLEAN_CATEGORIES_SQL = f"""
    SELECT row_id,
           {sql.as_integer("category_id")} AS category_id,
           {sql.as_text("category")} AS category,
           coalesce(try_cast({sql.as_integer("hierarchy")} AS SMALLINT), 0)::SMALLINT AS hierarchy,
           coalesce({sql.as_double("weight")}, 0) AS weight,
           {sql.as_double("price")} AS price,
           {sql.as_integer("parent")} AS parent
    FROM raw_categories WHERE {sql.as_integer("category_id")} > 0
"""


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw product list into a typed snapshot dated `SNAPSHOT_DATE`."""
    raw_df = Dataset(spark, data_dir).raw_products
    return cleaning.clean_products(raw_df, SNAPSHOT_DATE, keep=["row_id"])


CLEAN_PRODUCTS_SQL = f"""
    SELECT row_id,
           {sql.as_integer("product_id")} AS product_id,
           coalesce({sql.as_integer("category_id")}, 0) AS category_id,
           {sql.as_text("name")} AS name,
           coalesce({sql.as_double("weight")}, 0) AS weight,
           {sql.as_double("price")} AS price,
           coalesce({sql.as_integer("change_count")}, 0) AS change_count,
           DATE '{SNAPSHOT_DATE}' AS dt
    FROM raw_products WHERE {sql.as_integer("product_id")} > 0
"""


def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw prices into typed observations, keeping those with a valid product id and date."""
    return cleaning.clean_prices(Dataset(spark, data_dir).raw_prices, keep=["row_id"])


CLEAN_PRICES_SQL = f"""
    SELECT * FROM (
        SELECT row_id,
               {sql.as_integer("product_id")} AS product_id,
               coalesce({sql.as_integer("category_id")}, 0) AS category_id,
               {sql.as_text("name")} AS name,
               {sql.as_double("price")} AS price,
               {sql.as_day("change_date")} AS change_date
        FROM raw_prices
    ) WHERE product_id > 0 AND change_date IS NOT NULL
"""

PRICES_WITH_DELIVERY_SQL = (
    f"(SELECT * FROM product_price UNION ALL BY NAME {CLEAN_PRICES_SQL})"
)


def quarantine_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw price rows that fail cleaning, with rejection reasons for the suppliers."""
    return curation.quarantine_delivery(
        Store.transient(spark), Dataset(spark, data_dir).raw_prices
    )


QUARANTINE_PRICE_ROWS_SQL = f"""
    SELECT row_id, file_key,
           CASE WHEN {sql.is_missing("product_id")} THEN 'id_missing'
                WHEN {sql.as_integer("product_id")} IS NULL THEN 'id_unparsable'
                WHEN {sql.as_integer("product_id")} <= 0 THEN 'id_not_positive'
                WHEN {sql.is_missing("change_date")} THEN 'date_missing'
                ELSE 'date_unparsable' END AS reason,
           product_id, category_id, name, price, change_date
    FROM raw_prices ANTI JOIN ({CLEAN_PRICES_SQL}) USING (row_id)
"""


def nan_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product snapshots with every NaN replaced by null."""
    return cleaning.nan_to_null(Dataset(spark, data_dir).products)


NAN_TO_NULL_SQL = f"""
    SELECT * REPLACE ({sql.replace_nan("weight", "NULL")}, {sql.replace_nan("price", "NULL")})
    FROM product_full
"""
