"""Queries that find data quality issues in stored prices and measure their impact on the index."""

from pyspark.sql import DataFrame, SparkSession

from pricetide.operators import outliers, quality
from pricetide.plans import curation
from pricetide.queries import definitions as sql
from pricetide.queries.common import BASE_DATE
from pricetide.sources.dataset import Dataset


def audit_price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report date gaps, unusable prices, duplicates, late rows and invalid references by day."""
    dataset = Dataset(spark, data_dir)
    return quality.audit_prices(dataset.prices, dataset.products, dataset.categories)


AUDIT_PRICE_TABLE_SQL = f"""
    WITH days AS (
        SELECT unnest(generate_series(min(change_date), max(change_date), INTERVAL 1 DAY))::DATE
               AS date
        FROM product_price
    ),
    sightings AS (
        SELECT *, change_date AS date,
               count(DISTINCT category_id) OVER (PARTITION BY change_date, product_id) AS categories
        FROM product_price
    ),
    counts AS (
        SELECT date, count(*) AS row_count,
               count(*) FILTER (({sql.USABLE_PRICE}) IS NOT TRUE) AS unusable_rows,
               count(*) - count(DISTINCT (product_id, category_id, name, price)) AS repeated_rows,
               count(*) FILTER ({sql.IS_LATE}) AS late_rows,
               count(*) FILTER (product_id NOT IN (SELECT product_id FROM product_full))
                   AS unknown_product_rows,
               count(*) FILTER (category_id NOT IN (SELECT category_id FROM category))
                   AS unknown_category_rows,
               count(DISTINCT product_id) FILTER (categories > 1) AS split_products
        FROM sightings GROUP BY date
    )
    SELECT date, coalesce(COLUMNS(* EXCLUDE (date)), 0) FROM days LEFT JOIN counts USING (date)
"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices above four times or below a quarter of their product's monthly median."""
    return outliers.find_outliers(Dataset(spark, data_dir).prices)


_SCREENED = f"""
    SELECT product_id, category_id, change_date, price,
           quantile_disc(price, 0.5) OVER (
               PARTITION BY product_id, date_trunc('month', change_date)) AS median_price,
           CASE WHEN price > 4 * median_price THEN 'high'
                WHEN price < median_price / 4 THEN 'low' END AS direction
    FROM product_price WHERE {sql.USABLE_PRICE}
"""

PRICE_OUTLIERS_SQL = f"SELECT * FROM ({_SCREENED}) WHERE direction IS NOT NULL"


def screened_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine price outliers for review and compute the indices without them."""
    return curation.screened_indices(Dataset(spark, data_dir).new_store(), BASE_DATE)


SCREENED_INDICES_SQL = sql.index_results(
    sql.EXPLICIT_BASE, f"(SELECT * FROM ({_SCREENED}) WHERE direction IS NULL)"
)


def basket_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily price coverage of the base basket and counts of products the index omits."""
    dataset = Dataset(spark, data_dir)
    return quality.basket_coverage(dataset.prices, dataset.products, BASE_DATE)


BASKET_COVERAGE_SQL = f"""
    WITH basket AS (SELECT product_id, base_price * weight AS value FROM ({sql.POOLED_BASKET}))
    SELECT date, count(value) AS priced_products,
           (SELECT count(*) FROM basket) - count(value) AS missing_products,
           count(*) - count(value) AS outside_products,
           coalesce(sum(value), 0) / (SELECT sum(value) FROM basket) AS value_share
    FROM ({sql.POOLED_PRICES}) LEFT JOIN basket USING (product_id)
    WHERE date >= {sql.BASE_DATE_SQL} GROUP BY date
"""


def index_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare first-release and final total Fisher values to measure the impact of late prices."""
    dataset = Dataset(spark, data_dir)
    return quality.index_revisions(dataset.prices, dataset.products, BASE_DATE)


INDEX_REVISIONS_SQL = f"""
    WITH final AS (
        SELECT date, fisher AS final_fisher FROM ({sql.index_table()})
        WHERE index_level = 'total' AND fisher IS NOT NULL
    ),
    known AS (
        SELECT date, change_date, product_id, category_id, exp(avg(ln(price))) AS price
        FROM final JOIN product_price
          ON change_date IN (date, {sql.BASE_DATE_SQL}) AND load_time::DATE <= date + 1
        WHERE {sql.USABLE_PRICE} GROUP BY date, change_date, product_id, category_id
    ),
    first_terms AS (
        SELECT date, now.price, base.price AS base_price, weight
        FROM known AS now JOIN known AS base USING (date, product_id)
        JOIN product_full USING (product_id)
        WHERE now.change_date = date AND base.change_date = {sql.BASE_DATE_SQL}
          AND dt = {sql.BASE_DATE_SQL} AND {sql.USABLE_WEIGHT}
    ),
    released AS (SELECT date, {sql.FISHER} AS first_fisher FROM first_terms GROUP BY date)
    SELECT date, first_fisher, final_fisher, final_fisher / first_fisher AS revision_ratio
    FROM final LEFT JOIN released USING (date)
"""
