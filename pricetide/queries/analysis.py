"""Queries that decompose the index by category and product, and analyze price dynamics."""

from pyspark.sql import DataFrame, SparkSession

from pricetide.operators import contributions, decomposition, dynamics, relaunches
from pricetide.queries import definitions as sql
from pricetide.queries.common import BASE_DATE
from pricetide.sources.dataset import Dataset


def category_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's contribution to the total Laspeyres change since the base date."""
    dataset = Dataset(spark, data_dir)
    return contributions.category_contributions(
        dataset.prices, dataset.products, BASE_DATE
    )


CATEGORY_CONTRIBUTIONS_SQL = f"""
    SELECT date, category_id,
           sum(base_price * weight) / sum(sum(base_price * weight)) OVER (PARTITION BY date)
               AS base_share,
           {sql.LASPEYRES} AS laspeyres,
           if(abs(laspeyres - 1) <= 1e-8, 0, base_share * (laspeyres - 1)) AS contribution
    FROM ({sql.MATCHED_TERMS}) GROUP BY date, category_id
"""


def decompose_index_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each change in the Laspeyres indices into price, entry and exit effects."""
    dataset = Dataset(spark, data_dir)
    return decomposition.decompose_changes(dataset.prices, dataset.products, BASE_DATE)


DECOMPOSE_INDEX_CHANGES_SQL = f"""
    WITH items AS MATERIALIZED (
        SELECT date, index_level, if(index_level = 'total', 0, category_id) AS series,
               (product_id, category_id) AS item,
               sum(price * weight) AS current_value, sum(base_price * weight) AS base_value
        FROM (SELECT *, unnest(['total', 'category']) AS index_level FROM ({sql.MATCHED_TERMS}))
        GROUP BY ALL
    ),
    steps AS (
        SELECT *, lag(date) OVER (PARTITION BY index_level, series ORDER BY date) AS previous_date
        FROM (SELECT DISTINCT date, index_level, series FROM items)
        QUALIFY previous_date IS NOT NULL
    ),
    pairs AS (
        SELECT steps.date, index_level, series, previous_date, item, max(base_value) AS base,
               max(current_value) FILTER (items.date = steps.date) AS later,
               max(current_value) FILTER (items.date = previous_date) AS earlier,
               count(*) = 2 AS continues
        FROM steps JOIN items USING (index_level, series)
        WHERE items.date IN (steps.date, previous_date)
        GROUP BY steps.date, index_level, series, previous_date, item
    )
    SELECT date, index_level, series AS category_id, previous_date,
           count(*) FILTER (continues) AS continuing_items,
           count(*) FILTER (earlier IS NULL) AS entering_items,
           count(*) FILTER (later IS NULL) AS leaving_items,
           sum(later) / sum(base) FILTER (later > 0)
               / (sum(earlier) / sum(base) FILTER (earlier > 0)) AS index_ratio,
           sum(later) FILTER (continues) / sum(earlier) FILTER (continues) AS price_effect,
           sum(later) / sum(base) FILTER (later > 0)
               / (sum(later) FILTER (continues) / sum(base) FILTER (continues)) AS entry_effect,
           index_ratio / price_effect / entry_effect AS exit_effect
    FROM pairs GROUP BY date, index_level, series, previous_date
"""


def top_product_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten products by absolute contribution to the total index."""
    dataset = Dataset(spark, data_dir)
    return contributions.top_product_movers(
        dataset.prices, dataset.products, BASE_DATE, top=10
    )


TOP_PRODUCT_MOVERS_SQL = f"""
    WITH movers AS (
        SELECT date, product_id, {sql.LASPEYRES} AS price_ratio,
               (sum(price * weight) - sum(base_price * weight))
                   / sum(sum(base_price * weight)) OVER (PARTITION BY date) AS contribution
        FROM ({sql.MATCHED_TERMS}) GROUP BY date, product_id
    )
    SELECT date, (row_number() OVER ranking)::INT AS mover_rank,
           product_id, price_ratio, contribution
    FROM movers WHERE round(price_ratio, 6) <> 1
    WINDOW ranking AS (
        PARTITION BY date ORDER BY printf('%.8e', abs(contribution))::DOUBLE DESC, product_id)
    QUALIFY mover_rank <= 10
"""


def core_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute core inflation: the daily weighted median and trimmed mean of price relatives."""
    dataset = Dataset(spark, data_dir)
    return contributions.core_index(dataset.prices, dataset.products, BASE_DATE)


CORE_INDEX_SQL = f"""
    WITH relatives AS (
        SELECT date, price / base_price AS ratio, sum(base_price * weight) AS mass
        FROM ({sql.MATCHED_TERMS}) GROUP BY ALL
    ),
    stacked AS (
        SELECT *, sum(mass) OVER (PARTITION BY date ORDER BY ratio) AS reached,
               sum(mass) OVER (PARTITION BY date) AS total
        FROM relatives
    )
    SELECT date, min(ratio) FILTER (reached >= total / 2 * (1 - 1e-12)) AS median_index,
           sum(ratio / (0.8 * total) * greatest(
               0, least(reached, 0.9 * total) - greatest(reached - mass, 0.1 * total)))
               AS trimmed_index,
           sum(ratio * mass) / sum(mass) AS laspeyres
    FROM stacked GROUP BY date
"""


def price_change_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and average size of price increases and decreases per day and category."""
    return dynamics.price_change_statistics(Dataset(spark, data_dir).prices)


PRICE_CHANGE_STATISTICS_SQL = f"""
    WITH daily AS ({sql.DAILY_PRICES}),
    changes AS (
        SELECT now.date, category_id, now.price / past.price AS ratio
        FROM daily AS now JOIN daily AS past USING (product_id, category_id)
        WHERE past.date = now.date - 1
    )
    SELECT date, category_id, count(*) AS compared,
           count(*) FILTER (round(ratio, 6) > 1) AS rises,
           count(*) FILTER (round(ratio, 6) < 1) AS falls,
           exp(avg(ln(ratio)) FILTER (round(ratio, 6) > 1)) AS rise_ratio,
           exp(avg(ln(ratio)) FILTER (round(ratio, 6) < 1)) AS fall_ratio
    FROM changes GROUP BY date, category_id
"""


def price_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each product's history into price spells (periods of unchanged price)."""
    return dynamics.price_spells(Dataset(spark, data_dir).prices)


PRICE_SPELLS_SQL = f"""
    WITH daily AS ({sql.DAILY_PRICES}),
    starts AS (
        SELECT * FROM daily WINDOW history AS (PARTITION BY product_id, category_id ORDER BY date)
        QUALIFY round(price / lag(price) OVER history, 6) IS DISTINCT FROM 1
    )
    SELECT product_id, category_id, starts.date AS start_date, max(daily.date) AS end_date,
           count(*) AS priced_days, starts.price
    FROM daily ASOF JOIN starts USING (product_id, category_id, date)
    GROUP BY product_id, category_id, starts.date, starts.price
"""


def price_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Kaplan-Meier survival curves for new prices, by category and overall.

    Prices that have not changed again are included as right-censored spells.
    """
    return dynamics.price_survival(Dataset(spark, data_dir).prices)


PRICE_SURVIVAL_SQL = f"""
    WITH spells AS (
        SELECT category_id, lead(start_date) OVER history AS changed_on,
               coalesce(changed_on, end_date) - start_date AS age
        FROM ({PRICE_SPELLS_SQL})
        WINDOW history AS (PARTITION BY product_id, category_id ORDER BY start_date)
        QUALIFY row_number() OVER history > 1
    ),
    days_lived AS (
        SELECT *, unnest(range(1, age + 1))::INT AS age_days FROM ({sql.expand_index_levels("FROM spells")})
    ),
    ages AS (
        SELECT index_level, category_id, age_days, count(*) AS at_risk,
               count(changed_on) FILTER (age = age_days) AS changes
        FROM days_lived GROUP BY index_level, category_id, age_days
    )
    SELECT *, product(1 - changes / at_risk) OVER (
               PARTITION BY index_level, category_id ORDER BY age_days) AS survival
    FROM ages WHERE changes > 0
"""


def temporary_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a price drops by at least 10% and then recovers within a week."""
    return dynamics.temporary_discounts(Dataset(spark, data_dir).prices)


TEMPORARY_DISCOUNTS_SQL = f"""
    WITH daily AS ({sql.DAILY_PRICES}),
    highs AS (
        SELECT now.date, product_id, category_id, now.price,
               max(near.price) FILTER (near.date < now.date) AS high_before,
               max(near.price) FILTER (near.date > now.date) AS high_after
        FROM daily AS now JOIN daily AS near USING (product_id, category_id)
        WHERE near.date BETWEEN now.date - 7 AND now.date + 7 GROUP BY ALL
    )
    SELECT date, product_id, category_id, price,
           least(high_before, high_after) AS regular_price, price / regular_price AS price_ratio
    FROM highs
    WHERE high_before IS NOT NULL AND high_after IS NOT NULL AND round(price_ratio, 6) <= 0.9
"""


def relaunch_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each product relaunched under a new id to its predecessor and the original product."""
    return relaunches.relaunch_chains(Dataset(spark, data_dir).prices)


RELAUNCH_CHAINS_SQL = rf"""
    WITH RECURSIVE titles AS (
        SELECT product_id, category_id, name, count(*) AS sightings,
               min(min(change_date)) OVER (PARTITION BY product_id) AS first_day,
               max(max(change_date)) OVER (PARTITION BY product_id) AS last_day
        FROM product_price WHERE {sql.USABLE_PRICE} AND name <> '' AND category_id <> 0
        GROUP BY product_id, category_id, name
    ),
    profiles AS (
        SELECT DISTINCT ON (product_id) *,
               list_distinct(regexp_extract_all(name, '[^\t-\r ]+')) AS words
        FROM titles ORDER BY sightings DESC, category_id, name
    ),
    candidates AS (
        SELECT new.product_id, old.product_id AS predecessor_id, old.last_day,
               len(list_intersect(new.words, old.words)) AS shared,
               len(new.words) + len(old.words) - shared AS either
        FROM profiles AS new JOIN profiles AS old USING (category_id)
        WHERE new.first_day - old.last_day BETWEEN 1 AND 30
    ),
    links AS (
        SELECT DISTINCT ON (product_id) product_id, predecessor_id FROM candidates
        WHERE shared > 0 AND 5 * shared >= 4 * either
        ORDER BY shared / either DESC, last_day DESC, predecessor_id
    ),
    walks AS (
        SELECT *, predecessor_id AS original_id, 1 AS generation FROM links
        UNION ALL
        SELECT walks.product_id, walks.predecessor_id, links.predecessor_id, generation + 1
        FROM walks JOIN links ON links.product_id = original_id
    )
    SELECT DISTINCT ON (product_id) * FROM walks ORDER BY generation DESC
"""
