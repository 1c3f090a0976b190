"""Queries for alternative index methods, each addressing a limitation of the fixed basket."""

from pyspark.sql import DataFrame, SparkSession

from pricetide.operators import imputation, multilateral, tree, unweighted, weighted
from pricetide.queries import definitions as sql
from pricetide.queries.analysis import RELAUNCH_CHAINS_SQL
from pricetide.queries.common import BASE_DATE
from pricetide.sources.dataset import Dataset


def carry_forward_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a total Laspeyres index, forward-filling missing prices for up to 14 days."""
    dataset = Dataset(spark, data_dir)
    return imputation.carry_forward_index(dataset.prices, dataset.products, BASE_DATE)


CARRY_FORWARD_INDEX_SQL = f"""
    WITH pooled AS ({sql.POOLED_PRICES}),
    offers AS (
        SELECT *, unnest(range(15))::INT AS age FROM pooled
        JOIN ({sql.POOLED_BASKET}) USING (product_id) WHERE date >= {sql.BASE_DATE_SQL}
    ),
    latest AS (
        SELECT DISTINCT ON (product_id, day) *, date + age AS day FROM offers
        WHERE day <= (SELECT max(date) FROM pooled) ORDER BY age
    )
    SELECT day AS date, {sql.LASPEYRES} AS laspeyres,
           count(*) FILTER (age = 0) AS observed_products,
           count(*) FILTER (age > 0) AS carried_products
    FROM latest GROUP BY day
"""


def class_mean_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a total Laspeyres index, imputing missing prices from category price movements."""
    dataset = Dataset(spark, data_dir)
    return imputation.class_mean_index(dataset.prices, dataset.products, BASE_DATE)


CLASS_MEAN_INDEX_SQL = f"""
    WITH pooled AS (SELECT * FROM ({sql.POOLED_PRICES}) WHERE date >= {sql.BASE_DATE_SQL}),
    classes AS (
        SELECT product_id, min(category_id) AS category_id FROM product_full
        WHERE dt = {sql.BASE_DATE_SQL} AND {sql.USABLE_WEIGHT} GROUP BY product_id
    ),
    basket AS (SELECT * FROM ({sql.POOLED_BASKET}) JOIN classes USING (product_id)),
    movements AS (
        SELECT date, category_id, {sql.LASPEYRES} AS movement
        FROM pooled JOIN basket USING (product_id) GROUP BY date, category_id
    ),
    overall AS (
        SELECT date, {sql.LASPEYRES} AS overall_movement
        FROM pooled JOIN basket USING (product_id) GROUP BY date
    ),
    filled AS (
        SELECT *, base_price * weight AS base_value,
               coalesce(price, base_price * coalesce(movement, overall_movement)) * weight AS value
        FROM (SELECT * FROM basket, overall)
        LEFT JOIN movements USING (date, category_id) LEFT JOIN pooled USING (date, product_id)
    )
    SELECT date, sum(price * weight) / sum(base_value) FILTER (price IS NOT NULL) AS laspeyres,
           sum(value) / sum(base_value) AS imputed_laspeyres,
           sum(if(price IS NULL, base_value, 0)) / sum(base_value) AS imputed_share
    FROM filled GROUP BY date
"""


def relaunch_adjusted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a total Laspeyres index, linking relaunched products to their original IDs."""
    dataset = Dataset(spark, data_dir)
    return imputation.relaunch_adjusted_index(
        dataset.prices, dataset.products, BASE_DATE
    )


RELAUNCH_ADJUSTED_INDEX_SQL = f"""
    WITH pooled AS (SELECT * FROM ({sql.POOLED_PRICES}) WHERE date >= {sql.BASE_DATE_SQL}),
    successors AS (
        SELECT date, original_id AS product_id, geomean(price) AS successor_price
        FROM pooled JOIN ({RELAUNCH_CHAINS_SQL}) USING (product_id) GROUP BY date, original_id
    )
    SELECT date,
           sum(price * weight) / sum(base_price * weight) FILTER (price IS NOT NULL) AS laspeyres,
           sum(coalesce(price, successor_price) * weight) / sum(base_price * weight)
               AS adjusted_laspeyres,
           count(*) FILTER (price IS NULL) AS replaced_products
    FROM pooled FULL JOIN successors USING (date, product_id)
    JOIN ({sql.POOLED_BASKET}) USING (product_id) GROUP BY date
"""


def reweighted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chain-linked total Laspeyres series, updating the basket at each snapshot."""
    dataset = Dataset(spark, data_dir)
    return weighted.reweighted_index(dataset.prices, dataset.products)


REWEIGHTED_INDEX_SQL = f"""
    WITH RECURSIVE links AS ({sql.USABLE_BASES}),
    segments AS MATERIALIZED (
        SELECT date, base_date AS link_date, laspeyres AS segment_value
        FROM ({sql.index_table(sql.USABLE_BASES)}) AS indices
        WHERE index_level = 'total' AND laspeyres IS NOT NULL
          AND base_date = (SELECT max(base_date) FROM links WHERE base_date < indices.date)
    ),
    chained AS (
        SELECT base_date AS date, base_date AS link_date,
               1::DOUBLE AS segment_value, 1::DOUBLE AS index_value
        FROM links WHERE base_date = (SELECT min(base_date) FROM links)
        UNION ALL
        SELECT segments.*, segments.segment_value * index_value
        FROM chained JOIN segments ON segments.link_date = chained.date
    )
    SELECT * FROM chained UNION ALL SELECT *, NULL FROM segments ANTI JOIN chained USING (date)
"""


def current_weight_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total Paasche, Fisher and Tornqvist indices using the weights as of each date."""
    dataset = Dataset(spark, data_dir)
    return weighted.current_weight_indices(dataset.prices, dataset.products, BASE_DATE)


CURRENT_WEIGHT_INDICES_SQL = f"""
    WITH matched AS (
        SELECT date, price AS p, base_price AS p0, basket.weight AS w, latest.weight AS q
        FROM ({sql.POOLED_PRICES})
        JOIN ({sql.POOLED_BASKET}) AS basket USING (product_id)
        ASOF JOIN ({sql.SNAPSHOT_WEIGHTS}) AS latest USING (product_id, date)
        WHERE date >= {sql.BASE_DATE_SQL}
    ),
    shares AS (
        SELECT *, (p0 * w / sum(p0 * w) OVER day + p * q / sum(p * q) OVER day) / 2 AS s
        FROM matched WINDOW day AS (PARTITION BY date)
    )
    SELECT date, count(*) AS products,
           sum(p * w) / sum(p0 * w) AS laspeyres, sum(p * q) / sum(p0 * q) AS paasche,
           sqrt(laspeyres * paasche) AS fisher, exp(sum(s * ln(p / p0))) AS tornqvist
    FROM shares GROUP BY date
"""


def elementary_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unweighted Jevons, Dutot and Carli indices per category."""
    return unweighted.elementary_indices(Dataset(spark, data_dir).prices, BASE_DATE)


ELEMENTARY_INDICES_SQL = f"""
    WITH daily AS ({sql.DAILY_PRICES})
    SELECT now.date, category_id, count(*) AS matched,
           geomean(now.price / base.price) AS jevons,
           sum(now.price) / sum(base.price) AS dutot,
           avg(now.price / base.price) AS carli
    FROM daily AS now JOIN daily AS base USING (product_id, category_id)
    WHERE base.date = {sql.BASE_DATE_SQL} AND now.date >= base.date GROUP BY now.date, category_id
"""


def chained_daily_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily chained Jevons index to include products launched after the base date."""
    return unweighted.chained_index(Dataset(spark, data_dir).prices, BASE_DATE)


CHAINED_DAILY_INDEX_SQL = f"""
    WITH daily AS (
        SELECT *, dense_rank() OVER (ORDER BY date) AS day_number
        FROM ({sql.DAILY_PRICES}) WHERE date >= {sql.BASE_DATE_SQL}
    ),
    ratios AS (
        SELECT now.date, now.category_id, now.price / past.price AS ratio
        FROM daily AS now LEFT JOIN daily AS past
          ON past.product_id = now.product_id AND past.category_id = now.category_id
         AND past.day_number = now.day_number - 1
    ),
    links AS (
        SELECT date, index_level, category_id, count(ratio) AS matched,
               coalesce(geomean(ratio), 1) AS link
        FROM ({sql.expand_index_levels("FROM ratios")}) GROUP BY date, index_level, category_id
    )
    SELECT *,
           product(link) OVER (PARTITION BY index_level, category_id ORDER BY date) AS index_value
    FROM links
"""


def geks_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly GEKS-Jevons category indices to handle product churn without chain drift."""
    return multilateral.geks_index(Dataset(spark, data_dir).prices)


GEKS_INDEX_SQL = f"""
    WITH weekly AS (
        SELECT category_id, product_id, date_trunc('week', date)::DATE AS week_start,
               geomean(price) AS price
        FROM ({sql.DAILY_PRICES}) GROUP BY category_id, product_id, week_start
    ),
    jevons AS (
        SELECT category_id, s.week_start AS from_week, t.week_start AS to_week,
               geomean(t.price / s.price) AS ratio
        FROM weekly AS s JOIN weekly AS t USING (category_id, product_id) GROUP BY ALL
    ),
    from_first AS (
        SELECT * FROM jevons QUALIFY from_week = min(from_week) OVER (PARTITION BY category_id)
    )
    SELECT jevons.category_id, jevons.to_week AS week_start,
           count(from_first.ratio) AS bridge_weeks,
           geomean(from_first.ratio * jevons.ratio) AS index_value
    FROM jevons LEFT JOIN from_first
      ON from_first.category_id = jevons.category_id AND from_first.to_week = jevons.from_week
    GROUP BY jevons.category_id, jevons.to_week
"""


def time_product_dummy_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's daily price level with a least-squares fit over all its products."""
    return multilateral.time_product_dummy_index(
        Dataset(spark, data_dir).prices, BASE_DATE
    )


def category_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each category's root, actual depth and path, flagging orphans and cycles."""
    return tree.category_tree(Dataset(spark, data_dir).categories).drop("lineage")


CATEGORY_TREE_SQL = """
    WITH RECURSIVE parents AS (
        SELECT DISTINCT ON (category_id) category_id, coalesce(parent, 0) AS parent_id
        FROM category ORDER BY load_time DESC, parent_id
    ),
    descent AS (
        SELECT category_id, if(parent_id = 0, [category_id], NULL) AS lineage FROM parents
        WHERE parent_id = 0 OR parent_id NOT IN (SELECT category_id FROM parents)
        UNION ALL
        SELECT parents.category_id, lineage || [parents.category_id]
        FROM descent JOIN parents ON parent_id = descent.category_id AND parent_id <> 0
    )
    SELECT parents.*,
           CASE WHEN descent.category_id IS NULL THEN 'loop'
                WHEN lineage IS NULL THEN 'orphan' ELSE 'rooted' END AS status,
           lineage[1] AS root_id, len(lineage)::INT AS depth, array_to_string(lineage, '/') AS path
    FROM parents LEFT JOIN descent ON descent.category_id = parents.category_id
"""


def subtree_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Laspeyres, Paasche and Fisher indices over all products in each category subtree."""
    dataset = Dataset(spark, data_dir)
    return tree.subtree_indices(
        dataset.prices, dataset.products, dataset.categories, BASE_DATE
    )


SUBTREE_INDICES_SQL = f"""
    WITH tree AS ({CATEGORY_TREE_SQL}),
    received AS (
        SELECT date, unnest(string_split(path, '/'))::BIGINT AS category_id,
               price, base_price, weight
        FROM ({sql.MATCHED_TERMS}) JOIN tree USING (category_id)
    )
    SELECT date, category_id, depth, count(*) AS terms,
           {sql.LASPEYRES} AS laspeyres, {sql.PAASCHE} AS paasche, {sql.FISHER} AS fisher
    FROM received JOIN tree USING (category_id) GROUP BY date, category_id, depth
"""


def category_weighted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up Laspeyres indices through the category tree, averaging by category weight."""
    dataset = Dataset(spark, data_dir)
    tables = (dataset.prices, dataset.products, dataset.categories)
    return tree.category_weighted_index(*tables, BASE_DATE)
