"""Reporting and export queries. Index queries compute and store the indices before reading them."""

from pyspark.sql import DataFrame, SparkSession

from pricetide.operators import reports, series
from pricetide.parameters import as_date
from pricetide.plans import exports, reporting
from pricetide.queries import definitions as sql
from pricetide.queries.common import get_computed_results, build_computed_store
from pricetide.schemas import CATEGORY_LEVEL, PRICES, RESULTS, to_ddl
from pricetide.session import create_work_folder
from pricetide.sources.csv_export import read_csv
from pricetide.sources.dataset import Dataset

FOCUS_CATEGORY = 140101

_SIDE_BY_SIDE = f"""
    SELECT * FROM ({sql.RESULTS})
    PIVOT (max(index_value) FOR index_type IN ('laspeyres', 'paasche', 'fisher'))
"""


def filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return June's Laspeyres and Fisher rows for all categories, numbered in report order."""
    return reporting.fetch_results(
        build_computed_store(spark, data_dir),
        index_level=CATEGORY_LEVEL,
        start_date="2025-06-01",
        end_date="2025-06-30",
        index_types=["laspeyres", "fisher"],
    )


FILTER_RESULTS_SQL = f"""
    SELECT row_number() OVER (ORDER BY date, index_type, category_id, category_name) AS position, *
    FROM ({sql.RESULTS})
    WHERE index_level = 'category' AND index_type IN ('laspeyres', 'fisher')
      AND date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
"""


def first_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first 100 stored result rows."""
    return reports.preview_results(get_computed_results(spark, data_dir), limit=100)


FIRST_RESULTS_SQL = f"""
    SELECT (row_number() OVER preview)::INT AS position, * FROM ({sql.RESULTS})
    WINDOW preview AS (ORDER BY date, index_level, category_id, index_type, category_name)
    QUALIFY position <= 100
"""


def result_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results' row count, date count and date range, per index type and overall."""
    return reports.summarize_results(get_computed_results(spark, data_dir))


RESULT_SUMMARY_SQL = f"""
    SELECT coalesce(index_type, 'all') AS index_type, count(*) AS row_count,
           count(DISTINCT date) AS date_count, min(date) AS first_date, max(date) AS last_date
    FROM ({sql.RESULTS}) GROUP BY ROLLUP (index_type)
"""


def index_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Fisher series for the total and for one category."""
    results = get_computed_results(spark, data_dir)
    total_series = reports.get_index_series(results, "fisher")
    category_series = reports.get_index_series(results, "fisher", FOCUS_CATEGORY)
    return total_series.unionByName(category_series).orderBy("index_level", "date")


INDEX_SERIES_SQL = f"""
    SELECT index_level, date, index_value FROM ({sql.FISHER_SERIES})
    WHERE index_level = 'total' OR category_id = {FOCUS_CATEGORY}
"""


def series_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five and last five points of the total Fisher series."""
    return reports.get_head_and_tail(
        reports.get_index_series(get_computed_results(spark, data_dir))
    )


SERIES_HEAD_TAIL_SQL = f"""
    WITH total AS (SELECT date, index_value FROM ({sql.FISHER_SERIES}) WHERE index_level = 'total')
    SELECT side, (row_number() OVER (PARTITION BY side ORDER BY date))::INT AS position,
           date, index_value
    FROM ((SELECT 'head' AS side, * FROM total ORDER BY date LIMIT 5)
          UNION ALL (SELECT 'tail', * FROM total ORDER BY date DESC LIMIT 5))
"""


def total_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall trend chart data, with the three total indices pivoted into columns."""
    return reports.build_trend_data(get_computed_results(spark, data_dir))


TOTAL_TREND_SQL = f"""
    SELECT date, base_date, laspeyres, paasche, fisher
    FROM ({_SIDE_BY_SIDE}) WHERE index_level = 'total'
"""


def category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one category's trend chart data for June and July."""
    results = get_computed_results(spark, data_dir)
    return reports.build_trend_data(results, FOCUS_CATEGORY, "2025-06-01", "2025-07-31")


CATEGORY_TREND_SQL = f"""
    SELECT date, category_id, category_name, base_date, laspeyres, paasche, fisher
    FROM ({_SIDE_BY_SIDE})
    WHERE index_level = 'category' AND category_id = {FOCUS_CATEGORY}
      AND date BETWEEN DATE '2025-06-01' AND DATE '2025-07-31'
"""


def list_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the categories that have index results, ordered by ID."""
    return reports.list_available_categories(get_computed_results(spark, data_dir))


LIST_CATEGORIES_SQL = f"""
    SELECT DISTINCT category_id, category_name FROM ({sql.RESULTS}) WHERE index_level = 'category'
"""


def top_category_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Fisher series since June for the top 10 categories by mid-August index value."""
    results = get_computed_results(spark, data_dir)
    return reports.get_top_category_series(
        results, "fisher", "2025-06-01", "2025-08-15", top=10
    )


TOP_CATEGORY_SERIES_SQL = f"""
    WITH chosen AS (
        SELECT date, category_id, category_name, index_value FROM ({sql.RESULTS})
        WHERE index_level = 'category' AND index_type = 'fisher'
          AND date BETWEEN DATE '2025-06-01' AND DATE '2025-08-15'
    ),
    ranks AS (
        SELECT category_id,
               row_number() OVER (ORDER BY round(max(index_value), 9) DESC, category_id) AS place
        FROM chosen WHERE date = (SELECT max(date) FROM chosen) GROUP BY category_id
    )
    SELECT chosen.*, place::INT AS top_rank
    FROM chosen JOIN ranks USING (category_id) WHERE place <= 10
"""


def category_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the date-by-category matrix of Fisher values and read it back in long format."""
    path = f"{create_work_folder(spark, 'export')}/category_matrix"
    labels = exports.export_category_matrix(build_computed_store(spark, data_dir), path)
    return exports.read_category_matrix(spark, path, labels)


CATEGORY_PIVOT_SQL = f"""
    WITH cells AS (
        SELECT date, category_id, min(category_name) AS name, max(index_value) AS index_value
        FROM ({sql.RESULTS}) WHERE index_level = 'category' AND index_type = 'fisher'
        GROUP BY date, category_id
    ),
    names AS (SELECT category_id, min(name) AS name FROM cells GROUP BY category_id),
    headings AS (
        SELECT category_id,
               if(name = '' OR contains(name, '#') OR count(*) OVER (PARTITION BY name) > 1,
                  name || '#' || category_id, name) AS label
        FROM names
    ),
    grid AS (SELECT unnest((SELECT list(DISTINCT date) FROM cells)) AS date, * FROM headings)
    SELECT date, category_id, label, index_value FROM grid LEFT JOIN cells USING (date, category_id)
"""


def export_results_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all stored indices as spreadsheet-compatible CSV and read the files back."""
    path = exports.export_results(
        build_computed_store(spark, data_dir), create_work_folder(spark, "export")
    )
    return read_csv(spark, path, to_ddl(RESULTS.columns))


EXPORT_RESULTS_CSV_SQL = sql.RESULTS


def export_table_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the price table as plain CSV and read the files back."""
    path = f"{create_work_folder(spark, 'export')}/{PRICES.name}"
    exports.export_table(Dataset(spark, data_dir).new_store(), PRICES.name, path)
    return read_csv(spark, path, to_ddl(PRICES.columns))


EXPORT_TABLE_CSV_SQL = f"""
    SELECT product_id, category_id, name, {sql.replace_nan("price", "NULL")}, change_date
    FROM product_price
"""

_CATEGORY_PROFILE = """
    WITH indices AS (
        SELECT category_id, max(index_value) AS index_value FROM index_result
        WHERE date = :day AND index_type = :index_type AND index_level = 'category'
        GROUP BY category_id
    ),
    names AS (SELECT category_id, min(category) AS name FROM category GROUP BY category_id),
    listed AS (
        SELECT category_id, count(DISTINCT product_id) AS products FROM product_full
        WHERE dt = :day GROUP BY category_id
    ),
    seen AS (
        SELECT category_id, count(*) AS seen_rows FROM product_price
        WHERE change_date = :day GROUP BY category_id
    )
    SELECT category_id, coalesce(name, '') AS category_name, index_value,
           coalesce(products, 0) AS listed_products, coalesce(seen_rows, 0) AS sightings
    FROM indices
    LEFT JOIN names USING (category_id)
    LEFT JOIN listed USING (category_id)
    LEFT JOIN seen USING (category_id)
"""


def category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ad hoc SQL over all four tables to profile each category's index inputs for one day."""
    parameters = {"day": as_date("2025-08-01"), "index_type": "fisher"}
    return reporting.run_sql(
        build_computed_store(spark, data_dir), _CATEGORY_PROFILE, parameters
    )


CATEGORY_PROFILE_SQL = f"""
    SELECT category_id,
           (SELECT coalesce(min(category), '') FROM category
            WHERE category_id = result.category_id) AS category_name,
           index_value,
           (SELECT count(DISTINCT product_id) FROM product_full
            WHERE category_id = result.category_id AND dt = result.date) AS listed_products,
           (SELECT count(*) FROM product_price
            WHERE category_id = result.category_id AND change_date = result.date) AS sightings
    FROM ({sql.FISHER_SERIES}) AS result
    WHERE index_level = 'category' AND date = DATE '2025-08-01'
"""


def index_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-on-day and week-on-week ratios and a moving average for each Fisher series."""
    return series.index_movements(get_computed_results(spark, data_dir))


INDEX_MOVEMENTS_SQL = f"""
    WITH points AS ({sql.FISHER_SERIES})
    SELECT now.date, index_level, category_id, now.index_value,
           now.index_value / max(past.index_value) FILTER (past.date = now.date - 1) AS day_ratio,
           now.index_value / max(past.index_value) FILTER (past.date = now.date - 7) AS week_ratio,
           avg(past.index_value) FILTER (past.date > now.date - 7) AS mean_7d
    FROM points AS now JOIN points AS past USING (index_level, category_id)
    WHERE past.date BETWEEN now.date - 7 AND now.date
    GROUP BY now.date, index_level, category_id, now.index_value
"""


def monthly_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each series by month and compute month-on-month inflation."""
    return series.monthly_indices(get_computed_results(spark, data_dir))


MONTHLY_INDICES_SQL = f"""
    WITH months AS (
        SELECT date_trunc('month', date)::DATE AS month, index_level, category_id, index_type,
               count(*) AS day_count, avg(index_value) AS mean_value,
               arg_max(index_value, date) AS closing_value
        FROM ({sql.SERIES}) GROUP BY ALL
    ),
    shifted AS (SELECT * REPLACE ((month + INTERVAL 1 MONTH)::DATE AS month) FROM months)
    SELECT months.*, months.mean_value / shifted.mean_value AS month_ratio
    FROM months LEFT JOIN shifted USING (month, index_level, category_id, index_type)
"""


def weekday_adjusted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each Fisher series for the day-of-week seasonality caused by promotions."""
    return series.weekday_adjusted(get_computed_results(spark, data_dir))


WEEKDAY_ADJUSTED_INDEX_SQL = f"""
    WITH points AS (SELECT *, dayofweek(date) AS weekday FROM ({sql.FISHER_SERIES})),
    ratios AS (
        SELECT index_level, category_id, now.weekday,
               now.index_value / geomean(near.index_value) AS ratio
        FROM points AS now JOIN points AS near USING (index_level, category_id)
        WHERE near.date BETWEEN now.date - 3 AND now.date + 3
        GROUP BY index_level, category_id, now.date, now.weekday, now.index_value
        HAVING count(*) = 7
    ),
    factors AS (SELECT * EXCLUDE (ratio), geomean(ratio) AS raw FROM ratios GROUP BY ALL),
    norms AS (
        SELECT index_level, category_id, product(raw) ** (1 / 7) AS norm FROM factors GROUP BY ALL
    )
    SELECT date, index_level, category_id, index_value,
           coalesce(raw, 1) / coalesce(norm, 1) AS weekday_factor,
           index_value / weekday_factor AS adjusted_value
    FROM points
    LEFT JOIN factors USING (index_level, category_id, weekday)
    LEFT JOIN norms USING (index_level, category_id)
"""


def rebased_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase each series to June 2025 = 100 without recomputing it."""
    return series.rebase(
        get_computed_results(spark, data_dir), "2025-06-01", "2025-06-30"
    )


REBASED_INDICES_SQL = f"""
    WITH points AS ({sql.SERIES}),
    june AS (
        SELECT index_level, category_id, index_type, avg(index_value) AS mean FROM points
        WHERE date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30' GROUP BY ALL
    )
    SELECT date, index_level, category_id, index_type, 100 * index_value / mean AS rebased_value
    FROM points JOIN june USING (index_level, category_id, index_type)
"""
