"""Filters, rankings and chart data built from the results table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.operators.levels import SERIES_KEY
from pricetide.operators.ordering import with_global_row_number
from pricetide.parameters import DateLike, as_date
from pricetide.schemas import CATEGORY_LEVEL, INDEX_TYPES, RESULTS, TOTAL_LEVEL

REPORT_ORDER = ("date", "index_type", "index_level", "category_id", "category_name")
PREVIEW_ORDER = ("date", "index_level", "category_id", "index_type", "category_name")


def select_results(
    results: DataFrame,
    index_level: str | None = None,
    category_id: int | None = None,
    start_date: DateLike | None = None,
    end_date: DateLike | None = None,
    index_types: Sequence[str] | None = None,
) -> DataFrame:
    """Return the rows that match all given filters.

    Date bounds are inclusive. If ``index_types`` is None or empty, all types are included.
    """
    if index_level is not None:
        results = results.filter(F.col("index_level") == index_level)
    if category_id is not None:
        results = results.filter(F.col("category_id") == category_id)
    if start_date is not None:
        results = results.filter(F.col("date") >= as_date(start_date))
    if end_date is not None:
        results = results.filter(F.col("date") <= as_date(end_date))
    if index_types:
        results = results.filter(F.col("index_type").isin(*index_types))
    return results.select(*RESULTS.columns)


def add_report_position(results: DataFrame) -> DataFrame:
    """Add a global row number, ``position``, ordered by date, type, level, category and name."""
    return with_global_row_number(results, REPORT_ORDER)


def _take_first_numbered(
    df: DataFrame, order_by: Sequence[Column | str], limit: int, output_col: str
) -> DataFrame:
    """Return the first ``limit`` rows in sort order, with a row number in ``output_col``.

    The limit is applied first, so at most ``limit`` rows reach the unpartitioned window.
    """
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .select(row_number.alias(output_col), *df.columns)
    )


def preview_results(results: DataFrame, limit: int = 100) -> DataFrame:
    """Return the first ``limit`` rows ordered by date, level, category, type and name."""
    return _take_first_numbered(
        select_results(results), PREVIEW_ORDER, limit, "position"
    )


def deduplicate_series_values(results: DataFrame) -> DataFrame:
    """Deduplicate to one value per index type, series and date.

    Duplicates occur because a category with multiple names is stored once per name.
    """
    return results.groupBy("index_type", *SERIES_KEY, "date").agg(
        F.max("index_value").alias("index_value")
    )


def get_index_series(
    results: DataFrame, index_type: str = "fisher", category_id: int | None = None
) -> DataFrame:
    """Return the series for one category, or for the total if none is given, sorted by date."""
    level = TOTAL_LEVEL if category_id is None else CATEGORY_LEVEL
    filtered = select_results(results, level, category_id, index_types=[index_type])
    return (
        deduplicate_series_values(filtered)
        .select("index_level", "date", "index_value")
        .orderBy("date")
    )


def get_head_and_tail(series: DataFrame, points: int = 5) -> DataFrame:
    """Return the first and last ``points`` rows of a series, each set numbered in date order."""
    series = series.select("date", "index_value")
    head = _take_first_numbered(series, ["date"], points, "position")
    tail = _take_first_numbered(
        series.orderBy(F.desc("date")).limit(points), ["date"], points, "position"
    )
    return head.select(F.lit("head").alias("side"), "*").unionByName(
        tail.select(F.lit("tail").alias("side"), "*")
    )


def build_trend_data(
    results: DataFrame,
    category_id: int | None = None,
    start_date: DateLike | None = None,
    end_date: DateLike | None = None,
    index_types: Sequence[str] | None = None,
) -> DataFrame:
    """Pivot index types into columns for a trend chart of one category (default: the total)."""
    level = TOTAL_LEVEL if category_id is None else CATEGORY_LEVEL
    category_cols = [] if category_id is None else ["category_id", "category_name"]
    pivot_aggs = (
        F.max(F.when(F.col("index_type") == index_type, F.col("index_value"))).alias(
            index_type
        )
        for index_type in index_types or INDEX_TYPES
    )
    return (
        select_results(results, level, category_id, start_date, end_date, index_types)
        .groupBy("date", *category_cols, "base_date")
        .agg(*pivot_aggs)
        .orderBy("date", *category_cols)
    )


def list_available_categories(results: DataFrame) -> DataFrame:
    """Return the distinct id and name pairs that have category-level results, sorted by id."""
    key_cols = ("category_id", "category_name")
    return (
        select_results(results, CATEGORY_LEVEL)
        .select(*key_cols)
        .distinct()
        .orderBy(*key_cols)
    )


def get_top_category_series(
    results: DataFrame,
    index_type: str = "fisher",
    start_date: DateLike | None = None,
    end_date: DateLike | None = None,
    top: int | None = None,
) -> DataFrame:
    """Return the series of the ``top`` categories, ranked by value on the last date in the range.

    Values are compared to nine decimal places, with ties broken by the lower id. If ``top`` is None
    or 0, all categories are returned, and those missing on the last date have a null ``top_rank``.
    """
    filtered = select_results(
        results, CATEGORY_LEVEL, None, start_date, end_date, [index_type]
    )
    closing_values = (
        filtered.groupBy("category_id")
        .agg(
            F.max("date").alias("date"),
            F.max_by("index_value", "date").alias("closing"),
        )
        .filter(F.col("date") == filtered.agg(F.max("date")).scalar())
        .select("category_id", (-F.round("closing", 9)).alias("highest_first"))
    )
    order_by = ["highest_first", "category_id"]
    ranked = (
        _take_first_numbered(closing_values, order_by, top, "position")
        if top
        else with_global_row_number(closing_values, order_by)
    )
    ranks = ranked.select(
        "category_id", F.col("position").cast("int").alias("top_rank")
    )
    return filtered.join(ranks, "category_id", "inner" if top else "left").select(
        "date", "category_id", "category_name", "index_value", "top_rank"
    )


def summarize_results(results: DataFrame) -> DataFrame:
    """Return the row count, distinct date count and date range per index type.

    An overall ``all`` row is always included, even for empty input.
    """
    daily_counts = results.groupBy("index_type", "date").count()
    summary_aggs = (
        F.coalesce(F.sum("count"), F.lit(0)).alias("row_count"),
        F.count_distinct("date").alias("date_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    overall = daily_counts.agg(F.lit("all").alias("index_type"), *summary_aggs)
    return daily_counts.groupBy("index_type").agg(*summary_aggs).unionByName(overall)


def build_category_labels(results: DataFrame) -> DataFrame:
    """Build a unique ``label`` per category id from its lexicographically first name.

    ``#id`` is appended if the name is empty, contains ``#`` or is shared with another category.
    """
    names = results.groupBy("category_id").agg(F.min("category_name").alias("name"))
    name = F.col("name")
    is_duplicate = F.count("*").over(Window.partitionBy("name")) > 1
    name_with_id = F.concat(name, F.lit("#"), F.col("category_id").cast("string"))
    label = F.when(
        (name == "") | name.contains("#") | is_duplicate, name_with_id
    ).otherwise(name)
    return names.select("category_id", label.alias("label"))
