"""Period-over-period changes, monthly aggregates, weekday adjustment and rebasing of stored series.

Windows are partitioned by series, and each series has at most one value per calendar day.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pricetide.operators.levels import SERIES_KEY
from pricetide.operators.reports import select_results, deduplicate_series_values
from pricetide.parameters import DateLike, as_date

_DAYS_PER_WEEK = 7


def get_series_by_type(results: DataFrame, index_type: str) -> DataFrame:
    """Return one ``index_value`` per date, level and category for the given index type."""
    values = deduplicate_series_values(
        select_results(results, index_types=[index_type])
    )
    return values.select("date", *SERIES_KEY, "index_value")


def _day_range_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Return a per-series range window bounded by calendar-day offsets from the current row."""
    return (
        Window.partitionBy(*SERIES_KEY)
        .orderBy(F.unix_date("date"))
        .rangeBetween(start_offset, end_offset)
    )


def index_movements(results: DataFrame, index_type: str = "fisher") -> DataFrame:
    """Compute ratios to exactly one and seven days earlier, and the trailing seven-day mean."""

    def ratio_to_lagged(lag_days: int) -> Column:
        lagged_value = F.max("index_value").over(
            _day_range_window(-lag_days, -lag_days)
        )
        return F.try_divide("index_value", lagged_value)

    return get_series_by_type(results, index_type).withColumns(
        {
            "day_ratio": ratio_to_lagged(1),
            "week_ratio": ratio_to_lagged(_DAYS_PER_WEEK),
            "mean_7d": F.avg("index_value").over(
                _day_range_window(1 - _DAYS_PER_WEEK, 0)
            ),
        }
    )


def monthly_indices(results: DataFrame) -> DataFrame:
    """Compute each series' monthly mean, closing value and month-over-month ratio of means."""
    series_cols = (*SERIES_KEY, "index_type")
    month_number = F.year("month") * 12 + F.month("month")
    previous_month_window = (
        Window.partitionBy(*series_cols).orderBy(month_number).rangeBetween(-1, -1)
    )
    previous_mean = F.max("mean_value").over(previous_month_window)
    return (
        deduplicate_series_values(results)
        .groupBy(F.trunc("date", "month").alias("month"), *series_cols)
        .agg(
            F.count("*").alias("day_count"),
            F.avg("index_value").alias("mean_value"),
            F.max_by("index_value", "date").alias("closing_value"),
        )
        .withColumn("month_ratio", F.try_divide("mean_value", previous_mean))
    )


def weekday_adjusted(results: DataFrame, index_type: str = "fisher") -> DataFrame:
    """Remove day-of-week seasonality, estimated from ratios to the centred weekly geometric mean.

    Each series' seven factors are normalized to multiply to 1. A weekday with no complete
    seven-day window gets a factor of 1 before normalization.
    """
    log_value = F.ln("index_value")
    week_window = _day_range_window(-3, 3)
    log_ratio = F.when(
        F.count("*").over(week_window) == _DAYS_PER_WEEK,
        log_value - F.avg(log_value).over(week_window),
    )
    weekday_window = Window.partitionBy(*SERIES_KEY, F.dayofweek("date"))
    # Divide by the weekday's row count so that each factor is counted once in the series sum.
    log_factor_per_row = F.col("log_factor") / F.col("weekday_rows")
    mean_log_factor = (
        F.sum(log_factor_per_row).over(Window.partitionBy(*SERIES_KEY)) / _DAYS_PER_WEEK
    )
    return (
        get_series_by_type(results, index_type)
        .withColumn("log_ratio", log_ratio)
        .withColumns(
            {
                "log_factor": F.coalesce(
                    F.avg("log_ratio").over(weekday_window), F.lit(0.0)
                ),
                "weekday_rows": F.count("*").over(weekday_window),
            }
        )
        .withColumn("weekday_factor", F.exp(F.col("log_factor") - mean_log_factor))
        .withColumn("adjusted_value", F.try_divide("index_value", "weekday_factor"))
        .drop("log_ratio", "log_factor", "weekday_rows")
    )


def rebase(results: DataFrame, start_date: DateLike, end_date: DateLike) -> DataFrame:
    """Rescale each series to a mean of 100 over the reference period (dates inclusive).

    This makes it comparable with indices published for the same reference period. The base-date
    basket is unchanged, and series with no values in the period are dropped.
    """
    in_period = F.col("date").between(as_date(start_date), as_date(end_date))
    series_window = Window.partitionBy(*SERIES_KEY, "index_type")
    period_mean = F.avg(F.when(in_period, F.col("index_value"))).over(series_window)
    return (
        deduplicate_series_values(results)
        .withColumn("rebased_value", 100 * F.try_divide("index_value", period_mean))
        .filter(F.isnotnull("rebased_value"))
        .select("date", *SERIES_KEY, "index_type", "rebased_value")
    )
