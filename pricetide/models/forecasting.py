"""Forecast each index series one week ahead.

Daily indices behave like a slow-moving level plus short promotions and occasional outliers, so the
forecast is a trailing median. A single lookback is chosen for all series by backtesting on the
preceding weeks. The candidates include a lookback of 1, which is the naive forecast.
"""

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.operators.levels import SERIES_KEY
from pricetide.operators.series import get_series_by_type
from pricetide.session import materialize

logger = logging.getLogger(__name__)

HORIZON_DAYS = 7
MIN_TRAINING_VALUES = 28

_LOOKBACK_WINDOWS = (1, 3, 5, 7, 9, 15)
_BACKTEST_WEEKS = 4


def _split_at_origins(series: DataFrame, origins: Sequence[dt.date]) -> DataFrame:
    """Split series at each origin into ``past`` values, newest first, and a ``future`` map by date."""
    days_ahead = F.datediff("date", "origin")
    point = F.struct("date", "index_value")
    past = F.sort_array(F.collect_list(F.when(days_ahead <= 0, point)), asc=False)[
        "index_value"
    ]
    future = F.map_from_entries(
        F.collect_list(F.when(days_ahead.between(1, HORIZON_DAYS), point))
    )
    return (
        series.withColumn("origin", F.explode(F.lit(list(origins))))
        .groupBy(*SERIES_KEY, "origin")
        .agg(past.alias("past"), future.alias("future"))
    )


def _trailing_median(lookback: int) -> Column:
    recent = F.sort_array(F.slice("past", 1, lookback))
    return F.get(recent, (F.size(recent) / 2).cast("int"))


def _mean_absolute_log_error(forecast: Column) -> Column:
    return F.avg(F.abs(F.ln(forecast / F.col("actual_value"))))


def _select_lookback(series: DataFrame, origin: dt.date) -> int:
    backtest_origins = [
        origin - dt.timedelta(days=HORIZON_DAYS * n)
        for n in range(1, _BACKTEST_WEEKS + 1)
    ]
    actual_value = F.explode(F.map_values("future")).alias("actual_value")
    backtest_df = _split_at_origins(series, backtest_origins).select(
        "past", actual_value
    )
    errors = backtest_df.agg(
        *(
            _mean_absolute_log_error(_trailing_median(lookback))
            for lookback in _LOOKBACK_WINDOWS
        )
    ).first()
    return min(zip((error or 0.0 for error in errors), _LOOKBACK_WINDOWS))[1]


def forecast_indices(
    results: DataFrame, index_type: str = "fisher", hold_out: bool = False
) -> DataFrame:
    """Return one week of ``forecast_value`` for each series with enough history.

    With ``hold_out``, the last stored week is held out, forecast and returned with its
    ``actual_value``, and the errors are logged. Otherwise, the following week is forecast.
    """
    positive_values = get_series_by_type(results, index_type).filter(
        F.col("index_value") > 0
    )
    series = materialize(positive_values, "series")
    last_day = series.agg(F.max("date")).first()[0] or dt.date.today()
    origin = last_day - dt.timedelta(days=HORIZON_DAYS if hold_out else 0)
    lookback = _select_lookback(series, origin)
    forecast_dates = F.sequence(
        F.date_add("origin", 1), F.date_add("origin", HORIZON_DAYS)
    )
    forecasts = (
        _split_at_origins(series, [origin])
        .filter(F.size("past") >= MIN_TRAINING_VALUES)
        .withColumn("date", F.explode(forecast_dates))
        .withColumn("actual_value", F.try_element_at("future", F.col("date")))
        .withColumn("forecast_value", _trailing_median(lookback))
    )
    errors = forecasts.agg(
        _mean_absolute_log_error(F.col("forecast_value")),
        _mean_absolute_log_error(_trailing_median(1)),
    )
    model_error, naive_error = errors.first()
    if model_error is not None:
        logger.info(
            "Mean absolute log error on the last week: median of %d values %.4f, last value %.4f",
            lookback,
            model_error,
            naive_error,
        )
    return forecasts.select("date", *SERIES_KEY, "actual_value", "forecast_value")
