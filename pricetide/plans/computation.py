"""Jobs that compute indices from a store and write its results table. All are safe to rerun.

Per-day jobs list and read only the partitions for the requested days and the base date, so their
cost does not grow with the length of the history.
"""

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.operators import base_dates, fixed_base, quality
from pricetide.parameters import DateLike, as_date
from pricetide.plans import imports
from pricetide.plans.verification import log_table_counts
from pricetide.schemas import RESULTS, TableSpec
from pricetide.sources.bucket import Bucket
from pricetide.sources.store import Store
from pricetide.sources.table import WriteResult

logger = logging.getLogger(__name__)

# Days to scan at each end for the first and last valid price before falling back to a full scan.
_BOUNDARY_SCAN_DAYS = 3

# Tracks days for which a refresh found no terms, so that they are not treated as stale forever.
EMPTY_DAYS = TableSpec(
    name="day_without_terms",
    columns={"date": "date", "base_date": "date"},
    stamp="compute_time",
    sort_by=("date",),
)


@dataclass(frozen=True)
class ComputationSummary:
    """The base date a job used and the number of rows and dates it wrote to the results table."""

    base_date: dt.date
    rows: int
    dates: int


def get_latest_base_date(store: Store) -> dt.date | None:
    """Return the base date of the most recent stored results, or None if there are none."""
    for day in reversed(store.results.days()):
        if row := store.results.read([day]).select("base_date").first():
            return row.base_date
    return None


def get_unique_base_date(
    store: Store, expected: dt.date | None = None
) -> dt.date | None:
    """Return the base date shared by all stored results, or None if there are none.

    Raises:
        ValueError: If the results have multiple base dates, or one that differs from ``expected``.
    """
    if not store.results.days():
        return None
    stored_bases = {
        row.base_date
        for row in store.results.read().select("base_date").distinct().collect()
    }
    if len({*stored_bases, expected} - {None}) > 1:
        formatted_bases = " and ".join(map(str, sorted(stored_bases)))
        raise ValueError(
            f"the stored indices have base {formatted_bases}; recompute them"
        )
    return min(stored_bases, default=None)


def settle_base_date(store: Store, requested_base: DateLike | None) -> dt.date:
    """Validate the store's data and return the base date to use; see `base_dates`.

    Defaults to the base date of the stored results, or the earliest valid one for a new store.
    """
    candidate = (
        get_latest_base_date(store)
        if requested_base is None
        else as_date(requested_base)
    )
    if candidate and base_dates.is_valid_base_date(
        store.prices.read([candidate]), store.products.read([candidate]), candidate
    ):
        return candidate
    base = base_dates.resolve_base_date(
        store.prices.read(), store.products.read(), candidate
    )
    if candidate:
        logger.warning(
            "%s lacks weights or prices; the base date is %s", candidate, base
        )
    return base


def priced_days(store: Store) -> tuple[dt.date, dt.date] | tuple[None, None]:
    """Return the first and last dates with a valid price, scanning all days only if needed."""
    days = store.prices.days()
    earliest_days = days[:_BOUNDARY_SCAN_DAYS]
    latest_days = days[-_BOUNDARY_SCAN_DAYS:]
    first_date, last_date = base_dates.price_date_range(
        store.prices.read(earliest_days + latest_days)
    ).first()
    if first_date not in earliest_days or last_date not in latest_days:
        first_date, last_date = base_dates.price_date_range(store.prices.read()).first()
    return first_date, last_date


def _validate_base_date(
    store: Store, requested_base: DateLike | None, date_range: tuple | None = None
) -> dt.date:
    base = settle_base_date(store, requested_base)
    if logger.isEnabledFor(logging.INFO):
        first_date, last_date = date_range or priced_days(store)
        logger.info(
            "Usable prices run from %s to %s; the base date is %s",
            first_date,
            last_date,
            base,
        )
    return base


def _compute_results(
    store: Store,
    base: dt.date,
    days: Sequence[dt.date] | None = None,
    counted: Column | None = None,
    at_hand: DataFrame | None = None,
) -> DataFrame:
    prices = store.prices.read(
        None if days is None else [base, *days], lineage=counted is not None
    )
    prices = prices if counted is None else prices.filter(counted)
    if at_hand is not None:
        prices = prices.select(*at_hand.columns).unionByName(at_hand)
    products = store.products.read([base])
    categories = store.categories.read()
    return fixed_base.index_results(prices, products, categories, base, days)


def _report_computation(base: dt.date, write_result: WriteResult) -> ComputationSummary:
    summary = ComputationSummary(base, write_result.rows, len(write_result.partitions))
    logger.info(
        "Stored %d index rows for %d dates on base %s",
        summary.rows,
        summary.dates,
        base,
    )
    return summary


def compute_all(
    store: Store, base_date: DateLike | None = None, recompute: bool = False
) -> ComputationSummary:
    """Compute indices for all days from the base date on. Nothing is written if validation fails.

    By default, partitions from the base date on are overwritten. With ``recompute``, the whole
    table is overwritten. This is the only way to change the base date or repair a table with mixed
    base dates, because values with different base dates are not comparable.
    """
    base = _validate_base_date(store, base_date)
    if recompute or get_unique_base_date(store, expected=base) is None:
        return _report_computation(
            base, store.results.replace(_compute_results(store, base))
        )
    return compute_history(store, base)


def compute_history(store: Store, base_date: DateLike) -> ComputationSummary:
    """Overwrite all result partitions from the base date on, clearing any that yield no rows."""
    base = as_date(base_date)
    return refresh_days(store, [base], base)


def compute_days(
    store: Store, days: Sequence[DateLike], base_date: DateLike
) -> ComputationSummary:
    """Overwrite the result partitions for ``days``, clearing any that yield no rows.

    The base date is used as given, without validating it against the data.
    """
    base, days = as_date(base_date), [as_date(day) for day in days]
    if (stored_base := get_latest_base_date(store)) not in (None, base):
        logger.warning(
            "Writing indices on base %s beside others on base %s", base, stored_base
        )
    return _report_computation(
        base,
        store.results.replace_partitions(
            _compute_results(store, base, days), clear=days
        ),
    )


def refresh_days(
    store: Store,
    days: Sequence[dt.date],
    base: dt.date,
    counted: Column | None = None,
    at_hand: DataFrame | None = None,
) -> ComputationSummary:
    """Recompute results for the changed ``days``, or for all days if they include the base date.

    Args:
        counted: Optional filter on the stored price observations. May reference lineage columns.
        at_hand: Additional observations to include, such as a copy of those ``counted`` excludes.
    """
    if base in days:
        results = _compute_results(store, base, counted=counted, at_hand=at_hand)
        days = [day for day in store.results.days() if day >= base]
    else:
        results = _compute_results(store, base, days, counted, at_hand)
    return _report_computation(
        base, store.results.replace_partitions(results, clear=days)
    )


def compute_latest(
    store: Store, base_date: DateLike | None = None
) -> ComputationSummary | None:
    """Validate, then overwrite the results for the latest date with a valid price, if any."""
    date_range = _, latest_date = priced_days(store)
    if latest_date is None:
        store.results.create()
        logger.warning("There are no usable prices; nothing to compute")
        return None
    return compute_days(
        store, [latest_date], _validate_base_date(store, base_date, date_range)
    )


def compute_stale(
    store: Store, base_date: DateLike | None = None
) -> ComputationSummary:
    """Validate, then recompute the days whose inputs were loaded after their last computation.

    This picks up late-arriving prices for days that the daily update does not recompute. Like
    `compute_all`, it fails if the stored results have a different base date.
    """
    base = _validate_base_date(store, base_date)
    get_unique_base_date(store, expected=base)
    empty_days_table = store.derived(EMPTY_DAYS)
    for table in (store.results, empty_days_table):
        table.create()
    computed = store.results.read().unionByName(
        empty_days_table.read(), allowMissingColumns=True
    )
    inputs = store.prices.read(), store.products.read([base]), store.categories.read()
    stale_days = quality.find_stale_dates(*inputs, computed, base)
    if not stale_days:
        return _report_computation(base, WriteResult(rows=0))
    write_result = store.results.replace_partitions(
        _compute_results(store, base, stale_days), clear=stale_days
    )
    if empty_days := sorted(set(stale_days) - set(write_result.partitions)):
        empty_days_df = store.spark.tvf.explode(F.lit(empty_days)).toDF("date")
        empty_days_table.append(empty_days_df.withColumn("base_date", F.lit(base)))
    return _report_computation(base, write_result)


def daily_update(
    store: Store, cells: DataFrame, base_date: DateLike | None = None
) -> ComputationSummary | None:
    """Append a batch of raw price records, then compute indices for the latest day only."""
    imports.append_delivery(store, cells)
    return compute_latest(store, base_date)


def import_and_compute(
    bucket: Bucket,
    store: Store,
    snapshot_date: DateLike | None = None,
    base_date: DateLike | None = None,
) -> ComputationSummary:
    """Run the full pipeline: load the bucket's files, then compute and store the indices."""
    requested_base = None if base_date is None else as_date(base_date)
    imports.load_bucket(bucket, store, snapshot_date)
    summary = compute_all(store, requested_base)
    log_table_counts(store)
    return summary


def add_fisher_rows(store: Store) -> DataFrame:
    """Backfill missing Fisher rows from stored Laspeyres and Paasche pairs; return all pairs."""
    stored_results = store.results.read()
    pairs = fixed_base.compute_fisher_index(stored_results)
    fisher_rows = pairs.withColumns(
        {"index_type": F.lit("fisher"), "index_value": F.col("fisher")}
    )
    join_keys = [name for name in RESULTS.columns if name != "index_value"]
    write_result = store.results.append(
        fisher_rows.join(stored_results, join_keys, "left_anti")
    )
    logger.info("Added %d Fisher rows", write_result.rows)
    return pairs
