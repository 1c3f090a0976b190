"""Load categories, product snapshots and prices into the store.

Every job is idempotent and returns the number of rows it loaded.
"""

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from pricetide.functions.dates import date_in_key
from pricetide.operators import cleaning
from pricetide.parameters import DateLike, as_date, date_or_today
from pricetide.plans.load_log import load_new_files, filter_rows_by_files
from pricetide.plans.verification import log_table_counts
from pricetide.schemas import (
    RAW_CATEGORY_FIELDS,
    RAW_PRICE_FIELDS,
    PRICES,
    RAW_PRODUCT_FIELDS,
)
from pricetide.sources import layout
from pricetide.sources.bucket import Bucket, Files
from pricetide.sources.store import Store

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PriceImportResult:
    """The appended row count and the date of the last newly loaded file (by key) that has one."""

    rows: int
    last_date: dt.date | None


def create_tables(store: Store) -> None:
    """Create any missing core tables."""
    store.create_tables()
    logger.info(
        "The store in %s has the tables %s", store.root, ", ".join(store.tables)
    )


def _require_files(
    bucket: Bucket, key_filter: layout.KeyFilter, description: str
) -> Files:
    files = bucket.files(key_filter)
    if not files.exist():
        raise FileNotFoundError(f"{bucket.folder} has no {description}")
    return files


def import_categories(bucket: Bucket, store: Store) -> int:
    """Overwrite the category table with the bucket's category file."""
    raw_df = _require_files(bucket, layout.category_file(), "category file").cells(
        RAW_CATEGORY_FIELDS
    )
    row_count = store.categories.replace(cleaning.clean_categories(raw_df)).rows
    logger.info("Loaded %d categories", row_count)
    return row_count


def import_products(
    bucket: Bucket, store: Store, snapshot_date: DateLike | None = None
) -> int:
    """Overwrite one snapshot partition (today's by default) with the bucket's product files."""
    day = date_or_today(snapshot_date)
    raw_df = _require_files(bucket, layout.product_files(), "product file").cells(
        RAW_PRODUCT_FIELDS
    )
    row_count = store.products.replace_partitions(
        cleaning.clean_products(raw_df, day), clear=[day]
    ).rows
    logger.info("Loaded %d products as the snapshot of %s", row_count, day)
    return row_count


def import_prices(
    bucket: Bucket, store: Store, day: DateLike | None = None
) -> PriceImportResult:
    """Incrementally load new price files, optionally only those delivered for ``day``.

    Each row keeps its own date, regardless of the day its file was delivered for.
    """
    if day is None:
        files = bucket.files(layout.price_files())
    else:
        files = _require_files(
            bucket, layout.price_files(as_date(day)), f"price file for {day}"
        )
    return import_price_files(files, store)


def import_price_file(bucket: Bucket, store: Store, key: str) -> PriceImportResult:
    """Append one price file by key, unless already loaded. Accepts any folder and file name."""
    return import_price_files(
        _require_files(bucket, layout.one_file(key), f"file {key}"), store
    )


def import_price_files(files: Files, store: Store) -> PriceImportResult:
    """Append the given price files, skipping already loaded files without opening them."""
    date_tracker = _LastFileDateTracker()

    def read_rows(pending_df: DataFrame) -> DataFrame:
        raw_df = Files(files.bucket, pending_df).cells(RAW_PRICE_FIELDS)
        parsed_df = cleaning.parse_prices(raw_df, keep=list(PRICES.lineage))
        return date_tracker.watch(pending_df, parsed_df).filter(
            cleaning.has_observation_key()
        )

    result = PriceImportResult(
        load_new_files(store, files.listing, read_rows), date_tracker.date()
    )
    logger.info(
        "Loaded %d price rows; the last file is of %s", result.rows, result.last_date
    )
    return result


class _LastFileDateTracker:
    """Tracks the date of the last dated file through observed metrics, avoiding a second scan."""

    def __init__(self) -> None:
        self._files: DataFrame | None = None
        self._seen = Observation()

    def watch(self, files: DataFrame, parsed_df: DataFrame) -> DataFrame:
        self._files = files
        has_date = F.col("change_date").isNotNull()
        sort_key = F.when(has_date, F.struct("source_file", -F.col("record_number")))
        return parsed_df.observe(
            self._seen,
            F.max(F.when(has_date, F.col("source_file"))).alias("key"),
            F.max_by("change_date", sort_key).alias("date"),
        )

    def date(self) -> dt.date | None:
        """Return the first non-null row date of the last file that has one.

        A date in a later file's object key takes precedence.
        """
        if self._files is None:
            return None
        metrics = self._seen.get
        key = F.col("object_key")
        key_date = date_in_key(F.col("object_key"))
        later_files_df = self._files.filter(
            key_date.isNotNull() & (key > (metrics.get("key") or ""))
        )
        date = later_files_df.agg(F.max_by(key_date, key)).first()[0] or metrics.get(
            "date"
        )
        if date is None:
            logger.warning(
                "No date can be found for %s", self._files.agg(F.max(key)).first()[0]
            )
        return date


def append_delivery(
    store: Store, cells: DataFrame, *, files: DataFrame | None = None
) -> int:
    """Append raw price rows that are already split into columns, loading each file only once.

    ``file_key`` identifies a row's source file, and ``row_id`` is unique within that file.

    Args:
        files: The distinct ``file_key`` values, as ``object_key``. Pass it to avoid an extra scan.
    """
    raw_df = cells.withColumnsRenamed(
        {"file_key": "source_file", "row_id": "record_number"}
    )
    if files is None:
        files = cells.select(F.col("file_key").alias("object_key")).distinct()

    def read_rows(pending_df: DataFrame) -> DataFrame:
        return cleaning.clean_prices(
            filter_rows_by_files(pending_df, raw_df), keep=list(PRICES.lineage)
        )

    row_count = load_new_files(store, files, read_rows)
    logger.info("Appended %d delivered price rows", row_count)
    return row_count


def load_bucket(
    bucket: Bucket, store: Store, snapshot_date: DateLike | None = None
) -> dict[str, int]:
    """Create missing tables, then import categories, products and prices."""
    day = date_or_today(snapshot_date)
    create_tables(store)
    return {
        store.categories.spec.name: import_categories(bucket, store),
        store.products.spec.name: import_products(bucket, store, day),
        store.prices.spec.name: import_prices(bucket, store).rows,
    }


def import_all(
    bucket: Bucket, store: Store, snapshot_date: DateLike | None = None
) -> dict[str, int]:
    """Load categories, the product snapshot and all prices, then verify the stored tables."""
    row_counts = load_bucket(bucket, store, snapshot_date)
    log_table_counts(store)
    return row_counts
