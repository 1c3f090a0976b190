"""Read-only reports on a store's index results and a bucket's files."""

import logging
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.operators import files, reports
from pricetide.parameters import DateLike
from pricetide.schemas import RAW_PRICE_FIELDS
from pricetide.session import materialize_and_count
from pricetide.sources import layout
from pricetide.sources.bucket import Bucket, Files
from pricetide.sources.store import Store

logger = logging.getLogger(__name__)


def fetch_results(
    store: Store,
    index_level: str | None = None,
    category_id: int | None = None,
    start_date: DateLike | None = None,
    end_date: DateLike | None = None,
    index_types: Sequence[str] | None = None,
) -> DataFrame:
    """Return the results matching the filters in report order, and log the row count per type."""
    filtered_df = reports.select_results(
        store.results.read(),
        index_level,
        category_id,
        start_date,
        end_date,
        index_types,
    )
    ordered_df = reports.add_report_position(filtered_df)
    counts_by_type = filtered_df.groupBy("index_type").count().collect()
    logger.info(
        "Fetched rows per index type: %s", dict(sorted(counts_by_type)) or "none"
    )
    return ordered_df


def preview(store: Store, limit: int = 100) -> DataFrame:
    """Return the first ``limit`` result rows, ordered by date, level, category and type."""
    return reports.preview_results(store.results.read(), limit)


def index_series(
    store: Store, index_type: str = "fisher", category_id: int | None = None
) -> DataFrame:
    """Return the index series for one category, or for the total if none is given."""
    return reports.get_index_series(store.results.read(), index_type, category_id)


def result_summary(store: Store) -> DataFrame:
    """Return the row count, day count and date range of the results, per index type and overall."""
    return reports.summarize_results(store.results.read())


def preview_total_series(store: Store) -> DataFrame:
    """Return the head and tail of the total Fisher series, to spot-check a computation."""
    return reports.get_head_and_tail(reports.get_index_series(store.results.read()))


def trend(
    store: Store,
    category_id: int | None = None,
    start_date: DateLike | None = None,
    end_date: DateLike | None = None,
    index_types: Sequence[str] | None = None,
) -> DataFrame:
    """Return the trend chart data for one category, or for the total if none is given."""
    return reports.build_trend_data(
        store.results.read(), category_id, start_date, end_date, index_types
    )


def list_categories(store: Store) -> DataFrame:
    """List the categories that have index results."""
    return reports.list_available_categories(store.results.read())


def top_categories(
    store: Store,
    index_type: str = "fisher",
    start_date: DateLike | None = None,
    end_date: DateLike | None = None,
    top: int | None = None,
) -> DataFrame:
    """Return the series of the categories with the highest index at the end of a date range."""
    results_df = store.results.read()
    series_df = reports.get_top_category_series(
        results_df, index_type, start_date, end_date, top
    )
    return series_df.orderBy(F.asc_nulls_last("top_rank"), "category_id", "date")


def run_sql(
    store: Store, text: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run SQL over the core tables, binding values to its ``:name`` parameter markers."""
    store.register_views()
    return store.spark.sql(text, args=dict(parameters or {}))


def list_price_files(bucket: Bucket) -> DataFrame:
    """List the price files by key, with size, arrival time and the date parsed from the name."""
    return files.list_price_files(bucket.files(layout.price_files()).listing)


def delivery_gaps(bucket: Bucket) -> DataFrame:
    """Return the days for which a feed's price file is missing or arrived late."""
    return files.find_delivery_gaps(bucket.files(layout.price_files()).listing)


def audit_bucket(bucket: Bucket) -> DataFrame:
    """Report each object's role, encoding and missing columns, and whether it is a duplicate.

    All objects are read in blocks, regardless of size or content. Importable objects larger than
    one block are also read as records, because their header may span several blocks.
    """
    all_files = bucket.files(layout.all_files())
    is_large = F.col("size_bytes") > bucket.block_bytes
    large_files = Files(
        bucket, all_files.listing.filter(layout.is_importable() & is_large)
    )
    headers_df = (
        large_files.pieces().select("source_file", "header").distinct()
        if large_files.exist()
        else None
    )
    return files.audit_pieces(all_files.pieces(as_records=False), headers_df)


def ingest_report(bucket: Bucket) -> DataFrame:
    """Return a dry-run import report per price file, logging a warning for each undated file."""
    price_files = bucket.files(layout.price_files())
    report_df = files.ingest_report(
        price_files.listing, price_files.cells(RAW_PRICE_FIELDS)
    )
    is_undated = F.isnull("file_date")
    report_df, undated_count = materialize_and_count(
        report_df, "ingest-report", is_undated
    )
    if undated_count:
        for row in report_df.filter(is_undated).select("source_file").toLocalIterator():
            logger.warning("No date can be found for %s", row.source_file)
    return report_df
