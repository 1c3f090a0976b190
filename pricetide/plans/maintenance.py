"""Rewrite price table partitions to retract loaded files or compact small files."""

import datetime as dt
import logging
import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from pricetide.plans import computation, load_log
from pricetide.session import settings
from pricetide.sources.store import Store

logger = logging.getLogger(__name__)

# Each day adds a union branch to the query plan, so days are rewritten in batches of this size.
DAYS_PER_REWRITE = 128


def retract_price_files(store: Store, keys: Sequence[str]) -> int:
    """Delete the given files' rows and recompute the indices. Returns the deleted row count.

    Only the affected partitions are rewritten, and a later import may reload the files. The indices
    are refreshed before the delete, because a retry needs those rows to find the affected days.
    """
    is_retracted = F.coalesce(F.col("source_file").isin(*keys), F.lit(False))
    retracted_df = store.prices.read(lineage=True).filter(
        F.col("source_file").isin(*keys)
    )
    rows_per_day = dict(retracted_df.groupBy("change_date").count().collect())
    if days := sorted(rows_per_day):
        if base_date := computation.get_unique_base_date(store):
            indexed_days = [day for day in days if day >= base_date]
            computation.refresh_days(
                store, indexed_days, base_date, counted=~is_retracted
            )
        remaining_df = store.prices.read(days, lineage=True).filter(~is_retracted)
        sorted_df = remaining_df.hint("rebalance", "change_date").sortWithinPartitions(
            "change_date", *store.prices.spec.sort_by
        )
        store.prices.rewrite_partitions(sorted_df, days)
    load_log.mark_files_unloaded(store, keys)
    logger.info(
        "Retracted %d price rows of %d days", sum(rows_per_day.values()), len(days)
    )
    return sum(rows_per_day.values())


def compact_prices(store: Store, target_bytes: int = 128 * 2**20) -> list[dt.date]:
    """Compact each date partition into as few files as the target size allows.

    Rows are unchanged, and compacted files are sorted by category and product. Partitions whose
    file count cannot be reduced are skipped. The table is already partitioned by date, so each task
    reads the files it merges. Returns the dates of the compacted partitions.
    """
    fragmented_partitions = {
        stats.change_date: stats
        for stats in store.prices.file_counts().collect()
        if stats.files > math.ceil(stats.size_bytes / target_bytes)
    }
    days = sorted(fragmented_partitions)
    for start in range(0, len(days), DAYS_PER_REWRITE):
        batch_days = days[start : start + DAYS_PER_REWRITE]
        prices_df = store.prices.read(batch_days, lineage=True)
        daily_dfs = (
            _repartition_for_compaction(
                prices_df, fragmented_partitions[day], target_bytes
            )
            for day in batch_days
        )
        compacted_df = reduce(DataFrame.union, daily_dfs).sortWithinPartitions(
            "change_date", "category_id", "product_id"
        )
        with settings(store.spark, _get_compaction_settings(target_bytes)):
            store.prices.rewrite_partitions(compacted_df, batch_days)
    logger.info("Merged the price files of %d days", len(days))
    return days


def _repartition_for_compaction(
    prices: DataFrame, day: Row, target_bytes: int
) -> DataFrame:
    """Return the prices for ``day``, a `Table.file_counts` row, in one partition per output file."""
    day_df = prices.filter(F.col("change_date") == str(day.change_date))
    target_file_count = math.ceil(day.size_bytes / target_bytes)
    if day.largest_bytes > target_bytes:
        # An oversized file may be a single row group, which only a shuffle can split.
        return day_df.repartition(target_file_count, *day_df.columns)
    return day_df.coalesce(target_file_count)


def _get_compaction_settings(target_bytes: int) -> dict[str, str]:
    return {
        # Coalesce distributes input splits by count, so they must be small and similar in size.
        "spark.sql.files.maxPartitionBytes": str(math.ceil(target_bytes / 4)),
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.files.openCostInBytes": "0",
        # Prevent a union of single-partition DataFrames from running as a single task.
        "spark.sql.unionOutputPartitioning": "false",
        # Reuse the same generated scan code for every day.
        "spark.sql.codegen.useIdInClassName": "false",
    }
