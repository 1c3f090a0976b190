"""Row counts and completeness metrics for verifying a load or computation."""

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.sources.store import Store
from pricetide.sources.table import Table

logger = logging.getLogger(__name__)

MISSING_TABLE = -1


def _compute_table_stats(table: Table) -> DataFrame:
    name_col = F.lit(table.spec.name).alias("table_name")
    if not table.exists():
        sentinel_col = F.lit(MISSING_TABLE).cast("bigint").alias("row_count")
        return table.spark.range(1, numPartitions=1).select(name_col, sentinel_col)
    partition_col = table.spec.partition_by
    if partition_col is None:
        return table.read().agg(name_col, F.count("*").alias("row_count"))
    partition_counts_df = table.read().groupBy(partition_col).count()
    return partition_counts_df.agg(
        name_col,
        F.coalesce(F.sum("count"), F.lit(0)).alias("row_count"),
        F.count("*").alias("date_count"),
        F.min(partition_col).alias("first_date"),
        F.max(partition_col).alias("last_date"),
    )


def table_counts(store: Store) -> DataFrame:
    """Return each core table's current row count (-1 if missing), date count and date range."""
    schema = "table_name string, row_count long, date_count long, first_date date, last_date date"
    return reduce(
        lambda acc, table: acc.unionByName(
            _compute_table_stats(table), allowMissingColumns=True
        ),
        store.tables.values(),
        store.spark.createDataFrame([], schema).limit(0),
    )


def log_table_counts(store: Store) -> None:
    for stats in table_counts(store).collect():
        if stats.row_count == MISSING_TABLE:
            logger.info("Table %s is missing", stats.table_name)
        else:
            date_suffix = (
                "" if stats.date_count is None else f" on {stats.date_count} dates"
            )
            logger.info(
                "Table %s has %d rows%s", stats.table_name, stats.row_count, date_suffix
            )


def _count_table_non_nulls(table: Table) -> DataFrame:
    df = table.read()
    counts_df = df.agg(
        F.lit(table.spec.name).alias("table_name"),
        F.count("*").alias("row_count"),
        *(F.count(column).alias(column) for column in df.columns),
    )
    return counts_df.unpivot(
        ["table_name", "row_count"], df.columns, "column_name", "filled_count"
    )


def count_non_nulls(store: Store) -> DataFrame:
    """Return the total row count and non-null count for each column of each core table."""
    counts_df = reduce(
        DataFrame.unionByName, map(_count_table_non_nulls, store.tables.values())
    )
    return counts_df.select("table_name", "column_name", "row_count", "filled_count")


def count_rows_per_file(store: Store) -> DataFrame:
    """Count the stored price rows and non-null prices per source file and date."""
    return (
        store.prices.read(lineage=True)
        .groupBy("source_file", "change_date")
        .agg(F.count("*").alias("row_count"), F.count("price").alias("priced_count"))
    )
