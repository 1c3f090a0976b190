"""Global row numbering without shuffling all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.session import materialize


def with_global_row_number(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Prepend a ``position`` column with the 1-based row number in the given sort order.

    Rows are range-partitioned and numbered within each partition; the offsets need only one row per
    partition. The sorted rows are materialized first because range boundaries are randomly sampled.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"range": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        ),
        "ranges",
    )
    preceding_rows = F.sum("rows").over(Window.orderBy("range")) - F.col("rows")
    offsets = (
        sorted_df.groupBy("range")
        .agg(F.count("*").alias("rows"), F.min("serial").alias("first_serial"))
        .select("range", (preceding_rows - F.col("first_serial") + 1).alias("offset"))
    )
    position = (F.col("serial") + F.col("offset")).alias("position")
    return (
        sorted_df.join(offsets, "range")
        .select(position, *df.columns)
        .orderBy("position")
    )
