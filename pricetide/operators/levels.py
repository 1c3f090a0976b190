"""Aggregation levels for published results: total and per category.

Prices with an invalid category id are assigned to category 0, which is also the total's id. Only
``index_level`` distinguishes the two.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.schemas import CATEGORY_LEVEL, TOTAL_ID, TOTAL_LEVEL

SERIES_KEY = ("index_level", "category_id")


def is_total() -> Column:
    return F.col("index_level") == TOTAL_LEVEL


def expand_to_index_levels(df: DataFrame) -> DataFrame:
    """Emit each row at both the category and total level, so one aggregation computes both."""
    expanded = df.withColumn(
        "index_level", F.explode(F.lit([TOTAL_LEVEL, CATEGORY_LEVEL]))
    )
    return expanded.withColumn(
        "category_id", F.when(is_total(), TOTAL_ID).otherwise(F.col("category_id"))
    )
