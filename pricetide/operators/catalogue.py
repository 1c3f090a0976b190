"""Maintain the category and product catalogues: upserts, version history and latest titles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.session import materialize

_CATEGORY_FIELDS = ("category", "hierarchy", "weight", "price", "parent")


def merge_categories(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert categories, returning one row per id with the ``action`` taken. No id is deleted.

    Use the update with the highest ``row_id``, falling back to the most recently loaded row.
    """

    def deduplicate(df: DataFrame, order_col: str, alias: str) -> DataFrame:
        latest_record = F.max(F.struct(order_col, *_CATEGORY_FIELDS)).dropFields(
            order_col
        )
        return df.groupBy("category_id").agg(latest_record.alias(alias))

    action = (
        F.when(F.isnull("new"), "kept")
        .when(F.isnull("old"), "inserted")
        .otherwise("replaced")
    )
    return (
        deduplicate(existing, "load_time", "old")
        .join(deduplicate(updates, "row_id", "new"), "category_id", "full")
        .select(
            "category_id",
            F.coalesce("new", "old").alias("merged"),
            action.alias("action"),
        )
        .select("category_id", "merged.*", "action")
    )


def product_history(products: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each product's category, title and weight from snapshots.

    A version is valid from its first snapshot until the first snapshot in which the product is
    changed or absent. Duplicates in a snapshot resolve to the highest weight, treating NaN as 0.
    """
    # An unpartitioned window is safe here because there is only one row per snapshot.
    next_date = F.lead("dt").over(Window.orderBy("dt")).alias("next_snapshot")
    snapshots = materialize(
        products.select("dt").distinct().select("dt", next_date), "calendar"
    )
    state = F.struct(
        F.nanvl("weight", F.lit(0.0)).alias("weight"), "category_id", "name"
    )
    product_window = Window.partitionBy("product_id").orderBy("dt")
    is_same_version = (F.lag("next_snapshot").over(product_window) == F.col("dt")) & (
        F.lag("state").over(product_window) == F.col("state")
    )
    return (
        products.groupBy("product_id", "dt")
        .agg(F.max(state).alias("state"))
        .join(snapshots, "dt")
        .withColumn("is_new", ~is_same_version.eqNullSafe(True))
        .withColumn("version", F.count_if("is_new").over(product_window).cast("int"))
        .groupBy("product_id", "version")
        .agg(
            F.max("state").alias("state"),
            F.min("dt").alias("valid_from"),
            F.max_by("next_snapshot", "dt").alias("valid_to"),
        )
        .select(
            "product_id",
            "version",
            "state.category_id",
            "state.name",
            "state.weight",
            "valid_from",
            "valid_to",
        )
    )


def get_latest_titles(products: DataFrame) -> DataFrame:
    """Return each titled product's latest ``title`` and latest non-zero ``category_id``, if any."""

    def get_latest_value(column: str, sentinel: str | int) -> Column:
        candidate = F.struct(
            (-F.unix_date("dt")).alias("age"), F.col(column).alias("value")
        )
        return F.min(F.when(F.col(column) != sentinel, candidate))["value"]

    return (
        products.groupBy("product_id")
        .agg(
            get_latest_value("name", "").alias("title"),
            get_latest_value("category_id", 0).alias("category_id"),
        )
        .filter(F.isnotnull("title"))
    )
