"""Category hierarchy resolution and index rollups to parent categories."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.measures import finite_or_null
from pricetide.operators import basket
from pricetide.operators.fixed_base import index_formulas
from pricetide.operators.levels import SERIES_KEY
from pricetide.operators.links import follow_links
from pricetide.schemas import CATEGORY_LEVEL, INDEX_TYPES, TOTAL_ID, TOTAL_LEVEL
from pricetide.session import materialize

ROOT_PARENT = 0


def category_tree(categories: DataFrame) -> DataFrame:
    """Resolve each category's parent and status, plus its root, computed depth and path if rooted.

    The status is ``rooted``, ``orphan`` (missing ancestor) or ``loop`` (cycle). ``lineage`` holds
    the ids in ``path`` as an array. For duplicate ids, the parent comes from the latest loaded row.
    """
    parent = F.coalesce("parent", F.lit(ROOT_PARENT))
    parents = categories.groupBy("category_id").agg(
        F.max_by(parent, F.struct("load_time", F.bitwise_not(parent))).alias(
            "parent_id"
        )
    )
    paths = follow_links(
        parents.select(
            F.col("category_id").alias("id"),
            F.nullif("parent_id", F.lit(ROOT_PARENT)).alias("target"),
        )
    )
    is_rooted = F.isnull("target")
    status = (
        F.when(is_rooted, "rooted").when(F.col("ended"), "orphan").otherwise("loop")
    )
    lineage = F.when(is_rooted, F.reverse("trail"))
    return parents.join(paths, F.col("category_id") == F.col("id")).select(
        "category_id",
        "parent_id",
        status.alias("status"),
        F.get(lineage, 0).alias("root_id"),
        F.array_size(lineage).alias("depth"),
        F.array_join(lineage.cast("array<string>"), "/").alias("path"),
        lineage.alias("lineage"),
    )


def _get_rooted_categories(categories: DataFrame) -> DataFrame:
    return category_tree(categories).filter(F.col("status") == "rooted")


def subtree_indices(
    prices: DataFrame, products: DataFrame, categories: DataFrame, base_date: dt.date
) -> DataFrame:
    """Compute all three index types for each rooted category from the products in its subtree.

    Terms are pre-aggregated by category and day, so only their sums are rolled up to ancestors.
    """
    ancestors = _get_rooted_categories(categories).select(
        "category_id", F.posexplode("lineage").alias("level", "ancestor")
    )
    return (
        basket.category_values(prices, products, [base_date])
        .join(ancestors, "category_id")
        .withColumns({"category_id": F.col("ancestor"), "depth": F.col("level") + 1})
        .groupBy("date", "category_id", "depth")
        .agg(*basket.value_sum_aggs())
        .withColumns(index_formulas())
        .select("date", "category_id", "depth", "terms", *INDEX_TYPES)
    )


def _build_ancestor_paths(categories: DataFrame) -> DataFrame:
    """Return one row per step on the path from each rooted ``source`` category to the total.

    Step 0 is the source itself. Each later step holds an ancestor, its ``child`` on the path and
    that child's weight. A path stops at the first node without a positive weight.
    """
    weights = categories.groupBy("category_id").agg(
        F.max(finite_or_null(F.col("weight"))).alias("weight")
    )
    path_nodes = F.array_append(F.reverse("lineage"), F.lit(TOTAL_ID).cast("bigint"))
    level = F.when(F.col("step") == F.col("depth"), TOTAL_LEVEL).otherwise(
        CATEGORY_LEVEL
    )
    path_window = Window.partitionBy("source").orderBy("step")
    is_valid_step = (F.col("step") == 0) | (F.col("child_weight") > 0).eqNullSafe(True)
    return (
        _get_rooted_categories(categories)
        .withColumnRenamed("category_id", "source")
        .select(
            "source", "depth", F.posexplode(path_nodes).alias("step", "category_id")
        )
        .join(weights, "category_id", "left")
        .withColumn("child", F.lag("category_id").over(path_window))
        .withColumn("child_weight", F.lag("weight").over(path_window))
        .withColumn("is_reached", F.bool_and(is_valid_step).over(path_window))
        .filter("is_reached")
        .withColumn("index_level", level)
        .select("source", "step", *SERIES_KEY, "child", "child_weight")
    )


def category_weighted_index(
    prices: DataFrame, products: DataFrame, categories: DataFrame, base_date: dt.date
) -> DataFrame:
    """Roll up category Laspeyres indices through the hierarchy using category weights.

    A node's index is the weighted mean of its children that have a value and a positive weight. If
    there are none, it falls back to its own products. The total is the parent of all roots.

    The recursion is unrolled into a sum over the fallback categories in a node's subtree: each
    contributes its index times the product of the sibling-normalized weights along its path. This
    avoids an extra pass per tree level.
    """
    category_indices = basket.category_values(prices, products, [base_date]).select(
        "date",
        F.col("category_id").alias("source"),
        F.try_divide("current_value", "base_value").alias("own_index"),
    )
    path_steps = materialize(
        category_indices.join(_build_ancestor_paths(categories), "source"), "ascents"
    )
    node_key = ["date", *SERIES_KEY]
    child_totals = (
        path_steps.select(*node_key, "child", "child_weight")
        .distinct()
        .groupBy(*node_key)
        .agg(
            F.count("child").alias("children_used"),
            F.sum("child_weight").alias("all_weights"),
        )
    )
    factor = (
        F.when(F.col("step") > 0, F.col("child_weight") / F.col("all_weights"))
        .when(F.col("children_used") == 0, F.col("own_index"))
        .otherwise(0.0)
    )
    path_window = Window.partitionBy("date", "source").orderBy("step")
    return (
        path_steps.join(child_totals, node_key)
        .withColumn("part", F.product(factor).over(path_window))
        .groupBy(*node_key)
        .agg(
            F.sum("part").alias("index_value"),
            F.max("children_used").alias("children_used"),
        )
    )
