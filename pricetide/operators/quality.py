"""Daily data quality checks for stored prices, basket coverage, index freshness and revisions."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.measures import (
    geometric_mean,
    is_late_arriving,
    is_positive_finite,
)
from pricetide.operators import basket, daily
from pricetide.operators.fixed_base import index_formulas
from pricetide.operators.joins import NUMERIC_ROW_BYTES, with_join_hint
from pricetide.session import materialize

# Rows are duplicates if they match on these columns and on their title.
_OFFER_KEY = ("change_date", "product_id", "category_id", "price")
_BITMAP_WORDS = 2**19


def audit_prices(
    prices: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Count invalid, duplicate, late-arriving and orphaned rows per day, including empty days.

    Rows are aggregated by product and day, without titles, before the join to the product table.
    Titles are compared only among rows that match on the rest of the duplicate key.
    """
    listed_flag = F.lit(True).alias("is_listed")
    is_unknown = F.isnull("is_listed")
    known_categories = with_join_hint(
        categories.select("category_id", listed_flag).distinct(),
        categories.count() * NUMERIC_ROW_BYTES,
    )
    per_product = (
        prices.join(known_categories, "category_id", "left")
        .groupBy(F.col("change_date").alias("date"), "product_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(~is_positive_finite("price")).alias("unusable_rows"),
            F.count_if(is_late_arriving()).alias("late_rows"),
            F.count_if(is_unknown).alias("unknown_category_rows"),
            (F.min("category_id") != F.max("category_id")).alias("is_split"),
        )
    )
    per_day = (
        per_product.join(
            products.select("product_id", listed_flag).distinct(), "product_id", "left"
        )
        .unionByName(_count_duplicate_rows(prices), allowMissingColumns=True)
        .groupBy("date")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("row_count", "unusable_rows", "repeated_rows", "late_rows")
            ),
            F.sum(F.when(is_unknown, F.col("row_count"))).alias("unknown_product_rows"),
            F.sum("unknown_category_rows").alias("unknown_category_rows"),
            F.count_if("is_split").alias("split_products"),
        )
    )
    counts = F.when(F.col("day") == F.col("date"), F.struct(per_day.columns[1:]))
    interval_end = F.date_sub(F.lead("date").over(Window.orderBy("date")), 1)
    return (
        per_day.withColumn("until", F.coalesce(interval_end, "date"))
        .withColumn("day", F.explode(F.sequence("date", "until")))
        .select("day", counts.alias("counts"))
        .select(F.col("day").alias("date"), "counts.*")
        .fillna(0)
    )


def _count_duplicate_rows(prices: DataFrame) -> DataFrame:
    """Return ``date`` and ``repeated_rows`` per group of duplicates, comparing titles exactly.

    A fixed-size bitmap of duplicate offer hashes prefilters the rows, so only candidates have their
    titles shuffled. False positives are harmless because they count as zero duplicates.
    """
    # Adding 0.0 normalizes -0.0 to 0.0, matching groupBy semantics.
    hashed = prices.withColumn(
        "offer", F.xxhash64(*_OFFER_KEY[:-1], F.col("price") + 0.0)
    )
    offer_hash = F.col("offer")
    bit_position = {
        "word": F.shiftrightunsigned(offer_hash, 6) % _BITMAP_WORDS,
        "bit": offer_hash.bitwiseAND(63),
    }
    bitmap = (
        hashed.groupBy(offer_hash)
        .count()
        .filter(F.col("count") > 1)
        .withColumns(bit_position)
        .groupBy("word")
        .agg(F.expr("bit_or(shiftleft(1L, int(bit)))").alias("bits"))
    )
    return (
        hashed.withColumns(bit_position)
        .join(with_join_hint(bitmap, _BITMAP_WORDS * NUMERIC_ROW_BYTES), "word")
        .filter(F.getbit("bits", F.col("bit").cast("int")) == 1)
        .groupBy(*_OFFER_KEY, "name")
        .agg((F.count("*") - 1).alias("repeated_rows"))
        .select(F.col("change_date").alias("date"), "repeated_rows")
    )


def basket_coverage(
    prices: DataFrame, products: DataFrame, base_date: dt.date
) -> DataFrame:
    """Compute daily price coverage of the base basket and count the products outside it."""
    valid_prices = daily.filter_valid_prices(daily.filter_since_date(prices, base_date))
    base_value = F.col("base_price") * F.col("weight")
    per_day = materialize(
        valid_prices.select(F.col("change_date").alias("date"), "product_id")
        .distinct()
        .join(
            basket.build_pooled_basket(prices, products, base_date),
            "product_id",
            "left",
        )
        .groupBy("date")
        .agg(
            F.count("weight").alias("priced_products"),
            F.count_if(F.isnull("weight")).alias("outside_products"),
            F.sum(base_value).alias("value"),
        ),
        "coverage",
    )
    # Every basket product is priced on the base date.
    baseline = per_day.filter(F.col("date") == base_date)
    basket_size = F.coalesce(baseline.agg(F.max("priced_products")).scalar(), F.lit(0))
    share = F.try_divide(
        F.coalesce("value", F.lit(0.0)), baseline.agg(F.max("value")).scalar()
    )
    return per_day.select(
        "date",
        "priced_products",
        (basket_size - F.col("priced_products")).alias("missing_products"),
        "outside_products",
        share.alias("value_share"),
    )


def find_stale_dates(
    prices: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    results: DataFrame,
    base_date: dt.date,
) -> list[dt.date]:
    """Return dates that have observations but no result, or inputs newer than their result.

    A date's inputs are its own observations, the base-date observations, the base snapshot and the
    category table. Only the audit timestamps are read, which take a few bytes per file.

    Args:
        results: The ``date``, ``base_date`` and ``compute_time`` of previously computed results.
    """
    observations = daily.filter_since_date(prices, base_date)
    date = F.col("date")
    shared_loads = products.filter(F.col("dt") == base_date).select("load_time")
    shared_loads = shared_loads.union(categories.select("load_time")).withColumn(
        "date", F.lit(base_date)
    )
    runs = results.filter((F.col("base_date") == base_date) & (date >= base_date))
    timestamps = (
        observations.select(F.col("change_date").alias("date"), "load_time")
        .unionByName(shared_loads)
        .unionByName(runs.select(date, "compute_time"), allowMissingColumns=True)
        .groupBy(date)
        .agg(
            F.max("load_time").alias("loaded"), F.max("compute_time").alias("computed")
        )
        .collect()
    )
    base_load_times = [row.loaded for row in timestamps if row.date == base_date]
    return sorted(
        day
        for day, loaded_at, computed_at in timestamps
        if not computed_at
        or any(ts and ts > computed_at for ts in (loaded_at, *base_load_times))
    )


def index_revisions(
    prices: DataFrame, products: DataFrame, base_date: dt.date
) -> DataFrame:
    """Compare the first (next-day) release of the total Fisher index with its final value.

    Both are computed in one pass. The first release uses on-time observations and the basket as of
    the release date; the final value uses all observations and the latest basket version.
    """
    price = F.col("price")
    release_prices = (
        daily.filter_valid_prices(daily.filter_since_date(prices, base_date))
        .groupBy(F.col("change_date").alias("date"), "product_id", "category_id")
        .agg(
            geometric_mean(F.when(~is_late_arriving(), price)).alias("first"),
            geometric_mean(price).alias("final"),
        )
    )
    release_date = F.date_add("date", 1)
    is_latest_version = F.isnull("known_until")
    is_valid_at_release = (F.col("known_from") <= release_date) & (
        is_latest_version | (release_date < F.col("known_until"))
    )
    is_first_release = F.col("release") == "first"
    fisher = index_formulas()["fisher"]
    return (
        release_prices.unpivot(
            ["date", "product_id"], ["first", "final"], "release", "price"
        )
        .filter(price.isNotNull())
        .join(_basket_versions(prices, products, base_date), "product_id")
        .filter(
            F.when(is_first_release, is_valid_at_release).otherwise(is_latest_version)
        )
        .withColumns(basket.values_at_price(price))
        .groupBy("date", "release")
        .agg(*basket.value_sum_aggs())
        .groupBy("date")
        .agg(
            F.max(F.when(is_first_release, fisher)).alias("first_fisher"),
            F.max(F.when(~is_first_release, fisher)).alias("final_fisher"),
        )
        .filter(F.isnotnull("final_fisher"))
        .withColumn("revision_ratio", F.try_divide("final_fisher", "first_fisher"))
    )


def _basket_versions(
    prices: DataFrame, products: DataFrame, base_date: dt.date
) -> DataFrame:
    """Build an SCD Type 2 basket with one version per product and load date of its base prices."""
    loads = (
        daily.filter_valid_prices(daily.filter_on_date(prices, base_date))
        .groupBy(
            "product_id", "category_id", F.col("load_time").cast("date").alias("loaded")
        )
        .agg(F.sum(F.ln("price")).alias("log_sum"), F.count("*").alias("sightings"))
    )
    load_dates = loads.select(
        "product_id", F.col("loaded").alias("known_from")
    ).distinct()
    next_load = F.lead("known_from").over(
        Window.partitionBy("product_id").orderBy("known_from")
    )
    versions = (
        loads.join(load_dates, "product_id")
        .filter(F.col("loaded") <= F.col("known_from"))
        .groupBy("product_id", "known_from", "category_id")
        .agg(F.exp(F.sum("log_sum") / F.sum("sightings")).alias("price"))
        .groupBy("product_id", "known_from")
        .agg(*basket.base_price_aggs())
        .join(
            daily.snapshot_weights(products.filter(F.col("dt") == base_date)),
            "product_id",
        )
        .select(
            "product_id",
            "known_from",
            next_load.alias("known_until"),
            *basket.weighted_base_values(),
        )
    )
    return materialize(versions, "basket-versions")
