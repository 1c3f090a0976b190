"""Summary tables over the stream of price observations, updated after every micro-batch.

Late data is always accepted, so a watermark could never evict state. The streams are therefore
stateless: the stored table holds the state, and a batch writes only the affected dates or products.
Every merge is independent of arrival order and batch boundaries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricetide.functions.measures import is_late_arriving, is_positive_finite
from pricetide.operators.daily import filter_valid_prices
from pricetide.schemas import TableSpec
from pricetide.sources.feed import FileFeed
from pricetide.sources.store import Store
from pricetide.streaming.runner import start_merge_stream
from pricetide.streaming.upserts import start_upsert_stream

MAX_DAYS_BETWEEN_SALES = 3

# ``day_bits`` is a bitmap of 64-bit words; bit n means the product was on sale on start_date + n.
_DAYS_TO_BITMAP_SQL = """transform(
    sequence(0, datediff(element_at(days, -1), days[0]) DIV 64),
    word -> aggregate(
        filter(days, day -> datediff(day, days[0]) DIV 64 = word),
        0L,
        (bits, day) -> bits | shiftleft(1L, datediff(day, days[0]) % 64)
    )
)"""
_BITMAP_TO_DAYS_SQL = """filter(
    sequence(start_date, end_date), (day, n) -> getbit(day_bits[n DIV 64], n % 64) = 1
)"""

DAILY_PRICES = TableSpec(
    name="daily_price",
    columns={
        "dt": "date",
        "product_id": "bigint",
        "category_id": "bigint",
        "price_geom_avg": "double",
        "sightings": "bigint",
        "log_sum": "double",
    },
    partition_by="dt",
)

LATEST_PRICES = TableSpec(
    name="latest_price",
    columns={
        "product_id": "bigint",
        "category_id": "bigint",
        "price": "double",
        "change_date": "date",
        "load_time": "timestamp_ntz",
        "batch": "bigint",
    },
    partition_by="batch",
    sort_by=("product_id",),
)

AVAILABILITY_SPELLS = TableSpec(
    name="availability_spell",
    columns={
        "product_id": "bigint",
        "start_date": "date",
        "end_date": "date",
        "sale_days": "bigint",
        "day_bits": "array<bigint>",
        "batch": "bigint",
    },
    partition_by="batch",
    sort_by=("product_id", "start_date"),
)

LOAD_WINDOWS = TableSpec(
    name="load_window",
    columns={
        "window_start": "timestamp_ntz",
        "row_count": "bigint",
        "unusable_rows": "bigint",
        "late_rows": "bigint",
        "oldest_date": "date",
        "newest_date": "date",
        "month": "date",
    },
    partition_by="month",
    sort_by=("window_start",),
)


def start_daily_prices(
    sightings: FileFeed, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain the table of each product's geometric mean price per day and category.

    Log sums are stored so that batches can be merged without averaging averages.
    """
    group_keys = ("dt", "product_id", "category_id")

    def merge(stored: DataFrame, batch: DataFrame) -> DataFrame:
        return (
            stored.drop("price_geom_avg")
            .unionByName(batch)
            .groupBy(*group_keys)
            .agg(
                F.sum("sightings").alias("sightings"), F.sum("log_sum").alias("log_sum")
            )
            .withColumn("price_geom_avg", F.exp(F.col("log_sum") / F.col("sightings")))
        )

    increments = (
        filter_valid_prices(sightings.stream())
        .withColumnRenamed("change_date", "dt")
        .select(
            *group_keys, F.lit(1).alias("sightings"), F.ln("price").alias("log_sum")
        )
    )
    return start_merge_stream(increments, store, DAILY_PRICES, merge, every)


def start_latest_prices(
    sightings: FileFeed, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain the table of each product's latest valid price, by date and then load time.

    Read the table with `upserts.read_current`.
    """
    order_cols = ("change_date", "load_time", "price", "category_id")

    def merge(stored: DataFrame, batch: DataFrame) -> DataFrame:
        return (
            stored.unionByName(batch)
            .groupBy("product_id")
            .agg(F.max(F.struct(*order_cols)).alias("newest"))
            .select("product_id", "newest.*")
        )

    valid_prices = filter_valid_prices(sightings.stream()).select(
        "product_id", *order_cols
    )
    return start_upsert_stream(valid_prices, store, LATEST_PRICES, merge, every)


def _split_at_gaps(days: Column) -> Column:
    """Split a sorted date array into one array per availability spell (gaps and islands)."""

    def is_boundary(index: Column) -> Column:
        gap = F.datediff(F.get(days, index), F.get(days, index - 1))
        return gap.isNull() | (gap > MAX_DAYS_BETWEEN_SALES)

    boundaries = F.filter(F.sequence(F.lit(0), F.size(days)), is_boundary)
    ends = F.array_remove(boundaries, 0)
    spells = F.zip_with(
        boundaries, ends, lambda start, end: F.slice(days, start + 1, end - start)
    )
    return F.array_compact(spells)


def _merge_spells(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Recompute the spells that a product's new dates could affect; leave older ones unchanged."""

    def is_affected(days: Column) -> Column:
        gap = F.datediff("first_new_day", F.element_at(days, -1))
        return gap.isNotNull() & (gap <= MAX_DAYS_BETWEEN_SALES)

    affected_days = F.flatten(F.filter("spells", is_affected))
    unchanged_spells = F.filter("spells", lambda days: ~is_affected(days))
    spells = F.concat(unchanged_spells, _split_at_gaps(F.col("open_days")))
    return (
        stored.select("product_id", F.expr(_BITMAP_TO_DAYS_SQL).alias("days"))
        .unionByName(batch, allowMissingColumns=True)
        .groupBy("product_id")
        .agg(
            F.collect_list("days").alias("spells"),
            F.collect_set("change_date").alias("new_days"),
            F.min("change_date").alias("first_new_day"),
        )
        .withColumn("open_days", F.sort_array(F.array_union(affected_days, "new_days")))
        .select("product_id", F.explode(spells).alias("days"))
        .select(
            "*",
            F.element_at("days", 1).alias("start_date"),
            F.element_at("days", -1).alias("end_date"),
            F.size("days").cast("bigint").alias("sale_days"),
            F.expr(_DAYS_TO_BITMAP_SQL).alias("day_bits"),
        )
    )


def start_availability_spells(
    sightings: FileFeed, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain the table of availability spells, the periods in which each product is on sale.

    A late observation may extend a spell or merge two. Each spell stores its dates as a bitmap, so
    duplicate dates are counted only once. Read the table with `upserts.read_current`.
    """
    days_on_sale = filter_valid_prices(sightings.stream()).select(
        "product_id", "change_date"
    )
    return start_upsert_stream(
        days_on_sale, store, AVAILABILITY_SPELLS, _merge_spells, every
    )


def start_load_monitor(
    sightings: FileFeed, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain counts of total rows, invalid prices and late rows per 10-minute load window."""
    counts = {
        "row_count": F.lit(1),
        "unusable_rows": ~is_positive_finite("price"),
        "late_rows": is_late_arriving(),
    }

    def merge(stored: DataFrame, batch: DataFrame) -> DataFrame:
        return (
            stored.unionByName(batch)
            .groupBy("window_start", "month")
            .agg(
                *(F.sum(name).alias(name) for name in counts),
                F.min("oldest_date").alias("oldest_date"),
                F.max("newest_date").alias("newest_date"),
            )
        )

    increments = sightings.stream().select(
        F.window("load_time", "10 minutes")["start"].alias("window_start"),
        F.trunc(F.col("load_time").cast("date"), "month").alias("month"),
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
        F.col("change_date").alias("oldest_date"),
        F.col("change_date").alias("newest_date"),
    )
    return start_merge_stream(increments, store, LOAD_WINDOWS, merge, every)
