"""Alerts for incoming prices that deviate sharply from the product's latest stored price."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricetide import filesystem
from pricetide.functions.measures import round_float
from pricetide.operators import cleaning, daily
from pricetide.schemas import to_ddl
from pricetide.session import materialize
from pricetide.sources.feed import FileFeed
from pricetide.sources.store import Store
from pricetide.streaming import runner

_ALERT_TABLE = "price_alert"
_ALERT_COLUMNS = {
    "row_id": "bigint",
    "product_id": "bigint",
    "change_date": "date",
    "price": "double",
    "reference_date": "date",
    "reference_price": "double",
    "price_ratio": "double",
}


def get_latest_prices(prices: DataFrame) -> DataFrame:
    """Return each product's latest date with a valid price, and its pooled price on that date."""
    return (
        daily.pooled_prices(prices)
        .groupBy("product_id")
        .agg(
            F.max("date").alias("reference_date"),
            F.max_by("price", "date").alias("reference_price"),
        )
    )


def start_price_alerts(
    deliveries: FileFeed,
    store: Store,
    min_ratio: float = 0.8,
    max_ratio: float = 1.25,
    every: str | None = None,
) -> StreamingQuery:
    """Append an alert for each newer price whose ratio to the latest stored one is out of bounds.

    Reference prices are aggregated once at startup rather than per micro-batch. Spark's file sink
    commits each batch exactly once, so a restart does not duplicate alerts.
    """
    reference_prices = materialize(
        get_latest_prices(store.prices.read()), "last-prices"
    )
    alerts = (
        daily.filter_valid_prices(
            cleaning.clean_prices(deliveries.stream(), keep=["row_id"])
        )
        .join(reference_prices, "product_id")
        .filter(F.col("change_date") > F.col("reference_date"))
        .withColumn("price_ratio", F.col("price") / F.col("reference_price"))
        .filter(~round_float(F.col("price_ratio")).between(min_ratio, max_ratio))
        .select(*_ALERT_COLUMNS)
    )
    writer = alerts.writeStream.format("parquet").option(
        "path", f"{store.root}/{_ALERT_TABLE}"
    )
    return runner.start(writer, store, _ALERT_TABLE, every)


def read_alerts(store: Store) -> DataFrame:
    """Read all alerts committed so far."""
    folder = filesystem.literal_path(f"{store.root}/{_ALERT_TABLE}")
    return store.spark.read.schema(to_ddl(_ALERT_COLUMNS)).parquet(folder)
