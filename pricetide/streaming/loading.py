"""Streams that ingest incoming prices into the store and refresh its indices.

Neither uses a watermark, because late data is always accepted. The load log makes ingestion
idempotent, so a retried batch writes no duplicates.
"""

import datetime as dt
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricetide import filesystem
from pricetide.functions.dates import to_date
from pricetide.parameters import DateLike, as_date
from pricetide.plans import computation, imports
from pricetide.session import materialize
from pricetide.sources import layout
from pricetide.sources.bucket import Bucket, Files
from pricetide.sources.feed import FileFeed
from pricetide.sources.store import Store
from pricetide.streaming import runner

_ARRIVALS_SCHEMA = "object_key string, size_bytes bigint, last_modified timestamp"


def start_price_import(
    bucket: Bucket,
    store: Store,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest each new price file in the bucket, regardless of its name, encoding or header.

    New files are recorded in an arrivals feed, which serves as the stream's source. Each batch
    opens only its own files, and large files are still read in parallel.
    """

    def load_batch(batch: DataFrame, _batch_id: int) -> None:
        imports.import_price_files(Files(bucket, batch), store)

    def start_ingestion() -> StreamingQuery:
        checkpoint_dir = store.checkpoint_folder("price_arrivals")
        arrivals = _enqueue_new_files(
            bucket, f"{checkpoint_dir}/feed", files_per_batch
        ).stream()
        return runner.start(
            arrivals.writeStream.foreachBatch(load_batch), store, "price_arrivals", None
        )

    store.prices.create()
    if every is None:
        return start_ingestion()
    ticks = (
        store.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    poller = ticks.writeStream.foreachBatch(
        lambda _tick, _id: start_ingestion().awaitTermination()
    )
    return runner.start(poller, store, "bucket_watch", every)


def _enqueue_new_files(
    bucket: Bucket, folder: str, files_per_batch: int | None
) -> FileFeed:
    """Append unseen price files to the arrivals feed; each feed file lists one batch."""
    spark = bucket.spark
    new_files = bucket.files(layout.price_files()).listing
    if filesystem.exists(spark, folder):
        seen_files = spark.read.schema(_ARRIVALS_SCHEMA).parquet(
            filesystem.literal_path(folder)
        )
        new_files = materialize(
            new_files.join(seen_files, "object_key", "left_anti"), "arrivals"
        )
    if not (filesystem.exists(spark, folder) and new_files.isEmpty()):
        new_files.write.mode("append").option(
            "maxRecordsPerFile", files_per_batch or 0
        ).parquet(folder)
    return FileFeed(spark, folder, _ARRIVALS_SCHEMA, 1 if files_per_batch else None)


def start_index_refresh(
    deliveries: FileFeed, store: Store, base_date: DateLike, every: str | None = None
) -> StreamingQuery:
    """Ingest raw price records into the store and recompute the indices for the affected dates.

    Rows with the same ``file_key`` may span several batches, so loads are deduplicated by feed
    file instead. The dates come from the batch rather than from the appended rows, so a retry
    recomputes them even if their prices are already stored.

    Every batch needs the base date's prices. The store's initial prices have no source file, so no
    import or retraction can change them, and they are read from the history only once per run.
    """
    base = as_date(base_date)
    is_initial = F.col("change_date").eqNullSafe(base) & F.col("source_file").isNull()

    @cache
    def get_initial_prices() -> DataFrame:
        df = store.prices.read([base], lineage=True).filter(is_initial)
        initial_prices = df.select("change_date", "product_id", "category_id", "price")
        return materialize(initial_prices, "base-prices")

    def refresh(batch: DataFrame, _batch_id: int) -> None:
        files, days = _get_batch_files_and_days(batch)
        imports.append_delivery(store, batch, files=files)
        days = [day for day in days if day >= base]
        computation.refresh_days(
            store, days, base, counted=~is_initial, at_hand=get_initial_prices()
        )

    stream = (
        deliveries.stream()
        .withColumn("file_key", F.col("arrived_in"))
        .drop("arrived_in")
    )
    return runner.start(
        stream.writeStream.foreachBatch(refresh), store, "index_refresh", every
    )


def _get_batch_files_and_days(batch: DataFrame) -> tuple[DataFrame, list[dt.date]]:
    """Collect a batch's distinct file keys (as ``object_key``) and dates in a single pass."""
    file_dates = batch.select("file_key", "change_date").distinct()
    day = to_date(F.col("change_date"))
    keys, days = file_dates.agg(F.collect_set("file_key"), F.collect_set(day)).first()
    files = pa.table({"object_key": pa.array(keys, pa.string())})
    return batch.sparkSession.createDataFrame(files), days
