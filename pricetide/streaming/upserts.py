"""Merge-on-read streaming upserts, where each batch writes only the affected products."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricetide.operators.joins import NUMERIC_ROW_BYTES, with_join_hint
from pricetide.schemas import TableSpec
from pricetide.sources.store import Store
from pricetide.sources.table import Table
from pricetide.streaming.runner import MergeFunction, start

# Compact the table, dropping superseded rows, once it holds this many batches.
COMPACT_AFTER_BATCHES = 32


def read_current(store: Store, spec: TableSpec) -> DataFrame:
    """Return each product's rows from the latest batch that wrote that product."""
    return _get_latest_records(store.derived(spec).read())


def start_upsert_stream(
    stream: DataFrame,
    store: Store,
    spec: TableSpec,
    merge: MergeFunction,
    every: str | None,
) -> StreamingQuery:
    """Start a stateless stream that applies `upsert_batch` to a table partitioned by ``batch``."""
    table = store.derived(spec)
    table.create()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(table, batch, batch_id, merge)

    return start(
        stream.writeStream.foreachBatch(process_batch), store, spec.name, every
    )


def upsert_batch(
    table: Table, batch: DataFrame, batch_id: int, merge: MergeFunction
) -> None:
    """Write ``merge(current rows, batch)`` for the batch's products to the batch's own partition.

    Only prior batches are read, so a retry is idempotent: it rewrites the same rows.
    """
    prior_ids = [
        stored_id
        for stored_id in map(int, table.partition_names())
        if stored_id < batch_id
    ]
    if len(prior_ids) >= COMPACT_AFTER_BATCHES:
        table.replace(
            _get_latest_records(table.read(prior_ids)).withColumn(
                "batch", F.lit(max(prior_ids))
            )
        )
    stored = table.read(prior_ids)
    if prior_ids:
        key = F.col("product_id")
        batch_keys = batch.select("product_id").distinct()
        min_key, max_key, num_keys = batch_keys.agg(
            F.min(key), F.max(key), F.count("*")
        ).first()
        stored = stored.filter(key.between(F.lit(min_key), F.lit(max_key))).join(
            with_join_hint(batch_keys, num_keys * NUMERIC_ROW_BYTES),
            "product_id",
            "left_semi",
        )
    table.replace_partitions(
        merge(_get_latest_records(stored), batch).withColumn("batch", F.lit(batch_id))
    )


def _get_latest_records(df: DataFrame) -> DataFrame:
    batch_rank = F.rank().over(
        Window.partitionBy("product_id").orderBy(F.desc("batch"))
    )
    return (
        df.withColumn("age", batch_rank).filter(F.col("age") == 1).drop("age", "batch")
    )
