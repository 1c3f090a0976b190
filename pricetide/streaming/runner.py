"""Helpers to start streams that write to a store and merge micro-batches into its tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pricetide import filesystem
from pricetide.schemas import TableSpec, to_ddl
from pricetide.session import settings
from pricetide.sources.store import Store
from pricetide.sources.table import Table

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def start(
    writer: DataStreamWriter, store: Store, name: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query, resuming from its checkpoint.

    ``interval`` sets a processing-time trigger, such as ``"5 minutes"``. Without it, the query
    processes all available input and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).start(
        checkpointLocation=store.checkpoint_folder(name)
    )


def start_merge_stream(
    stream: DataFrame,
    store: Store,
    spec: TableSpec,
    merge: MergeFunction,
    interval: str | None,
) -> StreamingQuery:
    """Start a stateless stream that updates a derived table using `merge_batch`."""
    table = store.derived(spec)
    table.create()
    staging_dir = f"{store.checkpoint_folder(spec.name)}/staging"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        merge_batch(table, staging_dir, batch, batch_id, merge)

    return start(
        stream.writeStream.foreachBatch(process_batch), store, spec.name, interval
    )


def merge_batch(
    table: Table,
    staging_dir: str,
    batch: DataFrame,
    batch_id: int,
    merge: MergeFunction,
) -> None:
    """Overwrite the affected partitions with ``merge(existing rows, batch)``, exactly once.

    Before the table is modified, the existing rows are projected to the batch's columns and staged
    with a marker file for the batch ID. A retry that finds the marker merges against that snapshot
    again, which also recovers from a partial commit. The merged rows are written only once.
    """
    spark = table.spark
    partition_col = table.spec.partition_by

    def read_staged() -> DataFrame:
        reader = spark.read.schema(to_ddl(table.spec.columns))
        return reader.parquet(filesystem.literal_path(staging_dir))

    if filesystem.exists(spark, f"{staging_dir}/_batch-{batch_id}"):
        # Legacy marker: an older release stopped during this batch after staging merged rows.
        table.replace_partitions(read_staged())
        return

    marker_path = f"{staging_dir}/_before-batch-{batch_id}"
    if not filesystem.exists(spark, marker_path):
        stored = table.read(_get_partitions_to_stage(table, batch))
        stored.select(*batch.columns).write.mode("overwrite").parquet(staging_dir)
        filesystem.write_text(spark, marker_path, "")
    merged = merge(read_staged().select(*batch.columns), batch)
    # Reject null partition values, because later batches could not read that partition back.
    non_null_value = F.coalesce(
        partition_col,
        F.raise_error(f"a row for {table.spec.name} has no {partition_col}"),
    )
    # Each staged file holds a full task's output, so avoid packing several into one task.
    split_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    with settings(spark, {"spark.sql.files.openCostInBytes": split_bytes}):
        table.replace_partitions(merged.withColumn(partition_col, non_null_value))


def _get_partitions_to_stage(table: Table, batch: DataFrame) -> list:
    """Return the batch's partition values, or skip the scan and return [] if the table is empty."""
    if not table.partition_names():
        return []
    return [
        value for (value,) in batch.select(table.spec.partition_by).distinct().collect()
    ]
