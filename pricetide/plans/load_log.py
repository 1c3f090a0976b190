"""Append each delivered file to the price table exactly once.

Rows cannot be deduplicated, because repeated observations are valid, and partitions cannot be
overwritten, because one day spans many files. Instead, a load log marks a file as started before
its rows are written and as loaded afterwards. If a run fails in between, the next run marks the
file as resumed and appends only its missing records. A file's latest log entry is its state.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide import filesystem
from pricetide.operators.joins import with_join_hint, estimate_text_key_bytes
from pricetide.schemas import PRICES, TableSpec
from pricetide.sources.store import Store
from pricetide.sources.table import Table

STARTED = "started"
RESUMED = "resumed"
LOADED = "loaded"
RETRACTED = "retracted"

# Every load adds files to the log. At this threshold, it is compacted to one entry per source file.
COMPACT_AFTER_FILES = 64

LOAD_LOG = TableSpec(
    name="load_log",
    columns={"object_key": "string", "run_id": "string", "state": "string"},
    stamp="log_time",
    lineage={"size_bytes": "bigint", "last_modified": "timestamp"},
    partition_by="state",
    sort_by=("run_id", "object_key"),
)


def load_new_files(
    store: Store, files: DataFrame, read_rows: Callable[[DataFrame], DataFrame]
) -> int:
    """Append rows from the ``files`` that are not loaded yet. Returns the appended row count.

    Args:
        files: One row per source file: ``object_key``, plus size and modification time if known.
        read_rows: Returns the typed price rows for a subset of ``files``, with lineage columns.
    """
    log_table = store.derived(LOAD_LOG)
    state = F.col("state")
    run_id = uuid.uuid4().hex
    store.prices.create()
    claim_result = log_table.append(
        files.join(_read_file_states(log_table), "object_key", "left")
        .filter(~state.eqNullSafe(LOADED))
        .withColumn("state", F.when(state.isNull(), STARTED).otherwise(RESUMED))
        .withColumn("run_id", F.lit(run_id))
    )
    if not claim_result.rows:
        return 0

    claimed_df = log_table.read(lineage=True).filter(
        (F.col("run_id") == run_id) & (state != LOADED)
    )
    incoming_df = read_rows(claimed_df)
    if RESUMED in claim_result.partitions:
        existing_df = filter_rows_by_files(
            claimed_df.filter(state == RESUMED), store.prices.read(lineage=True)
        )
        incoming_df = incoming_df.join(existing_df, list(PRICES.lineage), "left_anti")
    appended_count = store.prices.append(incoming_df).rows
    log_table.append(claimed_df.withColumn("state", F.lit(LOADED)))
    return appended_count


def get_loaded_files(store: Store) -> DataFrame:
    """Return the ``object_key`` of every file that is fully loaded into the price table."""
    return (
        _read_file_states(store.derived(LOAD_LOG))
        .filter(F.col("state") == LOADED)
        .select("object_key")
    )


def mark_files_unloaded(store: Store, keys: Sequence[str]) -> None:
    """Mark the given loaded files as retracted so that later imports can reload them."""
    loaded_df = get_loaded_files(store).filter(F.col("object_key").isin(*keys))
    log_columns = {"run_id": F.lit(uuid.uuid4().hex), "state": F.lit(RETRACTED)}
    store.derived(LOAD_LOG).append(loaded_df.withColumns(log_columns))


def _read_file_states(log_table: Table) -> DataFrame:
    """Return the latest ``state`` per ``object_key``, compacting the log first if needed."""
    log_files = filesystem.list_directory(
        log_table.spark, f"{log_table.create()}/state={STARTED}"
    )
    if len(log_files) >= COMPACT_AFTER_FILES:
        entries_by_key = log_table.read(lineage=True).groupBy("object_key")
        latest_df = entries_by_key.agg(
            F.max_by(F.struct("*"), "log_time").alias("entry")
        )
        log_table.replace(latest_df.select("entry.*"), keep_stamps=True)
    return (
        log_table.read()
        .groupBy("object_key")
        .agg(F.max_by("state", "log_time").alias("state"))
    )


def filter_rows_by_files(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the rows whose ``source_file`` is in ``files``. A key range filter prunes the scan."""
    join_key = F.col("source_file")
    keys_df = files.select(F.col("object_key").alias("source_file"))
    min_key, max_key, size_bytes = keys_df.agg(
        F.min(join_key), F.max(join_key), estimate_text_key_bytes("source_file")
    ).first()
    in_range_df = rows.filter(join_key.between(F.lit(min_key), F.lit(max_key)))
    return in_range_df.join(
        with_join_hint(keys_df, size_bytes), "source_file", "left_semi"
    )
