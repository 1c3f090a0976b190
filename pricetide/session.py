"""Spark session configuration and shared storage for intermediate tables."""

import math
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pricetide import filesystem

# Performance settings only; they do not affect results. Capturing the Python call site of each
# column costs several JVM calls, and a streaming query would otherwise recompile the same
# generated code for every micro-batch.
SESSION_TUNING = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# A hash table of this many narrow rows uses about 100 MB; each shuffled row is about 16 bytes.
TASK_ROWS = 1_000_000
_SHUFFLED_ROW_BYTES = 16


def build_session() -> SparkSession:
    """Build the CLI's Spark session; master and resources come from ``spark-submit``."""
    return (
        SparkSession.builder.appName("pricetide")
        .config(map=SESSION_TUNING)
        .getOrCreate()
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings inside a ``with`` block and restore the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the application can run concurrently."""
    return spark.sparkContext.defaultParallelism


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit file listing to one task per slot instead of Spark's default of one per path."""
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return settings(spark, {config_key: str(get_task_slots(spark))})


def size_tasks_by_rows(df: DataFrame) -> AbstractContextManager[None]:
    """Cap tasks at about `TASK_ROWS` rows when scanning and shuffling a few numeric columns.

    Spark sizes tasks by compressed bytes and uses a fixed number of shuffle partitions. For
    high-cardinality aggregations, task count rather than task size should grow with the row count.
    """
    spark = df.sparkSession
    num_tasks = math.ceil(df.count() / TASK_ROWS)
    if num_tasks <= 1:
        return nullcontext()
    overrides = {
        config_key: str(
            max(num_tasks, int(spark.conf.get(config_key) or get_task_slots(spark)))
        )
        for config_key in (
            "spark.sql.files.minPartitionNum",
            "spark.sql.shuffle.partitions",
        )
    }
    overrides["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = str(
        TASK_ROWS * _SHUFFLED_ROW_BYTES
    )
    return settings(spark, overrides)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pricetide-"))
    return sc.getCheckpointDir()


def create_work_folder(spark: SparkSession, label: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    work_dir = f"{_get_checkpoint_dir(spark)}/pricetide-{label}-{uuid.uuid4().hex}"
    filesystem.make_temp_directory(spark, work_dir)
    return work_dir


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to shared storage as Parquet and read it back.

    This truncates lineage and tolerates executor loss. Unlike a checkpoint, it also gives the
    planner accurate size statistics, so a later join broadcasts the table only if it is small.
    """
    spark = df.sparkSession
    path = f"{create_work_folder(spark, label)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(filesystem.literal_path(path))


def materialize_and_count(
    df: DataFrame, label: str, condition: Column
) -> tuple[DataFrame, int]:
    """Run `materialize` and count matching rows in the same pass, for loop termination checks."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, F.count_if(condition).alias("rows")), label
    )
    return materialized_df, observation.get["rows"]
