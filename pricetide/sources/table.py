"""A versioned Parquet table with a declared schema, supporting appends and overwrites."""

import datetime as dt
import random
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from pricetide import filesystem
from pricetide.parameters import as_date
from pricetide.schemas import TableSpec, to_ddl
from pricetide.session import limit_listing_parallelism, get_task_slots

_VERSION_PREFIX = "edition-"
_SCHEMA_FILE = "_schema.ddl"
_PENDING_REWRITE = "pending-rewrite"
_BINARY_FILE_COLUMNS = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class WriteResult:
    """The number of rows written and the values of the affected partitions."""

    rows: int
    partitions: Sequence = ()


class Table:
    """A single table in a store.

    Data is stored as plain partitioned Parquet in ``<folder>/edition-N``. A full overwrite creates
    the next version and commits it by writing the schema file after the data, so a job that fails
    midway leaves the previous version active. Concurrent writers are not supported.

    ``mounted`` rows are part of the table but are read in place, so jobs can run on existing
    historical data without copying it. A table with mounted rows is append-only.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        spec: TableSpec,
        mounted: DataFrame | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.spec = spec
        self._mounted = mounted

    def location(self) -> str | None:
        """Return the latest committed version's path, or None. Completes any pending rewrite."""
        for version in sorted(self._edition_numbers(), reverse=True):
            if filesystem.exists(
                self.spark, f"{self._edition(version)}/{_SCHEMA_FILE}"
            ):
                self._finish_rewrite(self._edition(version))
                return self._edition(version)
        return None

    def exists(self) -> bool:
        return self._mounted is not None or self.location() is not None

    def create(self) -> str:
        """Create an empty table if it does not exist, and return its location."""
        return self.location() or self._publish(self._next_edition())

    def read(
        self, partitions: Sequence | None = None, lineage: bool = False
    ) -> DataFrame:
        """Read a snapshot of the table, optionally including the lineage columns.

        Unlike a filter, passing ``partitions`` avoids listing the files of other partitions.
        """
        sources = []
        if self._mounted is not None:
            sources.append(self._with_lineage(self._mounted))
        if location := self.location():
            sources.append(self._scan(location, partitions))
        if not sources:
            raise FileNotFoundError(
                f"table {self.spec.name} does not exist in {self.folder}"
            )
        columns = self.spec.stored_columns if lineage else self.spec.visible_columns
        df = reduce(
            DataFrame.unionByName, (source.select(*columns) for source in sources)
        )
        if partitions is None:
            return df
        # Use strings, because a mistyped date before the year 1000 fails as a Python date literal.
        return df.filter(F.col(self.spec.partition_by).isin(*map(str, partitions)))

    def partition_names(self) -> list[str]:
        """Return the partition values of the written data, parsed from directory names."""
        location = self.location()
        return (
            self._names_after(f"{self.spec.partition_by}=", location)
            if location
            else []
        )

    def days(self) -> list[dt.date]:
        """Return the table's partition dates in ascending order."""
        days = set(map(as_date, self.partition_names()))
        if self._mounted is not None:
            mounted_days = self._mounted.select(self.spec.partition_by).distinct()
            days.update(day for (day,) in mounted_days.collect())
        return sorted(days)

    def append(self, rows: DataFrame) -> WriteResult:
        """Append rows, matching columns by name. Empty input writes no data files."""
        location = self.create()
        if self.spec.partition_by is None and rows.isEmpty():
            return WriteResult(rows=0)
        writer, metrics = self._writer(rows)
        writer.mode("append").parquet(location)
        return WriteResult(**metrics.get)

    def replace(self, rows: DataFrame, keep_stamps: bool = False) -> WriteResult:
        """Atomically overwrite the table. ``rows`` may be derived from the table itself.

        ``keep_stamps`` preserves the existing audit timestamps, e.g. when restoring a backup.
        """
        self._refuse_if_mounted()
        version_dir = self._next_edition()
        writer, metrics = self._writer(rows, keep_stamps)
        writer.parquet(version_dir)
        self._publish(version_dir)
        return WriteResult(**metrics.get)

    def replace_partitions(self, rows: DataFrame, clear: Iterable = ()) -> WriteResult:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

        Partitions listed in ``clear`` are truncated even if they receive no new rows.
        """
        self._refuse_if_mounted()
        location = self.create()
        writer, metrics = self._writer(rows)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            location
        )
        result = WriteResult(**metrics.get)
        for folder in self._existing_folders(
            location, set(clear) - set(result.partitions)
        ):
            empty_df = self._scan(location, partitions=[]).drop(self.spec.partition_by)
            empty_df.write.mode("overwrite").parquet(folder)
        return result

    def rewrite_partitions(self, rows: DataFrame, partitions: Iterable) -> None:
        """Replace partitions with rows derived from them, writing the rows as is.

        The rows are staged and then committed with a single rename. If the job fails after the
        commit, the next access to the table completes the swap. As with old table versions, the
        replaced files are retained, in a ``superseded-*`` directory.
        """
        self._refuse_if_mounted()
        location = self.create()
        staging_dir = f"{self.folder}/staged-{uuid.uuid4().hex}"
        rows.write.partitionBy(self.spec.partition_by).parquet(staging_dir)
        for value in partitions:
            filesystem.make_directory(
                self.spark, f"{staging_dir}/{self.spec.partition_by}={value}"
            )
        filesystem.rename(self.spark, staging_dir, f"{self.folder}/{_PENDING_REWRITE}")
        self._finish_rewrite(location)

    def file_counts(self) -> DataFrame:
        """Return data file stats per partition: ``files``, ``size_bytes`` and ``largest_bytes``."""
        partition_col = self.spec.partition_by
        schema = f"{_BINARY_FILE_COLUMNS}, {partition_col} {self.spec.columns[partition_col]}"
        reader = self.spark.read.format("binaryFile").schema(schema)
        with limit_listing_parallelism(self.spark):
            files = reader.load(filesystem.literal_path(self.create()))
        return (
            files.coalesce(get_task_slots(self.spark))
            .groupBy(partition_col)
            .agg(
                F.count("*").alias("files"),
                F.sum("length").alias("size_bytes"),
                F.max("length").alias("largest_bytes"),
            )
        )

    def _finish_rewrite(self, location: str) -> None:
        spark = self.spark
        pending = f"{self.folder}/{_PENDING_REWRITE}"
        if filesystem.exists(spark, pending):
            for name in filesystem.list_directory(spark, pending):
                if name.startswith(f"{self.spec.partition_by}="):
                    if filesystem.exists(spark, f"{location}/{name}"):
                        filesystem.rename(
                            spark, f"{location}/{name}", f"{pending}/former-{name}"
                        )
                    filesystem.rename(spark, f"{pending}/{name}", f"{location}/{name}")
            filesystem.rename(
                spark, pending, f"{self.folder}/superseded-{uuid.uuid4().hex}"
            )

    def _names_after(self, prefix: str, folder: str) -> list[str]:
        names = filesystem.list_directory(self.spark, folder)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def _edition(self, version: int) -> str:
        return f"{self.folder}/{_VERSION_PREFIX}{version:06d}"

    def _edition_numbers(self) -> list[int]:
        return [
            int(version) for version in self._names_after(_VERSION_PREFIX, self.folder)
        ]

    def _next_edition(self) -> str:
        return self._edition(max(self._edition_numbers(), default=0) + 1)

    def _publish(self, version_dir: str) -> str:
        schema = to_ddl(self.spec.stored_columns)
        filesystem.write_text(self.spark, f"{version_dir}/{_SCHEMA_FILE}", schema)
        return version_dir

    def _refuse_if_mounted(self) -> None:
        if self._mounted is not None:
            raise ValueError(
                f"table {self.spec.name} has mounted rows, which cannot be replaced"
            )

    def _existing_folders(self, location: str, partitions: Iterable) -> list[str]:
        folders = {
            f"{location}/{self.spec.partition_by}={value}" for value in partitions
        }
        return [folder for folder in folders if filesystem.exists(self.spark, folder)]

    def _scan(self, location: str, partitions: Sequence | None) -> DataFrame:
        folders = (
            [location]
            if partitions is None
            else self._existing_folders(location, partitions)
        )
        schema = to_ddl(self.spec.stored_columns)
        reader = self.spark.read.schema(schema).option("basePath", location)
        with limit_listing_parallelism(self.spark):
            return reader.parquet(*map(filesystem.literal_path, folders))

    def _with_lineage(self, rows: DataFrame) -> DataFrame:
        for name, dtype in self.spec.lineage.items():
            if name not in rows.columns:
                rows = rows.withColumn(name, F.lit(None).cast(dtype))
        return rows

    def _conform(self, rows: DataFrame, keep_stamps: bool) -> DataFrame:
        if self.spec.stamp and not keep_stamps:
            utc_now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            rows = rows.withColumn(self.spec.stamp, F.lit(utc_now.isoformat()))
        typed_cols = (
            F.col(name).cast(dtype) for name, dtype in self.spec.stored_columns.items()
        )
        return self._with_lineage(rows).select(*typed_cols)

    def _distribute(self, rows: DataFrame) -> DataFrame:
        """Repartition rows to avoid small files. Rebalancing also splits oversized partitions."""
        partition_col = self.spec.partition_by
        if partition_col is None:
            return rows.hint("rebalance")
        if self.spec.bulk:
            return rows.hint("rebalance", partition_col)
        return rows.repartition(get_task_slots(self.spark), partition_col)

    def _writer(
        self, rows: DataFrame, keep_stamps: bool = False
    ) -> tuple[DataFrameWriter, Observation]:
        """Return a writer and an Observation that collects write metrics without an extra pass."""
        partition_cols = [self.spec.partition_by] if self.spec.partition_by else []
        metrics = Observation()
        partition_aggs = (
            F.collect_set(column).alias("partitions") for column in partition_cols
        )
        output_df = (
            self._distribute(self._conform(rows, keep_stamps))
            .observe(metrics, F.count("*").alias("rows"), *partition_aggs)
            .sortWithinPartitions(*partition_cols, *self.spec.sort_by)
        )
        # With the default attempt ID, Hadoop's committer would also commit any completed task
        # output that a killed job left in the table's temporary directory.
        attempt_id = random.SystemRandom().randrange(1, 2**31)
        writer = output_df.write.option(
            "mapreduce.job.application.attempt.id", attempt_id
        )
        return writer.partitionBy(*partition_cols), metrics
