"""The landing bucket for supplier files: a directory that every executor can read."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide import filesystem
from pricetide.session import materialize, get_task_slots
from pricetide.sources import csv_cells, objects
from pricetide.sources.layout import KeyFilter

# Estimated cost of opening a file, in bytes, and the target input size per task (1 to 64 MB).
_HEAD_BYTES = 2**14
_MIN_TASK_BYTES = 2**20
_MAX_TASK_BYTES = 64 * 2**20


@dataclass(frozen=True)
class Bucket:
    """A directory of source files, each identified by its relative path, the ``object_key``.

    All files are included regardless of name. Each must be written atomically and never modified.

    Attributes:
        block_bytes: Larger files are split across tasks in blocks of about this size. Splitting
            does not affect the data read.
    """

    spark: SparkSession
    folder: str
    block_bytes: int = 16 * 2**20

    def files(self, key_filter: KeyFilter) -> "Files":
        """List the files that currently match ``key_filter``, without opening them."""
        if not filesystem.exists(self.spark, self.folder):
            raise FileNotFoundError(f"there is no bucket in {self.folder}")
        return Files(
            self,
            materialize(self._list(key_filter).filter(key_filter.condition), "listing"),
        )

    def read(self, blocks: DataFrame, boundary: bytes) -> DataFrame:
        """Read ``content`` for each ``source_file`` and ``block``; see `objects.read_blocks`."""
        return objects.read_blocks(
            self._locate(blocks), self.folder, self.block_bytes, boundary
        )

    def _list(self, key_filter: KeyFilter) -> DataFrame:
        listing = objects.list_files(
            self.spark, self.folder, key_filter.prefix, key_filter.exact
        )
        return listing.withColumnRenamed("path", "object_key")

    def _locate(self, blocks: DataFrame) -> DataFrame:
        return blocks.withColumn("path", F.col("source_file"))


@dataclass(frozen=True)
class Files:
    """A subset of a bucket's files. Reads open only the listed files.

    Attributes:
        listing: ``object_key``, ``size_bytes`` and ``last_modified`` of each file.
    """

    bucket: Bucket
    listing: DataFrame

    def exist(self) -> bool:
        return not self.listing.isEmpty()

    def cells(self, columns: Sequence[str]) -> DataFrame:
        """Parse the files into string columns; see `csv_cells.read_cells`."""
        return csv_cells.read_cells(self.pieces(), columns)

    def pieces(self, as_records: bool = True) -> DataFrame:
        """Read the files as binary chunks, in the format described in `csv_cells`.

        If ``as_records`` is false, large files may be split at any character boundary, which
        suits files that are not necessarily CSV.
        """
        size = F.col("size_bytes")
        block_bytes = self.bucket.block_bytes
        is_large = size > block_bytes
        read_cost = size + _HEAD_BYTES
        small_bytes, large_bytes = self.listing.agg(
            F.sum(F.when(~is_large, read_cost)), F.sum(F.when(is_large, read_cost))
        ).first()
        boundary = objects.LINE_END if as_records else objects.CHARACTER_END
        small_files = self._read(
            self.listing.filter(~is_large), small_bytes or 0, boundary
        )
        chunks = csv_cells.files_to_chunks(small_files.drop("block"))
        if large_bytes:
            blocks = self._read(self.listing.filter(is_large), large_bytes, boundary)
            chunks = chunks.unionByName(csv_cells.blocks_to_chunks(blocks, as_records))
        return chunks

    def _read(self, files: DataFrame, total_bytes: int, boundary: bytes) -> DataFrame:
        """Repartition the block IDs across tasks, which then read the block contents."""
        parallelism = min(
            get_task_slots(self.bucket.spark), total_bytes // _MIN_TASK_BYTES + 1
        )
        num_tasks = max(parallelism, math.ceil(total_bytes / _MAX_TASK_BYTES))
        last_block = F.expr(
            f"greatest(size_bytes - 1, 0) DIV {self.bucket.block_bytes:d}"
        )
        blocks = files.select(
            F.col("object_key").alias("source_file"),
            F.explode(F.sequence(F.lit(0), last_block)).alias("block"),
        )
        return self.bucket.read(
            blocks.repartition(num_tasks, "source_file", "block"), boundary
        )
