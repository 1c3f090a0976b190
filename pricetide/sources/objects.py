"""List and read a directory's files on executors, regardless of file name or size.

Spark's file sources skip empty files and names that start with ``_`` or ``.``, and hold the whole
listing on the driver. Here, tasks access the directory through PyArrow instead and only fetch raw
bytes; all parsing is left to Spark. The task functions are closures so that executors do not need
this package installed.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide import filesystem
from pricetide.session import get_task_slots

# Safe block boundaries: a line end, or a character boundary in both UTF-8 and GB18030.
LINE_END = rb"\n"
CHARACTER_END = rb"[\x00-\x2f]|[\x00-\x7f]{2}"

_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "size_bytes": pa.int64(), "micros": pa.int64()}
)
_ROWS_PER_BATCH = 10_000
_BYTES_PER_BATCH = 8 * 2**20
_LOOK_AHEAD_BYTES = 2**16


def to_arrow_uri(spark: SparkSession, folder: str) -> str:
    return filesystem.to_uri(spark, folder).replace("s3a://", "s3://", 1).rstrip("/")


def list_files(
    spark: SparkSession, folder: str, prefix: str, exact: bool = False
) -> DataFrame:
    """List the relative ``path``, ``size_bytes`` and ``last_modified`` of files matching a prefix.

    Only the prefix's own directory is listed; matching subdirectories are distributed across tasks.
    With ``exact``, the prefix is looked up as a single file path and no directory is listed.
    """
    uri = to_arrow_uri(spark, folder)
    schema = _LISTING_SCHEMA
    batch_rows = _ROWS_PER_BATCH

    def to_batches(infos: list, root: str) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(infos), batch_rows):
            chunk = infos[start : start + batch_rows]
            paths = [info.path[len(root) + 1 :] for info in chunk]
            micros = [(info.mtime_ns or 0) // 1000 for info in chunk]
            yield pa.record_batch(
                [paths, [info.size for info in chunk], micros], schema=schema
            )

    def list_top_level(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        full_prefix = f"{root}/{prefix}"
        selector = FileSelector(full_prefix.rpartition("/")[0], allow_not_found=True)
        types = [FileType.File] if exact else [FileType.File, FileType.Directory]
        infos = fs.get_file_info([full_prefix] if exact else selector)
        return to_batches(
            [i for i in infos if i.type in types and i.path.startswith(full_prefix)],
            root,
        )

    def expand_dirs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            yield batch.filter(batch["size_bytes"].is_valid())
            for path in batch["path"].filter(batch["size_bytes"].is_null()).to_pylist():
                infos = fs.get_file_info(FileSelector(f"{root}/{path}", recursive=True))
                yield from to_batches([info for info in infos if info.is_file], root)

    ddl = "path string, size_bytes bigint, micros bigint"
    entries = spark.range(1, numPartitions=1).mapInArrow(list_top_level, ddl)
    if not exact:
        subdir = F.when(F.isnull("size_bytes"), F.col("path"))
        entries = entries.repartition(get_task_slots(spark), subdir).mapInArrow(
            expand_dirs, ddl
        )
    return entries.select(
        "path", "size_bytes", F.timestamp_micros("micros").alias("last_modified")
    )


def read_blocks(
    blocks: DataFrame, folder: str, block_bytes: int, boundary: bytes
) -> DataFrame:
    """Read file blocks, mapping ``(source_file, path, block)`` to ``(source_file, block, content)``.

    Block 0 starts at byte 0; block ``n`` starts after the first ``boundary`` match at or beyond
    byte ``n * block_bytes``. Each block ends where the next one starts, so the blocks cover every
    byte exactly once. Some may be empty.
    """
    uri = to_arrow_uri(blocks.sparkSession, folder)
    look_ahead = _LOOK_AHEAD_BYTES
    batch_bytes = _BYTES_PER_BATCH

    def find_start(file: pa.NativeFile, block: int) -> int:
        for offset in range(
            block * block_bytes, file.size() if block else 0, look_ahead
        ):
            if match := re.search(boundary, file.read_at(look_ahead, offset)):
                return offset + match.end()
        return file.size() if block else 0

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        rows, buffered_bytes = [], 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            with fs.open_input_file(f"{root}/{row.pop('path')}") as file:
                start, end = find_start(file, row["block"]), find_start(
                    file, row["block"] + 1
                )
                rows.append(row | {"content": file.read_at(end - start, start)})
            buffered_bytes += end - start
            if buffered_bytes >= batch_bytes:
                yield pa.RecordBatch.from_pylist(rows)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    input_df = blocks.select("source_file", "path", F.col("block").cast("bigint"))
    return input_df.mapInArrow(
        read_partition, "source_file string, block bigint, content binary"
    )
