"""Restore an archived bucket (a table with one row per object) to a directory of files."""

import dataclasses
import re
from collections.abc import Iterator
from functools import cache, reduce

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.sources.bucket import Bucket
from pricetide.sources.layout import KeyFilter
from pricetide.sources.objects import to_arrow_uri

# Sequences that are valid in an object key but not in a relative path: "." and ".." segments, a
# leading, repeated or trailing slash, and a null byte. They are percent-encoded in this order.
_ESCAPES = (
    ("%", "%25"),
    (r"(?<![^/])\.(?=\.?(?![^/]))", "%2E"),
    (r"(?<![^/])/|/(?![\s\S])", "%2F"),
    (r"\x00", "%00"),
)


class _RestoredBucket(Bucket):
    def _list(self, key_filter: KeyFilter) -> DataFrame:
        # Append a placeholder so the end of a prefix is not escaped as the end of a key.
        placeholder = "" if key_filter.exact else "x"
        path = reduce(
            lambda text, escape: re.sub(*escape, text),
            _ESCAPES,
            key_filter.prefix + placeholder,
        )
        path_filter = dataclasses.replace(
            key_filter, prefix=path.removesuffix(placeholder)
        )
        decoded_key = F.url_decode(F.replace("object_key", F.lit("+"), F.lit("%2B")))
        return super()._list(path_filter).withColumn("object_key", decoded_key)

    def _locate(self, blocks: DataFrame) -> DataFrame:
        return blocks.withColumn("path", _key_to_path(F.col("source_file")))


def _key_to_path(key: Column) -> Column:
    return reduce(lambda text, escape: F.regexp_replace(text, *escape), _ESCAPES, key)


def restore_bucket(objects: DataFrame, output_dir: str) -> Bucket:
    """Write each object (``object_key``, ``content``) to a file under ``output_dir``.

    Writes run on executors and are idempotent: a retry writes the same bytes to the same paths.
    """
    uri = to_arrow_uri(objects.sparkSession, output_dir)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        make_directory = cache(fs.create_dir)
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                make_directory(f"{root}/{path}".rpartition("/")[0])
                with fs.open_output_stream(
                    f"{root}/{path}", compression=None
                ) as stream:
                    stream.write(content.as_buffer())
            yield batch.drop_columns("content")

    files = objects.select(_key_to_path(F.col("object_key")).alias("path"), "content")
    files.mapInArrow(write_files, "path string").write.format("noop").mode(
        "append"
    ).save()
    return _RestoredBucket(objects.sparkSession, output_dir)
