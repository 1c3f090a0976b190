"""File feed source: a directory that receives Parquet files with a declared schema."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricetide import filesystem
from pricetide.session import create_work_folder

# Cap the file size so that a large batch has enough files to keep all tasks busy.
_MAX_ROWS_PER_FILE = 500_000


def _stream_options(files_per_batch: int | None) -> dict[str, str]:
    """Build file stream options, overriding the default that skips files over a week old."""
    options = {"maxFileAge": "36500d"}
    if files_per_batch:
        options["maxFilesPerTrigger"] = str(files_per_batch)
    return options


@dataclass(frozen=True)
class FileFeed:
    spark: SparkSession
    folder: str
    schema: StructType | str
    files_per_batch: int | None = None

    def stream(self) -> DataFrame:
        """Stream the rows of all files, adding the source file path as ``arrived_in``."""
        reader = self.spark.readStream.schema(self.schema)
        df = reader.options(**_stream_options(self.files_per_batch)).parquet(
            filesystem.literal_path(self.folder)
        )
        return df.withColumn("arrived_in", F.col("_metadata.file_path"))


def replay_table(df: DataFrame, batches: int = 3) -> FileFeed:
    """Create a temporary feed that replays a table in micro-batches, e.g. for a backfill."""
    spark = df.sparkSession
    folder = f"{create_work_folder(spark, 'feed')}/files"
    rows_per_file = min(math.ceil(df.count() / batches), _MAX_ROWS_PER_FILE)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
    num_files = sum(
        name.endswith(".parquet") for name in filesystem.list_directory(spark, folder)
    )
    return FileFeed(spark, folder, df.schema, math.ceil(num_files / batches))
