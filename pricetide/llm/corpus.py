"""Read corpus tables, locate the tokenizer and assign documents to evaluation folds."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide import filesystem

TOKENIZER_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(filesystem.literal_path(f"{data_dir}/{name}.parquet"))


def tokenizer_path(name: str = TOKENIZER_FILE, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def in_fold(fold: int, folds: int) -> Column:
    """Check fold membership by hashing ``doc_id``, so assignments are stable as the corpus grows."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold
