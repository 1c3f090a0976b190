"""Convert raw documents to training tokens: filter, deduplicate, mix sources and tokenize.

Each stage is a function of ``(spark, docs, sf_dir)``. All but the last preserve the ``documents``
schema. `run` materializes each intermediate result to shared storage before the next stage reads
it, so losing an executor requires recomputing at most part of one stage.

Every stage processes text without truncation and returns empty output for empty input. Null text
is treated as empty, a null source is treated as a separate source, and rows with a null ID are
never matched as near-duplicates. Ties are broken by the lowest ``doc_id``. Filters keep or drop all
copies of a duplicate row together, while source mixing samples each copy independently. Extra
columns, regardless of name, pass through all stages but the last.

Usage: ``spark-submit corpus_pipeline.py DATASET_FOLDER OUTPUT_FOLDER``
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm import line_dedup, mixing, queries, simhash, toxicity
from pricetide.llm.corpus import read_table
from pricetide.session import build_session, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the dataset's labels.

    All documents are kept if there are no usable labels.
    """
    return toxicity.drop_toxic(docs, queries.toxicity_model(docs, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate three-line windows, keeping the first occurrence of each.

    Documents emptied by deduplication are dropped, and ``n_chars`` is recomputed.
    """
    return line_dedup.deduplicate_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each SimHash cluster; null and blank texts form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources by downsampling large ones and possibly upsampling small ones."""
    return mixing.resample(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece IDs and verify by decoding; null text yields null IDs."""
    return queries.encode_and_verify(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the dataset's ``documents`` table and return the encoded rows."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, last_stage) = STAGES
    for name, stage in intermediate_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return last_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "dataset", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded rows")
    folders = parser.parse_args()
    run(build_session(), folders.dataset).write.parquet(folders.output)
