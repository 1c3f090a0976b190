"""Queries that run each corpus operator on a full dataset table with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm import (
    language,
    line_dedup,
    mixing,
    neighbours,
    piece_coding,
    simhash,
    toxicity,
)
from pricetide.llm.corpus import in_fold, read_table, tokenizer_path
from pricetide.llm.token_counts import count_tokens
from pricetide.llm.vocabulary import load_vocabulary

CONTEXT_TOKENS = 4096
QUERY_EVERY = 100

_TOXICITY_TEST_FOLD = {"fold": 2, "folds": 4}
_LANGUAGE_TEST_FOLD = {"fold": 0, "folds": 5}


def toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel | None:
    """Fit a toxicity model on ``docs`` and the dataset's labels, holding out one of four folds."""
    labels_df = read_table(docs.sparkSession, data_dir, "labels")
    return toxicity.fit_toxicity(
        docs, labels_df.filter(~in_fold(**_TOXICITY_TEST_FOLD))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it was held out of training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity.score_toxicity(docs, toxicity_model(docs, data_dir)).select(
        "doc_id",
        in_fold(**_TOXICITY_TEST_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours, excluding self, of each ``vec_id`` divisible by 100."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors_df, vectors_df.filter(F.col("vec_id") % QUERY_EVERY == 0)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line windows, keeping the first, and report removal counts per document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs).select(
        "doc_id",
        "text",
        "n_lines",
        "removed_lines",
        F.size("removed_spans").alias("n_spans"),
    )


DEDUPLICATED_LINES_SQL = """
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), filled AS (
    SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM lines WHERE content <> ''
), windows AS (
    SELECT doc_id, number AS first_line, lead(number, 2) OVER in_order AS last_line,
           [content, lead(content) OVER in_order, lead(content, 2) OVER in_order] AS contents
    FROM filled WINDOW in_order AS (PARTITION BY doc_id ORDER BY number)
), later AS (
    SELECT * FROM windows WHERE last_line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, first_line) > 1
), covered AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first_line, last_line)) AS number FROM later
), cuts AS (
    SELECT doc_id, count(*) AS removed_lines, count(DISTINCT span) AS n_spans
    FROM (
        SELECT doc_id, number - row_number() OVER (PARTITION BY doc_id ORDER BY number) AS span
        FROM covered
    )
    GROUP BY doc_id
), kept AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY number) AS remainder
    FROM lines ANTI JOIN covered USING (doc_id, number) GROUP BY doc_id
)
SELECT doc_id, CASE WHEN text IS NOT NULL THEN coalesce(remainder, '') END AS text,
       coalesce(len(string_split(documents.text, chr(10))), 0)::INTEGER AS n_lines,
       coalesce(removed_lines, 0)::INTEGER AS removed_lines,
       coalesce(n_spans, 0)::INTEGER AS n_spans
FROM documents LEFT JOIN kept USING (doc_id) LEFT JOIN cuts USING (doc_id)
"""


def encode_and_verify(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, token ``ids``, the token count, and the result of a round-trip check."""
    vocabulary = load_vocabulary(tokenizer_path())
    encoded_df = piece_coding.encode(
        docs.select("doc_id", "text"), vocabulary, verify=True
    )
    n_tokens = F.coalesce(F.array_size("ids"), F.lit(0)).cast("long").alias("n_tokens")
    return encoded_df.select("doc_id", "ids", n_tokens, "decodes_to_text")


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and verify that they decode to the input text."""
    return encode_and_verify(read_table(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    return simhash.near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    ).withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents to rebalance the source mixture, returning one row per sampled copy."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).drop("text")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those exceeding a 4096-token context."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer_path()).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using Bloom filters fitted on four of five folds."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(**_LANGUAGE_TEST_FOLD)
    bloom_filters = language.fit_bloom_filters(docs.filter(~is_held_out))
    return language.identify_language(
        docs.select("doc_id", "text"), bloom_filters
    ).select("doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "margin")
