"""Predict a product's category from its title.

The model is a table with one rule per title feature: its most frequent category and a confidence
weight. It is kept as a DataFrame, so neither the vocabulary nor the categories have to fit in a
single process, and prediction is a many-to-one join with no fan-out.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.functions.titles import han_bigrams, title_words
from pricetide.models.holdout import is_held_out
from pricetide.operators.catalogue import get_latest_titles
from pricetide.session import materialize

logger = logging.getLogger(__name__)

# Vote weights at full confidence. Bigrams overlap, so they weigh less and mainly cover unseen words.
# Integer sums are order-independent, so identical titles always get identical predictions.
_WORD_VOTE_WEIGHT = 1_000_000
_BIGRAM_VOTE_WEIGHT = 100_000


def _extract_features(titles: DataFrame, *keep_cols: str) -> DataFrame:
    words = title_words(F.col("title"))
    exploded = titles.select(
        *keep_cols,
        F.size(words).alias("words"),
        F.posexplode(F.concat(words, han_bigrams(F.col("title")))).alias(
            "place", "feature"
        ),
    )
    return exploded.select(
        *keep_cols, "feature", (F.col("place") < F.col("words")).alias("is_word")
    )


def _top_category(score_col: str) -> Column:
    return F.min_by("category_id", F.struct(-F.col(score_col), "category_id")).alias(
        "category_id"
    )


def learn_rules(examples: DataFrame) -> DataFrame:
    """Learn each feature's most frequent ``category_id`` and its ``votes`` from labelled titles."""
    confidence = F.max("count") / (F.sum("count") + 1)
    votes = confidence**2 * F.when(F.col("is_word"), _WORD_VOTE_WEIGHT).otherwise(
        _BIGRAM_VOTE_WEIGHT
    )
    return (
        _extract_features(examples, "category_id")
        .groupBy("feature", "is_word", "category_id")
        .count()
        .groupBy("feature", "is_word")
        .agg(_top_category("count"), F.ceil(votes).alias("votes"))
    )


def apply_rules(rules: DataFrame, titles: DataFrame) -> DataFrame:
    """Return the top-voted ``category_id`` for each product whose title matches a rule."""
    return (
        _extract_features(titles, "product_id")
        .join(rules, ["feature", "is_word"])
        .groupBy("product_id", "category_id")
        .agg(F.sum("votes").alias("votes"))
        .groupBy("product_id")
        .agg(_top_category("votes"))
    )


def classify_products(products: DataFrame) -> DataFrame:
    """Predict a category for the ``unlabelled`` products and the held-out ``test`` products.

    Titles with no known feature fall back to the most frequent category. Logs the test accuracy.
    """
    titles = materialize(get_latest_titles(products), "titles")
    is_labelled = F.isnotnull("category_id")
    is_training = is_labelled & ~is_held_out()
    train_df = titles.filter(is_training)
    inference_df = titles.filter(~is_training)
    rule_predictions = apply_rules(
        materialize(learn_rules(train_df), "rules"), inference_df
    )
    fallback_category = (
        train_df.groupBy("category_id").count().agg(_top_category("count")).scalar()
    )
    predictions = inference_df.join(
        rule_predictions.toDF("product_id", "voted"), "product_id", "left"
    ).select(
        "product_id",
        F.when(is_labelled, "test").otherwise("unlabelled").alias("role"),
        "category_id",
        F.coalesce("voted", fallback_category).alias("predicted_category_id"),
    )
    predictions = materialize(predictions, "predictions")
    is_correct = (F.col("category_id") == F.col("predicted_category_id")).cast("double")
    test_count, accuracy = predictions.agg(
        F.count(is_correct), F.avg(is_correct)
    ).first()
    if test_count:
        logger.info("Accuracy on %d test products: %.1f%%", test_count, 100 * accuracy)
    return predictions
