"""Predict a product's price from its title and category using ridge regression on log price."""

import logging

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.functions.titles import han_bigrams, title_words
from pricetide.models.convergence import log_convergence
from pricetide.models.holdout import is_held_out
from pricetide.operators.catalogue import get_latest_titles
from pricetide.operators.daily import filter_valid_prices
from pricetide.session import materialize

logger = logging.getLogger(__name__)

# Regularisation strength: each coefficient shrinks as if this many products showed no effect.
_PRIOR_PRODUCTS = 1.0

# The fit converges when the relative improvement in loss falls below this tolerance. The iteration
# limit only guards against non-convergence, and reaching it logs a warning.
_TOLERANCE = 1e-4
_MAX_ITERATIONS = 1000


def _build_examples(products: DataFrame, prices: DataFrame) -> DataFrame:
    mean_log_prices = (
        filter_valid_prices(prices)
        .groupBy("product_id")
        .agg(F.avg(F.ln("price")).alias("label"))
    )
    title = F.col("title")
    category = F.array(F.format_string("category %s", "category_id"))
    tokens = F.concat(title_words(title), han_bigrams(title), category)
    return (
        get_latest_titles(products)
        .join(mean_log_prices, "product_id", "left")
        .select("product_id", "category_id", "label", tokens.alias("tokens"))
    )


def _predict(
    train_df: DataFrame, inference_df: DataFrame, feature_bits: int
) -> DataFrame:
    """Add a log price ``prediction`` to ``inference_df``, clipped to the training label range."""
    count, min_label, max_label, label_stddev = train_df.agg(
        F.count("*"), F.min("label"), F.max("label"), F.stddev_pop("label")
    ).first()
    if min_label == max_label:
        return inference_df.withColumn("prediction", F.lit(min_label).cast("double"))
    hashing_tf = HashingTF(
        inputCol="tokens",
        outputCol="features",
        numFeatures=2**feature_bits,
        binary=True,
    )
    # Spark averages the loss over the rows and scales the penalty by the label's standard deviation.
    penalty = _PRIOR_PRODUCTS * label_stddev / count
    ridge = LinearRegression(
        regParam=penalty,
        standardization=False,
        solver="l-bfgs",
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
    ).fit(hashing_tf.transform(train_df))
    log_convergence(logger, ridge.summary.totalIterations, _MAX_ITERATIONS)
    predictions = ridge.transform(hashing_tf.transform(inference_df))
    clipped = F.least(F.greatest("prediction", F.lit(min_label)), F.lit(max_label))
    return predictions.select(*inference_df.columns, clipped.alias("prediction"))


def _log_holdout_rmse(train_df: DataFrame, predictions: DataFrame) -> None:
    def rmse(prediction: Column) -> Column:
        return F.sqrt(F.avg((prediction - F.col("label")) ** 2))

    category_means = train_df.groupBy("category_id").agg(F.avg("label").alias("mean"))
    global_mean = train_df.agg(F.avg("label")).scalar()
    model_error, baseline_error = (
        predictions.join(category_means, "category_id", "left")
        .withColumn("baseline", F.coalesce("mean", global_mean))
        .agg(rmse(F.col("prediction")), rmse(F.col("baseline")))
        .first()
    )
    if model_error is not None:
        logger.info(
            "Held-out RMSE of the log price: model %.4f, category mean %.4f",
            model_error,
            baseline_error,
        )


def hedonic_prices(
    products: DataFrame, prices: DataFrame, feature_bits: int = 17
) -> DataFrame:
    """Return a ``predicted_price`` for each unpriced or held-out product.

    Logs the holdout RMSE of the model and of a category-mean baseline.

    Args:
        feature_bits: Tokens are hashed to ``2 ** feature_bits`` features, regardless of
            vocabulary size.
    """
    examples = materialize(_build_examples(products, prices), "examples")
    is_training = F.isnotnull("label") & ~is_held_out()
    train_df = examples.filter(is_training)
    predictions = _predict(train_df, examples.filter(~is_training), feature_bits)
    _log_holdout_rmse(train_df, predictions)
    return predictions.select(
        "product_id",
        F.exp("label").alias("actual_price"),
        F.exp("prediction").alias("predicted_price"),
    )
