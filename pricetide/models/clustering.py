"""Cluster products by pricing behaviour using k-means."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.models.convergence import log_convergence
from pricetide.operators.dynamics import pricing_behaviour
from pricetide.session import materialize

logger = logging.getLogger(__name__)

# Anything smaller is rounding noise on a constant feature and must not be scaled to unit variance.
_MIN_STDDEV = 1e-12

# The fit converges when no centroid moves by more than this many standard deviations.
_TOLERANCE = 5e-3
_MAX_ITERATIONS = 1000


def _standardise_features(behaviour: DataFrame) -> dict[str, Column]:
    """Return the non-constant features, scaled to zero mean and unit variance."""
    features = {
        "rises": F.col("rise_share"),
        "falls": F.col("fall_share"),
        "range": F.ln("range_ratio"),
    }
    moments = behaviour.agg(
        *(F.struct(F.avg(f), F.stddev_pop(f)) for f in features.values())
    )
    return {
        name: (features[name] - mean) / stddev
        for name, (mean, stddev) in zip(features, moments.first())
        if (stddev or 0) > _MIN_STDDEV
    }


def cluster_pricing_behaviour(
    prices: DataFrame, clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Return each product's shares of price rises and falls, price range and resulting ``cluster``.

    Logs the size and centroid of each cluster.
    """
    behaviour = materialize(pricing_behaviour(prices), "behaviour")
    features = _standardise_features(behaviour)
    if not features:
        logger.info("No two products are priced differently; all are in cluster 0")
        return behaviour.withColumn("cluster", F.lit(0))
    features_df = behaviour.withColumn(
        "features", array_to_vector(F.array(*features.values()))
    )
    model = KMeans(
        k=clusters,
        seed=seed,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
        predictionCol="cluster",
    ).fit(features_df)
    log_convergence(logger, model.summary.numIter, _MAX_ITERATIONS)
    sizes = model.summary.clusterSizes
    for cluster_id, centroid in enumerate(model.clusterCenters()):
        coordinates = ", ".join(
            f"{name} {value:.2f}" for name, value in zip(features, centroid)
        )
        logger.info(
            "Cluster %d has %d products around %s",
            cluster_id,
            sizes[cluster_id],
            coordinates,
        )
    return model.transform(features_df).drop("features")
