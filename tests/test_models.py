"""Tests that fitted models outperform their baselines on held-out data without data leakage."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricetide.models import breaks, classification, clustering, forecasting, hedonic
from pricetide.operators import catalogue, daily, series
from pricetide.queries import definitions as sql
from pricetide.queries import estimates
from pricetide.queries.common import get_computed_results
from pricetide.sources.dataset import Dataset
from tests.support.rows import assert_matches_sql, assert_same_rows
from tests.support.tables import (
    BASE_DATE,
    categories,
    day,
    listed,
    make_category_row,
    prices,
    products,
    make_result_row,
    results,
    make_price_row,
)


@pytest.mark.parametrize(("scale", "least_accuracy"), [("sf0.01", 0.5), ("sf0.1", 0.8)])
def test_classification_accuracy(spark, sample_data, scale, least_accuracy, reported):
    predictions_pdf = estimates.classify_products(
        spark, str(sample_data / scale)
    ).toPandas()
    test_pdf = predictions_pdf[predictions_pdf.role == "test"]
    assert predictions_pdf.predicted_category_id.notna().all()
    accuracy = (test_pdf.category_id == test_pdf.predicted_category_id).mean()
    assert accuracy >= least_accuracy
    assert reported("Accuracy on") == [(len(test_pdf), pytest.approx(100 * accuracy))]


def test_classifier_learns_only_from_training_titles(spark):
    products_df = products(
        spark,
        listed(1, category=1, name="绿茶 袋装"),
        listed(2, category=2, name="无线鼠标"),
        listed(3, category=2, name="无线键盘"),
        listed(5, category=9, name="静音鼠标"),
        listed(6, category=0, name="绿茶"),
        listed(7, category=0, name="???"),
        listed(8, category=0, name=""),
    )
    expected = [
        (5, "test", 9, 2),
        (6, "unlabelled", None, 1),
        (7, "unlabelled", None, 2),
    ]
    assert_same_rows(classification.classify_products(products_df), expected)


def test_predictions_are_null_without_training_data(spark):
    products_df = products(spark, listed(5, name="tea"))
    prices_df = prices(spark, make_price_row(5, 9))
    assert_same_rows(
        classification.classify_products(products_df), [(5, "test", 1, None)]
    )
    assert_same_rows(hedonic.hedonic_prices(products_df, prices_df), [(5, 9.0, None)])


@pytest.mark.parametrize(
    ("scale", "share_of_baseline"), [("sf0.01", 1.0), ("sf0.1", 0.8)]
)
def test_hedonic_model_outperforms_category_mean_baseline(
    spark, sample_data, scale, share_of_baseline, reported
):
    dataset = Dataset(spark, str(sample_data / scale))
    mean_log_price = F.avg(F.ln("price")).alias("level")
    log_prices_df = (
        daily.filter_valid_prices(dataset.prices)
        .groupBy("product_id")
        .agg(mean_log_price)
    )
    labelled_pdf = (
        catalogue.get_latest_titles(dataset.products)
        .join(log_prices_df, "product_id")
        .toPandas()
    )
    train_pdf = labelled_pdf[labelled_pdf.product_id % 5 != 0]
    test_pdf = labelled_pdf.merge(
        estimates.hedonic_prices(spark, dataset.folder).toPandas()
    )
    assert len(test_pdf) + len(train_pdf) == len(labelled_pdf)
    assert np.allclose(np.log(test_pdf.actual_price), test_pdf.level)

    category_means = train_pdf.groupby("category_id")["level"].mean()
    baseline = test_pdf.category_id.map(category_means).fillna(train_pdf.level.mean())
    model_error = math.dist(np.log(test_pdf.predicted_price), test_pdf.level)
    assert model_error < share_of_baseline * math.dist(baseline, test_pdf.level)
    rmse_values = np.array(
        [model_error, math.dist(baseline, test_pdf.level)]
    ) / math.sqrt(len(test_pdf))
    assert reported("Held-out RMSE") == [pytest.approx(rmse_values)]
    assert reported("The fit converged")


def test_held_out_prices_do_not_leak_into_hedonic_model(spark, odd_dir):
    dataset = Dataset(spark, odd_dir)
    factor = F.when(F.col("product_id") % 5 == 0, 100).otherwise(1)
    perturbed_df = dataset.prices.withColumn("price", F.col("price") * factor)
    predictions_df = hedonic.hedonic_prices(dataset.products, perturbed_df).drop(
        "actual_price"
    )
    assert_same_rows(
        predictions_df, hedonic.hedonic_prices(dataset.products, dataset.prices)
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecasts_outperform_naive_baseline(spark, sample_data, scale, reported):
    results_df = get_computed_results(spark, str(sample_data / scale))
    forecasts_pdf = forecasting.forecast_indices(results_df, hold_out=True).toPandas()
    train_df = series.get_series_by_type(results_df, "fisher").where(
        F.col("date") < forecasts_pdf.date.min()
    )
    baseline_df = train_df.groupBy("index_level", "category_id").agg(
        F.max_by("index_value", "date").alias("naive"), F.count("*").alias("history")
    )
    test_pdf = forecasts_pdf.merge(
        baseline_df.where("history >= 28").toPandas(), how="outer"
    )
    assert (
        test_pdf.groupby(["index_level", "category_id"]).forecast_value.count() == 7
    ).all()

    def mean_absolute_log_error(predictions):
        return np.log(predictions / test_pdf.actual_value).abs().mean()

    assert mean_absolute_log_error(
        test_pdf.forecast_value
    ) <= 0.98 * mean_absolute_log_error(test_pdf.naive)
    ((_, *reported_errors),) = reported("Mean absolute log error")
    assert reported_errors == pytest.approx(
        [
            mean_absolute_log_error(test_pdf.forecast_value),
            mean_absolute_log_error(test_pdf.naive),
        ]
    )


def test_held_out_week_does_not_leak_into_forecast(spark):
    total_rows = [
        make_result_row(offset, 2.0 if offset < 35 else 9.0) for offset in range(42)
    ]
    short_history_rows = [make_result_row(offset, 1.0, 1) for offset in range(10, 42)]
    results_df = results(spark, *total_rows, *short_history_rows)
    expected = [(day(offset), "total", 0, 9.0, 2.0) for offset in range(35, 42)]
    assert_same_rows(forecasting.forecast_indices(results_df, hold_out=True), expected)
    future_df = forecasting.forecast_indices(results_df).where("category_id = 1")
    assert_same_rows(
        future_df, [(day(offset), "category", 1, None, 1.0) for offset in range(42, 49)]
    )


def test_clusters_are_compact_and_features_match_sql(spark, sample_data, reported):
    data_dir = str(sample_data / "sf0.01")
    features_sql = f"""
        WITH steps AS (
            SELECT *, round(price / lag(price) OVER (PARTITION BY product_id ORDER BY date), 6) AS r
            FROM ({sql.POOLED_PRICES})
        )
        SELECT product_id, avg((r > 1)::INT) AS rise_share, avg((r < 1)::INT) AS fall_share,
               max(price) / min(price) AS range_ratio
        FROM steps GROUP BY product_id HAVING count(*) >= 14
    """
    clusters_df = estimates.cluster_pricing_behaviour(spark, data_dir)
    assert_matches_sql(clusters_df.drop("cluster"), features_sql, data_dir)

    clusters_pdf = clusters_df.toPandas()
    features = np.column_stack(
        [
            clusters_pdf.rise_share,
            clusters_pdf.fall_share,
            np.log(clusters_pdf.range_ratio),
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(clusters_pdf.cluster) == set(range(5))
    centroids = np.array(
        [
            features[clusters_pdf.cluster == cluster_id].mean(axis=0)
            for cluster_id in range(5)
        ]
    )
    nearest_cluster_ids = (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert (nearest_cluster_ids == clusters_pdf.cluster).mean() >= 0.95
    assert ((features - centroids[clusters_pdf.cluster]) ** 2).sum() <= (
        features**2
    ).sum() / 2
    assert reported("The fit converged") and len(reported("Cluster")) == 5
    for cluster_id, size, centroid_text in reported("Cluster"):
        assert size == (clusters_pdf.cluster == cluster_id).sum()
        reported_centroid = [
            float(feature.split()[1]) for feature in centroid_text.split(",")
        ]
        assert reported_centroid == pytest.approx(centroids[cluster_id], abs=0.02)


@pytest.mark.parametrize("slopes", [[], [0, 0], [0, 0, 1]])
def test_cluster_count_is_capped_by_distinct_pricing_patterns(spark, slopes):
    price_rows = [
        make_price_row(product_id, 9 + slope * offset, offset)
        for product_id, slope in enumerate(slopes)
        for offset in range(14)
    ]
    cluster_rows = clustering.cluster_pricing_behaviour(
        prices(spark, *price_rows)
    ).collect()
    assert len(cluster_rows) == len(slopes)
    assert len({row.cluster for row in cluster_rows}) == len(set(slopes))


def test_detects_only_persistent_level_shifts_as_breaks(spark):
    scenarios = {
        "rise": lambda item, offset: 1.2 if offset >= 40 else 1,
        "cut": lambda item, offset: 0.8 if offset >= 30 else 1,
        "seen late": lambda item, offset: (
            math.nan if offset == 40 and item < 2 else 1.5 ** (offset >= 40)
        ),
        "short sale": lambda item, offset: 0.7 if 40 <= offset < 44 else 1,
        "long sale": lambda item, offset: 0.7 if 35 <= offset < 49 else 1,
        "weekly offers": lambda item, offset: 0.7 if offset % 7 < 2 else 1,
        "slipped decimal": lambda item, offset: 10 if offset == 40 else 1,
        "drift": lambda item, offset: 1.004**offset,
        "turnover": lambda item, offset: (
            1 if item else 1.02**offset if offset < 50 else math.nan
        ),
    }
    rng = random.Random(0)
    price_rows = [
        make_price_row(
            10 * category_id + item,
            10 * price_factor(item, offset) * rng.uniform(0.995, 1.005),
            offset,
            category_id,
        )
        for category_id, price_factor in enumerate(scenarios.values())
        for item in range(5)
        for offset in range(80)
    ]
    products_df = products(spark, *map(listed, {row[0] for row in price_rows}))
    categories_df = categories(
        spark,
        *(
            make_category_row(category_id, name)
            for category_id, name in enumerate(scenarios)
        ),
    )
    breaks_df = breaks.detect_index_breaks(
        prices(spark, *price_rows), products_df, categories_df, BASE_DATE
    )
    assert {
        (row.category_name, row.date): row.level_ratio for row in breaks_df.collect()
    } == {
        ("rise", day(40)): pytest.approx(1.2, abs=0.005),
        ("cut", day(30)): pytest.approx(0.8, abs=0.005),
        ("seen late", day(40)): pytest.approx(1.5, rel=0.05),
    }


def test_detects_level_shifts_near_series_boundaries_and_in_sparse_data(spark):
    # Each case is (day of the shift, observation interval in days, whether products are staggered).
    cases = [
        (40, 1, 0),
        (13, 1, 0),
        (88, 1, 0),
        (48, 4, 0),
        (49, 7, 0),
        (50, 4, 1),
        (50, 7, 1),
    ]
    price_rows = [
        make_price_row(
            100 * category_id + item,
            (10 + item) * (1.3 if offset >= shift_day else 1),
            offset,
            category_id,
        )
        for category_id, (shift_day, interval, staggered) in enumerate(cases)
        for item in range(10)
        for offset in {0, *range(item % interval * staggered, 100, interval)}
    ]
    single_product_shift_rows = [
        make_price_row(
            800 + item, 30 if offset >= 50 and not item else 10, offset, category=8
        )
        for item in range(5)
        for offset in range(100)
    ]
    sparse_outlier_rows = [
        make_price_row(900, 100 if offset in (0, 49, 98) else 10, offset, 9)
        for offset in range(0, 100, 7)
    ]
    price_rows = price_rows + single_product_shift_rows + sparse_outlier_rows
    products_df = products(spark, *map(listed, {row[0] for row in price_rows}))
    breaks_df = breaks.detect_index_breaks(
        prices(spark, *price_rows), products_df, categories(spark), BASE_DATE
    )

    *broad_breaks, single_product_break = breaks_df.orderBy("category_id").collect()
    assert [row.category_id for row in broad_breaks] == list(range(len(cases)))
    for row, (shift_day, interval, staggered) in zip(broad_breaks, cases):
        assert day(shift_day) <= row.date <= day(shift_day + staggered * (interval - 1))
        assert (row.step_ratio, row.extent) == (pytest.approx(1.3), "broad")
    assert (
        single_product_break.category_id,
        single_product_break.date,
        single_product_break.extent,
    ) == (8, day(50), "one product")
