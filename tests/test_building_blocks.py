"""Test the algorithms shared by several jobs against simple single-machine implementations."""

import random
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from pricetide.operators import joins
from pricetide.operators.links import follow_links
from pricetide.operators.ordering import with_global_row_number
from pricetide.operators.quantiles import weighted_quantiles
from pricetide.session import materialize, settings, create_work_folder
from tests.support.rows import assert_same_rows, collect_tuples
from tests.support.tables import create_dataframe


@pytest.mark.parametrize("bands", [4, 2048])
def test_weighted_quantiles_are_exact(spark, bands):
    rng = random.Random(0)
    groups = {
        1: [(rng.lognormvariate(0, 9), rng.uniform(0.1, 5)) for _ in range(300)],
        2: [(1 + rng.random() * 1e-9, 1.0) for _ in range(3000)],
        3: [(float(rng.randint(1, 3)), 1.0) for _ in range(100)],
        4: [(2.0, 1.0), (3.0, 1.0)],
        5: [(7.0, 1.0)],
    }
    probabilities = [0.25, 0.5, 1.0]

    def compute_quantile(points, p):
        values, weights = zip(*sorted(points))
        cum_weights = list(accumulate(weights))
        return next(
            value
            for value, cum_weight in zip(values, cum_weights)
            if cum_weight >= p * cum_weights[-1]
        )

    rows = [(key, *point) for key, points in groups.items() for point in points]
    values_df = create_dataframe(
        spark, {"key": "bigint", "value": "double", "mass": "double"}, rows
    )
    expected = [
        (key, p, compute_quantile(groups[key], p))
        for key in groups
        for p in probabilities
    ]
    quantiles_df = weighted_quantiles(values_df, ["key"], probabilities, bands)
    assert_same_rows(quantiles_df.drop("group_rows"), expected)


def test_skew_join_does_not_shuffle_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_GROUP_ROWS", 100)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 10 * joins.NUMERIC_ROW_BYTES)
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("key")
    skewed_df = spark.range(4000, numPartitions=4).select(key, "id")
    counts_df = (
        skewed_df.filter("key < 3000")
        .groupBy("key")
        .agg(F.count("*").alias("group_rows"))
    )
    for how in ("inner", "left"):
        joined_df = joins.skew_join(skewed_df, counts_df, ["key"], how)
        assert_same_rows(joined_df, skewed_df.join(counts_df, "key", how))
        key_partitions = collect_tuples(joined_df.select("key", F.spark_partition_id()))
        assert (
            len({partition_id for key, partition_id in key_partitions if key == 0}) == 4
        )


def test_follow_links_resolves_deep_chains_and_detects_cycles(spark):
    chain = {n: n - 1 or None for n in range(1, 71)}
    orphans = {101: 100, 102: 101}
    cycles = {201: 201, 202: 203, 203: 204, 204: 202, 205: 204}
    links_df = create_dataframe(
        spark, {"id": "bigint", "target": "bigint"}, (chain | orphans | cycles).items()
    )
    paths_df = follow_links(links_df)
    expected_paths = [(n, list(range(n, 0, -1)), None) for n in chain]
    expected_paths += [(101, [101], 100), (102, [102, 101], 100)]
    assert_same_rows(
        paths_df.filter("ended").select("id", "trail", "target"), expected_paths
    )
    assert {row.id for row in paths_df.filter("NOT ended").collect()} == set(cycles)


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    keys = random.Random(0).sample(range(10**6), 2000)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = with_global_row_number(
            create_dataframe(spark, {"key": "bigint"}, zip(keys)), ["key"]
        )
    assert collect_tuples(numbered_df) == list(enumerate(sorted(keys), start=1))


def test_materialize_writes_to_checkpoint_dir(spark):
    df = materialize(spark.range(3), "example")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert create_work_folder(spark, "example").startswith(checkpoint_dir)
    assert all(
        checkpoint_dir.split(":")[-1].strip("/") in path for path in df.inputFiles()
    )
    assert df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_work_folder(SimpleNamespace(conf={}, sparkContext=context), "example")


def test_settings_are_restored_after_failure(spark):
    key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(key)
    with pytest.raises(RuntimeError), settings(spark, {key: "3", "example.key": "1"}):
        raise RuntimeError
    assert (spark.conf.get(key), spark.conf.get("example.key", None)) == (
        original_value,
        None,
    )
