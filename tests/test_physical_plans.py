"""Tests for the physical plan properties that let jobs scale to large, skewed price histories."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.operators import (
    cleaning,
    contributions,
    daily,
    fixed_base,
    imputation,
    joins,
    quality,
)
from pricetide.schemas import RAW_PRICE_FIELDS, PRICES
from pricetide.session import settings
from pricetide.sources import layout
from pricetide.sources.dataset import Dataset
from tests.support.rows import assert_same_rows, collect_tuples
from tests.support.tables import (
    BASE_DATE,
    create_arrow_table,
    day,
    write_bucket_files,
    listed,
    products,
    make_price_row,
)


@pytest.fixture
def plan(capsys):
    def explain(df: DataFrame) -> str:
        with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def dataset(spark, odd_dir) -> Dataset:
    return Dataset(spark, odd_dir)


@pytest.fixture
def one_relaunch(spark, tmp_path) -> tuple[DataFrame, DataFrame]:
    """Return prices and products: 200 with constant prices for 20 days, one relaunched on day 5."""
    price_rows = [
        make_price_row(product_id, 10 + product_id / 7, offset)
        for product_id in range(200)
        for offset in range(20)
    ]
    price_rows += [
        make_price_row(200, 10, name="green tea"),
        make_price_row(201, 30, on=5, name="tea green"),
    ]
    arrow_table = create_arrow_table(PRICES.visible_columns, price_rows)
    pq.write_table(arrow_table, tmp_path / f"{PRICES.name}.parquet", row_group_size=10)
    return Dataset(spark, str(tmp_path)).prices, products(
        spark, *map(listed, range(201))
    )


def test_index_scans_history_once_and_prunes_name_column(plan, dataset):
    plan_text = plan(
        fixed_base.build_index_table(
            dataset.prices, dataset.products, [BASE_DATE, day(15)]
        )
    )
    assert plan_text.count(f"GreaterThanOrEqual(change_date,{BASE_DATE})") == 1
    assert "GreaterThan(price,0.0)" in plan_text
    assert "name:string" not in plan_text
    assert not re.search(
        "Python|InArrow|Cartesian|NestedLoop|SinglePartition", plan_text
    )


def test_daily_prices_uses_partial_aggregation_before_shuffle(plan, dataset):
    plan_text = plan(daily.daily_prices(dataset.prices))
    assert re.search(r"Exchange.*\n.*HashAggregate.*partial_avg", plan_text)


def test_basket_is_broadcast_only_within_size_limit(plan, dataset, monkeypatch):
    def get_index_plan() -> str:
        return plan(
            fixed_base.build_index_table(dataset.prices, dataset.products, [BASE_DATE])
        )

    assert "BroadcastHashJoin" in get_index_plan()
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 1000)
    assert "Broadcast" not in get_index_plan()


def test_small_files_are_fetched_once_and_cleaned_without_python_or_shuffle(
    plan, bucket
):
    write_bucket_files(bucket, {"daily_price/a.csv": "product_id\n1\n"})
    plan_text = plan(
        cleaning.clean_prices(
            bucket.files(layout.price_files()).cells(RAW_PRICE_FIELDS)
        )
    )
    post_fetch_plan, _ = plan_text.split("MapInArrow")
    assert not re.search("Python|Arrow|Exchange", post_fetch_plan)


def test_audit_shuffles_titles_only_for_duplicate_offers(plan, dataset):
    plan_text = plan(
        quality.audit_prices(dataset.prices, dataset.products, dataset.categories)
    )
    _, below_title_exchange = re.split(r"Exchange hashpartitioning.*name#", plan_text)
    assert re.match(
        r"(?s)(?:(?!Exchange).)*BroadcastHashJoin[^\n]*getbit", below_title_exchange
    )
    assert plan_text.count("name:string") == 1


def test_top_movers_applies_partial_window_limit_before_shuffle(plan, dataset):
    plan_text = plan(
        contributions.top_product_movers(dataset.prices, dataset.products, BASE_DATE)
    )
    assert re.search(
        r"Exchange hashpartitioning\(date.*\n.*WindowGroupLimit.*Partial", plan_text
    )


def test_skewed_date_partition_is_written_by_multiple_tasks(spark, dataset, store):
    skewed_df = (
        dataset.prices.repartition(8)
        .withColumn("change_date", F.lit(BASE_DATE))
        .cache()
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"}):
        store.prices.append(skewed_df)
    skewed_df.unpersist()
    assert len(store.prices.read([BASE_DATE]).inputFiles()) > 2


def test_adjusted_index_preaggregates_all_but_relaunched_products(spark, one_relaunch):
    index_df = imputation.relaunch_adjusted_index(*one_relaunch, BASE_DATE)
    assert spark.read.parquet(*index_df.inputFiles()).count() == 20 + 2


@pytest.mark.parametrize(
    "index",
    [
        imputation.carry_forward_index,
        imputation.class_mean_index,
        imputation.relaunch_adjusted_index,
    ],
)
def test_aggregation_parallelism_scales_with_row_count(
    spark, one_relaunch, monkeypatch, index
):
    expected = collect_tuples(index(*one_relaunch, BASE_DATE))
    monkeypatch.setattr("pricetide.session.TASK_ROWS", 40)
    small_partition_conf = {
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    original_conf = spark.conf.getAll
    sc.setLocalProperty("spark.jobGroup.id", index.__name__)
    try:
        with settings(spark, small_partition_conf):
            assert_same_rows(index(*one_relaunch, BASE_DATE), expected)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(index.__name__))
    task_counts = sorted(
        tracker.getStageInfo(max(job.stageIds)).numTasks for job in jobs
    )
    assert task_counts[-1] >= 100
    assert task_counts[-2] >= 50
    assert spark.conf.getAll == original_conf
