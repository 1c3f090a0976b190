import datetime as dt
import shutil
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pricetide.plans import verification
from pricetide.sources.store import Store
from tests.support.rows import assert_same_rows
from tests.support.tables import (
    categories,
    day,
    make_category_row,
    prices,
    make_price_row,
)


def read_product_ids(store: Store, **options) -> list[int]:
    return sorted(row.product_id for row in store.prices.read(**options).collect())


def test_create_tables_is_idempotent(spark, store):
    store.create_tables()
    store.prices.append(prices(spark, make_price_row(1, 9.0)))
    store.create_tables()
    assert read_product_ids(store) == [1]
    assert store.results.read().dtypes == list(
        store.results.spec.visible_columns.items()
    )


def test_missing_table_is_reported_and_not_created(store):
    store.prices.create()
    counts_df = verification.table_counts(store).select("table_name", "row_count")
    expected = {
        "category": -1,
        "product_full": -1,
        "product_price": 0,
        "index_result": -1,
    }
    assert_same_rows(counts_df, expected.items())
    with pytest.raises(FileNotFoundError):
        store.results.read()


def test_rejects_unknown_table_name(store):
    with pytest.raises(ValueError, match="unknown table"):
        store.table("prices")


def test_append_resolves_columns_by_name_and_sets_load_time(spark, store):
    prices_df = prices(
        spark, make_price_row(1, 9.0, category=5), make_price_row(1, 9.0, category=5)
    )
    start_time = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    assert store.prices.append(prices_df.select(*reversed(prices_df.columns))).rows == 2
    assert_same_rows(store.prices.read().drop("load_time"), prices_df)
    assert store.prices.read().first().load_time >= start_time


def test_empty_batch_writes_no_data_files(spark, store):
    assert store.prices.append(prices(spark)).rows == 0
    assert store.categories.append(categories(spark)).rows == 0
    assert not list(Path(store.root).rglob("*.parquet"))


def test_read_prunes_to_requested_partitions(spark, store):
    store.prices.append(
        prices(spark, *(make_price_row(n, 9.0, on=n) for n in range(3)))
    )
    assert store.prices.days() == [day(0), day(1), day(2)]
    assert read_product_ids(store, partitions=[day(1), day(7)]) == [1]
    assert read_product_ids(store, partitions=[]) == []
    assert len(store.prices.read([day(1), day(1)]).inputFiles()) == 1


def test_replace_partitions_preserves_other_partitions(spark, store):
    store.prices.append(
        prices(spark, *(make_price_row(n, 9.0, on=n) for n in range(3)))
    )
    store.prices.replace_partitions(
        prices(spark, make_price_row(7, 9.0, on=1)), clear=[day(2), day(5)]
    )
    assert read_product_ids(store) == [0, 7]


def test_failed_replace_preserves_existing_table(spark, store):
    store.categories.replace(categories(spark, make_category_row(1, "old")))
    failing_df = store.categories.read().withColumn(
        "category", F.raise_error(F.lit("stopped"))
    )
    with pytest.raises(PySparkException, match="stopped"):
        store.categories.replace(failing_df)
    assert_same_rows(store.categories.read().select("category"), [("old",)])

    store.categories.replace(
        store.categories.read().withColumn("category", F.upper("category"))
    )
    assert_same_rows(store.categories.read().select("category"), [("OLD",)])


def test_leftover_task_output_from_killed_job_is_not_committed(spark, store):
    store.prices.append(prices(spark, make_price_row(1, 9.0)))
    table_dir = Path(store.prices.location())
    orphaned_dir = (
        table_dir
        / "_temporary/0/task_202505180200_0001_m_000000"
        / f"change_date={day(1)}"
    )
    shutil.copytree(table_dir / f"change_date={day(0)}", orphaned_dir)
    store.prices.append(prices(spark, make_price_row(2, 9.0)))
    assert read_product_ids(store) == [1, 2]


def test_mounted_table_allows_append_but_rejects_replace(spark):
    store = Store.transient(
        spark, {"product_price": prices(spark, make_price_row(1, 9.0, on=3))}
    )
    store.prices.append(prices(spark, make_price_row(2, 9.0)))
    assert read_product_ids(store) == [1, 2]
    assert read_product_ids(store, partitions=[day(0)]) == [2]
    assert store.prices.days() == [day(0), day(3)]
    with pytest.raises(ValueError, match="mounted"):
        store.prices.replace(prices(spark))
