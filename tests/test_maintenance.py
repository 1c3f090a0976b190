"""Tests for file retraction and compaction, including recovery from interrupted jobs."""

import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pricetide import filesystem
from pricetide.plans import computation, imports, load_log, maintenance
from pricetide.sources.table import Table
from tests.support.rows import assert_same_rows, collect_tuples
from tests.support.tables import (
    BASE_DATE,
    day,
    create_raw_prices_df,
    populate_store,
    raw_price_row,
    listed,
    prices,
    make_price_row,
    get_total_fisher_index,
)

BAD_PRICE_ROWS = [
    raw_price_row(1, 1, 80, on=1, file="bad.csv"),
    raw_price_row(2, 1, 9, on=3, file="bad.csv"),
]


@pytest.fixture
def computed(spark, store):
    """Return a store with indices for one product at 10, 20 and 40, plus bad rows on days 1 and 3."""
    populate_store(
        store,
        [make_price_row(1, price, offset) for offset, price in enumerate([10, 20, 40])],
        [listed(1)],
    )
    imports.append_delivery(store, create_raw_prices_df(spark, *BAD_PRICE_ROWS))
    computation.compute_all(store, BASE_DATE)
    return store


def test_retraction_rewrites_only_affected_partitions_and_allows_reload(
    spark, computed
):
    def list_day_two_files():
        return [
            table.read([day(2)]).inputFiles()
            for table in (computed.prices, computed.results)
        ]

    files_before = list_day_two_files()
    assert maintenance.retract_price_files(computed, ["bad.csv", "unknown.csv"]) == 2
    assert maintenance.retract_price_files(computed, ["bad.csv"]) == 0
    assert get_total_fisher_index(computed) == {0: 1, 1: 2, 2: 4}
    assert computed.prices.read().count() == 3
    assert list_day_two_files() == files_before
    assert (
        imports.append_delivery(computed, create_raw_prices_df(spark, *BAD_PRICE_ROWS))
        == 2
    )


def test_retracting_base_price_recomputes_all_dates(spark, computed):
    imports.append_delivery(
        computed, create_raw_prices_df(spark, raw_price_row(1, 1, 40, file="base.csv"))
    )
    computation.compute_all(computed)
    maintenance.retract_price_files(computed, ["base.csv", "bad.csv"])
    assert get_total_fisher_index(computed) == {0: 1, 1: 2, 2: 4}


@pytest.mark.parametrize("renames", [0, 2, 3])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(spark, store, renames):
    store.prices.append(
        prices(
            spark, *(make_price_row(1, 5, offset, category=9) for offset in range(3))
        )
    )
    store.prices.append(
        prices(
            spark,
            make_price_row(2, None),
            make_price_row(2, None),
            make_price_row(2, 7, on=1),
        )
    )
    expected = collect_tuples(store.prices.read())
    day_two_files = store.prices.read([day(2)]).inputFiles()
    allowed_renames = iter([filesystem.rename] * renames)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            filesystem, "rename", lambda *paths: next(allowed_renames)(*paths)
        )
        maintenance.compact_prices(store)
    assert_same_rows(store.prices.read(), expected)

    assert maintenance.compact_prices(store) == ([] if renames else [day(0), day(1)])
    assert_same_rows(store.prices.read(), expected)
    assert store.prices.read([day(2)]).inputFiles() == day_two_files
    (compacted_file,) = Path(store.prices.location(), f"change_date={BASE_DATE}").glob(
        "*.parquet"
    )
    assert pq.ParquetFile(compacted_file).read()["category_id"].to_pylist() == [1, 1, 9]


def list_price_files(store) -> list[Path]:
    return list(Path(store.prices.location()).glob("*/*.parquet"))


@pytest.fixture
def rewrite_plans(monkeypatch, capsys) -> list[str]:
    """Capture the physical plan of every partition rewrite."""
    plans = []
    original_rewrite = Table.rewrite_partitions

    def explain_and_rewrite(table, df, partitions):
        df.explain()
        plans.append(capsys.readouterr().out)
        original_rewrite(table, df, partitions)

    monkeypatch.setattr(Table, "rewrite_partitions", explain_and_rewrite)
    return plans


def test_compaction_uses_one_task_per_partition_without_shuffle(
    spark, store, rewrite_plans
):
    for product_id in range(2):
        store.prices.append(
            prices(
                spark, *(make_price_row(product_id, 5, offset) for offset in range(3))
            )
        )
    maintenance.compact_prices(store)
    (plan,) = rewrite_plans
    assert "Exchange" not in plan
    task_ids = [file.name.split("-")[1] for file in list_price_files(store)]
    assert len(task_ids) == len(set(task_ids)) == 3


@pytest.mark.parametrize(
    "loads", [[500] * 8, [8000, 1, 1, 1]], ids=["even", "one large file"]
)
def test_compaction_splits_large_single_product_partition_across_files(
    spark, store, loads
):
    for row_count in loads:
        store.prices.append(
            prices(spark, *(make_price_row(1, price / 7) for price in range(row_count)))
        )
    expected = collect_tuples(store.prices.read())
    total_bytes = sum(file.stat().st_size for file in list_price_files(store))
    assert maintenance.compact_prices(
        store, target_bytes=math.ceil(total_bytes / 3)
    ) == [BASE_DATE]
    assert_same_rows(store.prices.read(), expected)
    rows_per_file = [
        pq.read_metadata(file).num_rows for file in list_price_files(store)
    ]
    assert 1 < len(rows_per_file) <= 3
    assert max(rows_per_file) < 0.7 * len(expected)


def test_batched_compaction_preserves_invalid_and_duplicate_rows(
    spark, store, monkeypatch
):
    monkeypatch.setattr(maintenance, "DAYS_PER_REWRITE", 2)
    mistyped_date_offset = -660_000
    invalid_rows = [
        make_price_row(None, None, category=None, name=None),
        make_price_row(1, math.nan, on=mistyped_date_offset),
    ]
    for _ in range(2):
        store.prices.append(prices(spark, *invalid_rows, *invalid_rows))
    for file in ("a.csv", "b.csv"):
        imports.append_delivery(
            store, create_raw_prices_df(spark, raw_price_row(1, 1, -9, on=1, file=file))
        )
    expected = collect_tuples(store.prices.read(lineage=True))
    assert maintenance.compact_prices(store) == [
        day(mistyped_date_offset),
        day(0),
        day(1),
    ]
    assert_same_rows(store.prices.read(lineage=True), expected)
    assert len(list_price_files(store)) == 3
    assert maintenance.compact_prices(store) == []


def test_load_log_compaction_preserves_all_file_entries(spark, store, monkeypatch):
    monkeypatch.setattr(load_log, "COMPACT_AFTER_FILES", 1)
    raw_rows = [raw_price_row(1, 1, 9, file=name) for name in ("a.csv", "b.csv")]
    appended_counts = [
        imports.append_delivery(store, create_raw_prices_df(spark, *raw_rows[:n]))
        for n in (1, 2, 2)
    ]
    assert appended_counts == [1, 1, 0]
    assert store.derived(load_log.LOAD_LOG).read().count() == 2
