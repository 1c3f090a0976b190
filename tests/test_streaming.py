"""Tests for streaming checkpoint recovery and idempotent micro-batch retries."""

import dataclasses
import datetime as dt
import uuid
from collections.abc import Mapping
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pricetide.plans import computation, imports
from pricetide.schemas import PRICES, RAW_PRICE_COLUMNS, RESULTS, to_ddl
from pricetide.session import settings
from pricetide.sources.feed import FileFeed, replay_table
from pricetide.sources.store import Store
from pricetide.sources.table import Table
from pricetide.streaming import alerts, loading, runner, summaries, upserts
from tests.support.failures import stopping_at
from tests.support.rows import assert_same_rows
from tests.support.tables import (
    BASE_DATE,
    create_arrow_table,
    day,
    write_bucket_files,
    populate_store,
    create_dataframe,
    raw_price_row,
    listed,
    prices,
    make_price_row,
    get_total_fisher_index,
)


class ParquetFileProducer:
    """Writes one Parquet file at a time to a feed's source directory."""

    def __init__(self, spark, folder: Path, columns: Mapping[str, str]):
        folder.mkdir()
        self._columns = columns
        self.feed = FileFeed(spark, str(folder), to_ddl(columns))

    def send(self, *rows: tuple) -> None:
        path = Path(self.feed.folder, f"{uuid.uuid4()}.parquet")
        pq.write_table(create_arrow_table(self._columns, rows), path)

    def file_by_file(self) -> FileFeed:
        return dataclasses.replace(self.feed, files_per_batch=1)


@pytest.fixture
def sightings(spark, tmp_path) -> ParquetFileProducer:
    return ParquetFileProducer(spark, tmp_path / "sightings", PRICES.visible_columns)


@pytest.fixture
def deliveries(spark, tmp_path) -> ParquetFileProducer:
    return ParquetFileProducer(spark, tmp_path / "deliveries", RAW_PRICE_COLUMNS)


def summary(store, spec):
    is_upserted = spec.partition_by == "batch"
    return (
        upserts.read_current(store, spec) if is_upserted else store.derived(spec).read()
    )


def loaded_at(day_offset: int) -> dt.datetime:
    return make_price_row(1, 1, day_offset)[-1]


@pytest.mark.parametrize(
    ("start", "spec", "columns", "expected"),
    [
        (
            summaries.start_daily_prices,
            summaries.DAILY_PRICES,
            ["dt", "price_geom_avg", "sightings"],
            [(day(0), 4.0, 3), (day(3), 7.0, 1), (day(6), 5.0, 1)],
        ),
        (
            summaries.start_latest_prices,
            summaries.LATEST_PRICES,
            ["product_id", "price", "change_date"],
            [(1, 5.0, day(6))],
        ),
        (
            summaries.start_availability_spells,
            summaries.AVAILABILITY_SPELLS,
            ["start_date", "end_date", "sale_days"],
            [(day(0), day(6), 3)],
        ),
        (
            summaries.start_load_monitor,
            summaries.LOAD_WINDOWS,
            ["window_start", "row_count", "unusable_rows"],
            [
                (
                    loaded_at(day_offset),
                    3 if day_offset == 0 else 1,
                    int(day_offset == 9),
                )
                for day_offset in (0, 3, 6, 9)
            ],
        ),
    ],
    ids=["daily prices", "latest prices", "availability", "load monitor"],
)
@pytest.mark.parametrize("rows_published", [1, 100])
def test_summary_recovers_from_failure_during_late_batch(
    store, sightings, start, spec, columns, expected, rows_published
):
    sightings.send(
        make_price_row(1, 2), make_price_row(1, 2), make_price_row(1, 5, on=6)
    )
    start(sightings.feed, store).awaitTermination()
    assert not summary(store, spec).isEmpty()

    sightings.send(
        make_price_row(1, 16), make_price_row(1, 7, on=3), make_price_row(1, None, on=9)
    )
    with stopping_at(spec, "replace_partitions", lambda df: df.limit(rows_published)):
        start(sightings.feed, store).awaitTermination()
    start(sightings.feed, store).awaitTermination()
    assert_same_rows(summary(store, spec).select(columns), expected)


def get_daily_means(store):
    return summary(store, summaries.DAILY_PRICES).drop("log_sum")


def test_first_batch_is_read_once_and_only_existing_rows_are_staged(store, sightings):
    sightings.send(make_price_row(1, 2), make_price_row(1, 2, on=1))
    query = summaries.start_daily_prices(sightings.feed, store)
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [2]

    sightings.send(
        *(
            make_price_row(product_id, 8, day_offset)
            for product_id in range(50)
            for day_offset in (1, 2)
        )
    )
    summaries.start_daily_prices(sightings.feed, store).awaitTermination()
    staged_files = Path(store.checkpoint_folder(summaries.DAILY_PRICES.name)).rglob(
        "*.parquet"
    )
    assert sum(pq.read_metadata(file).num_rows for file in staged_files) == 1
    assert get_daily_means(store).count() == 101


def test_retried_first_batch_does_not_double_count_null_keys_or_duplicates(
    store, sightings
):
    null_key_row = make_price_row(None, 3, category=None)
    sightings.send(
        make_price_row(1, 2),
        make_price_row(1, 2),
        make_price_row(1, None),
        null_key_row,
    )
    with stopping_at(
        summaries.DAILY_PRICES, "replace_partitions", lambda df: df.limit(1)
    ):
        summaries.start_daily_prices(sightings.feed, store).awaitTermination()
    sightings.send()
    sightings.send(make_price_row(1, 16), null_key_row)
    summaries.start_daily_prices(sightings.file_by_file(), store).awaitTermination()
    assert_same_rows(
        get_daily_means(store),
        [(BASE_DATE, 1, 1, 4.0, 3), (BASE_DATE, None, None, 3.0, 2)],
    )


def test_null_date_fails_stream_and_writes_no_rows(store, sightings):
    sightings.send(make_price_row(1, 2), (1, 1, "", 2.0, None, loaded_at(0)))
    with pytest.raises(StreamingQueryException):
        summaries.start_daily_prices(sightings.feed, store).awaitTermination()
    assert get_daily_means(store).isEmpty()


def test_merged_rows_staged_by_an_earlier_release_are_not_merged_again(
    spark, store, tmp_path
):
    table = store.derived(summaries.DAILY_PRICES)
    staging_dir = tmp_path / "staging"
    merged_df = create_dataframe(
        spark, table.spec.columns, [(BASE_DATE, 1, 1, 1.0, 2, 0.0)]
    )
    merged_df.write.parquet(str(staging_dir))
    (staging_dir / "_batch-4").touch()
    runner.merge_batch(
        table,
        str(staging_dir),
        merged_df,
        4,
        lambda existing_df, batch_df: existing_df.union(batch_df),
    )
    assert_same_rows(table.read(), merged_df)


def test_batch_without_valid_prices_is_noop(store, sightings):
    for price in (2, None):
        sightings.send(make_price_row(1, price))
        summaries.start_latest_prices(sightings.feed, store).awaitTermination()
    assert_same_rows(summary(store, summaries.LATEST_PRICES).select("price"), [(2.0,)])


@pytest.mark.parametrize(
    ("start", "spec"),
    [
        (summaries.start_latest_prices, summaries.LATEST_PRICES),
        (summaries.start_availability_spells, summaries.AVAILABILITY_SPELLS),
    ],
    ids=["latest prices", "availability"],
)
def test_upserting_one_observation_writes_one_row(store, sightings, start, spec):
    sightings.send(*(make_price_row(product_id, 2) for product_id in range(500)))
    start(sightings.feed, store).awaitTermination()
    files_before = set(Path(store.root).rglob("*.parquet"))

    sightings.send(make_price_row(7, 3, on=1))
    start(sightings.feed, store).awaitTermination()
    files_after = set(Path(store.root).rglob("*.parquet"))
    assert files_before < files_after
    assert [pq.read_metadata(file).num_rows for file in files_after - files_before] == [
        1
    ]
    assert summary(store, spec).count() == 500


def test_compaction_preserves_sale_days_of_long_availability_spells(
    store, sightings, monkeypatch
):
    monkeypatch.setattr(upserts, "COMPACT_AFTER_BATCHES", 2)
    for day_offsets in (range(0, 140, 3), [63, 64], [64, 128, 141]):
        sightings.send(
            *(make_price_row(1, 2, day_offset) for day_offset in day_offsets)
        )
        summaries.start_availability_spells(sightings.feed, store).awaitTermination()
    spells_df = summary(store, summaries.AVAILABILITY_SPELLS).drop("day_bits")
    assert_same_rows(spells_df, [(1, day(0), day(141), 47 + 3)])
    assert sorted(store.derived(summaries.AVAILABILITY_SPELLS).partition_names()) == [
        "1",
        "2",
    ]


def test_replay_produces_requested_number_of_batches(spark, store):
    feed = replay_table(
        prices(spark, *(make_price_row(n, 9) for n in range(30))).coalesce(1), batches=3
    )
    query = summaries.start_load_monitor(feed, store)
    query.awaitTermination()
    assert [progress.batchId for progress in query.recentProgress] == [0, 1, 2]


def test_late_price_refreshes_its_day_and_late_base_price_refreshes_all_days(
    store, deliveries
):
    def run_refresh():
        loading.start_index_refresh(
            deliveries.feed, store, BASE_DATE
        ).awaitTermination()

    populate_store(
        store,
        [
            make_price_row(1, price, day_offset)
            for day_offset, price in enumerate([10, 20, 40])
        ],
        [listed(1)],
    )
    computation.compute_all(store)
    unaffected_files = store.results.read([day(2)]).inputFiles()

    deliveries.send(raw_price_row(1, 1, 45, on=1), raw_price_row(2, 1, 9, on=-1))
    run_refresh()
    assert get_total_fisher_index(store) == {0: 1, 1: 3, 2: 4}
    assert store.results.read([day(2)]).inputFiles() == unaffected_files

    deliveries.send(raw_price_row(3, 1, 40, on=0))
    with stopping_at(RESULTS, "replace_partitions", lambda df: df.limit(1)):
        run_refresh()
    run_refresh()
    assert get_total_fisher_index(store) == {0: 1, 1: 1.5, 2: 2}
    assert store.prices.read().count() == 6


def test_refresh_reads_batch_only_twice(store, deliveries):
    populate_store(store, [make_price_row(1, 10)], [listed(1)])
    deliveries.send(*(raw_price_row(row_id, 1, 20, on=1) for row_id in range(5)))
    query = loading.start_index_refresh(deliveries.feed, store, BASE_DATE)
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [2 * 5]
    assert get_total_fisher_index(store) == {1: 2}


def test_refresh_does_not_rescan_mounted_history_for_base_prices(
    spark, tmp_path, deliveries, monkeypatch, capsys
):
    original_replace_partitions = Table.replace_partitions
    scan_counts = []

    def count_scans_and_replace(table, df, **options):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        scan_counts.append(capsys.readouterr().out.count("history.parquet"))
        return original_replace_partitions(table, df, **options)

    history_path = tmp_path / "history.parquet"
    price_rows = [make_price_row(1, 5), make_price_row(1, 40, on=1)]
    pq.write_table(create_arrow_table(PRICES.visible_columns, price_rows), history_path)
    store = Store.transient(spark, {PRICES.name: spark.read.parquet(str(history_path))})
    populate_store(store, [], [listed(1)])
    for price in (20, 80):
        deliveries.send(raw_price_row(1, 1, price))
    monkeypatch.setattr(Table, "replace_partitions", count_scans_and_replace)
    loading.start_index_refresh(
        deliveries.file_by_file(), store, BASE_DATE
    ).awaitTermination()
    assert get_total_fisher_index(store) == {0: 1, 1: 2}
    assert scan_counts == [1, 1]


def test_refresh_handles_empty_files_nulls_and_duplicates(store, deliveries):
    rows_with_nulls = [
        make_price_row(None, 3),
        make_price_row(1, None),
        make_price_row(1, 40, on=1, category=None),
    ]
    populate_store(
        store,
        [make_price_row(1, 10), make_price_row(1, 10), *rows_with_nulls],
        [listed(1)],
    )
    computation.compute_all(store)
    deliveries.send()
    deliveries.send(
        (None,) * len(RAW_PRICE_COLUMNS), raw_price_row(1, "no id", 7, on=2)
    )
    deliveries.send(raw_price_row(1, 1, 40), raw_price_row(1, 1, 40))
    loading.start_index_refresh(
        deliveries.file_by_file(), store, BASE_DATE
    ).awaitTermination()
    assert get_total_fisher_index(store) == {0: 1, 1: 2}
    assert store.prices.read().count() == 7


def test_streaming_import_loads_each_file_exactly_once(bucket, store):
    def write_price_files(product_id: int):
        content = "product_id,change_date\n" + f"{product_id},{BASE_DATE}\n" * 2
        write_bucket_files(
            bucket,
            {
                f"daily_price/_late/.{product_id}.csv": content,
                f"{product_id}.txt": content,
            },
        )

    write_price_files(1)
    imports.import_prices(bucket, store)
    write_price_files(2)
    with stopping_at(PRICES, "append", lambda df: df.filter(df.record_number == 1)):
        loading.start_price_import(bucket, store).awaitTermination()
    write_price_files(3)
    loading.start_price_import(bucket, store).awaitTermination()
    assert_same_rows(store.prices.read().select("product_id"), [(1,), (2,), (3,)] * 2)


def test_running_stream_ingests_newly_arrived_file(bucket, store):
    import_query = loading.start_price_import(bucket, store, every="100 milliseconds")
    try:
        while not import_query.recentProgress:
            import_query.awaitTermination(1)
        write_bucket_files(
            bucket, {"daily_price/_a.csv": f"product_id,change_date\n1,{BASE_DATE}\n"}
        )
        progress_count = len(import_query.recentProgress)
        while len(import_query.recentProgress) < progress_count + 2:
            import_query.awaitTermination(1)
    finally:
        for query in (import_query, *store.spark.streams.active):
            query.stop()
    assert store.prices.read().count() == 1


def test_alerts_are_not_duplicated_after_restart(store, deliveries):
    def run_and_get_alerted_row_ids() -> list[int]:
        alerts.start_price_alerts(deliveries.feed, store).awaitTermination()
        return sorted(row.row_id for row in alerts.read_alerts(store).collect())

    populate_store(
        store,
        [
            make_price_row(1, 99),
            make_price_row(1, 10, on=1),
            make_price_row(1, None, on=2),
        ],
        [],
    )
    rows_at_thresholds = [raw_price_row(1, 1, 8, on=2), raw_price_row(2, 1, 12.5, on=2)]
    rows_without_prior_price = [
        raw_price_row(4, 1, 99, on=1),
        raw_price_row(5, 2, 99, on=2),
    ]
    deliveries.send(
        *rows_at_thresholds, raw_price_row(3, 1, 13, on=2), *rows_without_prior_price
    )
    assert run_and_get_alerted_row_ids() == [3]
    deliveries.send(raw_price_row(6, 1, 7, on=3), raw_price_row(7, 1, -7, on=3))
    assert run_and_get_alerted_row_ids() == [3, 6]
