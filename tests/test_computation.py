from pathlib import Path

import pytest

from pricetide.operators import base_dates, fixed_base
from pricetide.operators.base_dates import NoBaseDateError
from pricetide.plans import computation, imports
from pricetide.plans.computation import ComputationSummary
from tests.support.rows import assert_same_rows
from tests.support.tables import (
    BASE_DATE,
    day,
    create_raw_prices_df,
    populate_store,
    create_dataframe,
    raw_price_row,
    listed,
    prices,
    products,
    make_result_row,
    results,
    make_price_row,
    get_total_fisher_index,
)


@pytest.fixture
def loaded(store):
    """Return a store with one product, daily prices of 10, 20, 40 and 0 (unusable), and two snapshots."""
    price_rows = [
        make_price_row(1, price, offset) for offset, price in enumerate([10, 20, 40, 0])
    ]
    populate_store(store, price_rows, [listed(1), listed(1, on=1)])
    return store


@pytest.mark.parametrize(
    ("weight_days", "price_days", "base", "status"),
    [
        ([1, 5], [1, 5], 5, "kept"),
        ([2, 3], [1, 2, 5], 2, "moved"),
        ([1, 5], [1, 2], 1, "moved"),
        ([2, 3], [1, 3], None, "failed"),
        ([], [5], None, "failed"),
        ([5], [], None, "failed"),
    ],
)
def test_resolves_requested_base_date(spark, weight_days, price_days, base, status):
    prices_df = prices(
        spark,
        make_price_row(1, -1, on=5),
        *(make_price_row(1, 9, offset) for offset in price_days),
    )
    products_df = products(
        spark, listed(1, 0.0, on=5), *(listed(1, on=offset) for offset in weight_days)
    )
    requests_df = create_dataframe(spark, {"requested_date": "date"}, [(day(5),)])
    resolved_df = base_dates.resolve_base_dates(prices_df, products_df, requests_df)
    assert_same_rows(resolved_df, [(day(5), base and day(base), status)])
    if base is None:
        with pytest.raises(NoBaseDateError):
            base_dates.resolve_base_date(prices_df, products_df, day(5))
    else:
        assert base_dates.resolve_base_date(prices_df, products_df, day(5)) == day(base)


def test_compute_all_is_idempotent(loaded):
    for _ in range(2):
        assert computation.compute_all(loaded) == ComputationSummary(
            BASE_DATE, rows=18, dates=3
        )
    assert loaded.results.read().count() == 18
    assert get_total_fisher_index(loaded) == {0: 1, 1: 2, 2: 4}


def test_base_date_change_requires_recompute_and_persists(loaded):
    computation.compute_all(loaded, BASE_DATE)
    with pytest.raises(ValueError, match="recompute"):
        computation.compute_all(loaded, day(1))
    computation.compute_all(loaded, day(1), recompute=True)
    assert computation.compute_latest(loaded).base_date == day(1)
    assert get_total_fisher_index(loaded) == {1: 1, 2: 2}


def test_failed_validation_preserves_existing_results(spark, store):
    populate_store(store, [make_price_row(1, 9, on=1)], [listed(1)])
    store.results.append(results(spark, make_result_row(1, 7.0)))
    with pytest.raises(NoBaseDateError):
        computation.compute_all(store, BASE_DATE, recompute=True)
    with pytest.raises(NoBaseDateError):
        computation.compute_latest(store, BASE_DATE)
    assert get_total_fisher_index(store) == {1: 7}


def test_compute_days_overwrites_dates_even_with_empty_results(spark, loaded):
    loaded.results.append(
        results(spark, *(make_result_row(offset, 7.0) for offset in (-1, 1, 2, 3)))
    )
    computation.compute_days(loaded, [day(-1), day(1), day(3)], BASE_DATE)
    assert get_total_fisher_index(loaded) == {1: 2, 2: 7}


def test_compute_latest_does_not_scan_full_history(store):
    populate_store(
        store,
        [make_price_row(1, 10 + offset, offset) for offset in range(11)],
        [listed(1)],
    )
    # Corrupt an intermediate date partition so that reading it would fail the job.
    for file in Path(store.prices.location(), f"change_date={day(4)}").glob(
        "*.parquet"
    ):
        file.write_bytes(b"not parquet")
    computation.compute_latest(store, BASE_DATE)
    assert get_total_fisher_index(store) == {10: 2}


def test_compute_latest_skips_trailing_dates_without_usable_prices(store):
    populate_store(
        store,
        [make_price_row(1, 9 if offset < 2 else None, offset) for offset in range(9)],
        [listed(1)],
    )
    computation.compute_latest(store)
    assert get_total_fisher_index(store) == {1: 1}


def test_compute_latest_returns_none_without_usable_prices(store):
    populate_store(store, [make_price_row(1, None)], [listed(1)])
    assert computation.compute_latest(store) is None
    assert get_total_fisher_index(store) == {}


def test_daily_update_is_idempotent_and_preserves_earlier_results(spark, loaded):
    computation.compute_all(loaded)
    raw_df = create_raw_prices_df(
        spark,
        raw_price_row(1, 1, 40, on=0),
        raw_price_row(2, 1, 50, on=4),
        raw_price_row(3, 1, 60, on=5),
    )
    for _ in range(2):
        computation.daily_update(loaded, raw_df)
        assert get_total_fisher_index(loaded) == {0: 1, 1: 2, 2: 4, 5: 3}


def test_only_stale_dates_are_computed(spark, loaded):
    assert computation.compute_stale(loaded).dates == 3
    assert computation.compute_stale(loaded).dates == 0

    imports.append_delivery(
        loaded,
        create_raw_prices_df(
            spark, raw_price_row(1, 1, 45, on=1), raw_price_row(2, 1, 50, on=4)
        ),
    )
    assert computation.compute_stale(loaded).dates == 2
    assert get_total_fisher_index(loaded) == {0: 1, 1: 3, 2: 4, 4: 5}

    loaded.products.replace_partitions(products(spark, listed(1, 2.0)))
    assert computation.compute_stale(loaded).dates == 4


def test_late_base_price_invalidates_other_dates_even_after_base_date_recompute(
    spark, loaded
):
    computation.compute_all(loaded)
    imports.append_delivery(
        loaded, create_raw_prices_df(spark, raw_price_row(1, 1, 40, on=0))
    )
    computation.compute_days(loaded, [BASE_DATE], BASE_DATE)
    assert computation.compute_stale(loaded).dates == 2
    assert get_total_fisher_index(loaded) == {0: 1, 1: 1, 2: 2}


def test_date_without_index_terms_is_not_recomputed(loaded, monkeypatch):
    computation.compute_stale(loaded)
    monkeypatch.delattr(fixed_base, "index_results")
    assert computation.compute_stale(loaded) == ComputationSummary(
        BASE_DATE, rows=0, dates=0
    )


@pytest.mark.parametrize("job", [computation.compute_all, computation.compute_stale])
def test_deletes_results_for_date_with_no_remaining_index_terms(spark, store, job):
    populate_store(
        store,
        [make_price_row(1, 10), make_price_row(2, 10), make_price_row(2, 50, on=1)],
        [listed(1), listed(2)],
    )
    computation.compute_all(store)
    store.products.replace_partitions(products(spark, listed(1)))
    job(store)
    assert get_total_fisher_index(store) == {0: 1}


def test_rejects_mixed_base_dates_until_recomputed(loaded, reported):
    computation.compute_all(loaded, BASE_DATE)
    computation.compute_latest(loaded, day(1))
    assert reported("Usable prices run") == [
        (BASE_DATE, day(2), BASE_DATE),
        (BASE_DATE, day(2), day(1)),
    ]
    assert reported("Writing indices on base") == [(day(1), BASE_DATE)]
    for job in (computation.compute_all, computation.compute_stale):
        with pytest.raises(ValueError, match="recompute"):
            job(loaded)
    computation.compute_all(loaded, recompute=True)
    assert get_total_fisher_index(loaded) == {1: 1, 2: 2}


def test_add_fisher_rows_is_idempotent_and_requires_matching_pairs(spark, store):
    matching_pair = [
        make_result_row(1, 2.0, kind="laspeyres"),
        make_result_row(1, 8.0, kind="paasche"),
    ]
    level_mismatch = [
        make_result_row(2, 2.0, kind="laspeyres"),
        make_result_row(2, 8.0, 0, "ALL", "paasche"),
    ]
    base_date_mismatch = [
        make_result_row(3, 2.0, kind="laspeyres"),
        (*make_result_row(3, 8.0, kind="paasche")[:-1], day(1)),
    ]
    store.results.append(
        results(spark, *matching_pair, *level_mismatch, *base_date_mismatch)
    )
    for _ in range(2):
        computation.add_fisher_rows(store)
    assert get_total_fisher_index(store) == {1: 4}
    assert store.results.read().count() == 7
