"""Tests for baskets, time series and index methods, using small hand-computed examples."""

import datetime as dt
import math

import pytest

from pricetide.operators import (
    base_dates,
    basket,
    decomposition,
    dynamics,
    fixed_base,
    imputation,
    quality,
    relaunches,
    reports,
    series,
    tree,
    unweighted,
    weighted,
)
from pricetide.sources.dataset import Dataset
from tests.support.rows import assert_same_rows, collect_tuples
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

NEXT_DAY_FILTER = f"date = '{day(1)}'"


@pytest.fixture
def seen(spark):
    """Return two days of prices: product 1 doubles from 10 and product 2 halves from 30."""
    return prices(
        spark,
        make_price_row(1, 10),
        make_price_row(2, 30),
        make_price_row(1, 20, 1),
        make_price_row(2, 15, 1),
    )


@pytest.fixture
def snapshots(spark):
    """Return product snapshots with weights 3 and 1 on the base date, then 1 and 4 the next day."""
    return products(
        spark, listed(1, 3), listed(2, 1), listed(1, 1, on=1), listed(2, 4, on=1)
    )


def test_price_joins_to_every_base_price_and_weight_of_its_product(spark):
    prices_df = prices(
        spark,
        make_price_row(1, 4),
        make_price_row(1, 9, category=2),
        make_price_row(1, 6, on=1),
    )
    snapshot_df = products(spark, listed(1, 1), listed(1, 5), listed(1, 0), listed(2))
    terms_df = basket.matched_terms(prices_df, snapshot_df, BASE_DATE).filter(
        NEXT_DAY_FILTER
    )
    expected = [
        (day(1), 1, 1, base_category_id, 6.0, base_price, weight)
        for base_category_id, base_price in ((1, 4.0), (2, 9.0))
        for weight in (1.0, 5.0)
    ]
    assert_same_rows(terms_df, expected)


def test_coverage_and_date_range_ignore_invalid_values(spark):
    prices_df = prices(
        spark,
        make_price_row(1, 0),
        make_price_row(1, 5, 1),
        make_price_row(1, 6, 1),
        make_price_row(2, 5, 3),
    )
    snapshot_df = products(spark, listed(1), listed(1), listed(2, 0), listed(1, on=2))
    expected_counts = [(day(0), 2, 0), (day(1), 0, 1), (day(2), 1, 0), (day(3), 0, 1)]
    coverage_df = base_dates.base_coverage(prices_df, snapshot_df)
    assert_same_rows(coverage_df, [(*row, day(1), day(3)) for row in expected_counts])
    assert collect_tuples(base_dates.price_date_range(prices_df)) == [(day(1), day(3))]
    assert collect_tuples(base_dates.price_date_range(prices(spark))) == [(None, None)]


def test_preview_sorts_by_date_level_category_and_type(spark):
    sorted_rows = [
        make_result_row(0, 1.0, 2),
        make_result_row(0, 2.0, 2, kind="paasche"),
        make_result_row(0, 3.0, 10),
    ]
    results_df = results(
        spark,
        make_result_row(1, 5.0, 1),
        make_result_row(0, 4.0),
        *reversed(sorted_rows),
    )
    preview_df = reports.preview_results(results_df, limit=4).select(
        "position", "index_value"
    )
    assert collect_tuples(preview_df) == [(1, 1.0), (2, 2.0), (3, 3.0), (4, 4.0)]


def test_each_snapshot_date_is_used_as_base_date(seen, snapshots):
    totals_df = fixed_base.indices_for_all_bases(seen, snapshots).filter(
        "index_level = 'total'"
    )
    expected = [
        (BASE_DATE, BASE_DATE, 1.0, 1.0),
        (BASE_DATE, day(1), 75 / 60, 127.5 / 75),
        (day(1), day(1), 1.0, 1.0),
    ]
    assert_same_rows(
        totals_df.select("base_date", "date", "laspeyres", "paasche"), expected
    )


def test_index_movements_use_calendar_day_windows(spark):
    results_df = results(
        spark, make_result_row(0, 1.0), make_result_row(1, 2.0), make_result_row(7, 4.0)
    )
    expected = [
        (day(0), None, None, 1.0),
        (day(1), 2.0, None, 1.5),
        (day(7), None, 4.0, 3.0),
    ]
    movements_df = series.index_movements(results_df).select(
        "date", "day_ratio", "week_ratio", "mean_7d"
    )
    assert_same_rows(movements_df, expected)


def test_month_over_month_ratio_requires_consecutive_months(spark):
    results_df = results(
        spark,
        make_result_row(0, 3.0),
        make_result_row(14, 1.0),
        make_result_row(15, 5.0),
        make_result_row(80, 7.0),
    )
    monthly_df = series.monthly_indices(results_df).drop(
        "index_level", "category_id", "index_type"
    )
    expected = [(5, 2, 2.0, 1.0, None), (6, 1, 5.0, 5.0, 2.5), (8, 1, 7.0, 7.0, None)]
    assert_same_rows(
        monthly_df, [(dt.date(2025, month, 1), *rest) for month, *rest in expected]
    )


def test_rebase_scales_reference_period_mean_to_100(spark):
    results_df = results(
        spark,
        make_result_row(0, 1.0),
        make_result_row(1, 3.0),
        make_result_row(2, 5.0),
        make_result_row(0, 9.0, 1),
    )
    rebased_df = series.rebase(results_df, day(1), day(2)).select(
        "date", "rebased_value"
    )
    assert_same_rows(rebased_df, [(day(0), 25.0), (day(1), 75.0), (day(2), 125.0)])


def test_jevons_dutot_and_carli_differ_on_opposite_price_changes(seen):
    indices_df = unweighted.elementary_indices(seen, BASE_DATE).filter(NEXT_DAY_FILTER)
    assert_same_rows(indices_df, [(day(1), 1, 2, 1.0, 35 / 40, 1.25)])


def test_current_weight_indices_use_later_snapshot(seen, snapshots):
    laspeyres, paasche = 75 / 60, 80 / 130
    # The exponents average the base value shares (1/2, 1/2) and the current shares (1/4, 3/4).
    tornqvist = 2 ** (3 / 8) * 0.5 ** (5 / 8)
    expected = [
        (day(1), 2, laspeyres, paasche, math.sqrt(laspeyres * paasche), tornqvist)
    ]
    assert_same_rows(
        weighted.current_weight_indices(seen, snapshots, BASE_DATE).filter(
            NEXT_DAY_FILTER
        ),
        expected,
    )


def test_price_change_statistics_compare_consecutive_days(spark):
    next_day_rows = [
        make_price_row(n, price, 1) for n, price in enumerate([20, 80, 5, 10])
    ]
    prices_df = prices(
        spark,
        *(make_price_row(n, 10) for n in range(5)),
        *next_day_rows,
        make_price_row(4, 99, on=2),
    )
    assert_same_rows(
        dynamics.price_change_statistics(prices_df), [(day(1), 1, 4, 2, 1, 4.0, 0.5)]
    )


def test_subtree_index_includes_products_of_descendant_categories(spark, snapshots):
    prices_by_product = {1: (10, 20), 2: (30, 15)}
    price_rows = [
        make_price_row(n, price, day_offset, n)
        for n in prices_by_product
        for day_offset, price in enumerate(prices_by_product[n])
    ]
    categories_df = categories(
        spark, make_category_row(1), make_category_row(2, parent=1)
    )
    indices_df = tree.subtree_indices(
        prices(spark, *price_rows), snapshots, categories_df, BASE_DATE
    ).filter(NEXT_DAY_FILTER)
    expected = [(1, 1, 2, 75 / 60), (2, 2, 1, 0.5)]
    assert_same_rows(
        indices_df.select("category_id", "depth", "terms", "laspeyres"), expected
    )


def test_index_change_decomposes_into_price_entry_and_exit_effects(spark):
    daily_quotes = [{1: 10, 2: 10, 3: 10}, {1: 10, 2: 30}, {1: 20, 3: 60}, {2: 30}]
    price_rows = [
        make_price_row(n, price, day_offset)
        for day_offset, quotes in enumerate(daily_quotes)
        for n, price in quotes.items()
    ]
    snapshot_df = products(spark, *map(listed, daily_quotes[0]))
    decomposition_df = decomposition.decompose_changes(
        prices(spark, *price_rows), snapshot_df, BASE_DATE
    )
    expected = [
        (day(0), 2, 0, 1, 2.0, 2.0, 1.0, 1.0),
        (day(1), 1, 1, 1, 2.0, 2.0, 2.0, 0.5),
        (day(2), 0, 1, 2, 0.75, None, None, None),
    ]
    assert_same_rows(
        decomposition_df.filter("category_id = 0").select(decomposition_df.columns[3:]),
        expected,
    )


def test_category_without_prices_is_imputed_from_other_categories(spark):
    price_rows = [
        make_price_row(1, 5),
        make_price_row(2, 5),
        make_price_row(3, 90),
        make_price_row(1, 10, on=1),
    ]
    snapshot_df = products(spark, listed(1), listed(2), listed(3, category=2))
    index_df = imputation.class_mean_index(
        prices(spark, *price_rows), snapshot_df, BASE_DATE
    )
    assert_same_rows(index_df, [(day(0), 1.0, 1.0, 0.0), (day(1), 2.0, 2.0, 0.95)])


def test_imputed_share_equals_unpriced_value_share(spark, data_dir):
    input_dfs = Dataset(spark, data_dir).prices, Dataset(spark, data_dir).products
    coverage_df = quality.basket_coverage(*input_dfs, BASE_DATE).filter(
        "priced_products > 0"
    )
    imputed_df = imputation.class_mean_index(*input_dfs, BASE_DATE).select(
        "date", "imputed_share"
    )
    assert_same_rows(
        imputed_df, collect_tuples(coverage_df.selectExpr("date", "1 - value_share"))
    )


def test_product_observed_before_base_date_is_not_a_relaunch(spark):
    existing_product_rows = [
        make_price_row(2, 20, day_offset, name="green tea") for day_offset in (-2, 3)
    ]
    prices_df = prices(
        spark,
        make_price_row(1, 10, name="green tea"),
        *existing_product_rows,
        make_price_row(3, 10),
        make_price_row(3, 10, 3),
    )
    assert relaunches.relaunch_chains(prices_df).isEmpty()
    index_df = imputation.relaunch_adjusted_index(
        prices_df, products(spark, listed(1), listed(3)), BASE_DATE
    )
    assert_same_rows(index_df, [(day(0), 1.0, 1.0, 0), (day(3), 1.0, 1.0, 0)])
