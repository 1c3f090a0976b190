"""Tests for data quality checks on prices and file deliveries, using hand-computed examples."""

import datetime as dt
import math

from pricetide.operators import files, outliers, quality
from pricetide.plans import curation
from tests.support.rows import assert_same_rows
from tests.support.tables import (
    BASE_DATE,
    categories,
    day,
    populate_store,
    create_dataframe,
    listed,
    make_category_row,
    prices,
    products,
    make_price_row,
)


def end_of_day(day_offset: int) -> dt.datetime:
    return dt.datetime.combine(day(day_offset), dt.time.max)


def with_load_timestamp(day_offset: int, row: tuple) -> tuple:
    return *row[:-1], end_of_day(day_offset)


def test_audit_counts_each_issue_type_and_includes_empty_days(spark):
    duplicate_rows = [
        make_price_row(1, price)
        for price in (math.nan, math.nan, None, None, 0.0, -0.0)
    ]
    reference_check_rows = [
        make_price_row(1, 9, on=2),
        make_price_row(1, 9, on=2, category=0),
        make_price_row(2, 9, on=2),
    ]
    prices_df = prices(
        spark,
        *duplicate_rows,
        *reference_check_rows,
        with_load_timestamp(4, make_price_row(1, 9, on=2, name="other")),
    )
    dimension_dfs = products(spark, listed(1), listed(1)), categories(
        spark, make_category_row(1), make_category_row(1)
    )
    expected = [
        (day(0), 6, 6, 3, 0, 0, 0, 0),
        (day(1), *[0] * 7),
        (day(2), 4, 0, 0, 1, 1, 1, 1),
    ]
    assert_same_rows(quality.audit_prices(prices_df, *dimension_dfs), expected)


def test_flags_outliers_outside_bounds_around_lower_median(spark):
    rows_with_median_eight = [
        make_price_row(1, price) for price in (1.9, 2, 8, 20, 32, 32.1)
    ]
    prices_df = prices(
        spark,
        *rows_with_median_eight,
        make_price_row(1, 999, on=20),
        make_price_row(2, 999),
    )
    expected = [
        (1, 1, BASE_DATE, 1.9, 8.0, "low"),
        (1, 1, BASE_DATE, 32.1, 8.0, "high"),
    ]
    assert_same_rows(outliers.find_outliers(prices_df), expected)


def test_decimal_point_error_is_quarantined_and_excluded_from_index(store):
    populate_store(
        store,
        [
            make_price_row(1, 10),
            make_price_row(1, 11, on=1),
            make_price_row(1, 110, on=1),
        ],
        [listed(1)],
    )
    screened_df = curation.screened_indices(store, BASE_DATE).filter(
        f"date = '{day(1)}'"
    )
    assert_same_rows(screened_df.select("index_value"), [(1.1,)] * 6)
    assert_same_rows(
        store.derived(curation.OUTLIER_REVIEW).read().select("price"), [(110.0,)]
    )


def test_basket_coverage_reports_product_counts_and_base_value_share(spark):
    price_rows = [
        make_price_row(1, 10),
        make_price_row(2, 30),
        make_price_row(1, 99, on=1),
        make_price_row(3, 9, on=2),
    ]
    snapshot_df = products(spark, listed(1), listed(2), listed(3))
    expected = [(day(0), 2, 0, 0, 1.0), (day(1), 1, 1, 0, 0.25), (day(2), 0, 2, 1, 0.0)]
    assert_same_rows(
        quality.basket_coverage(prices(spark, *price_rows), snapshot_df, BASE_DATE),
        expected,
    )


def test_late_base_price_revises_previously_released_days(spark):
    base_prices = [make_price_row(1, 10), with_load_timestamp(3, make_price_row(1, 40))]
    later_prices = [
        make_price_row(1, 40, on=1),
        make_price_row(1, 40, on=2),
        with_load_timestamp(5, make_price_row(1, 40, on=3)),
    ]
    prices_df = prices(spark, *base_prices, *later_prices)
    expected = [
        (day(0), 1.0, 1.0, 1.0),
        (day(1), 4.0, 2.0, 0.5),
        (day(2), 2.0, 2.0, 1.0),
        (day(3), None, 2.0, None),
    ]
    assert_same_rows(
        quality.index_revisions(prices_df, products(spark, listed(1)), BASE_DATE),
        expected,
    )


def test_reports_missing_and_late_daily_deliveries_since_first_file_of_feed(spark):
    arrivals = {
        "20250517": 1,
        "20250519": 4,
        "20250520": 4,
        "20250519_b": 3,
        "20251340_c": 3,
    }
    rows = [
        (f"daily_price/daily_prices_{name}.csv", end_of_day(day_offset))
        for name, day_offset in arrivals.items()
    ]
    listing_df = create_dataframe(
        spark, {"object_key": "string", "last_modified": "timestamp_ntz"}, rows
    )
    missing = [("", day(1), None, "missing"), ("b", day(3), None, "missing")]
    assert_same_rows(
        files.find_delivery_gaps(listing_df), [*missing, ("", day(2), day(4), "late")]
    )
