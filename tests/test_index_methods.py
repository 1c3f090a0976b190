"""Tests for index methods that cannot be expressed in SQL and for method-specific behaviour."""

import math
from collections import defaultdict

import numpy as np
import pytest

from pricetide.operators import (
    dynamics,
    imputation,
    joins,
    multilateral,
    unweighted,
    weighted,
)
from pricetide.queries import definitions, methods
from pricetide.queries.analysis import CATEGORY_CONTRIBUTIONS_SQL
from pricetide.session import settings
from tests.support.rows import (
    assert_matches_sql,
    assert_same_rows,
    run_duckdb,
    collect_tuples,
)
from tests.support.tables import (
    BASE_DATE,
    day,
    listed,
    prices,
    products,
    make_price_row,
)


@pytest.fixture
def many_small_tasks(spark):
    """Configure Spark to split even a small category across multiple tasks and Arrow batches."""
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    with settings(spark, conf_overrides):
        yield


def fit_time_product_dummy_regression(panel: list[tuple]) -> list[tuple]:
    """Fit product and date dummy variables to one category's (date, product, price) rows."""
    dates, connected_dates = set(), {BASE_DATE}
    while connected_dates != dates:
        dates = connected_dates
        product_ids = {product for date, product, _ in panel if date in dates}
        connected_dates = {date for date, product, _ in panel if product in product_ids}
    if not dates:
        return []
    columns = [*dates, *product_ids]
    design_matrix = [
        [column in (date, product) for column in columns] for date, product, _ in panel
    ]
    coefficients = np.linalg.lstsq(
        np.array(design_matrix, float), np.log([price for *_, price in panel])
    )[0]
    effects = dict(zip(columns, coefficients))
    counts = {date: sum(row[0] == date for row in panel) for date in dates}
    return [
        (date, counts[date], math.exp(effects[date] - effects[BASE_DATE]))
        for date in dates
    ]


def test_time_product_dummy_matches_full_regression(spark, data_dir, many_small_tasks):
    panels = defaultdict(list)
    for date, product, category, price, _ in collect_tuples(
        run_duckdb(definitions.DAILY_PRICES, data_dir)
    ):
        panels[category].append((date, product, price))
    expected = [
        (category_id, *row)
        for category_id, panel in panels.items()
        for row in fit_time_product_dummy_regression(panel)
    ]
    assert_same_rows(methods.time_product_dummy_index(spark, data_dir), expected)


def test_geks_is_independent_of_partitioning(spark, odd_dir, many_small_tasks):
    assert_matches_sql(
        methods.geks_index(spark, odd_dir), methods.GEKS_INDEX_SQL, odd_dir
    )


def test_geks_is_null_for_week_without_link_period(spark):
    observations = [(1, 10, 2), (1, 20, 9), (2, 10, 9), (2, 30, 16), (3, 10, 23)]
    index_df = multilateral.geks_index(
        prices(spark, *(make_price_row(*observation) for observation in observations))
    )
    expected = [
        (day(2), 2, 1.0),
        (day(9), 2, 2.0),
        (day(16), 1, 6.0),
        (day(23), 0, None),
    ]
    assert_same_rows(index_df.drop("category_id"), expected)


def test_category_weighted_index_matches_recursive_rollup(spark, data_dir):
    def fetch_rows(sql: str) -> list[tuple]:
        return collect_tuples(run_duckdb(sql, data_dir))

    children = defaultdict(list)
    for category, parent, status, *_ in fetch_rows(methods.CATEGORY_TREE_SQL):
        if status == "rooted":
            children[parent or "total"].append(category)
    weight_sql = "SELECT category_id, max(if(isfinite(weight), weight, 0)) FROM category GROUP BY 1"
    weights = dict(fetch_rows(weight_sql))
    direct_indices = {
        (date, category_id): value
        for date, category_id, _, value, _ in fetch_rows(CATEGORY_CONTRIBUTIONS_SQL)
    }
    expected = []

    def roll_up(date, node) -> float | None:
        child_indices = [
            (roll_up(date, child), weights[child]) for child in children[node]
        ]
        valid_children = [
            (value, weight) for value, weight in child_indices if value and weight > 0
        ]
        value = direct_indices.get((date, node))
        if valid_children:
            value = sum(v * w for v, w in valid_children) / sum(
                w for _, w in valid_children
            )
        if value:
            series_key = ("total", 0) if node == "total" else ("category", node)
            expected.append((date, *series_key, value, len(valid_children)))
        return value

    for date in {date for date, _ in direct_indices}:
        roll_up(date, "total")
    assert_same_rows(methods.category_weighted_index(spark, data_dir), expected)


def test_carry_forward_stops_after_max_age(spark):
    prices_df = prices(
        spark,
        make_price_row(1, 10),
        make_price_row(1, 20, on=2),
        make_price_row(9, 1, on=9),
    )
    index_df = imputation.carry_forward_index(
        prices_df, products(spark, listed(1)), BASE_DATE, max_age_days=1
    )
    expected = [
        (day(0), 1.0, 1, 0),
        (day(1), 1.0, 0, 1),
        (day(2), 2.0, 1, 0),
        (day(3), 2.0, 0, 1),
    ]
    assert_same_rows(index_df, expected)


def test_class_mean_imputes_missing_price_from_category_change(spark):
    base_prices = [make_price_row(product_id, 10) for product_id in (1, 2, 3)]
    prices_df = prices(
        spark, *base_prices, make_price_row(1, 40, on=1), make_price_row(3, 10, on=1)
    )
    products_df = products(spark, listed(1), listed(2), listed(3, category=2))
    index_df = imputation.class_mean_index(prices_df, products_df, BASE_DATE)
    assert_same_rows(index_df, [(day(0), 1.0, 1.0, 0.0), (day(1), 2.5, 3.0, 1 / 3)])


def test_adjusted_index_includes_price_increase_on_relaunch(spark):
    relaunch_rows = [
        make_price_row(1, 10, name="green tea"),
        make_price_row(2, 30, on=5, name="tea green"),
    ]
    prices_df = prices(
        spark, *relaunch_rows, make_price_row(3, 10), make_price_row(3, 10, on=5)
    )
    index_df = imputation.relaunch_adjusted_index(
        prices_df, products(spark, listed(1), listed(3)), BASE_DATE
    )
    assert_same_rows(index_df, [(day(0), 1.0, 1.0, 0), (day(5), 1.0, 2.0, 1)])


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, 0])
def test_successor_prices_are_pooled_and_used_only_when_original_is_missing(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    # Untitled rows give the original product prices after its exit. One successor is also in the basket.
    original_rows = [
        make_price_row(1, 10, on=-1, name="tea"),
        make_price_row(1, 10),
        make_price_row(1, 15, on=2),
    ]
    first_successor_rows = [
        make_price_row(2, price, offset, name="tea")
        for offset, price in enumerate([20, 40, 40])
    ]
    second_successor_rows = [
        make_price_row(3, price, offset, name="tea")
        for offset, price in ((1, 10), (3, 30))
    ]
    prices_df = prices(
        spark, *original_rows, *first_successor_rows, *second_successor_rows
    )
    index_df = imputation.relaunch_adjusted_index(
        prices_df, products(spark, listed(1, 3), listed(2)), BASE_DATE
    )
    assert_same_rows(
        index_df,
        [
            (day(0), 1.0, 1.0, 0),
            (day(1), 2.0, (20 * 3 + 40) / 50, 1),
            (day(2), 1.7, (15 * 3 + 40) / 50, 0),
            (day(3), None, 3.0, 1),
        ],
    )


def test_chained_index_includes_new_products_and_links_across_date_gaps(spark):
    prices_df = prices(
        spark,
        make_price_row(1, 10),
        make_price_row(2, 10, on=1),
        make_price_row(2, 30, on=5),
    )
    total_df = unweighted.chained_index(prices_df, BASE_DATE).filter(
        "index_level = 'total'"
    )
    assert_same_rows(
        total_df.select("matched", "index_value"), [(0, 1.0), (0, 1.0), (1, 3.0)]
    )


def test_reweighted_index_is_null_after_missing_chain_link(spark):
    first_period_rows = [make_price_row(1, 10), make_price_row(1, 20, on=1)]
    second_period_rows = [make_price_row(2, 10, on=2), make_price_row(2, 30, on=3)]
    products_df = products(spark, listed(1), listed(2, on=2))
    index_df = weighted.reweighted_index(
        prices(spark, *first_period_rows, *second_period_rows), products_df
    )
    expected = [
        (day(0), day(0), 1.0, 1.0),
        (day(1), day(0), 2.0, 2.0),
        (day(3), day(2), 3.0, None),
    ]
    assert_same_rows(index_df, expected)


def test_price_survival_treats_ongoing_spells_as_censored(spark):
    histories = {1: [5, 6, 6, 7], 2: [5, 6, 6, 6], 3: [5, 6, 6]}
    price_rows = [
        make_price_row(product_id, price, offset)
        for product_id in histories
        for offset, price in enumerate(histories[product_id])
    ]
    total_df = dynamics.price_survival(prices(spark, *price_rows)).filter(
        "index_level = 'total'"
    )
    assert_same_rows(total_df, [("total", 0, 2, 2, 1, 0.5)])
