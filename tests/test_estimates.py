"""Tests that sketch and sampling estimates stay within their error bounds."""

import pytest
from pyspark.sql import functions as F

from pricetide.operators import sampling, sketches
from pricetide.queries import definitions as sql
from pricetide.queries import estimates
from pricetide.sources.dataset import Dataset
from tests.support.rows import assert_same_rows, run_duckdb, collect_tuples
from tests.support.tables import BASE_DATE, day, prices, make_price_row

_USABLE_PRICES_SQL = sql.expand_index_levels(
    f"FROM product_price WHERE {sql.USABLE_PRICE}"
)

_EXACT_INDEX_SQL = f"""
    WITH sums AS (
        SELECT date, sum(price * weight) AS c, sum(base_price * weight) AS b
        FROM ({sql.MATCHED_TERMS}) GROUP BY date, product_id
    ),
    totals AS (SELECT date, sum(c) / sum(b) AS laspeyres FROM sums GROUP BY date)
    SELECT date, count(*), laspeyres, sqrt(sum((c - laspeyres * b) ** 2)) / sum(b)
    FROM sums JOIN totals USING (date) GROUP BY date, laspeyres ORDER BY date
"""


@pytest.fixture(scope="module")
def large_dir(sample_data) -> str:
    """Return the path of a dataset too large for the sketches to retain every value."""
    return str(sample_data / "sf0.1")


@pytest.fixture(params=["large_dir", "odd_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_trailing_product_counts(spark, any_dir):
    exact_sql = f"""
        WITH seen AS (
            SELECT DISTINCT change_date, product_id, category_id, index_level FROM ({_USABLE_PRICES_SQL})
        ),
        spread AS (SELECT *, unnest(range(30))::INT AS age FROM seen)
        SELECT change_date + age, index_level, category_id, count(DISTINCT product_id)
        FROM spread GROUP BY ALL HAVING min(age) = 0
    """
    exact_counts = {
        row[:3]: row[3] for row in collect_tuples(run_duckdb(exact_sql, any_dir))
    }
    approx_counts = {
        row[:3]: row[3]
        for row in collect_tuples(estimates.approx_priced_products(spark, any_dir))
    }
    assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_sketches_estimate_product_counts_for_date_range(spark):
    price_rows = [
        make_price_row(1, 9),
        make_price_row(1, 9, 1, category=2),
        make_price_row(2, 9, 1),
        make_price_row(3, 9, 2),
    ]
    sketches_df = sketches.compute_product_sketches(prices(spark, *price_rows))
    counts_df = sketches.estimate_products_between(sketches_df, BASE_DATE, day(1))
    assert_same_rows(
        counts_df, [("total", 0, 2), ("category", 1, 2), ("category", 2, 1)]
    )


def test_price_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, any_dir
):
    groups_sql = f"""
        SELECT date_trunc('month', change_date)::DATE, index_level, category_id,
               list(price ORDER BY price)
        FROM ({_USABLE_PRICES_SQL}) GROUP BY ALL
    """
    groups = {
        row[:3]: row[3] for row in collect_tuples(run_duckdb(groups_sql, any_dir))
    }
    rows = collect_tuples(estimates.approx_price_quantiles(spark, any_dir))
    assert {row[:3]: row[3] for row in rows} == {
        key: len(group) for key, group in groups.items()
    }
    for row in rows:
        sorted_prices, count = groups[row[:3]], row[3]
        for quantile, value in zip((0.1, 0.5, 0.9), row[4:]):
            min_rank = int((quantile - 0.01) * count)
            max_rank = int((quantile + 0.01) * count)
            assert value in sorted_prices[min_rank : max_rank + 1]


def test_ten_percent_sample_approximates_exact_index(spark, large_dir):
    exact_rows = collect_tuples(run_duckdb(_EXACT_INDEX_SQL, large_dir))
    sampled_rows = collect_tuples(
        estimates.sampled_index(spark, large_dir).orderBy("date")
    )
    assert sampled_rows[0][1] == pytest.approx(exact_rows[0][1] / 10, rel=0.15)
    is_close = [
        abs(estimate - laspeyres) <= 12 * std_error + 1e-9
        for (*_, estimate), (*_, laspeyres, std_error) in zip(
            sampled_rows, exact_rows, strict=True
        )
    ]
    assert sum(is_close) >= 0.9 * len(exact_rows)


def test_sampled_index_is_exact_for_small_basket(spark, odd_dir):
    exact_rows = [
        row[:3] for row in collect_tuples(run_duckdb(_EXACT_INDEX_SQL, odd_dir))
    ]
    assert_same_rows(estimates.sampled_index(spark, odd_dir), exact_rows)


def test_bootstrap_error_matches_linearised_standard_error(spark, large_dir):
    exact_rows = collect_tuples(run_duckdb(_EXACT_INDEX_SQL, large_dir))
    errors_df = estimates.bootstrap_index_error(spark, large_dir)
    assert_same_rows(
        errors_df.select("date", "products", "laspeyres"),
        [row[:3] for row in exact_rows],
    )
    for row, (*_, expected_error) in zip(
        errors_df.orderBy("date").collect(), exact_rows
    ):
        assert row.std_error == pytest.approx(expected_error, rel=0.3, abs=1e-9)
        assert row.low_value - 1e-9 <= row.laspeyres <= row.high_value + 1e-9


@pytest.mark.parametrize(
    "estimate",
    [
        sampling.bootstrap_index_error,
        lambda *args: sampling.sampled_index(*args, 0.5, 1),
    ],
    ids=["bootstrap", "sample"],
)
def test_sampling_is_independent_of_row_order(spark, odd_dir, estimate):
    dataset = Dataset(spark, odd_dir)
    shuffled_df = dataset.prices.repartition(5).sortWithinPartitions(F.rand(1))
    expected_df = estimate(dataset.prices, dataset.products, BASE_DATE)
    assert_same_rows(estimate(shuffled_df, dataset.products, BASE_DATE), expected_df)
