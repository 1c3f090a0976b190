import math

import pytest
from pyspark.sql import functions as F

from pricetide.operators import daily, fixed_base, joins
from pricetide.sources.dataset import Dataset
from tests.support.rows import assert_same_rows
from tests.support.tables import (
    BASE_DATE,
    categories,
    day,
    listed,
    make_category_row,
    prices,
    products,
    make_price_row,
)


def indices(spark, price_rows, product_rows, day_offset: int = 1) -> dict:
    """Return one day's Laspeyres, Paasche and Fisher indices, keyed by category ID or "total"."""
    index_df = fixed_base.build_index_table(
        prices(spark, *price_rows), products(spark, *product_rows), [BASE_DATE]
    )
    return {
        "total" if row.index_level == "total" else row.category_id: pytest.approx(
            row[-3:], 1e-8
        )
        for row in index_df.filter(F.col("date") == day(day_offset)).collect()
    }


def test_daily_price_is_geometric_mean_of_valid_observations(spark):
    prices_df = prices(
        spark,
        *(
            make_price_row(1, price)
            for price in (4.0, 9.0, 0.0, -1.0, None, math.nan, math.inf)
        )
    )
    assert_same_rows(daily.daily_prices(prices_df), [(BASE_DATE, 1, 1, 6.0, 2)])


def test_indices_match_worked_example(spark):
    basket = [
        (101, 0.05, 25.5, 26.0),
        (101, 0.04, 19.0, 18.8),
        (102, 0.03, 5.2, 4.8),
        (102, 0.02, 8.0, 8.5),
        (201, 0.08, 99.0, 95.0),
    ]
    price_rows = [
        make_price_row(product_id, price, offset, category_id)
        for product_id, (category_id, _, *price_history) in enumerate(basket)
        for offset, price in enumerate(price_history)
    ]
    product_rows = [
        listed(product_id, weight) for product_id, (_, weight, *_) in enumerate(basket)
    ]
    assert indices(spark, price_rows, product_rows) == {
        "total": (0.970304742, 0.970906259, 0.970605454),
        101: (1.008353808, 1.008564526, 1.008459161),
        102: (0.993670886, 0.998560755, 0.996112820),
        201: (0.959595960, 0.959595960, 0.959595960),
    }


def test_excludes_products_missing_price_base_price_or_weight(spark):
    complete_rows = [
        make_price_row(1, 10),
        make_price_row(1, 20, on=1),
        make_price_row(2, 30),
        make_price_row(2, 30, on=1),
    ]
    incomplete_rows = [
        make_price_row(3, 5, on=1),
        make_price_row(4, 5),
        make_price_row(5, 5),
        make_price_row(5, 50, on=1),
    ]
    product_rows = [
        *map(listed, [1, 2, 3, 4]),
        listed(5, 0.0),
        listed(5, math.nan),
        listed(5, on=1),
    ]
    assert indices(spark, complete_rows + incomplete_rows, product_rows)["total"] == (
        1.25,
        1.4,
        math.sqrt(1.75),
    )


def test_duplicate_weights_and_multiple_base_prices_each_add_a_term(spark):
    multi_category_rows = [
        make_price_row(1, 10, category=1),
        make_price_row(1, 40, category=2),
        make_price_row(1, 20, 1, 3),
    ]
    constant_price_rows = [make_price_row(2, 30), make_price_row(2, 30, on=1)]
    laspeyres = (20 + 20 + 60) / (10 + 40 + 60)
    paasche = (40 + 10 + 60) / (20 + 20 + 60)
    assert indices(
        spark,
        multi_category_rows + constant_price_rows,
        [listed(1), listed(2), listed(2)],
    ) == {
        "total": (laspeyres, paasche, math.sqrt(laspeyres * paasche)),
        1: (1, 1, 1),
        3: (0.8, 1.25, 1),
    }


def test_results_include_category_names_and_start_at_base_date(spark):
    prices_df = prices(
        spark,
        make_price_row(1, 9, on=-1),
        make_price_row(1, 9),
        make_price_row(2, 9, category=0),
    )
    categories_df = categories(
        spark,
        make_category_row(1, "tea"),
        make_category_row(1, "tea"),
        make_category_row(1, "Tea"),
        make_category_row(7, "unused"),
    )
    results_df = fixed_base.index_results(
        prices_df, products(spark, listed(1), listed(2)), categories_df, BASE_DATE
    )
    name_variant_keys = [("category", 1, "tea"), ("category", 1, "Tea")]
    series_keys = [("total", 0, "ALL"), ("category", 0, ""), *name_variant_keys]
    expected = [(BASE_DATE, *key, "fisher", 1.0, BASE_DATE) for key in series_keys]
    assert_same_rows(results_df.filter("index_type = 'fisher'"), expected)


def test_drops_index_values_that_overflow(spark):
    prices_df = prices(spark, make_price_row(1, 1.0), make_price_row(1, 1e200, on=1))
    input_dfs = prices_df, products(spark, listed(1)), categories(spark)
    results_df = fixed_base.index_results(*input_dfs, BASE_DATE, days=[day(1)])
    assert_same_rows(
        results_df.select("index_type", "index_value"), [("laspeyres", 1e200)] * 2
    )


class TestIndexInvariants:
    @pytest.fixture
    def dataset(self, spark, odd_dir):
        return Dataset(spark, odd_dir)

    @pytest.fixture
    def table(self, dataset):
        return fixed_base.build_index_table(
            dataset.prices, dataset.products, [BASE_DATE]
        )

    def test_fisher_lies_between_laspeyres_and_paasche(self, table):
        assert not table.isEmpty()
        assert table.filter(
            "fisher NOT BETWEEN laspeyres - 1e-12 AND paasche + 1e-12"
        ).isEmpty()

    def test_indices_are_invariant_to_weight_scaling(self, dataset, table):
        scaled_df = dataset.products.withColumn("weight", F.col("weight") * 37)
        assert_same_rows(
            fixed_base.build_index_table(dataset.prices, scaled_df, [BASE_DATE]), table
        )

    def test_indices_scale_with_prices_after_base_date(self, dataset, table):
        def triple_after_base_date(value_col: str, date_col: str):
            return F.col(value_col) * F.when(F.col(date_col) > BASE_DATE, 3).otherwise(
                1
            )

        scaled_df = dataset.prices.withColumn(
            "price", triple_after_base_date("price", "change_date")
        )
        expected_df = table.withColumns(
            {name: triple_after_base_date(name, "date") for name in table.columns[-3:]}
        )
        assert_same_rows(
            fixed_base.build_index_table(scaled_df, dataset.products, [BASE_DATE]),
            expected_df,
        )

    def test_indices_are_unchanged_when_basket_exceeds_broadcast_limit(
        self, dataset, table, monkeypatch
    ):
        monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
        assert_same_rows(
            fixed_base.build_index_table(dataset.prices, dataset.products, [BASE_DATE]),
            table,
        )
