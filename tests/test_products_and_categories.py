"""Tests for product history, category trees, relaunches and contributions using worked examples."""

import math
import random

import pyarrow.parquet as pq
import pytest

from pricetide.operators import catalogue, contributions, dynamics, relaunches, tree
from pricetide.queries import analysis
from pricetide.schemas import PRICES
from tests.support.rows import assert_matches_sql, assert_same_rows
from tests.support.tables import (
    BASE_DATE,
    create_arrow_table,
    categories,
    day,
    create_dataframe,
    listed,
    make_category_row,
    prices,
    products,
    make_price_row,
)


def test_product_version_closes_on_attribute_change_or_absence_from_snapshot(spark):
    weights = {0: math.nan, 1: 0.0, 2: 5.0, 4: 5.0}
    product_rows = [listed(1, weight, offset) for offset, weight in weights.items()]
    history_df = catalogue.product_history(
        products(spark, *product_rows, listed(2, on=3))
    )
    versions_df = history_df.filter("product_id = 1").drop(
        "product_id", "category_id", "name"
    )
    expected = [
        (1, 0.0, day(0), day(2)),
        (2, 5.0, day(2), day(3)),
        (3, 5.0, day(4), None),
    ]
    assert_same_rows(versions_df, expected)


def test_category_tree_classifies_rooted_orphaned_and_cyclic_nodes(spark):
    parents = {1: None, 2: 1, 3: 2, 4: 99, 5: 4, 6: 6, 7: 6}
    categories_df = categories(
        spark,
        *(
            make_category_row(category_id, parent=parent)
            for category_id, parent in parents.items()
        ),
    )
    unrooted = [(4, "orphan"), (5, "orphan"), (6, "loop"), (7, "loop")]
    expected = [
        (1, "rooted", 1, "1"),
        (2, "rooted", 2, "1/2"),
        (3, "rooted", 3, "1/2/3"),
    ]
    tree_df = tree.category_tree(categories_df).select(
        "category_id", "status", "depth", "path"
    )
    assert_same_rows(tree_df, expected + [(*row, None, None) for row in unrooted])


@pytest.mark.parametrize("length", [4, 8, 12, 400])
def test_relaunch_requires_80_percent_title_similarity(spark, length):
    def make_title(extra_words: int) -> str:
        return " ".join(f"w{n}" for n in range(length + extra_words))

    price_rows = [
        make_price_row(1, 9, on=0, name=make_title(0)),
        make_price_row(2, 9, on=30, name=make_title(length // 4)),
        make_price_row(3, 9, on=30, name=make_title(length // 4 + 1)),
        make_price_row(4, 9, on=31, name=make_title(0)),
        make_price_row(5, 9, on=31, name=make_title(0), category=2),
    ]
    assert_same_rows(
        relaunches.relaunch_chains(prices(spark, *price_rows)),
        [(2, 1, 1, 1), (4, 2, 1, 2)],
    )


def test_relaunch_chains_match_brute_force_for_templated_titles(spark, tmp_path):
    rng = random.Random(0)

    def make_title() -> str:
        template = [f"common{n}" for n in range(rng.choice([3, 6, 7, 10, 11, 20]))]
        variant_words = [
            f"{cardinality}-{rng.randrange(cardinality)}"
            for cardinality in (3, 10, 40, 900)
        ]
        return " ".join(
            word for word in template + variant_words if rng.random() < 0.93
        )

    price_rows = [
        make_price_row(product_id, 9, rng.randrange(90), name=make_title())
        for product_id in range(1500)
    ]
    arrow_table = create_arrow_table(PRICES.visible_columns, price_rows)
    pq.write_table(arrow_table, tmp_path / f"{PRICES.name}.parquet")
    chains_df = analysis.relaunch_chains(spark, str(tmp_path))
    assert_matches_sql(chains_df, analysis.RELAUNCH_CHAINS_SQL, str(tmp_path))


def test_relaunch_chains_match_brute_force_for_edited_titles_of_varying_length(
    spark, tmp_path
):
    rng = random.Random(0)
    vocabulary = [f"w{n}" for n in range(200)]
    price_rows = []
    for word_count in (9, 12, 14, 15, 19, 20, 24, 26, 39, 41, 98, 104):
        title_words = rng.sample(vocabulary, word_count)
        for _ in range(12):
            retained_words = rng.sample(
                title_words, word_count - rng.randint(0, word_count // 8)
            )
            name = " ".join(
                retained_words + rng.sample(vocabulary, rng.randint(0, word_count // 8))
            )
            price_rows.append(
                make_price_row(len(price_rows), 9, rng.randrange(40), name=name)
            )
    pq.write_table(
        create_arrow_table(PRICES.visible_columns, price_rows),
        tmp_path / f"{PRICES.name}.parquet",
    )
    chains_df = analysis.relaunch_chains(spark, str(tmp_path))
    assert_matches_sql(chains_df, analysis.RELAUNCH_CHAINS_SQL, str(tmp_path))


def test_signatures_rarely_collide_for_unrelated_titles_from_small_vocabulary(spark):
    rng = random.Random(0)
    vocabulary = [f"w{n}" for n in range(240)]
    titles = [
        (product_id, " ".join(rng.sample(vocabulary, 12))) for product_id in range(3000)
    ]
    constant_exprs = "12 size", "1 category_id", "0 first_day", "0 last_day"
    profiles_df = create_dataframe(
        spark, {"product_id": "bigint", "name": "string"}, titles
    ).selectExpr("product_id", "split(name, ' ') words", *constant_exprs)
    signature_counts_df = (
        relaunches.build_long_title_signatures(profiles_df).groupBy("signature").count()
    )
    assert signature_counts_df.filter("count > 1").count() < len(titles) / 10


def test_temporary_drop_is_discount_and_persistent_drop_starts_new_spell(spark):
    price_history = {0: 10, 3: 10, 4: 9, 5: 10, 6: 5, 7: 5}
    prices_df = prices(
        spark,
        *(make_price_row(1, price, offset) for offset, price in price_history.items()),
    )
    assert_same_rows(
        dynamics.temporary_discounts(prices_df), [(day(4), 1, 1, 9.0, 10.0, 0.9)]
    )
    spells_df = dynamics.price_spells(prices_df).select("start_date", "priced_days")
    assert_same_rows(spells_df, [(day(0), 2), (day(4), 1), (day(5), 1), (day(6), 2)])


class TestIndexContributions:
    """Test a basket with base values of 5, 45, 45 and 5 and price relatives of 0.2, 1, 1.2 and 3."""

    @pytest.fixture
    def on_next_day(self, spark):
        histories = {1: (5, 1), 2: (45, 45), 3: (45, 54), 4: (5, 15)}
        price_rows = [
            make_price_row(product_id, price, offset, product_id % 2)
            for product_id in histories
            for offset, price in enumerate(histories[product_id])
        ]
        input_dfs = prices(spark, *price_rows), products(spark, *map(listed, histories))
        return (
            lambda analysis_fn: analysis_fn(*input_dfs, BASE_DATE)
            .filter(f"date = '{day(1)}'")
            .drop("date")
        )

    def test_category_contributions(self, on_next_day):
        expected = [(0, 0.5, 1.2, 0.1), (1, 0.5, 1.1, 0.05)]
        assert_same_rows(on_next_day(contributions.category_contributions), expected)

    def test_top_product_movers(self, on_next_day):
        expected = [(1, 4, 3.0, 0.1), (2, 3, 1.2, 0.09), (3, 1, 0.2, -0.04)]
        assert_same_rows(on_next_day(contributions.top_product_movers), expected)

    def test_core_index_trims_both_tails(self, on_next_day):
        assert_same_rows(on_next_day(contributions.core_index), [(1.0, 1.1, 1.15)])
