import datetime as dt
import math

import pytest

from pricetide.operators import cleaning
from pricetide.plans import curation
from pricetide.schemas import RAW_CATEGORY_FIELDS
from tests.support.rows import assert_same_rows
from tests.support.tables import (
    BASE_DATE,
    categories,
    create_raw_prices_df,
    create_dataframe,
    raw_price_row,
    make_category_row,
)


def cells(spark, columns, *rows):
    return create_dataframe(spark, dict.fromkeys(columns, "string"), rows)


def test_columns_match_by_exact_name_and_missing_columns_are_empty(spark):
    header = ["shop", "change_date", "Price", "product_id"]
    raw_df = cells(spark, header, ("x", "20250517", "9", "7"))
    assert_same_rows(cleaning.clean_prices(raw_df), [(7, 0, "", None, BASE_DATE)])


def test_clean_categories_drops_only_invalid_ids(spark):
    rows = [
        ("12.7", " 茶 ", "32768", "?", "?", "?"),
        ("0.4", "dropped", "1", "1", "1", "0"),
    ]
    cleaned_df = cleaning.clean_categories(cells(spark, RAW_CATEGORY_FIELDS, *rows))
    assert_same_rows(cleaned_df, [(12, "茶", 0, 0.0, None, None)])


def test_snapshot_date_defaults_to_today(spark):
    start_date = dt.date.today()
    snapshot_df = cleaning.clean_products(cells(spark, ["product_id"], ("7",)))
    assert start_date <= snapshot_df.first().dt <= dt.date.today()


@pytest.mark.parametrize(
    "text", ["2025-5-17", "20250517", "2025-02-30", "2025-05-17\n", ""]
)
def test_rejects_malformed_snapshot_date(spark, text):
    with pytest.raises(ValueError, match="date"):
        cleaning.clean_products(cells(spark, ["product_id"]), text)


def test_nan_to_null_preserves_other_values(spark):
    df = create_dataframe(
        spark, {"x": "double", "name": "string"}, [(math.nan, "NaN"), (math.inf, None)]
    )
    assert_same_rows(cleaning.nan_to_null(df), [(None, "NaN"), (math.inf, None)])


def test_delivery_is_split_into_quarantined_and_accepted_rows(spark, store):
    raw_df = create_raw_prices_df(
        spark,
        raw_price_row(1, 7, "free"),
        raw_price_row(2, "null", 9),
        raw_price_row(3, "SKU7", 9),
        raw_price_row(4, -7, 9),
        (*raw_price_row(5, 7, 9)[:-1], None),
        (*raw_price_row(6, 7, 9)[:-1], "2025-02-30"),
    )
    rejected_df = curation.quarantine_delivery(store, raw_df).select("row_id", "reason")
    reasons = [
        "id_missing",
        "id_unparsable",
        "id_not_positive",
        "date_missing",
        "date_unparsable",
    ]
    assert_same_rows(rejected_df, enumerate(reasons, start=2))
    accepted_df = store.derived(curation.ACCEPTED_PRICES).read()
    assert_same_rows(accepted_df, [(1, "a.csv", 7, 1, "", None, BASE_DATE)])


def test_repeated_category_merge_changes_only_action(spark, store):
    store.categories.append(
        categories(
            spark,
            make_category_row(1, "tea"),
            make_category_row(1, "tea"),
            make_category_row(2, "old"),
        )
    )
    columns = {"row_id": "bigint", "category_id": "string", "category": "string"}
    updates_df = create_dataframe(
        spark, columns, [(9, "2", "last"), (1, "2", "first"), (2, "3", "new")]
    )

    def merge():
        return curation.merge_category_edition(store, updates_df).select(
            "category", "action"
        )

    assert_same_rows(
        merge(), [("tea", "kept"), ("last", "replaced"), ("new", "inserted")]
    )
    assert_same_rows(
        merge(), [("tea", "kept"), ("last", "replaced"), ("new", "replaced")]
    )
