"""Check file ingestion queries against a plain Python reference that reads one file at a time."""

import pandas as pd

from pricetide.queries import indices, loading, streams
from pricetide.queries.common import BASE_DATE
from pricetide.schemas import (
    CATEGORIES,
    RAW_CATEGORY_FIELDS,
    RAW_PRICE_FIELDS,
    PRICES,
    RAW_PRODUCT_FIELDS,
    PRODUCTS,
)
from tests.support import plain
from tests.support.rows import assert_matches_sql, assert_same_rows


def expected_categories(data_dir):
    return plain.categories(plain.files(data_dir, "categories"))


def expected_products(data_dir):
    return [
        (*row, BASE_DATE) for row in plain.products(plain.files(data_dir, "products"))
    ]


def expected_prices(data_dir):
    return plain.parse_price_rows(plain.files(data_dir, "prices"))


def test_scan_price_files(spark, data_dir):
    files = plain.files(data_dir, "prices")
    expected = [
        (key, *row)
        for key in files
        for row in plain.cells(files[key], RAW_PRICE_FIELDS)
    ]
    assert_same_rows(loading.scan_price_files(spark, data_dir), expected)


def test_import_categories(spark, data_dir):
    assert_same_rows(
        loading.import_categories(spark, data_dir), expected_categories(data_dir)
    )


def test_import_products(spark, data_dir):
    assert_same_rows(
        loading.import_products(spark, data_dir), expected_products(data_dir)
    )


def test_import_prices(spark, data_dir):
    assert_same_rows(loading.import_prices(spark, data_dir), expected_prices(data_dir))


def test_streaming_import_matches_batch_import(spark, data_dir):
    assert_same_rows(
        streams.stream_import_prices(spark, data_dir), expected_prices(data_dir)
    )


def test_import_prices_for_day_loads_only_matching_files(spark, data_dir):
    key_prefixes = (
        "daily_price/daily_prices_20250520.csv",
        "daily_price/daily_prices_20250520_",
    )
    expected = [
        row for row in expected_prices(data_dir) if row[0].startswith(key_prefixes)
    ]
    assert expected
    assert_same_rows(loading.import_prices_for_day(spark, data_dir), expected)


def test_full_import(spark, data_dir):
    dates = [row[-1] for row in expected_prices(data_dir)]
    expected = [
        ("category", len(expected_categories(data_dir)), None, None),
        ("product_full", len(expected_products(data_dir)), BASE_DATE, BASE_DATE),
        ("product_price", len(dates), min(dates), max(dates)),
        ("index_result", 0, None, None),
    ]
    assert_same_rows(loading.full_import(spark, data_dir), expected)


def test_import_and_compute(spark, data_dir, tmp_path):
    expected_tables = (
        (CATEGORIES, expected_categories(data_dir)),
        (PRODUCTS, expected_products(data_dir)),
        (PRICES, [row[1:] for row in expected_prices(data_dir)]),
    )
    for spec, rows in expected_tables:
        pd.DataFrame(rows, columns=list(spec.columns)).to_parquet(
            tmp_path / f"{spec.name}.parquet"
        )
    result_df = loading.import_and_compute(spark, data_dir)
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, indices.COMPUTE_INDICES_SQL, str(tmp_path))


def test_ingest_report(spark, data_dir, caplog):
    expected = []
    for key, content in plain.files(data_dir, "prices").items():
        dates = [plain.day(cell) for (cell,) in plain.cells(content, ["change_date"])]
        date_candidates = [
            *((date, "rows") for date in dates),
            (plain.parse_key_date(key), "key"),
        ]
        date_and_source = next(
            (candidate for candidate in date_candidates if candidate[0]), (None, "none")
        )
        expected.append(
            (
                key,
                len(dates),
                len(plain.parse_price_rows({key: content})),
                *date_and_source,
            )
        )

    assert_same_rows(loading.ingest_report(spark, data_dir), expected)
    warned_keys = {
        record.args[0] for record in caplog.records if record.levelname == "WARNING"
    }
    assert warned_keys == {row[0] for row in expected if row[-1] == "none"}


def test_audit_store_files(spark, data_dir):
    fields_by_role = {
        "categories": RAW_CATEGORY_FIELDS,
        "products": RAW_PRODUCT_FIELDS,
        "prices": RAW_PRICE_FIELDS,
    }
    files = plain.files(data_dir)
    expected = []
    for key, content in files.items():
        role = plain.role(key)
        charset = plain.detect_charset(content)
        missing_fields = None
        if role in fields_by_role and charset != "none":
            header, *_ = plain.records(content) or [[]]
            missing_fields = ",".join(sorted(set(fields_by_role[role]) - set(header)))
        original_key = min(
            other_key for other_key in files if files[other_key] == content
        )
        expected.append(
            (
                key,
                role,
                charset,
                missing_fields,
                None if original_key == key else original_key,
            )
        )
    assert_same_rows(loading.audit_store_files(spark, data_dir), expected)


def test_import_price_file(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    expected = [
        row for row in expected_prices(data_dir) if row[0] == loading.BACKFILL_KEY
    ]
    assert expected
    assert_same_rows(loading.import_price_file(spark, data_dir), expected)


def test_retract_price_files(spark, sample_data, tmp_path):
    data_dir = str(sample_data / "sf0.001")
    retracted_prefix = "daily_price/daily_prices_20250525"
    remaining_rows = [
        row[1:]
        for row in expected_prices(data_dir)
        if not row[0].startswith(retracted_prefix)
    ]
    expected_tables = [
        (CATEGORIES, expected_categories(data_dir)),
        (PRODUCTS, expected_products(data_dir)),
        (PRICES, remaining_rows),
    ]
    for spec, rows in expected_tables:
        pd.DataFrame(rows, columns=list(spec.columns)).to_parquet(
            tmp_path / f"{spec.name}.parquet"
        )
    result_df = loading.retract_price_files(spark, data_dir)
    assert_matches_sql(result_df, indices.COMPUTE_INDICES_SQL, str(tmp_path))
