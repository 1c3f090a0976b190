"""Helpers for building small tables, files and stores inline in tests."""

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pricetide import schemas
from pricetide.sources.bucket import Bucket
from pricetide.sources.store import Store

BASE_DATE = dt.date(2025, 5, 17)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "smallint": pa.int16(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(offset: int) -> dt.date:
    """Return the date `offset` days after `BASE_DATE`."""
    return BASE_DATE + dt.timedelta(days=offset)


def _next_day_load_time(offset: int) -> dt.datetime:
    return dt.datetime.combine(day(offset + 1), dt.time(2))


def make_price_row(
    product: int, price: float | None, on: int = 0, category: int = 1, name=""
) -> tuple:
    return product, category, name, price, day(on), _next_day_load_time(on)


def listed(
    product: int, weight: float = 1.0, on: int = 0, category: int = 1, name=""
) -> tuple:
    return product, category, name, weight, None, 0, day(on), _next_day_load_time(on)


def make_category_row(
    category: int, name: str = "", parent: int | None = 0, weight: float = 1.0
) -> tuple:
    return category, name, 1, weight, None, parent, _next_day_load_time(0)


def make_result_row(
    on: int, index_value: float, category: int | None = None, name="", kind="fisher"
) -> tuple:
    series = ("total", 0, "ALL") if category is None else ("category", category, name)
    return day(on), *series, kind, index_value, BASE_DATE


def raw_price_row(
    row_id: int, product: object, price: object, on: int = 0, file: str = "a.csv"
) -> tuple:
    return row_id, file, str(product), "1", "", str(price), str(day(on))


def create_arrow_table(
    columns: Mapping[str, str], rows: Iterable[Sequence]
) -> pa.Table:
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def create_dataframe(
    spark: SparkSession, columns: Mapping[str, str], rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(columns, rows), schemas.to_ddl(columns)
    )


def prices(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_dataframe(spark, schemas.PRICES.visible_columns, rows)


def products(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_dataframe(spark, schemas.PRODUCTS.visible_columns, rows)


def categories(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_dataframe(spark, schemas.CATEGORIES.visible_columns, rows)


def results(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_dataframe(spark, schemas.RESULTS.columns, rows)


def create_raw_prices_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_dataframe(spark, schemas.RAW_PRICE_COLUMNS, rows)


def populate_store(
    store: Store, price_rows: Sequence[tuple], product_rows: Sequence[tuple]
) -> None:
    """Append the given price and product rows to the store, along with their default category."""
    store.prices.append(prices(store.spark, *price_rows))
    store.products.append(products(store.spark, *product_rows))
    store.categories.append(categories(store.spark, make_category_row(1, "tea")))


def get_total_fisher_index(store: Store) -> dict[int, float]:
    """Return the stored total-level Fisher index, keyed by day offset from `BASE_DATE`."""
    rows = (
        store.results.read()
        .filter("index_level = 'total' AND index_type = 'fisher'")
        .collect()
    )
    assert len(rows) == len({row.date for row in rows})
    return {(row.date - BASE_DATE).days: round(row.index_value, 9) for row in rows}


def write_bucket_files(bucket: Bucket, files: Mapping[str, bytes | str]) -> None:
    for key, content in files.items():
        path = Path(bucket.folder, key)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
