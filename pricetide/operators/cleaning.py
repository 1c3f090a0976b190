"""Parse and validate raw string columns into typed rows.

Rows with an invalid id or date are dropped. Other invalid values get a default, so one malformed
field does not discard the whole record. Duplicate rows are kept because they are real observations.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from pricetide.functions.dates import to_date
from pricetide.functions.numbers import to_double, to_integer
from pricetide.functions.text import is_missing, to_text
from pricetide.parameters import DateLike, date_or_today
from pricetide.schemas import RAW_CATEGORY_FIELDS, RAW_PRICE_FIELDS, RAW_PRODUCT_FIELDS


def null_to_zero(number: Column) -> Column:
    return F.coalesce(number, F.lit(0))


def conform_columns(
    raw_df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep``, then ``columns`` by exact name as strings, using ``''`` for missing ones."""
    input_columns = set(raw_df.columns)
    exprs = (
        F.col(name).cast("string") if name in input_columns else F.lit("")
        for name in columns
    )
    return raw_df.select(
        *keep, *(expr.alias(name) for expr, name in zip(exprs, columns))
    )


def _select_with_pushdown_barrier(
    df: DataFrame, conversions: Mapping[str, Column], keep: Sequence[str]
) -> DataFrame:
    """Select the conversions through a single-row generator to block predicate pushdown.

    With a plain select, Spark would inline them into downstream filters and parse values twice.
    """
    row = F.struct(
        *(conversion.alias(name) for name, conversion in conversions.items())
    )
    return df.select(*keep, row.alias("typed")).select(
        *keep, F.inline(F.array("typed"))
    )


def clean_categories(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return typed category rows with a positive id, with the ``keep`` columns first."""
    hierarchy = to_integer(F.col("hierarchy")).try_cast("smallint")
    conversions = {
        "category_id": to_integer(F.col("category_id")),
        "category": to_text(F.col("category")),
        "hierarchy": null_to_zero(hierarchy).cast("smallint"),
        "weight": null_to_zero(to_double(F.col("weight"))),
        "price": to_double(F.col("price")),
        "parent": to_integer(F.col("parent")),
    }
    typed_df = _select_with_pushdown_barrier(
        conform_columns(raw_df, RAW_CATEGORY_FIELDS, keep), conversions, keep
    )
    return typed_df.filter(F.col("category_id") > 0)


def clean_products(
    raw_df: DataFrame, snapshot_date: DateLike | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Return a typed snapshot of the rows with a positive product id, dated today by default."""
    day = date_or_today(snapshot_date)
    conversions = {
        "product_id": to_integer(F.col("product_id")),
        "category_id": null_to_zero(to_integer(F.col("category_id"))),
        "name": to_text(F.col("name")),
        "weight": null_to_zero(to_double(F.col("weight"))),
        "price": to_double(F.col("price")),
        "change_count": null_to_zero(to_integer(F.col("change_count"))),
    }
    typed_df = _select_with_pushdown_barrier(
        conform_columns(raw_df, RAW_PRODUCT_FIELDS, keep), conversions, keep
    )
    return typed_df.filter(F.col("product_id") > 0).withColumn("dt", F.lit(day))


def parse_prices(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse all price rows, including those that fail `has_observation_key`."""
    conversions = {
        "product_id": to_integer(F.col("product_id")),
        "category_id": null_to_zero(to_integer(F.col("category_id"))),
        "name": to_text(F.col("name")),
        "price": to_double(F.col("price")),
        "change_date": to_date(F.col("change_date")),
    }
    return _select_with_pushdown_barrier(
        conform_columns(raw_df, RAW_PRICE_FIELDS, keep), conversions, keep
    )


def has_observation_key() -> Column:
    """Check that a parsed row has a positive product id and a date. The price is not validated."""
    return (F.col("product_id") > 0) & F.col("change_date").isNotNull()


def clean_prices(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return typed price observations with a positive product id and a parsable date."""
    return parse_prices(raw_df, keep).filter(has_observation_key())


def rejected_prices(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that `clean_prices` drops, with the first failed check as ``reason``."""
    raw_id = F.col("product_id")
    raw_date = F.col("change_date")
    product_id = to_integer(raw_id)
    id_error = F.when(is_missing(raw_id), "id_missing").otherwise("id_unparsable")
    date_error = F.when(is_missing(raw_date), "date_missing").otherwise(
        "date_unparsable"
    )
    reason = (
        F.when(product_id.isNull(), id_error)
        .when(product_id <= 0, "id_not_positive")
        .when(to_date(raw_date).isNull(), date_error)
    )
    return _select_with_pushdown_barrier(
        raw_df, {"reason": reason}, raw_df.columns
    ).filter(F.col("reason").isNotNull())


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_columns = [
        f.name for f in df.schema if isinstance(f.dataType, (DoubleType, FloatType))
    ]
    return df.withColumns(
        {name: F.when(~F.isnan(name), F.col(name)) for name in float_columns}
    )
