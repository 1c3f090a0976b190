"""Jobs that maintain the derived tables: quarantine, outlier review, history and sketches."""

import logging

from pyspark.sql import DataFrame

from pricetide.operators import catalogue, cleaning, fixed_base, outliers, sketches
from pricetide.parameters import DateLike, as_date
from pricetide.schemas import PRICES, RAW_PRICE_COLUMNS, TableSpec
from pricetide.sources.store import Store

logger = logging.getLogger(__name__)

QUARANTINE = TableSpec(
    name="price_quarantine",
    columns={
        "row_id": "bigint",
        "file_key": "string",
        "reason": "string",
        **RAW_PRICE_COLUMNS,
    },
    sort_by=("row_id",),
)

ACCEPTED_PRICES = TableSpec(
    name="accepted_price",
    columns={"row_id": "bigint", "file_key": "string", **PRICES.columns},
    partition_by="change_date",
)

OUTLIER_REVIEW = TableSpec(
    name="outlier_review",
    columns={
        "product_id": "bigint",
        "category_id": "bigint",
        "change_date": "date",
        "price": "double",
        "median_price": "double",
        "direction": "string",
    },
    sort_by=("product_id", "change_date"),
)

PRODUCT_HISTORY = TableSpec(
    name="product_history",
    columns={
        "product_id": "bigint",
        "version": "int",
        "category_id": "bigint",
        "name": "string",
        "weight": "double",
        "valid_from": "date",
        "valid_to": "date",
    },
    sort_by=("product_id", "version"),
)

PRODUCT_SKETCHES = TableSpec(
    name="product_sketch",
    columns={"date": "date", "category_id": "bigint", "sketch": "binary"},
    sort_by=("date", "category_id"),
)


def _rebuild_table(store: Store, spec: TableSpec, df: DataFrame) -> DataFrame:
    table = store.derived(spec)
    logger.info("Stored %d rows in %s", table.replace(df).rows, spec.name)
    return table.read()


def quarantine_delivery(store: Store, cells: DataFrame) -> DataFrame:
    """Quarantine the price rows that fail cleaning, with a rejection reason for each.

    Overwrites `QUARANTINE` and `ACCEPTED_PRICES` with this delivery and returns the quarantined
    rows. Fails if the accepted and rejected row counts do not add up to the input row count.
    """
    quarantine = store.derived(QUARANTINE)
    rejected_count = quarantine.replace(cleaning.rejected_prices(cells)).rows
    valid_df = cleaning.clean_prices(cells, keep=["row_id", "file_key"])
    accepted_count = store.derived(ACCEPTED_PRICES).replace(valid_df).rows
    input_count = cells.count()
    if accepted_count + rejected_count != input_count:
        raise RuntimeError(
            f"{accepted_count} accepted and {rejected_count} rejected of {input_count} lines"
        )
    logger.info("Accepted %d lines and quarantined %d", accepted_count, rejected_count)
    return quarantine.read()


def merge_category_edition(store: Store, cells: DataFrame) -> DataFrame:
    """Upsert a new version of the category list, keeping one row per category.

    Returns the merged table with each row's ``action``. The existing table stays readable until
    the write completes.
    """
    updates_df = cleaning.clean_categories(cells, keep=["row_id"])
    merged_df = catalogue.merge_categories(store.categories.read(), updates_df)
    logger.info(
        "The category table now has %d rows", store.categories.replace(merged_df).rows
    )
    stored_df = store.categories.read().select(*store.categories.spec.columns)
    return stored_df.join(merged_df.select("category_id", "action"), "category_id")


def build_product_history(store: Store) -> DataFrame:
    """Rebuild and return the SCD Type 2 product history from the product snapshots."""
    return _rebuild_table(
        store, PRODUCT_HISTORY, catalogue.product_history(store.products.read())
    )


def build_product_sketches(store: Store) -> DataFrame:
    """Rebuild and return `PRODUCT_SKETCHES`, for estimating distinct counts over any date range."""
    return _rebuild_table(
        store, PRODUCT_SKETCHES, sketches.compute_product_sketches(store.prices.read())
    )


def trailing_priced_products(store: Store, trailing_days: int = 30) -> DataFrame:
    """Rebuild the sketches and estimate the distinct product count over a trailing window."""
    return sketches.estimate_trailing_products(
        build_product_sketches(store), trailing_days
    )


def screened_indices(store: Store, base_date: DateLike) -> DataFrame:
    """Compute the indices excluding price outliers, and write the outliers to `OUTLIER_REVIEW`."""
    base = as_date(base_date)
    outlier_split = outliers.split_price_outliers(store.prices.read())
    _rebuild_table(store, OUTLIER_REVIEW, outlier_split.outliers)
    products_df = store.products.read()
    categories_df = store.categories.read()
    return fixed_base.index_results(
        outlier_split.kept, products_df, categories_df, base
    )
