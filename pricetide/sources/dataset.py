"""A dataset: a read-only directory with one ``<table>.parquet`` file or directory per table."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pricetide import filesystem, schemas
from pricetide.session import create_work_folder
from pricetide.sources.archive import restore_bucket
from pricetide.sources.bucket import Bucket
from pricetide.sources.store import Store


@dataclass
class Dataset:
    """Data at three ingestion stages: archived files, raw string records and typed tables.

    Tables are loaded lazily on first access. Schemas are declared, never inferred.
    """

    spark: SparkSession
    folder: str

    @cached_property
    def categories(self) -> DataFrame:
        return self._read(schemas.CATEGORIES.name, schemas.CATEGORIES.visible_columns)

    @cached_property
    def products(self) -> DataFrame:
        return self._read(schemas.PRODUCTS.name, schemas.PRODUCTS.visible_columns)

    @cached_property
    def prices(self) -> DataFrame:
        return self._read(schemas.PRICES.name, schemas.PRICES.visible_columns)

    @cached_property
    def raw_categories(self) -> DataFrame:
        string_columns = dict.fromkeys(schemas.RAW_CATEGORY_FIELDS, "string")
        return self._read("raw_categories", {"row_id": "bigint", **string_columns})

    @cached_property
    def raw_products(self) -> DataFrame:
        string_columns = dict.fromkeys(schemas.RAW_PRODUCT_FIELDS, "string")
        return self._read("raw_products", {"row_id": "bigint", **string_columns})

    @cached_property
    def raw_prices(self) -> DataFrame:
        return self._read("raw_prices", schemas.RAW_PRICE_COLUMNS)

    @cached_property
    def objects(self) -> DataFrame:
        """An archived bucket, one row per object."""
        columns = {
            "object_key": "string",
            "last_modified": "timestamp_ntz",
            "content": "binary",
        }
        return self._read("store_objects", columns)

    def new_store(self) -> Store:
        """Create a transient store with the three typed tables mounted in place."""
        mounted_tables = {
            schemas.CATEGORIES.name: self.categories,
            schemas.PRODUCTS.name: self.products,
            schemas.PRICES.name: self.prices,
        }
        return Store.transient(self.spark, mounted_tables)

    def new_bucket(self) -> Bucket:
        """Restore all archived objects to a new transient bucket."""
        return restore_bucket(self.objects, create_work_folder(self.spark, "bucket"))

    def _read(self, table_name: str, columns: Mapping[str, str]) -> DataFrame:
        path = filesystem.literal_path(f"{self.folder}/{table_name}.parquet")
        return self.spark.read.schema(schemas.to_ddl(columns)).parquet(path)
