"""Schemas for the store's tables and their source files."""

from collections.abc import Mapping
from dataclasses import dataclass, field


def to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class TableSpec:
    """Schema and layout of one stored table.

    Attributes:
        columns: SQL type of each column that a writer supplies.
        stamp: Audit column that the store sets to the write timestamp, in UTC.
        lineage: Optional columns that identify a row's source; read only on request.
        partition_by: Column used to partition the table into directories.
        sort_by: Sort order within files, which enables row group skipping via Parquet statistics.
        bulk: Whether a partition can be too large for one task, so writes must split it.
    """

    name: str
    columns: Mapping[str, str]
    stamp: str | None = None
    lineage: Mapping[str, str] = field(default_factory=dict)
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()
    bulk: bool = True

    @property
    def visible_columns(self) -> dict[str, str]:
        return {**self.columns, **({self.stamp: "timestamp_ntz"} if self.stamp else {})}

    @property
    def stored_columns(self) -> dict[str, str]:
        return {**self.visible_columns, **self.lineage}


CATEGORIES = TableSpec(
    name="category",
    columns={
        "category_id": "bigint",
        "category": "string",
        "hierarchy": "smallint",
        "weight": "double",
        "price": "double",
        "parent": "bigint",
    },
    stamp="load_time",
    sort_by=("category_id",),
)

PRODUCTS = TableSpec(
    name="product_full",
    columns={
        "product_id": "bigint",
        "category_id": "bigint",
        "name": "string",
        "weight": "double",
        "price": "double",
        "change_count": "bigint",
        "dt": "date",
    },
    stamp="load_time",
    partition_by="dt",
    sort_by=("product_id",),
)

PRICES = TableSpec(
    name="product_price",
    columns={
        "product_id": "bigint",
        "category_id": "bigint",
        "name": "string",
        "price": "double",
        "change_date": "date",
    },
    stamp="load_time",
    lineage={"source_file": "string", "record_number": "bigint"},
    partition_by="change_date",
    sort_by=("product_id",),
)

RESULTS = TableSpec(
    name="index_result",
    columns={
        "date": "date",
        "index_level": "string",
        "category_id": "bigint",
        "category_name": "string",
        "index_type": "string",
        "index_value": "double",
        "base_date": "date",
    },
    stamp="compute_time",
    partition_by="date",
    sort_by=("index_level", "category_id", "index_type"),
    bulk=False,
)

CORE_TABLES = (CATEGORIES, PRODUCTS, PRICES, RESULTS)

# Expected header names for each type of source file.
RAW_CATEGORY_FIELDS = (
    "category_id",
    "category",
    "hierarchy",
    "weight",
    "price",
    "parent",
)
RAW_PRODUCT_FIELDS = (
    "product_id",
    "category_id",
    "name",
    "weight",
    "price",
    "change_count",
)
RAW_PRICE_FIELDS = ("product_id", "category_id", "name", "price", "change_date")

# Raw price records already split into fields, with their line number and source file.
RAW_PRICE_COLUMNS = {
    "row_id": "bigint",
    **dict.fromkeys(("file_key", *RAW_PRICE_FIELDS), "string"),
}

# Labels used in the result table.
INDEX_TYPES = ("laspeyres", "paasche", "fisher")
TOTAL_LEVEL = "total"
CATEGORY_LEVEL = "category"
TOTAL_ID = 0
TOTAL_NAME = "ALL"
