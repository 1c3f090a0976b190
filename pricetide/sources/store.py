"""The data store: four core tables and any derived tables under one root directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from pricetide import schemas
from pricetide.schemas import TableSpec
from pricetide.session import create_work_folder
from pricetide.sources.table import Table


class Store:
    """Tables for categories, product snapshots, price observations and index results.

    ``mounted`` maps table names to existing DataFrames that are included without being copied.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        mounted: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = {
            spec.name: Table(
                spark, self._folder(spec), spec, (mounted or {}).get(spec.name)
            )
            for spec in schemas.CORE_TABLES
        }
        self.categories = self.tables[schemas.CATEGORIES.name]
        self.products = self.tables[schemas.PRODUCTS.name]
        self.prices = self.tables[schemas.PRICES.name]
        self.results = self.tables[schemas.RESULTS.name]

    @classmethod
    def transient(
        cls, spark: SparkSession, mounted: Mapping[str, DataFrame] | None = None
    ) -> "Store":
        """Create a temporary store in the shared work directory, deleted on application exit."""
        return cls(spark, create_work_folder(spark, "store"), mounted)

    def table(self, name: str) -> Table:
        """Return a core table by name."""
        if name not in self.tables:
            raise ValueError(
                f"unknown table {name!r}; the store has {', '.join(self.tables)}"
            )
        return self.tables[name]

    def derived(self, spec: TableSpec) -> Table:
        """Return a derived table, stored alongside the core tables."""
        return Table(self.spark, self._folder(spec), spec)

    def create_tables(self) -> None:
        """Create any missing core tables."""
        for table in self.tables.values():
            table.create()

    def checkpoint_folder(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this store."""
        return f"{self.root}/checkpoints/{stream_name}"

    def register_views(self) -> None:
        """Register a snapshot of each existing core table as a temp view of the same name."""
        for name, table in self.tables.items():
            if table.exists():
                table.read().createOrReplaceTempView(name)
            else:
                self.spark.catalog.dropTempView(name)

    def _folder(self, spec: TableSpec) -> str:
        return f"{self.root}/{spec.name}"
