"""Export tables and index results as CSV for use outside Spark."""

import datetime as dt
import logging

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.operators import cleaning, reports
from pricetide.parameters import DateLike
from pricetide.schemas import CATEGORY_LEVEL
from pricetide.sources.csv_export import read_records, write_csv, write_lines
from pricetide.sources.store import Store

logger = logging.getLogger(__name__)


def export_results(
    store: Store,
    folder: str,
    start_date: DateLike | None = None,
    end_date: DateLike | None = None,
    name: str | None = None,
    file_format: str = "csv",
) -> str:
    """Export both index levels in report order, for spreadsheets. Returns the output directory."""
    if file_format.lower() != "csv":
        raise ValueError(
            f"unknown export format {file_format!r}; only csv is supported"
        )
    results_df = store.results.read()
    export_df = reports.select_results(
        results_df, start_date=start_date, end_date=end_date
    )
    if export_df.isEmpty():
        raise ValueError("there are no index rows to export")
    path = (
        f"{folder}/{name or dt.datetime.now().strftime('index_result_%Y%m%d_%H%M%S')}"
    )
    write_csv(export_df.orderBy(*reports.REPORT_ORDER), path, byte_order_mark=True)
    min_date, max_date = results_df.agg(F.min("date"), F.max("date")).first()
    logger.info(
        "The stored indices run from %s to %s; exported to %s", min_date, max_date, path
    )
    return path


def export_table(store: Store, table_name: str, path: str) -> None:
    """Export a core table as plain CSV without its audit column. NaN becomes an empty field."""
    table = store.table(table_name)
    write_csv(cleaning.nan_to_null(table.read().select(*table.spec.columns)), path)


def export_category_matrix(
    store: Store, path: str, index_type: str = "fisher"
) -> dict[int, str]:
    """Write one row per date and one column per category. Returns column labels by category id.

    Each CSV line is built as a string from one array per date, so the schema width does not limit
    the number of categories.
    """
    results_df = reports.select_results(
        store.results.read(), CATEGORY_LEVEL, index_types=[index_type]
    )
    labels = dict(
        reports.build_category_labels(results_df).orderBy("category_id").collect()
    )
    # No category label ends in '#', so the suffix avoids a column name collision.
    date_label = "date#" if "date" in labels.values() else "date"

    def prepend_delimiters(cell: Column, index: Column) -> Column:
        prev_position = F.coalesce(F.get("cells", index - 1)["place"], F.lit(0))
        return F.concat(
            F.repeat(F.lit(","), cell["place"] - prev_position), cell["value"]
        )

    padding = F.repeat(F.lit(","), len(labels) - F.element_at("cells", -1)["place"])
    line = F.concat(
        "date", F.array_join(F.transform("cells", prepend_delimiters), ""), padding
    )
    lines_df = (
        results_df.join(_build_label_lookup(store.spark, labels), "category_id")
        .groupBy("date", "place")
        .agg(F.max("index_value").cast("string").alias("value"))
        .groupBy(F.col("date").cast("string").alias("date"))
        .agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("cells"))
        .orderBy("date")
        .select(line.alias("line"))
    )
    write_lines(lines_df, path, [date_label, *labels.values()])
    return labels


def read_category_matrix(
    spark: SparkSession, path: str, labels: dict[int, str]
) -> DataFrame:
    """Read an exported matrix and unpivot it to one row per cell, including empty cells."""
    return (
        read_records(spark, path)
        .select(F.col("cells")[0].cast("date").alias("date"), F.posexplode("cells"))
        .toDF("date", "place", "cell")
        .join(_build_label_lookup(spark, labels), "place")
        .select(
            "date",
            "category_id",
            "label",
            F.col("cell").try_cast("double").alias("index_value"),
        )
    )


def _build_label_lookup(spark: SparkSession, labels: dict[int, str]) -> DataFrame:
    positions = range(1, len(labels) + 1)
    return spark.createDataFrame(
        pa.table(
            {
                "place": positions,
                "category_id": list(labels),
                "label": list(labels.values()),
            }
        ),
        "place int, category_id bigint, label string",
    )
