"""Source file reports: inventory, delivery gaps, ingestion counts and content audits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.functions import delimited
from pricetide.functions.dates import date_in_key
from pricetide.operators import cleaning
from pricetide.operators.ordering import with_global_row_number
from pricetide.schemas import RAW_CATEGORY_FIELDS, RAW_PRICE_FIELDS, RAW_PRODUCT_FIELDS
from pricetide.session import materialize
from pricetide.sources import charsets, csv_cells, layout


def list_price_files(listing: DataFrame) -> DataFrame:
    """Return a listing's price files, numbered in key order, with the date parsed from each key."""
    metadata = listing.select("object_key", "size_bytes", "last_modified")
    files = metadata.filter(layout.price_files().condition)
    return with_global_row_number(files, ["object_key"]).select(
        "object_key",
        "position",
        "size_bytes",
        "last_modified",
        date_in_key(F.col("object_key")).alias("key_date"),
    )


def find_delivery_gaps(listing: DataFrame) -> DataFrame:
    """Find dates for which a feed's price file is ``missing`` or more than one day ``late``.

    A feed is expected daily, from its first file to the latest date delivered by any feed.
    A gap changes which products are priced, so it can move the index without any price change.
    """
    deliveries = listing.select(
        layout.extract_daily_feed_name().alias("feed"),
        date_in_key(F.col("object_key")).alias("date"),
        F.col("last_modified").cast("date").alias("arrival_date"),
    ).dropna()
    expected_deliveries = (
        deliveries.groupBy("feed")
        .agg(F.min("date").alias("first_day"))
        .withColumn("last_day", deliveries.agg(F.max("date")).scalar())
        .select("feed", F.explode(F.sequence("first_day", "last_day")).alias("date"))
    )
    delay_days = F.datediff("arrival_date", "date")
    return (
        expected_deliveries.join(deliveries, ["feed", "date"], "left")
        .withColumn(
            "status",
            F.when(delay_days.isNull(), "missing").when(delay_days > 1, "late"),
        )
        .filter(F.isnotnull("status"))
    )


def ingest_report(files: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Report each listed file's total and accepted record counts, date and date source.

    Use the first parsable date in the file, even on a rejected row, falling back to the key's date.
    """
    dated_record_number = F.when(
        F.col("change_date").isNotNull(), F.col("record_number")
    )
    file_stats = (
        cleaning.parse_prices(raw_df, keep=["source_file", "record_number"])
        .groupBy("source_file")
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(cleaning.has_observation_key()).alias("kept_count"),
            F.min_by("change_date", dated_record_number).alias("row_date"),
        )
    )
    key_date = date_in_key(F.col("source_file"))
    date_source = (
        F.when(F.col("row_date").isNotNull(), "rows")
        .when(key_date.isNotNull(), "key")
        .otherwise("none")
    )
    return (
        files.select(F.col("object_key").alias("source_file"))
        .join(file_stats, "source_file", "left")
        .fillna(0, ["record_count", "kept_count"])
        .withColumns(
            {"file_date": F.coalesce("row_date", key_date), "date_source": date_source}
        )
        .drop("row_date")
    )


def audit_objects(objects: DataFrame) -> DataFrame:
    """Run `audit_pieces` on an archive that stores each ``object_key`` with its full ``content``."""
    files = objects.withColumnRenamed("object_key", "source_file")
    return audit_pieces(csv_cells.files_to_chunks(files))


def audit_pieces(chunks: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Report each object's role, charset, missing columns and the object it duplicates, if any.

    Contents are compared by per-chunk SHA-256, so identical objects must be chunked identically.

    Args:
        headers: ``source_file`` and ``header`` for objects whose chunks may split a record.
    """
    digests = F.sort_array(F.collect_list(F.struct("piece", "digest")))["digest"]
    objects = (
        chunks.withColumn("digest", F.sha2("content", 256))
        .groupBy(F.col("source_file").alias("object_key"), "charset", "header")
        .agg(F.sha2(F.concat_ws(" ", "charset", digests), 256).alias("digest"))
    )
    if headers is not None:
        objects = objects.join(
            headers.toDF("object_key", "whole_header"), "object_key", "left"
        )
        objects = objects.withColumn("header", F.coalesce("whole_header", "header"))
    header_fields = delimited.split_fields(F.col("header"))

    def audit_header(role: str, expected_columns: Sequence[str]) -> Column:
        missing = F.array_join(
            F.array_except(F.lit(sorted(expected_columns)), header_fields), ","
        )
        return F.struct(F.lit(role).alias("role"), missing.alias("absent_columns"))

    audit_result = (
        F.when(
            layout.category_file().condition,
            audit_header("categories", RAW_CATEGORY_FIELDS),
        )
        .when(
            layout.product_files().condition,
            audit_header("products", RAW_PRODUCT_FIELDS),
        )
        .when(layout.price_files().condition, audit_header("prices", RAW_PRICE_FIELDS))
    )
    decoded = charsets.decode_columns(objects, "header")
    metadata = materialize(
        decoded.select("object_key", "digest", "charset", audit_result.alias("audit")),
        "file-facts",
    )
    duplicates = (
        metadata.groupBy("digest")
        .agg(F.min("object_key").alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    return metadata.join(
        materialize(duplicates, "repeated-files"), "digest", "left"
    ).select(
        "object_key",
        F.coalesce("audit.role", F.lit("ignored")).alias("role"),
        "charset",
        "audit.absent_columns",
        F.nullif("original", "object_key").alias("copy_of"),
    )
