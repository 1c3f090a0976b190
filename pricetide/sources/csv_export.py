"""Write lossless CSV exports and read them back."""

import csv
import io
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricetide import filesystem
from pricetide.functions import delimited

# Escape quotes by doubling, not with backslashes. A fixed separator preserves embedded newlines.
_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n"}

# Files with multiline fields are not splittable on read, so cap their size.
_RECORDS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, output_dir: str, byte_order_mark: bool = False) -> None:
    """Write UTF-8 CSV files with headers to a new directory. Null and ``''`` become empty fields.

    Spreadsheet programs need the byte-order mark (BOM) to recognize UTF-8.
    """
    if byte_order_mark:
        first_column, *other_columns = df.columns
        df = df.toDF(f"\ufeff{first_column}", *other_columns)
    df.write.options(
        **_CSV_OPTIONS,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        emptyValue="",
        maxRecordsPerFile=_RECORDS_PER_FILE,
    ).csv(output_dir)


def read_csv(
    spark: SparkSession, input_dir: str, schema: StructType | str
) -> DataFrame:
    """Read `write_csv` output by position. Empty fields are ``''`` for strings, otherwise null."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS, multiLine=True)
    return reader.csv(filesystem.literal_path(input_dir)).fillna("")


def write_lines(lines: DataFrame, output_dir: str, header: Sequence[str]) -> None:
    """Write the preformatted CSV records in ``line``, starting each file with a BOM and header."""
    header_line = io.StringIO()
    csv.writer(header_line).writerow(header)
    header_line = "\ufeff" + header_line.getvalue().removesuffix("\r\n")
    # The ID's low 33 bits are the row index within a partition, which locates file boundaries.
    starts_file = F.monotonically_increasing_id() % 2**33 % _RECORDS_PER_FILE == 0
    output_df = lines.select(
        F.concat_ws("\n", F.when(starts_file, header_line), "line")
    )
    output_df.write.option("maxRecordsPerFile", _RECORDS_PER_FILE).text(
        output_dir, lineSep="\n"
    )
    for name in filesystem.list_directory(lines.sparkSession, output_dir):
        if name.endswith(".txt"):
            stem = f"{output_dir}/{name.removesuffix('.txt')}"
            filesystem.rename(lines.sparkSession, f"{stem}.txt", f"{stem}.csv")


def read_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each record as a variable-length ``cells`` array, skipping file headers."""
    files = spark.read.text(filesystem.literal_path(input_dir), wholetext=True)
    records = files.select(F.posexplode(delimited.split_records(F.col("value"))))
    return records.filter(F.col("pos") > 0).select(
        delimited.split_fields(F.col("col")).alias("cells")
    )
