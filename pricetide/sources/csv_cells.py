"""Parse CSV files with different charsets and headers into one DataFrame of string columns.

Spark's CSV source binds columns by position, takes one charset per scan and cannot split a file
with multiline fields. This module stores the charset and header as columns, so any mix of files
is read in a single plan and large files are split across tasks.

Whole files and blocks are both converted to *chunks*: runs of complete records that can be parsed
independently. A chunk has ``source_file``, ``piece`` (its sequence number), ``content``, the file's
``charset`` and ``header``, and ``records_before`` (the record count of the file's earlier chunks).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions import delimited
from pricetide.session import materialize
from pricetide.sources import charsets

_CHUNK_COLUMNS = (
    "source_file",
    "piece",
    "content",
    "charset",
    "header",
    "records_before",
)


def _extract_header_bytes(content: Column) -> Column:
    return charsets.as_bytes(delimited.first_record(charsets.as_byte_text(content)))


def _strip_bom_if_present(is_first_block: Column) -> Column:
    """Return ``content`` without its BOM, which is recognized only in valid UTF-8 files."""
    has_bom = is_first_block & (F.col("charset") == charsets.UTF8_WITH_BOM)
    return F.when(has_bom, charsets.strip_bom(F.col("content"))).otherwise(
        F.col("content")
    )


def files_to_chunks(files: DataFrame) -> DataFrame:
    """Convert each whole file (``source_file``, ``content``) to one chunk, without a shuffle."""
    zero = F.lit(0).cast("bigint")
    return (
        charsets.add_charset_flags(files)
        .withColumn("charset", charsets.detect_charset())
        .withColumns(
            {
                "content": _strip_bom_if_present(F.lit(True)),
                "piece": zero,
                "records_before": zero,
            }
        )
        .withColumn("header", _extract_header_bytes(F.col("content")))
        .select(*_CHUNK_COLUMNS)
    )


def blocks_to_chunks(blocks: DataFrame, as_records: bool = True) -> DataFrame:
    """Convert file blocks (``source_file``, ``content``, zero-based ``block``) to chunks.

    Line-aligned blocks are merged when a quoted field spans them. If ``as_records`` is false, each
    block is its own chunk. Only one narrow row per block passes through the per-file windows.
    """
    is_first_block = F.col("block") == 0
    file_window = Window.partitionBy("source_file")
    file_charsets = (
        charsets.add_charset_flags(blocks)
        .select(
            "source_file",
            "block",
            F.bool_or(is_first_block & F.col("has_mark"))
            .over(file_window)
            .alias("has_mark"),
            F.bool_and("is_utf8").over(file_window).alias("is_utf8"),
            F.bool_and("is_gb18030").over(file_window).alias("is_gb18030"),
        )
        .select("source_file", "block", charsets.detect_charset().alias("charset"))
    )
    blocks = materialize(
        blocks.join(
            file_charsets.hint("shuffle_hash"), ["source_file", "block"]
        ).withColumn("content", _strip_bom_if_present(is_first_block)),
        "blocks",
    )
    chunks = blocks.withColumnRenamed("block", "piece")
    if as_records:
        chunks = (
            blocks.join(
                _assign_chunks(blocks).hint("shuffle_hash"), ["source_file", "block"]
            )
            .groupBy("source_file", "piece", "charset")
            .agg(
                F.expr("listagg(content) WITHIN GROUP (ORDER BY block)").alias(
                    "content"
                )
            )
        )
    file_metadata = _compute_file_metadata(chunks).hint("shuffle_hash")
    return chunks.join(file_metadata, ["source_file", "piece", "charset"]).select(
        *_CHUNK_COLUMNS
    )


def _assign_chunks(blocks: DataFrame) -> DataFrame:
    """Assign chunk numbers (``piece``); a block starting inside quotes extends the previous chunk.

    Each block is evaluated for both initial states, inside and outside quotes. If both give the
    same end state, the block resets the quote state; otherwise it preserves or toggles it. The
    state after a block is therefore the most recent reset state with later toggles applied.
    """
    lines = charsets.as_byte_text(F.col("content"))
    end_states = blocks.select(
        "source_file",
        "block",
        delimited.ends_inside_quotes(lines).alias("from_outside"),
        delimited.ends_inside_quotes(F.concat(F.lit('"'), lines)).alias("from_inside"),
    )
    running_window = Window.partitionBy("source_file").orderBy("block")
    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    toggle_count = F.col("flips")
    reset_offset = F.when(
        from_outside == from_inside, from_outside.cast("int") - toggle_count
    )
    last_reset_offset = F.coalesce(
        F.last(reset_offset, ignorenulls=True).over(running_window), F.lit(0)
    )
    starts_chunk = ~F.lag("ends_inside", 1, False).over(running_window)
    return (
        end_states.withColumn(
            "flips", F.count_if(from_outside & ~from_inside).over(running_window)
        )
        .withColumn(
            "ends_inside", F.pmod(last_reset_offset + toggle_count, F.lit(2)) == 1
        )
        .withColumn("starts_piece", starts_chunk)
        .select(
            "source_file",
            "block",
            F.count_if("starts_piece").over(running_window).alias("piece"),
        )
    )


def _compute_file_metadata(chunks: DataFrame) -> DataFrame:
    """Compute the file header and starting record offset for each chunk."""
    content = F.col("content")
    chunk_stats = chunks.select(
        "source_file",
        "piece",
        "charset",
        F.size(delimited.split_records(charsets.as_byte_text(content))).alias(
            "records"
        ),
        _extract_header_bytes(content).alias("first_record"),
    )
    running_window = Window.partitionBy("source_file").orderBy("piece")
    file_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_record = F.when(F.col("records") > 0, F.col("first_record"))
    return chunk_stats.select(
        "source_file",
        "piece",
        "charset",
        F.first(first_record, ignorenulls=True).over(file_window).alias("header"),
        (F.sum("records").over(running_window) - F.col("records")).alias(
            "records_before"
        ),
    )


def read_cells(chunks: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``source_file``, ``record_number`` and ``columns`` for each record after the header.

    Columns are matched by exact name against each file's header. Missing columns and fields
    missing from short records become ``''``. An undecodable file fails the job with an error
    that names the file.
    """
    error_message = F.format_string("%s is neither UTF-8 nor GB18030", "source_file")
    text = F.coalesce("content", F.raise_error(error_message))
    header_names = delimited.split_fields(F.col("header"))
    positions = F.transform(
        F.lit(list(columns)), lambda name: F.array_position(header_names, name) - 1
    )
    records = (
        charsets.decode_columns(chunks, "content", "header")
        .withColumns({"content": text, "places": positions.cast("array<int>")})
        .select(
            "source_file",
            "records_before",
            "places",
            F.posexplode(delimited.split_records(F.col("content"))).alias(
                "offset", "record"
            ),
        )
        .select(
            "source_file",
            "places",
            (F.col("records_before") + F.col("offset")).alias("record_number"),
            delimited.split_fields(F.col("record")).alias("cells"),
        )
        .filter(F.col("record_number") > 0)
    )
    fields = (
        F.coalesce(F.get("cells", F.col("places")[i]), F.lit("")).alias(name)
        for i, name in enumerate(columns)
    )
    return records.select("source_file", "record_number", *fields)
