"""Corpus-wide deduplication of repeated line sequences."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.llm.columns import indices, evaluate_once, pack_columns, unpack_columns

_PADDING = " \t\r\x0b\x0c"


def remove_repeated_lines(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Remove duplicate windows of ``window_size`` consecutive lines from ``text``.

    Windows overlap, and the first occurrence is the one with the smallest ``doc_id`` and line
    number. Lines are split on line feeds and trimmed before comparison. Blank lines do not count
    towards a window and are removed only if they fall inside a duplicate one.

    Only first occurrences are computed, using an aggregation with a map-side combine; every other
    window is a duplicate. Even a window shared by a third of the corpus therefore shuffles only
    one row per task, and texts are shuffled once.

    Null and empty texts, and those with too few lines, are unchanged. Long texts are processed in
    full. A duplicate of an earlier text becomes empty. Rows with the same id and text are treated
    as one document and get the same result. Null ids sort first. Empty input gives empty output.

    Returns:
        All input rows, with the deduplicated ``text``, the original line count ``n_lines``,
        ``removed_lines``, and ``removed_spans``, the merged ``(first, last)`` ranges of zero-based
        line numbers. Existing columns with these names are replaced.
    """
    if window_size < 1:
        raise ValueError("a window has at least one line")
    doc_key = F.struct("doc_id", F.xxhash64("text").alias("digest"))
    packed_df = pack_columns(docs, document=doc_key)
    lines = F.split(F.col("row.text"), "\n")
    marked_df = (
        packed_df.join(
            _first_occurrence_windows(docs, doc_key, window_size), "document", "left"
        )
        .withColumn("lines", lines)
        .withColumn(
            "covered",
            _duplicate_line_numbers(
                F.col("lines"), F.col("first_windows"), window_size
            ),
        )
    )
    duplicate_indices = F.col("covered")
    retained_indices = F.array_except(indices(F.size("lines")), duplicate_indices)
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda i: F.col("lines")[i]), "\n"
    )
    return unpack_columns(
        marked_df,
        text=F.when(F.size(duplicate_indices) > 0, deduped_text).otherwise(
            F.col("row.text")
        ),
        n_lines=F.coalesce(F.array_size("lines"), F.lit(0)),
        removed_lines=F.size(duplicate_indices),
        removed_spans=_lines_to_spans(duplicate_indices),
    )


def deduplicate_lines(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Apply `remove_repeated_lines`, keeping the input columns and dropping emptied documents."""
    deduped_df = remove_repeated_lines(
        pack_columns(docs, doc_id=F.col("doc_id"), text=F.col("text")), window_size
    )
    is_emptied = (F.col("removed_lines") > 0) & ~F.col("text").rlike(r"\S")
    # Filter with explode, because predicate pushdown would evaluate the deduplication twice.
    deduped_text = F.explode(F.when(~is_emptied, F.array("text"))).alias("text")
    return unpack_columns(deduped_df.select("row", deduped_text), text=F.col("text"))


def _first_occurrence_windows(
    docs: DataFrame, doc_key: Column, window_size: int
) -> DataFrame:
    """Return, per document, the indices of the windows that are first occurrences."""
    trimmed_lines = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_PADDING))
    )
    # Use two hashes per line, as 64 bits would collide among the windows of a very large corpus.
    line_hashes = F.transform(
        F.array_remove(trimmed_lines, ""),
        lambda line: F.array(F.xxhash64(line), F.crc32(line)),
    )

    def build_windows(lines: Column) -> Column:
        starts = indices(F.size(lines) - window_size + 1)
        return F.transform(starts, lambda start: F.slice(lines, start + 1, window_size))

    return (
        docs.select(doc_key.alias("document"), "text")
        .select(
            "document",
            F.posexplode(evaluate_once(line_hashes, build_windows)).alias(
                "number", "lines"
            ),
        )
        .groupBy(F.xxhash64("lines").alias("high"), F.hash("lines").alias("low"))
        .agg(F.min(F.struct("document", "number")).alias("first"))
        .groupBy(F.col("first.document").alias("document"))
        .agg(F.collect_list("first.number").alias("first_windows"))
    )


def _duplicate_line_numbers(
    lines: Column, first_windows: Column, window_size: int
) -> Column:
    """Return the line numbers covered by duplicate windows, in ascending order."""
    non_blank_indices = F.array_compact(
        F.transform(
            lines, lambda line, i: F.when(F.btrim(line, F.lit(_PADDING)) != "", i)
        )
    )

    def find_duplicate_lines(line_numbers: Column) -> Column:
        all_windows = indices(F.size(line_numbers) - window_size + 1)
        duplicates = F.array_except(all_windows, F.coalesce(first_windows, F.array()))
        ranges = F.transform(
            duplicates,
            lambda i: F.sequence(line_numbers[i], line_numbers[i + window_size - 1]),
        )
        return F.array_distinct(F.flatten(ranges))

    return evaluate_once(non_blank_indices, find_duplicate_lines)


def _lines_to_spans(line_numbers: Column) -> Column:
    starts = F.array_except(
        line_numbers, F.transform(line_numbers, lambda line: line + 1)
    )
    ends = F.array_except(
        line_numbers, F.transform(line_numbers, lambda line: line - 1)
    )
    return F.zip_with(
        starts, ends, lambda a, b: F.struct(a.alias("first"), b.alias("last"))
    )
