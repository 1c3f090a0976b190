import random
import re

import pytest

from pricetide.llm import queries
from pricetide.llm.line_dedup import deduplicate_lines, remove_repeated_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    keeps_clashes,
    get_query_plan,
    table,
    add_conflicting_columns,
)
from tests.support.rows import assert_matches_sql, assert_same_rows


def reference_line_dedup(texts: list, window: int) -> list:
    seen, results = set(), []
    for text in texts:
        lines = (text or "").split("\n")
        non_blank_indices = [i for i, line in enumerate(lines) if line.strip(" \t\r")]
        duplicate_indices = set()
        for start in range(len(non_blank_indices) - window + 1):
            window_indices = non_blank_indices[start : start + window]
            key = tuple(lines[i].strip(" \t\r") for i in window_indices)
            if key in seen:
                duplicate_indices.update(
                    range(window_indices[0], window_indices[-1] + 1)
                )
            seen.add(key)
        retained_lines = (
            line for i, line in enumerate(lines) if i not in duplicate_indices
        )
        results.append(text and "\n".join(retained_lines))
    return results


@pytest.mark.parametrize("window", [1, 3])
def test_matches_sequential_reference_implementation(spark, window):
    rng = random.Random(window)
    lines = ["a", "b", "c", "ab", "d", "e", "f", "g", " a\r", "", " "]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 12))) for _ in range(200)]
    long_text = "\n".join(str(i % 30_000) for i in range(50_000))
    texts = [*EDGE_CASE_TEXTS, *texts, long_text]
    deduped_df = remove_repeated_lines(
        make_documents(spark, texts).repartition(5), window
    )
    assert collect_by_doc_id(deduped_df, "text") == reference_line_dedup(texts, window)


def test_overlapping_windows_merge_into_spans(spark):
    docs = make_documents(
        spark, ["a\nb\nc\nd", "x\na\nb\n\nc\nd\ny\nb\nc\nd", "a\nb", None]
    )
    deduped_rows = sorted(
        remove_repeated_lines(add_conflicting_columns(docs, "n_lines")).collect()
    )
    assert [
        (row.text, row.n_lines, row.removed_lines, row.removed_spans)
        for row in deduped_rows
    ] == [
        ("a\nb\nc\nd", 4, 0, []),
        ("x\ny", 10, 8, [(1, 5), (7, 9)]),
        ("a\nb", 2, 0, []),
        (None, 0, 0, []),
    ]
    assert all(map(keeps_clashes, deduped_rows))


def test_duplicate_rows_count_as_one_document_and_null_id_sorts_first(spark):
    rows = [(1, "a\nb\nc"), (1, "a\nb\nc"), (2, "x\ny\nz"), (None, "x\ny\nz")]
    deduped_df = remove_repeated_lines(table(spark, "doc_id long, text string", rows))
    assert_same_rows(deduped_df.select("doc_id", "text"), [*rows[:2], (2, ""), rows[3]])


def test_drops_only_documents_emptied_by_deduplication(spark):
    docs = make_documents(spark, ["a\nb\nc", "a\nb\nc\n", "a\nb\nc\nd", "", None])
    docs = add_conflicting_columns(docs, "removed_lines")
    deduped_df = deduplicate_lines(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_by_doc_id(deduped_df, "text") == ["a\nb\nc", "d", "", None]
    assert deduplicate_lines(make_documents(spark, [])).isEmpty()


def test_query_matches_sql_and_uses_no_python_udfs(spark, corpus_dir, capsys):
    deduped_df = queries.deduplicated_lines(spark, corpus_dir)
    assert not re.search(
        "Python|Arrow|Pandas|Window", get_query_plan(deduped_df, capsys)
    )
    assert_matches_sql(deduped_df, queries.DEDUPLICATED_LINES_SQL, corpus_dir)
