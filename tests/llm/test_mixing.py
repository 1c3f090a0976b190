import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricetide.llm import queries
from pricetide.llm.corpus import read_table
from pricetide.llm.mixing import mix_sources, resample, solve_exponent
from tests.llm.support import (
    collect_by_doc_id,
    keeps_clashes,
    table,
    add_conflicting_columns,
)
from tests.support.rows import assert_same_rows

DOCUMENT_SCHEMA = "doc_id long, source string, text string"
SIZES = np.array([100.0, 1000.0, 100_000.0])


def compute_mixing_weights(exponent: float) -> np.ndarray:
    return SIZES**exponent / (SIZES**exponent).sum()


@pytest.fixture
def lopsided(spark):
    """Return a skewed corpus: 2000 web, 300 books and 40 null-source documents of 1-5 words."""
    sources = ["web"] * 2000 + ["books"] * 300 + [None] * 40
    return table(
        spark,
        DOCUMENT_SCHEMA,
        [(n, source, "w " * (n % 5 + 1)) for n, source in enumerate(sources)],
    )


def test_exponent_reaches_target_entropy():
    weights = compute_mixing_weights(
        solve_exponent(SIZES, np.ones(3), 1, target_entropy=0.7, max_epochs=1e9)
    )
    assert -(weights * np.log(weights)).sum() / math.log(3) == pytest.approx(0.7)


def test_exponent_is_bounded_by_max_epochs():
    exponent = solve_exponent(SIZES, np.ones(3), 0.5, target_entropy=0.7, max_epochs=4)
    assert 0.5 * (
        compute_mixing_weights(exponent) / compute_mixing_weights(1)
    ).max() == pytest.approx(4)


def test_balanced_sources_are_not_reweighted():
    assert solve_exponent(np.array([99.0, 100.0]), np.ones(2), 1, 0.98, 4) == 1
    assert solve_exponent(np.array([7.0]), np.array([5.0]), 1, 0.98, 4) == 1


def test_each_source_fills_token_budget_with_full_epochs_first(lopsided):
    sampled_pdf = (
        mix_sources(lopsided, budget_share=1.0, max_epochs=3.5)
        .toPandas()
        .fillna("unnamed")
    )
    source_tokens = {"web": 6000, "books": 900, "unnamed": 120}
    (exponent,) = set(sampled_pdf.exponent)
    for source, source_pdf in sampled_pdf.groupby("source"):
        weight = source_tokens[source] ** exponent / sum(
            size**exponent for size in source_tokens.values()
        )
        assert source_pdf.weight.to_numpy() == pytest.approx(weight)
        assert source_pdf.n_tokens.sum() == pytest.approx(weight * 7020, abs=3)
        assert not source_pdf.duplicated(["doc_id", "epoch"]).any()
        assert (
            source_pdf.groupby("epoch").n_tokens.sum()[:-1] == source_tokens[source]
        ).all()
    assert set(
        Counter(sampled_pdf[sampled_pdf.source == "unnamed"].doc_id).values()
    ) == {3, 4}

    first_quarter_tokens = (
        sampled_pdf[sampled_pdf.position < 0.25].groupby("source").n_tokens.sum()
    )
    assert list(first_quarter_tokens) == pytest.approx(
        list(sampled_pdf.groupby("source").n_tokens.sum() / 4), abs=4
    )
    assert sampled_pdf[sampled_pdf.source == "web"].doc_id.mean() == pytest.approx(
        1000, abs=30
    )


def test_sampling_depends_on_seed_not_row_order(lopsided):
    assert_same_rows(mix_sources(lopsided), mix_sources(lopsided.repartition(7)))
    assert collect_by_doc_id(mix_sources(lopsided), "doc_id") != collect_by_doc_id(
        mix_sources(lopsided, seed=1), "doc_id"
    )


def test_full_budget_without_reweighting_returns_each_edge_case_row_once(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "a", "x"),
        (2, "a", None),
        (3, None, ""),
    ]
    rows += [(4, None, "long " * 200_000)]
    docs = add_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, [*rows, (5, "no tokens", " ")]), "epoch", "weight"
    )
    sampled_df = resample(docs, budget_share=1.0, target_entropy=0.0)
    assert sampled_df.dtypes == docs.dtypes and all(
        map(keeps_clashes, sampled_df.collect())
    )
    assert_same_rows(sampled_df.select("doc_id", "source", "text"), rows)


def test_accepts_token_count_column(spark):
    docs = table(spark, DOCUMENT_SCHEMA, [(n, "a", "") for n in range(10)]).withColumn(
        "n_tokens", F.lit(7)
    )
    assert mix_sources(docs, budget_share=1.5, tokens=F.col("n_tokens")).count() == 15


def test_handles_empty_input_and_rejects_infeasible_budget(spark):
    assert mix_sources(table(spark, DOCUMENT_SCHEMA, [])).isEmpty()
    with pytest.raises(ValueError):
        mix_sources(table(spark, DOCUMENT_SCHEMA, []), budget_share=5, max_epochs=4)


def test_query_samples_80_percent_of_words(spark, corpus_dir):
    total_words = sum(
        len(t.split())
        for t in collect_by_doc_id(read_table(spark, corpus_dir, "documents"), "text")
    )
    sampled_counts = collect_by_doc_id(
        queries.source_mixture(spark, corpus_dir), "n_tokens"
    )
    assert sum(sampled_counts) == pytest.approx(0.8 * total_words, rel=0.02)
