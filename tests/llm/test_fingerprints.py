import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pricetide.llm.fingerprints import (
    NUM_SAMPLES,
    fingerprint_terms,
    fingerprint_texts,
    fingerprint_similarity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    get_query_plan,
    generate_text,
    table,
    add_conflicting_columns,
)


def jaccard(left: dict, right: dict) -> float:
    left, right = Counter(left), Counter(right)
    return (left & right).total() / (left | right).total()


def compute_similarities(spark, pairs) -> list[float]:
    similarity_df = table(spark, "a string, b string", pairs).select(
        fingerprint_similarity(F.col("a"), F.col("b"))
    )
    return [value for (value,) in similarity_df.collect()]


def test_collision_rate_matches_weighted_jaccard_similarity(spark):
    rng, num_samples = random.Random(0), 8192
    term_weights = {str(term): rng.uniform(0.1, 5) for term in range(300)}
    pairs = [
        ({"a": 1.0}, {"a": 3.0}),
        ({"a": 0.01, "b": 0.03}, {"a": 0.02, "b": 0.01}),
        ({"a": 1e6, "b": 1e6}, {"a": 1e6, "b": 4e6, "c": 1.0}),
        ({"a": 1.0}, {"b": 1.0}),
        (
            term_weights,
            {
                term: weight * rng.choice([0.3, 1, 2])
                for term, weight in term_weights.items()
            },
        ),
    ]
    rows = enumerate(list(weights.items()) for pair in pairs for weights in pair)
    terms_df = table(
        spark, "doc_id long, terms array<struct<term: string, weight: double>>", rows
    )
    fingerprints = collect_by_doc_id(
        fingerprint_terms(terms_df, F.col("terms"), samples=num_samples), "fingerprint"
    )
    for pair, estimate in zip(
        pairs, compute_similarities(spark, zip(fingerprints[::2], fingerprints[1::2]))
    ):
        exact = jaccard(*pair)
        assert estimate == pytest.approx(
            exact, abs=4 * math.sqrt(exact * (1 - exact) / num_samples)
        )


def test_long_text_is_not_truncated(spark):
    rng = random.Random(1)
    prefix = generate_text(rng, 40_000)
    texts = [prefix, f"{prefix} {prefix} {generate_text(rng, 40_000, 'x y z')}"]
    fingerprints = collect_by_doc_id(
        fingerprint_texts(make_documents(spark, texts), samples=512), "fingerprint"
    )
    assert compute_similarities(spark, [fingerprints]) == [
        pytest.approx(1 / 3, abs=0.07)
    ]


def test_fingerprint_depends_only_on_lowercased_word_counts(spark, capsys):
    docs = add_conflicting_columns(
        make_documents(spark, ["b a A", "a\nb  a", "a b", *EDGE_CASE_TEXTS]),
        "fingerprint",
    )
    fingerprints_df = fingerprint_texts(docs.union(docs).repartition(3))
    assert not re.search("Python|Arrow|Pandas", get_query_plan(fingerprints_df, capsys))
    reordered, baseline, different, *edge_cases = collect_by_doc_id(
        fingerprints_df, "fingerprint"
    )
    assert reordered == baseline != different
    assert [len(fingerprint) for fingerprint in edge_cases] == [0] * 4 + [
        8 * NUM_SAMPLES
    ] * (len(edge_cases) - 4)
    assert compute_similarities(
        spark, [("", ""), ("", baseline), (baseline, baseline), (None, baseline)]
    ) == [1, 0, 1, None]


def test_skips_invalid_weights_and_handles_empty_input(spark):
    invalid_terms = [("b", weight) for weight in (0.0, -1.0, None, math.nan, math.inf)]
    rows = enumerate([[("a", 2.0)], [("a", 2.0), *invalid_terms], invalid_terms, None])
    terms_df = table(
        spark, "doc_id long, terms array<struct<term: string, weight: double>>", rows
    )
    valid_only, with_invalid, *empty = collect_by_doc_id(
        fingerprint_terms(terms_df, F.col("terms")), "fingerprint"
    )
    assert valid_only == with_invalid and empty == ["", ""]
    assert fingerprint_texts(make_documents(spark, [])).isEmpty()
