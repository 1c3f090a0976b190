"""Tests for the toxicity classifier. The insults are either invented or not aimed at anyone."""

import random

import numpy as np
import pyarrow as pa
import pytest

from pricetide.llm import queries, toxicity
from pricetide.llm.corpus import read_table
from pricetide.llm.toxicity_features import extract_features
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    keeps_clashes,
    generate_text,
    table,
    add_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def generate_comment(rng: random.Random, category: int) -> str:
    """Generate a synthetic comment in the given category.

    Categories 0 (an insult missing from the word list) and 1 (a listed insult aimed at the
    reader) are toxic.
    """
    filler = generate_text(rng, rng.randint(20, 60))
    return [
        f"{filler} zorblat{rng.choice('aeiou')} {generate_text(rng, 5)}",
        f"{filler} you {rng.choice(['idiot', '1d1ot', 'MORON!!'])}",
        f"stupid {filler} you",
        filler,
    ][category]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    docs = make_documents(
        spark, [*(generate_comment(rng, n % 4) for n in range(800)), None]
    )
    labels = [
        *((n, int(n % 4 < 2)) for n in range(800)),
        (800, 0),
        (0, 0),
        (3, None),
        (None, 1),
    ]
    return toxicity.fit_toxicity(
        add_conflicting_columns(docs, "toxic"),
        table(spark, LABEL_SCHEMA, labels),
        max_rows=600,
        trees=5,
    )


def test_features_match_hand_computed_values():
    lexicon = pa.table(
        {"length": [0, 5], "term": ["grr", "zorbl"], "weight": [0.25, 0.75]}
    )
    texts = pa.array(["thank you", "1d1ooot!! YOU, the Zorblax grr", "grr", None])
    features = extract_features(texts, lexicon)
    expected = {
        "offence_density": 2 / 5,
        "offence_top_2": 0.75,
        "learned_density": 0.25 / 5,
        "listed_strong": 1,
        "second_person_proximity": 1,
        "capitals": 4 / 26,
        "shouting": 1 / 5,
        "punctuation": 3 / 26,
        "bursts": 1 / 5,
        "disguised_offence": 1 / 5,
    }
    assert {name: features[name][1] for name in expected} == pytest.approx(expected)
    assert list(features["second_person_proximity"]) == [0, 1, 0, 0]
    assert all(values[3] == 0 for values in features.values())


def test_classifies_unseen_texts_by_learned_terms_and_insult_target(spark, model):
    rng = random.Random(1)
    docs = make_documents(spark, [generate_comment(rng, n % 4) for n in range(200)])
    scores = np.array(collect_by_doc_id(toxicity.score_toxicity(docs, model), "score"))
    assert ((scores - (np.arange(200) % 4 < 2)) ** 2).mean() < 0.02


def test_edge_case_texts_are_non_toxic_and_long_text_is_not_truncated(spark, model):
    long_text = generate_text(random.Random(2), 200_000)
    docs = add_conflicting_columns(
        make_documents(spark, [f"{long_text} you idiot", long_text, *EDGE_CASE_TEXTS]),
        "score",
    )
    non_toxic_df = toxicity.drop_toxic(docs.union(docs), model)
    assert non_toxic_df.dtypes == docs.dtypes
    rows = non_toxic_df.drop("text").collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        [*range(1, len(EDGE_CASE_TEXTS) + 2)] * 2
    )
    assert all(map(keeps_clashes, rows))
    assert toxicity.score_toxicity(make_documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1)], [(0, 0), (7, 1)]])
def test_scores_are_zero_when_training_data_lacks_a_class(spark, labels):
    docs = make_documents(spark, ["you idiot", None])
    model = toxicity.fit_toxicity(docs, table(spark, LABEL_SCHEMA, labels))
    assert collect_by_doc_id(toxicity.score_toxicity(docs, model), "score") == [0, 0]


def test_fit_handles_identical_texts_with_conflicting_labels(spark):
    docs = make_documents(spark, ["", ""])
    model = toxicity.fit_toxicity(
        docs, table(spark, LABEL_SCHEMA, [(0, 0), (1, 1)]), trees=2
    )
    assert collect_by_doc_id(
        toxicity.score_toxicity(docs, model), "score"
    ) == pytest.approx([0.5, 0.5])


def test_held_out_accuracy_and_calibration(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    eval_pdf = scores_df.join(
        read_table(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    assert eval_pdf.predicted[eval_pdf.toxic == 1].mean() >= 0.85
    assert eval_pdf.predicted[eval_pdf.toxic == 0].mean() <= 0.01
    assert eval_pdf.score.mean() == pytest.approx(eval_pdf.toxic.mean(), abs=0.02)
