import random

import numpy as np
import pytest

from pricetide.llm import queries
from pricetide.llm.corpus import read_table
from pricetide.llm.language import (
    LanguageBloomFilters,
    fit_bloom_filters,
    identify_language,
)
from tests.llm.support import (
    collect_by_doc_id,
    make_documents,
    keeps_clashes,
    generate_text,
    table,
    add_conflicting_columns,
)

# Synthetic languages, enough that the language bitmask needs more than one byte.
SYLLABLES = {
    "cyrillic": "ка ло ми тен",
    "han": "绿 茶 红 水",
    **{f"latin-{c}": f"{c}a {c}o e{c} in" for c in "bdfgklmp"},
}


def make_labelled_documents(spark, rows):
    return table(spark, "lang string, text string", rows)


def extract_ngrams(text: str) -> list[str]:
    words = "".join(char if char.isalpha() else " " for char in text.lower()).split()
    ngrams = (
        f" {w} "[i : i + n]
        for w in words
        for n in (1, 2, 3, 4)
        for i in range(len(w) + 3 - n)
    )
    return [ngram for ngram in ngrams if ngram != " "]


@pytest.fixture(scope="module")
def filters(spark) -> LanguageBloomFilters:
    rng = random.Random(0)
    rows = [
        (lang, generate_text(rng, 300, syllables))
        for lang, syllables in SYLLABLES.items()
    ]
    return fit_bloom_filters(
        add_conflicting_columns(
            make_labelled_documents(spark, [*rows, (None, "skipped"), ("none", None)])
        )
    )


def test_identifies_language_of_unseen_texts(spark, filters):
    rng = random.Random(1)
    texts = [
        generate_text(rng, 8, syllables).upper() for syllables in SYLLABLES.values()
    ]
    assert sorted(filters.languages) == sorted(SYLLABLES)
    assert collect_by_doc_id(
        identify_language(make_documents(spark, texts), filters), "lang_pred"
    ) == list(SYLLABLES)


def test_long_text_is_not_truncated(spark, filters):
    rng = random.Random(2)
    text = generate_text(rng, 300_000, SYLLABLES["latin-b"]) + " кало" * 900_000
    predictions_df = identify_language(make_documents(spark, [text]), filters)
    assert collect_by_doc_id(predictions_df.drop("text"), "lang_pred") == ["cyrillic"]


def test_texts_without_letters_are_undetermined(spark, filters):
    docs = add_conflicting_columns(
        make_documents(spark, [None, "", " 12 ½ ?! \u0301 \U0001f9ea", "ǅ"]), "score"
    )
    predictions = sorted(identify_language(docs.union(docs), filters).collect())
    expected = [("und", 0)] * 6 + [(filters.languages[0], 0)] * 2
    assert [(row.lang_pred, row.score) for row in predictions] == expected
    assert all(map(keeps_clashes, predictions))


def test_score_is_ngram_hit_rate_and_ties_break_by_training_size(spark):
    train_text = "Green tea, café au lait"
    text = "GREEN-café 7teas «au» x"
    filters = fit_bloom_filters(
        make_labelled_documents(
            spark, [("a", train_text), ("b", train_text), ("b", train_text)]
        )
    )
    (row,) = identify_language(make_documents(spark, [text]), filters).collect()
    hit_rate = np.mean(
        [ngram in extract_ngrams(train_text) for ngram in extract_ngrams(text)]
    )
    assert (row.lang_pred, row.score, row.margin) == ("b", pytest.approx(hit_rate), 0)


def test_saturated_filter_false_positives_do_not_bias_prediction(spark):
    rng = random.Random(3)
    han_chars = " ".join(map(chr, range(0x4E00, 0x4F00)))
    rows = [("crowded", generate_text(rng, 600, han_chars)), ("sparse", "abc " * 9)]
    filters = fit_bloom_filters(make_labelled_documents(spark, rows), slot_bits=12)
    assert filters.false_positive_rates()[0] > 0.8
    text = "abc " * 300 + generate_text(
        rng, 200, "d e f g h i j k l m n o p q r s t u v w"
    )
    assert collect_by_doc_id(
        identify_language(make_documents(spark, [text]), filters), "lang_pred"
    ) == ["sparse"]


def test_language_is_undetermined_without_training_data(spark):
    filters = fit_bloom_filters(make_labelled_documents(spark, []))
    assert collect_by_doc_id(
        identify_language(make_documents(spark, ["tea"]), filters), "lang_pred"
    ) == ["und"]
    assert identify_language(make_documents(spark, []), filters).isEmpty()


def test_held_out_accuracy(spark, corpus_dir):
    predictions_df = queries.predicted_languages(spark, corpus_dir).where("held_out")
    eval_pdf = predictions_df.join(
        read_table(spark, corpus_dir, "documents"), "doc_id"
    ).toPandas()
    assert len(eval_pdf) > 150 and (eval_pdf.lang_pred == eval_pdf.lang).mean() >= 0.98
