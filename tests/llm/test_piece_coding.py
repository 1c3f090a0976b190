import random
import re
from pathlib import Path

import pytest

from pricetide.llm import queries
from pricetide.llm.corpus import read_table
from pricetide.llm.lattice import segment_words
from pricetide.llm.piece_coding import decode, encode
from pricetide.llm.vocabulary import load_vocabulary, load_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    keeps_clashes,
    get_query_plan,
    generate_text,
    table,
    add_conflicting_columns,
)

# Serialized protobuf fields that override a model's settings when appended to the model file.
UNIGRAM_OVERRIDE = b"\x12\x02\x18\x01"
TRIM_WHITESPACE_OVERRIDE = b"\x1a\x02\x20\x01"


@pytest.fixture(scope="module")
def vocabulary(tokenizer_file):
    return load_vocabulary(tokenizer_file())


def make_vocabulary_variant(vocabulary, override: bytes, output_dir: Path):
    (output_dir / "variant.model").write_bytes(vocabulary.content + override)
    return load_vocabulary(str(output_dir / "variant.model"))


@pytest.mark.parametrize("common_bytes", [0, 2000, 2**24], ids=["no", "some", "all"])
def test_ids_match_sentencepiece_and_round_trip_for_any_common_word_budget(
    spark, vocabulary, common_bytes
):
    rng = random.Random(common_bytes)
    pieces = vocabulary.pieces["piece"].to_pylist()
    random_texts = ["".join(rng.choices(pieces, k=8)) for _ in range(1500)]
    repeated_runs = [
        unit * count + "a"
        for unit in (" ", "-", "=", ".", "a", "ab")
        for count in range(1, 70)
    ]
    long_runs = ["x" + "-" * 5000 + " " * 999 + "the" * 700, "\n" + "=" * 300]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *repeated_runs,
        *long_runs,
        generate_text(rng, 100_000),
    ]
    rows = sorted(
        decode(
            encode(make_documents(spark, texts), vocabulary, common_bytes), vocabulary
        ).collect()
    )
    model = load_model(vocabulary.content)
    assert [row.ids for row in rows] == [
        None if t is None else model.encode(t) for t in texts
    ]
    assert [row.decoded for row in rows] == [row.text for row in rows] == texts


def test_unigram_model_selects_highest_scoring_segmentation(
    spark, vocabulary, tmp_path, capsys
):
    unigram = make_vocabulary_variant(vocabulary, UNIGRAM_OVERRIDE, tmp_path)
    model = load_model(unigram.content)
    words = set(generate_text(random.Random(0), 500).split())
    segmented_df = segment_words(
        table(spark, "word string", [(word,) for word in words]), unigram
    )
    assert not re.search("Python|Arrow|Pandas", get_query_plan(segmented_df, capsys))
    scores = {
        model.id_to_piece(n): model.get_score(n) for n in range(model.vocab_size())
    }

    def compute_best_score(word: str) -> float:
        prefixes = [
            word[:end] for end in range(1, len(word) + 1) if word[:end] in scores
        ]
        return max(
            (
                scores[prefix] + compute_best_score(word[len(prefix) :])
                for prefix in prefixes
            ),
            default=0,
        )

    actual = {
        model.decode(ids): sum(map(model.get_score, ids))
        for _, ids in segmented_df.collect()
    }
    assert actual == {word: compute_best_score(word) for word in words}


def test_rejects_model_that_normalises_text(vocabulary, tmp_path):
    with pytest.raises(ValueError, match="normalises"):
        make_vocabulary_variant(vocabulary, TRIM_WHITESPACE_OVERRIDE, tmp_path)


def test_preserves_duplicate_rows_null_ids_and_extra_columns(spark, vocabulary):
    rows = [(1, "a▁b"), (1, "a▁b"), (1, "a b"), (None, "a b")]
    docs = add_conflicting_columns(
        table(spark, "doc_id long, text string", rows), "ids", "decoded"
    )
    decoded_rows = decode(
        encode(docs, vocabulary, common_bytes=0), vocabulary
    ).collect()
    assert [
        (len(row.ids), row.decoded, keeps_clashes(row)) for row in decoded_rows
    ] == [(2, "a b", True)] * 4
    assert decode(encode(make_documents(spark, []), vocabulary), vocabulary).isEmpty()


def test_rows_stay_aligned_across_multiple_batch_slices(spark, vocabulary):
    texts = [None, *(f"{n} " + "information " * 200_000 for n in range(4)), ""]
    encoded_df = encode(make_documents(spark, texts), vocabulary, verify=True)
    actual = encoded_df.selectExpr(
        "doc_id", "array_size(ids)", "decodes_to_text"
    ).collect()
    model = load_model(vocabulary.content)
    expected_sizes = [
        None if text is None else len(model.encode(text)) for text in texts
    ]
    assert sorted(actual) == [(n, size, True) for n, size in enumerate(expected_sizes)]


def test_verification_flags_text_that_does_not_round_trip(spark, vocabulary):
    encoded_df = encode(
        make_documents(spark, ["a b", "a▁b", "", None]), vocabulary, verify=True
    )
    assert collect_by_doc_id(encoded_df, "decodes_to_text") == [True, False, True, True]


def test_decode_handles_special_and_invalid_token_ids(spark, vocabulary):
    model = load_model(vocabulary.content)
    (tea_id,), space_id, invalid_byte_id = model.encode("tea"), *(
        vocabulary.first_byte_id + b for b in (0x20, 0xFF)
    )
    in_vocab_ids = [
        [model.bos_id(), tea_id, model.eos_id()],
        [model.unk_id(), tea_id],
        [space_id, tea_id],
        [invalid_byte_id],
        [],
    ]
    ids_df = table(
        spark,
        "doc_id long, ids array<int>",
        enumerate([*in_vocab_ids, [tea_id, -1, None, 10**6], None]),
    )
    assert collect_by_doc_id(decode(ids_df, vocabulary), "decoded") == [
        *map(model.decode, in_vocab_ids),
        "tea\ufffd\ufffd\ufffd",
        None,
    ]


def test_query_matches_sentencepiece(spark, corpus_dir, vocabulary):
    texts = collect_by_doc_id(read_table(spark, corpus_dir, "documents"), "text")
    encoded = load_model(vocabulary.content).encode(texts)
    expected = [(n, ids, len(ids), True) for n, ids in enumerate(encoded)]
    assert sorted(queries.piece_ids(spark, corpus_dir).collect()) == expected
