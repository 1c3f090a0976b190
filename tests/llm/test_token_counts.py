import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given
from hypothesis import strategies as st

from pricetide.llm import queries, token_counts
from pricetide.llm.batches import balanced_slices, split_at_boundaries
from pricetide.llm.corpus import read_table
from pricetide.llm.token_counts import count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    keeps_clashes,
    get_query_plan,
    generate_text,
    add_conflicting_columns,
)


def reference_token_counts(path: str, texts: list) -> list[int]:
    texts = [text or "" for text in texts]
    if path.endswith(".model"):
        return list(
            map(
                len, sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
            )
        )
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return list(map(len, tokenizer.encode_batch(texts, add_special_tokens=False)))


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_counts_match_reference_tokenizer_on_full_texts(spark, tokenizer_file, name):
    rng = random.Random(0)
    alphabet = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "▁",
        "a",
        "the",
        "'s",
        "é",
        "à",
        ".",
        "7",
        "\u2003",
        "茶",
    ]
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 30))) for _ in range(2000)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *random_texts,
        generate_text(rng, 100_000),
        "x" * 20_000,
    ]
    counts_df = count_tokens(
        make_documents(spark, texts), tokenizer_file(name), batch_bytes=50_000
    )
    assert collect_by_doc_id(counts_df, "n_tokens") == reference_token_counts(
        tokenizer_file(name), texts
    )
    assert collect_by_doc_id(counts_df.drop("n_tokens"), "n_bytes") == [
        len((t or "").encode()) for t in texts
    ]


def test_long_text_without_spaces_is_tokenized_in_small_chunks(spark, tokenizer_file):
    text = "".join(
        random.Random(1).choices(["绿茶", "和", "。", "\n", "ing", "▁", "—"], k=200_000)
    )
    tokenizer = token_counts._load_sentencepiece(Path(tokenizer_file()).read_bytes())
    assert (
        max(
            map(
                len,
                split_at_boundaries(
                    pa.array([text]), tokenizer.cuts
                ).distinct.to_pylist(),
            )
        )
        < 100
    )
    counts_df = count_tokens(make_documents(spark, [text]), tokenizer_file())
    assert collect_by_doc_id(counts_df, "n_tokens") == reference_token_counts(
        tokenizer_file(), [text]
    )


def test_preserves_extra_columns_and_duplicate_rows_without_shuffle(
    spark, tokenizer_file, capsys
):
    docs = add_conflicting_columns(make_documents(spark, ["one two"]), "n_tokens")
    counts_df = count_tokens(docs.union(docs), tokenizer_file())
    assert [(row.n_tokens, keeps_clashes(row)) for row in counts_df.collect()] == [
        (2, True)
    ] * 2
    assert "Exchange" not in get_query_plan(counts_df, capsys)
    assert count_tokens(make_documents(spark, []), tokenizer_file()).isEmpty()


def test_rejects_unsupported_tokenizer_format(spark):
    with pytest.raises(ValueError, match="neither"):
        count_tokens(make_documents(spark, []), "ranks.txt")


@given(st.lists(st.integers(0, 500)), st.integers(1, 300))
def test_batches_cover_all_rows_and_exceed_limit_by_at_most_one_row(sizes, limit):
    batches = [
        sizes[row_slice] for row_slice in balanced_slices(np.array(sizes, int), limit)
    ]
    assert sum(batches, []) == sizes
    assert all(batch and sum(batch) - max(batch) <= limit for batch in batches)


def test_query_flags_documents_exceeding_context_length(
    spark, corpus_dir, tokenizer_file
):
    texts = collect_by_doc_id(read_table(spark, corpus_dir, "documents"), "text")
    rows = sorted(queries.token_counts(spark, corpus_dir).collect())
    expected = reference_token_counts(tokenizer_file(), texts)
    assert [(row.n_tokens, row.over_limit) for row in rows] == [
        (n, n > 4096) for n in expected
    ]
