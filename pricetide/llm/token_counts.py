"""Compute exact token counts without materializing each text's token sequence."""

from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.llm.batches import (
    SLICE_BYTES,
    split_at_boundaries,
    concat_chunks,
    text_slices,
)
from pricetide.llm.vocabulary import (
    has_byte_fallback,
    applies_normalisation,
    load_model,
    piece_boundaries,
)

_SPACE_MARK = "▁"

# Split each slice across this many tokenizer calls, since the output is many times the input size.
_CALLS_PER_SLICE = 32


class _Tokenizer(NamedTuple):
    """A token-counting function (``lengths``) and the byte pairs that are safe to split (``cuts``).

    ``anchor`` is prepended to mid-text segments so that the tokenizer neither adds a prefix to them
    nor trims them.
    """

    lengths: Callable[[list[str]], list[int]]
    cuts: np.ndarray
    anchor: str = "a"


def count_tokens(
    docs: DataFrame, tokenizer_path: str, batch_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Add or replace ``n_bytes`` and ``n_tokens``, the byte and token counts of ``text``.

    Counts match the tokenizer library's output for the full text, without added special tokens,
    truncation or padding. Rows are encoded in batches of equal byte size. Texts are split at
    boundaries that no token spans, and each distinct segment is encoded once per batch.

    A lossless sentencepiece model allows a split between any two characters that no piece joins, so
    text without spaces is split too. Other tokenizers allow a split before a space that follows a
    word, or receive unsplit texts if their tokens may span spaces.

    Null text is treated as empty. Rows are processed independently, so duplicates are kept, empty
    input yields an empty result, and no shuffle is needed.

    Args:
        tokenizer_path: Path to a sentencepiece ``.model`` file or a Hugging Face tokenizers
            ``.json`` file. It is read on the driver.
    """
    path = Path(tokenizer_path)
    loaders = {".model": _load_sentencepiece, ".json": _load_tokenizers}
    if path.suffix not in loaders:
        raise ValueError(f"{path.name} is neither a .model nor a .json tokenizer")
    load_tokenizer = loaders[path.suffix]
    model_bytes = path.read_bytes()

    @F.arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load_tokenizer(model_bytes)
        for texts in batches:
            slices = (texts[rows] for rows in text_slices(texts, batch_bytes))
            yield concat_chunks(
                [
                    _count_batch_tokens(chunk, tokenizer, batch_bytes)
                    for chunk in slices
                ],
                pa.int64(),
            )

    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.withColumns(
        {
            "n_bytes": F.octet_length(text).cast("long"),
            "n_tokens": count_tokens_udf(text),
        }
    )


def _count_batch_tokens(
    texts: pa.Array, tokenizer: _Tokenizer, batch_bytes: int
) -> pa.Array:
    get_token_counts, boundaries, anchor = tokenizer

    def count_with_prefix(strings: pa.Array, prefix: str) -> np.ndarray:
        counts = np.zeros(len(strings), np.int64)
        for rows in text_slices(strings, max(1, batch_bytes // _CALLS_PER_SLICE)):
            counts[rows] = get_token_counts(
                [prefix + segment for segment in strings[rows].to_pylist()]
            )
        return counts - get_token_counts([prefix])[0]

    segments = split_at_boundaries(texts, boundaries)
    mid_text_counts = count_with_prefix(segments.distinct, anchor)
    totals = segments.totals(mid_text_counts)
    non_empty = np.flatnonzero(np.diff(segments.bounds))
    first_codes = segments.codes[segments.bounds[non_empty]]
    totals[non_empty] += (
        count_with_prefix(segments.distinct.take(first_codes), "")
        - mid_text_counts[first_codes]
    )
    return pa.array(totals)


def _space_boundaries() -> np.ndarray:
    """Allow splits before a space, unless the prior byte may end a control or whitespace char."""
    blank_chars = [char for char in map(chr, range(0x3001)) if char.isspace()] + [
        _SPACE_MARK,
        "\x7f",
    ]
    boundaries = np.zeros((256, 256), bool)
    boundaries[ord("!") :, ord(" ")] = True
    boundaries[[char.encode()[-1] for char in blank_chars]] = False
    return boundaries


def _load_sentencepiece(content: bytes) -> _Tokenizer:
    model = load_model(content)

    def get_token_counts(texts: list[str]) -> list[int]:
        return list(map(len, model.encode(texts, num_threads=1)))

    pieces = model.id_to_piece(list(range(model.vocab_size())))
    if (
        has_byte_fallback(model)
        and not applies_normalisation(model)
        and "\0" not in "".join(pieces)
    ):
        boundaries = piece_boundaries(
            piece.replace(_SPACE_MARK, " ") for piece in pieces
        )
        # A literal space marker in the text merges with the same neighbours as a space.
        first_byte, *_, last_byte = _SPACE_MARK.encode()
        boundaries[last_byte] &= boundaries[ord(" ")]
        boundaries[:, first_byte] &= boundaries[:, ord(" ")]
        return _Tokenizer(get_token_counts, boundaries, anchor="\0")
    splits_on_spaces = not any(
        _SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces
    )
    return _Tokenizer(get_token_counts, _space_boundaries() & splits_on_spaces)


def _load_tokenizers(content: bytes) -> _Tokenizer:
    import tokenizers

    model = tokenizers.Tokenizer.from_buffer(content)
    model.no_truncation()
    model.no_padding()
    added_tokens = model.get_added_tokens_decoder().values()
    probe = model.normalizer.normalize_str("a b . 1") if model.normalizer else "a b . 1"
    splits_on_spaces = (
        model.pre_tokenizer is not None
        and len(model.pre_tokenizer.pre_tokenize_str(probe)) >= 4
        and not any(token.rstrip or " " in token.content for token in added_tokens)
    )

    def get_token_counts(texts: list[str]) -> list[int]:
        return list(map(len, model.encode_batch_fast(texts, add_special_tokens=False)))

    return _Tokenizer(get_token_counts, _space_boundaries() & splits_on_spaces)
