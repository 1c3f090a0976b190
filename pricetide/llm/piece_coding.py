"""Encode a corpus into SentencePiece token ids, and decode token ids into text.

Texts are pre-tokenized into words at boundaries that no piece spans, and each word is segmented
with the lattice. The most frequent words are segmented once and broadcast, so they never become
hot join keys. The remaining words are shuffled to their document's partition and segmented there.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.llm.batches import (
    SLICE_BYTES,
    TextSegments,
    balanced_slices,
    split_at_boundaries,
    concat_chunks,
    limit_arrow_batches,
    sizes_to_offsets,
    get_bytes_and_offsets,
    text_slices,
)
from pricetide.llm.columns import pack_columns, unpack_columns
from pricetide.llm.lattice import segment_words
from pricetide.llm.vocabulary import Vocabulary, load_model
from pricetide.session import materialize, get_task_slots

# The lattice fold copies its path at every step, so its cost is quadratic in the word length.
MAX_WORD_BYTES = 256

# Words are looked up once per slice, so leave headroom to avoid splitting a slightly large batch.
_LOOKUP_BYTES = SLICE_BYTES * 3 // 2

_WORDS_PER_TASK = 25_000
_TOKEN_IDS_TYPE = pa.list_(pa.int32())

# Tabulation hashing: a word's hash is the sum of one random number per position and byte.
_HASH_POSITIONS = 32
_HASH_TERMS = np.random.default_rng(0).integers(2**63, size=(_HASH_POSITIONS, 256))

# Word hashes in ascending order, and the corresponding ``word`` and ``ids`` entries.
_WordIndex = tuple[np.ndarray, pa.StructArray]


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    common_bytes: int = 2**24,
    verify: bool = False,
) -> DataFrame:
    """Add or replace ``ids``, the token ids of ``text``, matching sentencepiece's output exactly.

    Texts are compressed and shuffled once, on a hash of ``doc_id`` and text. An unsplittable span
    longer than `MAX_WORD_BYTES` falls back to the sentencepiece library.

    Null text yields null ids, empty text yields an empty array, and long text is not truncated.
    Duplicate rows and rows with a null ``doc_id`` are encoded normally. Empty input yields an
    empty result.

    Args:
        common_bytes: Maximum total bytes of words to broadcast; their ids take at most four times
            as much. Affects performance only, not the result.
        verify: Also decode the ids, in the same Python worker, and add ``decodes_to_text``.
    """
    limit_arrow_batches(docs.sparkSession)
    boundaries = vocabulary.cuts
    model_bytes = vocabulary.content
    decoder = _make_decoder(vocabulary)
    join_key = F.xxhash64("doc_id", "text")
    texts_df = docs.select(join_key.alias("key"), F.col("text").alias("text"))
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        _build_common_word_index(texts_df, vocabulary, common_bytes)
    )

    def iter_rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch["text"], _LOOKUP_BYTES):
                yield _extract_rare_words(
                    batch[rows], boundaries, broadcast_index.value
                )

    @F.arrow_udf("binary")
    def compress(texts: pa.Array) -> pa.Array:
        codec = pa.Codec("zstd")
        values = texts.fill_null("")
        return pa.array(
            [codec.compress(v.as_buffer(), asbytes=True) for v in values], pa.binary()
        )

    @F.arrow_udf("text string, ids array<int>, decodes_to_text boolean")
    def encode_batches(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for compressed, sizes, rare_entries in batches:
            # Repetitive text can expand thousands of times, so decompress one slice at a time.
            for rows in balanced_slices(sizes.fill_null(0).to_numpy(), _LOOKUP_BYTES):
                texts = _decompress(compressed[rows], sizes[rows])
                ids = _assemble_token_ids(
                    texts,
                    boundaries,
                    model_bytes,
                    broadcast_index.value,
                    rare_entries[rows].flatten(),
                )
                decoded = decoder(ids) if verify else pa.nulls(len(texts), pa.string())
                yield pa.StructArray.from_arrays(
                    [texts, ids, pc.equal(decoded, texts)],
                    ["text", "ids", "decodes_to_text"],
                    mask=sizes[rows].is_null(),
                )

    rare_words_df = texts_df.mapInArrow(
        iter_rare_words, "key long, word string"
    ).repartition("key")
    rare_entries_df = (
        segment_words(rare_words_df, vocabulary)
        .groupBy("key")
        .agg(F.collect_list(F.struct("word", "ids")).alias("rare"))
    )
    encoded_df = (
        pack_columns(
            docs, key=join_key, compressed=compress("text"), size=F.octet_length("text")
        )
        .withColumn("row", F.col("row").withField("text", F.lit("")))
        .join(rare_entries_df.hint("merge"), "key", "left")
        .select("row", encode_batches("compressed", "size", "rare").alias("encoded"))
    )
    output_columns = {"text": F.col("encoded.text"), "ids": F.col("encoded.ids")}
    if verify:
        output_columns["decodes_to_text"] = F.coalesce(
            "encoded.decodes_to_text", F.lit(True)
        )
    return unpack_columns(encoded_df, **output_columns)


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``decoded``, the text decoded from ``ids``, without a shuffle.

    This is the inverse of `encode`, except that the space marker U+2581 decodes to a space, as in
    sentencepiece. Control ids are skipped. Invalid UTF-8 bytes, null elements and out-of-vocabulary
    ids become U+FFFD. A null ``ids`` array yields null text.
    """
    decode_udf = F.arrow_udf(_make_decoder(vocabulary), "string")
    return df.withColumn("decoded", decode_udf("ids"))


def _make_decoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    surfaces = pa.concat_arrays([vocabulary.surfaces, pa.array(["\ufffd".encode()])])
    has_leading_space = np.zeros(len(surfaces), bool)
    word_start_pieces = vocabulary.pieces.filter(
        pc.starts_with(vocabulary.pieces["piece"], " ")
    )
    has_leading_space[word_start_pieces["id"].drop_null().to_numpy()] = True

    def decode_batch(ids: pa.Array) -> pa.Array:
        slices = balanced_slices(
            ids.value_lengths().fill_null(0).to_numpy(), SLICE_BYTES // 16
        )
        return concat_chunks(
            [_decode(ids[rows], surfaces, has_leading_space) for rows in slices],
            pa.string(),
        )

    return decode_batch


def _pre_tokenize(texts: pa.Array, boundaries: np.ndarray) -> TextSegments:
    """Prefix each non-empty text with a space and split it into words."""
    normalized = pc.replace_substring(texts, "▁", " ")
    prefixed = pc.if_else(
        pc.equal(texts, ""), texts, pc.utf8_replace_slice(normalized, 0, 0, " ")
    )
    return split_at_boundaries(prefixed, boundaries)


def _fits_lattice(words: pa.Array) -> np.ndarray:
    return pc.binary_length(words).to_numpy() <= MAX_WORD_BYTES


def _build_common_word_index(
    texts_df: DataFrame, vocabulary: Vocabulary, max_bytes: int
) -> _WordIndex:
    """Index the ``word`` and ``ids`` of the most frequent words that fit within ``max_bytes``."""
    boundaries = vocabulary.cuts

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch["text"], _LOOKUP_BYTES):
                segments = _pre_tokenize(batch["text"][rows], boundaries)
                counts = {
                    "word": segments.distinct.cast(pa.string()),
                    "n": np.bincount(segments.codes),
                }
                yield pa.record_batch(counts).filter(_fits_lattice(segments.distinct))

    # Log-scale frequency levels, four per doubling: at most 256 regardless of corpus size.
    level = F.floor(4 * F.log2(F.sum("n"))).alias("level")
    counts_df = texts_df.select("text").mapInArrow(count_words, "word string, n long")
    words_df = materialize(counts_df.groupBy("word").agg(level), "words")
    histogram = (
        words_df.groupBy("level")
        .agg(F.count("*"), F.sum(F.octet_length("word")))
        .collect()
    )
    min_level = float("inf")
    word_count = 0
    remaining_bytes = max_bytes
    for level, level_words, level_bytes in sorted(histogram, reverse=True):
        if level_bytes > remaining_bytes:
            break
        min_level = level
        word_count = word_count + level_words
        remaining_bytes = remaining_bytes - level_bytes
    num_partitions = max(
        word_count // _WORDS_PER_TASK,
        min(get_task_slots(texts_df.sparkSession), word_count // 1000),
        1,
    )
    common_words_df = (
        words_df.filter(F.col("level") >= min_level)
        .select("word")
        .repartition(num_partitions, "word")
    )
    table = segment_words(common_words_df, vocabulary).toArrow()
    columns = [
        table["word"].combine_chunks(),
        concat_chunks(table["ids"].chunks, _TOKEN_IDS_TYPE),
    ]
    hashes, first_indices = np.unique(_hash_words(columns[0]), return_index=True)
    return hashes, pa.StructArray.from_arrays(columns, ["word", "ids"]).take(
        first_indices
    )


def _hash_words(words: pa.Array) -> np.ndarray:
    hashes = np.zeros(len(words), np.int64)
    for rows in text_slices(words, SLICE_BYTES // 16):
        data, offsets = get_bytes_and_offsets(words[rows])
        positions = np.arange(len(data)) - offsets[:-1].repeat(np.diff(offsets))
        terms = _HASH_TERMS.take((positions & (_HASH_POSITIONS - 1)) << 8 | data)
        hashes[rows] = np.diff(sizes_to_offsets(terms)[offsets])
    return hashes


def _lookup_words(words: pa.Array, common_index: _WordIndex) -> np.ndarray:
    """Return each word's index position, or -1. Words dropped by a hash collision count as rare."""
    index_hashes, entries = common_index
    if not len(index_hashes):
        return np.full(len(words), -1)
    sorted_hashes, inverse = np.unique(_hash_words(words), return_inverse=True)
    positions = index_hashes[:-1].searchsorted(sorted_hashes)[inverse]
    is_match = pc.equal(entries.field("word").take(positions), words.cast(pa.string()))
    return np.where(is_match.to_numpy(zero_copy_only=False), positions, -1)


def _extract_rare_words(
    batch: pa.RecordBatch, boundaries: np.ndarray, common_index: _WordIndex
) -> pa.RecordBatch:
    segments = _pre_tokenize(batch["text"], boundaries)
    is_rare = (_lookup_words(segments.distinct, common_index) < 0) & _fits_lattice(
        segments.distinct
    )
    positions = np.flatnonzero(is_rare[segments.codes])
    row_indices, codes = np.unique(
        [segments.owners(positions), segments.codes[positions]], axis=1
    )
    words = segments.distinct.take(codes).cast(pa.string())
    return pa.record_batch({"key": batch["key"].take(row_indices), "word": words})


def _decompress(compressed: pa.Array, sizes: pa.Array) -> pa.Array:
    codec = pa.Codec("zstd")
    values = [
        codec.decompress(value.as_buffer(), size, asbytes=True) if size else b""
        for value, size in zip(compressed, sizes.to_pylist())
    ]
    return pa.array(values, pa.binary()).view(pa.string())


def _assemble_token_ids(
    texts: pa.Array,
    boundaries: np.ndarray,
    model_bytes: bytes,
    common_index: _WordIndex,
    rare_entries: pa.StructArray,
) -> pa.Array:
    """Concatenate the token ids of each text's words."""
    segments = _pre_tokenize(texts, boundaries)
    id_chunks = []
    positions = np.full(len(segments.distinct), -1)

    def append_ids(word_mask: np.ndarray, token_ids: pa.Array) -> None:
        positions[word_mask] = sum(map(len, id_chunks)) + np.arange(len(token_ids))
        id_chunks.append(token_ids)

    rare_indices = pc.index_in(
        segments.distinct.cast(pa.string()), rare_entries.field("word")
    ).fill_null(-1)
    matches = (common_index[1], _lookup_words(segments.distinct, common_index)), (
        rare_entries,
        rare_indices.to_numpy(),
    )
    for entries, indices in matches:
        append_ids(indices >= 0, entries.field("ids").take(indices[indices >= 0]))
    if (is_too_long := ~_fits_lattice(segments.distinct)).any():
        append_ids(
            is_too_long,
            _encode_long_words(
                segments.distinct.filter(is_too_long), boundaries, model_bytes
            ),
        )
    ordered_ids = concat_chunks(id_chunks, _TOKEN_IDS_TYPE).take(
        positions[segments.codes]
    )
    return pa.ListArray.from_arrays(
        ordered_ids.offsets.take(segments.bounds), ordered_ids.values
    )


def _encode_long_words(
    words: pa.Array, boundaries: np.ndarray, model_bytes: bytes
) -> pa.Array:
    """Encode words with a non-merging anchor prefix so that sentencepiece adds no leading space."""
    model = load_model(model_bytes)
    anchor = chr(boundaries[:128].sum(axis=1).argmax())
    num_anchor_tokens = len(model.encode(anchor))
    return pa.array(
        [model.encode(anchor + word)[num_anchor_tokens:] for word in words.to_pylist()],
        _TOKEN_IDS_TYPE,
    )


def _decode(
    ids: pa.Array, surfaces: pa.Array, has_leading_space: np.ndarray
) -> pa.Array:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    flat_ids = np.where(
        (flat_ids >= 0) & (flat_ids < len(surfaces)), flat_ids, len(surfaces) - 1
    )
    data, offsets = get_bytes_and_offsets(surfaces.take(flat_ids))
    bounds = offsets[sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())]
    starts, ends = bounds[:-1].copy(), bounds[1:]
    non_empty = starts < ends
    starts[non_empty] += has_leading_space[
        flat_ids[np.searchsorted(offsets, starts[non_empty], "right") - 1]
    ]
    texts = [
        data[start:end].tobytes().decode(errors="replace")
        for start, end in zip(starts, ends)
    ]
    return pa.array(
        texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
    )
