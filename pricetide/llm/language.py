"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters share their hash functions and
are interleaved, with one bit per language in each slot, so a few lookups test an n-gram against
all languages at once.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.llm.batches import (
    TextSegments,
    split_at_boundaries,
    concat_chunks,
    get_bytes_and_offsets,
    text_slices,
)
from pricetide.llm.columns import pack_columns, unpack_columns
from pricetide.session import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_MAX_NGRAM_LENGTH = 4
_NUM_HASHES = 3
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREDICTION_TYPE = pa.struct(
    [("lang_pred", pa.string()), ("score", pa.float64()), ("margin", pa.float64())]
)


@dataclass(frozen=True)
class LanguageBloomFilters:
    """Bit-sliced Bloom filters: bit ``l`` of ``masks[s]`` is slot ``s`` for ``languages[l]``."""

    languages: list[str]
    masks: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false positive rate of each language's filter."""
        fill_ratios = [
            _get_language_bit(self.masks, i).mean() for i in range(len(self.languages))
        ]
        return np.array(fill_ratios) ** _NUM_HASHES

    def lookup(self, ngram_hashes: np.ndarray) -> np.ndarray:
        """Return a bitmask of matching languages for each n-gram hash."""
        low = ngram_hashes & (2**32 - 1)
        high = ngram_hashes >> 32
        matches = np.uint8(255)
        for probe in range(_NUM_HASHES):
            matches = matches & self.masks.take(
                (low + probe * high) & (len(self.masks) - 1), axis=0
            )
        return matches


def fit_bloom_filters(
    docs: DataFrame,
    min_rate: float = 2e-6,
    min_rate_ratio: float = 0.25,
    slot_bits: int = 21,
) -> LanguageBloomFilters:
    """Build per-language Bloom filters from the rows with non-null ``text`` and ``lang``.

    N-grams have one to four characters and come from lowercased, space-padded words. Counts are
    pre-aggregated in each task before the shuffle. Rows are not deduplicated. Without training
    data, the result contains no languages.

    Args:
        min_rate: Minimum relative frequency of an n-gram within a language for it to be added to
            that filter. This caps a filter at ``1 / min_rate`` entries regardless of corpus size.
        min_rate_ratio: Minimum ratio of that rate to the n-gram's highest rate in any language.
            This excludes n-grams from foreign-language quotations and mislabelled rows.
        slot_bits: Each filter has ``2 ** slot_bits`` slots.
    """
    labelled_df = docs.select(F.col("lang").cast("string"), "text").dropna()
    counts_df = materialize(
        labelled_df.mapInArrow(_count_ngrams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n")),
        "grams",
    )
    totals_df = counts_df.groupBy("lang").agg(F.sum("n").alias("total"))
    top_languages = totals_df.orderBy(F.desc("total"), "lang").take(MAX_LANGUAGES + 1)
    if len(top_languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    languages = [row["lang"] for row in top_languages]

    low = F.col("gram").bitwiseAND(2**32 - 1)
    high = F.shiftright("gram", 32)
    slots = [
        (low + probe * high).bitwiseAND(2**slot_bits - 1)
        for probe in range(_NUM_HASHES)
    ]
    rate = F.col("n") / F.col("total")
    bitmap_words = (
        counts_df.join(F.broadcast(totals_df), "lang")
        .filter(rate >= min_rate)
        .withColumn("highest", F.max(rate).over(Window.partitionBy("gram")))
        .filter(rate >= min_rate_ratio * F.col("highest"))
        .select("lang", F.explode(F.array(*slots)).alias("slot"))
        .groupBy("lang", F.shiftright("slot", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(slot & 63)))").alias("bits"))
        .toArrow()
    )
    masks = np.zeros((2**slot_bits, len(languages) // 8 + 1), np.uint8)
    for lang_index, language in enumerate(languages):
        lang_words = bitmap_words.filter(pc.equal(bitmap_words["lang"], language))
        bitmap = np.zeros(len(masks) // 64 + 1, "<i8")
        bitmap[lang_words["word"].to_numpy()] = lang_words["bits"].to_numpy()
        bits = np.unpackbits(bitmap.view(np.uint8), count=len(masks), bitorder="little")
        masks[:, lang_index // 8] |= bits << (lang_index % 8)
    return LanguageBloomFilters(languages, masks)


def identify_language(docs: DataFrame, filters: LanguageBloomFilters) -> DataFrame:
    """Classify ``text`` by language, adding or replacing ``lang_pred``, ``score`` and ``margin``.

    The score is the fraction of the text's n-grams found in the top language's filter, corrected
    for false positives. The margin is the difference between the top two scores. Ties go to the
    language with more training text. Null texts and texts without letters get ``und`` with score 0,
    as do all texts if the filters contain no languages. Rows are scored independently, without
    truncation.
    """
    fp_rates = filters.false_positive_rates()

    @F.arrow_udf("lang_pred string, score double, margin double")
    def predict_language(texts: pa.Array) -> pa.Array:
        predictions = [
            _predict_languages(texts[rows], filters, fp_rates)
            for rows in text_slices(texts)
        ]
        return concat_chunks(predictions, _PREDICTION_TYPE)

    scored_df = pack_columns(docs, decision=predict_language("text"))
    return unpack_columns(
        scored_df, **{name: F.col("decision")[name] for name in _PREDICTION_TYPE.names}
    )


def _predict_languages(
    texts: pa.Array, filters: LanguageBloomFilters, fp_rates: np.ndarray
) -> pa.Array:
    segments = _pre_tokenize(texts)
    n_distinct = len(segments.distinct)
    ngram_counts = np.zeros(n_distinct, np.int64)
    hits = np.zeros((len(filters.languages), n_distinct), np.int32)
    for hashes, segment_ids in _hash_ngrams(segments.distinct):
        matches = filters.lookup(hashes)
        ngram_counts += np.bincount(segment_ids, minlength=n_distinct)
        for lang_index, row in enumerate(hits):
            row += np.bincount(
                segment_ids, _get_language_bit(matches, lang_index), n_distinct
            ).astype(np.int32)

    totals = segments.totals(ngram_counts)
    # Pad with two rows of zeros so that the top two scores always exist.
    scores = np.zeros((len(hits) + 2, len(texts)))
    for lang_index, fp_rate in enumerate(fp_rates):
        hit_rate = segments.totals(hits[lang_index]) / np.maximum(totals, 1)
        scores[lang_index] = np.clip(
            (hit_rate - fp_rate) / max(1 - fp_rate, 1e-9), 0, 1
        )
    best_indices = np.where(totals > 0, scores.argmax(axis=0), len(hits))
    second_best, best = np.sort(scores, axis=0)[-2:]
    labels = pa.array([*filters.languages, UNDETERMINED]).take(best_indices)
    return pa.StructArray.from_arrays(
        [labels, best, best - second_best], _PREDICTION_TYPE.names
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for rows in text_slices(texts):
                segments = _pre_tokenize(texts[rows])
                segment_counts = np.bincount(segments.codes)
                for hashes, segment_ids in _hash_ngrams(segments.distinct):
                    ngrams = pa.array(hashes).dictionary_encode()
                    counts = np.bincount(
                        ngrams.indices.to_numpy(), segment_counts[segment_ids]
                    ).astype(np.int64)
                    columns = [
                        pa.repeat(language, len(counts)),
                        ngrams.dictionary,
                        counts,
                    ]
                    yield pa.record_batch(columns, ["lang", "gram", "n"])


def _pre_tokenize(texts: pa.Array) -> TextSegments:
    """Split before every non-alphabetic ASCII character, since no n-gram spans one."""
    boundaries = np.zeros((256, 256), bool)
    boundaries[:, :128] = [not chr(byte).isalpha() for byte in range(128)]
    return split_at_boundaries(texts, boundaries)


def _hash_ngrams(strings: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram hashes and their source string indices for each n-gram length."""
    space = pa.scalar(" ", strings.type)
    empty = pa.scalar("", strings.type)
    padded = pc.binary_join_element_wise(space, pc.utf8_lower(strings), space, empty)
    codepoints = np.frombuffer(
        get_bytes_and_offsets(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    string_indices = np.repeat(
        np.arange(len(padded)), pc.utf8_length(padded).to_numpy()
    )
    is_letter = np.bincount(codepoints) > 0
    is_letter[is_letter] = [
        chr(codepoint).isalpha() for codepoint in np.flatnonzero(is_letter)
    ]
    letter_mask = is_letter[codepoints]
    codepoints = np.where(letter_mask, codepoints, ord(" ")).astype(np.uint64)

    hashes = np.zeros(len(codepoints) + 1, np.uint64)
    is_ngram = letter_mask
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        hashes = (hashes[:-1] ^ codepoints[length - 1 :]) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
        # A valid n-gram has at least one letter and no interior spaces.
        if length == 2:
            is_ngram = letter_mask[:-1] | letter_mask[1:]
        elif length > 2:
            is_ngram = is_ngram[:-1] & letter_mask[length - 2 : -1]
        yield hashes[is_ngram].view(np.int64), string_indices[: len(hashes)][is_ngram]


def _get_language_bit(masks: np.ndarray, lang_index: int) -> np.ndarray:
    return (masks[:, lang_index // 8] >> (lang_index % 8)) & 1
