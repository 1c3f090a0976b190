"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.llm.batches import concat_chunks, split_on_whitespace, text_slices
from pricetide.llm.boosting import Booster, Calibration, fit_booster, fit_calibration
from pricetide.llm.columns import (
    indices,
    evaluate_once,
    pack_columns,
    unpack_columns,
    split_words,
)
from pricetide.llm.toxicity_features import (
    TERM_LENGTHS,
    offence_feature_indices,
    extract_features,
    normalise_tokens,
    extract_terms,
)
from pricetide.operators.joins import NUMERIC_ROW_BYTES, with_join_hint
from pricetide.session import materialize

THRESHOLD = 0.3

# Lexicon ``n`` is fitted with fold ``n`` held out; the last lexicon is fitted on all folds.
_NUM_FOLDS = 5
_MAX_LEXICON_TERMS = 20_000

# Repeated terms count as evidence, but are capped so one text cannot add a term to the lexicon.
_MAX_TERM_COUNT_PER_TEXT = 3

# Z-score for the Wilson lower bound on a term's toxic rate, which is used as its weight.
_WILSON_Z = 3.0

# Minimum ratio of the odds implied by a weight to the overall toxic odds. This filters out
# ordinary words from any language or topic that happens to have more toxic texts.
_MIN_ODDS_RATIO = 2.5

# Identity prior for calibration: these raw scores are assumed correct, so that with few labels a
# handful of errors cannot pull down a wide range of scores.
_PRIOR_SCORES = np.linspace(0, 1, 41)

# Isotonic calibration has flat regions; blending in the raw score preserves the ranking there.
_RAW_SCORE_WEIGHT = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: pa.Table
    boosters: list[Booster]
    calibration: Calibration

    def scores(self, texts: pa.Array) -> np.ndarray:
        features = _build_feature_matrix(texts, self.lexicon)
        raw_scores = np.mean(
            [booster.probabilities(features) for booster in self.boosters], axis=0
        )
        return (1 - _RAW_SCORE_WEIGHT) * self.calibration.apply(
            raw_scores
        ) + _RAW_SCORE_WEIGHT * raw_scores


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, trees: int = 30
) -> ToxicityModel | None:
    """Fit the lexicon, boosters and calibration on the labelled texts.

    Features are computed with out-of-fold lexicons, so the trees rely on the lexicon only as far
    as it generalises to new texts. One booster is likewise trained per held-out fold. Their
    out-of-fold scores are used for calibration, and their mean is used to score new texts.
    Near-duplicates are removed, or every word of a heavily duplicated text would be learned as
    offensive. Monotonic constraints on the offence features prevent overfitting to noisy labels.

    Null labels are skipped, null texts are treated as empty, and conflicting labels for a
    ``doc_id`` resolve to toxic. Returns None unless there are both toxic and non-toxic texts; a
    None model scores every text 0.

    Args:
        labels: DataFrame with ``doc_id`` and ``toxic`` (0 or 1).
        max_rows: Maximum number of training texts; larger inputs are sampled by a hash of the id.
            Only the feature rows, about 250 bytes each, are collected to fit the trees.
        trees: Number of trees per booster.
    """
    examples = materialize(_build_training_examples(docs, labels, max_rows), "examples")
    toxic_rate = examples.agg(F.avg("label")).first()[0]
    if toxic_rate in (None, 0, 1):
        return None
    lexicons = _fit_lexicons(examples, toxic_rate)
    sample = examples.select(
        "key", "fold", "label", _out_of_fold_features(lexicons)
    ).toArrow()
    sample = sample.sort_by([("key", "ascending"), ("label", "ascending")])
    folds = sample["fold"].to_numpy()
    targets = sample["label"].to_numpy()
    features = pc.list_flatten(sample["features"]).to_numpy().reshape(len(sample), -1)

    boosters = []
    raw_scores = np.zeros(len(features))
    monotonic_indices = offence_feature_indices(lexicons)
    for fold in np.unique(folds):
        holdout_mask = folds == fold
        train_mask = holdout_mask if holdout_mask.all() else ~holdout_mask
        boosters.append(
            fit_booster(
                features[train_mask],
                targets[train_mask],
                trees,
                seed=fold,
                rising=monotonic_indices,
            )
        )
        raw_scores[holdout_mask] = boosters[-1].probabilities(features[holdout_mask])
    calibration = fit_calibration(
        np.append(raw_scores, _PRIOR_SCORES), np.append(targets, _PRIOR_SCORES)
    )
    return ToxicityModel(_select_lexicon(lexicons, _NUM_FOLDS), boosters, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Add or replace the ``score`` column with the probability that ``text`` is toxic.

    Scoring uses the full text and no other column; null is treated as empty. Rows are scored
    independently with no shuffle, so duplicates get equal scores and empty input stays empty.
    """
    if model is None:
        return docs.withColumn("score", F.lit(0.0))

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        scores = [
            pa.array(model.scores(texts[row_slice])) for row_slice in text_slices(texts)
        ]
        return concat_chunks(scores, pa.float64())

    return docs.withColumn("score", toxicity("text"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel | None, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, preserving the input columns."""
    scored = score_toxicity(pack_columns(docs, text=F.col("text")), model)
    return unpack_columns(scored.filter(F.col("score") < threshold))


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    sampled_labels = (
        labels.select("doc_id", (F.col("toxic").cast("int") > 0).alias("toxic"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("double").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )

    def min_shingle_hash(tokens: Column) -> Column:
        starts = indices(F.greatest(F.size(tokens) - 4, F.lit(1)))
        return F.array_min(
            F.transform(starts, lambda i: F.xxhash64(F.slice(tokens, i + 1, 5)))
        )

    return (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(with_join_hint(sampled_labels, max_rows * NUMERIC_ROW_BYTES), "doc_id")
        .withColumn("key", evaluate_once(split_words(F.col("text")), min_shingle_hash))
        .groupBy("key", "label")
        .agg(F.min("text").alias("text"))
        .withColumn("fold", F.pmod("key", F.lit(_NUM_FOLDS)).cast("int"))
    )


def _fit_lexicons(examples: DataFrame, toxic_rate: float) -> pa.Table:
    """Weight each term by the Wilson lower bound on its share of occurrences in toxic texts."""

    def out_of_fold_counts(fold: int) -> Column:
        total = lambda name: F.sum(F.when(F.col("fold") != fold, F.col(name))).alias(
            name
        )
        return F.struct(F.lit(fold).alias("lexicon"), total("uses"), total("toxic"))

    term_count = F.col("uses")
    toxic_count = F.col("toxic")
    z = _WILSON_Z
    margin = z * F.sqrt(
        toxic_count * (term_count - toxic_count) / term_count + z**2 / 4
    )
    min_odds = _MIN_ODDS_RATIO * toxic_rate / (1 - toxic_rate)
    rank_window = Window.partitionBy("lexicon").orderBy(
        F.desc("weight"), "length", "term"
    )
    return (
        examples.select("text", "fold", "label")
        .mapInArrow(
            _count_terms, "length long, term string, fold long, uses long, toxic long"
        )
        .groupBy("length", "term")
        .agg(F.array(*map(out_of_fold_counts, range(_NUM_FOLDS + 1))).alias("counts"))
        .select("length", "term", F.inline("counts"))
        .withColumn("weight", (toxic_count + z**2 / 2 - margin) / (term_count + z**2))
        .filter(
            (toxic_count > _MAX_TERM_COUNT_PER_TEXT)
            & (F.col("weight") > min_odds / (1 + min_odds))
        )
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= _MAX_LEXICON_TERMS)
        .select("lexicon", "length", "term", "weight")
        .toArrow()
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield total and toxic occurrence counts per term and fold for each batch slice."""
    for batch in (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"])
    ):
        segments = split_on_whitespace(batch["text"])
        words, _ = normalise_tokens(segments.distinct)
        text_indices = np.repeat(np.arange(len(batch)), np.diff(segments.bounds))
        folds = batch["fold"].to_numpy()
        labels = batch["label"].to_numpy()
        for length in TERM_LENGTHS:
            terms = extract_terms(words, length).dictionary_encode()
            codes = terms.indices.to_numpy().astype(np.int64)[segments.codes]
            pairs, counts = np.unique(
                codes * len(batch) + text_indices, return_counts=True
            )
            (pair_terms, pair_texts), counts = np.divmod(
                pairs, len(batch)
            ), counts.clip(max=_MAX_TERM_COUNT_PER_TEXT)
            group_keys = pair_terms * _NUM_FOLDS + folds[pair_texts]
            term_counts = np.bincount(group_keys, counts)
            toxic_counts = np.bincount(group_keys, counts * labels[pair_texts])
            observed_keys = np.flatnonzero(term_counts)
            yield pa.record_batch(
                {
                    "length": np.full(len(observed_keys), length),
                    "term": terms.dictionary.take(observed_keys // _NUM_FOLDS),
                    "fold": observed_keys % _NUM_FOLDS,
                    "uses": term_counts[observed_keys].astype(np.int64),
                    "toxic": toxic_counts[observed_keys].astype(np.int64),
                }
            )


def _select_lexicon(lexicons: pa.Table, lexicon_id: int) -> pa.Table:
    return lexicons.filter(pc.equal(lexicons["lexicon"], lexicon_id))


def _build_feature_matrix(texts: pa.Array, lexicon: pa.Table) -> np.ndarray:
    return np.column_stack(list(extract_features(texts, lexicon).values()))


def _out_of_fold_features(lexicons: pa.Table) -> Column:
    """Compute ``features`` for each ``text`` with the lexicon fitted without its ``fold``."""

    @F.arrow_udf("array<double>")
    def toxicity_features(texts: pa.Array, folds: pa.Array) -> pa.Array:
        features = np.empty(len(texts), object)
        for fold in folds.unique().to_pylist():
            fold_indices = np.flatnonzero(folds.to_numpy() == fold)
            fold_texts = texts.take(fold_indices)
            lexicon = _select_lexicon(lexicons, fold)
            for row_slice in text_slices(fold_texts):
                for i, values in zip(
                    fold_indices[row_slice],
                    _build_feature_matrix(fold_texts[row_slice], lexicon),
                ):
                    features[i] = values
        return pa.array(features, pa.list_(pa.float64()))

    return toxicity_features("text", "fold").alias("features")
