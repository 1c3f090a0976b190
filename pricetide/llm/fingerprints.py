"""Weighted MinHash fingerprints by consistent weighted sampling (Ioffe, 2010), in native Spark SQL.

Two fingerprints match in any given sample with probability Σ min(a, b) / Σ max(a, b) over the
weights of their terms, which is the generalised Jaccard similarity.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm.columns import indices, evaluate_once, split_words

NUM_SAMPLES = 64

# Samples per band. Banding keeps the generated code small enough to compile.
_LANES = 16

_HEX_DIGITS_PER_SAMPLE = 8
_GAMMA_QUANTILES = 2**11
_NEWTON_STEPS = 6


def fingerprint_texts(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = NUM_SAMPLES
) -> DataFrame:
    """Return the ``keys`` and a ``fingerprint`` of the lowercased words in ``text``.

    Words are weighted by term frequency. Null or blank text yields an empty fingerprint. See
    `fingerprint_terms` for details.
    """
    return fingerprint_terms(docs, _word_counts(F.col("text")), keys, samples)


def fingerprint_terms(
    df: DataFrame,
    terms: Column,
    keys: Sequence[str] = ("doc_id",),
    samples: int = NUM_SAMPLES,
) -> DataFrame:
    """Return the ``keys`` and a ``fingerprint`` with eight hex digits per sample.

    Samples are minima aggregated map-side, so only one small row per key is shuffled, regardless
    of text length. Rows with equal keys, including null, form one document in which each term
    takes its maximum weight, so duplicate rows have no effect. Other columns are not read, and
    empty input yields empty output.

    Args:
        terms: An array of ``(term, weight)``. Weights that are not positive and finite are skipped.
    """
    if samples < 1 or samples % _LANES:
        raise ValueError(f"samples must be a positive multiple of {_LANES}")
    # Plain aliases, unlike a struct, let Spark reuse the input's existing partitioning.
    aliases = [f"key_{i}" for i in range(len(keys))]
    weight = F.col("entry.weight").cast("double")
    weighted_terms = (
        df.select(
            *(F.col(key).alias(alias) for key, alias in zip(keys, aliases)),
            F.explode_outer(terms).alias("entry"),
        )
        .select(
            *aliases,
            F.xxhash64("entry.term").alias("term"),
            F.when(weight < float("inf"), F.ln(weight)).alias("log_weight"),
        )
        .withColumn("band", F.explode(F.lit(list(range(0, samples, _LANES)))))
        .withColumn("gamma", _build_gamma_table(df.sparkSession))
    )
    min_hashes = F.array(
        *(F.expr(f"min({_sample_expr(lane)})") for lane in range(_LANES))
    )
    signature = F.flatten(
        F.sort_array(F.collect_list(F.struct("band", "winners")))["winners"]
    )
    hex_samples = F.transform(
        signature,
        lambda x: F.lpad(F.hex(x.bitwiseAND(2**32 - 1)), _HEX_DIGITS_PER_SAMPLE, "0"),
    )
    return (
        weighted_terms.groupBy(*aliases, "band")
        .agg(min_hashes.alias("winners"))
        .groupBy(*aliases)
        .agg(F.lower(F.array_join(hex_samples, "")))
        .toDF(*keys, "fingerprint")
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching samples in two fingerprints, or 1 if both are empty."""

    def sample_matches(sample: Column) -> Column:
        substr_args = sample * _HEX_DIGITS_PER_SAMPLE + 1, F.lit(_HEX_DIGITS_PER_SAMPLE)
        return left.substr(*substr_args) == right.substr(*substr_args)

    samples = (
        F.greatest(F.length(left), F.length(right)) / _HEX_DIGITS_PER_SAMPLE
    ).cast("int")
    return F.when(left == right, 1.0).when(
        left != right, F.size(F.filter(indices(samples), sample_matches)) / samples
    )


def _word_counts(text: Column) -> Column:
    """Compute term frequencies within each row by run-length encoding the sorted word hashes."""

    def run_length_encode(hashes: Column) -> Column:
        def is_run_end(i: Column) -> Column:
            return ~hashes[i].eqNullSafe(F.get(hashes, i + 1))

        def to_term_counts(run_ends: Column) -> Column:
            return F.transform(
                run_ends,
                lambda end, i: F.struct(
                    hashes[end].alias("term"),
                    (end - F.coalesce(F.get(run_ends, i - 1), F.lit(-1))).alias(
                        "weight"
                    ),
                ),
            )

        return evaluate_once(
            F.filter(indices(F.size(hashes)), is_run_end), to_term_counts
        )

    return evaluate_once(
        F.sort_array(F.transform(split_words(F.lower(text)), lambda w: F.xxhash64(w))),
        run_length_encode,
    )


def _sample_expr(lane: int) -> str:
    """Build the SQL for a term's sample candidate: rank in the high 32 bits, id in the low 32 bits.

    The term's hash yields r and c from Gamma(2, 1) and a uniform beta. The weight is quantized to
    t = floor(ln(weight) / r + beta), and the rank is ln(c) - r (t - beta + 1). The candidate with
    the lowest rank is selected.
    """
    bits = f"xxhash64(term ^ band ^ {lane})"
    trailing_ones = f"bit_count({bits} & ~(({bits} & {2**30 - 1}) + 1) & {2**30 - 1})"
    r = f"gamma[shiftleft({trailing_ones}, 6) | shiftright({bits}, 30) & 63]"
    log_c = (
        f"gamma[shiftright({bits}, 36) & {_GAMMA_QUANTILES - 1} | {_GAMMA_QUANTILES}]"
    )
    beta = f"(shiftrightunsigned({bits}, 47) * {2.0**-17!r}D)"
    t = f"floor(log_weight / {r} + {beta})"
    rank = f"({log_c} - {r} * ({t} - {beta} + 1))"
    return f"shiftleft(floor({rank} * {2**20}), 32) | (term ^ {t}) & {2**32 - 1}"


def _build_gamma_table(spark: SparkSession) -> Column:
    """Build a lookup table of Gamma(2, 1) quantiles for r, followed by log quantiles for c.

    A lookup is several times faster than computing a draw with logarithms. The bins for c are
    equally likely. Samples of long texts depend on the far upper tail of r, so each group of 64
    bins for r is half as likely as the previous one, matching a count of trailing one bits.
    """

    def quantile(upper_tail: Column) -> Column:
        """Solve (1 + x) exp(-x) = upper_tail by Newton's method."""
        target = -F.ln(upper_tail)
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(_NEWTON_STEPS)),
            target + F.sqrt(2 * target),
            lambda x, _: x - (x - F.log1p(x) - target) * (1 + x) / x,
        )

    bin_id = F.col("id")
    bins_df = spark.range(_GAMMA_QUANTILES, numPartitions=1).select(
        quantile(
            (1 - (bin_id % 64 + 0.5) / 128) / F.pow(2, F.floor(bin_id / 64))
        ).alias("r"),
        F.ln(quantile((bin_id + 0.5) / _GAMMA_QUANTILES)).alias("log_c"),
    )
    return bins_df.agg(
        F.concat(*(F.sort_array(F.collect_list(c)) for c in bins_df.columns))
    ).scalar()
