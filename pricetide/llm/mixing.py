"""Temperature sampling to rebalance the sources of a corpus under a token budget."""

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pricetide.llm.columns import pack_columns, unpack_columns, split_words
from pricetide.session import materialize

_BISECTION_STEPS = 50


def mix_sources(
    docs: DataFrame,
    budget_share: float = 0.8,
    target_entropy: float = 0.98,
    max_epochs: float = 4.0,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample documents, weighting each ``source`` by its token share raised to a common exponent.

    The exponent comes from `solve_exponent`. Each source is sampled in epochs, each a new
    permutation of its document blocks, up to the document boundary nearest to its token budget.
    A document is therefore repeated only after its source is exhausted. Using sqrt(n) blocks for
    n documents keeps window partitions near sqrt(n) rows, however skewed the sources are.

    A null source is treated as its own source. Null and empty texts use no budget and are sampled
    like any other, but a source without tokens produces no rows, nor does empty input. Duplicate
    rows and rows with null ids are separate documents. Documents are never truncated: one is
    included if at least half of it fits. The sample depends on the rows and seed, not on row order.

    Args:
        budget_share: Token budget as a multiple of the corpus token count.
        target_entropy: Normalized entropy, from 0 (original proportions) to 1 (uniform weights).
        max_epochs: Maximum number of passes over a source.
        tokens: Token count per document; defaults to the word count of ``text``. Null and
            negative values are treated as 0.

    Returns:
        One row per sampled copy, with ``n_tokens``, the zero-based ``epoch``, the source's
        ``weight``, the ``exponent``, and ``position`` from 0 to 1. Sorting by ``position``
        interleaves the sources evenly. Existing columns with these names are replaced.
    """
    if not (0 < budget_share <= max_epochs and 0 <= target_entropy <= 1):
        raise ValueError(
            "need 0 < budget_share <= max_epochs and 0 <= target_entropy <= 1"
        )
    tokens = F.size(split_words(F.col("text"))) if tokens is None else tokens
    doc_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    packed_df = pack_columns(
        docs,
        origin=F.struct("source"),
        lot=doc_hash,
        block=F.pmod(doc_hash, F.lit(math.isqrt(docs.count()) + 1)),
        tokens=F.greatest(tokens.cast("long"), F.lit(0)),
    )
    blocks_df = materialize(
        packed_df.groupBy("origin", "block").agg(F.sum("tokens").alias("tokens")),
        "blocks",
    )
    sizes, source_counts = _source_sizes(blocks_df)
    exponent = solve_exponent(
        sizes, source_counts, budget_share, target_entropy, max_epochs
    )
    weight = F.pow("source_tokens", exponent) / float(
        source_counts @ sizes**exponent or 1
    )
    schedule_df = _schedule_epochs(
        blocks_df, weight, budget_share * float(source_counts @ sizes), seed
    )

    block_window = Window.partitionBy("origin", "block").orderBy("lot")
    midpoint = F.col("block_start") + F.col("offset") + F.col("tokens") / 2
    sampled_df = (
        packed_df.withColumn("offset", _token_offset(block_window))
        .join(schedule_df, ["origin", "block"])
        .filter(midpoint <= F.col("budget"))
    )
    return unpack_columns(
        sampled_df,
        n_tokens=F.col("tokens"),
        epoch=F.col("epoch"),
        weight=F.col("weight"),
        exponent=F.lit(exponent),
        position=midpoint / F.col("budget"),
    )


def resample(docs: DataFrame, **options) -> DataFrame:
    """Sample by word count with `mix_sources`, returning only the input columns."""
    required_cols = {name: F.col(name) for name in ("doc_id", "source", "text")}
    packed_df = pack_columns(docs, **required_cols).withColumn(
        "row", F.col("row").withField("text", F.lit(""))
    )
    return unpack_columns(mix_sources(packed_df, **options), text=F.col("text"))


def solve_exponent(
    sizes: np.ndarray,
    source_counts: np.ndarray,
    budget_share: float,
    target_entropy: float,
    max_epochs: float,
) -> float:
    """Lower the exponent from 1 until the target entropy or the epoch limit is reached.

    The entropy of the weights is normalized by its maximum. Both it and the epoch count of the
    smallest source increase as the exponent decreases, so bisection finds the first limit reached.

    Args:
        sizes: Positive per-source token totals.
        source_counts: Number of sources with each total.
    """
    if len(sizes) < 2:
        return 1.0

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (source_counts @ sizes**exponent)

    def exceeds_limit(exponent: float) -> bool:
        weights = compute_weights(exponent)
        entropy = -(source_counts @ (weights * np.log(weights))) / math.log(
            source_counts.sum()
        )
        epochs = budget_share * (weights / compute_weights(1.0)).max()
        return entropy > target_entropy or epochs > max_epochs

    return _bisect(exceeds_limit)


def _bisect(predicate: Callable[[float], bool]) -> float:
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        low, high = (mid, high) if predicate(mid) else (low, mid)
    return high


def _source_sizes(blocks: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct token totals and the number of sources with each total.

    A corpus of T tokens has at most sqrt(2T) distinct totals.
    """
    totals_df = (
        blocks.groupBy("origin")
        .agg(F.sum("tokens").alias("size"))
        .filter(F.col("size") > 0)
    )
    histogram = totals_df.groupBy("size").count().toArrow().sort_by("size")
    return histogram["size"].to_numpy().astype(float), histogram[
        "count"
    ].to_numpy().astype(float)


def _schedule_epochs(
    blocks: DataFrame, weight: Column, total_budget: float, seed: int
) -> DataFrame:
    """Return one row per block and epoch within the budget, with its per-source token offset."""
    epochs = F.ceil(F.col("budget") / F.col("source_tokens")).cast("int")
    epoch_window = Window.partitionBy("origin", "epoch").orderBy(
        F.xxhash64(F.lit(seed), "origin", "epoch", "block"), "block"
    )
    start = F.col("epoch") * F.col("source_tokens") + _token_offset(epoch_window)
    return (
        blocks.withColumn(
            "source_tokens", F.sum("tokens").over(Window.partitionBy("origin"))
        )
        .filter(F.col("source_tokens") > 0)
        .withColumns({"weight": weight, "budget": F.round(weight * total_budget)})
        .filter(F.col("budget") > 0)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), epochs - 1)))
        .select(
            "origin", "block", "epoch", "weight", "budget", start.alias("block_start")
        )
        .filter(F.col("block_start") <= F.col("budget"))
    )


def _token_offset(window: WindowSpec) -> Column:
    running_total = F.sum("tokens").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return running_total - F.col("tokens")
