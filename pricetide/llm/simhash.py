"""Near-duplicate detection using SimHash (Charikar, 2002) and pigeonhole blocking.

If two fingerprints differ in at most ``k`` bits and are split into ``k + m`` blocks, at least ``m``
blocks match. Joining on every combination of ``m`` blocks thus finds the pair (Manku et al., 2007).
"""

import functools
import itertools
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.llm.batches import balanced_slices
from pricetide.llm.columns import indices, evaluate_once, split_words
from pricetide.llm.components import connected_components, spanning_edges
from pricetide.operators.joins import skew_join
from pricetide.session import materialize, materialize_and_count

_BITS = 64

# Three of six blocks give 32-bit keys, so chance collisions are rare even with billions of texts.
_BLOCKS_PER_KEY = 3

_PAIRS_PER_SLICE = 2**21


def simhash(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and the 64-bit SimHash ``fingerprint`` of ``text``.

    ASCII letters are lowercased and text is split on ASCII whitespace. A bit is set if it is set in
    the XXH64 of more than half of the shingles, including duplicates. Text with too few words forms
    one shingle, null or blank text has fingerprint 0, and long text is not truncated. Rows with the
    same ``doc_id`` are aggregated as one document, and rows with a null ``doc_id`` are dropped.
    Other columns are not read.
    """

    def hash_shingles(tokens: Column) -> Column:
        def hash_shingle_at(start: Column) -> Column:
            shingle = (F.get(tokens, start + offset) for offset in range(shingle_words))
            return F.xxhash64(F.concat_ws(" ", *shingle))

        num_shingles = F.greatest(
            F.size(tokens) - shingle_words + 1, F.least(F.size(tokens), F.lit(1))
        )
        return F.transform(indices(num_shingles), hash_shingle_at)

    shingles_df = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id",
        F.explode_outer(
            evaluate_once(split_words(_lower_ascii(F.col("text"))), hash_shingles)
        ).alias("hash"),
    )
    # Each 64-bit sum packs the counts for two bit positions, one per 32-bit half.
    bit_count_exprs = (
        f"sum(shiftright(hash, {bit}) & {2**32 + 1}) AS votes_{bit}"
        for bit in range(32)
    )
    majority_expr = " | ".join(
        f"if(2 * (shiftright(votes_{bit % 32}, {bit & 32}) & {2**32 - 1}) > shingles,"
        f" shiftleft(1L, {bit}), 0L)"
        for bit in range(_BITS)
    )
    return (
        shingles_df.groupBy("doc_id")
        .agg(F.count("hash").alias("shingles"), *map(F.expr, bit_count_exprs))
        .select("doc_id", F.expr(majority_expr).alias("fingerprint"))
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, its `simhash` and the ``component_id`` from `group_fingerprints`."""
    return group_fingerprints(simhash(docs, shingle_words), max_distance)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Rows sharing a ``doc_id`` are kept or dropped together. Rows with a null id are always kept.
    """
    groups_df = near_duplicate_groups(docs, shingle_words, max_distance)
    duplicates_df = groups_df.filter(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    duplicates_df = materialize(duplicates_df, "copies")
    return docs.join(
        duplicates_df, docs["doc_id"] == duplicates_df["doc_id"], "left_anti"
    )


def group_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = 3, bucket_rows: int = 1024
) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` in each fingerprint's connected component.

    Fingerprints within a Hamming distance of ``max_distance`` are connected, with no false
    negatives. Identical fingerprints are deduplicated first, so they add no comparisons. Empty
    input yields an empty result.

    Args:
        bucket_rows: Maximum fingerprints compared in one bucket. Larger buckets are split again
            using the pigeonhole principle. Affects performance only, not the result.
    """
    if not 0 <= max_distance < 16 or bucket_rows < 2**max_distance:
        raise ValueError(
            "max_distance must be 0 to 15, and bucket_rows at least 2**max_distance"
        )
    fingerprints_df = materialize(
        fingerprints_df.select("doc_id", "fingerprint"), "simhash"
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min("doc_id").cast("long").alias("node"), F.count("*").alias("group_rows")
        ),
        "simhash",
    )
    buckets_df = _build_candidate_buckets(distinct_df, max_distance, bucket_rows)
    edges_df = buckets_df.mapInArrow(
        lambda batches: _verify_candidates(batches, max_distance),
        "node long, root long",
    )
    groups_df = (
        distinct_df.join(connected_components(edges_df), "node", "left")
        .filter(F.col("root").isNotNull() | (F.col("group_rows") > 1))
        .select("fingerprint", "group_rows", F.coalesce("root", "node").alias("root"))
    )
    groups_df = materialize(groups_df, "simhash")
    return skew_join(fingerprints_df, groups_df, ["fingerprint"], "left").select(
        "doc_id", "fingerprint", F.coalesce("root", "doc_id").alias("component_id")
    )


def _lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z. ``lower`` is far faster than ``translate``, but only safe on ASCII."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def _build_candidate_buckets(
    distinct_df: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Group by block key into ``members`` lists, rather than emitting every self-join pair."""
    num_blocks = max_distance + _BLOCKS_PER_KEY
    block_masks = [
        sum(1 << bit for bit in range(block, _BITS, num_blocks))
        for block in range(num_blocks)
    ]
    key_masks = [
        sum(combination)
        for combination in itertools.combinations(block_masks, _BLOCKS_PER_KEY)
    ]
    signed_masks = [
        mask - 2**_BITS if mask >> (_BITS - 1) else mask for mask in key_masks
    ]
    bucketed_df = _assign_buckets(
        distinct_df.withColumn("bucket", F.lit(0)), F.lit(signed_masks)
    )
    completed_dfs = []
    while True:
        sizes_df = bucketed_df.groupBy("bucket").agg(F.count("*").alias("group_rows"))
        oversized_df = sizes_df.filter(F.col("group_rows") > bucket_rows)
        oversized_df, oversized_count = materialize_and_count(
            oversized_df, "buckets", F.lit(True)
        )
        if not oversized_count:
            break
        flagged_df = skew_join(bucketed_df, oversized_df, ["bucket"], "left")
        completed_dfs.append(
            flagged_df.filter(F.col("group_rows").isNull()).drop("group_rows")
        )
        bucketed_df = _split_oversized_buckets(
            flagged_df.filter(F.col("group_rows").isNotNull()), max_distance + 1
        )
    return (
        functools.reduce(DataFrame.unionByName, completed_dfs, bucketed_df)
        .groupBy("bucket")
        .agg(F.collect_list(F.struct("fingerprint", "node")).alias("members"))
        .filter(F.size("members") > 1)
        .select("members")
    )


def _assign_buckets(df: DataFrame, masks: Column) -> DataFrame:
    """Assign each fingerprint to one sub-bucket per mask, keyed by its masked bits."""
    bucket_key = F.xxhash64(
        "bucket", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    return df.withColumn("mask", F.explode(masks)).select(
        bucket_key.alias("bucket"), "fingerprint", "node"
    )


def _split_oversized_buckets(oversized_df: DataFrame, num_blocks: int) -> DataFrame:
    """Split the bits that vary within each bucket into blocks, and re-bucket on each block."""
    members_df = materialize(oversized_df.drop("group_rows").distinct(), "buckets")
    masks_expr = f"""transform(sequence(0, {num_blocks - 1}), block -> aggregate(
        filter(
            filter(sequence(0, {_BITS - 1}), bit -> getbit(varying, bit) = 1),
            (bit, rank) -> rank % {num_blocks} = block
        ),
        0L,
        (mask, bit) -> mask | shiftleft(1L, bit)
    ))"""
    varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    buckets_df = (
        members_df.groupBy("bucket")
        .agg(F.count("*").alias("group_rows"), varying_bits.alias("varying"))
        .select("bucket", "group_rows", F.expr(masks_expr).alias("masks"))
    )
    with_masks_df = skew_join(
        members_df, materialize(buckets_df, "buckets"), ["bucket"]
    )
    return materialize(_assign_buckets(with_masks_df, F.col("masks")), "buckets")


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Check pairwise Hamming distances within buckets and yield spanning edges for the matches."""
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy().astype(np.int64)
        for rows in balanced_slices(sizes**2 // 2, _PAIRS_PER_SLICE):
            members = batch["members"][rows].flatten()
            fingerprints, nodes = (field.to_numpy() for field in members.flatten())
            bucket_ends = np.repeat(np.cumsum(sizes[rows]), sizes[rows])
            left, pairs = np.arange(len(fingerprints)), []
            for offset in range(1, sizes[rows].max()):
                left = left[left + offset < bucket_ends[left]]
                distances = np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
                )
                matches = left[distances <= max_distance]
                pairs.append(nodes[np.stack([matches, matches + offset])])
            yield pa.record_batch(
                list(spanning_edges(*np.hstack(pairs))), ["node", "root"]
            )
