"""Record linkage between products relaunched under a new id and their predecessors.

A predecessor was last observed in the same category 1 to 30 days before the product appeared, and
the words in their titles have a Jaccard similarity of at least 4/5. The search is exact but avoids
an all-pairs comparison: two titles are compared only if they share a *signature* (blocking key).

* Titles of up to nine words can differ by at most one word each. Their signatures are the title
  with up to one word removed, so a shared signature consists of the shared words. Predecessors with
  the same signature, length and last day are deduplicated before the join.
* Longer titles use prefix filtering, with words sorted rarest first. If m words may be unmatched,
  the first n shared words are among the first m + n, so each n-combination of those is a signature.
  With up to six words per signature, unrelated titles rarely collide. Skipped words can be ignored,
  so only the distinct suffixes (``tail``) are compared, and templated titles produce few of those.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.functions.text import distinct_words
from pricetide.operators.daily import filter_valid_prices
from pricetide.operators.links import follow_links
from pricetide.session import materialize, materialize_and_count

MAX_GAP_DAYS = 30

# A similarity threshold of 4/5 allows one unmatched word in five.
_WORDS_PER_MISMATCH = 5
_LONG_TITLE_MIN_WORDS = 2 * _WORDS_PER_MISMATCH
_LONG_TITLE_MATCH_MIN_WORDS = _LONG_TITLE_MIN_WORDS - 2

# Maps an exclusive upper bound on the newer title's word count to its signature length (default 1).
# Longer titles use shorter signatures because they allow more mismatches, and so more combinations.
_SIGNATURE_LENGTH_BY_TITLE_SIZE = {15: 6, 20: 5, 25: 4, 40: 3, 100: 2}


def relaunch_chains(prices: DataFrame) -> DataFrame:
    """Return each relaunched product's predecessor, original product and depth in the chain.

    The predecessor is the most similar candidate. Ties go to the latest last day, then lowest id.
    """
    is_long = F.col("size") >= _LONG_TITLE_MIN_WORDS
    products, long_title_count = materialize_and_count(
        _build_product_profiles(prices), "profiles", is_long
    )
    candidates = _match_short_titles(products.filter(~is_long))
    if long_title_count:
        long_title_products = products.filter(
            F.col("size") >= _LONG_TITLE_MATCH_MIN_WORDS
        )
        candidates = candidates.unionByName(_match_long_titles(long_title_products))
    best_matches = candidates.groupBy("product_id").agg(
        F.min("candidate")["old_id"].alias("target")
    )
    paths = follow_links(best_matches.withColumnRenamed("product_id", "id"))
    return paths.select(
        F.col("id").alias("product_id"),
        F.coalesce(F.get("trail", 1), "target").alias("predecessor_id"),
        F.col("target").alias("original_id"),
        F.size("trail").alias("generation"),
    )


def _build_product_profiles(prices: DataFrame) -> DataFrame:
    """Return each product's first and last day and most frequent category and tokenized title."""
    day = F.unix_date("change_date")
    most_frequent = F.min(F.struct(-F.col("sightings"), "category_id", "name"))
    return (
        filter_valid_prices(prices)
        .filter((F.col("name") != "") & (F.col("category_id") != 0))
        .groupBy("product_id", "category_id", "name")
        .agg(
            F.count("*").alias("sightings"),
            F.min(day).alias("first"),
            F.max(day).alias("last"),
        )
        .groupBy("product_id")
        .agg(
            most_frequent["category_id"].alias("category_id"),
            F.sort_array(distinct_words(most_frequent["name"])).alias("words"),
            F.min("first").alias("first_day"),
            F.max("last").alias("last_day"),
        )
        .withColumn("size", F.size("words"))
        .filter(F.col("size") > 0)
    )


def _join_candidates(
    successors: DataFrame, predecessors: DataFrame, overlap: Column
) -> DataFrame:
    """Join on category and signature, filter by gap and similarity, and add a ``candidate`` sort key.

    Days are bucketed into blocks of ``MAX_GAP_DAYS``, so each product probes at most two blocks.
    """

    def get_time_block(day: Column) -> Column:
        return F.floor(day / MAX_GAP_DAYS)

    first_day = F.col("first_day")
    blocks = F.sequence(
        get_time_block(first_day - MAX_GAP_DAYS), get_time_block(first_day - 1)
    )
    total_size = F.col("size") + F.col("old_size")
    # The Jaccard threshold, overlap / (total_size - overlap) >= 4/5, solved for the overlap.
    min_overlap = total_size * (_WORDS_PER_MISMATCH - 1) / (2 * _WORDS_PER_MISMATCH - 1)
    sort_key = F.struct(
        (-overlap / (total_size - overlap)).alias("dissimilarity"),
        (-F.col("last_day")).alias("age"),
        "old_id",
    )
    # Materializing one side lets Spark split join partitions skewed by a frequent signature.
    predecessors = materialize(
        predecessors.withColumn("block", get_time_block(F.col("last_day"))),
        "predecessors",
    )
    return (
        successors.withColumn("block", F.explode(blocks))
        .join(predecessors, ["category_id", "signature", "block"])
        .filter((first_day - F.col("last_day")).between(1, MAX_GAP_DAYS))
        .filter(F.least("size", "old_size") >= min_overlap)
        .filter(overlap >= min_overlap)
        .withColumn("candidate", sort_key)
    )


def _match_short_titles(products: DataFrame) -> DataFrame:
    words = F.col("words")
    leave_one_out = F.transform(words, lambda word: F.array_remove(words, word))
    signatures = F.when(F.col("size") < _WORDS_PER_MISMATCH, F.array(words)).otherwise(
        F.array_append(leave_one_out, words)
    )
    signature_df = products.withColumn("signature", F.explode(signatures))
    predecessors = (
        signature_df.withColumnRenamed("size", "old_size")
        .groupBy("category_id", "signature", "old_size", "last_day")
        .agg(F.min("product_id").alias("old_id"))
    )
    matched = _join_candidates(
        signature_df.drop("last_day"), predecessors, F.size("signature")
    )
    return matched.select("product_id", "candidate")


def _match_long_titles(products: DataFrame) -> DataFrame:
    """Match once per distinct signature, tail and day, then join the results back to the products.

    A signature that skips a shared word underestimates the similarity, but none overestimates it.
    """
    keys = ["category_id", "signature", "tail", "size"]
    signature_df = materialize(
        _filter_relaunch_signatures(build_long_title_signatures(products)),
        "title-signatures",
    )
    successors = signature_df.filter(
        F.size("signature") == _get_signature_length(F.col("size"))
    )
    predecessors = (
        signature_df.groupBy(*keys, "last_day")
        .agg(F.min("product_id").alias("old_id"))
        .withColumnsRenamed({"tail": "old_tail", "size": "old_size"})
    )
    overlap = F.size("signature") + F.size(F.array_intersect("tail", "old_tail"))
    best_matches = (
        _join_candidates(
            successors.select(*keys, "first_day").distinct(), predecessors, overlap
        )
        .groupBy(*keys, "first_day")
        .agg(F.min("candidate").alias("candidate"))
    )
    matched = successors.join(
        materialize(best_matches, "long-matches"), [*keys, "first_day"]
    )
    return matched.select("product_id", "candidate")


def _filter_relaunch_signatures(signature_df: DataFrame) -> DataFrame:
    """Keep rows for signatures where one product's first day is after another's last day.

    Most signatures belong to a single product. Filtering on their hashes avoids writing out their
    word arrays.
    """
    hashed = signature_df.withColumn("digest", F.xxhash64("category_id", "signature"))
    digests = (
        hashed.groupBy("digest")
        .agg((F.min("last_day") < F.max("first_day")).alias("is_handed_on"))
        .filter("is_handed_on")
        .select("digest")
    )
    return hashed.join(materialize(digests, "shared-signatures"), "digest", "left_semi")


def build_long_title_signatures(products: DataFrame) -> DataFrame:
    """Return one row per product and ``signature``, with the words that follow it in ``tail``.

    Signature length depends on the newer title's word count, so signatures are generated for every
    word count that a similar title can have.
    """
    size, words = F.col("size"), F.col("words")
    min_size = size - F.floor(size / _WORDS_PER_MISMATCH).cast("int")
    max_size = size + F.floor(size / (_WORDS_PER_MISMATCH - 1)).cast("int")
    lengths = F.sequence(
        _get_signature_length(max_size), _get_signature_length(min_size)
    )
    titles = materialize(
        _sort_words_by_frequency(products)
        .withColumn("spare", F.size(words) - min_size)
        .filter(F.col("spare") >= 0)
        .withColumn("length", F.explode(lengths)),
        "titles",
    )
    combinations = materialize(
        _generate_position_combinations(titles.select("spare", "length").distinct()),
        "choices",
    )
    max_length = max(_SIGNATURE_LENGTH_BY_TITLE_SIZE.values())
    signature_words = F.array(
        *(F.get(words, F.get("places", i) - 1) for i in range(max_length))
    )
    return (
        titles.join(combinations, ["spare", "length"])
        .withColumn("signature", F.slice(signature_words, 1, "length"))
        .withColumn(
            "tail", F.slice(words, F.element_at("places", -1) + 1, F.size(words))
        )
        .drop("words", "spare", "length", "places")
    )


def _generate_position_combinations(signature_specs: DataFrame) -> DataFrame:
    """Generate all combinations of ``length`` ascending 1-based positions with up to ``spare`` skips."""

    def extend_combinations(acc: Column, length: Column) -> Column:
        def append_next_position(positions: Column) -> Column:
            last_position = F.coalesce(F.array_max(positions), F.lit(0))
            next_positions = F.sequence(last_position + 1, F.col("spare") + length)
            return F.transform(
                next_positions, lambda position: F.array_append(positions, position)
            )

        return F.flatten(F.transform(acc, append_next_position))

    initial_value = F.array(F.array()).cast("array<array<int>>")
    combinations = F.aggregate(
        F.sequence(F.lit(1), "length"), initial_value, extend_combinations
    )
    return signature_specs.withColumn("places", F.explode(combinations))


def _get_signature_length(size: Column) -> Column:
    cases = (
        F.when(size < limit, length)
        for limit, length in _SIGNATURE_LENGTH_BY_TITLE_SIZE.items()
    )
    return F.coalesce(*cases, F.lit(1))


def _sort_words_by_frequency(products: DataFrame) -> DataFrame:
    """Sort ``words`` by ascending frequency in the category, dropping those unique to one product.

    The dropped words can never match, but still count toward ``size``.
    """
    tokens = products.withColumn("word", F.explode("words")).drop("words")
    frequencies = (
        tokens.groupBy("category_id", "word").count().filter(F.col("count") > 1)
    )
    return (
        tokens.join(
            materialize(frequencies, "word-frequencies"), ["category_id", "word"]
        )
        .groupBy("product_id", "category_id", "size", "first_day", "last_day")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "word")))["word"].alias(
                "words"
            )
        )
    )
