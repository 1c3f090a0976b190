import random

import numpy as np
import pytest
import xxhash

from pricetide.llm import queries, simhash
from pricetide.llm.components import connected_components
from pricetide.llm.corpus import read_table
from pricetide.operators import joins
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    keeps_clashes,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.support.rows import assert_same_rows


def plain_simhash(text: str | None, width: int = 3) -> int:
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - width + 1, min(len(words), 1)))
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + width]), 42)
        for i in shingle_starts
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def all_pairs_components(fingerprints: list[int], max_distance: int = 3) -> list[int]:
    bits = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    labels = np.arange(len(bits))
    while (
        (new_labels := np.where(adjacency, labels, len(bits)).min(axis=1)) != labels
    ).any():
        labels = new_labels
    return labels.tolist()


@pytest.mark.parametrize("width", [3, 5])
def test_fingerprints_match_reference_implementation(spark, width):
    texts = [
        *EDGE_CASE_TEXTS,
        "One",
        "ONE two",
        "a b c d",
        "É é\x0bK\u212a",
        generate_text(random.Random(0), 70_000),
    ]
    actual = collect_by_doc_id(
        simhash.simhash(make_documents(spark, texts), width), "fingerprint"
    )
    assert [bits % 2**64 for bits in actual] == [
        plain_simhash(text, width) for text in texts
    ]


@pytest.mark.parametrize(("max_distance", "bucket_rows"), [(3, 1024), (2, 48)])
def test_groups_match_all_pairs_comparison(
    spark, monkeypatch, max_distance, bucket_rows
):
    monkeypatch.setattr(joins, "HOT_GROUP_ROWS", 100)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 100 * joins.NUMERIC_ROW_BYTES)
    rng = random.Random(0)

    def flip_random_bits(bits: int, distance: int) -> int:
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), distance))

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(60):
        chain.append(flip_random_bits(chain[-1], max_distance + (rng.random() < 0.2)))
    dense_cluster = [flip_random_bits(centre, rng.randint(3, 5)) for _ in range(700)]
    fingerprints = [
        *chain,
        *dense_cluster,
        *[0] * 400,
        *(rng.getrandbits(64) for _ in range(50)),
    ]
    rng.shuffle(fingerprints)
    rows = enumerate(np.array(fingerprints, np.uint64).view(np.int64).tolist())
    groups_df = simhash.group_fingerprints(
        table(spark, "doc_id long, fingerprint long", rows), max_distance, bucket_rows
    )
    assert collect_by_doc_id(groups_df, "component_id") == all_pairs_components(
        fingerprints, max_distance
    )


def test_path_and_star_components_resolve_to_minimum_node_id(spark):
    path = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(200, 999)),
        (150, 150),
    ]
    expected = [
        *((node, 0) for node in range(1, 100)),
        *((node, 200) for node in range(201, 1000)),
    ]
    assert_same_rows(
        connected_components(table(spark, "a long, b long", edges)), expected
    )


def test_drop_near_duplicates_keeps_first_document_per_group(spark):
    text = generate_text(random.Random(0), 3000)
    expected = [(1, text), (1, text), (4, "other words"), (5, None), (None, text)]
    near_duplicates = [(2, text.upper()), (3, f"{text} more"), (6, " ")]
    docs = add_conflicting_columns(
        table(spark, "doc_id long, text string", expected + near_duplicates),
        "component_id",
    )
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and all(
        map(keeps_clashes, deduped_df.collect())
    )
    assert_same_rows(deduped_df.select("doc_id", "text"), expected)
    assert simhash.drop_near_duplicates(make_documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, corpus_dir):
    fingerprints = list(
        map(
            plain_simhash,
            collect_by_doc_id(read_table(spark, corpus_dir, "documents"), "text"),
        )
    )
    expected = zip(
        range(len(fingerprints)),
        map("{:016x}".format, fingerprints),
        all_pairs_components(fingerprints),
    )
    assert_same_rows(queries.simhash_groups(spark, corpus_dir), expected)
