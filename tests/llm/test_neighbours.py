import math

import numpy as np
import pytest

from pricetide.llm import queries
from pricetide.llm.corpus import read_table
from pricetide.llm.kd_tree import PointIndex
from pricetide.llm.neighbours import (
    SearchSettings,
    chi_square_quantile,
    nearest_neighbours,
    recall,
)
from tests.llm.support import table, add_conflicting_columns
from tests.support.rows import assert_same_rows

VECTOR_SCHEMA = "vec_id long, embedding array<float>"
NEIGHBOUR_SCHEMA = "query_id long, rank int, vec_id long, score double"


def brute_force_neighbours(points: np.ndarray, query_ids, k: int = 10) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        distances = np.linalg.norm(points.astype(float) - points[query_id], axis=1)
        neighbour_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable").tolist()
            if vec_id != query_id
        ]
        rows += [
            (query_id, rank, vec_id, distances[vec_id])
            for rank, vec_id in enumerate(neighbour_ids[:k], 1)
        ]
    return rows


def test_chi_square_quantiles_match_published_tables():
    assert chi_square_quantile(0.95, 2) == pytest.approx(5.991, abs=1e-3)
    assert chi_square_quantile(0.99, 12) == pytest.approx(26.217, abs=1e-3)


def test_kd_tree_yields_all_points_by_ascending_distance():
    points = np.random.default_rng(0).normal(size=(3000, 4))
    distances = ((points - 0.3) ** 2).sum(axis=1)
    visited = []
    for lower_bound, indices in PointIndex(points).nearest_first(np.full(4, 0.3)):
        assert lower_bound <= np.sort(distances)[len(visited)] + 1e-12
        visited += indices.tolist()
    assert visited == np.argsort(distances).tolist()


@pytest.mark.parametrize("clusters", [1, 40])
def test_recall_holds_across_cells_and_shards_with_many_duplicates(spark, clusters):
    rng = np.random.default_rng(clusters)
    centroids = 5 * rng.normal(size=(clusters, 48))
    points = (rng.choice(centroids, 12_000) + rng.normal(size=(12_000, 48))).astype(
        "f4"
    )
    points[::3] = points[0]
    vectors_df = table(spark, VECTOR_SCHEMA, enumerate(points))
    settings = SearchSettings(shard_rows=3000, block_rows=50, sample_rows=2000)
    actual = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 50 = 0"), settings=settings
    ).collect()

    expected = brute_force_neighbours(points, range(0, len(points), 50))
    unique_query_rows = [row for row in expected if row[0] % 3]
    assert len(actual) == len(expected)
    assert (
        recall(
            table(spark, NEIGHBOUR_SCHEMA, actual),
            table(spark, NEIGHBOUR_SCHEMA, unique_query_rows),
        )
        >= 0.95
    )
    assert sorted(row for row in actual if row.query_id % 3 == 0) == sorted(
        {*expected} - {*unique_query_rows}
    )
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            math.dist(points[query_id], points[vec_id]), rel=1e-12
        )


def test_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    valid_rows = [
        (0, [1.0, 1.0]),
        (0, [1.0, 1.0]),
        (2, [1.0, 2.0]),
        (1, [2.0, 1.0]),
        (3, [1.0]),
    ]
    vectors_df = add_conflicting_columns(
        table(
            spark,
            VECTOR_SCHEMA,
            [*valid_rows, *enumerate(invalid_vectors, 4), (None, [1.0, 1.0])],
        )
    )
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (1, 2)")
    )
    assert_same_rows(neighbours_df, [(0, 1, 1, 1.0), (0, 2, 2, 1.0)])


def test_empty_input_returns_no_neighbours(spark):
    neighbours_df = nearest_neighbours(
        table(spark, VECTOR_SCHEMA, []), table(spark, VECTOR_SCHEMA, [(1, [1.0])])
    )
    assert (
        neighbours_df.isEmpty()
        and neighbours_df.dtypes == table(spark, NEIGHBOUR_SCHEMA, []).dtypes
    )


def test_query_meets_recall_target(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    points = np.array(
        [
            row.embedding
            for row in sorted(read_table(spark, data_dir, "embeddings").collect())
        ]
    )
    expected_df = table(
        spark,
        NEIGHBOUR_SCHEMA,
        brute_force_neighbours(points, range(0, len(points), queries.QUERY_EVERY)),
    )
    assert recall(queries.nearest_embeddings(spark, data_dir), expected_df) >= 0.95
