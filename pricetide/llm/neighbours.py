"""Approximate nearest neighbours by stable projections and a chi-square test (Sun et al., 2014).

Under ``m`` Gaussian projections, a squared distance is multiplied by a chi-square variable with
``m`` degrees of freedom. Candidates are therefore verified in order of projected distance, and the
search stops once a vector closer than the k-th best is unlikely to be projected any further away.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.llm.kd_tree import KdTree, PointIndex, squared_norms
from pricetide.operators.joins import skew_join
from pricetide.session import materialize

_SAMPLE_ROWS_PER_CELL = 16
_CELL_KEY = ["cell", "width"]
_TILE_KEY = [*_CELL_KEY, "shard", "block"]

# Relative error by which the projections of two equal vectors may differ.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SearchSettings:
    """Settings for the recall/cost trade-off and the partitioning of a search.

    Attributes:
        confidence: Minimum probability of finding any given true neighbour.
        projections: Number of random projections (kd-tree dimensions); must be even.
        shard_rows: Approximate number of indexed vectors a task holds at a time.
        block_rows: Approximate number of queries run against a shard at a time.
        sample_rows: Maximum number of rows sampled to fit the upper levels of the tree.
    """

    confidence: float = 0.97
    projections: int = 12
    shard_rows: int = 32_768
    block_rows: int = 4096
    sample_rows: int = 262_144
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.confidence < 1 or self.projections < 2 or self.projections % 2:
            raise ValueError(
                "need a confidence between 0 and 1, and an even number of projections"
            )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Find each query's ``k`` nearest neighbours by Euclidean distance, excluding its own id.

    The upper levels of the kd-tree partition the vectors into cells. A query probes its own cell
    first, then only the cells that the stopping test cannot prune. Large cells are split into
    shards and their queries into blocks, so duplicate vectors do not cause task skew.

    Rows with a null id are ignored, as are vectors that are null, zero or have a null or
    non-finite component. Only vectors of the same dimension are compared. Duplicate vectors are
    separate candidates, while queries are deduplicated by id. Other columns are not read. The
    result is empty if either input is empty.

    Args:
        vectors: Vectors to index, with ``vec_id`` and ``embedding`` columns.
        queries: Query vectors, with the same two columns.

    Returns:
        ``query_id``, the one-based ``rank``, ``vec_id`` and ``score``, the exact distance in double
        precision. Ties go to the smaller ``vec_id``.
    """
    vectors = _filter_valid_vectors(vectors)
    tree = _fit_partition_tree(vectors, settings)
    quantile = chi_square_quantile(settings.confidence, settings.projections)

    @F.arrow_udf("long")
    def assign_cell(vectors: pa.Array) -> pa.Array:
        return pa.array(tree.leaves_of(_project(vectors, settings)))

    @F.arrow_udf("array<long>")
    def find_candidate_cells(vectors: pa.Array, radii: pa.Array) -> pa.Array:
        pairs = zip(_project(vectors, settings), radii.to_numpy())
        cells = [
            np.flatnonzero(tree.gaps(p) <= _stopping_distance(p, r, quantile))
            for p, r in pairs
        ]
        return pa.array(cells, pa.list_(pa.int64()))

    cell_key_cols = {"cell": assign_cell("vector"), "width": F.size("vector")}
    index_df = materialize(vectors.withColumns(cell_key_cols), "index")
    unique_queries_df = (
        _filter_valid_vectors(queries)
        .groupBy(F.col("vec_id").alias("query_id"))
        .agg(F.min("vector").alias("vector"))
    )
    unique_queries_df = materialize(
        unique_queries_df.withColumns(cell_key_cols), "queries"
    )

    unbounded = F.lit(float("inf"))
    same_cell_df = _search_cells(
        index_df, unique_queries_df.withColumn("radius", unbounded), k, settings
    )
    same_cell_df = materialize(_rank_top_k(same_cell_df, k), "neighbours")
    radii_df = same_cell_df.filter(F.col("rank") == k).select("query_id", "score")
    probes_df = (
        unique_queries_df.join(radii_df, "query_id", "left")
        .withColumn("radius", F.coalesce("score", unbounded))
        .withColumn("other", F.explode(find_candidate_cells("vector", "radius")))
        .filter(F.col("other") != F.col("cell"))
        .select("query_id", "vector", F.col("other").alias("cell"), "width", "radius")
    )
    return _rank_top_k(
        _search_cells(index_df, probes_df, k, settings).unionByName(
            same_cell_df.drop("rank")
        ),
        k,
    )


def recall(retrieved: DataFrame, exact: DataFrame) -> float | None:
    """Return the fraction of exact ``(query_id, vec_id)`` pairs retrieved, or None if none exist."""
    hits_df = retrieved.select("query_id", "vec_id", F.lit(1).alias("hit")).distinct()
    joined_df = exact.select("query_id", "vec_id").join(
        hits_df, ["query_id", "vec_id"], "left"
    )
    return joined_df.agg(F.avg(F.coalesce("hit", F.lit(0)))).first()[0]


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the quantile by bisection on the CDF, a finite sum for even degrees of freedom."""

    def cdf(x: float) -> float:
        terms = (
            j * math.log(x / 2) - x / 2 - math.lgamma(j + 1) for j in range(dof // 2)
        )
        return 1 - sum(map(math.exp, terms))

    low, high = 0.0, 100.0 + 10 * dof
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid) < probability else (low, mid)
    return high


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("vector")
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return df.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector")
    ).filter(
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _project(vectors: pa.Array, settings: SearchSettings) -> np.ndarray:
    dims = vectors.value_lengths().to_numpy()
    points = np.zeros((len(vectors), settings.projections))
    for dim in np.unique(dims):
        axes = np.random.default_rng(settings.seed).standard_normal(
            (dim, settings.projections)
        )
        points[dims == dim] = _to_matrix(vectors.filter(dims == dim)) @ axes
    return points


def _fit_partition_tree(vectors: DataFrame, settings: SearchSettings) -> KdTree:
    @F.arrow_udf("array<double>")
    def project_vectors(vectors: pa.Array) -> pa.Array:
        return pa.array(list(_project(vectors, settings)), pa.list_(pa.float64()))

    count = vectors.count()
    n_buckets = count // settings.sample_rows + 1
    sample_df = vectors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets)) == 0)
    points = (
        sample_df.select(project_vectors("vector"))
        .limit(settings.sample_rows)
        .toArrow()[0]
    )
    points = (
        points.combine_chunks().flatten().to_numpy().reshape(-1, settings.projections)
    )
    return KdTree(
        points,
        min(2 * count / settings.shard_rows, len(points) / _SAMPLE_ROWS_PER_CELL),
    )


def _stopping_distance(point: np.ndarray, radius: float, quantile: float) -> float:
    """Return the squared projected distance at which to stop, given the k-th best distance."""
    return quantile * radius**2 + _TOLERANCE**2 * (point @ point)


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked_df = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked_df.filter(F.col("rank") <= k)


def _search_cells(
    index: DataFrame, probes: DataFrame, k: int, settings: SearchSettings
) -> DataFrame:
    """Search each cell by cogrouping every query block with every index shard of that cell."""
    blocks_df = probes.groupBy(*_CELL_KEY).agg(
        F.ceil(F.count("*") / settings.block_rows).alias("blocks")
    )
    cells_df = (
        index.groupBy(*_CELL_KEY)
        .agg(F.count("*").alias("group_rows"))
        .join(blocks_df, _CELL_KEY)
    )
    n_shards = F.ceil(F.col("group_rows") / settings.shard_rows)
    cells_df = materialize(cells_df.withColumn("shards", n_shards), "cells")

    def group_by_tile(df: DataFrame, id_col: str, salt_col: str, replica_col: str):
        return (
            skew_join(df, cells_df, _CELL_KEY)
            .withColumn(salt_col, F.pmod(F.xxhash64(id_col), F.col(f"{salt_col}s")) + 1)
            .withColumn(
                replica_col, F.explode(F.sequence(F.lit(1), F.col(f"{replica_col}s")))
            )
            .drop("group_rows", "shards", "blocks")
            .groupBy(*_TILE_KEY)
        )

    tiles = group_by_tile(index, "vec_id", "shard", "block").cogroup(
        group_by_tile(probes, "query_id", "block", "shard")
    )
    return tiles.applyInArrow(
        lambda shard, block: _search_tile(shard, block, k, settings),
        "query_id long, vec_id long, score double",
    )


def _search_tile(
    shard: pa.Table, block: pa.Table, k: int, settings: SearchSettings
) -> pa.Table:
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(shard) and len(block):
        shard = _drop_excess_duplicates(shard, k)
        ids = shard["vec_id"].to_numpy()
        shard_vectors = shard["vector"].combine_chunks()
        vectors = _to_matrix(shard_vectors)
        index = PointIndex(_project(shard_vectors, settings))
        quantile = chi_square_quantile(settings.confidence, settings.projections)
        query_vectors = block["vector"].combine_chunks()
        for query_id, radius, vector, point in zip(
            block["query_id"].to_numpy(),
            block["radius"].to_numpy(),
            _to_matrix(query_vectors),
            _project(query_vectors, settings),
        ):
            top_ids, scores = ids[:0], np.zeros(0)
            for lower_bound, rows in index.nearest_first(point):
                if lower_bound > _stopping_distance(point, radius, quantile):
                    break
                distances = np.sqrt(squared_norms(vectors[rows] - vector))
                is_candidate = (distances <= radius) & (ids[rows] != query_id)
                if is_candidate.any():
                    top_ids = np.concatenate([top_ids, ids[rows[is_candidate]]])
                    scores = np.concatenate([scores, distances[is_candidate]])
                    order = np.lexsort((top_ids, scores))[:k]
                    top_ids, scores = top_ids[order], scores[order]
                    radius = scores[-1] if len(top_ids) == k else radius
            results.append((np.full(len(top_ids), query_id), top_ids, scores))
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _drop_excess_duplicates(shard: pa.Table, k: int) -> pa.Table:
    """Keep the k + 1 smallest ids in each group of identical vectors.

    No other id can rank in the top k. The extra one allows for excluding the query's own id.
    """
    vectors = _to_matrix(shard["vector"].combine_chunks())
    ids = shard["vec_id"].to_numpy()
    _, groups = np.unique(
        vectors.view(f"V{vectors.strides[0]}").ravel(), return_inverse=True
    )
    order = np.lexsort((ids, groups))
    id_ranks = np.cumsum(np.diff(ids[order], prepend=ids[order[0]]) != 0)
    group_starts = np.searchsorted(groups[order], groups[order])
    return shard.take(order[id_ranks - id_ranks[group_starts] <= k])
