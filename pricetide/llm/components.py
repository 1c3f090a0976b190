"""Connected components, computed in Spark for a graph of any size or in memory for one batch."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.session import materialize_and_count


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Large-star and small-star steps (Kiveris et al., 2014) alternate until no edge changes, which
    takes a logarithmic number of iterations. Each iteration is materialized to shared storage.

    Args:
        edges_df: Edge list with two columns of node ids.
    """
    id_cols = edges_df.columns
    edges = edges_df.select(
        F.greatest(*id_cols).alias("node"), F.least(*id_cols).alias("root")
    )
    edges = edges.filter(F.col("node") != F.col("root")).distinct()
    edges, num_changed = materialize_and_count(edges, "links", F.lit(True))
    while num_changed:
        stars = _small_star(_large_star(edges))
        edges, num_changed = materialize_and_count(stars, "links", F.col("moved"))
    return edges.select("node", "root")


def spanning_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to at most one per node, pointing to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    both_directions = F.array(
        F.struct(F.col("node").alias("centre"), F.col("root").alias("neighbour")),
        F.struct(F.col("root").alias("centre"), F.col("node").alias("neighbour")),
    )
    return (
        _with_min_neighbour(edges.select(F.inline(both_directions)))
        .filter(F.col("neighbour") > F.col("centre"))
        .select(
            F.col("neighbour").alias("centre"),
            F.least("centre", "smallest").alias("neighbour"),
            (F.col("smallest") < F.col("centre")).alias("moved"),
        )
    )


def _small_star(descending_edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    is_min_neighbour = F.col("neighbour") == F.col("smallest")
    node = F.when(is_min_neighbour, F.col("centre")).otherwise(F.col("neighbour"))
    return (
        _with_min_neighbour(descending_edges)
        .groupBy(node.alias("node"), F.col("smallest").alias("root"))
        .agg(F.bool_or(F.col("moved") | ~is_min_neighbour).alias("moved"))
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add each centre's minimum neighbour as ``smallest``.

    Edges are salted across all partitions to avoid skew, so a centre's window holds only one row
    per salt.
    """
    num_salts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = edges.withColumn("salt", F.pmod(F.xxhash64("neighbour"), F.lit(num_salts)))
    min_neighbours = (
        salted.groupBy("centre", "salt")
        .agg(F.min("neighbour").alias("smallest"))
        .withColumn("smallest", F.min("smallest").over(Window.partitionBy("centre")))
    )
    return salted.join(min_neighbours, ["centre", "salt"])
