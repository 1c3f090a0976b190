"""Traversal of link chains, such as parent or predecessor relationships, to any depth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.session import materialize_and_count


def follow_links(edges: DataFrame) -> DataFrame:
    """Traverse the ``target`` links from every ``id``. Expects one row per id.

    Pointer jumping doubles the path length on each iteration, so depth ``n`` takes about
    ``log2(n)`` iterations. If an iteration resolves no path, all remaining paths lead into cycles.

    Returns:
        ``id`` and ``ended``, which is false for ids in or leading into a cycle. For resolved paths,
        ``trail`` lists the visited ids that have a row, starting at ``id``, and ``target`` is the
        last one's link, which is null or has no row.
    """
    is_unresolved = ~F.col("ended")
    initial_paths = edges.select(
        "id", F.array("id").alias("trail"), "target", F.isnull("target").alias("ended")
    )
    paths, unresolved_count = materialize_and_count(
        initial_paths, "walks", is_unresolved
    )
    while unresolved_count:
        paths, remaining_count = materialize_and_count(
            _pointer_jump(paths), "walks", is_unresolved
        )
        unresolved_count = remaining_count if remaining_count < unresolved_count else 0
    return paths


def _pointer_jump(paths: DataFrame) -> DataFrame:
    """Extend each path with the path starting at its target. Resolved paths are unchanged."""
    next_paths = paths.select(
        F.col("id").alias("target"),
        F.struct("trail", "target", "ended").alias("onward"),
    )
    is_terminal = F.isnull("onward")
    return paths.join(next_paths, "target", "left").select(
        "id",
        F.coalesce(F.concat("trail", "onward.trail"), "trail").alias("trail"),
        F.when(is_terminal, F.col("target"))
        .otherwise(F.col("onward.target"))
        .alias("target"),
        (is_terminal | F.col("onward.ended")).alias("ended"),
    )
