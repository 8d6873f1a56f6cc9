"""Depth-limited traversal of a weighted graph.

The number of paths can grow exponentially, so they are never enumerated. Paths with the same endpoints and
length are aggregated into one row ``(parent, child, depth, quantity, paths)``: ``paths`` counts them, and
``quantity`` sums the products of their edge weights, skipping paths with a null weight. Cycles are followed
up to the depth limit.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.session import stage


def walk_hierarchy(edges: DataFrame, max_depth: int) -> DataFrame:
    """Return all paths of 1 to ``max_depth`` edges. ``edges`` are staged rows of depth 1; both measures are optional.

    Each iteration extends the longest known paths by every known path, which doubles the depth: fifteen
    levels take four iterations. A longer path has exactly one such decomposition, so none is counted twice.
    """
    all_paths = frontier = edges.selectExpr(
        "parent", "child", "depth", *_measure_columns(edges)
    )
    depth = 1
    while depth < max_depth:
        new_paths = _aggregate_paths(
            extend_paths(frontier, all_paths.filter(f"depth <= {max_depth - depth}"))
        )
        depth *= 2
        if depth < max_depth:
            new_paths = stage(new_paths)
        all_paths = all_paths.unionByName(new_paths)
        frontier = new_paths.filter(f"depth = {depth}")
    return all_paths.filter(f"depth <= {max_depth}")


def extend_paths(heads: DataFrame, tails: DataFrame) -> DataFrame:
    """Extend each path in ``heads`` with every path in ``tails`` that starts at its end node."""
    measures = _measure_columns(heads)
    heads = heads.withColumnRenamed("child", "via")
    tails = tails.selectExpr(
        "parent AS via",
        "child",
        *(f"{name} AS tail_{name}" for name in ["depth", *measures]),
    )
    return lookup(heads, tails, "via", "inner").selectExpr(
        "parent",
        "child",
        "depth + tail_depth AS depth",
        *(f"{name} * tail_{name} AS {name}" for name in measures),
    )


def summarize_paths(paths: DataFrame) -> DataFrame:
    """Aggregate paths to one row per (parent, child), with summed measures and the maximum depth."""
    totals = (F.sum(name).alias(name) for name in _measure_columns(paths))
    return paths.groupBy("parent", "child").agg(F.max("depth").alias("depth"), *totals)


def _aggregate_paths(paths: DataFrame) -> DataFrame:
    keys = ["parent", "child", "depth"]
    totals = [F.sum(name).alias(name) for name in _measure_columns(paths)]
    return (
        paths.groupBy(*keys).agg(*totals) if totals else paths.select(*keys).distinct()
    )


def _measure_columns(paths: DataFrame) -> list[str]:
    return [name for name in ("quantity", "paths") if name in paths.columns]
