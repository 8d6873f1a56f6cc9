"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tallyhouse.llm.runtime import materialize
from tallyhouse.operators.joins import lookup


def find_component_roots(pairs: DataFrame) -> DataFrame:
    """Given ``pairs`` (node, other), return (node, root) per non-root node. A root is its component's smallest node.

    Edges are redirected towards smaller nodes until each component is a star, which takes a logarithmic number of
    iterations in practice. Neighbors are only aggregated and joined, never collected, so node degree is unbounded.
    """
    directed_edges = pairs.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("root")
    )
    edges = materialize(directed_edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest node that its target points to, if any."""
    target_min_neighbors = _min_neighbors(edges).withColumnRenamed("node", "root")
    return lookup(edges, target_min_neighbors, "root").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbors to its minimum neighbor."""
    source = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return (
        lookup(edges, _min_neighbors(edges), "node")
        .select(source.alias("node"), col("lowest").alias("root"))
        .distinct()
    )


def _min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("degree")
    )
    return degrees.filter("points = 1 AND degree > 1").isEmpty()
