"""Connected components of a distributed edge list."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewatch.llm.common import stored


def forest(n: int, a: np.ndarray, b: np.ndarray, parent: np.ndarray | None = None) -> np.ndarray:
    """Roots of ``n`` local nodes after linking ``a[i]`` with ``b[i]``; a root is its group's least node."""
    parent = np.arange(n) if parent is None else parent
    while len(a):
        a, b = parent[a], parent[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while True:
            up = parent[parent]
            if np.array_equal(up, parent):
                break
            parent = up
    return parent


def _least_neighbours(edges: DataFrame) -> DataFrame:
    """For each node the least of itself and its neighbours.

    Stored, so that the joins with it read two plain shuffles, of which
    adaptive execution can split the one of a node with very many edges.
    """
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return stored(least, "components-least")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for each node of ``edges`` (``a, b`` longs); the component is its least node.

    Alternates two star steps: each node hands its larger neighbours, then its
    smaller ones, to the least node it knows.  The edge list never grows, ends
    as one star per component, and takes a logarithmic number of rounds.
    Edges with a null end and loops are ignored.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "components-edges")
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_least_neighbours(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        large = stored(large, "components-large")
        small = large.join(_least_neighbours(large), "a")
        small = (small.select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(small.select("a", F.col("m").alias("b"))).where("a <> b").distinct())
        edges = stored(small, "components-edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    leaves = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return leaves.unionByName(roots)
