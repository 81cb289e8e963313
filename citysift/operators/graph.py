"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citysift.session import stored


def group_labels(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The least member of each member's group when i and j are linked."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the graph with edges ``links(a, b)``, as (node, component).

    ``component`` is the least node of the component; null and self edges add
    nothing.  Alternates two steps until nothing changes: each node links its
    larger neighbours to the least node it knows, then its smaller ones.  Both
    keep components whole and shrink them to stars in a logarithmic number of
    rounds.  Every round is written to the shared checkpoint folder.
    """
    edges = stored(links.select("a", "b").where("a <> b").distinct(), "edges")

    def star(edges: DataFrame, larger: bool) -> DataFrame:
        ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        if larger:
            ordered = ordered.unionByName(ordered.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = ordered.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        joined = ordered.join(least, "a")
        if larger:
            return joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        return joined.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").unionByName(
            least.select("a", F.col("m").alias("b")).where("a <> b")
        )

    def fingerprint(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    before = fingerprint(edges)
    while before[0]:
        edges = stored(star(star(edges, True), False).distinct(), "edges")
        after = fingerprint(edges)
        if after == before:
            break
        before = after
    nodes = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
    return nodes.unionByName(nodes.select(F.col("component").alias("node"), "component")).distinct()
