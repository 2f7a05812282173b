"""Connected components of a graph given as a table of links, by alternating stars.

Each round points every node's larger neighbours, then its smaller ones, at the smallest neighbour it knows. The links
become stars around the smallest node of each component after a few rounds, on long chains as well: the number of rounds
grows with the logarithm of the component's size. Every step is a grouped minimum and a join, so no neighbour list is
gathered into one task. Each round is checkpointed, and the loop ends only when a round changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) of every linked node; component is the smallest node reachable through links.

    Links with a null end and links of a node to itself are left out.
    """
    a, b = F.col(left), F.col(right)
    stars = links.where(a != b).select(F.greatest(a, b).alias("n"), F.least(a, b).alias("m")).distinct().checkpoint()
    before = None
    while (state := _state(stars)) != before:
        before = state
        both = stars.unionByName(stars.select(F.col("m").alias("n"), F.col("n").alias("m")))
        stars = _point(both, F.col("m") > F.col("n"))
        stars = _point(stars, F.lit(True)).checkpoint()
    roots = stars.select(F.col("m").alias("node"), F.col("m").alias("component")).distinct()
    return stars.select(F.col("n").alias("node"), F.col("m").alias("component")).unionByName(roots)


def components(edges: DataFrame, node: str, link: str) -> DataFrame:
    """(node, component) of nodes that share links with others, such as accounts sharing mailboxes.

    component is the smallest node reachable through shared links, the node itself where it shares none.
    """
    edges = edges.select(F.col(node).alias("n"), F.col(link).alias("l")).dropna().distinct()
    first = edges.groupBy("l").agg(F.min("n").alias("m"))
    pairs = edges.join(first, "l").select("n", "m")
    found = connected(pairs, "n", "m")
    return edges.select(F.col("n").alias("node")).distinct().join(found, "node", "left").select(
        F.col("node").alias(node), F.coalesce("component", "node").alias("component"))


def _point(links: DataFrame, moved) -> DataFrame:
    """Point the neighbours of each node that `moved` picks, and the node itself, at the smallest node among them."""
    smallest = links.groupBy("n").agg(F.min("m").alias("low")).withColumn("low", F.least("low", "n"))
    joined = links.join(smallest, "n")
    out = joined.where(moved).select(F.col("m").alias("n"), F.col("low").alias("m")).unionByName(
        smallest.select("n", F.col("low").alias("m")))
    return out.where(F.col("n") != F.col("m")).distinct()


def _state(links: DataFrame) -> tuple:
    """Number and order-free checksum of the links."""
    mark = F.xxhash64("n", "m")
    return tuple(links.agg(F.count("*"), F.sum(mark.bitwiseAND(F.lit(0xFFFFFFFF))), F.bit_xor(mark)).first())
