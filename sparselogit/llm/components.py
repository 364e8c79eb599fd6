"""Connected components of a graph whose links never leave the cluster's executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparselogit.llm.tables import store


def _both_ways(edges: DataFrame) -> DataFrame:
    """(node, other) for either end of every link u > v."""
    return edges.select(F.inline(F.array(F.struct(F.col("u").alias("node"), F.col("v").alias("other")),
                                         F.struct(F.col("v").alias("node"), F.col("u").alias("other")))))


def _settled(edges: DataFrame) -> bool:
    """Whether every node has either one smaller neighbour or only larger ones."""
    smaller = (F.col("other") < F.col("node")).cast("int")
    nodes = _both_ways(edges).groupBy("node").agg(F.sum(smaller).alias("smaller"), F.count("*").alias("n"))
    return nodes.agg(F.count_if((F.col("smaller") > 0) & (F.col("n") > 1))).first()[0] == 0


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node; the component is its smallest node.

    `links` has two long columns; direction, repeats, self-links and nulls don't
    matter. Each round hangs every node's larger neighbours, then its smaller
    ones, under the smallest node it knows, and ends when every node hangs directly
    under one that hangs nowhere, after a number of rounds that grows with the
    logarithm of the longest chain. A hub's links are reduced to a minimum before they
    are dealt by key.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    edges = store(edges.filter("u > v").distinct(), "links")
    while not _settled(edges):
        low = _both_ways(edges).groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("node", "m").alias("m"))
        moved = edges.join(low, edges["v"] == low.node).select("u", F.col("m").alias("v"))
        low = moved.groupBy("u").agg(F.min("v").alias("m"))
        moved = moved.join(low, "u").select(F.inline(F.array(F.struct("u", F.col("m").alias("v")),
                                                             F.struct(F.col("v").alias("u"), F.col("m").alias("v")))))
        edges = store(moved.filter("u > v").distinct(), "links")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
