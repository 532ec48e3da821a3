"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node.

    ``links`` has the columns ``a`` and ``b``, of one orderable type; direction
    and repeats don't matter. Returns ``node`` and ``component`` for each node
    other than the smallest of its component; links of a node to itself and
    links with a NULL end count for nothing.

    Each round points every node's larger neighbours, then its smaller ones, to
    the smallest node it knows, which halves long chains; rounds end when no
    link changes. Only links are moved: no component is gathered anywhere. Each
    round is cut off by a checkpoint in the shared folder.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = (
        links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    ).checkpoint()
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        edges = _smaller_neighbours(_larger_neighbours(edges)).checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and order-free digest of the links."""
    digest = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count("*"), digest).first())


def _larger_neighbours(edges: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to its smallest neighbour or itself.

    Each link gives one link, so repeats can wait until the smaller neighbours are done.
    """
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("low"))
    up = edges.select(F.col("b").alias("a"), F.col("a").alias("larger"))
    return up.join(lowest, "a").select(F.col("larger").alias("a"), F.col("low").alias("b"))


def _smaller_neighbours(edges: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(lowest, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return lowest.select("a", F.col("low").alias("b")).unionAll(moved).distinct()
