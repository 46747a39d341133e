"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.llm.staging import stage


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(
        edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node that isn't its component's smallest.

    ``links`` has two id columns. Each step points nodes at the smallest
    neighbour they know, which takes a number of steps that grows with the
    logarithm of a component's size; only counts and checksums reach the driver.
    """
    a, b = links.columns
    edges = (
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .distinct()
    )
    edges = stage(edges, "links")
    before = _fingerprint(edges)
    while True:
        both = edges.union(edges.select("root", "node"))
        lowest = both.groupBy("node").agg(F.min("root").alias("low"))
        lowest = lowest.select("node", F.least("node", "low").alias("low"))
        spread = (
            both.join(lowest, "node")
            .where("root > node")
            .select(F.col("root").alias("node"), F.col("low").alias("root"))
            .distinct()
        )
        lowest = spread.groupBy("node").agg(F.min("root").alias("low"))
        pulled = spread.join(lowest, "node")
        edges = (
            pulled.where("root != low")
            .select(F.col("root").alias("node"), F.col("low").alias("root"))
            .union(lowest.select("node", F.col("low").alias("root")))
            .distinct()
        )
        edges = stage(edges, "links")
        after = _fingerprint(edges)
        if after == before:
            return edges
        before = after
