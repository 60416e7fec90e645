"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ROUNDS = 60


def _with_least_neighbour(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("other").alias("least"))
    return edges.join(least, "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every node of ``edges`` (bigint columns ``node`` and ``other``) its component's smallest node.

    Alternates two steps that keep the components: each node links its larger
    neighbours, then its smaller ones, to the least node it knows.  The graph
    turns into stars around the smallest nodes.  Each round is saved with
    ``checkpoint()``; only a row count and a checksum reach the driver.  Rows with a
    null end and loops are ignored; no rows give no components.
    """
    edges = (
        edges.where("node != other")
        .select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
        .distinct()
        .checkpoint()
    )
    seen = None
    for _ in range(MAX_ROUNDS):
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select("node", F.col("other").alias("component"))
        seen = state
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = (
            _with_least_neighbour(both)
            .where("other > node")
            .select(F.col("other").alias("node"), F.least("node", "least").alias("other"))
            .distinct()
        )
        smaller = _with_least_neighbour(larger)
        edges = (
            smaller.select("node", F.col("least").alias("other"))
            .unionByName(smaller.where("other != least").select(F.col("other").alias("node"), F.col("least").alias("other")))
            .distinct()
            .checkpoint()
        )
    raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")
