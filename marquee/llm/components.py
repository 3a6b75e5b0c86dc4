"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``lowest``, the smallest node that it is connected with.

    ``links`` has two columns of node ids. Nodes without a link to another one don't appear.
    Each round joins every node's larger neighbours, then its smaller ones, to the smallest
    neighbour, until nothing changes. Minima are aggregated before each join, so a node with
    very many links is no burden for one task.
    """
    left, right = links.columns
    pairs = links.select(
        F.greatest(left, right).alias("node"), F.least(left, right).alias("lowest"),
    ).where("node > lowest").distinct()
    pairs = stored(pairs, "links")
    before = None
    while (now := _fingerprint(pairs)) != before:
        before = now
        both = pairs.union(pairs.select("lowest", "node"))
        nearest = both.groupBy("node").agg(F.least(F.min("lowest"), F.col("node")).alias("to"))
        pairs = both.join(nearest, "node").where("lowest > node").select(
            F.col("lowest").alias("node"), F.col("to").alias("lowest")).distinct()
        nearest = pairs.groupBy("node").agg(F.min("lowest").alias("to"))
        pairs = pairs.join(nearest, "node").select(
            F.explode(F.array("node", "lowest")).alias("node"), F.col("to").alias("lowest"),
        ).where("node > lowest").distinct()
        pairs = stored(pairs, "links")
    return pairs


def _fingerprint(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "lowest"))).first())
