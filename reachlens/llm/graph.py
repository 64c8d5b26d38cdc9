"""Connected components of links that are held as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.llm.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b), where the
    component is the smallest node reachable.

    Large-star and small-star steps alternate until nothing changes: each hangs
    a node's neighbours onto the smallest one, so the number of rounds grows
    with the logarithm of the number of nodes. Every round is one aggregation
    and one join per step, keyed by node, and is stored before the next.
    Links with a null end and links from a node to itself are left out.
    """
    pairs = cut_lineage(_downwards(links.select("a", "b")))
    before = None
    while (now := _state(pairs)) != before:
        before = now
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("top"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("top").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("top"))
        small = large.join(least, "a").select("b", "top").toDF("a", "b").unionByName(least.toDF("a", "b"))
        pairs = cut_lineage(_downwards(small))
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.toDF("node", "component").unionByName(roots)


def _downwards(pairs: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node."""
    return (pairs.where("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _state(pairs: DataFrame) -> tuple:
    """Changes whenever the set of links does."""
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b"))).first())
