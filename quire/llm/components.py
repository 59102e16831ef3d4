"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.staging import Scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b) that isn't the smallest of its component.

    Alternates two star operations: each node hands its larger neighbours to its smallest one,
    then gathers its smaller neighbours there. Both group by node with partial aggregation, so a
    node with very many links costs no more than its rows, and the number of passes grows with
    the logarithm of the longest chain. Each pass is written to the shared work folder; nothing
    is gathered on the driver but a count and a checksum.
    """
    scratch = Scratch(edges, "components")
    pair = F.struct(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now, path = scratch.write(edges.where("a != b").select(pair.alias("p")).select("p.*").distinct())
    seen = None
    while (mark := _mark(now)) != seen:
        seen = mark
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        moved = large.join(least, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        after, new_path = scratch.write(moved.unionByName(least.select("a", F.col("low").alias("b"))).distinct())
        scratch.drop(path)
        now, path = after, new_path
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _mark(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1_000_003)).first())
