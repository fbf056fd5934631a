"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.lineage import cut_lineage


def _settled(links: DataFrame) -> bool:
    """Whether every node points once, and at a node that points nowhere."""
    return (links.join(links.select(F.col("root").alias("node")), "node", "left_semi").isEmpty()
            and links.groupBy("node").count().where("count > 1").isEmpty())


def _pull(pairs: DataFrame) -> DataFrame:
    """Each pair (node, other) with the smallest number seen next to ``node``, itself included."""
    least = pairs.groupBy("node").agg(F.min("other").alias("least"))
    return pairs.join(least, "node").withColumn("least", F.least("node", "least"))


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node``, ``root`` for every linked node that is not the smallest of its component.

    Nodes are long ids. Alternates two steps until only stars are left: all
    larger neighbours of a node are tied to its smallest neighbour, then all
    smaller ones are. The rounds needed grow with the logarithm of the longest
    path. Links never leave the executors; each round is checkpointed. Links
    of a node to itself, repeated links and NULL ends are ignored.
    """
    links = cut_lineage(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct())
    while not _settled(links):
        both = links.toDF("node", "other").union(links.select(F.col("root"), F.col("node")))
        large = _pull(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        tied = _pull(large.distinct())
        small = tied.select("other", "least").union(tied.select("node", "least")).toDF("node", "root")
        links = cut_lineage(small.where("node != root").distinct())
    return links
