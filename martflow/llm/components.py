"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.common import written


def connected_components(links: DataFrame, job: str = "components") -> DataFrame:
    """Smallest node reachable from each node, itself included.

    ``links`` has columns a and b (long, not null).  Alternates two steps
    until nothing changes: every node hands its smallest neighbour to its
    larger neighbours, then to its smaller ones.  The number of links never
    grows, and each step groups by minimum, which combines before the
    shuffle.  Takes about as many rounds as the logarithm of the longest path.

    Returns node, component for every node named in a link.
    """
    def pointed(edges: DataFrame) -> DataFrame:
        return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    links = written(pointed(links), job)
    edges, before = links, None
    while True:
        both = edges.filter("a <> b")
        both = both.unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = written(pointed(larger), job)
        least = edges.groupBy("a").agg(F.min("b").alias("low"))
        smaller = edges.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = written(pointed(smaller.unionByName(least.withColumnRenamed("low", "b"))).filter("a <> b"), job)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    found = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    alone = links.filter("a = b").select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.unionByName(roots).unionByName(alone.join(found.unionByName(roots), "node", "left_anti"))
