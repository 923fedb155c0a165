"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenledger.llm.tables import keep


def _toward_smallest(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a vertex to the smallest vertex around it."""
    both = links.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return (
        both.where("b > a").join(least, "a").where("low < b").select(F.col("low").alias("a"), "b").distinct()
    )


def _toward_smallest_below(links: DataFrame) -> DataFrame:
    """Link every vertex, and its smaller neighbours, to the smallest of those."""
    least = links.groupBy("b").agg(F.min("a").alias("low"))
    ends = F.array(F.struct(F.col("low").alias("a"), F.col("a").alias("b")), F.struct(F.col("low").alias("a"), "b"))
    return links.join(least, "b").select(F.inline(ends)).where("a < b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest vertex that each linked vertex reaches.

    ``links`` has two integer columns, ``a`` and ``b``; direction, repeats and links of a
    vertex to itself do not matter, links with a null are ignored.  Returns ``vertex, component``
    for every vertex that has a link to another.  Two steps alternate until all vertices point at
    the smallest of their component: both only group and join links, which stay distributed, and
    need about as many passes as the logarithm of the longest path.
    """
    links = keep(
        links.toDF("a", "b").where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    )
    while True:
        ends = links.select(F.posexplode(F.array("a", "b")).alias("below", "vertex"))
        vertices = ends.groupBy("vertex").agg(F.sum("below").alias("above"), F.min("below").alias("leaf"))
        if not vertices.where("above > 1 or (above = 1 and leaf = 0)").take(1):
            break
        links = keep(_toward_smallest_below(_toward_smallest(links)))
    stars = links.select(F.col("b").alias("vertex"), F.col("a").alias("component"))
    return stars.union(links.select("a", "a").distinct().toDF("vertex", "component"))
