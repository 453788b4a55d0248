"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.llm.frames import cut


def _lowest(links: DataFrame) -> DataFrame:
    """The smallest neighbour of every node that has a smaller one."""
    return links.groupBy("a").agg(F.min("b").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node it can reach.

    Alternates the large-star and small-star steps (Kiveris et al., 2014), which keep the
    number of links bounded and turn each component into a star around its smallest node.
    An empty table of links gives an empty result; self links and repeats do no harm.
    """
    # From here on a > b, so a node with very many links stands on the side of b.
    links = cut(links.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct())
    state = None
    while True:
        # The second key makes both sides shuffle for this join; adaptive execution splits the
        # partition of such a node only then.
        turn = F.pmod(F.xxhash64("b"), F.lit(1 << 20)).alias("turn")
        lowest = _lowest(links).withColumnRenamed("a", "b").select("*", turn)
        large = (links.select("*", turn).join(lowest, ["b", "turn"], "left")
                 .select("a", F.coalesce("low", "b").alias("b")).distinct())
        small = large.join(_lowest(large), "a")
        links = cut(small.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                    .union(small.select("a", F.col("low").alias("b"))).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(links.select("b", "b")).distinct())
