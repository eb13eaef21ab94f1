"""Connected components of a table of links, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cohortlab.llm.storage import written

#: Links that one task takes. Fewer links than that need no shuffle at all.
LINKS = 500_000


def _link(a: str, b: str) -> Column:
    return F.struct(F.col(a).alias("a"), F.col(b).alias("b"))


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Each pass hangs a node's larger neighbours on its smallest one, then each
    node on the smallest of its smaller neighbours, until nothing changes: a
    number of passes that grows with the logarithm of the longest chain. Links
    never reach the driver; minima are combined in each task before the
    shuffle. Nodes without a link have no row.

    Links are 16 bytes, and their number doesn't grow from pass to pass, so each
    pass has as many partitions as they fill.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges, state = links.select(larger, smaller).where("a <> b").distinct(), None
    while True:
        seen = Observation()
        digest = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        edges = written(edges.observe(seen, F.count(F.lit(1)).alias("links"), digest.alias("digest")), "links")
        if seen.get == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        state = seen.get
        dealt = edges.coalesce(max(1, -(-state["links"] // LINKS)))
        both = dealt.select(F.inline(F.array(_link("a", "b"), _link("b", "a"))))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        edges = large.join(least, "a").select(F.inline(F.array(_link("b", "least"), _link("a", "least")))).where("a <> b").distinct()
