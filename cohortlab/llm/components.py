"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.corpus import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); root is the smallest node of its component.

    Each round ties all larger neighbours of a node to its smallest one, then does the same among the
    smaller neighbours, until every node hangs on its root.  Neighbours are only ever summed up as a
    minimum, so no task holds all links of one node.
    """
    pairs = saved(links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")), "links")
    state = None
    while True:
        both = pairs.union(pairs.select("root", "node")).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").selectExpr("stack(2, u, m, v, m) AS (node, root)")
        pairs = saved(small.where("node != root").distinct(), "links")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return pairs
        state = now
