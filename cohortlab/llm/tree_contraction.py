"""Subtree totals of a forest by parallel tree contraction.

Every round first rakes the leaves: their totals are final and are added to their parents.  Then it
compresses unary chains: nodes that do not touch one another leave, and each one's only child moves up
to its parent.  A chain halves in a round, so deep trees take about as many rounds as their depth has
binary digits.  At the end the rounds are undone from last to first, and each node that had left gets
its total from the child that took its place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.corpus import saved


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """(node, *values): for every node the sums of the values over its subtree, itself included.

    nodes has node and parent (whole numbers; a root's parent is null), depth (one more than the parent's)
    and the values, whole numbers too; null values count as 0.  Further columns are ignored.  Each node must
    stand in one row, and each parent must be a node.  Children are added up before they are
    shuffled, so a node may have any number of them.
    """
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("children"))
    # Of a chain's neighbours the one with the larger order leaves: odd depths first, then odd multiples of two, and so on.
    live = saved(nodes.join(children, "node", "left").selectExpr(
        "node", "parent", "reverse(lpad(bin(depth), 64, '0')) AS order", "coalesce(children, 0L) AS children",
        *(f"coalesce({v}, 0L) AS {v}" for v in values), *(f"0L AS {v}_up" for v in values),
        "CAST(NULL AS bigint) AS gone", *(f"0L AS {v}_gone" for v in values)), "live")
    rounds = []
    while not live.isEmpty():
        rounds.append(live)
        live = _contract(live, values)
    totals = [live.where("children = 0").select("node", *values) for live in rounds]
    for live in reversed(rounds):
        known = reduce(DataFrame.union, totals)
        moved = live.where("gone IS NOT NULL").select("node", "gone", *(f"{v}_gone" for v in values))
        totals.append(saved(moved.join(known, "node").selectExpr(
            "gone AS node", *(f"{v} + {v}_gone AS {v}" for v in values)), "totals"))
    return reduce(DataFrame.union, totals) if totals else nodes.select("node", *values)


def _contract(live: DataFrame, values: list[str]) -> DataFrame:
    """One round: rake all leaves, then take single nodes out of unary chains.

    What a node hands to its parent is its total plus its _up columns, which stand for nodes that have
    left between the two.  A node that has moved up names the one it replaced in gone; the total of that
    one is its own total plus the _gone columns.
    """
    fed = live.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
        F.count_if(F.expr("children > 0")).alias("children"), F.min(F.expr("if(children > 0, node, NULL)")).alias("child"),
        *(F.sum(F.expr(f"if(children = 0, {v} + {v}_up, 0L)")).alias(f"{v}_fed") for v in values))
    inner = saved(live.where("children > 0").drop("children").join(fed, "node").selectExpr(
        "node", "parent", "order", "children", "child", *(f"{v} + {v}_fed AS {v}" for v in values),
        *(f"{v}_up" for v in values)), "inner")
    chain = inner.where("children = 1 AND parent IS NOT NULL")
    beside = chain.select("node", "order")
    leaving = (chain.join(beside.toDF("child", "below"), "child", "left").join(beside.toDF("parent", "above"), "parent", "left")
               .where("order > coalesce(below, '') AND order > coalesce(above, '')")
               .selectExpr("child AS node", "node AS gone", "parent AS next", *(f"{v} AS {v}_own" for v in values),
                           *(f"{v}_up AS {v}_on" for v in values)))
    leaving = saved(leaving, "leaving")
    stay = inner.join(leaving.select(F.col("gone").alias("node")), "node", "left_anti")
    return saved(stay.join(leaving, "node", "left").selectExpr(
        "node", "if(gone IS NULL, parent, next) AS parent", "order", "children", *values,
        *(f"{v}_up + coalesce({v}_own + {v}_on, 0L) AS {v}_up" for v in values), "gone",
        *(f"coalesce({v}_own + {v}_up, 0L) AS {v}_gone" for v in values)), "live")
