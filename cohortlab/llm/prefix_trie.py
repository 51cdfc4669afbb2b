"""The prefix trie of conversations: which openings they share, and how many tokens a shared cache would save.

A node stands for a sequence of turns with which at least one conversation starts.  Nodes are found by a
code of each prefix.  Codes of neighbouring stretches can be joined, so a conversation of any length is
coded in pieces, by as many tasks as its turns fill.  Totals of subtrees come from tree contraction.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from cohortlab.llm.corpus import saved
from cohortlab.llm.tree_contraction import subtree_totals

PRIME = (1 << 127) - 1
BASE = 0x5bd1e995_9e3779b9_7f4a7c15_f39cc060
CODED = "part int, conv_id long, depth long, before binary, code binary, words long"


def _joined(first: int, second: int, turns: int) -> int:
    """The code of two stretches of turns, one after the other; the second one has so many turns."""
    return (first * pow(BASE, turns, PRIME) + second) % PRIME


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Depth and codes of sorted turns, counted from where their conversation begins in this task."""
    part, conv, depth, code = TaskContext.get().partitionId(), None, 0, 0
    for batch in batches:
        depths, codes, before = [], [], []
        ids, digests = batch["conv_id"].to_pylist(), batch["digest"].to_pylist()
        for conv_id, digest in zip(ids, digests):
            if conv_id != conv:
                conv, depth, code = conv_id, 0, 0
            before.append(code.to_bytes(16, "big"))
            depth, code = depth + 1, (code * BASE + int.from_bytes(digest, "big") + 1) % PRIME
            depths.append(depth)
            codes.append(code.to_bytes(16, "big"))
        yield pa.RecordBatch.from_arrays(
            [pa.array([part] * len(ids), pa.int32()), batch["conv_id"], pa.array(depths, pa.int64()),
             pa.array(before, pa.binary()), pa.array(codes, pa.binary()), batch["words"]],
            ["part", "conv_id", "depth", "before", "code", "words"])


@F.arrow_udf(BinaryType())
def _after(first: pa.Array, second: pa.Array, turns: pa.Array) -> pa.Array:
    return pa.array((_joined(int.from_bytes(a, "big"), int.from_bytes(b, "big"), n).to_bytes(16, "big")
                     for a, b, n in zip(first.to_pylist(), second.to_pylist(), turns.to_pylist())), pa.binary())


def prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, before, code, words): a row for each turn, with the codes of the turns before and up to it."""
    digest = F.substring(F.unhex(F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)), 1, 15)
    text = F.coalesce("text", F.lit(""))
    digests = saved(turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text")).select(
        "conv_id", "turn", digest.alias("digest"), F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
        .cast("long").alias("words")), "turns")
    order = ["conv_id", "turn", "digest"]
    coded = saved(digests.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_coded, CODED), "coded")
    # One row for each task; only a task's first and last conversation can go on in another.
    tasks = coded.groupBy("part").agg(
        F.min("conv_id").alias("first"), F.max(F.struct("conv_id", "depth", "code")).alias("last")).orderBy("part").collect()
    carried, conv, depth, code = [], None, 0, 0
    for part, first, last in tasks:
        if first == conv:
            carried.append((part, conv, depth, bytearray(code.to_bytes(16, "big"))))
        if last.conv_id != conv:
            conv, depth, code = last.conv_id, 0, 0
        depth, code = depth + last.depth, _joined(code, int.from_bytes(last.code, "big"), last.depth)
    columns = ["conv_id", "depth", "before", "code", "words"]
    if not carried:
        return coded.select(columns)
    rest = F.broadcast(turns.sparkSession.createDataFrame(carried, "part int, conv_id long, earlier long, start binary"))
    moved = coded.join(rest, ["part", "conv_id"]).select(
        "conv_id", (F.col("depth") + F.col("earlier")).alias("depth"), _after("start", "before", F.col("depth") - 1),
        _after("start", "code", "depth"), "words").toDF(*columns)
    return coded.join(rest, ["part", "conv_id"], "left_anti").select(columns).union(moved)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and the node at which each conversation ends.

    turns has conv_id (a whole number), turn, role and text.  Turns are ordered by turn, null first; those that
    are equal in it have a fixed order, and repeated rows are turns of their own.  A null role or text counts as empty.
    Rows without a conv_id are left out.  conversations may name further conv_ids, which have no turns.

    A node is named by its smallest conv_id and its depth.  Nodes: conv_id, depth, parent_conv_id (null for
    the root), n_convs (conversations that start with it), n_children, n_leaves (childless nodes of its
    subtree) and saved_tokens (words that need not be read again if every shared turn of its subtree is read
    once).  Ends: conv_id, node_conv_id, depth.  Without conversations there are no nodes.
    """
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select("conv_id"))
    none = F.lit(bytearray(16))
    roots = ids.where("conv_id IS NOT NULL").distinct().select(
        F.col("conv_id").cast("long"), F.lit(0).cast("long").alias("depth"), F.lit(None).cast("binary").alias("before"),
        none.alias("code"), F.lit(0).cast("long").alias("words"))
    starts = saved(prefixes(turns).union(roots), "prefixes")
    nodes = saved(starts.groupBy("code", "before", "depth", "words").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).withColumn(
        "node", F.monotonically_increasing_id()), "nodes")
    parents = nodes.select(F.col("code").alias("before"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    tree = saved(nodes.join(parents, "before", "left").drop("before"), "tree")
    # A node with a single conversation heads a plain chain without savings; only what is shared needs contraction.
    children = tree.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"), F.count_if(F.expr("n_convs = 1")).alias("single"))
    shared = tree.where("n_convs > 1").join(children, "node", "left").selectExpr(
        "node", "parent", "depth", "coalesce(single, 1L) AS n_leaves", "(n_convs - 1) * words AS saved_tokens")
    totals = subtree_totals(shared, ["n_leaves", "saved_tokens"])
    found = tree.join(children, "node", "left").join(totals, "node", "left").selectExpr(
        "conv_id", "depth", "parent_conv_id", "n_convs", "coalesce(n_children, 0L) AS n_children",
        "coalesce(n_leaves, 1L) AS n_leaves", "coalesce(saved_tokens, 0L) AS saved_tokens")
    last = starts.groupBy("conv_id").agg(F.max(F.struct("depth", "code")).alias("last")).select("conv_id", "last.*")
    ends = last.join(nodes.select("code", F.col("conv_id").alias("node_conv_id")), "code").select(
        "conv_id", "node_conv_id", "depth")
    return found, ends
