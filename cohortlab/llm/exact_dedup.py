"""Exact duplicates by distributed radix partitioning, most significant bytes first.

Documents are split by length and first bytes, then again and again by the bytes that follow.
A document that is alone in its group is unique and leaves; a group whose texts have ended holds
equal texts.  Bytes are compared as they are, so equality needs no digest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.corpus import lower_ascii, read_documents, saved

FIRST_BYTES = 256
WIDENING = 4


def _split(rows: DataFrame, digits: list[str]) -> DataFrame:
    """Rows that share all digits with another row; node names their group.

    Groups are counted before the shuffle, and the join can split a large group over tasks.
    """
    groups = rows.groupBy(digits).agg(F.count("*").alias("rows"), F.min("doc_id").alias("next_node"))
    return rows.join(groups.where("rows > 1").drop("rows"), digits)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size) for each document whose text another document has too.

    Texts are equal when they are identical after lower-casing A-Z; null counts as empty.  The largest
    doc_id of a group is kept.  Rows without a doc_id are left out; doc_id names a document.
    """
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    heads = saved(docs.select("doc_id", lower_ascii("text").alias("text")).select(
        "doc_id", F.octet_length("text").alias("size"), F.substring("text", 1, FIRST_BYTES).alias("digit")), "heads")
    members = saved(_split(heads, ["size", "digit"]).select("doc_id", F.col("next_node").alias("node"), "size"), "radix")
    ended = members.where(F.col("size") <= FIRST_BYTES).select("doc_id", "node")
    open_rows = docs.join(members.where(F.col("size") > FIRST_BYTES).hint("merge"), "doc_id")
    rest = saved(open_rows.select("doc_id", "node", lower_ascii("text").alias("text")).selectExpr(
        "doc_id", "node", f"substring(text, {FIRST_BYTES + 1}) AS text"), "radix")
    width = FIRST_BYTES * WIDENING
    while not rest.isEmpty():
        digits = rest.selectExpr("doc_id", "node", f"substring(text, 1, {width}) AS digit",
                                 f"substring(text, {width + 1}) AS text")
        members = saved(_split(digits, ["node", "digit"]).selectExpr("doc_id", "next_node AS node", "text"), "radix")
        ended = ended.union(members.where("octet_length(text) = 0").select("doc_id", "node"))
        rest = members.where("octet_length(text) > 0")
        width *= WIDENING
    groups = ended.groupBy("node").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return ended.join(groups, "node").select("doc_id", "keep_id", "group_size").dropDuplicates(["doc_id"])


def exact_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays, the number of copies, and the text's digest."""
    docs = read_documents(spark, base_dir)
    groups = exact_duplicates(docs)
    digests = docs.select("doc_id", F.sha2(lower_ascii("text"), 256).alias("text_sha256"))
    keep_id = F.coalesce("keep_id", "doc_id")
    return digests.join(groups, "doc_id", "left").select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256")


def keep_one_copy(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents without the exact copies of others."""
    dropped = exact_duplicates(docs).where("doc_id != keep_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
