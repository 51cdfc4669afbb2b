"""Turn raw documents into packed training sequences.

Each stage takes the documents that the one before it kept.  Toxic documents go, then exact copies,
then near copies but one of each group, then long passages that occur more than once; what is left
is tokenized and packed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortlab.llm.corpus import read_documents, saved
from cohortlab.llm.exact_dedup import keep_one_copy
from cohortlab.llm.packing import pack_documents
from cohortlab.llm.simhash import keep_one_of_each_group
from cohortlab.llm.suffix_dedup import cut_repeated_passages
from cohortlab.llm.toxicity import without_toxic

STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", without_toxic),
    ("exact_dedup", keep_one_copy),
    ("near_dedup", keep_one_of_each_group),
    ("passage_dedup", cut_repeated_passages),
    ("packing", pack_documents),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run all stages over the documents under base_dir; every stage's result is written and read again."""
    docs = read_documents(spark, base_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base_dir), name)
    return docs
