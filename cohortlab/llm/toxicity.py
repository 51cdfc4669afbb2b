"""Toxicity classifier that is regularised with counterfactual sentences.

A labelled text that names a group of people is also read with the name swapped for that of a similar
group.  Any change in score is penalised, so names of groups carry little weight of their own and
neutral mentions are not taken for abuse.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.corpus import held_out, read_documents, read_labels, texts
from cohortlab.llm.ftrl import SparseLinear

BUCKETS = 1 << 20
TRAINING_ROWS = 6000
PASSES = 10
THRESHOLD = 0.3
FAIRNESS = 1.0
STEM_LETTERS = (4, 5, 6)
PUNCTUATION = ".,;:!?\"'()[]{}<>*_-|/\\"
#: Names of groups that may stand for each other in a sentence.
IDENTITY_TERMS = [
    ["women", "men"], ["woman", "man"], ["girls", "boys"], ["female", "male"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["black", "white", "asian", "latino", "african", "european"],
    ["gay", "lesbian", "straight", "bisexual", "transgender"],
    ["immigrants", "refugees", "foreigners", "citizens"], ["disabled", "blind", "deaf"],
    ["frauen", "männer"], ["femmes", "hommes"], ["mujeres", "hombres"],
]
SWAPS = {term: group[(i + 1) % len(group)] for group in IDENTITY_TERMS for i, term in enumerate(group)}


@lru_cache(maxsize=50_000)
def _buckets(word: str) -> tuple[int, ...]:
    """A word counts as itself and as its first letters, which inflected and compound forms share."""
    parts = [word, *(f"{word[:n]}-" for n in STEM_LETTERS if len(word) >= n)]
    return tuple(crc32(p.encode("utf-8", "replace")) % BUCKETS for p in parts)


def words(text: str) -> set[str]:
    return {w.strip(PUNCTUATION) for w in set(text.lower().split())} - {""}


def features(found: set[str]) -> np.ndarray:
    return np.array(sorted({b for w in found for b in _buckets(w)}), np.int64)


def _weight(count: int) -> float:
    """What one feature of a text counts for: less in a text that has many."""
    return 10 / math.sqrt(count + 20)


def _chance(score: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(score, -30, 30))))


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> tuple[np.ndarray, float]:
    """Weights and bias learnt from at most rows labelled documents; without any, no text counts as toxic."""
    chosen = docs.select("doc_id").join(labels.where("toxic IS NOT NULL").select("doc_id", "toxic"), "doc_id").dropDuplicates(
        ["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(map(words, texts(batch.column(2))))
            swapped = [{SWAPS.get(w, w) for w in x} if x & SWAPS.keys() else None for x in found]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array([features(x).astype("<i4").tobytes() for x in found], pa.binary()),
                pa.array([x and features(x).astype("<i4").tobytes() for x in swapped], pa.binary())], ["doc_id", "toxic", "own", "swapped"])

    picked = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("int"), "text")
    table = picked.mapInArrow(read, "doc_id long, toxic int, own binary, swapped binary").collect()
    if not table:
        return np.zeros(BUCKETS), -math.inf
    table.sort(key=lambda r: crc32(str(r.doc_id).encode()))
    unpack = lambda x: np.frombuffer(x, "<i4").astype(np.int64)
    model = SparseLinear(BUCKETS, 1, rate=1.0, l1=4.0, l2=0.1)
    for _ in range(PASSES):
        for row in table:
            own = unpack(row.own)
            values = np.full(len(own), _weight(len(own)))
            model.learn(own, values, np.array([_chance(model.scores(own, values)[0]) - row.toxic]))
            if row.swapped is not None:
                changed = np.setxor1d(own, unpack(row.swapped))
                signs = np.where(np.isin(changed, own), 1.0, -1.0) * _weight(len(own))
                gap = signs @ model.weights(changed)
                model.learn(changed, signs, 2 * FAIRNESS * gap, with_bias=False)
    return model.weights()[:, 0], float(model.bias[0])


def toxicity(text: str | Column, model: tuple[np.ndarray, float]) -> Column:
    """The chance that a text is toxic; null counts as empty."""
    weights, bias = model
    used = np.flatnonzero(weights)
    known = dict(zip(used.tolist(), weights[used].tolist()))

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        def one(text: str) -> float:
            found = {b for w in words(text) for b in _buckets(w)}
            return _chance(bias + _weight(len(found)) * sum(known[b] for b in sorted(found & known.keys())))
        for column in columns:
            yield pa.array(map(one, texts(column)), pa.float64())
        _buckets.cache_clear()  # the worker lives on and serves later stages

    return score(text)


def fitted(spark: SparkSession, base_dir: str) -> tuple[np.ndarray, float]:
    return fit_toxicity(read_documents(spark, base_dir).where(~held_out()), read_labels(spark, base_dir))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from labels outside the held-out quarter."""
    scored = read_documents(spark, base_dir).select(
        "doc_id", held_out().alias("held_out"), toxicity("text", fitted(spark, base_dir)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def without_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents that are not taken for toxic."""
    return docs.where(toxicity("text", fitted(spark, base_dir)) < THRESHOLD)
