"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts become hashed counts of one to three characters, weighted by how few documents use them.
Document counts come from all documents that may be learnt from; the classifier is fitted on at most
ROWS_PER_LANGUAGE of them for each language, and a temperature is fitted on every fifth row of each
language, which the classifier does not see.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.llm.corpus import held_out, read_documents, texts
from cohortlab.llm.ftrl import SparseLinear, softmax

BUCKETS = 1 << 15
ROWS_PER_LANGUAGE = 800
PASSES = 3
UNDETERMINED = "und"


def ngram_counts(text: str) -> np.ndarray:
    """How often each bucket of one, two and three neighbouring characters occurs."""
    c = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    grams = [c * np.uint32(0x9E3779B1)]
    for k in (1, 2):
        grams.append((grams[-1][:-1] ^ c[k:]) * np.uint32(0x85EBCA6B + 2 * k))
    return np.bincount(np.concatenate(grams) >> np.uint32(17), minlength=BUCKETS)


@dataclass
class LanguageModel:
    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        at, values = weighted(ngram_counts(text), self.rarity)
        chances = softmax((values @ self.weights[at] + self.bias) / self.temperature)
        top = int(chances.argmax())
        return self.languages[top], float(chances[top])


def weighted(counts: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets in use and their TF-IDF weights, of unit length and scaled to suit the learning rate."""
    at = np.flatnonzero(counts)
    values = (1 + np.log(counts[at])) * rarity[at]
    return at, 10 * values / max(np.sqrt((values ** 2).sum()), 1e-9)


def document_rarity(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of each bucket over all rows of docs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used, rows = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for text in texts(batch.column(0)):
                used += ngram_counts(text) > 0
                rows += 1
        at = np.flatnonzero(used)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, at]), pa.array(np.r_[rows, used[at]])], ["bucket", "documents"])

    found = docs.select("text").mapInArrow(count, "bucket long, documents long").groupBy("bucket").agg(F.sum("documents"))
    counts = np.zeros(BUCKETS + 1)
    for bucket, documents in found.collect():
        counts[bucket] = documents
    return np.log((1 + counts[-1]) / (1 + counts[:-1])) + 1


def fit_languages(docs: DataFrame, rows: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Learn from docs (doc_id, text, lang); rows without a text or language teach nothing."""
    docs = docs.where("text IS NOT NULL AND lang IS NOT NULL")
    rarity = document_rarity(docs)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = docs.select("doc_id", "lang").withColumn("row", F.row_number().over(order)).where(F.col("row") <= rows)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [weighted(ngram_counts(t), rarity) for t in texts(batch.column(2))]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array([a.astype("<u2").tobytes() for a, _ in found], pa.binary()),
                pa.array([v.astype("<f4").tobytes() for _, v in found], pa.binary())], ["row", "lang", "at", "weight"])

    picked = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("row", "lang", "text")
    table = sorted(picked.mapInArrow(features, "row int, lang string, at binary, weight binary").collect())
    languages = sorted({r.lang for r in table})
    apart, taught = [], []
    for r in table:
        (taught if r.row % 5 else apart).append((languages.index(r.lang), np.frombuffer(r["at"], "<u2").astype(np.int64),
                                                 np.frombuffer(r.weight, "<f4").astype(float)))
    model = SparseLinear(BUCKETS, len(languages), rate=0.1, l1=0.5, l2=0.5)
    for _ in range(PASSES):
        for label, at, values in taught:
            slope = softmax(model.scores(at, values))
            slope[label] -= 1
            model.learn(at, values, slope)
    weights = model.weights()
    scores = np.array([values @ weights[at] + model.bias for _, at, values in apart])
    labels = np.array([label for label, _, _ in apart], int)
    return LanguageModel(languages, rarity, weights, model.bias, fit_temperature(scores, labels))


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which the labels are likeliest."""
    if not len(labels):
        return 1.0
    tried = np.geomspace(0.5, 20, 150)
    loss = [-np.log(np.maximum(softmax(scores / t)[np.arange(len(labels)), labels], 1e-12)).mean() for t in tried]
    return float(tried[int(np.argmin(loss))])


def language(text: str | Column, model: LanguageModel) -> Column:
    """struct(lang, score): the likeliest language, or ``und`` with score 0 for a text without letters."""

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(column: pa.Array) -> pa.Array:
        found = list(map(model.predict, texts(column)))
        return pa.StructArray.from_arrays([pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                                          ["lang", "score"])

    return predict(text)


def predicted_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learnt from the documents outside the held-out quarter."""
    docs = read_documents(spark, base_dir)
    model = fit_languages(docs.where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), language("text", model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
