"""Spelling variants: words that are one edit away from a far more frequent word.

Letters are hashed to a few symbols.  If two words are one edit apart, their reduced forms are at most one
edit apart.  So each word lists the full one-edit neighbourhood of its reduced form, which is small since
the alphabet is, the list is joined with the reduced vocabulary, and the words found are compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cohortlab.llm.corpus import saved, texts
from cohortlab.llm.presence import may_hold, presence

WORD = re.compile("[A-Za-zÀ-ÿ]+")
SYMBOLS = 8
BASE = np.uint64(0x9E3779B97F4A7C15)
ROWS_AT_ONCE = 1 << 19


def word_counts(docs: DataFrame, min_letters: int = 7, min_count: int = 2) -> DataFrame:
    """(word, n): the words of all texts, A-Z lower-cased, that are long and frequent enough.

    A word is an unbroken run of letters.  A null text has none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for text in texts(batch.column(0)):
                found.update(WORD.findall(text.encode("utf-8", "replace").lower().decode()))
            rows = [(w, n) for w, n in found.items() if len(w) >= min_letters]
            yield pa.RecordBatch.from_arrays(
                [pa.array([w for w, _ in rows], pa.string()), pa.array([n for _, n in rows], pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _reduced(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The words' places and their symbols, 1 to SYMBOLS, as one matrix for each length."""
    encoded = [w.encode("utf-32-le") for w in words.to_pylist()]
    sizes = np.array([len(w) // 4 for w in encoded])
    for size in np.unique(sizes):
        places = np.flatnonzero(sizes == size)
        letters = np.frombuffer(b"".join(encoded[i] for i in places), "<u4").reshape(len(places), size)
        yield places, (letters * np.uint32(2654435761) >> np.uint32(16)) % np.uint32(SYMBOLS) + np.uint32(1)


def _code(symbols: np.ndarray) -> np.ndarray:
    code = np.ones(len(symbols), np.uint64)
    for column in symbols.T:
        code = code * BASE + column
    return code


def _neighbourhood(symbols: np.ndarray) -> Iterator[np.ndarray]:
    """Codes of all strings at most one edit from each row, every string once; 0 where a row has none to add."""
    code = _code(symbols)
    yield code
    size = symbols.shape[1]
    power = np.uint64(pow(int(BASE), size, 1 << 64))
    head, tail, last = np.ones_like(code), code - power, np.zeros(len(symbols), np.uint32)
    alphabet = range(1, SYMBOLS + 1)
    for place, column in enumerate((*symbols.T, None)):
        # head and tail are the codes before and from this place on, power is BASE to the length of the tail.
        for symbol in alphabet:
            inserted = (head * BASE + np.uint64(symbol)) * power + tail
            yield np.where(last == symbol, np.uint64(0), inserted)
        if column is None:
            return
        power = np.uint64(pow(int(BASE), size - place - 1, 1 << 64))
        tail = tail - column * power
        yield np.where(last == column, np.uint64(0), head * power + tail)
        for symbol in alphabet:
            yield np.where(column == symbol, np.uint64(0), (head * BASE + np.uint64(symbol)) * power + tail)
        head, last = head * BASE + column, column


@F.arrow_udf(LongType())
def reduced_code(words: pa.Array) -> pa.Array:
    codes = np.zeros(len(words), np.uint64)
    for places, symbols in _reduced(words):
        codes[places] = _code(symbols)
    return pa.array(codes.view(np.int64))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): all pairs of different words (columns word, n, code) that are one edit apart, both ways round."""
    taken = presence(words.select("code"))  # most neighbours are no reduced form at all and need no shuffle

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, rows = [], 0
            for places, symbols in _reduced(batch["word"]):
                for codes in _neighbourhood(symbols):
                    hit = np.flatnonzero(may_hold(taken, codes) & (codes != 0))
                    found.append((places[hit], codes[hit].view(np.int64)))
                    rows += len(hit)
                    if rows > ROWS_AT_ONCE:
                        yield _listed(batch, found)
                        found, rows = [], 0
            if rows:
                yield _listed(batch, found)

    listed = words.select("word", "n").mapInArrow(neighbours, "word string, n long, code long")
    others = words.select("code", F.col("word").alias("near"), F.col("n").alias("near_n"))
    return listed.join(others, "code").where("word != near AND levenshtein(word, near, 1) = 1").drop("code")


def _listed(batch: pa.RecordBatch, found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    places, codes = map(np.concatenate, zip(*found))
    return pa.RecordBatch.from_arrays(
        [*(batch[name].take(pa.array(places)) for name in ("word", "n")), pa.array(codes)], ["word", "n", "code"])


def spelling_variants(counts: DataFrame, times: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n): each word with the more usual word of which it seems to be a variant.

    counts has word, each in one row, and n.  Words are near if they differ by one inserted, deleted or replaced
    letter; n_near counts them.  form is the most frequent near word (the first in code-point order on
    ties) if it is at least so many times as frequent as the word, else null.  root is the last word that is
    reached from form to form, or the word itself.  Null words are left out.
    """
    words = saved(counts.where("word IS NOT NULL").select("word", "n", reduced_code("word").alias("code")), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = saved(near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best")), "near")
    usual = F.expr(f"-best.less >= {times} * n")
    found = saved(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, -F.col("best.less")).alias("form_n")), "forms")
    roots, more = found.where("form IS NOT NULL").selectExpr("word", "form AS root", "true AS moved"), True
    while more:  # Every round doubles the steps that are taken, and a word's frequency bounds them.
        roots = saved(roots, "roots")
        more = not roots.where("moved").isEmpty()
        if more:
            further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
            roots = roots.join(further, "root", "left").selectExpr(
                "word", "coalesce(next, root) AS root", "next IS NOT NULL AS moved")
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
