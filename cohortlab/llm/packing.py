"""Packing of token sequences: few sequences of a fixed length, each document cut as little as possible.

The lengths of all pieces are counted.  A linear program over configurations (sets of lengths that
fit in one sequence) is solved over that histogram with multiplicative weights: each round prices the
lengths, finds the most valuable configurations by a knapsack recursion, and lowers the prices of the
lengths they cover.  Whole numbers of each configuration are kept, and what is left is placed by best
fit.  The plan's size depends on the sequence length alone, not on the corpus.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.llm.bpe import WORD, automaton, default_vocabulary, pack_ids, read_vocabulary
from cohortlab.llm.corpus import read_documents, saved, texts

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
ROUNDS = 150
RATE = 0.5
PIECE_SCHEMA = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                          ("length", pa.int64()), ("ids", pa.binary())])


@cache
def encoder(vocabulary: str) -> tuple[tiktoken.Encoding, dict[str, int]]:
    """A fast encoder of the same vocabulary; its ids follow the order of the merges."""
    labels, _, special = read_vocabulary(vocabulary)
    return tiktoken.Encoding("corpus", pat_str=WORD.pattern, mergeable_ranks={label: i for i, label in labels.items()},
                             special_tokens=special), special


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token ids of each document and a closing id, cut from the end into pieces of at most capacity ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, special = encoder(vocabulary)
        every = set(special)
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
                try:
                    ids = encoding.encode(text, allowed_special=every)
                except ValueError:  # its pattern gives up on blanks of very many characters
                    ids = np.frombuffer(automaton(vocabulary).encode(text), "<u4").tolist()
                ids.append(END_OF_TEXT)
                start, stop = 0, (len(ids) - 1) % capacity + 1
                for piece in range(-(-len(ids) // capacity)):
                    rows.append((doc_id, piece, start, stop - start, pack_ids(ids[start:stop])))
                    start, stop = stop, stop + capacity
                held += len(ids)
                if held > 2_000_000:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), PIECE_SCHEMA.types)), schema=PIECE_SCHEMA)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), PIECE_SCHEMA.types)), schema=PIECE_SCHEMA)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


def _knapsack(lengths: np.ndarray, values: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each room the greatest value that fits, and the last length taken (-1: none)."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.searchsorted(lengths, room, "right")
        best[room], last[room] = best[room - 1], -2
        if fits:
            gains = best[room - lengths[:fits]] + values[:fits]
            top = int(gains.argmax())
            if gains[top] > best[room]:
                best[room], last[room] = gains[top], top
    return best, last


def configurations(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> dict[tuple[int, ...], float]:
    """Fractional uses of configurations (indexes of lengths) that nearly solve the covering program."""
    uses: dict[tuple[int, ...], float] = defaultdict(float)
    weights = counts * lengths / capacity
    for _ in range(ROUNDS):
        values = weights / counts
        best, last = _knapsack(lengths, values, capacity)
        covered = np.zeros(len(lengths))
        worth = values + best[capacity - lengths]
        for first in np.flatnonzero(worth >= 0.9 * best[capacity]):
            taken, room = [int(first)], capacity - lengths[first]
            while last[room] != -1:
                if last[room] == -2:
                    room -= 1
                    continue
                taken.append(int(last[room]))
                room -= lengths[last[room]]
            config = tuple(sorted(taken))
            amount = counts[first] / config.count(int(first))
            uses[config] += amount
            np.add.at(covered, taken, amount)
        share = covered / counts
        weights *= np.exp(-RATE * share / max(share.max(), 1e-9))
    return uses


class SequencePlan:
    """Which places the first, second, ... piece of each length takes.

    Sequences with the same content form one group, so the plan does not grow with the corpus.
    """

    def __init__(self, histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS):
        self.capacity = capacity
        self.groups: list[tuple[tuple[int, ...], int]] = []
        left = {n: c for n, c in sorted(histogram.items()) if c}
        if left:
            lengths, counts = np.array(list(left)), np.array(list(left.values()))
            uses = configurations(lengths, counts, capacity)
            scale = (lengths * counts).sum() / sum(x * lengths[list(c)].sum() for c, x in uses.items())
            for config, amount in sorted(uses.items(), key=lambda x: (lengths[list(x[0])].sum(), x[1]), reverse=True):
                content = tuple(lengths[list(config)].tolist())
                times = min(int(amount * scale), *(left[n] // content.count(n) for n in content))
                if times:
                    self.groups.append((content, times))
                    for n in content:
                        left[n] -= times
        self._best_fit(left)
        self._lay_out()

    def _best_fit(self, left: dict[int, int]) -> None:
        """Place the rest, longest first, where the least room stays."""
        rooms: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
        for content, times in self.groups:
            rooms[self.capacity - sum(content)].append((content, times))
        for length in sorted(left, reverse=True):
            count = left[length]
            while count:
                room = min((r for r, found in rooms.items() if r >= length and found), default=None)
                if room is None:
                    each = min(self.capacity // length, count)
                    content, times = (), count // each
                    fill = each
                else:
                    content, times = rooms[room].pop()
                    fill = min(room // length, count)
                    used = min(times, count // fill)
                    if used < times:
                        rooms[room].append((content, times - used))
                    times = used
                content = (*content, *[length] * fill)
                rooms[self.capacity - sum(content)].append((content, times))
                count -= fill * times
        self.groups = [group for found in rooms.values() for group in found]

    def _lay_out(self) -> None:
        places: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        self.sequences = 0
        for content, times in self.groups:
            offset = 0
            for length in content:
                places[length].append((times, self.sequences, offset))
                offset += length
            self.sequences += times
        keys, first, sequence, offsets = [], [], [], []
        for length in sorted(places):
            rank = 0
            for times, base, offset in places[length]:
                keys.append(length)
                first.append(rank)
                sequence.append(base - rank)
                offsets.append(offset)
                rank += times
        self.keys = np.array(keys, np.int64) << 48 | np.array(first, np.int64)
        self.sequence, self.offsets = np.array(sequence, np.int64), np.array(offsets, np.int64)

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.keys, length << 48 | rank, "right") - 1
        return self.sequence[at] + rank, self.offsets[at]


def pack(pieces: DataFrame, key: list[str], capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to pieces of 1 to capacity tokens (column length); key orders the pieces.

    Pieces are numbered within their length over many buckets, so one frequent length does not fill one task.
    """
    spark = pieces.sparkSession
    histogram = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = SequencePlan(histogram, capacity)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64(*key), F.lit(buckets)))
    before = dealt.groupBy("length", "bucket").count().select(
        "length", "bucket", (F.sum("count").over(Window.partitionBy("length").orderBy("bucket")) - F.col("count")).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "bucket").orderBy(*key)) - 1
    ranked = dealt.withColumn("within", within).join(before, ["length", "bucket"])

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        found = plan.place(length.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False))
        return pa.StructArray.from_arrays(list(map(pa.array, found)), ["sequence_id", "offset"])

    placed = ranked.withColumn("place", place("length", F.col("before") + F.col("within")))
    return placed.select(*pieces.columns, "place.sequence_id", "place.offset")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    packed = pack_documents(spark, read_documents(spark, base_dir), base_dir)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def pack_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of the given documents and their places in the training sequences; a null text is one closing id.

    The ids of a piece are little-endian unsigned 32-bit integers; a sequence is its pieces in order of offset.
    """
    # Half the bytes of an id are zero: zstd saves far more of them than the usual codec.
    return pack(saved(token_pieces(docs, default_vocabulary()), "pieces", "zstd"), ["doc_id", "piece"])
