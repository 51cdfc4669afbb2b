"""Near-duplicate detection with SimHash fingerprints and a Gray-order hierarchical index.

Fingerprints that differ in few bits agree in at least one of a few bit blocks.  Each fingerprint
is sent to the groups of its blocks.  In a group the fingerprints lie in Gray order, where
neighbours share most bits.  Runs of neighbours form nodes, runs of nodes form upper nodes, and the
bits that all members of a node share are kept once, at the uppermost node that has them.  A search
adds up differing bits on its way down and leaves a node, with all below it, once there are too many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.components import connected_components
from cohortlab.llm.corpus import read_documents, saved, texts

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
FANOUT = 8
PAIRS_AT_ONCE = 2_000_000
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
BYTE_SLOTS = 256 * np.arange(8)


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bit i is set if it is set in over half of the shingles' XXH64 hashes; 0 for a text without words."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    k = min(shingle_words, len(words))
    starts = [0, *(ends[:len(words) - k] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[k - 1:].tolist())], "<u8")
    slots = hashes.view(np.uint8).reshape(-1, 8) + BYTE_SLOTS
    counts = np.bincount(slots.ravel(), minlength=2048).reshape(8, 256) @ BYTE_BITS
    return int.from_bytes(np.packbits(2 * counts > len(hashes), axis=1, bitorder="little").tobytes(), "little")


def fingerprints(text: str | Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text as a signed 64-bit integer."""

    @F.arrow_udf("long")
    def simhash(column: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(t, shingle_words) for t in texts(column)), np.uint64, len(column))
        return pa.array(found.view(np.int64))

    return simhash(text)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the order in which successive codes differ by one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _blocks(max_bits: int) -> list[tuple[int, ...]]:
    """Masks of which two codes share at least one when they differ in at most max_bits bits.

    One of max_bits + 1 blocks must agree; the other bits are cut again in the same way.
    """
    parts = max_bits + 1
    bits = np.arange(64)
    masks = []
    for block in np.array_split(bits, parts):
        for inner in np.array_split(np.setdiff1d(bits, block), parts):
            masks.append(sum(1 << int(b) for b in (*block, *inner)))
    return masks


class GrayIndex:
    """Hierarchical index over codes that are sorted by group and, within a group, by Gray rank."""

    def __init__(self, groups: np.ndarray, codes: np.ndarray):
        self.codes = codes
        self.levels = []
        first = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
        owner = np.cumsum(np.r_[False, groups[1:] != groups[:-1]])
        ones, zeros = codes, ~codes
        members = np.arange(len(codes))
        while True:
            self.levels.append([ones, ones | zeros, members])
            if len(ones) == len(first):
                break
            place = np.arange(len(owner)) - np.searchsorted(owner, owner)
            members = np.flatnonzero(place % FANOUT == 0)
            ones, zeros = np.bitwise_and.reduceat(ones, members), np.bitwise_and.reduceat(zeros, members)
            owner = owner[members]
        self.top = owner if len(self.levels) == 1 else np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(codes)]))
        self.sizes = np.diff(np.r_[first, len(codes)])[self.top]

    def near(self, queries: np.ndarray, max_bits: int, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, earlier code of its group) within max_bits, but for pairs whose parts are already one."""
        nodes, seen = self.top[queries], np.zeros(len(queries), np.uint64)
        above = np.zeros(len(queries), np.uint64)
        for depth in range(len(self.levels) - 1, -1, -1):
            ones, shared, _ = self.levels[depth]
            seen = seen + np.bitwise_count((self.codes[queries] ^ ones[nodes]) & shared[nodes] & ~above)
            low, high = self._parts(parts)[depth]
            keep = (seen <= max_bits) & ((low[nodes] != high[nodes]) | (low[nodes] != parts[queries]))
            queries, nodes, seen = queries[keep], nodes[keep], seen[keep]
            if not depth:
                keep = nodes < queries
                return queries[keep], nodes[keep]
            above = shared[nodes]
            first = self.levels[depth][2]
            last = np.r_[first[1:], len(self.levels[depth - 1][0])]
            count = (last - first)[nodes]
            offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            queries, seen, above = (np.repeat(x, count) for x in (queries, seen, above))
            nodes = np.repeat(first[nodes], count) + offset
        raise AssertionError

    def _parts(self, parts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Smallest and largest part under each node, per level."""
        if getattr(self, "_of", None) is not parts:
            self._of, self._ranges = parts, [(parts, parts)]
            for _, _, members in self.levels[1:]:
                low, high = self._ranges[-1]
                self._ranges.append((np.minimum.reduceat(low, members), np.maximum.reduceat(high, members)))
        return self._ranges


def _unite(parts: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the parts of linked codes; a part is named by its first code."""
    parts = parts.copy()
    while True:
        x, y = parts[a], parts[b]
        apart = x != y
        if not apart.any():
            return parts
        a, b = a[apart], b[apart]
        np.minimum.at(parts, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (parts != (up := parts[parts])).any():
            parts = up


def spanning_links(groups: np.ndarray, codes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all codes of a group that are connected by steps of at most max_bits bits."""
    order = np.lexsort((gray_rank(codes), groups))
    groups, codes = groups[order], codes[order]
    index = GrayIndex(groups, codes)
    parts = np.arange(len(codes))
    beside = np.flatnonzero((groups[1:] == groups[:-1]) & (np.bitwise_count(codes[1:] ^ codes[:-1]) <= max_bits))
    parts = _unite(parts, beside, beside + 1)
    queries = np.flatnonzero(index.sizes > 1)
    work = np.cumsum(index.sizes[queries])
    for block in np.split(queries, np.flatnonzero(np.diff(work // PAIRS_AT_ONCE)) + 1):
        if len(block):
            a, b = index.near(block, max_bits, parts)
            if len(a):
                parts = _unite(parts, a, b)
    linked = np.flatnonzero(parts != np.arange(len(parts)))
    return codes[linked], codes[parts[linked]]


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Join sorted batches so that no group is cut."""
    kept: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        groups, codes = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        if not len(groups):
            continue
        cut = int(np.searchsorted(groups, groups[-1]))
        if kept and (cut or kept[-1][0][-1] != groups[-1]):
            kept.append((groups[:cut], codes[:cut]))
            yield tuple(map(np.concatenate, zip(*kept)))
            kept = []
        elif cut:
            yield groups[:cut], codes[:cut]
        kept.append((groups[cut:], codes[cut:]))
    if kept:
        yield tuple(map(np.concatenate, zip(*kept)))


def near_links(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between distinct codes (column ``code``) that connect all codes within max_bits bits."""
    masks = _blocks(max_bits)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    routed = codes.select("code", F.posexplode(F.array(*(F.col("code").bitwiseAND(F.lit(m)) for m in signed))))
    routed = routed.select(F.xxhash64("pos", "col").alias("block"), "code")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups, found in _whole_groups(batches):
            a, b = spanning_links(groups, found.astype(np.int64).view(np.uint64), max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (a, b)], ["a", "b"])

    return (routed.repartition("block").sortWithinPartitions("block")
            .mapInArrow(search, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of docs: doc_id, code (its fingerprint) and component_id.

    Documents are linked when their fingerprints differ in at most max_bits bits; component_id is the
    smallest doc_id that can be reached by links.  Texts without words have fingerprint 0 and are
    linked like any other.  Rows without a doc_id never name a component.
    """
    marked = saved(docs.select("doc_id", fingerprints("text", shingle_words).alias("code")), "fingerprints")
    codes = saved(marked.groupBy("code").agg(F.min("doc_id").alias("first_id")), "codes")
    roots = connected_components(near_links(codes, max_bits))
    rooted = codes.join(roots, codes.code == roots.node, "left").select(
        "code", "first_id", F.coalesce("root", "code").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(rooted.join(lowest, "root").select("code", "component_id"), "code").select(
        "doc_id", "code", "component_id")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents, with each fingerprint as 16 hexadecimal digits."""
    found = near_duplicates(read_documents(spark, base_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest doc_id stays."""
    dropped = near_duplicates(docs).where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
