"""Removal of long passages that occur more than once, byte by byte.

Every window of ``length`` bytes has an anchor: the short substring in it with the smallest hash.  Equal
windows have equal anchors, so windows are compared only within the group of their anchor.  Neighbouring
windows with the same anchor travel together as one stretch of text.  Stretches whose text is the same
need no further look; the texts of the others are sorted by suffix, and windows whose suffixes lie side
by side with a common prefix of at least ``length`` bytes are repeated.

A phrase that very many documents use in different surroundings can make one anchor group too large for a
task.  Such crowded groups are dealt out by window instead, so that any number of tasks shares them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.corpus import read_documents, saved
from cohortlab.llm.presence import may_hold, presence

PASSAGE_BYTES = 200
ANCHOR_BYTES = 32
BLOCK_BYTES = 1 << 18
SORT_BYTES = 1 << 19
CROWDED_TEXTS = 4096
SEPARATOR = b"\xff"
STRETCHES = "anchor long, content long, place long, doc_id long, start int, windows int"


def _words(data: bytes) -> np.ndarray:
    """The eight bytes from each position on, as a little-endian number."""
    n, padded = len(data), data + bytes(8)
    words = np.empty(n, "<u8")
    for shift in range(min(8, n)):
        words[shift::8] = np.frombuffer(padded, "<u8", (n - shift + 7) // 8, shift)
    return words


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = a * np.uint64(0x9E3779B97F4A7C15) + b
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(32)
    return out


def stretches(data: bytes, starts: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Cut the windows of the parts data[start:end] into stretches with one anchor.

    Returns part, first window and number of windows of each stretch, and the hash of its anchor.
    """
    long = np.flatnonzero(ends - starts >= length)
    if not len(long):
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)
    hashes = _words(data)
    for step in (8, 16):
        hashes = _mix(hashes[:-step], hashes[step:])
    ranked = hashes & ~np.uint64(0xFFFFFF) | np.arange(len(hashes), dtype=np.uint64)
    span, width = length - ANCHOR_BYTES + 1, 1
    least = ranked
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[:width - span], least[span - width:])
    opens, closes = starts[long], ends[long] - length + 1
    cuts = np.unique(np.concatenate([np.flatnonzero(least[1:] != least[:-1]) + 1, opens, closes]))
    part = np.searchsorted(opens, cuts, "right") - 1
    inside = (part >= 0) & (cuts < closes[part])
    first, windows = cuts[inside], np.diff(np.r_[cuts, cuts[-1]])[inside]
    anchor = hashes[(least[first] & np.uint64(0xFFFFFF)).astype(np.int64)]
    return long[part[inside]], first, windows, anchor


def _blocks(batch: pa.RecordBatch, length: int) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """Texts of a batch in blocks of bounded size: document ids, offsets in the document, and bytes.

    Long texts are cut so that each window lies in exactly one part.
    """
    ids, offsets, parts, size = [], [], [], 0
    texts = batch.column(1)
    for row, doc_id in enumerate(batch.column(0).to_pylist()):
        data = texts[row].as_py() or b""
        for at in range(0, max(1, len(data) - length + 1), BLOCK_BYTES):
            ids.append(doc_id)
            offsets.append(at)
            parts.append(data[at:at + BLOCK_BYTES + length - 1])
            size += len(parts[-1])
            if size >= BLOCK_BYTES:
                yield ids, offsets, parts
                ids, offsets, parts, size = [], [], [], 0
    if parts:
        yield ids, offsets, parts


def _first_of_equals(places: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """For each place, the first one of its run of equal keys."""
    opens = np.ones(len(places), bool)
    opens[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return places[np.maximum.accumulate(np.where(opens, np.arange(len(places)), 0))]


def _order_in_groups(group: np.ndarray, key: np.ndarray) -> np.ndarray:
    """The order by group, then by key: two plain sorts of numbers take a third of the time of a stable one by both."""
    by_key, bits = np.argsort(key), len(key).bit_length()
    code = group[by_key] << bits | np.arange(len(key))
    code.sort()
    return by_key[code & (1 << bits) - 1]


def _shared(words: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Whether the suffix at each place shares its first depth bytes with the one before it in order.

    words has the eight bytes from each place on, the first one highest.  Neighbouring suffixes mostly follow
    neighbours, so the bytes of a whole run of places are compared once.
    """
    n = len(order)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    ends_alike = words[depth - 8:depth - 8 + n] == words[before + depth - 8]
    ends_alike[order[0]] = False
    opens = ends_alike.copy()
    opens[1:] &= ~(ends_alike[:-1] & (before[1:] == before[:-1] + 1))
    runs = np.flatnonzero(opens)
    # Of each run, the first place after the last byte that differs.
    start, left = runs.copy(), np.arange(len(runs))
    for at in range(depth - 16, -8, -8):
        at = max(at, 0)
        place = runs[left] + at
        differ = words[place] ^ words[before[runs[left]] + at]
        found = np.flatnonzero(differ)
        low = differ[found] & (~differ[found] + np.uint64(1))
        start[left[found]] = place[found] + 8 - np.bitwise_count(low - np.uint64(1)) // 8
        left = left[differ == 0]
    run = np.cumsum(opens) - 1
    return ends_alike & (np.arange(n) >= np.r_[start, n][run])


def suffix_order(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order of their first depth bytes, and which of them share those bytes with the one before.

    Only suffixes smaller than their successor are sorted directly.  The others follow from one scan over
    the buckets of first bytes: each suffix met puts the one that starts a byte earlier in its place.
    """
    n = len(text)
    words = _words(text.tobytes()).byteswap()
    words = np.concatenate([words, np.zeros(depth + 8, np.uint64)])
    changes = text[1:] != text[:-1]
    turns, next_turn = np.flatnonzero(changes), np.r_[0, np.cumsum(changes)]
    smaller = np.r_[text[turns] < text[turns + 1], False][next_turn]

    chosen = np.flatnonzero(smaller)
    chosen = chosen[np.argsort(words[chosen])]
    place, suffix = np.arange(len(chosen)), chosen.copy()
    group = _first_of_equals(place, words[chosen])
    for done in range(8, depth, 8):
        same = group[1:] == group[:-1]
        tied = np.r_[same, False] | np.r_[False, same] if len(group) > 1 else np.zeros(len(group), bool)
        if not tied.all():
            place, suffix, group = place[tied], suffix[tied], group[tied]
        if not len(place):
            break
        key = words[suffix + done]
        splits = np.zeros(len(chosen), bool)
        splits[group[1:][(group[1:] == group[:-1]) & (key[1:] != key[:-1])]] = True
        moved = np.flatnonzero(splits[group])
        if len(moved):
            at, parts, key = place[moved], group[moved], key[moved]
            order = _order_in_groups(parts, key)
            chosen[at] = suffix[moved] = suffix[moved[order]]
            group[moved] = _first_of_equals(at, parts, key[order])

    heads = np.bincount(text, minlength=256)
    direct = np.bincount(text[chosen], minlength=256)
    head = np.cumsum(heads) - heads
    tail = head + heads - direct
    order = np.empty(n, np.int64)
    free = head.copy()
    first_direct = np.cumsum(direct) - direct

    def induce(found: np.ndarray) -> None:
        before = found[found > 0] - 1
        before = before[~smaller[before]]
        if len(before):
            byte = text[before]
            by_byte = np.argsort(byte, kind="stable")
            counts = np.bincount(byte, minlength=256)
            place = np.arange(len(before)) - np.repeat(np.cumsum(counts) - counts, counts)
            order[free[byte[by_byte]] + place] = before[by_byte]
            free[:] += counts

    induce(np.array([n]))
    for byte in np.flatnonzero(heads):
        done = head[byte]
        while done < free[byte]:
            wave = order[done:free[byte]].copy()
            done = free[byte]
            induce(wave)
        order[tail[byte]:tail[byte] + direct[byte]] = chosen[first_direct[byte]:first_direct[byte] + direct[byte]]
        induce(order[tail[byte]:tail[byte] + direct[byte]])

    common = np.zeros(n, bool)
    common[1:] = _shared(words, order, depth)[order[1:]]
    return order, common


def repeated_windows(pieces: list[bytes], windows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs (piece, first, end) of windows that occur elsewhere in the pieces; piece i has windows[i] windows."""
    text = np.frombuffer(SEPARATOR.join(pieces) + SEPARATOR, np.uint8)
    order, common = suffix_order(text, length)
    repeated = np.zeros(len(text) + 1, np.int8)
    repeated[order[common]] = 1
    repeated[order[np.flatnonzero(common) - 1]] = 1
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) + 1
    starts = np.cumsum(sizes) - sizes
    own = np.zeros(len(text) + 1, np.int8)
    np.add.at(own, starts, 1)
    np.add.at(own, starts + windows, -1)
    repeated &= np.cumsum(own, dtype=np.int8)
    change = np.flatnonzero(np.diff(np.r_[0, repeated]))
    first, end = change[::2], change[1::2]
    piece = np.searchsorted(starts, first, "right") - 1
    return piece, first - starts[piece], end - starts[piece]


def _compare(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Sort the texts of whole anchor groups, several groups at a time; yields spans of documents."""
    held: list[tuple[int, int, int, int, int, bytes]] = []
    size, last = 0, None

    def flush() -> pa.RecordBatch:
        _, _, doc_id, start, windows, pieces = zip(*held)
        piece, first, end = repeated_windows(list(pieces), np.array(windows), length)
        return _spans(np.array(doc_id)[piece], np.array(start)[piece], first, end, length)

    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if row[:2] == last:
                continue  # a copy of the text before
            if size >= SORT_BYTES and row[0] != held[-1][0]:
                yield flush()
                held, size = [], 0
            held.append(row)
            size += len(row[-1])
            last = row[:2]
    if held:
        yield flush()


def _spans(doc_id: np.ndarray, start: np.ndarray, first: np.ndarray, end: np.ndarray, length: int) -> pa.RecordBatch:
    """The bytes that the windows from first to end cover; start is where their stretch begins in the document."""
    return pa.RecordBatch.from_arrays([pa.array(doc_id), pa.array((start + first).astype(np.int32)),
                                       pa.array((start + end + length - 1).astype(np.int32))], ["doc_id", "first", "end"])


def _repeated_in_crowds(pieces: DataFrame, length: int) -> DataFrame:
    """What _compare finds, by counting windows instead of sorting the texts of an anchor in one task."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                _, _, doc_id, start, count, piece = (column.to_pylist() for column in batch.slice(at, 1024).columns)
                firsts = np.concatenate([np.arange(s, s + n, dtype=np.int32) for s, n in zip(start, count)])
                digests = [xxhash.xxh3_128_digest(text[i:i + length]) for text, n in zip(piece, count) for i in range(n)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(doc_id, count)), pa.array(firsts), pa.array(digests, pa.binary())], ["doc_id", "first", "digest"])

    dealt = saved(pieces.dropDuplicates(["anchor", "content"]).mapInArrow(windows, "doc_id long, first int, digest binary"), "windows")
    repeated = dealt.groupBy("digest").agg(F.count("*").alias("places")).where("places > 1")
    return dealt.join(repeated, "digest", "left_semi").selectExpr("doc_id", "first", f"first + {length} AS end")


def repeated_spans(docs: DataFrame, length: int = PASSAGE_BYTES, crowded_texts: int = CROWDED_TEXTS) -> DataFrame:
    """(doc_id, spans): byte spans of each document that are covered by passages occurring elsewhere too.

    A passage is any string of length bytes that also starts at another place of the corpus, the same
    document included.  Spans may overlap; documents without any are left out.  An anchor with more than
    crowded_texts different texts is compared by window; the result is the same.
    """
    texts = docs.where(f"doc_id IS NOT NULL AND octet_length(text) >= {length}").select("doc_id", F.col("text").cast("binary"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, np.ndarray, list[pa.Array]]]:
        """Blocks of text, where in them their stretches start, and anchor, place (a code of doc_id and start), doc_id,
        start and windows of each."""
        for batch in batches:
            for ids, offsets, parts in _blocks(batch, length):
                ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))
                starts, data = np.r_[0, ends[:-1]], b"".join(parts)
                part, first, windows, anchor = stretches(data, starts, ends, length)
                doc_id, start = np.array(ids, np.int64)[part], first - starts[part] + np.array(offsets)[part]
                place = _mix(doc_id.view(np.uint64), start.astype(np.uint64))
                yield data, first, [pa.array(anchor.view(np.int64)), pa.array(place.view(np.int64)), pa.array(doc_id),
                                    pa.array(start.astype(np.int32)), pa.array(windows.astype(np.int32))]

    def stretch_texts(data: bytes, first: np.ndarray, windows: pa.Array) -> list[bytes]:
        return [data[a:a + n + length - 1] for a, n in zip(first.tolist(), windows.to_pylist())]

    def contents_of(found: list[bytes]) -> pa.Array:
        return pa.array(np.array([xxhash.xxh3_64_intdigest(x) for x in found], np.uint64).view(np.int64))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, columns in cut(batches):
            yield pa.RecordBatch.from_arrays(columns[:1], ["anchor"])

    def shared_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data, first, columns in cut(batches):
            kept = np.flatnonzero(may_hold(shared, columns[0].to_numpy().view(np.uint64)))
            anchor, *rest = (c.take(pa.array(kept)) for c in columns)
            yield pa.RecordBatch.from_arrays([anchor, contents_of(stretch_texts(data, first[kept], rest[-1])), *rest],
                                             ["anchor", "content", "place", "doc_id", "start", "windows"])

    def pieces(chosen: DataFrame) -> DataFrame:
        """The texts of the chosen stretches.  There may be some more; those are copies or harmless."""
        places = presence(chosen.select("place"))

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for data, first, columns in cut(batches):
                kept = np.flatnonzero(may_hold(places, columns[1].to_numpy().view(np.uint64)))
                anchor, _, doc_id, start, windows = (c.take(pa.array(kept)) for c in columns)
                found = stretch_texts(data, first[kept], windows)
                yield pa.RecordBatch.from_arrays([anchor, contents_of(found), doc_id, start, windows, pa.array(found, pa.binary())],
                                                 ["anchor", "content", "doc_id", "start", "windows", "piece"])

        return texts.mapInArrow(read, "anchor long, content long, doc_id long, start int, windows int, piece binary")

    # Texts are read anew for each step, which takes less than to write and shuffle what most stretches do not need.
    shared = presence(texts.mapInArrow(anchors, "anchor long").groupBy("anchor").count().where("count > 1").select("anchor"))
    found = saved(texts.mapInArrow(shared_stretches, STRETCHES), "stretches")
    contents = saved(found.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min("place").alias("place")), "contents")
    groups = contents.groupBy("anchor").agg(F.count("*").alias("texts")).where("texts > 1")
    mixed = saved(contents.join(groups, "anchor").select("anchor", "place", "texts"), "mixed")

    copied = found.join(contents.where("copies > 1").select("anchor", "content"), ["anchor", "content"], "left_semi")
    spans = copied.selectExpr("doc_id", "start AS first", f"start + windows + {length - 1} AS end")
    compared = pieces(mixed.where(f"texts <= {crowded_texts}")).repartition("anchor").sortWithinPartitions("anchor", "content")
    spans = spans.union(compared.mapInArrow(lambda batches: _compare(batches, length), "doc_id long, first int, end int"))
    crowds = mixed.where(f"texts > {crowded_texts}")
    if not crowds.isEmpty():
        spans = spans.union(_repeated_in_crowds(pieces(crowds), length))
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("first", "end")).alias("spans"))


def without_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """(row, cut) for each row of docs: the row itself, and what is left of its text.

    cut holds kept (the remaining bytes), n_removed and n_spans (maximal removed runs).
    """

    @F.arrow_udf("struct<kept: binary, n_removed: long, n_spans: long>")
    def cut(text: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for data, removed in zip(text, found):
            data, kept, at, runs = data.as_py() or b"", [], 0, 0
            for first, end in sorted((s["first"], s["end"]) for s in removed.as_py() or ()):
                if first > at or not runs:
                    kept.append(data[at:first])
                    runs += 1
                at = max(at, end)
            kept = b"".join([*kept, data[at:]])
            out.append((kept, len(data) - len(kept), runs))
        kept, removed, runs = zip(*out) if out else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
                                          ["kept", "n_removed", "n_spans"])

    # Documents without spans need not be shuffled.
    spans = saved(spans, "spans")
    touched = presence(spans.select("doc_id"))

    @F.arrow_udf("boolean")
    def may_have_spans(doc_id: pa.Array) -> pa.Array:
        return pa.array(may_hold(touched, doc_id.fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64)))

    rows = docs.select(F.struct("*").alias("row")).withColumn("touched", may_have_spans(F.col("row.doc_id").cast("long")))
    joined = rows.where("touched").join(spans, F.col("row.doc_id") == F.col("doc_id"), "left")
    whole = F.struct(F.coalesce(F.col("row.text").cast("binary"), F.lit(b"")).alias("kept"),
                     F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"))
    return joined.select("row", cut(F.col("row.text").cast("binary"), "spans").alias("cut")).union(
        rows.where("NOT touched").select("row", whole.alias("cut")))


def removed_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the removal of repeated passages takes from each document, and a digest of what it leaves."""
    docs = read_documents(spark, base_dir).select("doc_id", "text")
    return without_spans(docs, repeated_spans(docs)).select(
        "row.doc_id", F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long").alias("n_bytes"),
        "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))


def whole_characters(data: str) -> Column:
    """The text of UTF-8 bytes without characters that lack some of theirs."""

    @F.arrow_udf("string")
    def text(column: pa.Array) -> pa.Array:
        return pa.array((None if x is None else x.decode("utf-8", "ignore") for x in column.to_pylist()), pa.string())

    return text(data)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents without repeated passages; a character that a cut divides goes with the passage."""
    text = F.when(F.col("cut.n_removed") > 0, whole_characters("cut.kept")).otherwise(F.col("row.text"))
    return without_spans(docs, repeated_spans(docs)).select(
        *(text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))
