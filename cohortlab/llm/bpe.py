"""Byte-pair encoding and decoding with a tokenization automaton.

The merges of a vocabulary are compiled, one by one, into a deterministic automaton whose arcs
are tokens and whose only accepting path for a word is the word's encoding.  Merge ``u + v -> w``
changes the automaton by a small gadget: ``v`` may no longer follow ``u``; the state after ``w``
is a copy of the state after ``v``; and an arc ``w`` starts wherever an arc ``u`` starts.  Copies
are kept as a link to the copied state or arc and the step of the copy, so the automaton takes
memory in proportion to the vocabulary.
"""

from __future__ import annotations

import json
import os
import struct

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.corpus import read_documents, texts

WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: White space before a space: only there can the split at single spaces differ from the split of the whole text.
SPACED = regex.compile(r"\s\s| \Z")
CACHE_WORDS = 250_000
HEAD = 5
VOCABULARY = "byte_bpe_50k.json"


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabulary files."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    moved = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(moved)}


def pack_ids(tokens: list[int]) -> bytes:
    return struct.pack(f"<{len(tokens)}I", *tokens)


def read_vocabulary(path: str) -> tuple[dict[int, bytes], list[tuple[bytes, bytes]], dict[str, int]]:
    """Ordinary tokens by id, merges in order, and special tokens of a vocabulary file."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    alphabet = byte_alphabet()
    to_bytes = lambda token: bytes(alphabet[c] for c in token)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    labels = {i: to_bytes(t) for t, i in spec["model"]["vocab"].items() if t not in special}
    merges = [tuple(map(to_bytes, m.split(" ") if isinstance(m, str) else m)) for m in spec["model"]["merges"]]
    return labels, merges, special


class TokenAutomaton:
    """Encodes texts to token ids (little-endian unsigned 32-bit) and decodes them again."""

    def __init__(self, labels: dict[int, bytes], merges: list[tuple[bytes, bytes]], special: dict[str, int]):
        self.special = special
        self.labels = [labels.get(i, b"") for i in range(max(labels, default=-1) + 1)]
        self.arcs = {label: i for i, label in labels.items() if i not in special.values()}
        self.reach: dict[bytes, int] = {}
        for label in self.arcs:
            self.reach[label[:HEAD]] = max(self.reach.get(label[:HEAD], HEAD), len(label))
        self.closed: dict[tuple[int, int], int] = {}
        self.state_of: dict[int, tuple[int, int]] = {}
        self.arc_of: dict[int, tuple[int, int]] = {}
        for step, (u, v) in enumerate(merges):
            self.merge(step, self.arcs[u], self.arcs[v], self.arcs[u + v])
        self.steps = len(merges)
        self.follows: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    @classmethod
    def from_file(cls, path: str) -> TokenAutomaton:
        labels, merges, special = read_vocabulary(path)
        return cls(labels | {i: t.encode() for t, i in special.items()}, merges, special)

    def merge(self, step: int, u: int, v: int, w: int) -> None:
        """The merge gadget; see the module's description."""
        self.closed[u, v] = step
        self.state_of[w] = v, step
        self.arc_of[w] = u, step

    def may_follow(self, before: int, token: int) -> bool:
        """Whether the state after one token has an arc for the next."""
        arcs, until = [], self.steps
        while True:
            arcs.append((token, until))
            if token not in self.arc_of:
                break
            token, until = self.arc_of[token]
        until = self.steps
        while True:
            for arc, arc_until in arcs:
                step = self.closed.get((before, arc))
                if step is not None and step < until and step <= arc_until:
                    return False
            if before not in self.state_of:
                return True
            before, until = self.state_of[before]

    def path(self, word: bytes) -> list[int]:
        """The accepting path of a word: longest arcs are tried first, and a position left without success is not tried again."""
        whole = self.arcs.get(word)
        if whole is not None:
            return [whole]
        arcs, reach, follows, end = self.arcs.get, self.reach.get, self.follows, len(word)
        tokens: list[int] = []
        dead: set[int] = set()
        before, at, stop = -1, 0, reach(word[:HEAD], HEAD)
        while at < end:
            if stop > end:
                stop = end
            while stop > at:
                token = arcs(word[at:stop])
                if token is not None and not (dead and stop in dead):
                    pair = before << 32 | token
                    if pair not in follows:
                        follows[pair] = before < 0 or self.may_follow(before, token)
                    if follows[pair]:
                        tokens.append(token)
                        before, at = token, stop
                        stop += reach(word[at:at + HEAD], HEAD)
                        break
                stop -= 1
            else:
                if not tokens:
                    raise ValueError(f"no path for {word!r}")
                dead.add(at)
                stop = at - 1
                at -= len(self.labels[tokens.pop()])
                before = tokens[-1] if tokens else -1
        return tokens

    def _word(self, word: str) -> bytes:
        ids = self.words.get(word)
        if ids is None:
            if len(self.words) >= CACHE_WORDS:
                self.words.clear()
            ids = self.words[word] = pack_ids(self.path(word.encode()))
        return ids

    def _piece(self, piece: str) -> bytes:
        """What follows a single space, up to the next one: most often one word."""
        ids = self.pieces.get(piece)
        if ids is None:
            if len(self.pieces) >= CACHE_WORDS:
                self.pieces.clear()
            if piece.isalpha():
                ids = self._word(" " + piece)
            elif piece[:-1].isalpha() and piece[-1] in ".,":
                ids = self._word(" " + piece[:-1]) + self._word(piece[-1])
            else:
                ids = b"".join(map(self._word, WORD.findall(" " + piece)))
            self.pieces[piece] = ids
        return ids

    def _plain(self, text: str) -> bytes:
        """Ids of a text without special tokens.  Words between single spaces are looked up as a whole."""
        if SPACED.search(text):
            return b"".join(map(self._word, WORD.findall(text)))
        first, *rest = text.split(" ")
        known, piece_ids = self.pieces.get, self._piece
        out = [known(piece) or piece_ids(piece) for piece in rest]
        return b"".join([*map(self._word, WORD.findall(first)), *out])

    def encode(self, text: str) -> bytes:
        parts = [text]
        for content, token in self.special.items():
            mark = pack_ids([token])
            parts = [x for part in parts for x in
                     ([part] if isinstance(part, bytes) or content not in part else _between(part.split(content), mark))]
        return b"".join(p if isinstance(p, bytes) else self._plain(p) for p in parts)

    def decode(self, ids: bytes) -> str:
        """The arcs' labels, one after another."""
        return b"".join(map(self.labels.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def _between(parts: list[str], mark: bytes) -> list[str | bytes]:
    return [x for part in parts for x in (mark, part)][1:]


_LOADED: dict[str, TokenAutomaton] = {}


def automaton(path: str) -> TokenAutomaton:
    """The compiled vocabulary, once for each Python worker."""
    if path not in _LOADED:
        _LOADED[path] = TokenAutomaton.from_file(path)
    return _LOADED[path]


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode(text: str | Column, vocabulary: str) -> Column:
    """Token ids of a text as little-endian unsigned 32-bit integers; null counts as empty.

    Declared nondeterministic so that Spark keeps one evaluation when several columns build on the ids.
    """

    @F.arrow_udf("binary")
    def ids(column: pa.Array) -> pa.Array:
        return pa.array(map(automaton(vocabulary).encode, texts(column)), pa.binary())

    return ids.asNondeterministic()(text)


def decode(ids: str | Column, vocabulary: str) -> Column:
    """The text that a sequence of token ids spells."""

    @F.arrow_udf("string")
    def text(column: pa.Array) -> pa.Array:
        return pa.array((automaton(vocabulary).decode(x.as_py() or b"") for x in column), pa.string())

    return text(ids)


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document and decode it again: token count and digests of ids and decoded text.

    A null text counts as empty.  Each input row gives one row, also when rows repeat.
    """
    vocabulary = default_vocabulary()
    encoded = read_documents(spark, base_dir).select("doc_id", encode("text", vocabulary).alias("ids"))
    decoded = encoded.withColumn("decoded", decode("ids", vocabulary))
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
