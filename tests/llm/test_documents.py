"""Operators on document tables against brute force, on small rows with odd ones among them."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from cohortlab.llm import bpe, exact_dedup, licenses, packing, quality, simhash, suffix_dedup

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, spans STRING, size STRING"


def _texts():
    """Invented texts: nulls, blanks, control strings, copies, near copies and shared passages."""
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdeé", k=pick.randint(2, 7))) for _ in range(400)]
    prose = lambda n: " ".join(pick.choices(words, k=n))
    passage = prose(60)
    base = prose(300)
    out = [None, "", " ", "\n \n", "<|endoftext|> a", "one two", "All rights reserved, CC  BY all rights reserved",
           "Released under the MIT License.", "a" * 3000, "a" * 3000, "\u212a \u00c9\u00c9 x", base, base.upper(), base + " end"]
    out += [prose(40) + passage + prose(40) for _ in range(4)] + [prose(5000)]
    return out + [prose(80) for _ in range(20)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None, "x", "y") for i, t in enumerate(_texts())], SCHEMA)


def _lower(text):
    return (text or "").encode().lower()


def test_token_ids_match_the_library(docs):
    path = bpe.default_vocabulary()
    library = Tokenizer.from_file(path)
    for row in docs.select("text", bpe.encode("text", path).alias("ids")).withColumn(
            "back", bpe.decode("ids", path)).collect():
        want = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        assert row.back == (row.text or "")


def test_exact_duplicates(docs):
    groups = Counter(_lower(t) for t in _texts())
    last = {_lower(t): i for i, t in enumerate(_texts())}
    want = {(i, last[_lower(t)], groups[_lower(t)]) for i, t in enumerate(_texts()) if groups[_lower(t)] > 1}
    assert {tuple(r) for r in exact_dedup.exact_duplicates(docs).collect()} == want
    kept = exact_dedup.keep_one_copy(docs.sparkSession, docs, "")
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_near_duplicates_are_the_components_of_close_fingerprints(docs):
    codes = [simhash.fingerprint(t or "") for t in _texts()]
    root = list(range(len(codes)))
    for _ in codes:
        root = [min(root[j] for j, b in enumerate(codes) if (a ^ b).bit_count() <= 3) for a in codes]
    assert [r.component_id for r in simhash.near_duplicates(docs).orderBy("doc_id").collect()] == root


def test_index_links_dense_groups_like_brute_force():
    pick = random.Random(2)
    centre = pick.getrandbits(64)
    flip = lambda: sum(1 << b for b in set(pick.choices(range(64), k=pick.randint(0, 5))))
    codes = np.unique(np.array([centre ^ flip() for _ in range(600)], np.uint64))
    a, b = simhash.spanning_links(np.zeros(len(codes), np.int64), codes, 3)
    near = np.bitwise_count(codes[:, None] ^ codes) <= 3
    place = {int(c): i for i, c in enumerate(codes)}
    linked = np.eye(len(codes), dtype=bool)
    for x, y in zip(a.tolist(), b.tolist()):
        linked[place[x], place[y]] = linked[place[y], place[x]] = True

    def parts(links):
        label = np.arange(len(links))
        for _ in range(60):
            label = np.array([label[row].min() for row in links])
        return label

    assert (parts(near) == parts(linked)).all()


def test_repeated_passages_are_cut_byte_by_byte(docs):
    length = suffix_dedup.PASSAGE_BYTES
    data = [(t or "").encode() for t in _texts()]
    windows = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    found = suffix_dedup.without_spans(docs, suffix_dedup.repeated_spans(docs)).orderBy("row.doc_id").collect()
    cut = suffix_dedup.cut_repeated_passages(docs.sparkSession, docs, "")
    assert cut.columns == docs.columns
    shortened = {r.doc_id: r.text for r in cut.collect()}
    for text, (own, row) in zip(data, found):
        assert (shortened[own.doc_id] or "") == row.kept.decode("utf-8", "ignore")
        gone = {j for i in range(len(text) - length + 1) if windows[text[i:i + length]] > 1 for j in range(i, i + length)}
        assert row.kept == bytes(b for i, b in enumerate(text) if i not in gone)
        assert (row.n_removed, row.n_spans) == (len(gone), sum(i - 1 not in gone for i in gone))


def test_windows_that_occur_elsewhere_are_found_in_repetitive_texts():
    """Few letters, many repeats and neighbours that follow each other for long, against a count of all windows."""
    pick = random.Random(1)
    for length in (16, 20, 48):
        for _ in range(60):
            pieces = ["".join(pick.choices("abc"[:pick.randint(1, 3)], k=pick.randint(length, 4 * length))) for _ in range(pick.randint(1, 8))]
            pieces = [p.encode() for p in [*pieces, pieces[0] + "z" + pieces[-1]]]
            counts = Counter(p[i:i + length] for p in pieces for i in range(len(p) - length + 1))
            runs = suffix_dedup.repeated_windows(pieces, np.array([len(p) - length + 1 for p in pieces]), length)
            found = {(piece, i) for piece, first, end in zip(*runs) for i in range(first, end)}
            assert found == {(k, i) for k, p in enumerate(pieces) for i in range(len(p) - length + 1) if counts[p[i:i + length]] > 1}


def test_crowded_anchors_give_the_same_cuts(docs):
    cuts = [suffix_dedup.without_spans(docs, suffix_dedup.repeated_spans(docs, crowded_texts=texts)).select("row.doc_id", "cut.*")
            for texts in (1, suffix_dedup.CROWDED_TEXTS)]
    alone, together = ({r.doc_id: r for r in cut.collect()} for cut in cuts)
    assert alone == together and any(r.n_removed for r in alone.values())


def test_packing_places_every_token_once(docs):
    packed = packing.pack_documents(docs.sparkSession, docs, "").toPandas().sort_values(["sequence_id", "offset"])
    ends = packed.groupby("sequence_id").length.cumsum()
    assert (ends - packed.length == packed.offset).all() and ends.max() <= packing.SEQUENCE_TOKENS
    assert set(packed.doc_id) == set(range(len(_texts())))
    assert packed.sequence_id.nunique() <= -(-packed.length.sum() // packing.SEQUENCE_TOKENS) + 1


def test_packed_sequences_hold_the_token_ids(docs):
    library = Tokenizer.from_file(bpe.default_vocabulary())
    packed = packing.pack_documents(docs.sparkSession, docs, "").toPandas().sort_values(["doc_id", "piece"])
    ids = packed.groupby("doc_id").ids.agg(b"".join)
    for doc_id, text in enumerate(_texts()):
        want = library.encode(text or "", add_special_tokens=False).ids + [packing.END_OF_TEXT]
        assert np.frombuffer(ids[doc_id], "<u4").tolist() == want


def test_license_phrases_and_templates(docs):
    spark = docs.sparkSession
    matches = {(r.doc_id, r.label) for r in licenses.template_matches(docs).collect()}
    assert matches == {(7, "mit")}
    places = licenses.with_words(docs).selectExpr("doc_id", f"{licenses.phrase_places()} AS places").where("size(places) > 0")
    assert [(r.doc_id, [tuple(p) for p in r.places]) for r in places.collect()] == [
        (6, [(0, "reserved"), (3, "cc-by"), (5, "reserved")])]
    assert licenses.template_matches(spark.createDataFrame([], SCHEMA)).count() == 0


def _labels(spark, notices):
    rows = spark.createDataFrame(list(enumerate(notices)), "doc_id INT, text STRING")
    found = {(r.doc_id, r.label) for r in licenses.template_matches(rows).collect()}
    return [{label for doc_id, label in found if doc_id == i} for i in range(len(notices))]


def test_every_notice_of_a_line_is_found(spark):
    assert _labels(spark, [
        "Licensed under the Apache License, Version 2.0. Permission is hereby granted, free of charge, to any person obtaining a copy",
        "Licensed under the GNU General Public License, version 3", "Released under the Apache License, Version 2.0",
    ]) == [{"apache-2.0", "mit-text"}, {"gpl-3.0"}, {"apache-2.0"}]


def test_notices_wrapped_over_lines_are_found(spark):
    assert _labels(spark, [
        "x\n# Redistribution and use in source and binary forms, with or without\n#\n# modification, are permitted provided that",
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy",
        "licensed\nunder the\nGNU General\nPublic License\nversion 3", "Version 2\nLicensed under the GNU General Public License, version 3\n2",
    ]) == [{"bsd"}, {"mpl-2.0"}, {"gpl-3.0"}, {"gpl-3.0"}]


def test_repeated_words_and_lines(spark):
    rows = spark.createDataFrame([(1, "a b c x a b c\nq\nq\n \n "), (2, None), (3, "a a a a")], "doc_id INT, text STRING")
    got = {r.doc_id: (r.n_words, r.n_dup_lines, r.n_repeat_words) for r in quality.measured(rows).collect()}
    assert got == {1: (9, 1, 6), 2: (0, 0, 0), 3: (4, 0, 4)}


def test_binomial_tail_is_exact():
    assert quality.binomial_tail(1, 3, 0.1) == pytest.approx(0.9 ** 3 + 3 * 0.1 * 0.9 ** 2)


def test_cutoffs_are_certified_on_a_few_hundred_good_documents(spark):
    """Each language gets a cutoff above the values of its good documents, but not one with too few of them."""
    good = spark.range(1300).selectExpr("CASE WHEN id < 900 THEN 'a' WHEN id < 1200 THEN 'b' ELSE 'c' END AS stratum",
                                        *(f"id % 5 / 100 AS {rule}" for rule in quality.RULES))
    assert quality.certified_cutoffs(good) == {(s, rule): 0.04 for s in "ab" for rule in quality.RULES}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.exact_duplicates(empty).count() == 0
    assert simhash.near_duplicates(empty).count() == 0
    assert suffix_dedup.repeated_spans(empty).count() == 0
    assert packing.pack_documents(spark, empty, "").count() == 0


def test_packing_takes_very_long_blanks(docs):
    library = Tokenizer.from_file(bpe.default_vocabulary())
    text = "a" + " " * 1_000_000 + "b"
    table = docs.sparkSession.createDataFrame([(1, text)], "doc_id BIGINT, text STRING")
    pieces = packing.token_pieces(table, bpe.default_vocabulary()).orderBy("piece").collect()
    found = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
    assert found == library.encode(text, add_special_tokens=False).ids + [packing.END_OF_TEXT]
