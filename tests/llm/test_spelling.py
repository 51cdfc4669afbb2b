"""Spelling variants against a comparison of all pairs, on invented words."""

import random

from cohortlab.llm.spelling import spelling_variants, word_counts


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def test_variants_match_all_pairs(spark):
    pick = random.Random(4)
    counts = {}
    for _ in range(60):
        word = "".join(pick.choices("abÿ", k=pick.randint(1, 12)))
        counts[word] = pick.choice([1, 2, 30, 400, 5000])
        for _ in range(6):
            at, letter = pick.randrange(len(word) + 1), pick.choice("abcé")
            counts[word[:at] + letter * pick.randint(0, 1) + word[at + pick.randint(0, 1):]] = pick.choice([1, 3, 45, 450])
    counts |= {"x" * 900: 2, "x" * 901: 40, "": 3}
    want = {}
    for word, n in counts.items():
        near = [w for w in counts if _near(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if near and counts[best] >= 10 * n else None
        want[word] = [form, n, len(near), counts.get(form)]
    for word in want:
        root = word
        while want[root][0] is not None:
            root = want[root][0]
        want[word].insert(1, root)
    rows = [(w, n, None) for w, n in counts.items()] + [(None, 5, None)]
    found = spelling_variants(spark.createDataFrame(rows, "word STRING, n BIGINT, form STRING"))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {r.word: list(r)[1:] for r in found.collect()} == want


def test_words_are_runs_of_letters(spark):
    docs = spark.createDataFrame([("Straßen-BAHNHOF, straßen", "x"), ("ÄRGERLICH bahnhof ärgerlich", "x"), (None, None), ("", "")],
                                 "text STRING, word STRING")
    assert {tuple(r) for r in word_counts(docs, 7, 1).collect()} == {
        ("straßen", 2), ("bahnhof", 2), ("Ärgerlich", 1), ("ärgerlich", 1)}


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word STRING, n BIGINT")).count() == 0
