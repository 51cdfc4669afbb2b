"""License notices in texts: fixed phrases, and an exact set-similarity join with notice templates.

A line matches a template when it holds at least CONTAINMENT of the template's words.  So does
a run of words over line breaks that is as long as the template, for notices that are wrapped.  Words are
ordered by how many documents use them, rarest first.  A matching line must then share one of the
template's first few words, which leaves few candidates; lines that are too short, or whose first
shared word comes too late for enough others to follow, are left out before words are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.corpus import read_documents

#: Everything in ASCII that is neither a letter nor a digit divides words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}
CONTAINMENT = 0.8
#: Notices of different licenses begin with either verb, so it does not tell them apart.
VERBS = ("licensed", "released")
TEMPLATES = {
    "agpl-3.0": "licensed under the gnu affero general public license version 3",
    "apache-2.0": "licensed under the apache license version 2 0",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
    "cc-by-4.0": "licensed under a creative commons attribution 4 0 international license",
    "cc-by-nc-4.0": "licensed under cc by nc 4 0",
    "cc-by-sa-4.0": "licensed under cc by sa 4 0",
    "gpl-2.0": "licensed under the gnu general public license version 2",
    "gpl-3.0": "licensed under the gnu general public license version 3",
    "lgpl-3.0": "licensed under the gnu lesser general public license version 3",
    "mit": "released under the mit license",
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mpl-2.0": "subject to the terms of the mozilla public license version 2 0",
}


def _words(text: str) -> str:
    return f"filter(split(lower({text}), '{BETWEEN_WORDS}'), w -> w != '')".replace("\\", "\\\\")


def _array(words: Iterable[str]) -> str:
    return "array(" + ", ".join(f"'{w}'" for w in words) + ")"


def with_words(docs: DataFrame) -> DataFrame:
    """Add words: the lower-cased words of the text in order; a null text has none."""
    return docs.withColumn("words", F.expr(_words("coalesce(text, '')")))


def phrase_places() -> str:
    """SQL: (place, label) wherever the words of a phrase stand one after another in words."""
    found = []
    for label, phrase in PHRASES.items():
        first, *rest = phrase.split()
        same = " AND ".join([f"w = '{first}'", *(f"get(words, i + {k}) = '{x}'" for k, x in enumerate(rest, 1))])
        found.append(f"WHEN {same} THEN '{label}'")
    labelled = f"transform(words, (w, i) -> struct(i AS place, CASE {' '.join(found)} END AS label))"
    last_words = _array([phrase.split()[-1] for phrase in PHRASES.values()])
    return f"CASE WHEN arrays_overlap(words, {last_words}) THEN filter({labelled}, x -> x.label IS NOT NULL) END"


def template_matches(docs: DataFrame, templates: dict[str, str] = TEMPLATES,
                     containment: float = CONTAINMENT) -> DataFrame:
    """(doc_id, label, containment) of all templates of which a line, or a run of words over line breaks, holds enough words.

    A template is left out where a better match in the same place has all its words but the verb, as version 2
    of a license has when the line names version 3.
    """
    sets = {label: sorted(set(text.split())) for label, text in templates.items()}
    vocabulary = sorted({w for words in sets.values() for w in words})
    used = with_words(docs).select(F.explode(F.expr(f"array_intersect({_array(vocabulary)}, words)")).alias("word"))
    counts = {r.word: r["count"] for r in used.groupBy("word").count().collect()}
    order = sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))
    rank = {w: i for i, w in enumerate(order)}
    prefixes = []
    for label, words in sets.items():
        words = sorted(words, key=rank.__getitem__)
        needed = math.ceil(containment * len(words) - 1e-9)
        prefixes += [f"struct('{word}' AS word, '{label}' AS label, {place} AS place, {needed} AS needed, {_array(words)} AS template, {len(templates[label].split())} AS length)"
                     for place, word in enumerate(words[:len(words) - needed + 1])]
    rare = _array(sorted({p.split("'")[1] for p in prefixes}, key=rank.__getitem__))
    shortest = min(math.ceil(containment * len(words) - 1e-9) for words in sets.values())
    longest = max(len(text.split()) for text in templates.values())
    lines = with_words(docs).where(f"arrays_overlap(words, {rare})").select("doc_id", F.expr(
        f"filter(transform(split(text, '\\n'), l -> {_words('l')}), l -> size(l) > 0)").alias("lines"))
    lines = lines.select("doc_id", F.expr(f"transform(lines, l -> array_intersect({_array(order)}, l))").alias("held"),
                         F.expr(f"transform(lines, l -> slice(l, 1, {longest}))").alias("heads"),
                         F.expr(f"transform(lines, l -> slice(reverse(l), 1, {longest}))").alias("tails"))
    before = f"slice(flatten(reverse(slice(tails, greatest(i - {longest}, 0) + 1, least(i, {longest})))), 1, {longest})"
    after = f"slice(flatten(slice(heads, i + 1, {longest})), 1, {longest})"
    # What one of the two lines matches alone is no match of its own over their break, but may be a better one.
    over = (f"named_struct('held', array_intersect({_array(order)}, concat({before}, {after})), "
            f"'alone', array(held[i - 1], h), 'before', reverse({before}), 'after', {after})")
    none = "CAST(array() AS ARRAY<STRING>)"
    whole = f"named_struct('held', h, 'alone', CAST(array() AS ARRAY<ARRAY<STRING>>), 'before', {none}, 'after', {none})"
    blocks = f"flatten(transform(held, (h, i) -> CASE WHEN i > 0 THEN array({whole}, {over}) ELSE array({whole}) END))"
    lines = lines.select("doc_id", F.posexplode(F.expr(blocks)).alias("block", "of")).select(
        "doc_id", "block", "of.*").where(f"size(held) >= {shortest}")
    table = docs.sparkSession.range(1).select(F.inline(F.expr("array(" + ", ".join(prefixes) + ")")))
    met = lines.select("*", F.posexplode("held").alias("at", "word")).join(F.broadcast(table), "word")
    met = met.where("1 + least(size(template) - 1 - place, size(held) - 1 - at) + least(place, at) >= needed")
    runs = ("transform(filter(sequence(1, size(before)), s -> s > size(before) + 1 - length AND array_contains(template, before[s - 1])), "
            "s -> array_intersect(template, slice(concat(before, after), s, length)))")
    most = f"array_max(transform({runs}, x -> struct(size(x) AS size, x AS words))).words"
    shared = met.withColumn("shared", F.expr(f"CASE WHEN size(before) = 0 THEN array_intersect(template, held) ELSE {most} END")).where("size(shared) >= needed")
    found = shared.groupBy("doc_id", "block").agg(F.collect_set(
        F.expr("struct(size(shared) / size(template) AS containment, label, shared, "
               "exists(alone, l -> size(array_intersect(template, l)) >= needed) AS in_line)")).alias("found"))
    better = f"y.containment > x.containment AND size(array_except(array_except(x.shared, {_array(VERBS)}), y.shared)) = 0"
    kept = found.select("doc_id", F.expr(f"inline(filter(found, x -> NOT x.in_line AND NOT exists(found, y -> {better})))"))
    return kept.groupBy("doc_id", "label").agg(F.max("containment").alias("containment"))


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """License phrases and notices of every document: number and places of phrases, labels, and the best match."""
    docs = read_documents(spark, base_dir).select("doc_id", "text")
    matches = template_matches(docs).groupBy("doc_id").agg(
        F.collect_set("label").alias("noticed"), F.max("containment").alias("containment"))
    base = with_words(docs).select("doc_id", F.size("words").cast("long").alias("n_words"), F.expr(phrase_places()).alias("places"))
    base = base.selectExpr("doc_id", "n_words", "coalesce(places, array()) AS places")
    return base.join(matches, "doc_id", "left").selectExpr(
        "doc_id", "n_words", "CAST(size(places) AS BIGINT) AS n_base",
        "CAST(get(places, 0).place AS BIGINT) AS first_word",
        "CAST(get(places, size(places) - 1).place AS BIGINT) AS last_word",
        "array_join(array_sort(array_distinct(places.label)), ',') AS base_labels",
        "array_join(array_sort(array_union(places.label, coalesce(noticed, array()))), ',') AS labels",
        "CASE WHEN size(places) > 0 THEN 1.0D ELSE coalesce(containment, 0.0D) END AS score")
