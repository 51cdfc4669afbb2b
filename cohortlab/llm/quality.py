"""Quality rules whose cutoffs are proven on labelled documents.

For each rule and language, cutoffs are tested on documents labelled as good, from the loosest to the
strictest and up to the first that fails: an exact binomial bound must show that few of them are rejected.
As a later cutoff is only tried when all before it passed, the rules and languages alone share the error.
The share that may be rejected is FALSE_REJECTION, or where a language has too few good documents to prove
that, the least share they can prove, up to MOST_FALSE_REJECTION.  With four languages this takes 286 good
documents in a language; the rules are not applied to one with fewer.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.corpus import read_documents, read_labels, saved

SPACE = r"[\\x20\\x09-\\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
FALSE_REJECTION = 0.002
MOST_FALSE_REJECTION = 0.02
ERROR = 0.05
RULES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_lines": "n_dup_lines / greatest(n_lines, 1)",
    "mean_word": "least(word_chars / greatest(n_words, 1) / 50, 1)",
}
CUTOFFS = [i / 50 for i in range(1, 50)]


def measured(docs: DataFrame) -> DataFrame:
    """Add the figures that the rules use: words, their characters, symbols, and repeated lines and words.

    A word counts as repeated if it stands in a window of three words that the text has twice or more.
    A null text has no words.
    """
    split = docs.withColumns({
        "words": F.expr(f"filter(split(coalesce(text, ''), '{SPACE}'), w -> w != '')"),
        "lines": F.expr(f"filter(split(coalesce(text, ''), '\\n'), l -> regexp_replace(l, '{SPACE}', '') != '')")})
    counted = split.withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_symbols": F.coalesce(F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, "")), F.lit(0)).cast("long"),
        "n_lines": F.size("lines").cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "windows": F.expr("transform(slice(words, 1, greatest(size(words) - 2, 0)), "
                          "(w, i) -> xxhash64(w, words[i + 1], words[i + 2]))")})
    ordered = counted.withColumn("ordered", F.expr(
        "CASE WHEN size(array_distinct(windows)) < size(windows) "
        "THEN sort_array(transform(windows, (w, i) -> struct(w, i))) ELSE array() END"))
    again = ordered.withColumn("again", F.expr(
        "sort_array(transform(filter(ordered, (x, k) -> coalesce(x.w = get(ordered, k - 1).w, false) "
        "OR coalesce(x.w = get(ordered, k + 1).w, false)), x -> x.i))"))
    repeats = again.withColumn("n_repeat_words", F.expr(
        "aggregate(transform(again, (x, k) -> least(coalesce(get(again, k + 1) - x, 3), 3)), 0L, (a, x) -> a + x)"))
    return repeats.drop("words", "lines", "windows", "ordered", "again")


def binomial_tail(successes: int, trials: int, rate: float) -> float:
    """P(X <= successes) for a binomial X, summed from its last term down."""
    if successes >= trials:
        return 1.0
    term = math.exp(math.lgamma(trials + 1) - math.lgamma(successes + 1) - math.lgamma(trials - successes + 1)
                    + successes * math.log(rate) + (trials - successes) * math.log1p(-rate))
    total = term
    for k in range(successes, 0, -1):
        term *= k * (1 - rate) / ((trials - k + 1) * rate)
        total += term
        if term < 1e-12 * total:
            break
    return min(total, 1.0)


def provable_limit(documents: int, error: float) -> float:
    """The least share, FALSE_REJECTION or more, that so many documents can prove if none is rejected."""
    return max(FALSE_REJECTION, -math.expm1(math.log(error) / documents) * (1 + 1e-9))


def certified_cutoffs(good: DataFrame, error: float = ERROR) -> dict[tuple[str, str], float]:
    """The strictest certified cutoff for each (stratum, rule); good has a stratum and the rules' values."""
    over = [F.count_if(F.col(rule) > cut).alias(f"{rule}_{i}") for rule in RULES for i, cut in enumerate(CUTOFFS)]
    rows = good.groupBy("stratum").agg(F.count("*").alias("documents"), *over).collect()
    found = {}
    for row in rows:
        each = error / (len(rows) * len(RULES))
        limit = provable_limit(row.documents, each)
        if limit > MOST_FALSE_REJECTION:
            continue
        for rule in RULES:
            for i, cut in reversed(list(enumerate(CUTOFFS))):
                rejected = row[f"{rule}_{i}"]
                if rejected >= limit * row.documents or binomial_tail(rejected, row.documents, limit) > each:
                    break
                found[row.stratum, rule] = cut
    return found


def verdict(cutoffs: dict[tuple[str, str], float]) -> Column:
    """Whether no rule with a certified cutoff for the row's stratum rejects it."""
    kept = F.lit(True)
    for rule in RULES:
        own = [F.lit(x) for (stratum, r), cut in cutoffs.items() if r == rule for x in (stratum, cut)]
        if own:
            kept &= F.coalesce(F.col(rule) <= F.element_at(F.create_map(*own), F.col("stratum")), F.lit(True))
    return kept


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Figures and verdict of every document; short and highly repetitive ones always fail."""
    docs = read_documents(spark, base_dir).select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("stratum"))
    figures = saved(measured(docs).drop("text").withColumn(
        "base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")), "quality")
    valued = figures.withColumns({rule: F.expr(f"CAST({value} AS DOUBLE)") for rule, value in RULES.items()})
    good = read_labels(spark, base_dir).where("quality = 1").select("doc_id").distinct()
    cutoffs = certified_cutoffs(valued.where("NOT base_failed").join(good, "doc_id"))
    return valued.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & verdict(cutoffs)).alias("kept"))
