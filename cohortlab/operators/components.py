"""Folding per-person component tables into one wide row per person.

Instead of a chain of outer joins (one shuffle per table plus one per de-duplication)
the fold is a single union-all of every component projected into the wide schema,
followed by one hash aggregation on the person key.  Each component contributes a
presence bit, so inner, left and full-outer semantics are all filters on the
aggregated bit mask.  Repeated (copied) rows collapse in the map-side partial
aggregation before anything is shuffled, and a person key can never be skewed by
more than its own copies.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab import schema as S
from cohortlab.functions.columns import nullify_sentinel_sql

PRESENCE = "_present"


def presence_bit(names: Sequence[str], name: str) -> int:
    return 1 << list(names).index(name)


def fold_components(parts: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]],
                    key: Sequence[str] = S.KEY) -> DataFrame:
    """One row per key present in any part, with every part's columns.

    Columns of a part with no row for the key are NULL.  Rows repeated within a
    part collapse (they are copies of each other).  The ``_present`` column is a bit
    mask of the parts holding the key, in the order of ``parts``.
    """
    names = list(parts)
    wide = [c for n in names for c in columns[n]]
    projected = []
    for name in names:
        own = set(columns[name])
        sel = [f"`{k}`" for k in key]
        sel.append(f"{presence_bit(names, name)} AS {PRESENCE}")
        for c in wide:
            sel.append(f"CAST(`{c}` AS DOUBLE) AS `{c}`" if c in own else f"CAST(NULL AS DOUBLE) AS `{c}`")
        projected.append(parts[name].selectExpr(*sel))
    stacked = reduce(lambda a, b: a.union(b), projected)
    aggs = [f"bit_or({PRESENCE}) AS {PRESENCE}"] + [f"max(`{c}`) AS `{c}`" for c in wide]
    return stacked.groupBy(*key).agg(*[F.expr(a) for a in aggs])


def has_part(names: Sequence[str], name: str) -> Column:
    bit = presence_bit(names, name)
    return (F.col(PRESENCE).bitwiseAND(F.lit(bit))) != 0


def master_table(components: Mapping[str, DataFrame], cycles: Sequence[str] | None = None) -> DataFrame:
    """The master table: every key of a usable cycle with all survey variables.

    A cycle is usable when demographics holds at least one row for it; keys found
    only in laboratory tables keep NULL demographics.  Sentinel cells become NULL.
    ``cycles`` optionally restricts the cycles read (pushed down to the scans).
    """
    comps = {n: components[n] for n in S.COMPONENTS if n in components}
    if "demographics" not in comps:
        raise ValueError("the demographics component is required")
    if cycles is not None:
        comps = {n: df.filter(F.col("cycle").isin(list(cycles))) for n, df in comps.items()}
    cols = {n: S.COMPONENTS[n] for n in comps}
    # Cycles with any demographics row: a scalar subquery evaluated once, whose size
    # is bounded by the survey calendar (a handful of values); the predicate is then
    # a plain filter that runs before the fold's shuffle.
    usable = comps["demographics"].select(F.collect_set("cycle")).scalar()
    comps = {n: df.filter(F.array_contains(usable, F.col("cycle"))) for n, df in comps.items()}
    folded = fold_components(comps, cols)
    present = set(folded.columns)
    out = ["SEQN", "cycle"]
    for c in S.MASTER_VARIABLES:
        out.append(nullify_sentinel_sql(c) if c in present else f"CAST(NULL AS DOUBLE) AS `{c}`")
    return folded.selectExpr(*out)
