"""Cohort derivation: adults, longevity flag, recodes, mortality target, views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab import schema as S
from cohortlab.functions.columns import (fuse_any_yes_sql, recode_nonresponse,
                                         recode_nonresponse_sql, row_mean)


def longevity_flag(age_col: str = S.AGE, threshold: float = S.LONGEVITY_AGE):
    return (F.col(age_col) >= threshold).cast("int").alias(S.TARGET)


def adult_cohort(master: DataFrame, adult_age: float = S.ADULT_AGE,
                 longevity_age: float = S.LONGEVITY_AGE) -> DataFrame:
    """Adults with a known age, the longevity flag, recoded answers and MCQ_CVD.

    Codes 7/9 of the questionnaire answers become NULL; the four cardiovascular
    history questions fuse into ``MCQ_CVD``; the 36 features follow in cohort order.
    """
    adults = master.filter(F.col(S.AGE).isNotNull() & (F.col(S.AGE) >= adult_age))
    cols = ["SEQN", "cycle", S.AGE]
    for f in S.FEATURES:
        if f == "MCQ_CVD":
            cols.append(f"{fuse_any_yes_sql(S.CVD_COLUMNS)} AS MCQ_CVD")
        elif f in S.NONRESPONSE_COLUMNS:
            cols.append(recode_nonresponse_sql(f))
        else:
            cols.append(f"`{f}`")
    cols.append(f"CAST(`{S.AGE}` >= {float(longevity_age)!r} AS INT) AS {S.TARGET}")
    return adults.selectExpr(*cols)


def censored_target(horizon: int = S.MORTALITY_HORIZON_MONTHS):
    """Ten-year death flag: 0 if followed past the horizon, 1 if died before, else NULL."""
    fut, mort = F.col("FUTIME"), F.col("MORTSTAT")
    return (F.when(fut >= horizon, F.lit(0))
            .when((mort == 1) & (fut < horizon), F.lit(1))
            .otherwise(F.lit(None).cast("int")))


def link_mortality(cohort: DataFrame, mortality: DataFrame) -> DataFrame:
    """Cohort rows matched on (SEQN, cycle) by a parsed mortality row."""
    mort = mortality.select("SEQN", "cycle", "ELIGSTAT", "MORTSTAT", "FUTIME")
    return cohort.join(mort, ["SEQN", "cycle"], "inner")


def mortality_cohort(cohort: DataFrame, mortality: DataFrame,
                     horizon: int = S.MORTALITY_HORIZON_MONTHS) -> DataFrame:
    """Eligible linked adults with the censoring-aware ten-year death target.

    Censored rows (alive and followed less than the horizon, or follow-up unknown)
    are dropped.
    """
    linked = link_mortality(cohort, mortality).filter(F.col("ELIGSTAT") == 1)
    return (linked.withColumn("murio_10y", censored_target(horizon))
            .filter(F.col("murio_10y").isNotNull()))


def baseline_input(components: dict[str, DataFrame], mortality: DataFrame,
                   cycle: str = S.BASELINE_CYCLE) -> DataFrame:
    """Strict single-cycle model input of the baseline study.

    Persons must appear in demographics, body measures, blood pressure,
    questionnaire and the mortality lines of the cycle (inner semantics); sentinels
    are kept.  Blood pressure readings are averaged skipping missing ones.
    """
    from cohortlab.operators.components import fold_components, has_part

    needed = {
        "demographics": ["RIDAGEYR", "RIAGENDR", "RIDRETH3", "INDFMPIR"],
        "body_measures": ["BMXBMI", "BMXWAIST"],
        "blood_pressure": ["BPXSY1", "BPXSY2", "BPXSY3", "BPXDI1", "BPXDI2", "BPXDI3", "BPXPLS"],
        "questionnaire": ["DIQ010", "SMQ020"],
    }
    parts = {n: components[n].filter(F.col("cycle") == cycle) for n in needed}
    mort_keys = (mortality.filter((F.col("cycle") == cycle) & F.col("SEQN").isNotNull())
                 .select("SEQN", "cycle"))
    parts["mortality"] = mort_keys
    cols = dict(needed)
    cols["mortality"] = []
    folded = fold_components(parts, cols)
    names = list(parts)
    present = None
    for n in names:
        cond = has_part(names, n)
        present = cond if present is None else present & cond
    base = folded.filter(present & F.col(S.AGE).isNotNull())
    out = base.select(
        "SEQN", S.AGE, "RIAGENDR", "BMXBMI",
        recode_nonresponse("DIQ010"), recode_nonresponse("SMQ020"),
        "RIDRETH3", "INDFMPIR", "BMXWAIST", "BPXPLS",
        row_mean(["BPXSY1", "BPXSY2", "BPXSY3"]).alias("BPXSY_AVG"),
        row_mean(["BPXDI1", "BPXDI2", "BPXDI3"]).alias("BPXDI_AVG"),
        longevity_flag(),
    )
    return out


def classification_view(cohort: DataFrame, base_cycle: str = S.BASE_CYCLE) -> DataFrame:
    """Whole base cycle plus the 70+ people of every other cycle."""
    return cohort.filter((F.col("cycle") == base_cycle) | (F.col(S.TARGET) == 1))


def select_cycles_with_older(master: DataFrame, base_cycle: str, older: Sequence[str],
                             longevity_age: float = S.LONGEVITY_AGE) -> DataFrame:
    """Master rows of the base cycle (all ages) and of older cycles aged 70+."""
    return master.filter((F.col("cycle") == base_cycle)
                         | (F.col("cycle").isin(list(older)) & (F.col(S.AGE) >= longevity_age)))
