"""Mortality: how long people live, what changes their risk, and how well age alone ranks deaths."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab import schema as S
from cohortlab.operators import evaluate as EV
from cohortlab.operators import survival as SV
from cohortlab.operators.cohort import link_mortality
from cohortlab.operators.features import fit_preparation, level_column, preparation_stage
from cohortlab.plans.common import load_cohort, load_mortality, load_mortality_cohort
from cohortlab.plans.survey import ADULT_COHORT_SQL, MORTALITY_COHORT_SQL, MORTALITY_PARSE_SQL

# ---------------------------------------------------------------- reference SQL

AGE_ONLY_MORTALITY_AUC_SQL = f"""WITH m AS ({MORTALITY_COHORT_SQL}),
p AS (SELECT RIDAGEYR AS s FROM m WHERE murio_10y = 1), n AS (SELECT RIDAGEYR AS s FROM m WHERE murio_10y = 0),
c AS (SELECT (SELECT count(*) FROM p) AS positives, (SELECT count(*) FROM n) AS negatives)
SELECT positives, negatives, CASE WHEN positives > 0 AND negatives > 0 THEN
  (SELECT sum(CASE WHEN p.s > n.s THEN 1.0 WHEN p.s = n.s THEN 0.5 ELSE 0.0 END) FROM p, n) / (positives * negatives)
  END AS auc FROM c"""

AGE_ONLY_MORTALITY_ROC_SQL = f"""WITH m AS ({MORTALITY_COHORT_SQL}),
s AS (SELECT RIDAGEYR AS score, count_if(murio_10y = 1) AS pos, count_if(murio_10y = 0) AS neg FROM m GROUP BY 1),
c AS (SELECT score, sum(pos) OVER (ORDER BY score DESC) AS cp, sum(neg) OVER (ORDER BY score DESC) AS cn,
  sum(pos) OVER () AS P, sum(neg) OVER () AS N, row_number() OVER (ORDER BY score DESC) AS point FROM s)
SELECT 0 AS point, CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr
UNION ALL SELECT CAST(point AS INTEGER), score, cn / N, cp / P FROM c"""

SURVIVAL_TO_70_SQL = f"""WITH p AS (SELECT c.RIAGENDR, 12 * c.RIDAGEYR AS s, 12 * c.RIDAGEYR + m.FUTIME AS e, m.MORTSTAT
  FROM ({ADULT_COHORT_SQL}) c JOIN ({MORTALITY_PARSE_SQL}) m USING (SEQN, cycle)
  WHERE m.ELIGSTAT = 1 AND m.MORTSTAT IS NOT NULL AND m.FUTIME IS NOT NULL),
d AS (SELECT RIAGENDR, e AS m, count(*) AS deaths FROM p WHERE MORTSTAT = 1 AND e > s GROUP BY ALL),
h AS (SELECT d.*, deaths / (SELECT count(*) FROM p WHERE p.RIAGENDR = d.RIAGENDR AND p.s < d.m AND d.m <= p.e) AS h FROM d),
a AS (SELECT DISTINCT RIAGENDR, CAST(unnest(range(18, 70)) AS INTEGER) AS age FROM p)
SELECT a.RIAGENDR, a.age, CAST(coalesce(sum(h.deaths), 0) AS BIGINT) AS deaths, coalesce(product(1 - h.h), 1) AS survival
FROM a LEFT JOIN h ON h.RIAGENDR = a.RIAGENDR AND h.m > 12 * a.age AND h.m <= 840 GROUP BY ALL"""

# ---------------------------------------------------------------- jobs


def load_followed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eligible adults with their linked follow-up, those still alive included."""
    return SV.followed(link_mortality(load_cohort(spark, base_dir), load_mortality(spark, base_dir)))


def survival_to_70(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every adult age and sex, the chance of living to 70."""
    return SV.survival_to_age(load_followed(spark, base_dir), "RIAGENDR", S.AGE)


def mortality_hazard_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hazard ratios of a proportional-hazards model on the eleven always-asked features.

    Numeric features are filled with their median and standardised; of each categorical one the smallest value is
    the level to compare with.  concordance says how well the model ranks deaths, age_concordance how well age alone does.
    """
    people = load_followed(spark, base_dir).select("died", "months", *S.MORTALITY_NUMERIC, *S.MORTALITY_CATEGORICAL).persist()
    try:
        stats = fit_preparation(people, S.MORTALITY_NUMERIC, S.MORTALITY_CATEGORICAL)
        columns = [(c, None, f"{c}__z") for c in stats.numeric]
        columns += [(c, level, level_column(c, level)) for c in stats.categorical for level in stats.levels[c][1:]]
        x = F.array(*(F.coalesce(F.col(f"`{name}`"), F.lit(0.0)) for _, _, name in columns))
        ready = preparation_stage(stats).transform(people).select("died", "months", S.AGE, x.alias("x")).persist()
        try:
            model = SV.fit_hazard_model(ready, len(columns))
            weights = F.array(*(F.lit(float(b)) for b in model.coefficients))
            risk = F.aggregate(F.zip_with("x", weights, lambda a, b: a * b), F.lit(0.0), lambda total, v: total + v)
            ranked = SV.concordance(ready.withColumn("risk", risk), "risk")
            by_age = SV.concordance(ready, S.AGE)
            persons, deaths = ready.agg(F.count("*"), F.coalesce(F.sum("died"), F.lit(0))).first()
        finally:
            ready.unpersist()
    finally:
        people.unpersist()
    rows = [(feature, level, float(np.exp(b)), persons, deaths, ranked, by_age)
            for (feature, level, _), b in zip(columns, model.coefficients)]
    return spark.createDataFrame(rows, "feature STRING, level DOUBLE, hazard_ratio DOUBLE, persons BIGINT, deaths BIGINT, "
                                       "concordance DOUBLE, age_concordance DOUBLE")


def age_only_mortality_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC AUC of age alone as the ten-year mortality score."""
    return EV.roc_auc(load_mortality_cohort(spark, base_dir), "RIDAGEYR", "murio_10y")


def age_only_mortality_roc(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC curve points of age alone as the ten-year mortality score."""
    return EV.roc_points(load_mortality_cohort(spark, base_dir), "RIDAGEYR", "murio_10y")
