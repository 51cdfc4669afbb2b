"""Feature-preparation jobs: leakage-safe statistics, standardisation and encodings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab import schema as S
from cohortlab.operators import features as FE
from cohortlab.plans.common import load_cohort
from cohortlab.plans.splits import classification_train
from cohortlab.plans.survey import COHORT_CTE

# ---------------------------------------------------------------- reference SQL

STANDARDIZE_COLUMNS_SQL = f"""{COHORT_CTE},
st AS (SELECT {", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in S.NUMERIC)} FROM cohort)
SELECT SEQN, cycle, {", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS {c}"
    for c in S.NUMERIC)}
FROM cohort, st"""

_CATEG = ", ".join(S.CATEGORICAL)
DUMMY_ENCODE_SQL = f"""{COHORT_CTE},
long AS (UNPIVOT (SELECT SEQN, cycle, {_CATEG} FROM cohort) ON {_CATEG} INTO NAME feature VALUE v),
lv AS (SELECT feature, v AS level, row_number() OVER (PARTITION BY feature ORDER BY v) AS k
  FROM (SELECT DISTINCT feature, v FROM long)),
wide AS ({" UNION ALL ".join(f"SELECT SEQN, cycle, '{c}' AS feature, {c} AS v FROM cohort" for c in S.CATEGORICAL)})
SELECT w.SEQN, w.cycle, w.feature, lv.level, CAST(coalesce(w.v = lv.level, false) AS INTEGER) AS indicator
FROM wide w JOIN lv ON lv.feature = w.feature WHERE lv.k > 1"""

# ---------------------------------------------------------------- jobs


def fit_training_preparation(spark: SparkSession, base_dir: str) -> FE.PreparationStats:
    """Preparation statistics fitted on the classification split's training rows."""
    return FE.fit_preparation(classification_train(spark, base_dir), S.NUMERIC, S.CATEGORICAL)


def impute_scale_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Medians, means and scales of numeric features, modes of categorical ones (train only)."""
    return FE.stats_frame(spark, fit_training_preparation(spark, base_dir))


def standardize_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """z-scores of the numeric features over the whole cohort."""
    return FE.standardize(load_cohort(spark, base_dir), S.NUMERIC, S.KEY)


def one_hot_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-hot indicators of the categorical features with training levels and modes."""
    st = fit_training_preparation(spark, base_dir)
    return FE.one_hot_long(load_cohort(spark, base_dir), st, S.KEY)


def dummy_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dummy indicators of the categorical features, first level dropped."""
    return FE.dummy_long(load_cohort(spark, base_dir), S.CATEGORICAL, S.KEY)
