"""Cohort views, reproducible splits, folds and class balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab import schema as S
from cohortlab.operators import sampling as SM
from cohortlab.operators.cohort import classification_view as _classification_view
from cohortlab.plans.common import load_cohort
from cohortlab.plans.survey import COHORT_CTE

SEED = 42
TEST_FRACTION = 0.2
FOLDS = 5
YOUNG_FRACTION = 0.4

# ---------------------------------------------------------------- reference SQL

_VIEW = f"v AS (SELECT * FROM cohort WHERE cycle = '{S.BASE_CYCLE}' OR IS_LONGEVO = 1)"

CLASSIFICATION_VIEW_SQL = f"{COHORT_CTE}, {_VIEW} SELECT * FROM v"

CLASS_RATIO_SQL = f"""{COHORT_CTE}, {_VIEW}
SELECT count_if(IS_LONGEVO = 0) AS negatives, count_if(IS_LONGEVO = 1) AS positives,
  CASE WHEN count_if(IS_LONGEVO = 1) > 0 THEN count_if(IS_LONGEVO = 0) / count_if(IS_LONGEVO = 1) ELSE 1.0 END AS ratio
FROM v"""

# Test rows per class: floor(0.2 n_c) plus the remainder up to ceil(0.2 n) handed
# out by largest fractional part (ties to the smaller label).
_ALLOC = f"""c AS (SELECT IS_LONGEVO, count(*) AS n FROM v GROUP BY 1),
a AS (SELECT IS_LONGEVO, n, floor(n * {TEST_FRACTION}) AS base, n * {TEST_FRACTION} - floor(n * {TEST_FRACTION}) AS rem FROM c),
t AS (SELECT *, ceil((SELECT sum(n) FROM c) * {TEST_FRACTION}) - (SELECT sum(base) FROM a) AS extra,
  row_number() OVER (ORDER BY rem DESC, IS_LONGEVO) AS rk FROM a),
take AS (SELECT IS_LONGEVO, n, base + CASE WHEN rk <= extra THEN 1 ELSE 0 END AS test FROM t)"""

SPLIT_SUMMARY_SQL = f"""{COHORT_CTE}, {_VIEW}, {_ALLOC},
s AS (SELECT 'train' AS split, sum(n - test) AS rows, sum(CASE WHEN IS_LONGEVO = 1 THEN n - test ELSE 0 END) AS positives
  FROM take UNION ALL
  SELECT 'test', sum(test), sum(CASE WHEN IS_LONGEVO = 1 THEN test ELSE 0 END) FROM take)
SELECT split, CAST(rows AS BIGINT) AS rows, CAST(positives AS BIGINT) AS positives, positives / rows AS label_mean FROM s"""

CLASS_WEIGHTS_SQL = f"""{COHORT_CTE}, {_VIEW}, {_ALLOC}
SELECT IS_LONGEVO, CAST(n - test AS BIGINT) AS n_class, (SELECT sum(n - test) FROM take) / (2.0 * (n - test)) AS weight
FROM take WHERE n - test > 0"""

# ---------------------------------------------------------------- shared steps


def classification_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return _classification_view(load_cohort(spark, base_dir))


def classification_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """The classification view with its stratified 80/20 ``split``."""
    return SM.stratified_split(classification_rows(spark, base_dir), S.TARGET, S.KEY, TEST_FRACTION, SEED)


def classification_train(spark: SparkSession, base_dir: str) -> DataFrame:
    return classification_split(spark, base_dir).filter(F.col("split") == "train")


# ---------------------------------------------------------------- jobs


def classification_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole base cycle plus the 70+ people of every other cycle."""
    return classification_rows(spark, base_dir)


def regression_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Base cycle, older people of other cycles and a seeded 40 % of their younger adults."""
    return SM.regression_view(load_cohort(spark, base_dir), S.BASE_CYCLE, YOUNG_FRACTION, SEED)


def hash_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reproducible 80/20 train/test assignment of the cohort."""
    return SM.hash_split(load_cohort(spark, base_dir), S.KEY, TEST_FRACTION, SEED).select("SEQN", "cycle", "split")


def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """80/20 split of the cohort keeping the longevity share in both parts."""
    out = SM.stratified_split(load_cohort(spark, base_dir), S.TARGET, S.KEY, TEST_FRACTION, SEED)
    return out.select("SEQN", "cycle", "IS_LONGEVO", "split")


def kfold_assign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five stratified cross-validation folds over the training rows."""
    train = SM.stratified_split(load_cohort(spark, base_dir), S.TARGET, S.KEY, TEST_FRACTION, SEED) \
        .filter(F.col("split") == "train")
    return SM.kfold_assign(train, S.TARGET, S.KEY, FOLDS, SEED).select("SEQN", "cycle", "IS_LONGEVO", "fold")


def class_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Negative-to-positive ratio of the longevity label on the classification view."""
    return SM.class_ratio(classification_rows(spark, base_dir))


def class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balanced class weights on the training rows of the classification split."""
    return SM.class_weights(classification_train(spark, base_dir))


def split_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, positives and label mean of the train and test parts."""
    return SM.split_summary(classification_split(spark, base_dir))
