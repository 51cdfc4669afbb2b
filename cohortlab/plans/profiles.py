"""Cohort profiling jobs: what the data look like before any model is fitted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab import schema as S
from cohortlab.operators import profile as P
from cohortlab.plans.common import load_cohort
from cohortlab.plans.survey import COHORT_CTE

PAIR_PLOT_COLUMNS = ["BMXBMI", "BMXWAIST", "BPXSY1", "LBXGLU"]
HISTOGRAM_BINS = 30
DENSITY_POINTS = 200
PAIR_BINS = 20

# ---------------------------------------------------------------- reference SQL

_PROFILE = ", ".join(S.PROFILE_COLUMNS)
_NUMERIC = ", ".join(S.NUMERIC)
_CATEG = ", ".join(S.CATEGORICAL)
_PROFILE_NAMES = ", ".join(f"('{c}')" for c in S.PROFILE_COLUMNS)
_BAND_CASE = "CASE " + " ".join(
    f"WHEN RIDAGEYR >= {lo} AND RIDAGEYR < {hi} THEN '{label}'" for label, lo, hi in S.AGE_BANDS) + " END"
_BAND_VALUES = ", ".join(f"('{label}', {i}, {lo}, {hi})" for i, (label, lo, hi) in enumerate(S.AGE_BANDS, 1))

NULL_PROFILE_SQL = f"""
{COHORT_CTE},
agg AS (SELECT count(*) AS rows_, {", ".join(f'count_if({c} IS NULL) AS {c}' for c in S.COHORT_COLUMNS)} FROM cohort),
long AS (UNPIVOT agg ON {", ".join(S.COHORT_COLUMNS)} INTO NAME "column" VALUE nulls)
SELECT "column", nulls, 100.0 * nulls / rows_ AS pct FROM long WHERE nulls > 0
"""

VALUE_SHARES_SQL = f"""
{COHORT_CTE},
long AS (UNPIVOT (SELECT {_CATEG}, CAST(IS_LONGEVO AS DOUBLE) AS IS_LONGEVO FROM cohort)
  ON {_CATEG}, IS_LONGEVO INTO NAME "column" VALUE value)
SELECT "column", value, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY "column") AS pct
FROM long GROUP BY "column", value
"""

_LONG_PROFILE = f"""long AS (UNPIVOT (SELECT IS_LONGEVO, {_PROFILE} FROM cohort) ON {_PROFILE}
  INTO NAME "column" VALUE value)"""

DESCRIBE_COLUMNS_SQL = f"""
{COHORT_CTE}, {_LONG_PROFILE},
names AS (SELECT * FROM (VALUES {_PROFILE_NAMES}) t("column")),
st AS (SELECT "column", count(value) AS cnt, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS mn,
  quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q75,
  max(value) AS mx FROM long GROUP BY "column")
SELECT n."column", coalesce(cnt, 0) AS count, mean, std, mn AS min, q25, median, q75, mx AS max
FROM names n LEFT JOIN st USING ("column")
"""

_PAIRS = [(a, b) for i, a in enumerate(S.PROFILE_COLUMNS) for b in S.PROFILE_COLUMNS[i + 1:]]
CORRELATION_PAIRS_SQL = f"""
{COHORT_CTE},
raw AS ({" UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, count_if({a} IS NOT NULL AND {b} IS NOT NULL) AS n, "
    f"corr({a}, {b}) AS r FROM cohort" for a, b in _PAIRS)})
SELECT col_a, col_b, n, CASE WHEN n >= 2 AND NOT isnan(r) THEN r END AS r FROM raw
"""

GROUP_STATS_BY_LONGEVITY_SQL = f"""
{COHORT_CTE}, {_LONG_PROFILE},
grid AS (SELECT g.IS_LONGEVO, n."column" FROM (SELECT DISTINCT IS_LONGEVO FROM cohort) g,
  (VALUES {_PROFILE_NAMES}) n("column")),
st AS (SELECT IS_LONGEVO, "column", count(value) AS n, avg(value) AS mean,
  quantile_cont(value, 0.5) AS median, stddev_samp(value) AS std FROM long GROUP BY ALL)
SELECT grid.IS_LONGEVO, grid."column", coalesce(n, 0) AS n, mean, median, std
FROM grid LEFT JOIN st USING (IS_LONGEVO, "column")
"""

MEAN_BY_AGE_BAND_SQL = f"""
{COHORT_CTE},
long AS (UNPIVOT (SELECT {_BAND_CASE} AS age_band, {_NUMERIC} FROM cohort) ON {_NUMERIC}
  INTO NAME "column" VALUE value),
bands AS (SELECT * FROM (VALUES {_BAND_VALUES}) t(age_band, band_order, lo, hi))
SELECT l.age_band, b.band_order, l."column", count(*) AS n, avg(value) AS mean
FROM long l JOIN bands b USING (age_band) GROUP BY ALL
"""

AGE_BAND_COUNTS_SQL = f"""
{COHORT_CTE},
bands AS (SELECT * FROM (VALUES {_BAND_VALUES}) t(age_band, band_order, lo, hi))
SELECT b.age_band, b.band_order, count(c.SEQN) AS n, count_if(c.IS_LONGEVO = 1) AS longevo,
  100.0 * count(c.SEQN) / (SELECT count(*) FROM cohort) AS pct
FROM bands b LEFT JOIN cohort c ON c.RIDAGEYR >= b.lo AND c.RIDAGEYR < b.hi
GROUP BY b.age_band, b.band_order
"""

TWO_WAY_COUNTS_SQL = f"""
{COHORT_CTE},
long AS (UNPIVOT (SELECT IS_LONGEVO, {_CATEG} FROM cohort) ON {_CATEG} INTO NAME "column" VALUE value)
SELECT "column", value, IS_LONGEVO, count(*) AS n FROM long GROUP BY ALL
"""

BOX_STATS_BY_GROUP_SQL = f"""
{COHORT_CTE}, {_LONG_PROFILE},
q AS (SELECT IS_LONGEVO, "column", quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
  quantile_cont(value, 0.75) AS q3 FROM long GROUP BY ALL),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.IS_LONGEVO, f."column", q1, median, q3, iqr,
  min(value) FILTER (WHERE value >= lo) AS whisker_low, max(value) FILTER (WHERE value <= hi) AS whisker_high,
  count_if(value < lo) AS outliers_low, count_if(value > hi) AS outliers_high
FROM f JOIN long l ON l.IS_LONGEVO = f.IS_LONGEVO AND l."column" = f."column"
GROUP BY f.IS_LONGEVO, f."column", q1, median, q3, iqr
"""


def _hist_sql(long_cte: str, keys: str, bins: int) -> str:
    return f"""
{long_cte},
rng AS (SELECT {keys}, CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
  CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi FROM long GROUP BY {keys}),
w AS (SELECT *, (hi - lo) / {bins} AS w FROM rng),
b0 AS (SELECT {", ".join("l." + k.strip() for k in keys.split(","))}, l.value, w.lo, w.w,
  CAST(floor((l.value - w.lo) / w.w) AS INTEGER) AS b FROM long l JOIN w USING ({keys})),
b1 AS (SELECT {keys}, least(greatest(CASE WHEN value < lo + b * w THEN b - 1
  WHEN value >= lo + (b + 1) * w THEN b + 1 ELSE b END, 0), {bins - 1}) AS bin FROM b0),
cnt AS (SELECT {keys}, bin, count(*) AS n FROM b1 GROUP BY ALL),
grid AS (SELECT w.*, CAST(g.bin AS INTEGER) AS bin FROM w, range({bins}) g(bin))
SELECT {", ".join("grid." + k.strip() for k in keys.split(","))}, grid.bin, lo + grid.bin * w AS bin_min,
  lo + (grid.bin + 1) * w AS bin_max, coalesce(n, 0) AS n
FROM grid LEFT JOIN cnt USING ({keys}, bin)
"""


COHORT_HISTOGRAMS_SQL = COHORT_CTE + "," + _hist_sql(_LONG_PROFILE, '"column"', HISTOGRAM_BINS)

DENSITY_CURVES_SQL = f"""
{COHORT_CTE}, {_LONG_PROFILE},
st AS (SELECT "column", IS_LONGEVO, count(*) AS n, stddev_samp(value) AS s, min(value) AS mn, max(value) AS mx
  FROM long GROUP BY ALL HAVING count(*) >= 2 AND stddev_samp(value) > 0),
h AS (SELECT *, s * pow(n, -0.2) AS h FROM st),
g AS (SELECT "column", IS_LONGEVO, n, h, CAST(p.point AS INTEGER) AS point,
  (mn - 3 * h) + p.point * ((mx + 3 * h) - (mn - 3 * h)) / {DENSITY_POINTS - 1} AS x
  FROM h, range({DENSITY_POINTS}) p(point))
SELECT g."column", g.IS_LONGEVO, g.point, g.x,
  sum(exp(-0.5 * ((g.x - l.value) / g.h) * ((g.x - l.value) / g.h))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g JOIN long l ON l."column" = g."column" AND l.IS_LONGEVO = g.IS_LONGEVO
GROUP BY g."column", g.IS_LONGEVO, g.point, g.x, g.n, g.h
"""

_PP = PAIR_PLOT_COLUMNS
_PP_PAIRS = [(a, b) for i, a in enumerate(_PP) for b in _PP[i + 1:]]
PAIR_BIN_COUNTS_SQL = f"""
{COHORT_CTE},
c AS (SELECT IS_LONGEVO, {", ".join(_PP)} FROM cohort WHERE {" AND ".join(f"{x} IS NOT NULL" for x in _PP)}),
r AS (SELECT {", ".join(f"min({x}) AS mn_{x}, (max({x}) - min({x})) / {PAIR_BINS} AS w_{x}" for x in _PP)} FROM c),
b AS (SELECT IS_LONGEVO, {", ".join(
    f"CASE WHEN w_{x} = 0 THEN 0 ELSE least(CAST(floor(({x} - mn_{x}) / w_{x}) AS INTEGER), {PAIR_BINS - 1}) END AS {x}"
    for x in _PP)} FROM c, r)
SELECT col_a, col_b, IS_LONGEVO, bin_a, bin_b, count(*) AS n FROM (
{" UNION ALL ".join(f"SELECT '{a}' AS col_a, '{b}' AS col_b, IS_LONGEVO, {a} AS bin_a, {b} AS bin_b FROM b"
                    for a, b in _PP_PAIRS)}) GROUP BY ALL
"""

# ---------------------------------------------------------------- jobs


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL count and percent of each cohort column that has any."""
    return P.null_profile(load_cohort(spark, base_dir))


def value_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency and share of each code of the categorical features and the flag."""
    return P.value_shares(load_cohort(spark, base_dir), S.CATEGORICAL + [S.TARGET])


def describe_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact descriptive statistics of age and the numeric features."""
    return P.describe(load_cohort(spark, base_dir), S.PROFILE_COLUMNS)


def correlation_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of each unordered pair of numeric columns."""
    return P.correlation_pairs(load_cohort(spark, base_dir), S.PROFILE_COLUMNS)


def group_stats_by_longevity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, median and spread of each numeric column for 70+ versus younger adults."""
    return P.group_stats(load_cohort(spark, base_dir), S.TARGET, S.PROFILE_COLUMNS)


def mean_by_age_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of each numeric feature per adult age band."""
    return P.mean_by_band(load_cohort(spark, base_dir), S.NUMERIC)


def age_band_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohort size and longevity share per age band."""
    return P.band_counts(load_cohort(spark, base_dir))


def two_way_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of each categorical code split by the longevity flag."""
    return P.two_way_counts(load_cohort(spark, base_dir), S.CATEGORICAL)


def box_stats_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot statistics of each numeric column per longevity group."""
    return P.box_stats(load_cohort(spark, base_dir), S.TARGET, S.PROFILE_COLUMNS)


def cohort_histograms(spark: SparkSession, base_dir: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histograms of every numeric column, empty bins kept."""
    long = P.melt(load_cohort(spark, base_dir), S.PROFILE_COLUMNS)
    return P.histograms(long, bins).select("column", "bin", "bin_min", "bin_max", "n")


def density_curves(spark: SparkSession, base_dir: str, points: int = DENSITY_POINTS) -> DataFrame:
    """Kernel density curve of each numeric column per longevity group."""
    return P.density_curves(load_cohort(spark, base_dir), S.TARGET, S.PROFILE_COLUMNS, points)


def pair_bin_counts(spark: SparkSession, base_dir: str, columns: list[str] | None = None,
                    bins: int = PAIR_BINS) -> DataFrame:
    """2-D binned counts for a pair plot of selected columns by longevity group."""
    return P.pair_bin_counts(load_cohort(spark, base_dir), columns or PAIR_PLOT_COLUMNS, S.TARGET, bins)
