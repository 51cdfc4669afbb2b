"""Prediction-history jobs: schema migration, consent, per-person history, dashboard
figures, personal-report bands and monitoring of the served models against stated age."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab import schema as S
from cohortlab.operators import evaluate as EV
from cohortlab.operators import history as H
from cohortlab.operators.contract import load_contract
from cohortlab.operators.drift import population_drift
from cohortlab.operators.profile import histograms
from cohortlab.plans.common import load_cohort
from cohortlab.plans.survey import ADULT_COHORT_SQL
from cohortlab.sources.tables import read_table

HISTORY_BINS = 10

# ---------------------------------------------------------------- reference SQL

_H = "WITH h AS (SELECT DISTINCT * FROM prediction_history)"
_HA = _H + ", a AS (SELECT * FROM h WHERE edad_cronologica IS NOT NULL)"
_EMAIL_NORM = ("CASE WHEN consent_save AND length(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) > 0 "
               "THEN lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) END")
_BANDS = ("CASE WHEN edad_cronologica >= 18 AND edad_cronologica < 30 THEN '18-29' "
          "WHEN edad_cronologica >= 30 AND edad_cronologica < 40 THEN '30-39' "
          "WHEN edad_cronologica >= 40 AND edad_cronologica < 50 THEN '40-49' "
          "WHEN edad_cronologica >= 50 AND edad_cronologica < 60 THEN '50-59' "
          "WHEN edad_cronologica >= 60 AND edad_cronologica < 70 THEN '60-69' "
          "WHEN edad_cronologica >= 70 AND edad_cronologica < 80 THEN '70-79' "
          "WHEN edad_cronologica >= 80 AND edad_cronologica < 120 THEN '80+' END")

MIGRATE_HISTORY_SCHEMA_SQL = f"""{_H}
SELECT id, CAST(created_at AS TIMESTAMP) AS created_at, es_longevo, probabilidad, edad_biologica, edad_cronologica, gap, riesgo_mortalidad_10y,
  CAST(json(features) AS MAP(VARCHAR, DOUBLE)) AS features, email, coalesce(consent_save, false) AS consent_save
FROM h"""

CONSENT_EMAIL_NORMALIZE_SQL = f"""{_H}
SELECT id, consent_save, {_EMAIL_NORM} AS email_norm FROM h"""

HISTORY_FOR_EMAIL_SQL = f"""{_H},
k AS (SELECT {_EMAIL_NORM} AS email, * EXCLUDE (email) FROM h),
r AS (SELECT email, CAST(row_number() OVER (PARTITION BY email ORDER BY created_at DESC, id DESC) AS INTEGER) AS rank,
  id, CAST(created_at AS TIMESTAMP) AS created_at, es_longevo, probabilidad, edad_biologica, edad_cronologica, gap, riesgo_mortalidad_10y
  FROM k WHERE email IS NOT NULL)
SELECT * FROM r WHERE rank <= 50"""

DASHBOARD_KPIS_SQL = f"""{_H}
SELECT count(*) AS total_predicciones, 100.0 * avg(CAST(es_longevo AS INTEGER)) AS pct_longevos,
  avg(edad_biologica) AS edad_biologica_promedio, avg(gap) AS gap_promedio,
  100.0 * avg(riesgo_mortalidad_10y) AS riesgo_mortalidad_promedio FROM h"""

DASHBOARD_AGE_HISTOGRAM_SQL = f"""{_H},
long AS (SELECT 'edad_biologica' AS "column", edad_biologica AS value FROM h WHERE edad_biologica IS NOT NULL),
rng AS (SELECT "column", CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
  CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi FROM long GROUP BY 1),
w AS (SELECT *, (hi - lo) / {HISTORY_BINS} AS w FROM rng),
b0 AS (SELECT l.value, w.lo, w.w, CAST(floor((l.value - w.lo) / w.w) AS INTEGER) AS b FROM long l JOIN w USING ("column")),
b1 AS (SELECT least(greatest(CASE WHEN value < lo + b * w THEN b - 1 WHEN value >= lo + (b + 1) * w THEN b + 1
  ELSE b END, 0), {HISTORY_BINS - 1}) AS bin FROM b0),
cnt AS (SELECT bin, count(*) AS n FROM b1 GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + g.bin * w AS bin_min, lo + (g.bin + 1) * w AS bin_max,
  coalesce(n, 0) AS count
FROM w, range({HISTORY_BINS}) g(bin) LEFT JOIN cnt ON cnt.bin = g.bin"""

LATEST_PREDICTIONS_SQL = f"""{_H}
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id DESC) AS INTEGER) AS rank, id,
  CAST(created_at AS TIMESTAMP) AS created_at, es_longevo,
  probabilidad, edad_biologica, gap, riesgo_mortalidad_10y FROM h ORDER BY created_at DESC, id DESC LIMIT 10"""

PREDICTION_REPORT_ROWS_SQL = f"""{_H},
p AS (SELECT id, gap, CAST(round_even(CASE WHEN probabilidad <= 1 THEN probabilidad * 100 ELSE probabilidad END, 0)
  AS INTEGER) AS prob_pct FROM h)
SELECT id, prob_pct, CASE WHEN prob_pct < 40 THEN 'low' WHEN prob_pct > 70 THEN 'high' ELSE 'mid' END AS similarity_band,
  CASE WHEN gap IS NULL THEN NULL WHEN gap > 1 THEN 'older' WHEN gap < -1 THEN 'younger' ELSE 'aligned' END AS gap_band,
  CAST(round_even(abs(gap), 0) AS INTEGER) AS gap_years FROM p"""

_CELLS = """cells AS (SELECT count_if(edad_cronologica < 70 AND NOT es_longevo) AS tn,
  count_if(edad_cronologica < 70 AND es_longevo) AS fp, count_if(edad_cronologica >= 70 AND NOT es_longevo) AS fn,
  count_if(edad_cronologica >= 70 AND es_longevo) AS tp FROM a)"""

LONGEVITY_CONFUSION_SQL = f"""{_HA}, {_CELLS}
SELECT tn, fp, fn, tp, coalesce((tp + tn) / nullif(tn + fp + fn + tp, 0), 0) AS accuracy,
  coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
  coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1 FROM cells"""

LONGEVITY_CLASS_REPORT_SQL = f"""{_HA}, {_CELLS},
pc AS (SELECT coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0, tn + fp AS s0,
  coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1, tp + fn AS s1 FROM cells),
f AS (SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1
  FROM pc)
SELECT '0' AS class, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, s0 + s1 FROM f
UNION ALL SELECT 'weighted avg', coalesce((p0 * s0 + p1 * s1) / nullif(s0 + s1, 0), 0),
  coalesce((r0 * s0 + r1 * s1) / nullif(s0 + s1, 0), 0), coalesce((f0 * s0 + f1 * s1) / nullif(s0 + s1, 0), 0),
  s0 + s1 FROM f"""

BIOAGE_ERROR_METRICS_SQL = f"""{_HA},
e AS (SELECT edad_cronologica AS y, edad_biologica - edad_cronologica AS e FROM a)
SELECT count(*) AS n, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse,
  CASE WHEN sum((y - (SELECT avg(y) FROM e)) ^ 2) > 0 THEN 1 - sum(e * e) / sum((y - (SELECT avg(y) FROM e)) ^ 2) END AS r2
FROM e"""

RESIDUAL_SUMMARY_SQL = f"""{_HA}
SELECT count(*) AS n, avg(edad_biologica - edad_cronologica) AS mean,
  median(edad_biologica - edad_cronologica) AS median, stddev_pop(edad_biologica - edad_cronologica) AS std,
  min(edad_biologica - edad_cronologica) AS min, max(edad_biologica - edad_cronologica) AS max FROM a"""

RESIDUAL_BY_AGE_BAND_SQL = f"""{_H},
b AS (SELECT {_BANDS} AS age_band, edad_cronologica - edad_biologica AS r FROM h)
SELECT age_band, avg(r) AS mean, avg(abs(r)) AS mae, stddev_samp(r) AS std, count(*) AS n
FROM b WHERE age_band IS NOT NULL GROUP BY 1"""

DELTA_PROFILES_SQL = f"""{_HA},
d AS (SELECT edad_biologica - edad_cronologica AS d FROM a),
p AS (SELECT CASE WHEN d < -2 THEN 'slow' WHEN d > 2 THEN 'fast' ELSE 'normal' END AS profile, d FROM d)
SELECT profile, count(*) AS n, 100.0 * count(*) / (SELECT count(*) FROM d) AS pct, avg(d) AS mean_delta,
  (SELECT avg(d) FROM d) AS overall_mean_delta FROM p GROUP BY 1"""

THRESHOLD_SWEEP_SQL = f"""{_HA},
t AS (SELECT k / 100.0 AS threshold FROM range(10, 89, 2) r(k)),
c AS (SELECT threshold, count_if(probabilidad >= threshold AND edad_cronologica >= 70) AS tp,
  count_if(probabilidad >= threshold AND edad_cronologica < 70) AS fp,
  count_if(probabilidad < threshold AND edad_cronologica >= 70) AS fn FROM t, a GROUP BY threshold),
m AS (SELECT threshold, coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
  coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1 FROM c)
SELECT threshold, precision, recall, f1, row_number() OVER (ORDER BY f1 DESC, threshold) = 1 AS is_best FROM m"""

ACTUAL_VS_PREDICTED_BINS_SQL = f"""{_HA}
SELECT CAST(floor(edad_cronologica) AS INTEGER) AS actual_bin, CAST(floor(edad_biologica) AS INTEGER) AS predicted_bin,
  count(*) AS n, (SELECT least(min(edad_cronologica), min(edad_biologica)) FROM a) AS axis_min,
  (SELECT greatest(max(edad_cronologica), max(edad_biologica)) FROM a) AS axis_max
FROM a GROUP BY 1, 2"""

FEATURE_DRIFT_SQL = f"""{_H},
contract AS (SELECT code, kind FROM feature_contract WHERE is_model_input),
s AS (SELECT strftime(created_at, '%Y-%m') AS month, id, code AS feature, kind, TRY_CAST(CASE WHEN json_valid(features)
  THEN json_extract_string(features, '$."' || code || '"') END AS DOUBLE) AS v FROM h, contract),
c AS (SELECT name AS feature, kind, v, CASE WHEN v IS NOT NULL THEN count(v) OVER (PARTITION BY name ORDER BY v) END AS rank
  FROM (SELECT * FROM ({ADULT_COHORT_SQL})) UNPIVOT INCLUDE NULLS (v FOR name IN
  ({", ".join(S.FEATURES)})) JOIN contract ON code = name),
cuts AS (SELECT DISTINCT feature, (SELECT min(a.v) FROM c a WHERE a.feature = t.feature AND a.rank * 10 >= k * t.n) AS cut
  FROM (SELECT feature, count(v) AS n FROM c WHERE kind = 'numeric' GROUP BY 1) t, range(1, 10) r(k)),
sb AS (SELECT month, feature, CASE WHEN kind = 'numeric' AND v IS NOT NULL
  THEN (SELECT count(*) FROM cuts WHERE cuts.feature = s.feature AND cut < v) ELSE v END AS bin, count(*) AS n FROM s GROUP BY ALL),
cb AS (SELECT feature, CASE WHEN kind = 'numeric' AND v IS NOT NULL
  THEN (SELECT count(*) FROM cuts WHERE cuts.feature = c.feature AND cut < v) ELSE v END AS bin, count(*) AS n FROM c GROUP BY ALL),
m AS (SELECT month, feature, sum(n) AS n, coalesce(sum(n) FILTER (bin IS NOT NULL), 0) AS q FROM sb GROUP BY ALL),
e AS (SELECT feature, sum(n) AS n, coalesce(sum(n) FILTER (bin IS NOT NULL), 0) AS p FROM cb GROUP BY ALL),
b AS (SELECT month, feature, bin FROM sb WHERE bin IS NOT NULL UNION SELECT month, feature, bin FROM m JOIN cb USING (feature) WHERE bin IS NOT NULL),
x AS (SELECT b.month, b.feature, greatest(coalesce(cb.n, 0) / e.p, 0.0001) AS p, greatest(coalesce(sb.n, 0) / m.q, 0.0001) AS q
  FROM b JOIN m USING (month, feature) JOIN e USING (feature) LEFT JOIN cb USING (feature, bin) LEFT JOIN sb USING (month, feature, bin)
  WHERE e.p > 0 AND m.q > 0)
SELECT m.month, m.feature, CAST(m.n AS BIGINT) AS predictions, 1 - e.p / e.n AS missing_cohort, 1 - m.q / m.n AS missing_served,
  (SELECT sum((q - p) * ln(q / p)) FROM x WHERE x.month = m.month AND x.feature = m.feature) AS psi
FROM m JOIN e USING (feature)"""

# ---------------------------------------------------------------- jobs


def _history(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    return H.distinct_predictions(read_table(spark, base_dir, "prediction_history"), columns)


_SCORES = ["es_longevo", "probabilidad", "edad_biologica", "edad_cronologica"]


def _with_age(spark: SparkSession, base_dir: str) -> DataFrame:
    return _history(spark, base_dir, _SCORES).filter(F.col("edad_cronologica").isNotNull())


def migrate_history_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """History rows in the current schema (feature map, e-mail and consent columns)."""
    return H.migrate_schema(_history(spark, base_dir))


def consent_email_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per prediction, the normalised e-mail kept only with consent."""
    return H.consent_emails(_history(spark, base_dir, ["consent_save", "email"]))


def history_for_email(spark: SparkSession, base_dir: str, limit: int = 50) -> DataFrame:
    """Each consenting e-mail's 50 most recent predictions."""
    return H.history_for_email(_history(spark, base_dir, H.HISTORY_COLUMNS + ["email", "consent_save"]), limit)


def dashboard_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline figures of the prediction history."""
    return H.dashboard_kpis(_history(spark, base_dir, ["es_longevo", "edad_biologica", "gap",
                                                       "riesgo_mortalidad_10y"]))


def dashboard_age_histogram(spark: SparkSession, base_dir: str, bins: int = HISTORY_BINS) -> DataFrame:
    """Equal-width histogram of biological age over the whole history."""
    long = (_history(spark, base_dir, ["edad_biologica"])
            .select(F.lit("edad_biologica").alias("column"), F.col("edad_biologica").alias("value"))
            .filter(F.col("value").isNotNull()))
    return histograms(long, bins).select("bin", "bin_min", "bin_max", F.col("n").alias("count"))


def latest_predictions(spark: SparkSession, base_dir: str, limit: int = 10) -> DataFrame:
    """The most recent predictions for the dashboard."""
    return H.latest_predictions(_history(spark, base_dir, H.HISTORY_COLUMNS), limit)


def prediction_report_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Similarity percent, its band and the age-gap band of each prediction."""
    return H.report_rows(_history(spark, base_dir, ["probabilidad", "gap"]))


def _served_class(spark, base_dir):
    df = _with_age(spark, base_dir)
    return EV.confusion_cells(df, F.col("edad_cronologica") >= 70, F.col("es_longevo"))


def longevity_confusion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Served longevity class against stated age 70+: confusion cells and metrics."""
    return EV.headline_metrics(_served_class(spark, base_dir))


def longevity_class_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class report of the served longevity class against stated age 70+."""
    return EV.class_report(_served_class(spark, base_dir))


def bioage_error_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """MAE, RMSE and R^2 of biological age against stated age."""
    return EV.regression_errors(_with_age(spark, base_dir), "edad_cronologica", "edad_biologica")


def residual_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distribution of biological minus stated age."""
    df = _with_age(spark, base_dir)
    return EV.residual_summary(df, F.col("edad_biologica") - F.col("edad_cronologica"))


def residual_by_age_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Residual (stated minus biological age) per stated-age band."""
    df = _history(spark, base_dir, ["edad_biologica", "edad_cronologica"])
    return EV.residual_by_band(df, F.col("edad_cronologica") - F.col("edad_biologica"), "edad_cronologica")


def delta_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of slow, normal and fast agers."""
    df = _with_age(spark, base_dir)
    return EV.delta_profiles(df, F.col("edad_biologica") - F.col("edad_cronologica"))


def threshold_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability threshold maximising F1 of the served probability against age 70+."""
    df = _with_age(spark, base_dir)
    return EV.threshold_sweep(df, "probabilidad", F.col("edad_cronologica") >= 70)


def actual_vs_predicted_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-year grid counts of stated versus biological age with axis limits."""
    return H.actual_vs_predicted_bins(_with_age(spark, base_dir), "edad_cronologica", "edad_biologica")


def feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month and model feature: how far the people scored differ from the cohort that the models learnt from.

    A feature that is absent, null or in unparseable text is missing.
    """
    inputs = load_contract(read_table(spark, base_dir, "feature_contract")).model_inputs
    kinds = {kind: [f.code for f in inputs if f.kind == kind] for kind in ("numeric", "categorical")}
    history = H.distinct_predictions(read_table(spark, base_dir, "prediction_history"), ["id", "created_at", "features"])
    scored = history.select(F.date_format("created_at", "yyyy-MM").alias("month"), F.from_json("features", H.FEATURE_MAP).alias("f")).select(
        "month", *(F.try_element_at("f", F.lit(f.code)).alias(f.code) for f in inputs))
    found = population_drift(load_cohort(spark, base_dir), scored, "month", kinds["numeric"], kinds["categorical"])
    return found.select("month", "feature", F.col("rows").alias("predictions"), F.col("missing_expected").alias("missing_cohort"),
                        F.col("missing_observed").alias("missing_served"), "psi")
