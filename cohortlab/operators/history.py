"""Prediction-history analytics: schema migration, consent-gated e-mail, per-person
history, dashboard figures and the personal report's bands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEATURE_MAP = T.MapType(T.StringType(), T.DoubleType(), True)
HISTORY_COLUMNS = ["id", "created_at", "es_longevo", "probabilidad", "edad_biologica",
                   "edad_cronologica", "gap", "riesgo_mortalidad_10y"]


def distinct_predictions(history: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per prediction id (repeated rows of an id are copies).

    Rows of one id are equal in every column, so de-duplication is a ``distinct``
    over just the columns a job needs: a hash aggregation whose map-side partial
    step collapses copies before the shuffle however many there are, and which
    never reads the columns left out.
    """
    cols = list(columns) if columns else history.columns
    if "id" not in cols:
        cols = ["id"] + cols
    return history.select(*cols).distinct()


def migrate_schema(history: DataFrame) -> DataFrame:
    """Current history schema: parsed feature map, e-mail columns present, consent default false."""
    cols = history.columns
    email = F.col("email") if "email" in cols else F.lit(None).cast("string")
    consent = F.col("consent_save") if "consent_save" in cols else F.lit(None).cast("boolean")
    feats = F.col("features")
    if not isinstance(history.schema["features"].dataType, T.MapType):
        feats = F.from_json(feats, FEATURE_MAP)
    return history.select(*HISTORY_COLUMNS, feats.alias("features"), email.alias("email"),
                          F.coalesce(consent, F.lit(False)).alias("consent_save"))


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def normalised_email(email: Column, consent: Column) -> Column:
    """Lower-cased trimmed e-mail, only with consent and when not empty."""
    e = strip_whitespace(email)
    return F.when((consent == F.lit(True)) & (F.length(e) > 0), F.lower(e))


def consent_emails(history: DataFrame) -> DataFrame:
    return history.select("id", "consent_save",
                          normalised_email(F.col("email"), F.col("consent_save")).alias("email_norm"))


def latest_per_key(df: DataFrame, key: str, limit: int, order: list[Column]) -> DataFrame:
    """The ``limit`` first rows of each key by ``order``, with their 1-based rank.

    ``row_number() <= limit`` is planned with a partial per-task group limit before
    the shuffle, so a hot key (one shared address holding a large share of all
    rows) sends at most ``limit`` rows per task instead of all of its rows.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= limit)


def history_for_email(history: DataFrame, limit: int = 50) -> DataFrame:
    """Each consenting e-mail's most recent predictions, newest first."""
    keyed = history.select(normalised_email(F.col("email"), F.col("consent_save")).alias("email"),
                           *HISTORY_COLUMNS).filter(F.col("email").isNotNull())
    ranked = latest_per_key(keyed, "email", limit, [F.col("created_at").desc(), F.col("id").desc()])
    return ranked.select("email", F.col("rank").cast("int"), *HISTORY_COLUMNS)


def dashboard_kpis(history: DataFrame) -> DataFrame:
    """Headline figures: count, % longevity class, mean bio-age, mean gap, mean risk %."""
    return history.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_predicciones"),
        (100.0 * F.avg(F.col("es_longevo").cast("int"))).alias("pct_longevos"),
        F.avg("edad_biologica").alias("edad_biologica_promedio"),
        F.avg("gap").alias("gap_promedio"),
        (100.0 * F.avg("riesgo_mortalidad_10y")).alias("riesgo_mortalidad_promedio"))


def latest_predictions(history: DataFrame, limit: int = 10) -> DataFrame:
    """The most recent predictions, newest first (top-k per task, then merged)."""
    top = history.orderBy(F.col("created_at").desc(), F.col("id").desc()).limit(limit)
    # At most ``limit`` rows remain: numbering them needs no partitioning.
    w = Window.orderBy(F.col("created_at").desc(), F.col("id").desc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "id", "created_at", "es_longevo",
                      "probabilidad", "edad_biologica", "gap", "riesgo_mortalidad_10y")


def report_figures(low: float = 40, high: float = 70) -> list[Column]:
    """Similarity percent and bands of the personal report."""
    p = F.col("probabilidad")
    pct = F.bround(F.when(p <= 1, p * 100).otherwise(p), 0).cast("int")
    gap = F.col("gap")
    return [
        pct.alias("prob_pct"),
        F.when(pct < low, "low").when(pct > high, "high").otherwise("mid").alias("similarity_band"),
        F.when(gap.isNull(), F.lit(None).cast("string")).when(gap > 1, "older").when(gap < -1, "younger")
        .otherwise("aligned").alias("gap_band"),
        F.bround(F.abs(gap), 0).cast("int").alias("gap_years")]


def report_rows(history: DataFrame, low: float = 40, high: float = 70) -> DataFrame:
    """The figures of the personal report, per prediction."""
    return history.select("id", *report_figures(low, high))


def actual_vs_predicted_bins(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Counts on a one-year grid of (actual, predicted) plus shared axis limits."""
    cells = (df.select(F.floor(actual).cast("int").alias("actual_bin"),
                       F.floor(predicted).cast("int").alias("predicted_bin"),
                       F.least(actual, predicted).alias("lo"), F.greatest(actual, predicted).alias("hi"))
             .groupBy("actual_bin", "predicted_bin")
             .agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.min("lo").alias("lo"), F.max("hi").alias("hi")))
    # The window spans the grid cells (bounded by the age range squared), not rows.
    tot = Window.partitionBy()
    return cells.select("actual_bin", "predicted_bin", "n", F.min("lo").over(tot).alias("axis_min"),
                        F.max("hi").over(tot).alias("axis_max"))
