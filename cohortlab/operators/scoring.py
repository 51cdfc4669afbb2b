"""Scoring valid requests with the served models and appending them to the history."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab import schema as S
from cohortlab.operators.history import normalised_email

SCORED_COLUMNS = ["request_id", "es_longevo", "probabilidad", "edad_biologica", "edad_cronologica", "gap",
                  "riesgo_mortalidad_10y", "email", "consent_save"]


def feature_columns(requests: DataFrame, codes: list[str]) -> DataFrame:
    """One double column per contract code from the request's feature map (absent -> NULL)."""
    cols = [F.try_element_at(F.col("features"), F.lit(c)).alias(c) for c in codes]
    return requests.select("request_id", "edad_cronologica", "email", "guardar", *cols)


def score(valid: DataFrame, longevity: PipelineModel, bioage: PipelineModel,
          mortality: PipelineModel | None, codes: list[str]) -> DataFrame:
    """Probability (4 dp), class, biological age (1 dp), gap and ten-year risk per request.

    The three models run one after the other on the same rows (narrow
    transformations only: no join, no shuffle), each keeping just its output.
    Missing optional features are imputed by each model's own preparation stage.
    The mortality model also sees the stated age; without an age the risk is NULL.
    """
    base = feature_columns(valid, codes).withColumn(S.AGE, F.col("edad_cronologica"))
    keep = list(base.columns)
    x = longevity.transform(base).select(
        *keep, F.bround(vector_to_array("probability")[1], 4).alias("probabilidad"))
    keep.append("probabilidad")
    x = bioage.transform(x).select(*keep, F.bround(F.col("prediction"), 1).alias("edad_biologica"))
    keep.append("edad_biologica")
    if mortality is not None:
        risk = F.when(F.col("edad_cronologica").isNotNull(), vector_to_array("probability")[1])
        x = mortality.transform(x).select(*keep, risk.alias("riesgo_mortalidad_10y"))
    else:
        x = x.withColumn("riesgo_mortalidad_10y", F.lit(None).cast("double"))
    gap = F.when(F.col("edad_cronologica").isNotNull(),
                 F.bround(F.col("edad_biologica") - F.col("edad_cronologica"), 1))
    consent = F.coalesce(F.col("guardar"), F.lit(False))
    return x.select(
        "request_id", (F.col("probabilidad") >= 0.5).alias("es_longevo"), "probabilidad", "edad_biologica",
        "edad_cronologica", gap.alias("gap"), "riesgo_mortalidad_10y",
        normalised_email(F.col("email"), consent).alias("email"), consent.alias("consent_save"))


def history_rows(scored: DataFrame, valid: DataFrame) -> DataFrame:
    """History rows of scored requests (id = request_id, created_at = scoring time)."""
    feats = valid.select("request_id", F.to_json("features").alias("features"))
    return scored.join(feats, "request_id").select(
        F.col("request_id").alias("id"), F.current_timestamp().alias("created_at"), "es_longevo", "probabilidad",
        "edad_biologica", "edad_cronologica", "gap", "riesgo_mortalidad_10y", "features", "email", "consent_save")


def append_new(rows: DataFrame, path: str, key: str) -> int:
    """Append rows whose key is not yet in the Parquet table at ``path``; returns rows added.

    The anti-join makes a replayed or rerun batch idempotent.
    """
    from cohortlab.sources.tables import component_exists

    spark = rows.sparkSession
    new = rows
    if component_exists(spark, path):
        existing = spark.read.parquet(path).select(key)
        new = rows.join(existing, key, "left_anti")
    new = new.persist()
    try:
        n = new.count()
        if n:
            new.write.mode("append").parquet(path)
        return n
    finally:
        new.unpersist()
