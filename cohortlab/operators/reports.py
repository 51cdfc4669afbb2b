"""Metric extraction from training report texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A metric line: a label, then ':' or '=', optional white space, then a number.
METRIC_LINE = r"^(.+?)[:=]\s*(-?\d+(?:\.\d+)?)"
# Canonical metric by label content, first rule that fits.
METRIC_RULES = [
    (["accuracy"], "accuracy"),
    (["roc", "auc"], "roc_auc"),
    (["f1"], "f1"),
    (["precision"], "precision"),
    (["recall"], "recall"),
    (["rmse"], "rmse"),
    (["mae"], "mae"),
    (["r²", "r2"], "r2"),
]


def canonical_metric(label):
    expr = None
    for words, name in METRIC_RULES:
        cond = None
        for w in words:
            c = label.contains(w)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def extract_metrics(lines: DataFrame) -> DataFrame:
    """Best value per (report, metric): test figures over plain ones over CV/best ones,
    the later line winning among equals."""
    text = F.regexp_replace(F.col("line"), r"^\s+|\s+$", "")
    parsed = lines.select("report_name", "line_no", text.alias("t")).filter(F.col("t").rlike(METRIC_LINE))
    label = F.lower(F.regexp_extract("t", METRIC_LINE, 1))
    cand = parsed.select("report_name", "line_no", label.alias("label"),
                         F.regexp_extract("t", METRIC_LINE, 2).cast("double").alias("value"))
    prio = (F.when(F.col("label").contains("test"), F.lit(2))
            .when(F.col("label").contains("cv") | F.col("label").contains("mejor"), F.lit(0)).otherwise(F.lit(1)))
    cand = cand.select("report_name", "line_no", "value", canonical_metric(F.col("label")).alias("metric"),
                       prio.alias("prio")).filter(F.col("metric").isNotNull())
    w = Window.partitionBy("report_name", "metric").orderBy(F.col("prio").desc(), F.col("line_no").desc())
    return (cand.withColumn("r", F.row_number().over(w)).filter(F.col("r") == 1)
            .select("report_name", "metric", "value", F.col("line_no").cast("int")))


def report_kind(report_name):
    """Model family of a report from its name: mortality, regression or classification."""
    name = F.lower(report_name)
    return (F.when(name.contains("mortal"), F.lit("mortality"))
            .when(name.contains("bioage") | name.contains("regres") | name.contains("edad"), F.lit("regression"))
            .when(name.contains("longev") | name.contains("clasif") | name.contains("logistic")
                  | name.contains("classif"), F.lit("classification"))
            .otherwise(F.lit("other")))
