"""Evaluation: confusion cells, classification reports, regression errors, ROC/AUC,
threshold sweeps and residual summaries.

Everything is an aggregation: metrics come from conditional counts and sums in one
pass; ROC and threshold sweeps first collapse rows to distinct scores so the work
after the first aggregation is bounded by the number of distinct scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab import schema as S
from cohortlab.functions.columns import age_band, safe_ratio


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def confusion_cells(df: DataFrame, truth: Column | str, pred: Column | str) -> DataFrame:
    """tn, fp, fn, tp of binary truth and prediction (zero cells kept)."""
    y, p = _col(truth).cast("boolean"), _col(pred).cast("boolean")
    return df.agg(F.count_if(~y & ~p).cast("bigint").alias("tn"), F.count_if(~y & p).cast("bigint").alias("fp"),
                  F.count_if(y & ~p).cast("bigint").alias("fn"), F.count_if(y & p).cast("bigint").alias("tp"))


def headline_metrics(cells: DataFrame) -> DataFrame:
    """Accuracy, precision, recall and F1 from confusion cells; 0 on a zero denominator."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    return cells.select(
        "tn", "fp", "fn", "tp",
        safe_ratio(tp + tn, tn + fp + fn + tp).alias("accuracy"),
        safe_ratio(tp, tp + fp).alias("precision"),
        safe_ratio(tp, tp + fn).alias("recall"),
        safe_ratio(2 * tp, 2 * tp + fp + fn).alias("f1"))


def class_report(cells: DataFrame) -> DataFrame:
    """Per-class precision/recall/F1/support with macro and weighted averages."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))

    def per_class(correct, predicted, true):
        p = safe_ratio(correct, predicted)
        r = safe_ratio(correct, true)
        return p, r, safe_ratio(2 * p * r, p + r), true

    p0, r0, f0, s0 = per_class(tn, tn + fn, tn + fp)
    p1, r1, f1, s1 = per_class(tp, tp + fp, tp + fn)
    n = s0 + s1
    rows = F.array(
        F.struct(F.lit("0").alias("class"), p0.alias("precision"), r0.alias("recall"), f0.alias("f1"),
                 s0.cast("bigint").alias("support")),
        F.struct(F.lit("1").alias("class"), p1.alias("precision"), r1.alias("recall"), f1.alias("f1"),
                 s1.cast("bigint").alias("support")),
        F.struct(F.lit("macro avg").alias("class"), ((p0 + p1) / 2).alias("precision"),
                 ((r0 + r1) / 2).alias("recall"), ((f0 + f1) / 2).alias("f1"), n.cast("bigint").alias("support")),
        F.struct(F.lit("weighted avg").alias("class"), safe_ratio(p0 * s0 + p1 * s1, n).alias("precision"),
                 safe_ratio(r0 * s0 + r1 * s1, n).alias("recall"), safe_ratio(f0 * s0 + f1 * s1, n).alias("f1"),
                 n.cast("bigint").alias("support")),
    )
    return cells.select(F.explode(rows).alias("r")).select("r.*")


def regression_errors(df: DataFrame, truth: Column | str, pred: Column | str) -> DataFrame:
    """n, MAE, RMSE and R^2 (NULL when the truth has no spread).

    R^2 uses the centred sum of squares sum(y^2) - n*mean^2 computed from partial
    sums, so it is one aggregation pass.
    """
    y, p = _col(truth), _col(pred)
    e = p - y
    agg = df.agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"),
                 F.avg(e * e).alias("mse"), F.sum(e * e).alias("sse"),
                 (F.var_pop(y) * F.count(y)).alias("sst"))
    return agg.select(F.col("n").cast("bigint"), "mae", F.sqrt("mse").alias("rmse"),
                      F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst")).alias("r2"))


def score_counts(df: DataFrame, score: Column | str, label: Column | str) -> DataFrame:
    """Positives and negatives per distinct score."""
    y = _col(label).cast("int")
    return (df.select(_col(score).alias("score"), y.alias("y"))
            .groupBy("score").agg(F.count_if(F.col("y") == 1).alias("pos"),
                                  F.count_if(F.col("y") == 0).alias("neg")))


def roc_points(df: DataFrame, score: Column | str, label: Column | str) -> DataFrame:
    """ROC points, one per distinct score in descending order, ties collapsed.

    The cumulative window runs over the distinct scores only (bounded by score
    precision), never over raw rows.
    """
    counts = score_counts(df, score, label)
    w = Window.orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tot = Window.partitionBy()
    cum = counts.select("score", F.sum("pos").over(w).alias("cp"), F.sum("neg").over(w).alias("cn"),
                        F.sum("pos").over(tot).alias("P"), F.sum("neg").over(tot).alias("N"))
    pts = cum.select(F.row_number().over(Window.orderBy(F.col("score").desc())).alias("point"),
                     F.col("score").alias("threshold"),
                     (F.col("cn") / F.col("N")).alias("fpr"), (F.col("cp") / F.col("P")).alias("tpr"))
    spark = df.sparkSession
    origin = spark.createDataFrame([(0, None, 0.0, 0.0)], "point INT, threshold DOUBLE, fpr DOUBLE, tpr DOUBLE")
    return origin.unionByName(pts.select(F.col("point").cast("int"), F.col("threshold").cast("double"),
                                         "fpr", "tpr"))


def roc_auc(df: DataFrame, score: Column | str, label: Column | str) -> DataFrame:
    """positives, negatives and the probability a positive outscores a negative (ties 1/2)."""
    counts = score_counts(df, score, label)
    w = Window.orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    below = counts.select("pos", "neg", F.coalesce(F.sum("neg").over(w), F.lit(0)).alias("neg_below"))
    agg = below.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"),
                    F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("wins"))
    P, N = F.coalesce(F.col("P"), F.lit(0)), F.coalesce(F.col("N"), F.lit(0))
    return agg.select(P.cast("bigint").alias("positives"), N.cast("bigint").alias("negatives"),
                      F.when((P > 0) & (N > 0), F.col("wins") / (P * N)).alias("auc"))


def threshold_sweep(df: DataFrame, score: Column | str, truth: Column | str,
                    ks: Sequence[int] = tuple(range(10, 89, 2)), scale: int = 100) -> DataFrame:
    """Precision, recall and F1 of ``score >= k/scale`` per threshold; the best F1 flagged.

    Rows collapse to distinct scores first; each distinct score then meets every
    threshold (a fixed, small list), so the expansion is thresholds x distinct scores.
    """
    counts = score_counts(df, score, truth)
    th = F.explode(F.array(*[F.lit(k) for k in ks])).alias("k")
    exp = counts.select("score", "pos", "neg", th)
    t = F.col("k") / F.lit(float(scale))
    flagged = exp.select("k", "pos", "neg", (F.col("score") >= t).alias("hit"))
    agg = flagged.groupBy("k").agg(
        F.sum(F.when(F.col("hit"), F.col("pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(F.col("hit"), F.col("neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(~F.col("hit"), F.col("pos")).otherwise(0)).alias("fn"))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    m = agg.select((F.col("k") / F.lit(float(scale))).alias("threshold"),
                   safe_ratio(tp, tp + fp).alias("precision"), safe_ratio(tp, tp + fn).alias("recall"),
                   safe_ratio(2 * tp, 2 * tp + fp + fn).alias("f1"))
    # Forty rows: a global window is cheap here.
    best = Window.orderBy(F.col("f1").desc(), F.col("threshold").asc())
    return m.select("threshold", "precision", "recall", "f1",
                    (F.row_number().over(best) == 1).alias("is_best"))


def residual_summary(df: DataFrame, residual: Column | str) -> DataFrame:
    """n, mean, median, population std, min and max of a residual."""
    r = _col(residual)
    return df.agg(F.count(r).cast("bigint").alias("n"), F.avg(r).alias("mean"),
                  F.percentile(r, F.lit(0.5)).alias("median"), F.stddev_pop(r).alias("std"),
                  F.min(r).alias("min"), F.max(r).alias("max"))


def residual_by_band(df: DataFrame, residual: Column | str, age: Column | str,
                     bands=S.AGE_BANDS) -> DataFrame:
    """Mean, mean absolute value, sample std and count of a residual per age band."""
    r = _col(residual)
    banded = df.select(age_band(_col(age), bands).alias("age_band"), r.alias("r"))
    return (banded.filter(F.col("age_band").isNotNull()).groupBy("age_band")
            .agg(F.avg("r").alias("mean"), F.avg(F.abs("r")).alias("mae"),
                 F.stddev_samp("r").alias("std"), F.count(F.lit(1)).cast("bigint").alias("n")))


def delta_profiles(df: DataFrame, delta: Column | str, slow: float = -2.0, fast: float = 2.0) -> DataFrame:
    """Share of slow / normal / fast agers by the biological-minus-stated age delta."""
    d = _col(delta)
    prof = F.when(d < slow, F.lit("slow")).when(d > fast, F.lit("fast")).otherwise(F.lit("normal"))
    per = df.select(prof.alias("profile"), d.alias("d")).groupBy("profile").agg(
        F.count(F.lit(1)).alias("n"), F.sum("d").alias("s"))
    # At most three profile rows: the totals window is trivially small.
    tot = Window.partitionBy()
    return per.select("profile", F.col("n").cast("bigint"),
                      (100.0 * F.col("n") / F.sum("n").over(tot)).alias("pct"),
                      (F.col("s") / F.col("n")).alias("mean_delta"),
                      (F.sum("s").over(tot) / F.sum("n").over(tot)).alias("overall_mean_delta"))
