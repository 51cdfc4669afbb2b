"""Split laws, metric identities and brute-force checks on rows built here."""

import math
import random

from pyspark.sql import functions as F

from cohortlab.operators import evaluate as EV
from cohortlab.operators import profile as P
from cohortlab.operators import sampling as SM


def _rows(spark, n, pos_every=4, seed=3):
    rnd = random.Random(seed)
    data = [(i, "2017-2018" if i % 3 else "2015-2016", int(i % pos_every == 0), rnd.random()) for i in range(n)]
    return spark.createDataFrame(data, "SEQN BIGINT, cycle STRING, IS_LONGEVO INT, x DOUBLE")


def test_hash_split_exact_and_partition_independent(spark):
    df = _rows(spark, 1003)
    a = SM.hash_split(df, test_fraction=0.2, seed=42)
    b = SM.hash_split(df.repartition(7), test_fraction=0.2, seed=42)
    ta = {(r["SEQN"], r["cycle"]) for r in a.filter("split = 'test'").collect()}
    tb = {(r["SEQN"], r["cycle"]) for r in b.filter("split = 'test'").collect()}
    assert len(ta) == math.ceil(0.2 * 1003) and ta == tb
    other = {(r["SEQN"], r["cycle"]) for r in SM.hash_split(df, ["SEQN", "cycle"], 0.2, 7)
             .filter("split = 'test'").collect()}
    assert other != ta


def test_stratified_split_and_folds(spark):
    df = _rows(spark, 997, pos_every=7)
    sp = SM.stratified_split(df, "IS_LONGEVO", test_fraction=0.2, seed=42)
    per = {(r["IS_LONGEVO"], r["split"]): r["n"] for r in sp.groupBy("IS_LONGEVO", "split").agg(F.count("*").alias("n")).collect()}
    n_c = {c: per.get((c, "train"), 0) + per.get((c, "test"), 0) for c in (0, 1)}
    assert sum(per.get((c, "test"), 0) for c in (0, 1)) == math.ceil(0.2 * 997)
    for c in (0, 1):
        assert abs(per[(c, "test")] - 0.2 * n_c[c]) <= 1
    folds = SM.kfold_assign(sp.filter("split = 'train'"), "IS_LONGEVO", folds=5, seed=42)
    sizes = {}
    for r in folds.groupBy("IS_LONGEVO", "fold").count().collect():
        sizes.setdefault(r["IS_LONGEVO"], []).append(r["count"])
    for c, s in sizes.items():
        assert len(s) == 5 and max(s) - min(s) <= 1


def test_exact_sample_size(spark):
    df = _rows(spark, 501)
    assert SM.exact_sample(df, 0.4, seed=42).count() == round(0.4 * 501)


def test_auc_and_roc_match_brute_force(spark):
    rnd = random.Random(5)
    data = [(float(rnd.randint(0, 9)), rnd.randint(0, 1)) for _ in range(300)]
    df = spark.createDataFrame(data, "s DOUBLE, y INT")
    pos = [s for s, y in data if y == 1]
    neg = [s for s, y in data if y == 0]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    row = EV.roc_auc(df, "s", "y").first()
    assert row["positives"] == len(pos) and abs(row["auc"] - wins / (len(pos) * len(neg))) < 1e-12
    pts = sorted(EV.roc_points(df, "s", "y").collect(), key=lambda r: r["point"])
    assert pts[0]["fpr"] == 0 and pts[-1]["fpr"] == 1.0 and pts[-1]["tpr"] == 1.0
    assert all(a["tpr"] <= b["tpr"] and a["fpr"] <= b["fpr"] for a, b in zip(pts, pts[1:]))


def test_threshold_sweep_matches_brute_force(spark):
    rnd = random.Random(9)
    data = [(round(rnd.random(), 4), rnd.random() > 0.6) for _ in range(400)]
    df = spark.createDataFrame(data, "p DOUBLE, y BOOLEAN")
    got = {round(r["threshold"], 2): r for r in EV.threshold_sweep(df, "p", F.col("y")).collect()}
    for k in range(10, 89, 2):
        t = k / 100
        tp = sum(1 for p, y in data if p >= t and y)
        fp = sum(1 for p, y in data if p >= t and not y)
        fn = sum(1 for p, y in data if p < t and y)
        f1 = 2 * tp / (2 * tp + fp + fn) if (2 * tp + fp + fn) else 0.0
        assert abs(got[t]["f1"] - f1) < 1e-12
    assert sum(1 for r in got.values() if r["is_best"]) == 1


def test_histogram_edges_and_constant_column(spark):
    df = spark.createDataFrame([("a", 0.0), ("a", 10.0), ("a", 5.0), ("b", 3.0), ("b", 3.0)],
                               "column STRING, value DOUBLE")
    h = {(r["column"], r["bin"]): r for r in P.histograms(df, 10).collect()}
    assert h[("a", 9)]["n"] == 1 and h[("a", 5)]["n"] == 1 and h[("a", 0)]["n"] == 1
    assert sum(r["n"] for k, r in h.items() if k[0] == "a") == 3
    assert h[("b", 0)]["bin_min"] == 2.5 and sum(r["n"] for k, r in h.items() if k[0] == "b") == 2
    assert len(h) == 20


def test_class_report_zero_division(spark):
    cells = spark.createDataFrame([(5, 0, 0, 0)], "tn BIGINT, fp BIGINT, fn BIGINT, tp BIGINT")
    rows = {r["class"]: r for r in EV.class_report(cells).collect()}
    assert rows["1"]["precision"] == 0.0 and rows["1"]["f1"] == 0.0 and rows["0"]["recall"] == 1.0
    m = EV.headline_metrics(cells).first()
    assert m["precision"] == 0.0 and m["accuracy"] == 1.0


def test_regression_view_sizes(spark):
    data = [(i, "2017-2018" if i % 5 == 0 else "2009-2010", int(i % 7 == 0)) for i in range(1, 1201)]
    df = spark.createDataFrame(data, "SEQN BIGINT, cycle STRING, IS_LONGEVO INT")
    view = SM.regression_view(df, "2017-2018", 0.4, 42)
    base = sum(1 for _, c, _ in data if c == "2017-2018")
    old = sum(1 for _, c, y in data if c != "2017-2018" and y == 1)
    young = sum(1 for _, c, y in data if c != "2017-2018" and y == 0)
    assert view.count() == base + old + round(0.4 * young)
    assert view.select("SEQN", "cycle").distinct().count() == view.count()
    again = {r["SEQN"] for r in SM.regression_view(df.repartition(5), "2017-2018", 0.4, 42).collect()}
    assert again == {r["SEQN"] for r in view.collect()}
