"""Shapley values against a sum over all coalitions, and the nested report, on small invented rows."""

import itertools
import math
import os
import random

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from cohortlab.operators.contract import load_contract
from cohortlab.operators.requests import entered_values
from cohortlab.operators.shapley import Explainer, Leaf, LeafGroup, explained, factors, grouped, read_leaves, shapley_values
from cohortlab.plans import explanations
from cohortlab.session import compile_wide_steps


def _worth(nodes, weights, x, coalition):
    """The ensemble's output if only the coalition's columns are known, straight from its nodes."""
    def below(tree, node):
        n = nodes[tree, node]
        if n.leftChild < 0:
            return n.prediction
        left, right = nodes[tree, n.leftChild], nodes[tree, n.rightChild]
        if n.split.featureIndex in coalition:
            return below(tree, left.id if x[n.split.featureIndex] <= n.split.leftCategoriesOrThreshold[0] else right.id)
        return (left.rawCount * below(tree, left.id) + right.rawCount * below(tree, right.id)) / (left.rawCount + right.rawCount)
    return sum(w * below(tree, 0) for tree, w in weights.items())


@pytest.mark.parametrize("kind", ["classifier", "regressor"])
def test_values_match_all_coalitions(spark, scratch, kind):
    pick = random.Random(3)
    rows = []
    for _ in range(250):
        x = [pick.choice([0.0, 1.0]), *(round(pick.gauss(0, 1), 1) for _ in range(3))]
        y = x[1] + x[0] * x[2] + pick.gauss(0, 0.3)
        rows.append((Vectors.dense(x), float(y > 0) if kind == "classifier" else y))
    df = spark.createDataFrame(rows, ["features", "label"])
    fit = {"classifier": GBTClassifier, "regressor": GBTRegressor}[kind](maxIter=4, maxDepth=4, seed=1).fit(df)
    path = os.path.join(scratch, "model")
    fit.write().save(path)
    unit = 2.0 if kind == "classifier" else 1.0
    nodes = {(r.treeID, r.nodeData.id): r.nodeData for r in spark.read.parquet(f"{path}/data").collect()}
    weights = {r[0]: r[2] * unit for r in spark.read.parquet(f"{path}/treesMetadata").collect()}
    scored = fit.transform(df).limit(12)
    if kind == "classifier":
        p = vector_to_array("probability")[1]
        scored = scored.withColumn("out", F.log(p / (1 - p)))
    else:
        scored = scored.withColumn("out", F.col("prediction"))
    scored = scored.select("features", "out").collect()
    x = np.array([r.features.toArray() for r in scored])
    values, expected, output = shapley_values(read_leaves(spark, path, unit), x)
    assert np.allclose(output, [r.out for r in scored], atol=1e-9)
    assert np.allclose(values.sum(axis=1) + expected, output, atol=1e-9)
    for row, got in zip(x, values):
        for i in range(4):
            others = [j for j in range(4) if j != i]
            want = sum((_worth(nodes, weights, row, {*c, i}) - _worth(nodes, weights, row, set(c))) / (4 * math.comb(3, size))
                       for size in range(4) for c in itertools.combinations(others, size))
            assert abs(want - got[i]) < 1e-9


def test_rows_keep_their_explanations(spark, scratch):
    """Encoded columns are summed; a null input leaves a model out; ties go by name."""
    df = spark.createDataFrame([(Vectors.dense(float(i % 2), 0.0, 0.0), float(i % 2)) for i in range(20)], ["features", "label"])
    path = os.path.join(scratch, "model")
    GBTRegressor(maxIter=1, maxDepth=1).fit(df).write().save(path)
    model = Explainer(read_leaves(spark, path), ["B__1", "B__2", "A__z"])
    rows = spark.createDataFrame([(1, [1.0, 0.0, 0.0], None, 5.0), (2, None, None, None), (3, [0.0, 0.0, 0.0], 1.0, None)],
                                 "id INT, x_m array<double>, A DOUBLE, B DOUBLE")
    found = {r.id: [tuple(e) for e in r.e] for r in rows.select("id", explained({"m": model}, ["A", "B"], 1).alias("e")).collect()}
    assert found == {1: [("m", 1, "B", 0.5, True, 0.5, 0.0, 1.0)], 2: [], 3: [("m", 1, "B", -0.5, False, 0.5, 0.0, 0.0)]}


def test_factors_are_the_first_explained_features_that_were_provided(spark):
    """Made-up leaves: column i counts i + 1, so that later columns rank first; a null input leaves a model out."""
    leaves = [Leaf(np.array([i]), np.array([0.0]), np.array([np.inf]), np.array([0.5]), i + 1.0) for i in range(4)]
    models = {"m": Explainer(list(leaves), list("ABCD")), "n": Explainer(list(leaves), list("ABCD"))}
    rows = spark.createDataFrame([(1, [1.0, 1.0, 0.0, 1.0], None, 1.0, 1.0, 1.0, None), (2, [0.0] * 4, [1.0] * 4, None, None, None, 2.0),
                                  (3, None, None, 1.0, 1.0, 1.0, 1.0)],
                                 "id INT, x_m array<double>, x_n array<double>, A DOUBLE, B DOUBLE, C DOUBLE, D DOUBLE")
    found = {r.id: [tuple(f) for f in r.f] for r in rows.select("id", factors(models, list("ABCD"), 3, 2).alias("f")).collect()}
    assert found == {1: [("m", "C", "down"), ("m", "B", "up")], 2: [("m", "D", "down"), ("n", "D", "up")], 3: []}


def test_reports_leave_no_array_to_be_walked_row_by_row(spark, small_dir, scratch, monkeypatch):
    """Lambda functions are never compiled and took most of the time."""
    monkeypatch.setattr(explanations, "load_served", lambda *_: None)
    reports = explanations.personal_reports(spark, small_dir, os.path.join(scratch, "none"))
    assert "lambdafunction" not in reports._jdf.queryExecution().optimizedPlan().toString()


def test_entered_values_follow_the_contract(spark, small_dir):
    contract = load_contract(spark.read.parquet(f"{small_dir}/feature_contract.parquet"))
    rows = spark.createDataFrame([({"zz": 1.0, "BMXWT": 80.0, "RIAGENDR": 2.0, "aa": 2.0, "BMXHT": None},), ({"RIAGENDR": 9.0},),
                                  (None,), ({},)], "features map<string, double>")
    found = [[(e.code, e.value, e.value_label) for e in r.e] for r in rows.select(entered_values("features", contract).alias("e")).collect()]
    label = dict(contract.spec("RIAGENDR").options)[2.0]
    assert found == [[("RIAGENDR", 2.0, label), ("BMXWT", 80.0, None), ("aa", 2.0, None), ("zz", 1.0, None)],
                     [("RIAGENDR", 9.0, None)], [], []]


def test_reports_come_without_models(spark, small_dir, scratch, monkeypatch):
    def broken(*_):
        raise OSError("no models")

    monkeypatch.setattr(explanations, "load_served", broken)
    found = explanations.personal_reports(spark, small_dir, os.path.join(scratch, "none"))
    ids = spark.read.parquet(f"{small_dir}/prediction_history.parquet").select("id").distinct().count()
    assert found.count() == ids and found.where("size(factors) != 0").count() == 0


def test_joined_leaves_have_the_values_of_single_ones():
    inf = np.inf
    leaf = lambda columns, above, upto, shares, value: Leaf(*map(np.array, (columns, above, upto, shares)), value)
    tree = [leaf([0], [-inf], [0.0], [0.25], 1.0), leaf([0, 1], [0.0, -inf], [inf, 2.0], [0.75, 0.5], -3.0),
            leaf([0, 1], [0.0, 2.0], [inf, inf], [0.75, 0.5], 5.0)]
    deep = leaf(range(9), [-1.0] * 9, [inf] * 9, [0.9] * 9, 2.0)
    parts = grouped([*tree, deep, *tree])
    assert [type(p) for p in parts] == [LeafGroup, Leaf, LeafGroup]
    x = np.random.default_rng(0).integers(-2, 4, (50, 9)).astype(float)
    for want, got in zip(shapley_values([*tree, deep, *tree], x), shapley_values(parts, x)):
        assert np.allclose(want, got, atol=1e-12)


def test_wide_steps_are_compiled_unless_the_session_has_its_own_limit(spark):
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name)
    try:
        for limit, then in (("65535", "8000"), ("20000", "20000")):
            spark.conf.set(name, limit)
            compile_wide_steps(spark)
            assert spark.conf.get(name) == then
    finally:
        spark.conf.set(name, before)
