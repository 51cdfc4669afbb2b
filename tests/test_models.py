"""Model-side invariants: explanation additivity, principal components, k-means fixed point."""

import os
import random

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from cohortlab.operators import explain as X


def test_path_attribution_adds_up_to_the_margin(spark, scratch):
    rnd = random.Random(11)
    rows = []
    for _ in range(300):
        x = [rnd.gauss(0, 1) for _ in range(4)]
        rows.append((Vectors.dense(x), float(x[0] + 0.5 * x[1] + rnd.gauss(0, 0.5) > 0)))
    df = spark.createDataFrame(rows, ["features", "label"])
    model = GBTClassifier(maxIter=15, maxDepth=3, seed=1).fit(df)
    path = os.path.join(scratch, "gbt")
    model.write().overwrite().save(path)
    trees = X.tree_tables(spark, path)
    pred = model.transform(df).select(vector_to_array("features").alias("x"),
                                      vector_to_array("rawPrediction")[1].alias("m")).collect()
    x = np.array([r["x"] for r in pred])
    contrib, base = X.path_contributions(x, trees)
    margin = np.array([r["m"] for r in pred])
    assert np.allclose(contrib.sum(axis=1) + base, margin, atol=1e-9)


def test_relative_magnitude_has_a_floor(spark):
    rows = [(1, "longevity", 1, "A", 2.0, 0.1, True), (1, "longevity", 2, "B", -0.05, 0.1, True),
            (1, "longevity", 3, "C", 9.0, 0.1, False), (2, "longevity", 1, "A", 0.0, 0.1, True)]
    df = spark.createDataFrame(rows, X.EXPLAIN_SCHEMA)
    got = {(r["id"], r["feature"]): r["relative_pct"] for r in X.with_relative_magnitude(df).collect()}
    assert got == {(1, "A"): 100.0, (1, "B"): 6.0, (2, "A"): 0.0}
