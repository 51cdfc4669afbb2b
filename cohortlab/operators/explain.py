"""Per-row additive explanations of tree-ensemble models (path attribution).

For every tree, each split on a row's decision path moves the expected value from
the parent node to the child; that change is credited to the split's feature and
scaled by the tree weight.  The credits plus the weighted root values (the base
value) add up exactly to the model's raw margin.  Columns produced by one-hot
encoding are regrouped to their base feature.

Trees are read from the saved model's node table (a model artifact, bounded by the
ensemble size) and broadcast; rows are explained in Arrow batches by
``mapInPandas``, so the work is distributed with the data.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EXPLAIN_SCHEMA = ("id BIGINT, model STRING, rank INT, feature STRING, contribution DOUBLE, "
                  "base_value DOUBLE, user_provided BOOLEAN")


def with_relative_magnitude(explained: DataFrame, floor_pct: float = 6.0) -> DataFrame:
    """Bar length of each shown contribution: |v| relative to the person's largest shown
    |v| for that model, in percent, never below ``floor_pct`` (0 when all are 0).

    Only the contributions the person provided are shown, so the scale is taken over
    those; the window spans one person's few rows.
    """
    from pyspark.sql import Window

    shown = explained.filter(F.col("user_provided"))
    top = F.max(F.abs("contribution")).over(Window.partitionBy("id", "model"))
    rel = F.when(top > 0, F.greatest(F.lit(floor_pct), 100.0 * F.abs("contribution") / top)).otherwise(F.lit(0.0))
    return shown.withColumn("relative_pct", rel)


def tree_tables(spark: SparkSession, stage_path: str) -> dict:
    """Node arrays (feature, threshold, children, value) and weights of a saved tree ensemble."""
    nodes = (spark.read.parquet(f"{stage_path}/data")
             .select("treeID", "nodeData.id", "nodeData.prediction", "nodeData.leftChild",
                     "nodeData.rightChild", "nodeData.split.featureIndex",
                     F.try_element_at("nodeData.split.leftCategoriesOrThreshold", F.lit(1)).alias("threshold"))
             .toPandas())
    try:
        meta = spark.read.parquet(f"{stage_path}/treesMetadata").toPandas()
        weights = dict(zip(meta["_1"].astype(int), meta["_3"].astype(float)))
    except Exception:
        weights = {}
    n_trees = int(nodes["treeID"].max()) + 1
    width = int(nodes["id"].max()) + 1
    feat = np.full((n_trees, width), -1, dtype=np.int64)
    thr = np.zeros((n_trees, width))
    left = np.zeros((n_trees, width), dtype=np.int64)
    right = np.zeros((n_trees, width), dtype=np.int64)
    value = np.zeros((n_trees, width))
    t, i = nodes["treeID"].to_numpy(int), nodes["id"].to_numpy(int)
    is_split = nodes["leftChild"].to_numpy() >= 0
    feat[t, i] = np.where(is_split, nodes["featureIndex"].fillna(-1).to_numpy(int), -1)
    thr[t, i] = nodes["threshold"].fillna(0.0).to_numpy(float)
    left[t, i] = nodes["leftChild"].to_numpy(int)
    right[t, i] = nodes["rightChild"].to_numpy(int)
    value[t, i] = nodes["prediction"].to_numpy(float)
    w = np.array([weights.get(k, 1.0) for k in range(n_trees)])
    if not weights:
        w = w / n_trees  # an unweighted forest averages its trees
    return {"feat": feat, "thr": thr, "left": left, "right": right, "value": value, "w": w}


def path_contributions(x: np.ndarray, trees: dict) -> tuple[np.ndarray, float]:
    """Per-row, per-column credits and the base value; credits + base = raw margin."""
    n, d = x.shape
    contrib = np.zeros((n, d))
    rows = np.arange(n)
    feat, thr, left, right, value, w = (trees[k] for k in ("feat", "thr", "left", "right", "value", "w"))
    base = float(np.sum(w * value[:, 0]))
    for t in range(feat.shape[0]):
        node = np.zeros(n, dtype=np.int64)
        while True:
            f = feat[t, node]
            inner = f >= 0
            if not inner.any():
                break
            fx = x[rows, np.where(inner, f, 0)]
            child = np.where(fx <= thr[t, node], left[t, node], right[t, node])
            child = np.where(inner, child, node)
            delta = w[t] * (value[t, child] - value[t, node])
            contrib[rows[inner], f[inner]] += delta[inner]  # each row occurs once
            node = child
    return contrib, base


def explain_rows(vectors: DataFrame, trees: dict, columns: Sequence[str], model_name: str,
                 top_n: int = 8) -> DataFrame:
    """Top ``top_n`` base-feature contributions per row.

    ``vectors`` holds ``id``, ``x`` (array of the model's input columns) and
    ``provided`` (codes the person actually gave).
    """
    bases = sorted({c.split("__")[0] for c in columns})
    group = np.zeros((len(columns), len(bases)))
    for j, c in enumerate(columns):
        group[j, bases.index(c.split("__")[0])] = 1.0
    spark = vectors.sparkSession
    b_trees = spark.sparkContext.broadcast(trees)
    # Ship this module's kernel with the task so executors need no installed package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tr = b_trees.value
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.vstack(pdf["x"].to_numpy()).astype(float)
            contrib, base = path_contributions(x, tr)
            by_base = contrib @ group
            order = np.argsort(-np.abs(by_base), axis=1, kind="stable")[:, :top_n]
            k = order.shape[1]
            ids = np.repeat(pdf["id"].to_numpy(), k)
            names = np.array(bases, dtype=object)[order.ravel()]
            vals = np.take_along_axis(by_base, order, axis=1).ravel()
            provided = [set(p) if p is not None else set() for p in pdf["provided"]]
            given = [names[i] in provided[i // k] for i in range(len(names))]
            yield pd.DataFrame({"id": ids, "model": model_name, "rank": np.tile(np.arange(1, k + 1), len(pdf)),
                                "feature": names, "contribution": vals, "base_value": base,
                                "user_provided": given})

    return vectors.select("id", "x", "provided").mapInPandas(run, EXPLAIN_SCHEMA)


def model_vectors(model, rows: DataFrame) -> DataFrame:
    """Run a fitted pipeline's preparation stages and expose the input vector as an array."""
    from pyspark.ml import PipelineModel

    prep = PipelineModel(stages=list(model.stages[:-1]))
    return prep.transform(rows).select("id", "provided", vector_to_array("features").alias("x"))
