"""Exact Shapley values of boosted trees: what each feature adds to one person's output.

A coalition of features is worth the ensemble's output when a split on a feature outside the coalition
follows both branches, weighted by the training rows that went each way.  In one leaf each column on its path
then counts with 1 or 0 (the person's value leads there or not) inside a coalition, and with a fixed share
outside.  Shapley values of such products follow from sums over coalition sizes, so no coalition is listed.

The trees are a model artifact of fixed size and are sent to every task; people are explained in
Arrow batches where their rows are.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

EXPLAINED = pa.list_(pa.struct([
    ("model", pa.string()), ("rank", pa.int32()), ("feature", pa.string()), ("contribution", pa.float64()),
    ("user_provided", pa.bool_()), ("base_value", pa.float64()), ("remainder", pa.float64()), ("output", pa.float64())]))
FACTORS = pa.list_(pa.struct([("model", pa.string()), ("feature", pa.string()), ("direction", pa.string())]))


@dataclass
class Leaf:
    """What a leaf adds to the output, and per column on its path the value range and the share of rows that lead to it."""
    columns: np.ndarray
    above: np.ndarray
    upto: np.ndarray
    shares: np.ndarray
    value: float


@dataclass
class LeafGroup:
    """Leaves with few splits among them, and their summed values and outputs for every set of answers to these splits."""
    splits: list[tuple[int, float]]
    columns: np.ndarray
    values: np.ndarray
    outputs: np.ndarray
    expected: float


@dataclass
class Explainer:
    """A boosted ensemble with the base feature of each of its input columns."""
    leaves: list[Leaf | LeafGroup]
    columns: list[str]

    def __post_init__(self) -> None:
        self.leaves = grouped(self.leaves)
        bases = [c.split("__")[0] for c in self.columns]
        self.features = sorted(set(bases))
        self.base = np.array([self.features.index(b) for b in bases])


def read_leaves(spark: SparkSession, stage_path: str, unit: float = 1.0) -> list[Leaf]:
    """The leaves of a saved gradient-boosted model; outputs are multiplied by unit."""
    nodes = spark.read.parquet(f"{stage_path}/data").selectExpr(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.rawCount", "nodeData.leftChild", "nodeData.rightChild",
        "nodeData.split.featureIndex", "get(nodeData.split.leftCategoriesOrThreshold, 0) AS threshold").collect()
    weights = {r[0]: r[2] for r in spark.read.parquet(f"{stage_path}/treesMetadata").collect()}
    by_place = {(n.treeID, n.id): n for n in nodes}
    leaves = []
    for tree in sorted(weights):
        open_nodes = [(by_place[tree, 0], {})]
        while open_nodes:
            node, path = open_nodes.pop()
            if node.leftChild < 0:
                ranges = np.array([path[c] for c in sorted(path)], float).reshape(-1, 3)
                leaves.append(Leaf(np.array(sorted(path), int), *ranges.T, unit * weights[tree] * node.prediction))
                continue
            above, upto, share = path.get(node.featureIndex, (-np.inf, np.inf, 1.0))
            left, right = by_place[tree, node.leftChild], by_place[tree, node.rightChild]
            part = left.rawCount / (left.rawCount + right.rawCount)
            open_nodes.append((left, path | {node.featureIndex: (above, min(upto, node.threshold), share * part)}))
            open_nodes.append((right, path | {node.featureIndex: (max(above, node.threshold), upto, share * (1 - part))}))
    return leaves


def _path_values(inside: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Shapley values of a leaf of value 1, for rows that say which columns lead to it."""
    size = len(shares)
    out = np.empty(inside.shape)
    for i in range(size):
        # by_size[s]: sum over the coalitions of s other columns
        by_size = np.zeros((size, len(inside)))
        by_size[0] = 1
        for j in set(range(size)) - {i}:
            grown = by_size * shares[j]
            grown[1:] += by_size[:-1] * inside[:, j]
            by_size = grown
        chance = np.array([1 / (size * comb(size - 1, s)) for s in range(size)])
        out[:, i] = (inside[:, i] - shares[i]) * (chance @ by_size)
    return out


def _splits(leaf: Leaf) -> set[tuple[int, float]]:
    return {(int(c), float(t)) for c, t in zip([*leaf.columns] * 2, [*leaf.above, *leaf.upto]) if np.isfinite(t)}


def _group(leaves: list[Leaf], splits: list[tuple[int, float]]) -> LeafGroup:
    answers = np.arange(1 << len(splits))[:, None] >> np.arange(len(splits)) & 1 == 1
    below = {split: answers[:, i] for i, split in enumerate(splits)}
    columns = sorted({c for c, _ in splits})
    values, outputs = np.zeros((len(columns), len(answers))), np.zeros(len(answers))
    for leaf in leaves:
        inside = np.ones((len(answers), len(leaf.columns)))
        for i, (column, above, upto) in enumerate(zip(leaf.columns, leaf.above, leaf.upto)):
            inside[:, i] = below.get((column, upto), True) & ~below.get((column, above), np.False_)
        values[np.searchsorted(columns, leaf.columns)] += _path_values(inside, leaf.shares).T * leaf.value
        outputs += leaf.value * inside.all(axis=1)
    return LeafGroup(splits, np.array(columns, int), values, outputs, sum(leaf.value * leaf.shares.prod() for leaf in leaves))


def grouped(leaves: Sequence[Leaf | LeafGroup], most_splits: int = 8) -> list[Leaf | LeafGroup]:
    """Join neighbouring leaves, such as those of one shallow tree, while they have at most most_splits splits.

    A leaf with more splits than that stays as it is: its table would be too large.
    """
    out, members, splits = [], [], set()
    for leaf in [*leaves, None]:
        own = _splits(leaf) if isinstance(leaf, Leaf) else None
        if members and (own is None or len(splits | own) > most_splits):
            out.append(_group(members, sorted(splits)))
            members, splits = [], set()
        if own is not None and len(own) <= most_splits:
            members.append(leaf)
            splits |= own
        elif leaf is not None:
            out.append(leaf)
    return out


def shapley_values(leaves: Sequence[Leaf | LeafGroup], x: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
    """Per row and column the Shapley values, the expected output, and each row's output."""
    x = np.ascontiguousarray(x.T)
    values, output, expected = np.zeros(x.shape), np.zeros(x.shape[1]), 0.0
    for leaf in leaves:
        codes = np.zeros(x.shape[1], np.int64)
        if isinstance(leaf, LeafGroup):
            for bit, (column, threshold) in enumerate(leaf.splits):
                codes |= (x[column] <= threshold).astype(np.int64) << bit
            for column, shared in zip(leaf.columns, leaf.values):
                values[column] += shared[codes]
            output += leaf.outputs[codes]
            expected += leaf.expected
            continue
        size = len(leaf.columns)
        for bit, (column, above, upto) in enumerate(zip(leaf.columns, leaf.above, leaf.upto)):
            codes |= ((x[column] <= upto) & ~(x[column] <= above)).astype(np.int64) << bit
        # Rows that enter the path at the same columns share their values.
        kinds = np.arange(1 << size) if 1 << size <= x.shape[1] else np.unique(codes)
        shared = _path_values((kinds[:, None] >> np.arange(size) & 1).astype(float), leaf.shares) * leaf.value
        values[leaf.columns] += shared[np.searchsorted(kinds, codes)].T
        output += leaf.value * (codes == (1 << size) - 1)
        expected += leaf.value * leaf.shares.prod()
    return values.T, expected, output


def model_inputs(rows: DataFrame, pipelines: dict[str, PipelineModel]) -> DataFrame:
    """Add an array column x_NAME for every model: the columns that its trees see, after its own preparation."""
    for name, pipeline in pipelines.items():
        keep = rows.columns
        rows = PipelineModel(stages=pipeline.stages[:-1]).transform(rows).select(
            *keep, vector_to_array("features").alias(f"x_{name}"))
    return rows


def _strongest(explainers: dict[str, Explainer], place: dict[str, int], top_n: int, given: pa.Array,
               inputs: Sequence[pa.Array]) -> tuple[np.ndarray, list[pa.Array]]:
    """The top_n features of each model and row: their rows in ascending order, and the fields of EXPLAINED."""
    entered = given.flatten().to_numpy(zero_copy_only=False).reshape(len(given), -1)
    parts = [(np.empty(0, int), [pa.array([], f.type) for f in EXPLAINED.value_type])]
    for (name, model), column in zip(explainers.items(), inputs):
        rows = np.flatnonzero(column.is_valid().to_numpy(zero_copy_only=False))
        if not len(rows):
            continue
        x = column.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
        values, expected, output = shapley_values(model.leaves, x)
        summed = np.zeros((len(rows), len(model.features)))
        for column, base in enumerate(model.base):
            summed[:, base] += values[:, column]
        order = np.argsort(-np.abs(summed), axis=1, kind="stable")
        top = order[:, :top_n]
        rest = np.take_along_axis(summed, order[:, top_n:], 1).sum(axis=1)
        k = top.shape[1]
        known = np.array([place.get(f, -1) for f in model.features])
        parts.append((np.repeat(rows, k), [
            pa.repeat(name, top.size), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))),
            pa.array(model.features).take(pa.array(top.ravel())), pa.array(np.take_along_axis(summed, top, 1).ravel()),
            pa.array((entered[rows[:, None], known[top]] & (known[top] >= 0)).ravel()),
            pa.array(np.full(top.size, expected)), pa.array(np.repeat(rest, k)), pa.array(np.repeat(output, k))]))
    rows = np.concatenate([part[0] for part in parts])
    order = np.argsort(rows, kind="stable")
    return rows[order], [pa.concat_arrays(field).take(pa.array(order)) for field in zip(*(part[1] for part in parts))]


def _lists(rows: np.ndarray, n: int, fields: list[pa.Array], kind: pa.ListType) -> pa.Array:
    ends = np.r_[0, np.cumsum(np.bincount(rows, minlength=n))].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(fields, fields=list(kind.value_type)))


def _given(provided: Sequence[str]) -> tuple[Column, dict[str, int]]:
    return F.array(*(F.col(c).isNotNull() for c in provided)), {c: i for i, c in enumerate(provided)}


def explained(explainers: dict[str, Explainer], provided: Sequence[str], top_n: int = 8) -> Column:
    """For each row of model_inputs the top_n base features of every model, by absolute contribution, ties by name.

    Encoded columns are summed to their base feature.  A model whose x column is null is left out for that row.
    The columns named in provided hold what the person entered; null means not provided.
    """
    given, place = _given(provided)

    @F.arrow_udf(from_arrow_type(EXPLAINED))
    def explain(given: pa.Array, *inputs: pa.Array) -> pa.Array:
        rows, fields = _strongest(explainers, place, top_n, given, inputs)
        return _lists(rows, len(given), fields, EXPLAINED)

    return explain(given, *(F.col(f"x_{name}") for name in explainers))


def factors(explainers: dict[str, Explainer], provided: Sequence[str], top_n: int = 8, shown: int = 6) -> Column:
    """Of what explained finds for each row, the first features of every model that the person provided, shown at most."""
    given, place = _given(provided)

    @F.arrow_udf(from_arrow_type(FACTORS))
    def shorten(given: pa.Array, *inputs: pa.Array) -> pa.Array:
        rows, (model, rank, feature, contribution, own, *_) = _strongest(explainers, place, top_n, given, inputs)
        own = own.to_numpy(zero_copy_only=False)
        # Every model starts at rank 1: how many of its features were provided up to each.
        before = np.cumsum(own) - own
        starts = np.maximum.accumulate(np.where(rank.to_numpy() == 1, np.arange(len(rows)), 0))
        kept = np.flatnonzero(own & (before - before[starts] < shown))
        at = pa.array(kept)
        up = pa.array((contribution.to_numpy()[kept] <= 0).astype(int))
        return _lists(rows[kept], len(given), [model.take(at), feature.take(at), pa.array(["up", "down"]).take(up)], FACTORS)

    return shorten(given, *(F.col(f"x_{name}") for name in explainers))
