"""Path-dependent tree attributions (TreeSHAP) for the MLlib tree ensembles.

For one leaf with value v whose root path tests the distinct features P
(m = |P|), and one row x: o_j is 1 when x takes the path's branch at every
test of feature j, else 0; z_j is the product of the cover ratios (child
weight / parent weight) of those tests. The leaf's path-dependent expectation
for a coalition S is v * prod_{j in S} o_j * prod_{j in P - S} z_j, so its
Shapley value for a feature i in P is

    v * (o_i - z_i) * sum_k c_k * k! (m - 1 - k)! / m!

with c_k the t^k coefficient of prod_{j in P, j != i} (z_j + o_j t).
Summed over leaves and trees this is the exact path-dependent TreeSHAP value
of the positive class: log-odds for boosted trees (MLlib's probability is
1 / (1 + exp(-2 * margin))), probability for a forest (the mean of the
trees' leaf class shares).

The node table comes from the saved model's own node data. Its size is
bounded by the model's settings (trees x 2^(depth + 1) nodes), never by the
data, and is checked before it is broadcast. Rows are explained per Arrow
batch inside the executors with numpy, vectorised over the rows and leaves
of one tree at a time. A row's 0/1 indicators at a leaf form a bit pattern
over the leaf's distinct features; for shallow trees every leaf's
contributions are tabulated per pattern when the tree is compiled, so a row
costs one lookup per leaf.
"""

from __future__ import annotations

import math
import os
import uuid
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.schema import KEY

# Largest node table that is broadcast to the executors (about 100 MB compiled).
MAX_NODES = 4_000_000
# Trees with at most this many distinct features per path get a table of every
# leaf's contributions per 0/1 path pattern (2^slots entries per leaf).
PATTERN_SLOTS = 6
# Upper bound on the boolean work array of one chunk (rows x leaves x depth).
CHUNK_CELLS = 4_000_000

OUTPUT_SCHEMA = "row_id long, feature string, value double, expected_value double, shap_value double"


@dataclass
class CompiledTree:
    """One tree as arrays over its internal nodes and its leaves.

    ``path``/``bit`` (leaves x depth) hold, per step from the root, the
    column of the branch condition (node i left = i, right = n_internal + i,
    padding = 2 * n_internal, always true) and the bit of the distinct-feature
    slot it belongs to (0 for padding); ``full`` has the bits of every slot
    of a leaf. A row's pattern at a leaf has slot bit s set when the row takes
    every step of slot s.
    """

    feature: np.ndarray      # internal nodes: tested feature index
    threshold: np.ndarray    # internal nodes: go left when x <= threshold
    value: np.ndarray        # leaves: output weight (tree weight folded in)
    path: np.ndarray         # leaves x depth
    bit: np.ndarray          # leaves x depth
    full: np.ndarray         # leaves
    slot_feature: np.ndarray  # leaves x max_slots, padding = n_features
    zero: np.ndarray         # leaves x max_slots, padding = 1
    weights: np.ndarray      # leaves x max_slots: k! (m - 1 - k)! / m!, zero for k >= m
    table: np.ndarray | None = None  # leaves x 2^max_slots x max_slots, for shallow trees


def _shapley_weights(m: int, width: int) -> np.ndarray:
    w = np.zeros(width)
    for k in range(m):
        w[k] = math.factorial(k) * math.factorial(m - 1 - k) / math.factorial(m)
    return w


def compile_tree(nodes: dict, scale: float, n_features: int) -> tuple[CompiledTree, float]:
    """Arrays of one tree and its expected output; ``nodes`` maps id -> node dict.

    A node dict holds ``left``, ``right`` (-1 at a leaf), ``feature``,
    ``threshold``, ``cover`` and ``value``.
    """
    internal = sorted(i for i, n in nodes.items() if n["left"] >= 0)
    pos = {i: k for k, i in enumerate(internal)}
    n_int = len(internal)
    leaves = []  # (value, cover, steps), steps = [(condition column, feature, ratio)]
    root = min(nodes)
    stack = [(root, [])]
    while stack:
        i, steps = stack.pop()
        n = nodes[i]
        if n["left"] < 0:
            leaves.append((n["value"], n["cover"], steps))
            continue
        for child, col in ((n["left"], pos[i]), (n["right"], n_int + pos[i])):
            ratio = nodes[child]["cover"] / n["cover"] if n["cover"] > 0 else 0.0
            stack.append((child, steps + [(col, n["feature"], ratio)]))
    depth = max(1, max(len(s) for _, _, s in leaves))
    slots_per_leaf = [sorted({f for _, f, _ in s}) for _, _, s in leaves]
    width = max(1, max(len(s) for s in slots_per_leaf))
    n_leaves = len(leaves)
    path = np.full((n_leaves, depth), 2 * n_int, dtype=np.int32)
    bit = np.zeros((n_leaves, depth), dtype=np.uint32)
    full = np.zeros(n_leaves, dtype=np.uint32)
    slot_feature = np.full((n_leaves, width), n_features, dtype=np.int32)
    zero = np.ones((n_leaves, width))
    weights = np.zeros((n_leaves, width))
    value = np.zeros(n_leaves)
    root_cover = nodes[root]["cover"]
    expected = 0.0
    for li, ((v, cover, steps), feats) in enumerate(zip(leaves, slots_per_leaf)):
        value[li] = v * scale
        expected += v * scale * (cover / root_cover if root_cover > 0 else 0.0)
        index = {f: s for s, f in enumerate(feats)}
        for d, (col, f, ratio) in enumerate(steps):
            path[li, d] = col
            bit[li, d] = 1 << index[f]
            zero[li, index[f]] *= ratio
        slot_feature[li, :len(feats)] = feats
        full[li] = (1 << len(feats)) - 1
        weights[li] = _shapley_weights(len(feats), width)
    feature = np.array([nodes[i]["feature"] for i in internal], dtype=np.int32)
    threshold = np.array([nodes[i]["threshold"] for i in internal], dtype=np.float64)
    tree = CompiledTree(feature, threshold, value, path, bit, full, slot_feature, zero, weights)
    if width <= PATTERN_SLOTS:
        tree.table = _pattern_table(tree, n_features)
    return tree, expected


def _leaf_contributions(one: np.ndarray, zero: np.ndarray, weights: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Per (row, leaf, slot) Shapley contribution, given the 0/1 path indicators ``one``."""
    b, n_leaves, width = one.shape
    # q: coefficients of prod_j (z_j + o_j t), b x leaves x (width + 1)
    q = np.zeros((b, n_leaves, width + 1))
    q[:, :, 0] = 1.0
    for s in range(width):
        shifted = q[:, :, :-1] * one[:, :, s, None]
        q *= zero[None, :, s, None]
        q[:, :, 1:] += shifted
    contrib = np.empty((b, n_leaves, width))
    for i in range(width):
        z = zero[:, i]
        o = one[:, :, i]
        # q / (z_i + t) where o_i = 1, divided top-down (stable for z <= 1) ...
        r = np.empty((b, n_leaves, width))
        r[:, :, width - 1] = q[:, :, width]
        for k in range(width - 1, 0, -1):
            r[:, :, k - 1] = q[:, :, k] - z[None, :] * r[:, :, k]
        w_one = (r * weights[None]).sum(axis=2)
        # ... and q / z_i where o_i = 0
        with np.errstate(divide="ignore", invalid="ignore"):
            by_zero = np.where(z[:, None] > 0, weights / z[:, None], 0.0)
        w_zero = (q[:, :, :width] * by_zero[None]).sum(axis=2)
        contrib[:, :, i] = value[None, :] * (o - z[None, :]) * np.where(o > 0, w_one, w_zero)
    return contrib


def _pattern_table(tree: CompiledTree, n_features: int) -> np.ndarray:
    """Contributions of every leaf for every 0/1 pattern of its slots: leaves x 2^width x width."""
    n_leaves, width = tree.zero.shape
    bits = (np.arange(2 ** width)[:, None] >> np.arange(width)[None, :]) & 1
    one = np.broadcast_to(bits[:, None, :], (2 ** width, n_leaves, width)).astype(np.float64)
    one = one * (tree.slot_feature < n_features)[None]
    return np.ascontiguousarray(_leaf_contributions(one, tree.zero, tree.weights, tree.value).transpose(1, 0, 2))


def tree_attributions_array(trees: list[CompiledTree], x: np.ndarray, n_features: int) -> np.ndarray:
    """Attributions (rows x features) of the rows ``x`` (NaN goes right, as in MLlib)."""
    n_rows = x.shape[0]
    phi = np.zeros((n_rows, n_features + 1))
    for t in trees:
        n_leaves, depth = t.path.shape
        width = t.zero.shape[1]
        # padding slots point at the extra column n_features, dropped at the end
        scatter = np.zeros((n_leaves * width, n_features + 1))
        scatter[np.arange(n_leaves * width), t.slot_feature.reshape(-1)] = 1.0
        step = max(1, CHUNK_CELLS // max(1, n_leaves * depth))
        for lo in range(0, n_rows, step):
            xs = x[lo:lo + step]
            b = xs.shape[0]
            if t.feature.size:
                left = xs[:, t.feature] <= t.threshold
                cond = np.concatenate([left, ~left, np.ones((b, 1), dtype=bool)], axis=1)
            else:
                cond = np.ones((b, 1), dtype=bool)
            missed = np.where(cond[:, t.path], np.uint32(0), t.bit[None])  # b x leaves x depth
            pattern = t.full[None] & ~np.bitwise_or.reduce(missed, axis=2)
            if t.table is not None:
                contrib = t.table[np.arange(n_leaves)[None, :], pattern]
            else:
                # padding slots keep bit 0: factor 1 + 0 t
                one = ((pattern[:, :, None] >> np.arange(width, dtype=np.uint32)) & 1).astype(np.float64)
                contrib = _leaf_contributions(one, t.zero, t.weights, t.value)
            phi[lo:lo + b] += contrib.reshape(b, -1) @ scatter
    return phi[:, :n_features]


def _node_table(model, spark: SparkSession, scratch: str, saved: str | None = None) -> list:
    """The model's saved nodes (treeID, id, value fields), size-checked before collection.

    ``saved`` is a folder the model was already written to; otherwise it is
    written to a fresh folder below ``scratch``.
    """
    if saved is None:
        saved = os.path.join(scratch, uuid.uuid4().hex)
        model.write().save(saved)
    nodes = spark.read.parquet(os.path.join(saved, "data"))
    bound = len(model.trees) * (2 ** (model.getMaxDepth() + 1) - 1)
    count = nodes.count()
    if count > min(bound, MAX_NODES):
        raise ValueError(f"tree table has {count} nodes; the broadcast budget is {min(bound, MAX_NODES)}")
    if nodes.filter(F.col("nodeData.split.numCategories") >= 0).limit(1).count():
        raise NotImplementedError("categorical splits are not supported")
    return nodes.select(
        "treeID", F.col("nodeData.id").alias("id"), F.col("nodeData.prediction").alias("prediction"),
        F.col("nodeData.impurityStats").alias("stats"), F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"), F.col("nodeData.split.featureIndex").alias("feature"),
        F.get(F.col("nodeData.split.leftCategoriesOrThreshold"), 0).alias("threshold"),
    ).collect()


def compile_ensemble(model, spark: SparkSession, scratch: str,
                     saved: str | None = None) -> tuple[list[CompiledTree], float]:
    """Compiled trees and the expected output of a GBT or random forest classification model."""
    boosted = isinstance(model, GBTClassificationModel)
    weights = list(model.treeWeights)
    n_features = model.numFeatures
    by_tree: dict[int, dict] = {}
    for r in _node_table(model, spark, scratch, saved):
        stats = list(r["stats"])
        if boosted:
            cover, value = stats[0], r["prediction"]
        else:
            cover = float(sum(stats))
            value = stats[1] / cover if cover > 0 and len(stats) > 1 else 0.0
        by_tree.setdefault(r["treeID"], {})[r["id"]] = {
            "left": r["left"], "right": r["right"], "feature": r["feature"],
            "threshold": r["threshold"], "cover": cover, "value": value}
    trees, expected = [], 0.0
    for tid in sorted(by_tree):
        scale = 2.0 * weights[tid] if boosted else 1.0 / len(weights)
        t, e = compile_tree(by_tree[tid], scale, n_features)
        trees.append(t)
        expected += e
    return trees, expected


def attributions(model, df: DataFrame, inputs: list[str], names: list[str], scratch: str,
                 key_col: str = KEY, saved: str | None = None) -> DataFrame:
    """Long attributions (row_id, feature, value, expected_value, shap_value) of ``df``'s rows.

    ``inputs`` are the model's vector columns in order, ``names`` the
    reported feature names; ``saved`` is a folder holding the saved model.
    """
    trees, expected = compile_ensemble(model, df.sparkSession, scratch, saved)
    return attribute_rows(df, trees, expected, inputs, names, key_col)


def attribute_rows(df: DataFrame, trees: list[CompiledTree], expected: float, inputs: list[str], names: list[str],
                   key_col: str = KEY) -> DataFrame:
    """:func:`attributions` by compiled trees whose expected output is ``expected``."""
    shared = df.sparkSession.sparkContext.broadcast(trees)
    n_features = len(inputs)
    feature_names = list(names)

    def explain(batches):
        compiled = shared.value
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[inputs].to_numpy(dtype=np.float64, na_value=np.nan)
            phi = tree_attributions_array(compiled, x, n_features)
            yield pd.DataFrame({
                key_col: np.repeat(pdf[key_col].to_numpy(), n_features),
                "feature": np.tile(feature_names, len(pdf)),
                "value": x.reshape(-1),
                "expected_value": expected,
                "shap_value": phi.reshape(-1),
            })

    schema = OUTPUT_SCHEMA.replace("row_id", key_col)
    return df.select(key_col, *[F.col(c).cast("double") for c in inputs]).mapInPandas(explain, schema)
