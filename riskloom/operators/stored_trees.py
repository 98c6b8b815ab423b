"""Scores and attributions from tree models that are stored as a table of linked nodes.

One row per node: its id, the model and tree it belongs to, and either the
feature, threshold and ids of its two children, or a leaf's value. A row goes
left when its value is below the threshold. A missing value goes right.

A model's nodes are few and don't grow with the data. Their number is checked
before they are collected and broadcast, and rows are scored in Arrow batches.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from riskloom.operators import treeshap
from riskloom.schema import FEATURES, KEY


@dataclass(frozen=True)
class StoredTree:
    """One tree as arrays over its nodes, the root first; a leaf's children are itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Value of the leaf that each row of ``x`` reaches."""
        at, rows = np.zeros(len(x), dtype=np.int64), np.arange(len(x))
        while True:
            below = x[rows, self.feature[at]] < self.threshold[at]
            after = np.where(below, self.left[at], self.right[at])
            if (after == at).all():
                return self.value[at]
            at = after

    def compiled(self, n_features: int) -> tuple[treeshap.CompiledTree, float]:
        """The tree for :mod:`riskloom.operators.treeshap`, which goes left at or below a threshold."""
        at_most = np.nextafter(self.threshold, -np.inf)
        leaf = self.left == np.arange(len(self.left))
        nodes = {i: {"left": -1 if leaf[i] else int(self.left[i]), "right": int(self.right[i]), "feature": int(self.feature[i]),
                     "threshold": at_most[i], "cover": float(self.cover[i]), "value": self.value[i]}
                 for i in range(len(self.left))}
        return treeshap.compile_tree(nodes, 1.0, n_features)


def _linked(rows: dict, features: list[str]) -> StoredTree:
    roots = [r["node_id"] for r in rows.values() if r["depth"] == 0]
    if len(roots) != 1:
        raise ValueError(f"a tree needs one root, found {roots}")
    order = roots
    for node_id in order:
        node = rows[node_id]
        if not node["is_leaf"]:
            order += [node["left_id"], node["right_id"]]
    place = {node_id: i for i, node_id in enumerate(order)}
    if len(place) != len(order) or len(place) != len(rows):
        raise ValueError(f"the nodes below {roots[0]} are not one tree")
    held = [rows[node_id] for node_id in order]
    child = lambda side: np.array([i if r["is_leaf"] else place[r[side]] for i, r in enumerate(held)])
    return StoredTree(np.array([0 if r["is_leaf"] else features.index(r["feature"]) for r in held]),
                      np.array([r["threshold"] for r in held], dtype=float), child("left_id"), child("right_id"),
                      np.array([r["value"] for r in held], dtype=float), np.array([r["cover"] for r in held], dtype=float))


def read_trees(nodes: DataFrame, features: list[str] = FEATURES) -> dict[str, list[StoredTree]]:
    """The trees of every model in a node table, by model id. Identical rows count once."""
    distinct = nodes.distinct()
    if (n := distinct.count()) > treeshap.MAX_NODES:
        raise ValueError(f"the tree table has {n} nodes; at most {treeshap.MAX_NODES} are broadcast")
    rows: dict[tuple, dict] = defaultdict(dict)
    for r in distinct.collect():
        rows[r["promoted_model_id"], r["tree"]][r["node_id"]] = r
    models = defaultdict(list)
    for model_id, tree in sorted(rows):
        models[model_id].append(_linked(rows[model_id, tree], list(features)))
    return dict(models)


def tree_margins(df: DataFrame, models: dict[str, list[StoredTree]], model_col: str,
                 features: list[str] = FEATURES) -> DataFrame:
    """Replace the feature columns by ``margin``, the log-odds by the trees of the model that the row names.

    The margin is null for a row whose model has no trees.
    """
    shared = df.sparkSession.sparkContext.broadcast(models)
    kept = [c for c in df.columns if c not in features]
    schema = T.StructType([df.schema[c] for c in kept]).add("margin", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.column_stack([batch.column(f).to_numpy(zero_copy_only=False).astype(float) for f in features])
            named = np.array(batch.column(model_col).to_pylist(), dtype=object)
            margin, known = np.zeros(len(x)), np.zeros(len(x), dtype=bool)
            for model_id, trees in shared.value.items():
                rows = np.flatnonzero(named == model_id)
                known[rows] = True
                for tree in trees:
                    margin[rows] += tree.scores(x[rows])
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(margin, mask=~known)],
                                             names=[*kept, "margin"])

    return df.mapInArrow(run, schema)


def margin_attributions(df: DataFrame, trees: list[StoredTree], features: list[str] = FEATURES,
                        key_col: str = KEY) -> DataFrame:
    """Exact Shapley values of every row's margin: (key, feature, value, expected_value, shap_value)."""
    compiled = [tree.compiled(len(features)) for tree in trees]
    return treeshap.attribute_rows(df, [t for t, _ in compiled], sum(e for _, e in compiled), features, features, key_col)
