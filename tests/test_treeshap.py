"""Tree attributions against exact Shapley values by subset enumeration, and local accuracy.

The brute force evaluates the path-dependent expectation of every coalition
by walking each tree (a tested feature in the coalition follows the row, any
other splits the weight by cover) and forms Shapley values from all subsets.
Local accuracy checks that the expected value plus the attributions equals
MLlib's own log-odds (boosted trees) or positive probability (forest).
"""

import itertools
import math

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from riskloom.operators import treeshap

INPUTS = ["a", "b", "c", "d"]


def _table(spark, n=300, seed=7):
    rnd = np.random.default_rng(seed)
    x = rnd.normal(size=(n, 4))
    y = ((x[:, 0] > 0.3) & (x[:, 1] < 0.5) | (x[:, 2] * x[:, 0] > 1.0)).astype(float)
    w = np.where(y > 0, 3.0, 1.0)
    rows = [(int(i), *map(float, x[i]), float(y[i]), float(w[i])) for i in range(n)]
    # odd rows: a missing value, repeated rows and values exactly on a likely threshold
    rows += [(n, float("nan"), 0.1, -0.2, 1.0, 1.0, 1.0), (n + 1, 0.0, 0.0, 0.0, 0.0, 0.0, 1.0),
             (n + 2, 0.0, 0.0, 0.0, 0.0, 0.0, 1.0)]
    df = spark.createDataFrame(rows, "row_id long, a double, b double, c double, d double, label double, w double")
    return VectorAssembler(inputCols=INPUTS, outputCol="features", handleInvalid="keep").transform(df)


def _nodes(model, spark, scratch):
    by_tree = {}
    boosted = "GBT" in type(model).__name__
    for r in treeshap._node_table(model, spark, scratch):
        stats = list(r["stats"])
        cover = stats[0] if boosted else sum(stats)
        value = r["prediction"] if boosted else stats[1] / cover
        by_tree.setdefault(r["treeID"], {})[r["id"]] = (r["left"], r["right"], r["feature"], r["threshold"], cover, value)
    return by_tree


def _expectation(nodes, i, x, coalition):
    left, right, f, thr, cover, value = nodes[i]
    if left < 0:
        return value
    if f in coalition:
        return _expectation(nodes, left if x[f] <= thr else right, x, coalition)
    lc, rc = nodes[left][4], nodes[right][4]
    return (lc * _expectation(nodes, left, x, coalition) + rc * _expectation(nodes, right, x, coalition)) / cover


def _brute_force(model, spark, scratch, x):
    boosted = "GBT" in type(model).__name__
    weights = list(model.treeWeights)
    trees = _nodes(model, spark, scratch)
    n = x.shape[1]
    phi = np.zeros(x.shape)
    for tid, nodes in trees.items():
        scale = 2.0 * weights[tid] if boosted else 1.0 / len(weights)
        root = min(nodes)
        for r in range(x.shape[0]):
            for i in range(n):
                others = [j for j in range(n) if j != i]
                for size in range(n):
                    w = math.factorial(size) * math.factorial(n - size - 1) / math.factorial(n)
                    for s in itertools.combinations(others, size):
                        gain = (_expectation(nodes, root, x[r], set(s) | {i})
                                - _expectation(nodes, root, x[r], set(s)))
                        phi[r, i] += scale * w * gain
    return phi


def _wide(long_df):
    rows = long_df.collect()
    keys = sorted({r["row_id"] for r in rows})
    pos = {k: i for i, k in enumerate(keys)}
    out = np.zeros((len(keys), len(INPUTS)))
    for r in rows:
        out[pos[r["row_id"]], INPUTS.index(r["feature"])] = r["shap_value"]
    return keys, out, rows[0]["expected_value"]


@pytest.mark.parametrize("kind", ["boosted", "forest"])
def test_matches_subset_enumeration_and_model_output(spark, scratch, kind):
    data = _table(spark)
    finite = data.filter(~F.isnan("a"))  # MLlib fits on finite vectors only; NaN is probed below
    if kind == "boosted":
        model = GBTClassifier(weightCol="w", maxIter=6, maxDepth=3, seed=1).fit(finite)
    else:
        model = RandomForestClassifier(weightCol="w", numTrees=5, maxDepth=3, seed=1).fit(finite)
    probe = data.filter((F.col("row_id") % 37 == 0) | (F.col("row_id") >= 300))
    keys, phi, expected = _wide(treeshap.attributions(model, probe, INPUTS, INPUTS, scratch))
    assert keys == sorted(r["row_id"] for r in probe.select("row_id").collect())

    x = np.array([[r[c] for c in INPUTS] for r in probe.orderBy("row_id").collect()], dtype=float)
    x = np.where(np.isnan(x), np.inf, x)  # a missing value goes right at every test, like +inf
    np.testing.assert_allclose(phi, _brute_force(model, spark, scratch, x), atol=1e-9)

    out = model.transform(probe).orderBy("row_id").select(
        vector_to_array("rawPrediction")[1].alias("raw"), vector_to_array("probability")[1].alias("p")).collect()
    target = np.array([2.0 * r["raw"] if kind == "boosted" else r["p"] for r in out])
    np.testing.assert_allclose(expected + phi.sum(axis=1), target, atol=1e-9)


def test_single_leaf_tree_only_moves_the_expected_value():
    nodes = {0: {"left": -1, "right": -1, "feature": -1, "threshold": None, "cover": 5.0, "value": 0.25}}
    tree, expected = treeshap.compile_tree(nodes, 2.0, 3)
    assert expected == pytest.approx(0.5)
    phi = treeshap.tree_attributions_array([tree], np.array([[1.0, 2.0, 3.0]]), 3)
    assert np.all(phi == 0.0)


def _synthetic_tree(rnd, depth, n_features):
    nodes = {}

    def build(i, d):
        if d == depth or (d > 1 and rnd.random() < 0.2):
            nodes[i] = {"left": -1, "right": -1, "feature": -1, "threshold": None,
                        "cover": float(rnd.uniform(1, 10)), "value": float(rnd.normal())}
            return nodes[i]["cover"]
        cover = build(2 * i + 1, d + 1) + build(2 * i + 2, d + 1)
        nodes[i] = {"left": 2 * i + 1, "right": 2 * i + 2, "feature": int(rnd.integers(n_features)),
                    "threshold": float(rnd.normal()), "cover": cover, "value": 0.0}
        return cover

    build(0, 0)
    return nodes


@pytest.mark.parametrize("pattern_slots", [0, 6])
def test_direct_and_pattern_paths_match_enumeration(monkeypatch, pattern_slots):
    monkeypatch.setattr(treeshap, "PATTERN_SLOTS", pattern_slots)
    rnd = np.random.default_rng(3)
    n = 4  # few features, so paths repeat features
    trees = [_synthetic_tree(rnd, 6, n) for _ in range(3)]
    x = rnd.normal(size=(25, n))
    x[0, 1] = np.nan
    compiled = [treeshap.compile_tree(t, 0.5, n) for t in trees]
    assert all((c.table is None) == (pattern_slots == 0) for c, _ in compiled)
    phi = treeshap.tree_attributions_array([c for c, _ in compiled], x, n)
    as_tuples = [{i: (v["left"], v["right"], v["feature"], v["threshold"], v["cover"], v["value"])
                  for i, v in t.items()} for t in trees]
    xi = np.where(np.isnan(x), np.inf, x)
    want = np.zeros_like(x)
    for nodes in as_tuples:
        for r in range(len(x)):
            for i in range(n):
                others = [j for j in range(n) if j != i]
                for size in range(n):
                    w = math.factorial(size) * math.factorial(n - size - 1) / math.factorial(n)
                    for s in itertools.combinations(others, size):
                        want[r, i] += 0.5 * w * (_expectation(nodes, 0, xi[r], set(s) | {i})
                                                 - _expectation(nodes, 0, xi[r], set(s)))
    np.testing.assert_allclose(phi, want, atol=1e-10)
    full = sum(e for _, e in compiled) + phi.sum(axis=1)
    direct = [sum(0.5 * _expectation(nodes, 0, xi[r], set(range(n))) for nodes in as_tuples) for r in range(len(x))]
    np.testing.assert_allclose(full, direct, atol=1e-10)


def test_tree_shap_job_adds_up_to_the_model_log_odds(spark):
    from riskloom.plans import explain_jobs
    from riskloom.plans.model_jobs import Candidates
    from conftest import sf_dir

    folder = sf_dir("sf0.001")
    attributions = explain_jobs.tree_shap(spark, folder)
    totals = attributions.groupBy("row_id").agg(
        (F.first("expected_value") + F.sum("shap_value")).alias("log_odds"), F.count(F.lit(1)).alias("n"))
    c = Candidates(spark, folder)
    sample = explain_jobs._sample(c.sliced, explain_jobs.EXPLAIN)
    scored = c.bundle("xgboost").score(sample).select("row_id", F.log(F.col("proba") / (1 - F.col("proba"))).alias("want"))
    rows = totals.join(scored, "row_id", "full_outer").collect()
    assert rows and all(r["n"] == 29 for r in rows)
    np.testing.assert_allclose([r["log_odds"] for r in rows], [r["want"] for r in rows], atol=1e-6)
