"""Scores and attributions from stored trees, against a plain walk and the definition of Shapley values."""

import datetime
import itertools
import math
from collections import defaultdict

from pyspark.sql import functions as F

from conftest import sf_dir
from riskloom.operators.stored_trees import margin_attributions, read_trees
from riskloom.plans.tree_jobs import explain_alerts, replay_scores, replay_tree_scores
from riskloom.schema import FEATURES, KEY
from riskloom.sources.tables import read_table

NODES = ("node_id string, promoted_model_id string, tree int, depth int, is_leaf boolean, feature string, threshold double, "
         "left_id string, right_id string, value double, cover long")
# V1 < 2, then V2 < 0 on the left and V1 < 5 on the right; and a lone leaf.
SMALL = [("r", "m:v1", 0, 0, False, "V1", 2.0, "a", "b", 0.0, 100), ("a", "m:v1", 0, 1, False, "V2", 0.0, "c", "d", 0.0, 60),
         ("b", "m:v1", 0, 1, False, "V1", 5.0, "e", "f", 0.0, 40), ("c", "m:v1", 0, 2, True, "", 0.0, "", "", -1.0, 10),
         ("d", "m:v1", 0, 2, True, "", 0.0, "", "", 2.0, 50), ("e", "m:v1", 0, 2, True, "", 0.0, "", "", 3.0, 15),
         ("f", "m:v1", 0, 2, True, "", 0.0, "", "", 7.0, 25), ("z", "m:v1", 1, 0, True, "", 0.0, "", "", -0.5, 100)]
SMALL_NODES = {r[0]: dict(zip([c.split()[0] for c in NODES.split(", ")], r)) for r in SMALL}


def walk(nodes, at, x, known=None):
    """The margin below node ``at``; splits on features outside ``known`` take the mean of both sides."""
    node = nodes[at]
    if node["is_leaf"]:
        return node["value"]
    left, right = node["left_id"], node["right_id"]
    if known is None or node["feature"] in known:
        return walk(nodes, left if x[node["feature"]] < node["threshold"] else right, x, known)
    return sum(nodes[c]["cover"] * walk(nodes, c, x, known) for c in (left, right)) / node["cover"]


def transactions(spark, rows):
    """Rows of (id, V1, V2) with all other features 0."""
    names = [f for f in FEATURES if f not in ("V1", "V2")]
    return spark.createDataFrame(rows, f"{KEY} long, V1 double, V2 double").select("*", *[F.lit(0.0).alias(f) for f in names])


def test_attributions_equal_their_definition(spark):
    points = [(1, 1.0, -1.0), (2, 2.0, 0.0), (3, 5.0, -3.0), (4, 4.9, 0.0), (5, 1.0, -1.0)]
    trees = read_trees(spark.createDataFrame(SMALL + SMALL[:2], NODES))["m:v1"]
    got = defaultdict(dict)
    for r in margin_attributions(transactions(spark, points), trees).collect():
        got[r[KEY]][r["feature"]] = r["shap_value"]
        base = r["expected_value"]
    f = lambda x, known: walk(SMALL_NODES, "r", x, known) + walk(SMALL_NODES, "z", x, known)
    for key, v1, v2 in points:
        x, used = {"V1": v1, "V2": v2}, ("V1", "V2")
        expected = dict.fromkeys(FEATURES, 0.0)
        for order in itertools.permutations(used):
            for i, name in enumerate(order):
                expected[name] += (f(x, order[:i + 1]) - f(x, order[:i])) / math.factorial(len(used))
        assert abs(base - f(x, ())) < 1e-12
        assert all(abs(got[key][n] - v) < 1e-12 for n, v in expected.items())


def test_every_problem_of_a_log_row(spark):
    at = datetime.datetime(2024, 3, 6)
    right = 1 / (1 + math.exp(1.5))  # V1 below 2 and V2 below 0
    log = [(1, at, "m:v1", round(right, 4)), (1, at, "m:v1", round(right, 4)), (9, at, "m:v1", 0.5), (1, at, "m:v0", 0.5),
           (2, at, "m:v1", None), (3, at, "m:v1", float("nan")), (2, at + datetime.timedelta(1), "m:v1", 0.5), (9, at, "m:v0", None),
           (1, at, "M:V1", 0.5), (1, at, None, 0.5)]
    got = replay_scores(spark.createDataFrame(log, f"{KEY} long, scored_at timestamp, promoted_model_id string, proba double"),
                        transactions(spark, [(1, 1.0, -1.0), (2, 2.0, 0.0), (3, 5.0, 0.0)]), spark.createDataFrame(SMALL, NODES))
    rows = {(r[KEY], r.promoted_model_id, r.scored_at): r for r in got.collect()}
    assert len(rows) == got.count() == 9
    assert {k[:2] + (k[2].day,): r.problem for k, r in rows.items()} == {
        (1, "m:v1", 6): None, (9, "m:v1", 6): "unknown_row", (9, "m:v0", 6): "unknown_row", (1, "m:v0", 6): "unknown_model",
        (1, "M:V1", 6): "unknown_model", (1, None, 6): "unknown_model", (2, "m:v1", 6): "no_score", (3, "m:v1", 6): "no_score",
        (2, "m:v1", 7): "differs"}
    assert abs(rows[1, "m:v1", at].proba - right) < 1e-12
    assert all((r.proba is None) == (r.problem in ("unknown_row", "unknown_model")) for r in rows.values())


def test_replayed_log_and_explained_alerts(spark):
    folder = sf_dir("sf0.01")
    replayed = replay_tree_scores(spark, folder)
    assert replayed.count() == read_table(spark, folder, "tree_scores").distinct().count()
    assert replayed.filter("problem is null").count() > 0.9 * replayed.count()
    nodes = {r.node_id: r.asDict() for r in read_table(spark, folder, "tree_nodes").collect()}
    roots = [i for i, n in nodes.items() if n["depth"] == 0]
    alerts = defaultdict(list)
    for r in explain_alerts(spark, folder).collect():
        alerts[r[KEY]].append(r)
    assert alerts
    for rows in alerts.values():
        x = {r.feature: r.value for r in rows}
        margin = sum(walk(nodes, root, x) for root in roots)
        assert sorted(x) == sorted(FEATURES) and margin >= 0
        assert abs(rows[0].base_value + sum(r.shap_value for r in rows) - margin) < 1e-9
        assert abs(rows[0].proba - 1 / (1 + math.exp(-margin))) < 1e-12
