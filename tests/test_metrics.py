"""Hand-derived metric cases: counts, rates, areas, ties and threshold choice."""

import pytest

from riskloom.operators import metrics as m
from riskloom.schema import Costs


def _scored(spark, labels, scores):
    return spark.createDataFrame(list(zip(labels, scores)), "Class int, proba double")


def _record(spark, labels, scores, t=0.5):
    return m.classification_metrics(_scored(spark, labels, scores), [], t, Costs()).first()


# Eight transactions, by falling score: fraud, genuine, fraud, two genuine, fraud, two genuine.
MIXED = [1, 0, 1, 0, 0, 1, 0, 0], [0.95, 0.9, 0.6, 0.55, 0.5, 0.3, 0.2, 0.05]


def test_mixed_batch(spark):
    r = _record(spark, *MIXED)
    assert (r["tp"], r["fp"], r["fn"], r["tn"]) == (2, 3, 1, 2)
    assert r["precision"] == pytest.approx(2 / 5) and r["recall"] == pytest.approx(2 / 3)
    assert r["false_positive_rate"] == pytest.approx(3 / 5) and r["false_negative_rate"] == pytest.approx(1 / 3)
    assert r["estimated_business_cost"] == 103.0
    # Precision where each fraud appears: 1/1, 2/3, 3/6. The frauds outrank 5, 4 and 2 of the 5 genuine rows.
    assert r["pr_auc"] == pytest.approx((1 + 2 / 3 + 1 / 2) / 3) and r["roc_auc"] == pytest.approx(11 / 15)


def test_nothing_flagged(spark):
    r = _record(spark, *MIXED, t=0.99)
    assert r["precision"] == 0.0 and r["recall"] == 0.0 and r["estimated_business_cost"] == 300.0


def test_only_frauds_give_null_areas(spark):
    r = _record(spark, [1, 1, 1], [0.7, 0.4, 0.1])
    assert r["pr_auc"] is None and r["roc_auc"] is None
    assert r["precision"] == 1.0 and r["recall"] == pytest.approx(1 / 3)


def test_tied_scores_enter_together(spark):
    r = _record(spark, [0, 1, 0, 1], [0.5, 0.5, 0.5, 0.9])
    assert r["pr_auc"] == pytest.approx(0.75) and r["roc_auc"] == pytest.approx(0.75)


def test_lowest_least_cost_threshold(spark):
    # From 0.06 to 0.30 both frauds are caught for four false alarms; below that there is a fifth.
    counts = m.score_counts(_scored(spark, [0, 1, 0, 0, 1, 0, 0], [0.05, 0.3, 0.35, 0.5, 0.72, 0.74, 0.9]))
    best = m.select_threshold(m.threshold_sweep(counts, [], Costs())).first()
    assert best["threshold"] == m.GRID[5] and best["cost"] == 4.0


def test_grid_is_double_arithmetic():
    assert m.GRID[0] == 0.01 and len(m.GRID) == 99
    assert sum(1 for i, t in enumerate(m.GRID) if t != (i + 1) / 100) > 0


def test_sweep_monotone_and_sums(spark):
    import random

    rnd = random.Random(3)
    labels = [int(rnd.random() < 0.2) for _ in range(300)]
    scores = [round(rnd.random(), 2) for _ in range(300)]
    sweep = sorted(m.threshold_sweep(m.score_counts(_scored(spark, labels, scores)), []).collect(),
                   key=lambda r: r["threshold"])
    assert len(sweep) == 99
    for a, b in zip(sweep, sweep[1:]):
        assert a["tp"] >= b["tp"] and a["fn"] <= b["fn"]
    for r in sweep:
        assert r["tp"] + r["fp"] + r["fn"] + r["tn"] == 300
        assert r["tp"] == sum(1 for y, s in zip(labels, scores) if y == 1 and s >= r["threshold"])


def test_areas_match_brute_force(spark):
    import random

    rnd = random.Random(11)
    labels = [int(rnd.random() < 0.3) for _ in range(200)]
    scores = [round(rnd.random(), 1) for _ in range(200)]
    a = m.areas(m.score_counts(_scored(spark, labels, scores)), [], rows_per_bucket=3).first()
    pos = [s for y, s in zip(labels, scores) if y == 1]
    neg = [s for y, s in zip(labels, scores) if y == 0]
    pairs = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    assert a["roc_auc"] == pytest.approx(pairs / (len(pos) * len(neg)))
    ap = 0.0
    for s in sorted(set(scores), reverse=True):
        tp = sum(1 for y, x in zip(labels, scores) if y == 1 and x >= s)
        fp = sum(1 for y, x in zip(labels, scores) if y == 0 and x >= s)
        p_here = sum(1 for y, x in zip(labels, scores) if y == 1 and x == s)
        ap += p_here * tp / (tp + fp)
    assert a["pr_auc"] == pytest.approx(ap / len(pos))


def test_pr_curve_end_point(spark):
    pts = m.pr_curve(m.score_counts(_scored(spark, [0, 1, 1], [0.2, 0.2, 0.7]))).collect()
    end = [p for p in pts if p["threshold"] is None]
    assert len(end) == 1 and end[0]["precision"] == 1.0 and end[0]["recall"] == 0.0
    assert len(pts) == 3
