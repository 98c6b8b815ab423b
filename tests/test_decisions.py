"""Review rules at their boundaries, code order, severity and run-level audits."""

import datetime

import pytest

from riskloom.operators import decisions as dec

REPORT_SCHEMA = ("report_id string, run_id string, batch string, n_rows long, label_status string, "
                 "pct_drifted_features double, pr_auc double, recall double, promoted_model_id string, "
                 "operating_threshold double, batch_data_fingerprint string, reported_at timestamp")
POINT_SCHEMA = ("run_id string, promoted_model_id string, threshold double, calibration_pr_auc double, "
                "cost_false_negative double, cost_false_positive double, calibration_data_fingerprint string, "
                "decided_at timestamp")
T0 = datetime.datetime(2024, 1, 1)


def _report(i, drift=0.0, pr=0.9, rec=0.9, status="available", run="r1", batch=None, model="m:v1", t=0.5):
    return (f"rep{i}", run, batch or f"prod_{i}", 100, status, drift, pr, rec, model, t, "f" * 64, T0)


def _points(spark, baseline=0.9, run="r1"):
    return spark.createDataFrame([(run, "m:v1", 0.5, baseline, 100.0, 1.0, "c" * 64, T0)], POINT_SCHEMA)


def _decide(spark, **kw):
    reports = spark.createDataFrame([_report(1, **kw)], REPORT_SCHEMA)
    r = dec.review_decision(reports, _points(spark)).first()
    return r["status"], list(r["reason_codes"])


@pytest.mark.parametrize("kw,status,codes", [
    (dict(drift=24.9), "ok", ["WITHIN_THRESHOLDS"]),
    (dict(drift=25.0), "warning", ["FEATURE_DRIFT_WARNING"]),
    (dict(drift=50.0), "warning", ["FEATURE_DRIFT_WARNING"]),
    (dict(drift=50.1), "retrain", ["FEATURE_DRIFT_RETRAIN"]),
    (dict(pr=0.81), "ok", ["WITHIN_THRESHOLDS"]),
    (dict(pr=0.809), "retrain", ["PR_AUC_DROP"]),
    (dict(rec=0.75), "ok", ["WITHIN_THRESHOLDS"]),
    (dict(rec=0.749), "retrain", ["RECALL_BELOW_FLOOR"]),
    (dict(status="pending", drift=10.0, pr=None, rec=None), "ok", ["LABELS_PENDING"]),
    (dict(status="pending", drift=25.0, pr=None, rec=None), "warning", ["LABELS_PENDING", "FEATURE_DRIFT_WARNING"]),
    (dict(status="pending", drift=50.1, pr=None, rec=None), "retrain", ["LABELS_PENDING", "FEATURE_DRIFT_RETRAIN"]),
    (dict(pr=None, rec=0.0, drift=25.0), "warning", ["PERFORMANCE_METRICS_UNAVAILABLE", "FEATURE_DRIFT_WARNING"]),
    (dict(pr=0.5, rec=0.5, drift=60.0), "retrain", ["PR_AUC_DROP", "RECALL_BELOW_FLOOR", "FEATURE_DRIFT_RETRAIN"]),
])
def test_rules(spark, kw, status, codes):
    assert _decide(spark, **kw) == (status, codes)


def test_worst_status_per_run(spark):
    reports = spark.createDataFrame([_report(1, drift=0.0), _report(2, drift=30.0), _report(3, drift=60.0)], REPORT_SCHEMA)
    r = dec.review_batches(reports, _points(spark)).first()
    assert (r["status"], r["n_ok"], r["n_warning"], r["n_retrain"], r["n_batches"]) == ("retrain", 1, 1, 1, 3)


@pytest.mark.parametrize("kw,problem", [(dict(model="m:v2"), "promoted_model_id"), (dict(t=0.51), "operating_threshold"),
                                        (dict(run="other"), "missing_operating_point")])
def test_unbound_reports_make_the_run_fail(spark, kw, problem):
    reports = spark.createDataFrame([_report(1, **kw), _report(2)], REPORT_SCHEMA)
    audit = [(r["report_id"], r["problem"]) for r in dec.operating_point_audit(reports, _points(spark)).collect()]
    assert audit == [("rep1", problem)]
    statuses = {r["run_id"]: r["status"] for r in dec.review_batches(reports, _points(spark)).collect()}
    assert statuses[kw.get("run", "r1")] == "error"


def test_zero_baseline_is_an_error(spark):
    reports = spark.createDataFrame([_report(1)], REPORT_SCHEMA)
    r = dec.review_batches(reports, _points(spark, baseline=0.0)).first()
    assert r["status"] == "error" and r["n_ok"] == 0
    assert dec.review_decision(reports, _points(spark, baseline=0.0)).count() == 0


def test_copies_count_once_and_reconcile(spark):
    rows = [_report(1), _report(1), _report(2, batch="prod_1", drift=3.0)]
    reports = spark.createDataFrame(rows, REPORT_SCHEMA)
    rec = dec.report_reconciliation(reports).first()
    assert (rec["n_copies"], rec["n_reports"], rec["n_versions"], rec["agrees"]) == (3, 2, 2, False)
    view, rejected = dec.monitoring_view(reports, _points(spark))
    assert view.count() == 0 and [r["reason"] for r in rejected.collect()] == ["several_reports_per_batch"]


def test_published_replay(spark):
    # The three published batch summaries against the published calibration PR-AUC.
    rows = [
        ("a", "r1", "prod_1", 28481, "available", 37.9, 0.8099, 0.8182, "m:v1", 0.5, "f" * 64, T0),
        ("b", "r1", "prod_2", 28481, "available", 41.4, 0.8354, 0.8491, "m:v1", 0.5, "f" * 64, T0),
        ("c", "r1", "prod_3", 28482, "available", 58.6, 0.0881, 0.5455, "m:v1", 0.5, "f" * 64, T0),
    ]
    reports = spark.createDataFrame(rows, REPORT_SCHEMA)
    got = {r["batch"]: r["status"] for r in dec.review_decision(reports, _points(spark, 0.6033066337523458)).collect()}
    assert got == {"prod_1": "warning", "prod_2": "warning", "prod_3": "retrain"}


def test_promotion_tie_and_nulls(spark):
    schema = ("run_id string, experiment_id string, registered_name string, model_name string, candidate_order int, "
              "pr_auc double, roc_auc double, recall double, precision double, logged_at timestamp")
    rows = [("b", "e1", "n", "lr", 1, 0.8, 0.9, 0.9, 0.9, T0), ("a", "e1", "n", "xgb", 0, 0.8, 0.9, 0.9, 0.9, T0),
            ("c", "e2", "n", "lr", 0, None, 0.9, 0.9, 0.9, T0 + datetime.timedelta(1)),
            ("d", "e2", "n", "xgb", 1, 0.71, 0.9, 0.99, 0.9, T0 + datetime.timedelta(1)),
            ("e", "e3", "n", "lr", 0, None, 0.9, 0.9, 0.9, T0 + datetime.timedelta(2))]
    cands = spark.createDataFrame(rows, schema)
    winners = {r["experiment_id"]: r["run_id"] for r in dec.promote_candidate(cands).collect()}
    assert winners == {"e1": "a", "e2": "d", "e3": "e"}
    hist = {r["experiment_id"]: (r["version"], r["promoted_model_id"], r["champion"])
            for r in dec.promotion_history(cands).collect()}
    assert hist == {"e1": (1, "n:v1", False), "e2": (2, "n:v2", False), "e3": (3, "n:v3", True)}
