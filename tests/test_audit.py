"""The prediction audit rejects every kind of tampering on a ten-row batch."""

import datetime

import pytest

from riskloom.operators import scoring

LOG_SCHEMA = ("row_id long, Time double, Amount double, Class int, proba double, pred int, operating_threshold double, "
              "promoted_model_id string, batch_data_fingerprint string, scored_at timestamp")
T0 = datetime.datetime(2024, 1, 1)


def _txn(spark):
    rows = [(i, float(i), float(10 + i), int(i == 9), "prod_1") for i in range(10)]
    return spark.createDataFrame(rows, "row_id long, Time double, Amount double, Class int, batch string")


def _log(i, **kw):
    proba = 0.1 * i
    row = dict(row_id=i, Time=float(i), Amount=float(10 + i), Class=int(i == 9), proba=proba, pred=int(proba >= 0.5),
               operating_threshold=0.5, promoted_model_id="m:v1", batch_data_fingerprint="f" * 64, scored_at=T0)
    row.update(kw)
    return tuple(row.values())


def _audit(spark, rows):
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    out = scoring.prediction_audit(_txn(spark), log, expected_model_id="m:v1", expected_threshold=0.5)
    return sorted((r["row_id"], r["rule"]) for r in out.collect())


def test_clean_log_has_no_violation(spark):
    assert _audit(spark, [_log(i) for i in range(10)]) == []


@pytest.mark.parametrize("change,rule", [
    (dict(Time=99.0), "field_mismatch"),
    (dict(Amount=1.5), "field_mismatch"),
    (dict(Class=1), "field_mismatch"),
    (dict(Class=None), "field_mismatch"),
    (dict(operating_threshold=0.51), "lineage_mismatch"),
    (dict(promoted_model_id="m:v2"), "lineage_mismatch"),
    (dict(proba=float("nan")), "non_finite_score"),
    (dict(proba=float("inf")), "non_finite_score"),
    (dict(pred=2), "invalid_pred"),
    (dict(pred=1), "pred_disagrees"),
    (dict(proba=0.9), "pred_disagrees"),
])
def test_tampering_is_found(spark, change, rule):
    rows = [_log(i) for i in range(10)]
    rows[3] = _log(3, **change)
    assert (3, rule) in _audit(spark, rows)


def test_missing_unknown_and_repeated(spark):
    rows = [_log(i) for i in range(1, 10)] + [_log(42), _log(5, scored_at=T0 + datetime.timedelta(hours=1))]
    got = _audit(spark, rows)
    assert (0, "missing_score") in got and (42, "unknown_row") in got and (5, "repeated_score") in got


def test_current_score_is_latest_then_highest(spark):
    rows = [_log(1, proba=0.2), _log(1, proba=0.3), _log(1, proba=0.9, scored_at=T0 - datetime.timedelta(1))]
    cur = scoring.current_scores(spark.createDataFrame(rows, LOG_SCHEMA)).first()
    assert cur["proba"] == 0.3 and cur["n_log_rows"] == 3


def test_clean_scores_drop_every_key_with_violations_even_a_hot_one(spark):
    # key 2 is logged 300 times (most of the log); key 7 once with a wrong amount
    rows = [_log(i) for i in range(10) if i not in (2, 7)] + [_log(2)] * 300 + [_log(7, Amount=0.5)]
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    txn = _txn(spark)
    violations = scoring.prediction_audit(txn, log, expected_model_id="m:v1", expected_threshold=0.5)
    clean = scoring.clean_scores(txn, log, violations)
    got = sorted((r["row_id"], r["batch"], r["Class"], r["proba"], r["pred"]) for r in clean.collect())
    want = sorted((i, "prod_1", int(i == 9), 0.1 * i, int(0.1 * i >= 0.5)) for i in range(10) if i not in (2, 7))
    assert got == want
