"""Data contracts on small made-up tables, including every corrupted case."""

import pytest
from pyspark.sql import functions as F

from riskloom.operators import quality as q
from riskloom.plans.quality_jobs import gate, validate_slices, write_validation_report
from riskloom.schema import LABELED_COLUMNS, SplitParams, V_COLUMNS


def _base(spark, positives=(998, 999), n=1000):
    rows = [(i, float(i), *([0.0] * 28), 1.0, int(i in positives)) for i in range(n)]
    return spark.createDataFrame(rows, "row_id long, " + ", ".join(
        f"{c} double" if c != "Class" else "Class int" for c in LABELED_COLUMNS))


def _verdicts(df, distribution=True):
    rep = q.contract_report(df, "d", distribution=distribution).collect()
    return {r["check"]: (r["passed"], r["n_bad_rows"]) for r in rep}


def test_clean_table_passes(spark):
    assert _verdicts(_base(spark))["all"] == (True, 0)


@pytest.mark.parametrize("change", [
    lambda df: df.withColumn("V7", F.when(F.col("row_id") == 5, F.lit(float("inf"))).otherwise(F.col("V7"))),
    lambda df: df.withColumn("Class", F.lit(0)),
    lambda df: df.withColumn("Class", F.when(F.col("row_id") < 51, 1).otherwise(0)),
])
def test_corrupted_tables_fail(spark, change):
    assert _verdicts(change(_base(spark)))["all"][0] is False


def test_negative_amount_fails_exactly_two_checks(spark):
    df = _base(spark).withColumn("Amount", F.when(F.col("row_id") == 7, -1.0).otherwise(F.col("Amount")))
    failed = {k for k, (ok, _) in _verdicts(df, distribution=False).items() if not ok and k != "all"}
    assert failed == {"pandera_schema", "non_negative_time_and_amount"}
    assert _verdicts(df, False)["non_negative_time_and_amount"] == (False, 1)


def test_inference_contract(spark):
    df = _base(spark).drop("Class")
    v = _verdicts(df, distribution=False)
    assert v["all"][0] and v["binary_target"] == (True, 0)
    assert not _verdicts(df.drop("V12"), distribution=False)["all"][0]
    prof = q.column_profile(df, "d").collect()
    assert all(r["fraud_count"] is None and r["fraud_rate"] is None for r in prof)


def test_label_two_fails_binary_target(spark):
    df = _base(spark).withColumn("Class", F.when(F.col("row_id") == 3, 2).otherwise(F.col("Class")))
    assert _verdicts(df, False)["binary_target"] == (False, 1)


def test_slices_and_gate(spark, scratch):
    ok = _base(spark, positives=(10, 510, 610))
    report = {(r["dataset"], r["check"]): r["passed"] for r in validate_slices(ok).collect()}
    assert report[("all", "all")]
    write_validation_report(ok, SplitParams(), scratch)
    assert gate(ok, SplitParams(), scratch).first()["reason"] == "ok"
    changed = ok.withColumn("V1", F.when(F.col("row_id") == 0, 1.0).otherwise(F.col("V1")))
    assert gate(changed, SplitParams(), scratch).first()["reason"] == "data_changed"
    assert gate(ok, SplitParams(train=0.6), scratch).first()["reason"] == "parameters_changed"
    assert gate(ok, SplitParams(), scratch + "/none").first()["reason"] == "no_report"


def test_whole_table_fails_by_slice(spark):
    report = {(r["dataset"], r["check"]): r["passed"] for r in validate_slices(_base(spark)).collect()}
    assert report[("raw", "all")] and not report[("all", "all")]


def test_no_time_column(spark):
    report = validate_slices(_base(spark).drop("Time")).collect()
    assert sorted(r["dataset"] for r in report if r["check"] == "slice_unavailable") == [
        "calibration", "model_valid", "train"]


def test_features_list():
    assert len(V_COLUMNS) == 28
