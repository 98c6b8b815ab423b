"""Frozen and refitted models on past production batches."""

import pytest
from pyspark.sql import functions as F

from riskloom.plans.backtest_jobs import retraining_backtest
from riskloom.schema import FEATURES

N = 600


def _history(spark, folder, label):
    """Made-up transactions in time order; V1 tells frauds (every seventh row) apart, with noise."""
    fraud = F.col("row_id") % 7 == 0
    values = [F.sin(F.col("row_id") * (i + 2)).alias(c) for i, c in enumerate(FEATURES) if c not in ("V1", "Amount")]
    rows = spark.range(N).withColumnRenamed("id", "row_id").select(
        "row_id", F.col("row_id").cast("double").alias("Time"), (F.sin(F.col("row_id") * 1.7) + fraud.cast("int")).alias("V1"),
        *values, F.abs(F.cos("row_id") * 90).alias("Amount"), label(fraud).cast("int").alias("Class"))
    rows.write.mode("overwrite").parquet(f"{folder}/card_txn.parquet")


def _run(spark, folder):
    return {(r.batch, r.model): tuple(r)[2:] for r in retraining_backtest(spark, folder).collect()}


def test_no_model_sees_its_batch_or_later_rows(spark, scratch):
    _history(spark, scratch, lambda fraud: fraud)
    before = _run(spark, scratch)
    assert len(before) == 6 and len({v[1] for k, v in before.items() if k[1] == "frozen"}) == 1
    # Half of the rows train; a tenth each validate and calibrate; three batches of 60 follow.
    assert [before[f"prod_{i}", "refreshed"][0] for i in (1, 2, 3)] == [360, 420, 480]
    assert {before[f"prod_{i}", "frozen"][0] for i in (1, 2, 3)} == {300}

    _history(spark, scratch, lambda fraud: F.when(F.col("row_id") >= N - 60, ~fraud).otherwise(fraud))
    after = _run(spark, scratch)
    for key, row in before.items():
        same = row[:2] if key[0] == "prod_3" else row
        assert after[key][:len(same)] == pytest.approx(same)
    assert after["prod_3", "frozen"][2] != before["prod_3", "frozen"][2]


def test_one_class_gives_the_row_count_alone(spark, scratch):
    _history(spark, scratch, lambda fraud: F.lit(0))
    got = _run(spark, scratch)
    assert len(got) == 6 and all(row[0] > 0 and set(row[1:]) == {None} for row in got.values())
