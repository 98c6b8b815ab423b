"""Results that must follow their inputs: reports, headers, pending labels and bucket counts."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.operators.lineage import fingerprint_aggs
from riskloom.operators.metrics import classification_metrics
from riskloom.operators.prefix import keys_at_ranks, running_totals
from riskloom.plans import quality_jobs, review_jobs
from riskloom.sources import scans
from tests.conftest import sf_dir


def test_csv_files_with_different_column_orders(spark, scratch):
    for i, text in enumerate(["row_id,Time,Class\n1,5.0,0\n", "Class,Time,row_id\n1,6.0,2\n"]):
        with open(os.path.join(scratch, f"{i}.csv"), "w") as f:
            f.write(text)
    rows = scans.csv_scan(spark, scratch, ["row_id", "Time", "Class"]).collect()
    assert sorted(map(tuple, rows)) == [(1, 5.0, 0), (2, 6.0, 1)]


def test_pending_batch_does_not_stop_the_others(spark):
    rows = [("a", 1, 0.9), ("a", 0, 0.2), ("b", None, 0.5), ("b", None, 0.7)]
    scored = spark.createDataFrame(rows, "batch string, Class int, proba double")
    got = {r.batch: r for r in classification_metrics(scored, ["batch"]).collect()}
    assert got["a"].pr_auc == 1.0 and got["b"].pr_auc is None


def test_digest_sums_have_room_for_any_table(spark):
    sums = spark.range(3).agg(*fingerprint_aggs(spark.range(3)))
    assert {f.dataType for f in sums.schema if f.name.startswith("_limb")} == {T.DecimalType(38, 0)}


def test_buckets_are_a_constant_of_the_plan(spark):
    df = spark.range(5000).select(F.pmod(F.xxhash64("id"), F.lit(900)).alias("k"), (F.col("id") % 3).alias("g"))
    keys = sorted(r.k for r in df.collect())
    assert keys_at_ranks(df, "k", [0, 1234, 4999], rows_per_bucket=40) == [keys[0], keys[1234], keys[4999]]
    out = running_totals(df.withColumn("one", F.lit(1)), ["g"], "k", ["one"], rows_per_bucket=40)
    assert "bounds" not in out.columns
    last = out.groupBy("g").agg(F.max("one_cum").alias("a"), F.max("one_total").alias("b"), F.count("*").alias("c")).collect()
    assert all(r.a == r.b == r.c for r in last)


def test_gate_follows_the_stored_report(spark, scratch):
    table = spark.read.parquet(os.path.join(sf_dir("sf0.001"), "card_txn.parquet"))
    table.write.parquet(os.path.join(scratch, "card_txn.parquet"))
    gate = lambda: quality_jobs.validation_gate(spark, scratch).first()["reason"]
    assert gate() == "no_report"
    quality_jobs.slice_validation(spark, scratch)
    assert gate() == "ok"
    table.limit(1).write.mode("append").parquet(os.path.join(scratch, "card_txn.parquet"))
    assert gate() == "data_changed"


def test_failed_validation_stops_after_writing(spark, scratch):
    table = spark.read.parquet(os.path.join(sf_dir("sf0.001"), "card_txn.parquet"))
    table.withColumn("Amount", F.lit(-1.0)).write.parquet(os.path.join(scratch, "card_txn.parquet"))
    with pytest.raises(ValueError):
        quality_jobs.slice_validation(spark, scratch)
    assert quality_jobs.validation_gate(spark, scratch).first()["reason"] == "failed_checks"


def test_overall_status_equals_the_review(spark):
    got = {r.run_id: r.overall_status for r in review_jobs.overall_status(spark, sf_dir()).collect()}
    assert got == {r.run_id: r.status for r in review_jobs.review_batches(spark, sf_dir()).collect()}
