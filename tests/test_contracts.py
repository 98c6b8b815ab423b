"""Steps that jobs promise beside their result: stored tables, growing registries, strict forms and scans that lose nothing."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from riskloom.operators.metrics import pr_curve, score_counts
from riskloom.plans import lineage_jobs, performance_jobs, review_jobs
from riskloom.sources.scans import PinnedScan, csv_scan
from riskloom.sources.tables import read_table

FOLDER = "sf0.001"


def test_csv_files_with_different_headers(spark, scratch):
    for name, text in {"a": "Class,row_id,Time\n1,5,abc\n0,6,2.5\n", "b": 'row_id,Time,"Class",extra\n7,1.5,1,x\nrow_id,Time,Class,extra\n',
                       "c": "Class,row_id,Time\n", "d": ""}.items():
        with open(os.path.join(scratch, f"{name}.csv"), "w") as f:
            f.write(text)
    rows = csv_scan(spark, scratch, ["row_id", "Time", "Class"]).collect()
    assert sorted(map(tuple, rows), key=str) == [(5, None, 1), (6, 2.5, 0), (7, 1.5, 1), (None, None, None)]
    with open(os.path.join(scratch, "e.csv"), "w") as f:
        f.write("row_id,Time\n8,1.0\n")
    with pytest.raises(ValueError, match="Class"):
        csv_scan(spark, scratch, ["row_id", "Time", "Class"])


def test_a_change_during_the_callers_read_shows(spark, scratch):
    path = os.path.join(scratch, "t.parquet")
    pq.write_table(pa.table({"x": [1, 2, 3]}), path)
    scan = PinnedScan(spark, path)
    assert scan.rows.agg(F.sum("x")).first()[0] == 6
    assert (scan.status(), scan.status(" " + scan.digest.upper()), scan.status("0")) == ("ok", "ok", "mismatch")
    scan = PinnedScan(spark, path)
    pq.write_table(pa.table({"x": [1, 2, 4]}), path)
    scan.rows.collect()
    assert scan.status() == "changed"


def test_promotions_carry_on_from_run_to_run(spark, scratch):
    runs = read_table(spark, sf_dir(FOLDER), "candidate_runs")
    whole = sorted(map(tuple, review_jobs.promotion_history(spark, sf_dir(FOLDER)).collect()))
    half = runs.groupBy("experiment_id").agg(F.max("logged_at").alias("at")).orderBy("at", "experiment_id")
    early = half.limit(half.count() // 2).select("experiment_id")
    runs.join(early, "experiment_id").write.parquet(os.path.join(scratch, "early", "candidate_runs.parquet"))
    first = review_jobs.promotion_history(spark, os.path.join(scratch, "early"), out_dir=scratch).collect()
    assert 0 < len(first) < len(whole)
    for _ in range(2):
        assert sorted(map(tuple, review_jobs.promotion_history(spark, sf_dir(FOLDER), out_dir=scratch).collect())) == whole


def test_stored_results_and_strict_forms(spark, scratch):
    point = performance_jobs.operating_point(spark, sf_dir(FOLDER), out_dir=scratch)
    assert spark.read.parquet(os.path.join(scratch, "operating_point")).collect() == point.collect() and point.count() == 1
    with pytest.raises(ValueError, match="violations"):
        performance_jobs.prediction_audit(spark, sf_dir(FOLDER), strict=True, out_dir=scratch)
    assert spark.read.parquet(os.path.join(scratch, "violations")).count() > 0
    assert lineage_jobs.dataset_identity(spark, sf_dir(FOLDER), strict=True).count() == 4
    with pytest.raises(ValueError, match="rows differ"):
        lineage_jobs.dataset_identity(spark, sf_dir(FOLDER), expected={"rows": 1}, strict=True)


def test_curve_without_a_label_at_the_top_score(spark):
    scored = spark.createDataFrame([(0.9, None), (0.8, 1), (0.1, 0)], "proba double, Class int")
    points = sorted(map(tuple, pr_curve(score_counts(scored)).collect()), key=str)
    assert points == [(0.1, 0.5, 1.0), (0.8, 1.0, 1.0), (None, 1.0, 0.0)]
