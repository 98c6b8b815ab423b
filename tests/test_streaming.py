"""Arrival streams equal one batch run over all rows, across micro-batches and a restart."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from riskloom.operators.ordering import chronological_split
from riskloom.plans import stream_jobs
from riskloom.sources.tables import table_path
from riskloom.streaming import arrivals


def _files(spark, root, names, rows):
    for i, name in enumerate(names):
        rows.filter(F.col("batch") == name).coalesce(1).write.mode("overwrite").parquet(os.path.join(root, f"part_{i:03d}"))


def _canon(rows):
    return sorted((tuple(r[c] if c != "reason_codes" else tuple(r[c]) for c in r.__fields__) for r in rows), key=str)


@pytest.fixture(scope="module")
def inputs(spark):
    folder = sf_dir("odd")
    arr = spark.read.parquet(table_path(folder, "txn_arrivals"))
    train = chronological_split(spark.read.parquet(table_path(sf_dir("sf0.001"), "card_txn"))).filter("batch = 'train'")
    names = sorted(r[0] for r in arr.select("batch").distinct().collect())
    return arr, train, names


def test_monitor_stream_equals_batch_after_restart(spark, scratch, inputs):
    arr, train, names = inputs
    src = os.path.join(scratch, "src")
    out = os.path.join(scratch, "out")
    os.makedirs(src)
    half = len(names) // 2
    # Later files first, then the earlier ones: redeliveries arrive before their first delivery.
    _files(spark, os.path.join(src, "b"), names[half:], arr)
    stream_jobs.run_monitor(spark, src + "/*/*/*.parquet", train, out, max_files=4)
    _files(spark, os.path.join(src, "a"), names[:half], arr)
    streamed = stream_jobs.run_monitor(spark, src + "/*/*/*.parquet", train, out, max_files=6).collect()

    baseline = arrivals.fit_baseline(train)
    batch = arrivals.file_summaries(arrivals.first_arrivals(arr), baseline).select(*arrivals.SUMMARY_COLUMNS).collect()
    assert _canon(streamed) == _canon(batch)
    assert sum(r["n_rows"] + r["n_quarantined"] for r in batch) == arr.drop("batch", "arrived_at").select("row_id").distinct().count()


def test_first_arrival_rules(spark):
    import datetime

    t = datetime.datetime(2024, 3, 6)
    cols = "row_id long, batch string, arrived_at timestamp, Time double, " + ", ".join(
        f"V{i} double" for i in range(1, 29)) + ", Amount double"
    base = (1.0,) + (0.0,) * 28 + (5.0,)
    rows = [(1, "f2", t, *base), (1, "f2", t, *base), (1, "f1", t + datetime.timedelta(hours=1), *base),
            (2, "f1", t, *base), (2, "f3", t, *base)]
    marked = {(r["row_id"], r["batch"]): r["counted"] for r in arrivals.first_arrivals(spark.createDataFrame(rows, cols)).collect()}
    assert marked == {(1, "f2"): True, (1, "f1"): False, (2, "f1"): True, (2, "f3"): False}


def test_late_first_delivery_moves_a_row_to_its_file(spark, scratch):
    """File f2 holds one valid and one invalid row; f1, which arrived earlier, is read later and holds both as well."""
    import datetime

    early, late = datetime.datetime(2024, 3, 6, 1), datetime.datetime(2024, 3, 6, 2)
    cols = "row_id long, batch string, arrived_at timestamp, Time double, " + ", ".join(
        f"V{i} double" for i in range(1, 29)) + ", Amount double"
    good, bad = (1.0,) + (0.0,) * 28 + (5.0,), (None,) + (0.0,) * 28 + (5.0,)
    src, out = os.path.join(scratch, "late"), os.path.join(scratch, "late_out")

    def deliver(name, at):
        rows = spark.createDataFrame([(1, name, at, *good), (2, name, at, *bad)], cols)
        rows.coalesce(1).write.parquet(os.path.join(src, name))
        stream = stream_jobs.arrival_stream(spark, src + "/*/*.parquet")
        arrivals.score_stream(spark, stream, lambda df: df.withColumn("proba", F.lit(0.9)), 0.5, "m:v1", out + "/scores",
                              checkpoint=out + "/scores/checkpoint").awaitTermination()
        baseline = arrivals.fit_baseline(spark.createDataFrame([(i, name, at, *good) for i in range(20)], cols))
        arrivals.monitor_stream(spark, stream, baseline, out + "/monitor",
                                checkpoint=out + "/monitor/checkpoint").awaitTermination()
        return [[(r.row_id, r.batch) for r in arrivals.counted_rows(spark, out + path).collect()]
                for path in ("/scores/predictions", "/monitor/quarantine")]

    assert deliver("f2", late) == [[(1, "f2")], [(2, "f2")]]
    assert deliver("f1", early) == [[(1, "f1")], [(2, "f1")]]
    flagged = spark.read.parquet(out + "/scores/flagged_counts").select("batch", "n_scored", "n_flagged").collect()
    assert sorted(map(tuple, flagged)) == [("f1", 1, 1), ("f2", 0, 0)]
