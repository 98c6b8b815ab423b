"""Summaries of arrival files alone and together, and review decisions revised by a stream of late labels."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from riskloom.plans.arrival_jobs import PERFORMANCE, batch_summary, performance_drift, stream_settle_labels
from riskloom.sources.tables import read_table
from riskloom.streaming.labels import first_and_last, settled_decisions

T0 = datetime.datetime(2024, 3, 6)


def at(hour):
    return T0 + datetime.timedelta(hours=hour)


def keyed(df):
    return {r.batch: r.asDict() for r in df.collect()}


def test_a_file_alone_gives_the_same_summary(spark, scratch):
    folder = sf_dir("sf0.01")
    together = keyed(batch_summary(spark, folder, out_root=scratch))
    names = sorted(together)
    drift = spark.read.parquet(os.path.join(scratch, "feature_drift"))
    assert drift.count() == 29 * len(names)
    performance = keyed(performance_drift(spark, folder))
    assert all(together[b][c] == performance[b][c] for b in names for c in ("label_status", *PERFORMANCE))
    assert {r["label_status"] for r in together.values()} == {"available", "pending"}
    stamp = {p: os.path.getmtime(os.path.join(scratch, "summaries", f"batch={p}")) for p in names}
    assert keyed(batch_summary(spark, folder, out_root=scratch, files=[names[1]])) == together
    after = {p: os.path.getmtime(os.path.join(scratch, "summaries", f"batch={p}")) for p in names}
    assert [p for p in names if after[p] != stamp[p]] == [names[1]]


def test_decisions_by_hand(spark):
    """One file is complete and misses its fraud, one is pending, one has no rows, one has no usable baseline."""
    rows = [(1, "full", 0.99), (2, "full", 0.1), (3, "full", 0.2), (4, "open", 0.99), (5, "open", None), (6, "bare", 0.99)]
    labels = [(1, 0, at(9)), (2, 0, at(1)), (2, 1, at(5)), (3, 1, at(2)), (3, 0, at(3)), (3, 1, at(4)), (3, None, at(6)),
              (4, 1, at(1)), (5, None, at(1)), (6, 1, at(2)), (6, 1, at(2)), (77, 1, at(2))]
    files = [("full", 30.0, 0.8), ("open", 60.0, 0.8), ("none", None, 0.8), ("bare", 0.0, 0.0)]
    got = keyed(settled_decisions(
        spark.createDataFrame(rows, "row_id long, batch string, proba double"),
        first_and_last(spark.createDataFrame(labels, "row_id long, Class int, labeled_at timestamp")),
        spark.createDataFrame(files, "batch string, pct_drifted_features double, baseline_pr_auc double"), 0.93))
    full = got["full"]
    # By falling score the labels are 0, 1, 1: average precision 1/2 * 1/2 + 1/2 * 2/3.
    assert abs(full["pr_auc"] - 7 / 12) < 1e-12 and full["recall"] == 0.0
    assert (full["label_status"], full["first_status"], full["status"]) == ("available", "warning", "retrain")
    assert full["reason_codes"] == ["PR_AUC_DROP", "RECALL_BELOW_FLOOR", "FEATURE_DRIFT_WARNING"]
    assert (full["n_revised"], full["labels_complete_at"]) == (1, at(9))
    assert (got["open"]["status"], got["open"]["reason_codes"], got["open"]["labels_complete_at"]) == (
        "retrain", ["LABELS_PENDING", "FEATURE_DRIFT_RETRAIN"], None)
    assert (got["none"]["status"], got["none"]["reason_codes"], got["none"]["n_revised"]) == ("ok", ["LABELS_PENDING"], 0)
    assert (got["bare"]["first_status"], got["bare"]["status"], got["bare"]["reason_codes"]) == ("ok", "error", [])


@pytest.mark.parametrize("folder", ["odd"])
def test_any_split_and_restart_equals_one_run(spark, scratch, folder):
    folder = sf_dir(folder)
    labels = read_table(spark, folder, "arrival_labels")
    source = os.path.join(scratch, "delivered")

    def deliver(part):
        # Later labels come first.
        chosen = labels.filter(F.pmod(F.xxhash64("row_id", "labeled_at"), F.lit(3)) == part).orderBy(F.desc("labeled_at"))
        chosen.coalesce(1).write.parquet(os.path.join(source, str(part)))
        return stream_settle_labels(spark, folder, out_root=scratch, labels_path=source + "/*/*.parquet", max_files=1)

    deliver(0)
    deliver(1)
    streamed = keyed(deliver(2))
    once = keyed(stream_settle_labels(spark, folder))
    assert streamed == once
    assert {r["label_status"] for r in once.values()} == {"available", "pending"}
