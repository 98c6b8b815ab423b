"""Expected performance of unlabeled files, and the history grown by labeled ones."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from riskloom.plans.history_jobs import extend_labeled_history
from riskloom.plans.pending_jobs import estimate_pending_performance, expected_performance
from riskloom.schema import FEATURES, LABELED_COLUMNS

DAY = datetime.datetime(2024, 3, 6)
TABLES = ("card_txn", "score_log", "txn_arrivals", "arrival_scores", "arrival_labels")


def test_expected_figures_by_hand(spark):
    rows = spark.createDataFrame([("a", 0.95, 0.8), ("a", 0.93, 0.5), ("a", 0.2, 0.1), ("b", 0.1, 0.0)],
                                 "batch string, proba double, chance double")
    first, second = sorted(map(tuple, expected_performance(rows, 0.93).collect()))
    assert first[1:3] == (3, 2) and first[3:] == pytest.approx((1.3, 0.7, 0.1, 0.65, 1.3 / 1.4, 10.7))
    assert second == ("b", 1, 0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0)


def test_labels_never_change_what_is_expected(spark, scratch):
    for name in TABLES:
        table = spark.read.parquet(os.path.join(sf_dir(), f"{name}.parquet"))
        table.limit(0 if name == "arrival_labels" else 10**9).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    known = sorted(map(tuple, estimate_pending_performance(spark, sf_dir()).collect()))
    unknown = sorted(map(tuple, estimate_pending_performance(spark, scratch).collect()))
    assert [r[0] for r in known] == [r[0] for r in unknown] and any(r[2] for r in known)
    for a, b in zip(known, unknown, strict=True):
        assert a[2:4] == b[2:4] and a[4:10] == pytest.approx(b[4:10])
        assert b[1] == "pending" and b[10:] == (None, None, None)


def _write(spark, folder, arrivals, labels):
    values = [f"double({i}) as {c}" for i, c in enumerate(["Time", *FEATURES])]
    spark.range(3).selectExpr("id as row_id", *values, "int(id = 0) as Class").write.mode("overwrite").parquet(f"{folder}/card_txn.parquet")
    (spark.createDataFrame(arrivals, "row_id long, batch string").selectExpr("*", *values)
     .withColumn("arrived_at", F.lit(DAY)).write.mode("overwrite").parquet(f"{folder}/txn_arrivals.parquet"))
    rows = [(key, label, DAY + datetime.timedelta(hours=hour)) for key, label, hour in labels]
    spark.createDataFrame(rows, "row_id long, Class int, labeled_at timestamp").write.mode("overwrite").parquet(
        f"{folder}/arrival_labels.parquet")


def _parts(spark, root):
    """Which run wrote each part of the newest version."""
    rows = spark.read.parquet(os.path.join(root, "manifest")).collect()
    return {r.part: r.run for r in rows if r.version == max(x.version for x in rows)}


def test_history_grows_by_settled_files_alone(spark, scratch):
    root = os.path.join(scratch, "out")
    arrivals = [(2, "a"), (10, "a"), (11, "a"), (20, "b"), (21, "b")]
    labels = [(2, 1, 1), (10, 0, 1), (11, 1, 1), (20, 1, 1)]

    def run():
        out = extend_labeled_history(spark, scratch, out_root=root)
        assert out.columns == ["row_id", *LABELED_COLUMNS]
        return {r.row_id: r.Class for r in out.collect()}, _parts(spark, root), spark.read.parquet(f"{root}/provenance").count()

    # Row 2 is in the history already; file b lacks a label.
    _write(spark, scratch, arrivals, labels)
    first = run()
    assert first[0] == {0: 1, 1: 0, 2: 0, 10: 0, 11: 1} and first[2] == 1
    assert run() == first

    # A corrected label changes its own file's part only, and b's last label adds b.
    _write(spark, scratch, arrivals, [*labels, (10, 1, 2), (21, 0, 2)])
    rows, parts, versions = run()
    assert rows == {0: 1, 1: 0, 2: 0, 10: 1, 11: 1, 20: 1, 21: 0} and versions == 2
    assert parts["original"] == first[1]["original"] and parts["file-a"] != first[1]["file-a"]

    # An impossible label fails the job and leaves what is stored.
    _write(spark, scratch, arrivals, [*labels, (10, 7, 3)])
    with pytest.raises(ValueError, match="binary_target"):
        extend_labeled_history(spark, scratch, out_root=root)
    assert _parts(spark, root) == parts
