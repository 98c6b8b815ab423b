"""Fingerprints, provenance, CSV and JSON round trips, batch replacement and bundles."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from riskloom.operators import lineage
from riskloom.sources import scans, sinks
from riskloom.sources.tables import table_path


@pytest.fixture(scope="module")
def txn(spark):
    return spark.read.parquet(table_path(sf_dir("sf0.001"), "card_txn"))


def _digest(df):
    return lineage.table_fingerprint(df).first()["digest"]


def test_fingerprint_ignores_layout(spark, txn):
    d = _digest(txn)
    assert len(d) == 64 and d == d.lower()
    assert _digest(txn.repartition(7).orderBy(F.rand(1))) == d


def test_fingerprint_sees_every_change(spark, txn):
    d = _digest(txn)
    first = txn.agg(F.min("row_id")).first()[0]
    assert _digest(txn.withColumn("V3", F.when(F.col("row_id") == first, F.col("V3") + 1e-9).otherwise(F.col("V3")))) != d
    assert _digest(txn.unionByName(txn.limit(1))) != d
    assert _digest(txn.filter(F.col("row_id") != first)) != d
    assert _digest(txn.withColumnRenamed("V3", "V3b")) != d
    assert _digest(txn.withColumn("Class", F.col("Class").cast("long"))) != d


def test_null_and_nan_differ(spark):
    a = spark.createDataFrame([(None,)], "x double")
    b = spark.createDataFrame([(float("nan"),)], "x double")
    assert _digest(a) != _digest(b)


def test_provenance_and_identity(spark, txn):
    prov = lineage.dataset_provenance(txn, "unit").first()
    assert prov["rows"] == txn.count() and prov["fraud"] == txn.filter("Class = 1").count()
    ident = lineage.dataset_identity(lineage.dataset_provenance(txn, "unit")).collect()
    assert [r["field"] for r in ident] == ["source", "rows", "fraud", "fingerprint"] and all(r["identical"] for r in ident)
    wrong = lineage.dataset_identity(lineage.dataset_provenance(txn, "unit"), {"rows": 1}).collect()
    assert not wrong[0]["identical"] and [r["matches"] for r in wrong] == [True, False, True, True]
    empty = lineage.dataset_provenance(txn.limit(0)).first()
    assert empty["fraud_rate"] == 0.0


def test_csv_round_trip_is_exact(spark, txn, scratch):
    path = os.path.join(scratch, "csv")
    txn.select(*reversed(txn.columns)).repartition(3).write.option("header", True).csv(path)
    back = scans.csv_scan(spark, path)
    assert back.schema == txn.schema
    assert back.exceptAll(txn).count() == 0 and txn.exceptAll(back).count() == 0


def test_csv_bad_value_becomes_null(spark, scratch):
    path = os.path.join(scratch, "bad.csv")
    with open(path, "w") as fh:
        fh.write("Class,row_id,Time\n1,5,abc\n0,6,2.5\n")
    rows = scans.csv_scan(spark, path, ["row_id", "Time", "Class"]).orderBy("row_id").collect()
    assert [tuple(r) for r in rows] == [(5, None, 1), (6, 2.5, 0)]


def test_strict_json(spark, scratch):
    df = spark.createDataFrame([("a", None, 1.5), ("b", 2.0, None)], "k string, x double, y double")
    sinks.write_strict_json(df, os.path.join(scratch, "j"))
    back = sinks.read_strict_json(spark, os.path.join(scratch, "j"), df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    parts = [os.path.join(scratch, "j", f) for f in os.listdir(os.path.join(scratch, "j")) if f.endswith(".json")]
    text = "".join(open(f).read() for f in parts)
    assert '"x":null' in text or '"y":null' in text
    with pytest.raises(ValueError):
        sinks.write_strict_json(spark.createDataFrame([(float("nan"),)], "x double"), os.path.join(scratch, "nan"))
    assert not os.path.exists(os.path.join(scratch, "nan"))


def test_batch_replacement(spark, scratch):
    path = os.path.join(scratch, "b")
    df = spark.createDataFrame([("p1", 1), ("p2", 2), ("p3", 3)], "batch string, v int")
    sinks.write_batches(df, path)
    sinks.write_batches(spark.createDataFrame([("p3", 30)], "batch string, v int"), path)
    got = sorted((r["batch"], r["v"]) for r in spark.read.parquet(path).collect())
    assert got == [("p1", 1), ("p2", 2), ("p3", 30)]


def test_verified_scan(spark, txn):
    _, status = scans.verified_scan(spark, table_path(sf_dir("sf0.001"), "card_txn"))
    s = status.first()
    assert s["status"] == "ok" and s["digest"] == _digest(txn)
    _, again = scans.verified_scan(spark, table_path(sf_dir("sf0.001"), "card_txn"), "  " + s["digest"].upper())
    assert again.first()["status"] == "ok"
    _, bad = scans.verified_scan(spark, table_path(sf_dir("sf0.001"), "card_txn"), "0" * 64)
    assert bad.first()["status"] == "mismatch"


def test_canonical_scan_requires_columns(spark, txn):
    out = scans.canonical_columns(txn.withColumn("extra", F.lit(1)))
    assert out.columns[0] == "row_id" and out.columns[-1] == "Class" and "extra" not in out.columns
    with pytest.raises(ValueError):
        scans.canonical_columns(txn.drop("V8"))
