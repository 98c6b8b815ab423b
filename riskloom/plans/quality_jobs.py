"""Contract jobs: validating the labeled history, its slices and the arrival files."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import lineage as lineage_ops
from riskloom.operators import quality as quality_ops
from riskloom.operators.ordering import chronological_split
from riskloom.plans.context import DEFAULT, JobConfig, output_root, run_folder
from riskloom.schema import BATCH, DEV_SLICES, TIME, SplitParams
from riskloom.sources.tables import read_table

RAW = "raw"


def contract_report(spark: SparkSession, folder: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Checks of the labeled history (with distribution checks) and of the arrivals (inference)."""
    txn = read_table(spark, folder, "card_txn")
    arrivals = read_table(spark, folder, "txn_arrivals")
    return quality_ops.contract_report(txn, "card_txn", distribution=True).unionByName(
        quality_ops.contract_report(arrivals, "txn_arrivals", distribution=False)
    )


def column_profile(spark: SparkSession, folder: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Type, nulls and finite range of every contract column of both transaction tables."""
    return quality_ops.column_profile(read_table(spark, folder, "card_txn"), "card_txn").unionByName(
        quality_ops.column_profile(read_table(spark, folder, "txn_arrivals"), "txn_arrivals")
    )


def arrival_file_validation(spark: SparkSession, folder: str, config: JobConfig = DEFAULT) -> DataFrame:
    """The six inference checks per arrival file, with offending row counts."""
    arrivals = read_table(spark, folder, "txn_arrivals")
    return quality_ops.grouped_contract_report(arrivals, BATCH, contract=quality_ops.INFERENCE)


def validate_slices(txn: DataFrame, params: SplitParams = SplitParams()) -> DataFrame:
    """Checks of the whole table (raw) and of each development slice, in one grouped pass.

    The raw table gets the labeled checks; each development slice also the
    distribution checks. An empty slice fails all of its checks; without a
    time column each slice gets one failed 'slice_unavailable' check. Adds
    dataset 'all' / check 'all'.
    """
    spark = txn.sparkSession
    contract = quality_ops.LABELED
    if TIME not in txn.columns:
        raw = quality_ops.contract_report(txn, RAW, contract=contract)
        unavailable = spark.createDataFrame(
            [(s, "slice_unavailable", False, 0) for s in DEV_SLICES], "dataset string, check string, passed boolean, n_bad_rows long")
        report = raw.unionByName(unavailable)
    else:
        sliced = chronological_split(txn, params).filter(F.col(BATCH).isin(list(DEV_SLICES)))
        dev = sliced.groupBy(BATCH).agg(*quality_ops.check_aggregates(txn, contract))
        whole = txn.agg(*quality_ops.check_aggregates(txn, contract))
        expected = spark.createDataFrame([(s,) for s in DEV_SLICES], f"{BATCH} string")
        dev_full = expected.join(dev, on=BATCH, how="left")
        dev_rows = dev_full.select(
            F.col(BATCH).alias("dataset"), F.explode(quality_ops.verdict_rows(txn, contract, True)).alias("v"))
        raw_rows = whole.select(F.lit(RAW).alias("dataset"), F.explode(quality_ops.verdict_rows(txn, contract, False)).alias("v"))
        report = raw_rows.unionByName(dev_rows).select(
            "dataset", "v.check", F.coalesce("v.passed", F.lit(False)).alias("passed"),
            F.coalesce("v.n_bad_rows", F.lit(0).cast("long")).alias("n_bad_rows"),
        )
    overall = report.filter(F.col("check") == "all").agg(F.min(F.col("passed").cast("int")).alias("_ok")).select(
        F.lit("all").alias("dataset"), F.lit("all").alias("check"), (F.col("_ok") == 1).alias("passed"),
        F.lit(0).cast("long").alias("n_bad_rows"))
    return report.unionByName(overall)


def slice_validation(spark: SparkSession, folder: str, config: JobConfig = DEFAULT, *, out_dir: str | None = None,
                     strict: bool = True) -> DataFrame:
    """Validate the raw history and its development slices; the report is written before any failure.

    The report folder holds the verdicts and a one-row record of the data
    fingerprint and the four split parameters. The table's list of reports
    names it, so that :func:`validation_gate` finds the newest one. The job
    raises after writing when a check failed, unless ``strict`` is false.
    """
    txn = read_table(spark, folder, "card_txn")
    out_dir = out_dir or run_folder(spark, "slice_validation")
    write_validation_report(txn, config.split, out_dir)
    spark.createDataFrame([(out_dir,)], "report_dir string").withColumn(
        "written_at", F.current_timestamp()).write.mode("append").parquet(_report_list(spark, folder))
    report = spark.read.parquet(os.path.join(out_dir, "checks"))
    if strict:
        quality_ops.require_valid(report)
    return report


def _report_list(spark: SparkSession, folder: str) -> str:
    """Where the validation reports of a folder's history are listed."""
    return os.path.join(output_root(spark), "riskloom", "validation", hashlib.sha256(folder.encode()).hexdigest()[:24])


def _path_exists(spark: SparkSession, name: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(name)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def write_validation_report(txn: DataFrame, params: SplitParams, out_dir: str) -> None:
    spark = txn.sparkSession
    validate_slices(txn, params).write.mode("overwrite").parquet(os.path.join(out_dir, "checks"))
    digest = lineage_ops.table_fingerprint(txn).first()["digest"]
    meta = spark.createDataFrame(
        [(digest, params.train, params.model_valid, params.calibration, int(params.n_batches))],
        "fingerprint string, train_fraction double, model_valid_fraction double, calibration_fraction double, n_batches int",
    )
    meta.write.mode("overwrite").parquet(os.path.join(out_dir, "meta"))


def gate(txn: DataFrame, params: SplitParams, report_dir: str) -> DataFrame:
    """Admit the table only if a stored, complete, passing report matches its data and parameters.

    reason: ok, no_report, failed_checks, data_changed or parameters_changed,
    the first that applies in that order.
    """
    spark = txn.sparkSession
    checks_path, meta_path = os.path.join(report_dir, "checks"), os.path.join(report_dir, "meta")

    def verdict(reason):
        return spark.createDataFrame([(reason == "ok", reason)], "admitted boolean, reason string")

    if not (_path_exists(spark, checks_path) and _path_exists(spark, meta_path)):
        return verdict("no_report")
    checks = spark.read.parquet(checks_path)
    present = {r[0] for r in checks.select("dataset").distinct().collect()}
    if not {RAW, *DEV_SLICES} <= present:
        return verdict("no_report")
    if checks.filter(~F.col("passed")).limit(1).count() > 0:
        return verdict("failed_checks")
    meta = spark.read.parquet(meta_path).first()
    if meta["fingerprint"] != lineage_ops.table_fingerprint(txn).first()["digest"]:
        return verdict("data_changed")
    stored = (meta["train_fraction"], meta["model_valid_fraction"], meta["calibration_fraction"], meta["n_batches"])
    if stored != (params.train, params.model_valid, params.calibration, int(params.n_batches)):
        return verdict("parameters_changed")
    return verdict("ok")


def validation_gate(spark: SparkSession, folder: str, config: JobConfig = DEFAULT, *,
                    report_dir: str | None = None) -> DataFrame:
    """Gate the history for ingestion on the newest report that :func:`slice_validation` stored for it."""
    txn = read_table(spark, folder, "card_txn")
    if report_dir is None:
        reports = _report_list(spark, folder)
        report_dir = reports
        if _path_exists(spark, reports):
            report_dir = spark.read.parquet(reports).orderBy(F.desc("written_at")).first()["report_dir"]
    return gate(txn, config.split, report_dir)
