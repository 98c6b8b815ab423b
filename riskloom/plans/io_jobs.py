"""Storage jobs: canonical raw table, slices by batch, strict JSON reports, pinned reads."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import lineage as lineage_ops
from riskloom.plans.context import DEFAULT, JobConfig, history_slices, run_folder
from riskloom.schema import AMOUNT, BATCH, LABEL, LABELED_COLUMNS
from riskloom.sources import scans, sinks
from riskloom.sources.tables import read_table, table_path


def parquet_canonical_scan(spark: SparkSession, folder: str, config: JobConfig = DEFAULT) -> DataFrame:
    """The labeled history with the canonical columns in order and canonical types."""
    return scans.parquet_canonical_scan(spark, table_path(folder, "card_txn"))


def fetch_canonical_raw(spark: SparkSession, folder: str, config: JobConfig = DEFAULT, *, source: str = "unknown",
                        out_dir: str | None = None) -> DataFrame:
    """Store the raw history in canonical form and return its provenance record."""
    out_dir = out_dir or run_folder(spark, "fetch_canonical_raw")
    raw_path = os.path.join(out_dir, "raw")
    canonical = scans.parquet_canonical_scan(spark, table_path(folder, "card_txn"))
    canonical.select(*LABELED_COLUMNS, "row_id").write.mode("overwrite").parquet(raw_path)
    stored = spark.read.parquet(raw_path)
    prov = lineage_ops.dataset_provenance(stored, source)
    prov.write.mode("overwrite").parquet(os.path.join(out_dir, "provenance"))
    return spark.read.parquet(os.path.join(out_dir, "provenance"))


def verified_scan(spark: SparkSession, folder: str, config: JobConfig = DEFAULT, *,
                  expected_digest: str | None = None, strict: bool = True) -> DataFrame:
    """Digest-pinned read of the labeled history; fails (after returning its row) unless 'ok'."""
    _, status = scans.verified_scan(spark, table_path(folder, "card_txn"), expected_digest)
    if strict and status.first()["status"] != "ok":
        raise ValueError(f"verified scan failed: {status.first()['status']}")
    return status


def batch_sink(spark: SparkSession, folder: str, config: JobConfig = DEFAULT, *, out_dir: str | None = None) -> DataFrame:
    """Write the slices partitioned by batch, rewrite one batch in place, and summarise the folder."""
    sliced, _ = history_slices(spark, folder, config, positions=True)
    out_dir = out_dir or run_folder(spark, "batch_sink")
    path = os.path.join(out_dir, "slices")
    sinks.write_batches(sliced, path)
    # Rewriting one batch replaces only that batch (dynamic partition overwrite).
    sinks.write_batches(sliced.filter(F.col(BATCH) == config.batches[-1]), path)
    back = spark.read.parquet(path)
    return back.groupBy(BATCH).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(F.col(LABEL) == 1, 1).otherwise(0)).cast("long").alias("n_positive"),
        F.sum(AMOUNT).alias("sum_amount"),
    )


def report_sink(spark: SparkSession, folder: str, config: JobConfig = DEFAULT, *, out_dir: str | None = None) -> DataFrame:
    """Write the batch reports as strict JSON and read them back under the table's schema."""
    reports = read_table(spark, folder, "batch_reports")
    out_dir = out_dir or run_folder(spark, "report_sink")
    path = os.path.join(out_dir, "reports_json")
    sinks.write_strict_json(reports, path)
    return sinks.read_strict_json(spark, path, reports.schema)
