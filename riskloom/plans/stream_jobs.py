"""Streaming jobs over the arrival files: monitoring and scoring, resumable from a checkpoint."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans.context import DEFAULT, JobConfig, history_slices, run_folder
from riskloom.plans.model_jobs import Promoted
from riskloom.sources.tables import table_path
from riskloom.streaming import arrivals


def arrival_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """The arrival table read as a file stream (schema taken from the files once)."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(arrivals.stream_source_path(path))


def run_monitor(spark: SparkSession, arrivals_path: str, train: DataFrame, out_root: str,
                config: JobConfig = DEFAULT, *, train_rows: int | None = None, max_files: int | None = None) -> DataFrame:
    """Run (or resume) the monitoring stream until the available files are processed."""
    baseline = arrivals.fit_baseline(train, config.drift, n_rows=None if train_rows is None else train_rows * 29)
    q = arrivals.monitor_stream(spark, arrival_stream(spark, arrivals_path, max_files), baseline, out_root,
                                params=config.drift, limits=config.limits,
                                checkpoint=os.path.join(out_root, "checkpoint"))
    q.awaitTermination()
    return spark.read.parquet(os.path.join(out_root, "summaries")).select(*arrivals.SUMMARY_COLUMNS)


def stream_monitor_arrivals(spark: SparkSession, folder: str, config: JobConfig = DEFAULT, *,
                            out_root: str | None = None) -> DataFrame:
    """Per arrival file: counted, quarantined and redelivered rows, feature drift and review status."""
    train, sizes = history_slices(spark, folder, config, keep=["train"])
    out_root = out_root or run_folder(spark, "stream_monitor_arrivals")
    return run_monitor(spark, table_path(folder, "txn_arrivals"), train, out_root, config, train_rows=sizes["train"])


def run_scoring(spark: SparkSession, arrivals_path: str, promoted: Promoted, out_root: str, *,
                max_files: int | None = None) -> DataFrame:
    """Run (or resume) the scoring stream until the available files are processed."""
    point = promoted.operating_point()
    q = arrivals.score_stream(spark, arrival_stream(spark, arrivals_path, max_files), promoted.bundle.score,
                              float(point["threshold"]), promoted.model_id, out_root,
                              checkpoint=os.path.join(out_root, "checkpoint"))
    q.awaitTermination()
    return arrivals.counted_rows(spark, os.path.join(out_root, "predictions")).select(*arrivals.PREDICTION_COLUMNS)


def stream_score_arrivals(spark: SparkSession, folder: str, config: JobConfig = DEFAULT, *,
                          out_root: str | None = None) -> DataFrame:
    """Predictions of every first-delivered valid arrival row, per file, at the operating threshold."""
    promoted = Promoted(spark, folder, config)
    out_root = out_root or run_folder(spark, "stream_score_arrivals")
    return run_scoring(spark, table_path(folder, "txn_arrivals"), promoted, out_root)
