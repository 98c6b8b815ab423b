"""The two end-to-end jobs: ingesting the history into slices, and monitoring production batches."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import drift as drift_ops
from riskloom.operators import features as feature_ops
from riskloom.operators import metrics as metric_ops
from riskloom.operators import quality as quality_ops
from riskloom.operators import scoring as scoring_ops
from riskloom.operators.ordering import chronological_split
from riskloom.plans import quality_jobs
from riskloom.plans.context import DEFAULT, JobConfig, history_slices, run_folder
from riskloom.plans.drift_jobs import score_psi
from riskloom.schema import BATCH, FEATURES, KEY, LABEL, TIME, StressParams
from riskloom.sources import sinks
from riskloom.sources.tables import read_table


def ingest_time_slices(spark: SparkSession, folder: str, config: JobConfig = DEFAULT, *,
                       stress: StressParams | None = StressParams(), out_dir: str | None = None) -> DataFrame:
    """Validate the history and its development slices, then store the slices by batch.

    The validation report is written first; a failed check stops the job
    with nothing stored. Slices are admitted only through the validation
    gate, stored partitioned by batch (the stressed batch shifted when
    ``stress`` is set) and summarised from the stored copy.
    """
    txn = read_table(spark, folder, "card_txn")
    out_dir = out_dir or run_folder(spark, "ingest_time_slices")
    report_dir = os.path.join(out_dir, "validation")
    quality_jobs.write_validation_report(txn, config.split, report_dir)
    quality_ops.require_valid(spark.read.parquet(os.path.join(report_dir, "checks")))
    admitted = quality_jobs.gate(txn, config.split, report_dir).first()
    if not admitted["admitted"]:
        raise ValueError(f"validation gate refused the table: {admitted['reason']}")
    sliced = chronological_split(txn, config.split)
    if stress is not None:
        sliced = feature_ops.stress_shift(sliced, stress)
    slices_path = os.path.join(out_dir, "slices")
    sinks.write_batches(sliced, slices_path)
    stored = spark.read.parquet(slices_path)
    return stored.groupBy(BATCH).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(F.col(LABEL) == 1, 1).otherwise(0)).cast("long").alias("n_positive"),
        F.min(TIME).alias("min_time"),
        F.max(TIME).alias("max_time"),
    ).select(BATCH, "n_rows", "n_positive", (F.col("n_positive") / F.col("n_rows")).alias("positive_rate"),
             "min_time", "max_time")


def monitor_production_batches(spark: SparkSession, folder: str, config: JobConfig = DEFAULT, *,
                               out_dir: str | None = None) -> DataFrame:
    """One summary row per production batch: feature, amount, score and target drift, and performance.

    The serving log is audited first and the violations written aside;
    performance uses only clean scores. The per-feature drift table is
    written once and read back for the batch summary.
    """
    out_dir = out_dir or run_folder(spark, "monitor_production_batches")
    sliced, sizes = history_slices(spark, folder, config)
    log = read_table(spark, folder, "score_log")
    batches = config.batches

    violations_path = os.path.join(out_dir, "violations")
    scoring_ops.prediction_audit(sliced, log, expected_model_id=config.serving.model_id,
                                 expected_threshold=config.serving.threshold).write.mode("overwrite").parquet(violations_path)
    violations = spark.read.parquet(violations_path)

    drift_path = os.path.join(out_dir, "feature_drift")
    psi = drift_ops.psi_table(sliced, batches=batches, params=config.drift, baseline_rows=sizes["train"])
    ks = drift_ops.ks_two_sample(sliced, batches=batches, n_rows=sizes["train"] + sum(sizes[b] for b in batches))
    drift_ops.feature_drift(psi, ks, config.drift).write.mode("overwrite").parquet(drift_path)
    drift = spark.read.parquet(drift_path)
    share = drift_ops.drifted_share(drift)
    amount = drift.filter(F.col("feature") == "Amount").select(BATCH, F.col("psi").alias("amount_psi"))

    all_clean = scoring_ops.clean_scores(sliced, log, violations).filter(F.col("proba").isNotNull() & ~F.isnan("proba"))
    pred_psi = score_psi(all_clean, "calibration", batches, config)
    target = drift_ops.target_drift(sliced, batches=batches)
    clean = all_clean.filter(F.col(BATCH).isin(batches) & F.col(LABEL).isNotNull())
    perf = metric_ops.classification_metrics(clean, [BATCH], config.serving.threshold, config.costs)
    n_viol = violations.filter(F.col(BATCH).isin(batches)).groupBy(BATCH).agg(
        F.countDistinct(KEY).alias("n_violations"))
    rows = spark.createDataFrame([(b, sizes[b]) for b in batches], f"{BATCH} string, n_rows long")
    summary = (rows.join(target, BATCH, "left").join(share, BATCH, "left").join(amount, BATCH, "left")
               .join(pred_psi.select(BATCH, "prediction_psi"), BATCH, "left")
               .join(perf.select(BATCH, "pr_auc", "precision", "recall", "estimated_business_cost"), BATCH, "left")
               .join(n_viol, BATCH, "left"))
    out = summary.select(
        BATCH, "n_rows", "label_status", "pct_drifted_features", "n_drifted", "amount_psi", "prediction_psi",
        "target_rate", "baseline_target_rate", "target_rate_delta", "pr_auc", "precision", "recall",
        "estimated_business_cost", F.coalesce("n_violations", F.lit(0).cast("long")).alias("n_violations"),
    )
    out.write.mode("overwrite").parquet(os.path.join(out_dir, "batch_summary"))
    return spark.read.parquet(os.path.join(out_dir, "batch_summary"))


__all__ = ["ingest_time_slices", "monitor_production_batches", "FEATURES"]
