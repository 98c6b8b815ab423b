"""Drift jobs: production batches of the labeled history against the train baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import drift as drift_ops
from riskloom.operators import features as feature_ops
from riskloom.operators import scoring as scoring_ops
from riskloom.plans.context import DEFAULT, JobConfig, history_slices
from riskloom.schema import AMOUNT, BATCH, FEATURES
from riskloom.sources.tables import read_table

BASELINE = "train"


def _long_with_baseline(sliced: DataFrame, batches: list[str]) -> DataFrame:
    return drift_ops.to_long(sliced.filter(F.col(BATCH).isin([BASELINE] + batches)), FEATURES)


def quantile_edges(spark: SparkSession, folder: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Deduplicated decile edges of every feature over the train slice (the PSI bins)."""
    sliced, sizes = history_slices(spark, folder, config, keep=[BASELINE])
    train = drift_ops.to_long(sliced.filter(F.col(BATCH) == BASELINE), FEATURES)
    return drift_ops.quantile_edges(train, config.drift.bins, n_rows=sizes[BASELINE] * len(FEATURES))


def approx_quantile_edges(spark: SparkSession, folder: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Sketch-based decile edges for baselines too large for exact order statistics."""
    sliced, _ = history_slices(spark, folder, config, keep=[BASELINE])
    train = drift_ops.to_long(sliced.filter(F.col(BATCH) == BASELINE), FEATURES)
    return drift_ops.approx_quantile_edges(train, config.drift.bins)


def bin_shares(spark: SparkSession, folder: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Share of rows per baseline bin for train and every production batch."""
    sliced, sizes = history_slices(spark, folder, config, keep=[BASELINE] + config.batches)
    long_df = _long_with_baseline(sliced, config.batches)
    edges = drift_ops.edge_arrays(long_df.filter(F.col(BATCH) == BASELINE), config.drift.bins,
                                  n_rows=sizes[BASELINE] * len(FEATURES))
    return drift_ops.bin_shares(long_df, edges, bins=config.drift.bins)


def psi(spark: SparkSession, folder: str, config: JobConfig = DEFAULT) -> DataFrame:
    """PSI of every feature in every production batch against train."""
    sliced, sizes = history_slices(spark, folder, config, keep=[BASELINE] + config.batches)
    return drift_ops.psi_table(sliced, batches=config.batches, params=config.drift, baseline_rows=sizes[BASELINE])


def ks_two_sample(spark: SparkSession, folder: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Two-sample KS statistic and large-sample p-value per production batch and feature."""
    sliced, sizes = history_slices(spark, folder, config, keep=[BASELINE] + config.batches)
    rows = sizes[BASELINE] + sum(sizes[b] for b in config.batches)
    return drift_ops.ks_two_sample(sliced, batches=config.batches, n_rows=rows)


def _feature_drift(spark: SparkSession, folder: str, config: JobConfig, with_ks: bool = True) -> DataFrame:
    sliced, sizes = history_slices(spark, folder, config, keep=[BASELINE] + config.batches)
    p = drift_ops.psi_table(sliced, batches=config.batches, params=config.drift, baseline_rows=sizes[BASELINE])
    ks = None
    if with_ks:
        rows = sizes[BASELINE] + sum(sizes[b] for b in config.batches)
        ks = drift_ops.ks_two_sample(sliced, batches=config.batches, n_rows=rows)
    return drift_ops.feature_drift(p, ks, config.drift)


def feature_drift(spark: SparkSession, folder: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Rounded PSI and KS p-value with the drift flag, per production batch and feature."""
    return _feature_drift(spark, folder, config)


def drifted_share(spark: SparkSession, folder: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Features checked and drifted, and the drifted percentage, per production batch."""
    return drift_ops.drifted_share(_feature_drift(spark, folder, config, with_ks=False))


def amount_drift(spark: SparkSession, folder: str, config: JobConfig = DEFAULT) -> DataFrame:
    """PSI of the raw amount per production batch."""
    sliced, sizes = history_slices(spark, folder, config, keep=[BASELINE] + config.batches)
    p = drift_ops.psi_table(sliced, batches=config.batches, features=[AMOUNT], params=config.drift,
                            baseline_rows=sizes[BASELINE])
    fd = drift_ops.feature_drift(p, None, config.drift)
    return fd.select(BATCH, F.col("psi").alias("amount_psi"), "drifted")


def target_drift(spark: SparkSession, folder: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Positive rate per production batch against the train rate."""
    sliced, _ = history_slices(spark, folder, config, keep=[BASELINE] + config.batches)
    return drift_ops.target_drift(sliced, batches=config.batches)


def score_psi(scored: DataFrame, baseline_batch: str, batches: list[str], config: JobConfig = DEFAULT,
              n_rows: int | None = None) -> DataFrame:
    """PSI of each batch's scores against the baseline batch's scores, rounded to 4 places."""
    long_df = scored.filter(F.col(BATCH).isin([baseline_batch] + batches)).select(
        BATCH, F.lit("proba").alias(drift_ops.FEATURE), F.col("proba").alias(drift_ops.VALUE)
    )
    edges = drift_ops.edge_arrays(long_df.filter(F.col(BATCH) == baseline_batch), config.drift.bins, n_rows=n_rows)
    p = drift_ops.psi_from_counts(drift_ops.bin_counts(long_df, edges, config.drift.bins), baseline_batch, config.drift.floor)
    counts = long_df.filter(F.col(BATCH).isin(batches)).groupBy(BATCH).agg(F.count(F.lit(1)).alias("n_scored"))
    return counts.join(F.broadcast(p.select(BATCH, "psi")), on=BATCH, how="left").select(
        BATCH, F.round(F.coalesce("psi", F.lit(0.0)), 4).alias("prediction_psi"), "n_scored"
    )


def prediction_drift(spark: SparkSession, folder: str, config: JobConfig = DEFAULT) -> DataFrame:
    """PSI of each production batch's logged scores against the calibration scores."""
    sliced, sizes = history_slices(spark, folder, config, keep=["calibration"] + config.batches)
    scored = scoring_ops.scored_rows(sliced, read_table(spark, folder, "score_log"))
    return score_psi(scored, "calibration", config.batches, config, n_rows=sizes["calibration"])


def stress_drift_report(spark: SparkSession, folder: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Drift of the stressed batch against train, before and after the what-if shift."""
    stress = feature_ops.StressParams()
    sliced, sizes = history_slices(spark, folder, config, keep=[BASELINE, stress.batch])
    shifted = feature_ops.stress_shift(sliced, stress)
    before = drift_ops.psi_table(sliced, batches=[stress.batch], params=config.drift, baseline_rows=sizes[BASELINE])
    after = drift_ops.psi_table(shifted, batches=[stress.batch], params=config.drift, baseline_rows=sizes[BASELINE])
    t = config.drift.psi_threshold
    return before.select(drift_ops.FEATURE, F.col("psi").alias("_b")).join(
        after.select(drift_ops.FEATURE, F.col("psi").alias("_a")), on=drift_ops.FEATURE
    ).select(
        drift_ops.FEATURE,
        F.round("_b", 4).alias("psi_before"),
        F.round("_a", 4).alias("psi_after"),
        (F.col("_b") > t).alias("drifted_before"),
        (F.col("_a") > t).alias("drifted_after"),
    )
