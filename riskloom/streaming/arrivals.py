"""Arrival files as a stream: quarantine, redelivery handling, per-file drift and scoring.

A micro-batch is not a business batch: one file may arrive over several
micro-batches and a redelivered row may arrive before or after its first
delivery. Each micro-batch therefore (1) stores its raw rows under its own
batch id, replacing them on a replay, and (2) recomputes the result of
every file it touches from all stored rows, replacing those files'
partitions. The result after any sequence of micro-batches, stops and
restarts equals one batch run over all rows; no state store is needed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import count_if, is_finite
from riskloom.operators import decisions as decision_ops
from riskloom.operators import drift as drift_ops
from riskloom.operators.ordering import position_within
from riskloom.schema import AMOUNT, BATCH, FEATURES, KEY, TIME, V_COLUMNS, DecisionLimits, DriftParams
from riskloom.sources import sinks
from riskloom.sources.tables import path_exists

ARRIVED = "arrived_at"
MICRO_BATCH = "_micro_batch"

SUMMARY_COLUMNS = ["batch", "n_rows", "n_quarantined", "n_redelivered", "pct_drifted_features", "n_drifted",
                   "amount_psi", "label_status", "status", "reason_codes"]
PREDICTION_COLUMNS = ["batch", "row_id", "row_position", "Time", "Amount", "proba", "pred", "operating_threshold",
                      "promoted_model_id"]


def stream_source_path(path: str) -> str:
    """A path a file stream source accepts for both a single file and a folder.

    File stream sources want a folder or a glob; a glob whose last character
    is a class matching itself names exactly the same path.
    """
    return path[:-1] + f"[{path[-1]}]"


def invalid_row(df: DataFrame) -> F.Column:
    """Null, NaN or infinite time, amount or component; or a negative time or amount."""
    bad = F.lit(False)
    for c in [TIME] + V_COLUMNS + [AMOUNT]:
        bad = bad | ~is_finite(F.col(c))
    return bad | F.coalesce(F.col(TIME) < 0, F.lit(False)) | F.coalesce(F.col(AMOUNT) < 0, F.lit(False))


def first_arrivals(rows: DataFrame) -> DataFrame:
    """Distinct rows with ``counted``: the row is its key's first arrival.

    Identical rows count once; a key seen in several files counts only in the
    file where it arrived first (earliest arrival time, then smallest file
    name). The first arrival per key is a map-side-combined min, not a sort.
    """
    distinct = rows.drop(MICRO_BATCH).distinct()
    first = distinct.groupBy(KEY).agg(F.min(F.struct(ARRIVED, BATCH)).alias("_first"))
    return distinct.join(first, KEY).withColumn(
        "counted", (F.col(ARRIVED) == F.col("_first")[ARRIVED]) & (F.col(BATCH) == F.col("_first")[BATCH])
    ).drop("_first")


def baseline_psi(long_df: DataFrame, baseline: DataFrame, params: DriftParams = DriftParams()) -> DataFrame:
    """PSI of (batch, feature, value) rows against a stored baseline; none for a feature without bins."""
    current = drift_ops.bin_counts(long_df, baseline.select(drift_ops.FEATURE, "edges", "n_edges"), params.bins)
    base_counts = baseline.filter(F.col("counts").isNotNull()).select(
        F.lit("__baseline__").alias(BATCH), drift_ops.FEATURE, F.col("baseline_rows").alias("n_rows"), "counts")
    return drift_ops.psi_from_counts(current.unionByName(base_counts), "__baseline__", params.floor)


def feature_psi(valid: DataFrame, baseline: DataFrame, params: DriftParams = DriftParams()) -> DataFrame:
    """PSI of every feature of every file in ``valid``, 0.0 for a feature without bins."""
    psi = baseline_psi(drift_ops.to_long(valid, FEATURES), baseline, params)
    all_features = F.array(*[F.lit(f) for f in FEATURES])
    return valid.select(BATCH).distinct().select(
        BATCH, F.explode(all_features).alias(drift_ops.FEATURE)).join(
        psi, [BATCH, drift_ops.FEATURE], "left").select(
        BATCH, drift_ops.FEATURE, F.coalesce("psi", F.lit(0.0)).alias("psi"))


def drift_summary(per_feature: DataFrame, params: DriftParams = DriftParams()) -> DataFrame:
    """Drifted share, drifted features and amount PSI of every file, from :func:`feature_psi`."""
    return per_feature.groupBy(BATCH).agg(
        F.count(F.lit(1)).alias("_n_features"),
        count_if(F.col("psi") > F.lit(params.psi_threshold)).alias("n_drifted"),
        F.max(F.when(F.col(drift_ops.FEATURE) == AMOUNT, F.col("psi"))).alias("_amount_psi"),
    ).select(BATCH, F.round(100.0 * F.col("n_drifted") / F.col("_n_features"), 1).alias("pct_drifted_features"),
             "n_drifted", F.round("_amount_psi", 4).alias("amount_psi"))


def file_summaries(marked: DataFrame, baseline: DataFrame, params: DriftParams = DriftParams(),
                   limits: DecisionLimits = DecisionLimits()) -> DataFrame:
    """Per file: counted valid rows, quarantined and redelivered rows, drift and review status.

    ``marked`` comes from :func:`first_arrivals`; ``baseline`` from
    :func:`riskloom.streaming.arrivals.fit_baseline`.
    """
    marked = marked.withColumn("_invalid", invalid_row(marked))
    counts = marked.groupBy(BATCH).agg(
        count_if(F.col("counted") & ~F.col("_invalid")).alias("n_rows"),
        count_if(F.col("counted") & F.col("_invalid")).alias("n_quarantined"),
        count_if(~F.col("counted")).alias("n_redelivered"),
    )
    valid = marked.filter(F.col("counted") & ~F.col("_invalid"))
    drift = drift_summary(feature_psi(valid, baseline, params), params)
    s = counts.join(drift, BATCH, "left").withColumn("label_status", F.lit("pending")).withColumn(
        "pr_auc", F.lit(None).cast("double")).withColumn("recall", F.lit(None).cast("double"))
    codes = decision_ops.reason_codes(F.lit(1.0), limits)
    return s.withColumn("reason_codes", codes).select(
        BATCH, "n_rows", "n_quarantined", "n_redelivered", "pct_drifted_features", "n_drifted", "amount_psi",
        "label_status", decision_ops.status_of(F.col("reason_codes")).alias("status"), "reason_codes",
    )


def fit_baseline(train: DataFrame, params: DriftParams = DriftParams(), n_rows: int | None = None) -> DataFrame:
    """Baseline edges and bin counts of every feature, fitted once on train.

    One row per feature: edges, n_edges, baseline_rows and counts (null when
    the feature has fewer than three distinct edges and so no bins).
    """
    long_df = drift_ops.to_long(train.withColumn(BATCH, F.lit("__baseline__")), FEATURES)
    edges = drift_ops.edge_arrays(long_df, params.bins, n_rows=n_rows)
    counts = drift_ops.bin_counts(long_df, edges, params.bins).select(
        drift_ops.FEATURE, F.col("n_rows").alias("baseline_rows"), "counts")
    return edges.join(counts, drift_ops.FEATURE, "left")


def file_predictions(marked: DataFrame, score, threshold: float, model_id: str) -> DataFrame:
    """Predictions of the counted valid rows, positioned by (time, key) within their file."""
    valid = marked.filter(F.col("counted") & ~invalid_row(marked)).drop("counted")
    positioned = position_within(valid, BATCH)
    scored = score(positioned)
    return scored.select(
        BATCH, KEY, "row_position", TIME, AMOUNT, "proba",
        F.when(F.col("proba") >= F.lit(float(threshold)), 1).otherwise(0).alias("pred"),
        F.lit(float(threshold)).alias("operating_threshold"), F.lit(model_id).alias("promoted_model_id"),
    )


def replace_files(rows: DataFrame, files: DataFrame, path: str) -> None:
    """Replace what ``path`` holds of every file in ``files``, also where a file has no rows left.

    A file's last row moves away when an earlier delivery of it arrives late in
    another file. Each partition therefore ends with a row that is not ``counted``.
    """
    ends = files.withColumn("counted", F.lit(False))
    sinks.write_batches(rows.withColumn("counted", F.lit(True)).unionByName(ends, allowMissingColumns=True), path)


def counted_rows(spark: SparkSession, path: str) -> DataFrame:
    """The rows that :func:`replace_files` keeps below ``path``."""
    return spark.read.parquet(path).filter("counted").drop("counted")


class ArrivalStore:
    """Raw arriving rows stored per micro-batch, and the recomputation of touched files."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.raw = os.path.join(root, "raw")

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Store one micro-batch; a replay of the same batch id replaces it."""
        sinks.write_batches(rows.withColumn(MICRO_BATCH, F.lit(int(batch_id))), self.raw, MICRO_BATCH)

    def stored(self) -> DataFrame:
        return self.spark.read.parquet(self.raw)

    def touched(self, rows: DataFrame) -> DataFrame:
        """Stored rows of every file that shares a key with ``rows``, marked by first arrival.

        A new delivery can only change which file counts its own key, so the
        files holding one of the micro-batch's keys are recomputed from all
        of their rows; the first arrival of each of their keys is decided over
        every stored row of that key.
        """
        stored = self.stored()
        keys = rows.select(KEY).distinct()
        files = stored.join(keys, KEY, "left_semi").select(BATCH).distinct()
        file_rows = stored.join(files, BATCH, "left_semi")
        related = stored.join(file_rows.select(KEY).distinct(), KEY, "left_semi")
        return first_arrivals(related).join(files, BATCH, "left_semi")

    def mark(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """:func:`touched`, written once for all outputs of a micro-batch. The next micro-batch replaces it."""
        path = os.path.join(self.root, f"marked_{int(batch_id) % 2}")
        self.touched(rows).write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)


def monitor_stream(spark: SparkSession, source: DataFrame, baseline: DataFrame, out_root: str, *,
                   params: DriftParams = DriftParams(), limits: DecisionLimits = DecisionLimits(),
                   checkpoint: str, trigger_once: bool = True):
    """Start the monitoring stream; summaries and quarantine are replaced per touched file."""
    store = ArrivalStore(spark, os.path.join(out_root, "store"))
    baseline_path = os.path.join(out_root, "baseline")
    if not path_exists(spark, baseline_path):
        baseline.write.mode("overwrite").parquet(baseline_path)
    summaries = os.path.join(out_root, "summaries")
    quarantine = os.path.join(out_root, "quarantine")

    def process(batch: DataFrame, batch_id: int) -> None:
        store.append(batch, batch_id)
        marked = store.mark(batch, batch_id)
        base = spark.read.parquet(baseline_path)
        sinks.write_batches(file_summaries(marked, base, params, limits), summaries)
        replace_files(marked.filter(F.col("counted") & invalid_row(marked)), marked.select(BATCH).distinct(), quarantine)

    writer = source.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


def score_stream(spark: SparkSession, source: DataFrame, score, threshold: float, model_id: str, out_root: str, *,
                 checkpoint: str, trigger_once: bool = True):
    """Start the scoring stream; predictions and flag counts are replaced per touched file."""
    store = ArrivalStore(spark, os.path.join(out_root, "store"))
    predictions = os.path.join(out_root, "predictions")
    flagged = os.path.join(out_root, "flagged_counts")

    def process(batch: DataFrame, batch_id: int) -> None:
        store.append(batch, batch_id)
        marked = store.mark(batch, batch_id)
        files = marked.select(BATCH).distinct()
        preds = file_predictions(marked, score, threshold, model_id)
        replace_files(preds, files, predictions)
        stored = spark.read.parquet(predictions).join(files, BATCH, "left_semi")
        sinks.write_batches(stored.groupBy(BATCH).agg(
            count_if(F.col("counted")).alias("n_scored"), count_if(F.col("pred") == 1).alias("n_flagged")), flagged)

    writer = source.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()

