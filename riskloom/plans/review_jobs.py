"""Review jobs over past monitoring runs: decisions, audits, manifests and promotions."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import decisions as decision_ops
from riskloom.plans.context import DEFAULT, JobConfig, run_folder
from riskloom.sources.tables import path_exists, read_table


def _reports(spark, folder):
    return read_table(spark, folder, "batch_reports"), read_table(spark, folder, "operating_points")


def review_decision(spark: SparkSession, folder: str, config: JobConfig = DEFAULT) -> DataFrame:
    """ok, warning or retrain for every distinct batch report, with ordered reason codes."""
    reports, points = _reports(spark, folder)
    return decision_ops.review_decision(reports, points, config.limits)


def operating_point_audit(spark: SparkSession, folder: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Batch reports whose model id or threshold differ from their run's operating point."""
    reports, points = _reports(spark, folder)
    return decision_ops.operating_point_audit(reports, points)


def report_reconciliation(spark: SparkSession, folder: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Agreement of all stored copies of each (run, batch) report."""
    return decision_ops.report_reconciliation(read_table(spark, folder, "batch_reports"))


def review_batches(spark: SparkSession, folder: str, config: JobConfig = DEFAULT, *, out_dir: str | None = None) -> DataFrame:
    """Worst-case status per monitoring run; writes the per-batch decisions and the run report."""
    reports, points = _reports(spark, folder)
    out_dir = out_dir or run_folder(spark, "review_batches")
    decision_ops.review_decision(reports, points, config.limits).write.mode("overwrite").parquet(
        os.path.join(out_dir, "decisions"))
    runs = decision_ops.review_batches(reports, points, config.limits)
    runs.write.mode("overwrite").parquet(os.path.join(out_dir, "runs"))
    return spark.read.parquet(os.path.join(out_dir, "runs"))


def decision_reasons(spark: SparkSession, folder: str, config: JobConfig = DEFAULT, *, out_dir: str | None = None) -> DataFrame:
    """The message behind every reason code of every decision; stored beside the decisions themselves."""
    reports, points = _reports(spark, folder)
    out_dir = out_dir or run_folder(spark, "decision_reasons")
    decision_ops.review_decision(reports, points, config.limits).write.mode("overwrite").parquet(
        os.path.join(out_dir, "decisions"))
    path = os.path.join(out_dir, "reasons")
    decision_ops.decision_reasons(reports, points, config.limits).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def overall_status(spark: SparkSession, folder: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Worst review status per run, beside its operating point and the limits that it was judged by."""
    reports, points = _reports(spark, folder)
    runs = decision_ops.review_batches(reports, points, config.limits).select("run_id", F.col("status").alias("overall_status"))
    own = points.select("run_id", F.col("calibration_pr_auc").alias("baseline_pr_auc"),
                        F.col("threshold").alias("operating_threshold"), "promoted_model_id")
    limits = config.limits
    named = {"pr_auc_drop_pct": limits.pr_auc_drop_pct, "recall_floor": limits.recall_floor,
             "warning_drift_pct": limits.drifted_features_pct / 2, "retrain_drift_pct": limits.drifted_features_pct}
    return runs.join(own, "run_id", "left").select("*", *[F.lit(float(v)).alias(k) for k, v in named.items()])


def run_manifest(spark: SparkSession, folder: str, config: JobConfig = DEFAULT, *, out_dir: str | None = None) -> DataFrame:
    """One manifest row per monitoring run; written to the output folder."""
    reports, points = _reports(spark, folder)
    out_dir = out_dir or run_folder(spark, "run_manifest")
    decision_ops.run_manifest(points, reports).write.mode("overwrite").parquet(os.path.join(out_dir, "manifest"))
    return spark.read.parquet(os.path.join(out_dir, "manifest"))


def monitoring_dashboard_data(spark: SparkSession, folder: str, config: JobConfig = DEFAULT, *,
                              out_dir: str | None = None) -> DataFrame:
    """Batch summaries joined to their decisions; runs left out are written beside the view."""
    reports, points = _reports(spark, folder)
    out_dir = out_dir or run_folder(spark, "monitoring_dashboard_data")
    view, rejected = decision_ops.monitoring_view(reports, points, config.limits)
    rejected.write.mode("overwrite").parquet(os.path.join(out_dir, "rejected_runs"))
    view.write.mode("overwrite").parquet(os.path.join(out_dir, "view"))
    return spark.read.parquet(os.path.join(out_dir, "view"))


def promote_candidate(spark: SparkSession, folder: str, config: JobConfig = DEFAULT) -> DataFrame:
    """The promoted candidate of every experiment."""
    return decision_ops.promote_candidate(read_table(spark, folder, "candidate_runs"))


def promotion_history(spark: SparkSession, folder: str, config: JobConfig = DEFAULT, *,
                      out_dir: str | None = None) -> DataFrame:
    """Versioned promotions per registered name, from a promotion table that only grows.

    Each run appends the winners of experiments that the table in ``out_dir`` doesn't hold yet, with versions that
    carry on from it. A failed write leaves the table as it was and stops the job.
    """
    path = os.path.join(out_dir or run_folder(spark, "promotion_history"), "promotions")
    stored = spark.read.parquet(path) if path_exists(spark, os.path.join(path, "_SUCCESS")) else None
    new = decision_ops.new_promotions(read_table(spark, folder, "candidate_runs"), stored)
    new.write.mode("append").parquet(path)
    return decision_ops.with_champions(spark.read.parquet(path))


# ---------------------------------------------------------------------------
# Oracle SQL (DuckDB, tables registered as views under their names).

_DECISIONS_CTE = """
WITH r AS (SELECT DISTINCT * FROM batch_reports),
d0 AS (
  SELECT r.*, o.calibration_pr_auc AS b FROM r JOIN operating_points o USING (run_id)
  WHERE o.calibration_pr_auc IS NOT NULL AND o.calibration_pr_auc <> 0
), d1 AS (
  SELECT *, list_filter([
    CASE WHEN label_status = 'available' AND (pr_auc IS NULL OR recall IS NULL) THEN 'PERFORMANCE_METRICS_UNAVAILABLE' END,
    CASE WHEN label_status = 'available' AND pr_auc IS NOT NULL AND recall IS NOT NULL
              AND 100.0::DOUBLE * (b - pr_auc) / b > 10.0::DOUBLE THEN 'PR_AUC_DROP' END,
    CASE WHEN label_status = 'available' AND pr_auc IS NOT NULL AND recall IS NOT NULL
              AND recall < 0.75::DOUBLE THEN 'RECALL_BELOW_FLOOR' END,
    CASE WHEN label_status IS DISTINCT FROM 'available' THEN 'LABELS_PENDING' END,
    CASE WHEN pct_drifted_features > 50.0::DOUBLE THEN 'FEATURE_DRIFT_RETRAIN' END,
    CASE WHEN NOT (pct_drifted_features > 50.0::DOUBLE) AND pct_drifted_features >= 25.0::DOUBLE THEN 'FEATURE_DRIFT_WARNING' END
  ], lambda x: x IS NOT NULL) AS c FROM d0
), dec AS (
  SELECT report_id, run_id, batch, label_status,
         CASE WHEN list_has_any(c, ['PR_AUC_DROP', 'RECALL_BELOW_FLOOR', 'FEATURE_DRIFT_RETRAIN']) THEN 'retrain'
              WHEN list_contains(c, 'FEATURE_DRIFT_WARNING') THEN 'warning' ELSE 'ok' END AS status,
         CASE WHEN len(c) = 0 THEN ['WITHIN_THRESHOLDS'] ELSE c END AS reason_codes
  FROM d1
), audit AS (
  SELECT r.report_id, p.problem, r.run_id, r.batch FROM r LEFT JOIN operating_points o USING (run_id),
  LATERAL (SELECT unnest(list_filter([
      CASE WHEN o.run_id IS NULL THEN 'missing_operating_point' END,
      CASE WHEN o.run_id IS NOT NULL AND r.promoted_model_id IS DISTINCT FROM o.promoted_model_id THEN 'promoted_model_id' END,
      CASE WHEN o.run_id IS NOT NULL AND r.operating_threshold IS DISTINCT FROM o.threshold THEN 'operating_threshold' END
  ], lambda x: x IS NOT NULL)) AS problem) p
), per_batch AS (
  SELECT run_id, batch, max(CASE status WHEN 'retrain' THEN 2 WHEN 'warning' THEN 1 ELSE 0 END) AS sev FROM dec GROUP BY ALL
), runs AS (
  SELECT r.run_id, count(DISTINCT r.batch) AS n_batches FROM r GROUP BY r.run_id
), rb AS (
  SELECT runs.run_id, runs.n_batches, o.calibration_pr_auc AS baseline_pr_auc,
         (runs.run_id IN (SELECT run_id FROM audit)) OR o.calibration_pr_auc IS NULL OR o.calibration_pr_auc = 0 AS err,
         (SELECT max(sev) FROM per_batch p WHERE p.run_id = runs.run_id) AS worst,
         (SELECT count(*) FROM per_batch p WHERE p.run_id = runs.run_id AND sev = 0) AS n0,
         (SELECT count(*) FROM per_batch p WHERE p.run_id = runs.run_id AND sev = 1) AS n1,
         (SELECT count(*) FROM per_batch p WHERE p.run_id = runs.run_id AND sev = 2) AS n2
  FROM runs LEFT JOIN operating_points o USING (run_id)
), review AS (
  SELECT run_id, CASE WHEN err THEN 'error' WHEN worst = 2 THEN 'retrain' WHEN worst = 1 THEN 'warning' ELSE 'ok' END AS status,
         CAST(n_batches AS BIGINT) AS n_batches,
         CAST(CASE WHEN err THEN 0 ELSE n0 END AS BIGINT) AS n_ok, CAST(CASE WHEN err THEN 0 ELSE n1 END AS BIGINT) AS n_warning,
         CAST(CASE WHEN err THEN 0 ELSE n2 END AS BIGINT) AS n_retrain, baseline_pr_auc,
         10.0::DOUBLE AS pr_auc_drop_pct, 0.75::DOUBLE AS recall_floor, 50.0::DOUBLE AS drifted_features_pct
  FROM rb
)
"""

# Oracle: decision per distinct report.
REVIEW_DECISION_SQL = _DECISIONS_CTE + "SELECT report_id, run_id, batch, label_status, status, reason_codes FROM dec"
# Oracle: one row per reason code, with its message.
DECISION_REASONS_SQL = _DECISIONS_CTE + """
, reasons AS (
  SELECT dec.report_id, CAST(p.position AS INTEGER) AS position, dec.run_id, dec.batch, dec.status,
         dec.reason_codes[p.position] AS code, d0.recall, d0.pct_drifted_features AS pct,
         100.0::DOUBLE * (d0.b - d0.pr_auc) / d0.b AS pr_drop
  FROM dec JOIN d0 USING (report_id), LATERAL (SELECT unnest(range(1, len(dec.reason_codes) + 1)) AS position) p
)
SELECT report_id, position, run_id, batch, status, code,
       CASE code WHEN 'PR_AUC_DROP' THEN printf('PR-AUC drop %.1f%% exceeds 10%%', round(pr_drop, 1))
                 WHEN 'RECALL_BELOW_FLOOR' THEN printf('recall %.3f is below 0.75', round(recall, 3))
                 WHEN 'FEATURE_DRIFT_RETRAIN' THEN printf('%.1f%% feature drift exceeds 50%%', round(pct, 1))
                 WHEN 'FEATURE_DRIFT_WARNING' THEN printf('%.1f%% feature drift is in the warning band', round(pct, 1))
                 WHEN 'LABELS_PENDING' THEN 'labels pending; performance rules were not evaluated'
                 WHEN 'PERFORMANCE_METRICS_UNAVAILABLE' THEN 'available labels contain one class; performance rules were not evaluated'
                 ELSE 'all available signals are within thresholds' END AS message,
       CASE code WHEN 'PR_AUC_DROP' THEN pr_drop WHEN 'RECALL_BELOW_FLOOR' THEN recall
                 WHEN 'FEATURE_DRIFT_RETRAIN' THEN pct WHEN 'FEATURE_DRIFT_WARNING' THEN pct END AS observed,
       CASE code WHEN 'PR_AUC_DROP' THEN 10.0::DOUBLE WHEN 'RECALL_BELOW_FLOOR' THEN 0.75::DOUBLE
                 WHEN 'FEATURE_DRIFT_RETRAIN' THEN 50.0::DOUBLE WHEN 'FEATURE_DRIFT_WARNING' THEN 25.0::DOUBLE END AS "limit"
FROM reasons"""
# Oracle: reports not bound to their run's operating point.
OPERATING_POINT_AUDIT_SQL = _DECISIONS_CTE + "SELECT report_id, problem, run_id, batch FROM audit"
# Oracle: worst status per run.
REVIEW_BATCHES_SQL = _DECISIONS_CTE + "SELECT * FROM review"
# Oracle: agreement of report copies per (run, batch).
REPORT_RECONCILIATION_SQL = """
SELECT run_id, batch, count(*) AS n_copies, count(DISTINCT report_id) AS n_reports,
       CAST(count(DISTINCT (n_rows, label_status, pct_drifted_features, pr_auc, recall, promoted_model_id,
                            operating_threshold, batch_data_fingerprint)) AS BIGINT) AS n_versions,
       count(DISTINCT (n_rows, label_status, pct_drifted_features, pr_auc, recall, promoted_model_id,
                       operating_threshold, batch_data_fingerprint)) = 1 AS agrees
FROM batch_reports GROUP BY run_id, batch"""
# Oracle: one manifest row per run.
RUN_MANIFEST_SQL = """
WITH pr AS (SELECT run_id, report_id, count(*) AS copies FROM batch_reports GROUP BY ALL),
rs AS (SELECT run_id, count(*) AS n_reports, count(*) FILTER (WHERE copies > 1) AS dup FROM pr GROUP BY run_id),
pb AS (SELECT run_id, batch, count(DISTINCT report_id) AS n FROM batch_reports GROUP BY ALL),
bs AS (SELECT run_id, count(*) AS n_batches, max(n) AS mx FROM pb GROUP BY run_id),
ids AS (SELECT run_id, count(DISTINCT m) AS n_model_ids, count(DISTINCT t) AS n_thresholds FROM (
          SELECT run_id, promoted_model_id AS m, operating_threshold AS t FROM batch_reports
          UNION ALL SELECT run_id, promoted_model_id, threshold FROM operating_points) GROUP BY run_id)
SELECT o.run_id, o.promoted_model_id, o.threshold, o.calibration_data_fingerprint,
       CAST(coalesce(rs.n_reports, 0) AS BIGINT) AS n_reports, CAST(coalesce(bs.n_batches, 0) AS BIGINT) AS n_batches,
       CAST(ids.n_model_ids AS BIGINT) AS n_model_ids, CAST(ids.n_thresholds AS BIGINT) AS n_thresholds,
       CAST(coalesce(rs.dup, 0) AS BIGINT) AS duplicated_reports,
       coalesce(rs.n_reports > 0 AND ids.n_model_ids = 1 AND ids.n_thresholds = 1 AND bs.mx = 1, false) AS consistent
FROM operating_points o LEFT JOIN rs USING (run_id) LEFT JOIN bs USING (run_id) LEFT JOIN ids USING (run_id)"""
# Oracle: summaries joined to decisions for runs that pass.
MONITORING_DASHBOARD_DATA_SQL = _DECISIONS_CTE + """
, multi AS (SELECT run_id FROM r GROUP BY run_id, batch HAVING count(DISTINCT report_id) <> 1)
SELECT r.run_id, r.batch, r.label_status, r.pct_drifted_features, r.pr_auc, r.recall, r.promoted_model_id,
       r.operating_threshold, r.batch_data_fingerprint, dec.status, dec.reason_codes,
       array_to_string(dec.reason_codes, ', ') AS reason_text, review.status AS run_status
FROM r JOIN dec USING (report_id) JOIN review ON review.run_id = r.run_id
WHERE review.status <> 'error' AND r.run_id NOT IN (SELECT run_id FROM multi)"""
# Oracle: winner per experiment.
PROMOTE_CANDIDATE_SQL = """
SELECT experiment_id, arg_min(run_id, (pr_auc IS NULL, -pr_auc, candidate_order, run_id)) AS run_id,
       arg_min(model_name, (pr_auc IS NULL, -pr_auc, candidate_order, run_id)) AS model_name,
       arg_min(candidate_order, (pr_auc IS NULL, -pr_auc, candidate_order, run_id)) AS candidate_order,
       arg_min(pr_auc, (pr_auc IS NULL, -pr_auc, candidate_order, run_id)) AS pr_auc,
       count(*) AS n_candidates
FROM candidate_runs GROUP BY experiment_id"""
# Oracle: versioned promotions per registered name.
PROMOTION_HISTORY_SQL = """
WITH w AS (""" + PROMOTE_CANDIDATE_SQL + """),
m AS (SELECT experiment_id, max(logged_at) AS promoted_at FROM candidate_runs GROUP BY experiment_id),
j AS (SELECT w.experiment_id, c.registered_name, w.run_id, w.model_name, m.promoted_at
      FROM w JOIN m USING (experiment_id) JOIN candidate_runs c ON c.run_id = w.run_id),
v AS (SELECT *, row_number() OVER (PARTITION BY registered_name ORDER BY promoted_at, experiment_id) AS version FROM j)
SELECT experiment_id, registered_name, CAST(version AS BIGINT) AS version, registered_name || ':v' || version AS promoted_model_id,
       run_id, model_name, promoted_at, version = max(version) OVER (PARTITION BY registered_name) AS champion
FROM v"""
