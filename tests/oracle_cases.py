"""Queries that have DuckDB reference SQL: (job, SQL, number of key columns)."""

from riskloom.operators import drift as drift_ops
from riskloom.operators import ordering
from riskloom.plans import drift_jobs, performance_jobs

CASES = {
    "chronological_split": (None, ordering.CHRONOLOGICAL_SPLIT_SQL, 1),
    "slice_summary": (None, ordering.SLICE_SUMMARY_SQL, 1),
    "quantile_edges": (drift_jobs.quantile_edges, drift_ops.QUANTILE_EDGES_SQL, 2),
    "bin_shares": (drift_jobs.bin_shares, drift_ops.BIN_SHARES_SQL, 3),
    "psi": (drift_jobs.psi, drift_ops.PSI_SQL, 2),
    "ks_two_sample": (drift_jobs.ks_two_sample, drift_ops.KS_TWO_SAMPLE_SQL, 2),
    "feature_drift": (drift_jobs.feature_drift, drift_ops.FEATURE_DRIFT_SQL, 2),
    "drifted_share": (drift_jobs.drifted_share, drift_ops.DRIFTED_SHARE_SQL, 1),
    "amount_drift": (drift_jobs.amount_drift, drift_ops.AMOUNT_DRIFT_SQL, 1),
    "target_drift": (drift_jobs.target_drift, drift_ops.TARGET_DRIFT_SQL, 1),
    "classification_metrics": (performance_jobs.classification_metrics, performance_jobs.CLASSIFICATION_METRICS_SQL, 1),
    "confusion_matrix": (performance_jobs.confusion_matrix, performance_jobs.CONFUSION_MATRIX_SQL, 1),
    "classification_rates": (performance_jobs.classification_rates, performance_jobs.CLASSIFICATION_RATES_SQL, 1),
    "expected_cost": (performance_jobs.expected_cost, performance_jobs.EXPECTED_COST_SQL, 1),
    "pr_curve": (performance_jobs.pr_curve, performance_jobs.PR_CURVE_SQL, 1),
    "average_precision": (performance_jobs.average_precision, performance_jobs.AVERAGE_PRECISION_SQL, 1),
    "roc_auc": (performance_jobs.roc_auc, performance_jobs.ROC_AUC_SQL, 1),
    "threshold_sweep": (performance_jobs.threshold_sweep, performance_jobs.THRESHOLD_SWEEP_SQL, 2),
    "select_threshold": (performance_jobs.select_threshold, performance_jobs.SELECT_THRESHOLD_SQL, 1),
    "threshold_comparison": (performance_jobs.threshold_comparison, performance_jobs.THRESHOLD_COMPARISON_SQL, 1),
    "flagged_counts": (performance_jobs.flagged_counts, performance_jobs.FLAGGED_COUNTS_SQL, 1),
    "prediction_audit": (performance_jobs.prediction_audit, performance_jobs.PREDICTION_AUDIT_SQL, 2),
    "metrics_by_model_version": (performance_jobs.metrics_by_model_version, performance_jobs.METRICS_BY_MODEL_VERSION_SQL, 2),
    "threshold_by_cost_ratio": (performance_jobs.threshold_by_cost_ratio, performance_jobs.THRESHOLD_BY_COST_RATIO_SQL, 2),
}

from riskloom.plans import review_jobs

CASES.update({
    "review_decision": (review_jobs.review_decision, review_jobs.REVIEW_DECISION_SQL, 1),
    "decision_reasons": (review_jobs.decision_reasons, review_jobs.DECISION_REASONS_SQL, 2),
    "operating_point_audit": (review_jobs.operating_point_audit, review_jobs.OPERATING_POINT_AUDIT_SQL, 2),
    "review_batches": (review_jobs.review_batches, review_jobs.REVIEW_BATCHES_SQL, 1),
    "report_reconciliation": (review_jobs.report_reconciliation, review_jobs.REPORT_RECONCILIATION_SQL, 2),
    "run_manifest": (review_jobs.run_manifest, review_jobs.RUN_MANIFEST_SQL, 1),
    "monitoring_dashboard_data": (review_jobs.monitoring_dashboard_data, review_jobs.MONITORING_DASHBOARD_DATA_SQL, 2),
    "promote_candidate": (review_jobs.promote_candidate, review_jobs.PROMOTE_CANDIDATE_SQL, 1),
    "promotion_history": (review_jobs.promotion_history, review_jobs.PROMOTION_HISTORY_SQL, 1),
})
