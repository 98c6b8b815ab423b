"""Review decisions from batch summaries, and the audits that bind them to a run.

Summaries and decisions are a few rows per batch; every operator here is a
handful of small aggregates and joins keyed by run and batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.schema import DecisionLimits

SEVERITY = {"ok": 0, "warning": 1, "retrain": 2}
RETRAIN_CODES = ("PR_AUC_DROP", "RECALL_BELOW_FLOOR", "FEATURE_DRIFT_RETRAIN")


def reason_codes(baseline: Column, limits: DecisionLimits = DecisionLimits()) -> Column:
    """Ordered reason codes of one batch summary against a baseline PR-AUC.

    With labels available: PERFORMANCE_METRICS_UNAVAILABLE when PR-AUC or
    recall is null, else PR_AUC_DROP (relative drop above the limit, in %) and
    RECALL_BELOW_FLOOR; without labels LABELS_PENDING. Then
    FEATURE_DRIFT_RETRAIN above the drifted-feature limit, else
    FEATURE_DRIFT_WARNING at half of it or more; WITHIN_THRESHOLDS when no
    other code applies.
    """
    available = F.coalesce(F.col("label_status") == "available", F.lit(False))
    missing = F.col("pr_auc").isNull() | F.col("recall").isNull()
    drop = F.lit(100.0) * (baseline - F.col("pr_auc")) / baseline
    pct = F.col("pct_drifted_features")
    codes = F.array_compact(F.array(
        F.when(available & missing, F.lit("PERFORMANCE_METRICS_UNAVAILABLE")),
        F.when(available & ~missing & (drop > F.lit(float(limits.pr_auc_drop_pct))), F.lit("PR_AUC_DROP")),
        F.when(available & ~missing & (F.col("recall") < F.lit(float(limits.recall_floor))), F.lit("RECALL_BELOW_FLOOR")),
        F.when(~available, F.lit("LABELS_PENDING")),
        F.when(pct > F.lit(float(limits.drifted_features_pct)), F.lit("FEATURE_DRIFT_RETRAIN")),
        F.when(~(pct > F.lit(float(limits.drifted_features_pct)))
               & (pct >= F.lit(float(limits.drifted_features_pct) / 2.0)), F.lit("FEATURE_DRIFT_WARNING")),
    ))
    return F.when(F.size(codes) == 0, F.array(F.lit("WITHIN_THRESHOLDS"))).otherwise(codes)


def status_of(codes: Column) -> Column:
    """retrain if any retrain code, warning on a drift warning, else ok."""
    retrain = F.exists(codes, lambda c: c.isin(*RETRAIN_CODES))
    warning = F.array_contains(codes, "FEATURE_DRIFT_WARNING")
    return F.when(retrain, F.lit("retrain")).when(warning, F.lit("warning")).otherwise(F.lit("ok"))


def severity(status: Column) -> Column:
    return (F.when(status == "retrain", 2).when(status == "warning", 1).when(status == "ok", 0)
            .when(status == "error", 3))


def operating_point_audit(reports: DataFrame, points: DataFrame) -> DataFrame:
    """Reports whose model id or threshold differ from their run's operating point.

    One row per (report_id, problem): missing_operating_point,
    promoted_model_id (exact text) or operating_threshold (exact double).
    """
    r = reports.select("report_id", "run_id", "batch", "promoted_model_id", "operating_threshold").distinct()
    op = points.select("run_id", F.col("promoted_model_id").alias("_op_model"), F.col("threshold").alias("_op_t"),
                       F.lit(True).alias("_has_op"))
    j = r.join(op, on="run_id", how="left")
    has = F.coalesce(F.col("_has_op"), F.lit(False))
    problems = F.array_compact(F.array(
        F.when(~has, F.lit("missing_operating_point")),
        F.when(has & ~F.col("promoted_model_id").eqNullSafe(F.col("_op_model")), F.lit("promoted_model_id")),
        F.when(has & ~F.col("operating_threshold").eqNullSafe(F.col("_op_t")), F.lit("operating_threshold")),
    ))
    return j.select("report_id", F.explode(problems).alias("problem"), "run_id", "batch")


def _runs_with_baseline(points: DataFrame) -> DataFrame:
    return points.select("run_id", F.col("calibration_pr_auc").alias("baseline_pr_auc"))


def review_decision(reports: DataFrame, points: DataFrame, limits: DecisionLimits = DecisionLimits()) -> DataFrame:
    """Decision per distinct report against its run's calibration PR-AUC.

    Reports of a missing run, or of a run with a null or zero baseline, are
    left out. Returns (report_id, run_id, batch, label_status, status, reason_codes).
    """
    r = reports.distinct()
    base = _runs_with_baseline(points).filter(F.col("baseline_pr_auc").isNotNull() & (F.col("baseline_pr_auc") != 0))
    j = r.join(base, on="run_id", how="inner")
    codes = reason_codes(F.col("baseline_pr_auc"), limits)
    return j.select("report_id", "run_id", "batch", "label_status", codes.alias("reason_codes")).select(
        "report_id", "run_id", "batch", "label_status", status_of(F.col("reason_codes")).alias("status"), "reason_codes"
    )


def decision_reasons(reports: DataFrame, points: DataFrame, limits: DecisionLimits = DecisionLimits()) -> DataFrame:
    """One row per report and reason code, with a message that names the figure behind it and the limit it broke.

    ``observed`` and ``limit`` are null for codes that no figure triggers.
    """
    figures = reports.distinct().join(_runs_with_baseline(points), "run_id").select(
        "report_id", "recall", F.col("pct_drifted_features").alias("pct"),
        # A zero baseline has no decision; null keeps the division out of its way.
        (F.lit(100.0) * (F.col("baseline_pr_auc") - F.col("pr_auc")) / F.nullif("baseline_pr_auc", F.lit(0.0))).alias("drop"))
    drift = float(limits.drifted_features_pct)
    # Code: the figure, its limit, and the message with the figure in place of %s.
    measured = {
        "PR_AUC_DROP": ("drop", "%.1f", float(limits.pr_auc_drop_pct), "PR-AUC drop {x}% exceeds {limit}%"),
        "RECALL_BELOW_FLOOR": ("recall", "%.3f", float(limits.recall_floor), "recall {x} is below {limit}"),
        "FEATURE_DRIFT_RETRAIN": ("pct", "%.1f", drift, "{x}% feature drift exceeds {limit}%"),
        "FEATURE_DRIFT_WARNING": ("pct", "%.1f", drift / 2, "{x}% feature drift is in the warning band")}
    plain = {
        "LABELS_PENDING": "labels pending; performance rules were not evaluated",
        "PERFORMANCE_METRICS_UNAVAILABLE": "available labels contain one class; performance rules were not evaluated",
        "WITHIN_THRESHOLDS": "all available signals are within thresholds"}
    observed = limit = F.lit(None).cast("double")
    message = F.lit(None).cast("string")
    for code, text in plain.items():
        message = F.when(F.col("code") == code, text).otherwise(message)
    for code, (figure, digits, bound, text) in measured.items():
        own = F.col("code") == code
        pattern = text.replace("%", "%%").replace("{x}", digits).replace("{limit}", f"{bound:g}")
        observed = F.when(own, F.col(figure)).otherwise(observed)
        limit = F.when(own, F.lit(bound)).otherwise(limit)
        message = F.when(own, F.format_string(pattern, figure)).otherwise(message)
    codes = review_decision(reports, points, limits).select(
        "report_id", "run_id", "batch", "status", F.posexplode("reason_codes").alias("place", "code"))
    return codes.join(figures, "report_id").select(
        "report_id", (F.col("place") + 1).cast("int").alias("position"), "run_id", "batch", "status", "code",
        message.alias("message"), observed.alias("observed"), limit.alias("limit"))


def review_batches(reports: DataFrame, points: DataFrame, limits: DecisionLimits = DecisionLimits()) -> DataFrame:
    """Worst-case status per run: a batch takes its worst report, the run its worst batch.

    A run whose reports fail the operating-point audit, or whose baseline is
    null or zero, gets status 'error' and no batch counts.
    """
    r = reports.distinct()
    runs = r.groupBy("run_id").agg(F.countDistinct("batch").alias("n_batches"))
    bad_runs = operating_point_audit(r, points).select("run_id").distinct().withColumn("_audit_bad", F.lit(True))
    base = _runs_with_baseline(points)
    decisions = review_decision(r, points, limits)
    per_batch = decisions.groupBy("run_id", "batch").agg(F.max(severity(F.col("status"))).alias("_sev"))
    counts = per_batch.groupBy("run_id").agg(
        F.max("_sev").alias("_worst"),
        F.sum(F.when(F.col("_sev") == 0, 1).otherwise(0)).cast("long").alias("_ok"),
        F.sum(F.when(F.col("_sev") == 1, 1).otherwise(0)).cast("long").alias("_warn"),
        F.sum(F.when(F.col("_sev") == 2, 1).otherwise(0)).cast("long").alias("_retrain"),
    )
    j = runs.join(bad_runs, "run_id", "left").join(base, "run_id", "left").join(counts, "run_id", "left")
    error = (F.coalesce(F.col("_audit_bad"), F.lit(False)) | F.col("baseline_pr_auc").isNull()
             | (F.col("baseline_pr_auc") == 0))
    status = F.when(error, F.lit("error")).otherwise(
        F.when(F.col("_worst") == 2, "retrain").when(F.col("_worst") == 1, "warning").otherwise("ok"))
    zero = F.lit(0).cast("long")
    return j.select(
        "run_id",
        status.alias("status"),
        F.col("n_batches").cast("long"),
        F.when(error, zero).otherwise(F.coalesce("_ok", zero)).alias("n_ok"),
        F.when(error, zero).otherwise(F.coalesce("_warn", zero)).alias("n_warning"),
        F.when(error, zero).otherwise(F.coalesce("_retrain", zero)).alias("n_retrain"),
        "baseline_pr_auc",
        F.lit(float(limits.pr_auc_drop_pct)).alias("pr_auc_drop_pct"),
        F.lit(float(limits.recall_floor)).alias("recall_floor"),
        F.lit(float(limits.drifted_features_pct)).alias("drifted_features_pct"),
    )


def report_reconciliation(reports: DataFrame) -> DataFrame:
    """Do all stored copies of a (run, batch) report agree on their content?

    Content is every column but report_id and reported_at; nulls compare equal.
    """
    content = [c for c in reports.columns if c not in ("report_id", "reported_at")]
    return reports.groupBy("run_id", "batch").agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.countDistinct("report_id").alias("n_reports"),
        F.size(F.collect_set(F.struct(*content))).cast("long").alias("n_versions"),
    ).withColumn("agrees", F.col("n_versions") == 1)


def run_manifest(points: DataFrame, reports: DataFrame) -> DataFrame:
    """One row per run proving that model id, threshold and fingerprints agree."""
    per_report = reports.groupBy("run_id", "report_id").agg(F.count(F.lit(1)).alias("_copies"))
    report_stats = per_report.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.sum(F.when(F.col("_copies") > 1, 1).otherwise(0)).cast("long").alias("duplicated_reports"),
    )
    per_batch = reports.groupBy("run_id", "batch").agg(F.countDistinct("report_id").alias("_n"))
    batch_stats = per_batch.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_batches"), F.max("_n").alias("_max_per_batch"), F.min("_n").alias("_min_per_batch")
    )
    ids = reports.select("run_id", "promoted_model_id", F.col("operating_threshold").alias("t")).unionByName(
        points.select("run_id", "promoted_model_id", F.col("threshold").alias("t"))
    ).groupBy("run_id").agg(
        F.countDistinct("promoted_model_id").alias("n_model_ids"), F.countDistinct("t").alias("n_thresholds")
    )
    zero = F.lit(0).cast("long")
    j = points.select("run_id", "promoted_model_id", "threshold", "calibration_data_fingerprint").join(
        report_stats, "run_id", "left").join(batch_stats, "run_id", "left").join(ids, "run_id", "left")
    n_reports = F.coalesce("n_reports", zero)
    consistent = (n_reports > 0) & (F.col("n_model_ids") == 1) & (F.col("n_thresholds") == 1) & (
        F.coalesce(F.col("_max_per_batch") == 1, F.lit(False)))
    return j.select(
        "run_id", "promoted_model_id", "threshold", "calibration_data_fingerprint",
        n_reports.alias("n_reports"), F.coalesce("n_batches", zero).alias("n_batches"),
        F.col("n_model_ids").cast("long"), F.col("n_thresholds").cast("long"),
        F.coalesce("duplicated_reports", zero).alias("duplicated_reports"),
        F.coalesce(consistent, F.lit(False)).alias("consistent"),
    )


def monitoring_view(reports: DataFrame, points: DataFrame, limits: DecisionLimits = DecisionLimits()) -> tuple[DataFrame, DataFrame]:
    """Batch summaries joined to their decisions, and the runs left out.

    A run is shown when it passes the operating-point audit, has a usable
    baseline, and every batch has exactly one distinct report. Returns
    (view, rejected runs with a reason).
    """
    r = reports.distinct()
    decisions = review_decision(r, points, limits)
    runs = review_batches(r, points, limits).select("run_id", F.col("status").alias("run_status"))
    per_batch = r.groupBy("run_id", "batch").agg(F.countDistinct("report_id").alias("_n"))
    multi = per_batch.filter(F.col("_n") != 1).select("run_id").distinct()
    summary_batches = r.groupBy("run_id").agg(F.array_sort(F.collect_set("batch")).alias("_sb"))
    decision_batches = decisions.groupBy("run_id").agg(F.array_sort(F.collect_set("batch")).alias("_db"))
    mismatched = summary_batches.join(decision_batches, "run_id", "left").filter(
        ~F.coalesce(F.col("_sb") == F.col("_db"), F.lit(False))).select("run_id")
    rejected = mismatched.withColumn("reason", F.lit("batch_sets_differ")).unionByName(
        multi.withColumn("reason", F.lit("several_reports_per_batch")))
    keep = runs.filter(F.col("run_status") != "error").join(rejected.select("run_id").distinct(), "run_id", "left_anti")
    view = r.join(decisions.select("report_id", "status", "reason_codes"), "report_id").join(keep, "run_id").select(
        "run_id", "batch", "label_status", "pct_drifted_features", "pr_auc", "recall", "promoted_model_id",
        "operating_threshold", "batch_data_fingerprint", "status", "reason_codes",
        F.array_join("reason_codes", ", ").alias("reason_text"), "run_status",
    )
    return view, rejected


def promote_candidate(candidates: DataFrame) -> DataFrame:
    """Winner per experiment: highest PR-AUC, then lowest listing order, then run id; nulls last."""
    key = F.struct(
        F.col("pr_auc").isNull().alias("_null"), (-F.col("pr_auc")).alias("_neg"),
        F.col("candidate_order").alias("_order"), F.col("run_id").alias("_run"),
        F.col("model_name").alias("_model"), F.col("pr_auc").alias("_pr"),
    )
    best = candidates.groupBy("experiment_id").agg(F.min(key).alias("_w"), F.count(F.lit(1)).alias("n_candidates"))
    return best.select(
        "experiment_id", F.col("_w._run").alias("run_id"), F.col("_w._model").alias("model_name"),
        F.col("_w._order").alias("candidate_order"), F.col("_w._pr").alias("pr_auc"), "n_candidates",
    )


def new_promotions(candidates: DataFrame, registered: DataFrame | None = None) -> DataFrame:
    """Winners of experiments that aren't ``registered`` yet, as the next versions of their registered name.

    An experiment is promoted at its latest logged_at; versions follow that
    time, then the experiment id.
    """
    winners = promote_candidate(candidates)
    meta = candidates.groupBy("experiment_id").agg(F.max("logged_at").alias("promoted_at"))
    names = candidates.select("run_id", "registered_name")
    w = winners.join(meta, "experiment_id").join(names, "run_id").withColumn("_last", F.lit(0).cast("long"))
    if registered is not None:
        last = registered.groupBy("registered_name").agg(F.max("version").alias("_known"))
        w = (w.join(registered.select("experiment_id"), "experiment_id", "left_anti").join(last, "registered_name", "left")
             .withColumn("_last", F.coalesce("_known", "_last")))
    by_name = Window.partitionBy("registered_name").orderBy("promoted_at", "experiment_id")
    v = w.withColumn("version", F.col("_last") + F.row_number().over(by_name))
    return v.select(
        "experiment_id", "registered_name", "version",
        F.concat(F.col("registered_name"), F.lit(":v"), F.col("version").cast("string")).alias("promoted_model_id"),
        "run_id", "model_name", "promoted_at",
    )


def with_champions(promotions: DataFrame) -> DataFrame:
    """Add ``champion``: the row holds the newest version of its registered name."""
    newest = F.max("version").over(Window.partitionBy("registered_name"))
    return promotions.withColumn("champion", F.col("version") == newest)


def promotion_history(candidates: DataFrame) -> DataFrame:
    """Register winners as versions 1, 2, ... of their registered name; newest is champion."""
    return with_champions(new_promotions(candidates))
