"""Performance jobs: logged scores of the labeled history, measured per slice."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import lineage as lineage_ops
from riskloom.operators import metrics as metric_ops
from riskloom.operators import scoring as scoring_ops
from riskloom.operators.calibration import apply_map, isotonic_map
from riskloom.operators.common import with_one_row
from riskloom.plans.context import DEFAULT, JobConfig, history_slices, run_folder
from riskloom.operators.ordering import SLICES_SQL
from riskloom.schema import BATCH, KEY, LABEL, Costs
from riskloom.sources.tables import read_table

CALIBRATION = "calibration"


def _scored(spark: SparkSession, folder: str, config: JobConfig):
    sliced, sizes = history_slices(spark, folder, config)
    return sliced, scoring_ops.scored_rows(sliced, read_table(spark, folder, "score_log")), sizes


def classification_metrics(spark: SparkSession, folder: str, config: JobConfig = DEFAULT) -> DataFrame:
    """The 13-field record per slice and batch from logged scores at the operating threshold."""
    _, scored, sizes = _scored(spark, folder, config)
    return metric_ops.classification_metrics(scored, [BATCH], config.serving.threshold, config.costs,
                                             n_rows=sum(sizes.values()))


def confusion_matrix(spark: SparkSession, folder: str, config: JobConfig = DEFAULT) -> DataFrame:
    """tp, fp, fn, tn per batch at threshold 0.5 (the logged prediction is ignored)."""
    _, scored, _ = _scored(spark, folder, config)
    return metric_ops.confusion_matrix(scored, [BATCH], 0.5)


def classification_rates(spark: SparkSession, folder: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Precision, recall, F1 and both error rates per batch at the operating threshold."""
    _, scored, _ = _scored(spark, folder, config)
    cm = metric_ops.confusion_matrix(scored, [BATCH], config.serving.threshold)
    return cm.select(BATCH, *metric_ops.rate_columns())


def expected_cost(spark: SparkSession, folder: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Cost of misses and false alarms per batch at the operating threshold."""
    _, scored, _ = _scored(spark, folder, config)
    cm = metric_ops.confusion_matrix(scored, [BATCH], config.serving.threshold)
    return cm.select(BATCH, "fn", "fp", metric_ops.cost_column(config.costs))


def pr_curve(spark: SparkSession, folder: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Precision-recall curve of the calibration slice's logged scores."""
    _, scored, sizes = _scored(spark, folder, config)
    counts = metric_ops.score_counts(scored.filter(F.col(BATCH) == CALIBRATION))
    return metric_ops.pr_curve(counts, n_rows=sizes[CALIBRATION])


def average_precision(spark: SparkSession, folder: str, config: JobConfig = DEFAULT) -> DataFrame:
    """PR-AUC per batch; null when a batch has one class."""
    _, scored, sizes = _scored(spark, folder, config)
    a = metric_ops.areas(metric_ops.score_counts(scored, [BATCH]), [BATCH], n_rows=sum(sizes.values()))
    return a.select(BATCH, "pr_auc", "n_positive", "n_rows")


def roc_auc(spark: SparkSession, folder: str, config: JobConfig = DEFAULT) -> DataFrame:
    """ROC-AUC per batch with ties counting one half; null with one class."""
    _, scored, sizes = _scored(spark, folder, config)
    a = metric_ops.areas(metric_ops.score_counts(scored, [BATCH]), [BATCH], n_rows=sum(sizes.values()))
    return a.select(BATCH, "roc_auc")


def threshold_sweep(spark: SparkSession, folder: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Cost, precision and recall at the 99 grid thresholds, per batch."""
    _, scored, _ = _scored(spark, folder, config)
    return metric_ops.threshold_sweep(metric_ops.score_counts(scored, [BATCH]), [BATCH], config.costs)


def select_threshold(spark: SparkSession, folder: str, config: JobConfig = DEFAULT) -> DataFrame:
    """The least-cost grid threshold per batch (lowest on a tie)."""
    _, scored, _ = _scored(spark, folder, config)
    sweep = metric_ops.threshold_sweep(metric_ops.score_counts(scored, [BATCH]), [BATCH], config.costs)
    return metric_ops.select_threshold(sweep, [BATCH]).select(BATCH, "threshold", "cost")


def _calibration_choice(sliced, scored, sizes, config: JobConfig):
    cal = scored.filter(F.col(BATCH) == CALIBRATION)
    counts = metric_ops.score_counts(cal)
    best = metric_ops.select_threshold(metric_ops.threshold_sweep(counts, [], config.costs)).first()
    return cal, counts, float(best["threshold"])


def operating_point(spark: SparkSession, folder: str, config: JobConfig = DEFAULT, *,
                    out_dir: str | None = None) -> DataFrame:
    """The least-cost calibration threshold bound to its metrics, model id and data fingerprint; stored as one row."""
    sliced, scored, sizes = _scored(spark, folder, config)
    cal, counts, t = _calibration_choice(sliced, scored, sizes, config)
    m = metric_ops.metrics_from_counts(counts, [], t, config.costs, n_rows=sizes[CALIBRATION])
    fp = lineage_ops.table_fingerprint(sliced.filter(F.col(BATCH) == CALIBRATION).drop(BATCH, "row_position"))
    path = os.path.join(out_dir or run_folder(spark, "operating_point"), "operating_point")
    with_one_row(m, fp.select(F.col("digest").alias("calibration_data_fingerprint"))).select(
        "threshold",
        F.lit(float(config.costs.false_negative)).alias("cost_false_negative"),
        F.lit(float(config.costs.false_positive)).alias("cost_false_positive"),
        "estimated_business_cost", "pr_auc", "roc_auc", "precision", "recall", "tp", "fp", "fn", "tn",
        F.lit(config.serving.model_id).alias("promoted_model_id"),
        "calibration_data_fingerprint",
    ).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def threshold_comparison(spark: SparkSession, folder: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Calibration metrics at the default 0.5 threshold and at the selected operating threshold."""
    sliced, scored, sizes = _scored(spark, folder, config)
    cal, counts, t = _calibration_choice(sliced, scored, sizes, config)
    return compare_thresholds(counts, t, config.costs, n_rows=sizes[CALIBRATION])


def compare_thresholds(counts: DataFrame, selected: float, costs: Costs, n_rows: int | None = None) -> DataFrame:
    """Two metric records of one score table: default 0.5 and the selected threshold."""
    cols = ["threshold", "pr_auc", "roc_auc", "precision", "recall", "tp", "fp", "fn", "tn", "estimated_business_cost"]
    default = metric_ops.metrics_from_counts(counts, [], 0.5, costs, n_rows=n_rows).select(
        F.lit("comparison_default_threshold").alias("evaluation"), *cols)
    chosen = metric_ops.metrics_from_counts(counts, [], selected, costs, n_rows=n_rows).select(
        F.lit("primary_operating_point").alias("evaluation"), *cols)
    return default.unionByName(chosen)


def metrics_by_model_version(spark: SparkSession, folder: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Performance of every model version found in the serving log over the production batches.

    Every finite log row of a known transaction counts (re-scores included),
    flagged at its own logged threshold.
    """
    sliced, sizes = history_slices(spark, folder, config, keep=config.batches)
    log = read_table(spark, folder, "score_log").drop(LABEL, "Time", "Amount")
    prod = sliced.select(KEY, BATCH, LABEL)
    rows = prod.join(log, on=KEY, how="inner").filter(
        F.col("proba").isNotNull() & ~F.isnan("proba") & (F.abs(F.col("proba")) != float("inf"))
    )
    group = [BATCH, "promoted_model_id"]
    a = metric_ops.areas(metric_ops.score_counts(rows, group), group)
    cm = metric_ops.confusion_matrix(rows, group, F.col("operating_threshold"))
    return a.join(cm, on=group).select(
        *group, "n_rows", "pr_auc", "roc_auc", "tp", "fp", "fn", "tn", metric_ops.cost_column(config.costs)
    )


def flagged_counts(spark: SparkSession, folder: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Rows, scored rows and flagged rows per slice and batch, from the serving log."""
    sliced, _ = history_slices(spark, folder, config)
    return scoring_ops.flagged_counts(sliced, read_table(spark, folder, "score_log"))


def prediction_audit(spark: SparkSession, folder: str, config: JobConfig = DEFAULT, *, strict: bool = False,
                     out_dir: str | None = None) -> DataFrame:
    """Every violation of the serving log against the transactions and the expected lineage.

    The violations are written first. With ``strict`` the job then fails if there are any.
    """
    sliced, _ = history_slices(spark, folder, config)
    path = os.path.join(out_dir or run_folder(spark, "prediction_audit"), "violations")
    scoring_ops.prediction_audit(
        sliced, read_table(spark, folder, "score_log"),
        expected_model_id=config.serving.model_id, expected_threshold=config.serving.threshold,
    ).write.mode("overwrite").parquet(path)
    violations = spark.read.parquet(path)
    if strict and (n := violations.count()):
        raise ValueError(f"the serving log has {n} violations, listed in {path}")
    return violations


def recalibrate_scores(spark: SparkSession, folder: str, config: JobConfig = DEFAULT, *,
                       out_dir: str | None = None) -> DataFrame:
    """Production scores as probabilities, by an isotonic map fitted on the calibration slice.

    The map is stored for later scoring, and beside it each batch's mean squared error before and after.
    """
    out_dir = out_dir or run_folder(spark, "recalibrate_scores")
    _, scored, _ = _scored(spark, folder, config)
    scored = scored.select(KEY, BATCH, LABEL, "proba")
    map_path, scores_path = os.path.join(out_dir, "map"), os.path.join(out_dir, "scores")
    isotonic_map(scored.filter(F.col(BATCH) == CALIBRATION)).write.parquet(map_path)
    apply_map(scored.filter(F.col(BATCH).isin(config.batches)), spark.read.parquet(map_path)).write.parquet(scores_path)
    stored = spark.read.parquet(scores_path)
    stored.groupBy(BATCH).agg(*[F.avg((F.col(c) - F.col(LABEL)) ** 2).alias(name) for c, name in (
        ("proba", "error_before"), ("calibrated_proba", "error_after"))]).write.parquet(os.path.join(out_dir, "errors"))
    return stored.select(KEY, BATCH, "proba", "calibrated_proba")


def threshold_by_cost_ratio(spark: SparkSession, folder: str, config: JobConfig = DEFAULT) -> DataFrame:
    """The calibration threshold re-selected for every cost pair used by past operating points."""
    _, scored, _ = _scored(spark, folder, config)
    counts = metric_ops.score_counts(scored.filter(F.col(BATCH) == CALIBRATION))
    sweep = metric_ops.threshold_sweep(counts, [], Costs(0.0, 0.0)).agg(
        F.collect_list(F.struct("threshold", "tp", "fp", "fn", "tn")).alias("_grid")
    )
    pairs = read_table(spark, folder, "operating_points").groupBy("cost_false_negative", "cost_false_positive").agg(
        F.count(F.lit(1)).alias("n_runs")
    )
    # The 99 grid counts travel as one array to every cost pair.
    priced = with_one_row(pairs, sweep).select(
        "cost_false_negative", "cost_false_positive", "n_runs",
        F.transform("_grid", lambda g: F.struct(
            (F.col("cost_false_negative") * g["fn"] + F.col("cost_false_positive") * g["fp"]).alias("cost"),
            g["threshold"].alias("threshold"), g["tp"].alias("tp"), g["fp"].alias("fp"),
            g["fn"].alias("fn"), g["tn"].alias("tn"),
        )).alias("_priced"),
    )
    best = priced.select("cost_false_negative", "cost_false_positive", "n_runs",
                         F.array_min("_priced").alias("_b"))
    return best.select("cost_false_negative", "cost_false_positive", "_b.threshold", "_b.cost",
                       "_b.tp", "_b.fp", "_b.fn", "_b.tn", "n_runs")


# ---------------------------------------------------------------------------
# Oracle SQL (DuckDB, tables registered as views under their names). Slices as
# in ordering.SLICES_SQL; operating threshold 0.93; costs 100:1.

_SCORED_SQL = SLICES_SQL + """
, cur AS (
  SELECT * FROM (SELECT s.*, row_number() OVER (PARTITION BY row_id ORDER BY scored_at DESC, proba DESC NULLS LAST) AS rn
                 FROM score_log s) WHERE rn = 1
), scored AS (
  SELECT p.row_id, p.batch, p.Class AS label, c.proba, c.pred
  FROM positioned p JOIN cur c USING (row_id) WHERE c.proba IS NOT NULL AND (isfinite(c.proba) OR abs(c.proba) = 'inf'::DOUBLE)
), sc AS (
  SELECT batch, proba, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos, sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS neg
  FROM scored GROUP BY batch, proba
), rt AS (
  SELECT *, sum(pos) OVER w AS tpc, sum(neg) OVER w AS fpc FROM sc
  WINDOW w AS (PARTITION BY batch ORDER BY proba DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), ar AS (
  SELECT batch, sum(pos * tpc / (tpc + fpc)) AS pr_sum, sum(neg * (tpc - pos / 2.0)) AS roc_sum,
         sum(pos) AS np, sum(neg) AS nn,
         CAST(sum(CASE WHEN proba >= 0.93 THEN pos ELSE 0 END) AS BIGINT) AS tp,
         CAST(sum(CASE WHEN proba >= 0.93 THEN neg ELSE 0 END) AS BIGINT) AS fp,
         CAST(sum(CASE WHEN proba < 0.93 THEN pos ELSE 0 END) AS BIGINT) AS fn,
         CAST(sum(CASE WHEN proba < 0.93 THEN neg ELSE 0 END) AS BIGINT) AS tn
  FROM rt GROUP BY batch
), m AS (
  SELECT batch,
         CASE WHEN np > 0 AND nn > 0 THEN pr_sum / np END AS pr_auc,
         CASE WHEN np > 0 AND nn > 0 THEN roc_sum / (CAST(np AS DOUBLE) * nn) END AS roc_auc,
         coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall,
         coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0.0) AS f1,
         coalesce(fp / nullif(fp + tn, 0), 0.0) AS false_positive_rate, coalesce(fn / nullif(fn + tp, 0), 0.0) AS false_negative_rate,
         tp, fp, fn, tn, 0.93 AS threshold, CAST(100 * fn + fp AS DOUBLE) AS estimated_business_cost, np, nn
  FROM ar
), grid AS (
  SELECT CAST(i AS DOUBLE) * 0.01::DOUBLE + 0.01::DOUBLE AS threshold FROM range(0, 99) t(i)
), sw AS (
  SELECT b.batch, g.threshold,
         CAST(count(*) FILTER (WHERE s.proba >= g.threshold AND s.label = 1) AS BIGINT) AS tp,
         CAST(count(*) FILTER (WHERE s.proba >= g.threshold AND s.label = 0) AS BIGINT) AS fp,
         CAST(count(*) FILTER (WHERE s.proba < g.threshold AND s.label = 1) AS BIGINT) AS fn,
         CAST(count(*) FILTER (WHERE s.proba < g.threshold AND s.label = 0) AS BIGINT) AS tn
  FROM (SELECT DISTINCT batch FROM scored) b CROSS JOIN grid g JOIN scored s ON s.batch = b.batch
  GROUP BY b.batch, g.threshold
), swc AS (
  SELECT *, coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall,
         CAST(100 * fn + fp AS DOUBLE) AS cost FROM sw
)
"""

# Oracle: the 13-field record per batch at 0.93.
CLASSIFICATION_METRICS_SQL = _SCORED_SQL + """
SELECT batch, pr_auc, roc_auc, precision, recall, f1, false_positive_rate, false_negative_rate,
       tp, fp, fn, tn, threshold, estimated_business_cost FROM m"""
# Oracle: counts at 0.5 per batch.
CONFUSION_MATRIX_SQL = _SCORED_SQL + """
SELECT batch, CAST(count(*) FILTER (WHERE proba >= 0.5 AND label = 1) AS BIGINT) AS tp,
       CAST(count(*) FILTER (WHERE proba >= 0.5 AND label = 0) AS BIGINT) AS fp,
       CAST(count(*) FILTER (WHERE proba < 0.5 AND label = 1) AS BIGINT) AS fn,
       CAST(count(*) FILTER (WHERE proba < 0.5 AND label = 0) AS BIGINT) AS tn
FROM scored GROUP BY batch"""
# Oracle: rates at 0.93.
CLASSIFICATION_RATES_SQL = _SCORED_SQL + """
SELECT batch, precision, recall, f1, false_positive_rate, false_negative_rate FROM m"""
# Oracle: cost at 0.93.
EXPECTED_COST_SQL = _SCORED_SQL + "SELECT batch, fn, fp, estimated_business_cost FROM m"
# Oracle: calibration precision-recall curve.
PR_CURVE_SQL = _SCORED_SQL + """
SELECT proba AS threshold, tpc / (tpc + fpc) AS precision,
       coalesce(tpc / nullif(sum(pos) OVER (), 0), 1.0) AS recall
FROM rt WHERE batch = 'calibration'
UNION ALL SELECT NULL, 1.0, 0.0"""
# Oracle: PR-AUC per batch.
AVERAGE_PRECISION_SQL = _SCORED_SQL + """
SELECT batch, pr_auc, CAST(np AS BIGINT) AS n_positive, CAST(np + nn AS BIGINT) AS n_rows FROM m"""
# Oracle: ROC-AUC per batch.
ROC_AUC_SQL = _SCORED_SQL + "SELECT batch, roc_auc FROM m"
# Oracle: the 99-point sweep per batch.
THRESHOLD_SWEEP_SQL = _SCORED_SQL + "SELECT batch, threshold, tp, fp, fn, tn, precision, recall, cost FROM swc"
# Oracle: least-cost grid threshold per batch.
SELECT_THRESHOLD_SQL = _SCORED_SQL + """
SELECT batch, arg_min(threshold, (cost, threshold)) AS threshold, min(cost) AS cost FROM swc GROUP BY batch"""
# Oracle: calibration metrics at 0.5 and at the selected threshold.
THRESHOLD_COMPARISON_SQL = _SCORED_SQL + """
, chosen AS (SELECT arg_min(threshold, (cost, threshold)) AS t FROM swc WHERE batch = 'calibration')
, cal AS (SELECT s.*, c.t FROM scored s, chosen c WHERE s.batch = 'calibration')
, two AS (
  SELECT 'comparison_default_threshold' AS evaluation, 0.5 AS threshold,
         count(*) FILTER (WHERE proba >= 0.5 AND label = 1) AS tp, count(*) FILTER (WHERE proba >= 0.5 AND label = 0) AS fp,
         count(*) FILTER (WHERE proba < 0.5 AND label = 1) AS fn, count(*) FILTER (WHERE proba < 0.5 AND label = 0) AS tn
  FROM cal
  UNION ALL
  SELECT 'primary_operating_point', max(t),
         count(*) FILTER (WHERE proba >= t AND label = 1), count(*) FILTER (WHERE proba >= t AND label = 0),
         count(*) FILTER (WHERE proba < t AND label = 1), count(*) FILTER (WHERE proba < t AND label = 0)
  FROM cal
)
SELECT evaluation, threshold, m.pr_auc, m.roc_auc, coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall, CAST(tp AS BIGINT) AS tp, CAST(two.fp AS BIGINT) AS fp,
       CAST(two.fn AS BIGINT) AS fn, CAST(two.tn AS BIGINT) AS tn, CAST(100 * two.fn + two.fp AS DOUBLE) AS estimated_business_cost
FROM two, (SELECT pr_auc, roc_auc FROM m WHERE batch = 'calibration') m"""
# Oracle: rows, scored and flagged rows per batch.
FLAGGED_COUNTS_SQL = SLICES_SQL + """
, cur AS (
  SELECT * FROM (SELECT s.*, row_number() OVER (PARTITION BY row_id ORDER BY scored_at DESC, proba DESC NULLS LAST) AS rn
                 FROM score_log s) WHERE rn = 1
)
SELECT p.batch, count(*) AS n_rows, CAST(count(c.row_id) AS BIGINT) AS n_scored,
       CAST(count(*) FILTER (WHERE c.pred = 1) AS BIGINT) AS n_flagged,
       count(*) FILTER (WHERE c.pred = 1) / nullif(count(c.row_id), 0) AS flag_rate
FROM positioned p LEFT JOIN cur c USING (row_id) GROUP BY p.batch"""
# Oracle: every violation of the serving log.
PREDICTION_AUDIT_SQL = SLICES_SQL + """
, j AS (
  SELECT coalesce(p.row_id, s.row_id) AS row_id, p.batch, p.row_id IS NOT NULL AS in_txn, s.row_id IS NOT NULL AS in_log,
         p.Time AS pt, p.Amount AS pa, p.Class AS pc, s.*
  FROM positioned p FULL OUTER JOIN score_log s ON p.row_id = s.row_id
), per AS (
  SELECT row_id, any_value(batch) AS batch, bool_or(in_txn) AS in_txn, bool_or(in_log) AS in_log,
         count(*) FILTER (WHERE in_log) AS n_log,
         bool_or(in_txn AND in_log AND (Time IS DISTINCT FROM pt OR Amount IS DISTINCT FROM pa OR Class IS DISTINCT FROM pc)) AS field_bad,
         bool_or(in_log AND NOT coalesce(promoted_model_id = 'card_risk:v7' AND operating_threshold = 0.93, false)) AS lineage_bad,
         bool_or(in_log AND (proba IS NULL OR NOT isfinite(proba))) AS nonfinite,
         bool_or(in_log AND NOT coalesce(pred IN (0, 1), false)) AS invalid_pred,
         bool_or(in_log AND pred IN (0, 1) AND proba IS NOT NULL AND isfinite(proba)
                 AND pred <> CASE WHEN proba >= operating_threshold THEN 1 ELSE 0 END) AS disagrees
  FROM j GROUP BY row_id
)
SELECT row_id, rule, batch FROM (
  SELECT row_id, batch, 'missing_score' AS rule FROM per WHERE in_txn AND NOT in_log
  UNION ALL SELECT row_id, NULL, 'unknown_row' FROM per WHERE in_log AND NOT in_txn
  UNION ALL SELECT row_id, batch, 'repeated_score' FROM per WHERE n_log > 1
  UNION ALL SELECT row_id, batch, 'field_mismatch' FROM per WHERE field_bad
  UNION ALL SELECT row_id, batch, 'lineage_mismatch' FROM per WHERE lineage_bad
  UNION ALL SELECT row_id, batch, 'non_finite_score' FROM per WHERE nonfinite
  UNION ALL SELECT row_id, batch, 'invalid_pred' FROM per WHERE invalid_pred
  UNION ALL SELECT row_id, batch, 'pred_disagrees' FROM per WHERE disagrees
)"""
# Oracle: performance per model version over the production batches.
METRICS_BY_MODEL_VERSION_SQL = SLICES_SQL + """
, r AS (
  SELECT p.batch, s.promoted_model_id, p.Class AS label, s.proba, s.operating_threshold
  FROM positioned p JOIN score_log s USING (row_id)
  WHERE p.batch LIKE 'prod_%' AND s.proba IS NOT NULL AND isfinite(s.proba)
), sc AS (
  SELECT batch, promoted_model_id, proba, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos,
         sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS neg FROM r GROUP BY ALL
), rt AS (
  SELECT *, sum(pos) OVER w AS tpc, sum(neg) OVER w AS fpc FROM sc
  WINDOW w AS (PARTITION BY batch, promoted_model_id ORDER BY proba DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), ar AS (
  SELECT batch, promoted_model_id, sum(pos * tpc / (tpc + fpc)) AS pr_sum, sum(neg * (tpc - pos / 2.0)) AS roc_sum,
         sum(pos) AS np, sum(neg) AS nn FROM rt GROUP BY ALL
), cm AS (
  SELECT batch, promoted_model_id, count(*) AS n_rows,
         CAST(count(*) FILTER (WHERE proba >= operating_threshold AND label = 1) AS BIGINT) AS tp,
         CAST(count(*) FILTER (WHERE proba >= operating_threshold AND label = 0) AS BIGINT) AS fp,
         CAST(count(*) FILTER (WHERE proba < operating_threshold AND label = 1) AS BIGINT) AS fn,
         CAST(count(*) FILTER (WHERE proba < operating_threshold AND label = 0) AS BIGINT) AS tn
  FROM r GROUP BY ALL
)
SELECT batch, promoted_model_id, CAST(np + nn AS BIGINT) AS n_rows,
       CASE WHEN np > 0 AND nn > 0 THEN pr_sum / np END AS pr_auc,
       CASE WHEN np > 0 AND nn > 0 THEN roc_sum / (CAST(np AS DOUBLE) * nn) END AS roc_auc,
       tp, fp, fn, tn, CAST(100 * fn + fp AS DOUBLE) AS estimated_business_cost
FROM ar JOIN cm USING (batch, promoted_model_id)"""
# Oracle: the calibration threshold per past cost pair.
THRESHOLD_BY_COST_RATIO_SQL = _SCORED_SQL + """
, pairs AS (SELECT cost_false_negative, cost_false_positive, count(*) AS n_runs FROM operating_points GROUP BY ALL)
, priced AS (SELECT p.*, w.threshold, w.tp, w.fp, w.fn, w.tn, p.cost_false_negative * w.fn + p.cost_false_positive * w.fp AS cost
             FROM pairs p, swc w WHERE w.batch = 'calibration')
SELECT cost_false_negative, cost_false_positive, arg_min(threshold, (cost, threshold)) AS threshold, min(cost) AS cost,
       arg_min(tp, (cost, threshold)) AS tp, arg_min(fp, (cost, threshold)) AS fp, arg_min(fn, (cost, threshold)) AS fn,
       arg_min(tn, (cost, threshold)) AS tn, CAST(max(n_runs) AS BIGINT) AS n_runs
FROM priced GROUP BY cost_false_negative, cost_false_positive"""
