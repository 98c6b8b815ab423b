"""Arrival files whose labels land after the data: summaries, performance and revised review decisions."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import is_finite
from riskloom.operators import drift as drift_ops
from riskloom.operators import metrics as metric_ops
from riskloom.operators.common import with_one_row
from riskloom.operators.lineage import digest_from_aggs, fingerprint_aggs, schema_text
from riskloom.operators.scoring import current_scores, scored_rows
from riskloom.plans import performance_jobs
from riskloom.plans.context import DEFAULT, JobConfig, history_slices, run_folder
from riskloom.plans.stream_jobs import arrival_stream
from riskloom.schema import BATCH, FEATURES, KEY, LABEL
from riskloom.sources import sinks
from riskloom.sources.tables import path_exists, read_table, table_path
from riskloom.streaming.arrivals import (
    ARRIVED,
    baseline_psi,
    drift_summary,
    feature_psi,
    first_arrivals,
    fit_baseline,
    invalid_row,
)
from riskloom.streaming.labels import DECISION_COLUMNS, LabelledFiles

PERFORMANCE = ["pr_auc", "precision", "recall", "estimated_business_cost"]


SUMMARY_COLUMNS = [
    "batch", "n_rows", "label_status", "promoted_model_id", "operating_threshold", "batch_data_fingerprint",
    "pct_drifted_features", "n_drifted", "amount_psi", "prediction_psi", "target_rate", "baseline_target_rate",
    "target_rate_delta", *PERFORMANCE]


def latest_labels(labels: DataFrame) -> DataFrame:
    """(key, label): every key's last label; a case that is still open has none."""
    return labels.filter(F.col(LABEL).isNotNull()).groupBy(KEY).agg(
        F.max(F.struct("labeled_at", LABEL))[LABEL].alias(LABEL))


def file_performance(arrivals: DataFrame, scores: DataFrame, labels: DataFrame, config: JobConfig = DEFAULT) -> DataFrame:
    """Per arrival file: ``label_status`` and its performance at the operating threshold.

    A file counts its valid, first-delivered rows. It is 'available' once it has
    rows and all of them have a label; until then it is 'pending' and its
    performance is null. Rows without a finite score from the served model are left out.
    """
    serving = config.serving
    marked = first_arrivals(arrivals)
    rows = marked.filter(F.col("counted") & ~invalid_row(marked)).select(BATCH, KEY).join(
        latest_labels(labels).hint("merge"), KEY, "left")
    complete = rows.groupBy(BATCH).agg(F.count(LABEL).alias("known"), F.count("*").alias("n")).filter("known = n").select(BATCH)
    served = scores.filter((F.col("promoted_model_id") == serving.model_id) & (F.col("operating_threshold") == serving.threshold))
    scored = (rows.join(complete, BATCH, "left_semi").join(current_scores(served).select(KEY, "proba").hint("merge"), KEY)
              .filter(is_finite(F.col("proba"))))
    measured = metric_ops.classification_metrics(scored, [BATCH], serving.threshold, config.costs)
    return (arrivals.select(BATCH).distinct()
            .join(complete.withColumn("label_status", F.lit("available")), BATCH, "left")
            .join(measured.select(BATCH, *PERFORMANCE), BATCH, "left")
            .select(BATCH, F.coalesce("label_status", F.lit("pending")).alias("label_status"), *PERFORMANCE))


def performance_drift(spark: SparkSession, folder: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Performance of every production batch and arrival file, null while labels are pending."""
    history = performance_jobs.classification_metrics(spark, folder, config).filter(F.col(BATCH).isin(config.batches)).select(
        BATCH, F.lit("available").alias("label_status"), *PERFORMANCE)
    files = file_performance(*[read_table(spark, folder, t) for t in ("txn_arrivals", "arrival_scores", "arrival_labels")], config)
    return history.unionByName(files)


def file_rows(arrivals: DataFrame, files: list[str] | None = None) -> DataFrame:
    """The valid, first-delivered rows of the named files, or of all.

    Of other files only the keys and arrival times are read, to tell which file delivered a row first.
    """
    own = arrivals if files is None else arrivals.filter(F.col(BATCH).isin(files))
    first = (arrivals.select(KEY, ARRIVED, BATCH).join(own.select(KEY).distinct(), KEY, "left_semi")
             .groupBy(KEY).agg(F.min(F.struct(ARRIVED, BATCH)).alias("_first")))
    counted = (F.col(ARRIVED) == F.col("_first")[ARRIVED]) & (F.col(BATCH) == F.col("_first")[BATCH])
    return own.filter(~invalid_row(own)).distinct().join(first, KEY).filter(counted).select(*arrivals.columns)


def served_scores(scores: DataFrame, config: JobConfig = DEFAULT) -> DataFrame:
    """(key, proba): the last score that the served model gave each row; null if it isn't finite."""
    serving = config.serving
    served = scores.filter((F.col("promoted_model_id") == serving.model_id) & (F.col("operating_threshold") == serving.threshold))
    return current_scores(served).select(KEY, F.when(is_finite("proba"), F.col("proba")).alias("proba"))


def stored_baseline(spark: SparkSession, folder: str, root: str, config: JobConfig = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """What files are compared with: bins of every feature and of the score, and a row with two reference figures.

    The figures are the train slice's positive rate and the calibration slice's PR-AUC. All of it is fitted once
    and kept below ``root``, so later runs don't read the history.
    """
    bins, figures = os.path.join(root, "baseline_bins"), os.path.join(root, "baseline_figures")
    if not path_exists(spark, os.path.join(figures, "_SUCCESS")):
        sliced, sizes = history_slices(spark, folder, config)
        train = sliced.filter(F.col(BATCH) == "train")
        scored = scored_rows(sliced.filter(F.col(BATCH) == "calibration"), read_table(spark, folder, "score_log"))
        score = scored.select(F.lit("proba").alias(drift_ops.FEATURE), F.col("proba").alias(drift_ops.VALUE))
        edges = drift_ops.edge_arrays(score, config.drift.bins, n_rows=sizes["calibration"])
        counts = drift_ops.bin_counts(score.withColumn(BATCH, F.lit("")), edges, config.drift.bins).select(
            drift_ops.FEATURE, F.col("n_rows").alias("baseline_rows"), "counts")
        (fit_baseline(train, config.drift, n_rows=sizes["train"] * len(FEATURES))
         .unionByName(edges.join(counts, drift_ops.FEATURE, "left")).write.mode("overwrite").parquet(bins))
        area = metric_ops.areas(metric_ops.score_counts(scored), n_rows=sizes["calibration"])
        with_one_row(train.agg(F.avg(F.col(LABEL).cast("double")).alias("baseline_target_rate")),
                     area.select(F.col("pr_auc").alias("baseline_pr_auc"))).write.mode("overwrite").parquet(figures)
    return spark.read.parquet(bins), spark.read.parquet(figures)


def batch_summary(spark: SparkSession, folder: str, config: JobConfig = DEFAULT, *, files: list[str] | None = None,
                  out_root: str | None = None) -> DataFrame:
    """One row per arrival file: drift, score drift, performance once its labels have landed, and lineage.

    With ``files`` only these are read and summarised, and only their rows below ``out_root`` are replaced. A
    file's row doesn't depend on which others run with it. The drift of each feature is stored beside the summaries.
    """
    root = out_root or run_folder(spark, "batch_summary")
    bins, figures = stored_baseline(spark, folder, root, config)
    arrivals = read_table(spark, folder, "txn_arrivals")
    n_rows = arrivals.count()
    named = arrivals if files is None else arrivals.filter(F.col(BATCH).isin(files))
    every = named.select(BATCH).distinct()
    rows = file_rows(arrivals, files)

    drift_path = os.path.join(root, "feature_drift")
    features = every.select(BATCH, F.explode(F.array(*[F.lit(f) for f in FEATURES])).alias(drift_ops.FEATURE))
    sinks.write_batches(features.join(feature_psi(rows, bins, config.drift), [BATCH, drift_ops.FEATURE], "left"), drift_path)
    per_feature = spark.read.parquet(drift_path).join(every, BATCH, "left_semi").filter("psi is not null")

    held = (rows.select(KEY, BATCH).join(latest_labels(read_table(spark, folder, "arrival_labels")), KEY, "left")
            .join(served_scores(read_table(spark, folder, "arrival_scores"), config), KEY, "left"))
    labelled = held.groupBy(BATCH).agg(F.count("*").alias("n_rows"), (F.count(LABEL) == F.count("*")).alias("complete"),
                                       F.avg(F.col(LABEL).cast("double")).alias("rate"))
    scored = held.filter("proba is not null")
    psi = baseline_psi(scored.select(BATCH, F.lit("proba").alias(drift_ops.FEATURE), F.col("proba").alias(drift_ops.VALUE)),
                       bins, config.drift)
    # Scores without bins to compare them by haven't drifted.
    score_drift = scored.select(BATCH).distinct().join(psi.select(BATCH, "psi"), BATCH, "left").select(
        BATCH, F.round(F.coalesce("psi", F.lit(0.0)), 4).alias("prediction_psi"))
    measured = metric_ops.classification_metrics(scored.filter(F.col(LABEL).isNotNull()), [BATCH], config.serving.threshold,
                                                 config.costs, n_rows=n_rows)
    digests = rows.groupBy(BATCH).agg(*fingerprint_aggs(rows))
    limbs = [c for c in digests.columns if c != BATCH]
    joined = every
    for part in (labelled, drift_summary(per_feature, config.drift), score_drift, measured.select(BATCH, *PERFORMANCE), digests):
        joined = joined.join(part, BATCH, "left")
    complete = F.coalesce("complete", F.lit(False))
    summary = with_one_row(joined.fillna(0, limbs), figures).select(
        BATCH, F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.when(complete, "available").otherwise("pending").alias("label_status"),
        F.lit(config.serving.model_id).alias("promoted_model_id"), F.lit(config.serving.threshold).alias("operating_threshold"),
        digest_from_aggs(schema_text(rows)).alias("batch_data_fingerprint"),
        "pct_drifted_features", "n_drifted", "amount_psi", "prediction_psi", F.when(complete, F.col("rate")).alias("target_rate"),
        F.when(complete, F.col("baseline_target_rate")).alias("baseline_target_rate"),
        F.when(complete, F.col("rate") - F.col("baseline_target_rate")).alias("target_rate_delta"),
        *[F.when(complete, F.col(c)).alias(c) for c in PERFORMANCE])
    path = os.path.join(root, "summaries")
    sinks.write_batches(summary, path)
    return spark.read.parquet(path).select(*SUMMARY_COLUMNS)


def stream_settle_labels(spark: SparkSession, folder: str, config: JobConfig = DEFAULT, *, out_root: str | None = None,
                         labels_path: str | None = None, max_files: int | None = None) -> DataFrame:
    """Every arrival file's review decision, first by drift alone and revised as its fraud labels land.

    Labels are read as a stream until the available ones are handled. A later run with the same ``out_root``
    goes on from there.
    """
    root = out_root or run_folder(spark, "stream_settle_labels")
    bins, figures = stored_baseline(spark, folder, root, config)
    arrivals = read_table(spark, folder, "txn_arrivals")
    rows = file_rows(arrivals)
    files = arrivals.select(BATCH).distinct().join(
        drift_summary(feature_psi(rows, bins, config.drift), config.drift), BATCH, "left")
    settled = LabelledFiles(spark, root, config.serving.threshold, config.limits)
    settled.start(rows.select(KEY, BATCH).join(served_scores(read_table(spark, folder, "arrival_scores"), config), KEY, "left"),
                  with_one_row(files, figures).select(BATCH, "pct_drifted_features", "baseline_pr_auc"))
    stream = arrival_stream(spark, labels_path or table_path(folder, "arrival_labels"), max_files)
    settled.follow(stream).awaitTermination()
    return spark.read.parquet(settled.decisions).select(*DECISION_COLUMNS)
