"""What can be said about arrival files before their fraud labels land."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import zero_if_undefined
from riskloom.operators.calibration import apply_map, isotonic_map
from riskloom.operators.scoring import scored_rows
from riskloom.plans.arrival_jobs import file_performance, file_rows, served_scores
from riskloom.plans.context import DEFAULT, JobConfig, history_slices, run_folder
from riskloom.schema import BATCH, KEY, LABEL, Costs
from riskloom.sources.tables import read_table

CALIBRATION = "calibration"
EXPECTED = ["expected_tp", "expected_fp", "expected_fn", "expected_precision", "expected_recall", "expected_cost"]
MEASURED = {"precision": "measured_precision", "recall": "measured_recall", "estimated_business_cost": "measured_cost"}


def expected_performance(scored: DataFrame, threshold: float, costs: Costs = Costs(), *, chance_col: str = "chance") -> DataFrame:
    """Per batch: rows scored and flagged, and the precision, recall and cost to expect of them.

    ``scored`` holds each row's score and its chance of fraud. A flagged row counts as a hit by its chance and as a
    false alarm by the rest; an unflagged one counts as a miss by its chance. A zero denominator gives 0.
    """
    chance, flagged = F.col(chance_col), F.col("proba") >= F.lit(float(threshold))

    def total(rows, value):
        return F.sum(F.when(rows, value).otherwise(0.0))

    sums = scored.groupBy(BATCH).agg(
        F.count(F.lit(1)).alias("n_scored"), F.count_if(flagged).alias("n_flagged"), total(flagged, chance).alias("expected_tp"),
        total(flagged, 1 - chance).alias("expected_fp"), total(~flagged, chance).alias("expected_fn"))
    hits, alarms, missed = (F.col(c) for c in EXPECTED[:3])
    return sums.select(
        "*", zero_if_undefined(hits, F.col("n_flagged")).alias("expected_precision"),
        zero_if_undefined(hits, hits + missed).alias("expected_recall"),
        (missed * float(costs.false_negative) + alarms * float(costs.false_positive)).alias("expected_cost"))


def estimate_pending_performance(spark: SparkSession, folder: str, config: JobConfig = DEFAULT, *,
                                 out_dir: str | None = None) -> DataFrame:
    """Every arrival file's expected precision, recall and cost, beside the measured ones once its labels have landed.

    Scores become chances of fraud by the isotonic map of the calibration slice. The files' own labels only enter
    the measured figures. A file without scored rows has no expected figures.
    """
    out_dir = out_dir or run_folder(spark, "estimate_pending_performance")
    map_path, scores_path = os.path.join(out_dir, "map"), os.path.join(out_dir, "scores")
    history, _ = history_slices(spark, folder, config, keep=[CALIBRATION])
    known = scored_rows(history.filter(F.col(BATCH) == CALIBRATION), read_table(spark, folder, "score_log"))
    isotonic_map(known.select(LABEL, "proba")).write.parquet(map_path)

    arrivals, scores, labels = (read_table(spark, folder, t) for t in ("txn_arrivals", "arrival_scores", "arrival_labels"))
    rows = file_rows(arrivals).select(KEY, BATCH).join(served_scores(scores, config), KEY).filter("proba is not null")
    apply_map(rows, spark.read.parquet(map_path), out_col="chance").write.parquet(scores_path)
    expected = expected_performance(spark.read.parquet(scores_path), config.serving.threshold, config.costs)
    return file_performance(arrivals, scores, labels, config).join(expected, BATCH, "left").select(
        BATCH, "label_status", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_scored", "n_flagged")], *EXPECTED,
        *[F.col(c).alias(name) for c, name in MEASURED.items()])
