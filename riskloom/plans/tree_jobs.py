"""Jobs on the stored tree model that scores beside the champion: replayed scores and explained alerts."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import is_finite
from riskloom.operators.stored_trees import margin_attributions, read_trees, tree_margins
from riskloom.plans.context import DEFAULT, JobConfig, history_slices, run_folder
from riskloom.schema import BATCH, FEATURES, KEY, LABEL
from riskloom.sources.tables import read_table

TREE_MODEL = "card_risk_trees:v1"
ALERT_THRESHOLD = 0.5
# Logged scores are rounded; a larger difference than this is a fault.
SCORE_TOLERANCE = 0.0001


def probability(margin: str) -> Column:
    return 1 / (1 + F.exp(-F.col(margin)))


def replay_scores(log: DataFrame, txn: DataFrame, nodes: DataFrame, tolerance: float = SCORE_TOLERANCE) -> DataFrame:
    """Every distinct log row with the score that its model's trees give the transaction, and what is wrong with it.

    ``problem`` is 'unknown_row', 'unknown_model', 'no_score' or 'differs', the first that applies, else null.
    """
    rows = log.distinct().select(KEY, "scored_at", "promoted_model_id", F.col("proba").alias("logged_proba")).join(
        txn.select(KEY, *FEATURES, F.lit(True).alias("known")), KEY, "left")
    scored = tree_margins(rows, read_trees(nodes), "promoted_model_id")
    proba = F.when(F.col("known"), probability("margin"))
    problem = (F.when(F.col("known").isNull(), "unknown_row").when(F.col("margin").isNull(), "unknown_model")
               .when(~is_finite("logged_proba"), "no_score")
               .when(F.abs(F.col("proba") - F.col("logged_proba")) > tolerance, "differs"))
    return scored.withColumn("proba", proba).select(
        KEY, "scored_at", "promoted_model_id", "logged_proba", "proba", problem.alias("problem"))


def replay_tree_scores(spark: SparkSession, folder: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Recompute the scores that the tree model logged, from its stored trees, and mark where the log disagrees."""
    return replay_scores(*[read_table(spark, folder, t) for t in ("tree_scores", "card_txn", "tree_nodes")])


def explain_alerts(spark: SparkSession, folder: str, config: JobConfig = DEFAULT, *, model_id: str = TREE_MODEL,
                   threshold: float = ALERT_THRESHOLD, out_dir: str | None = None) -> DataFrame:
    """How much each feature moved the score of every production transaction that the tree model flags.

    All rows are scored, and only the flagged ones are attributed. The explanation table is written and read back.
    """
    trees = read_trees(read_table(spark, folder, "tree_nodes").filter(F.col("promoted_model_id") == model_id))
    if not trees:
        raise ValueError(f"no trees are stored for {model_id}")
    sliced, _ = history_slices(spark, folder, config, keep=config.batches)
    rows = sliced.withColumn("model", F.lit(model_id))
    names = [F.col(f).alias(f"own_{f}") for f in FEATURES]
    scored = tree_margins(rows.select(KEY, BATCH, LABEL, "model", *FEATURES, *names), trees, "model")
    alerts = scored.withColumn("proba", probability("margin")).filter(F.col("proba") >= threshold).select(
        KEY, BATCH, F.col(LABEL).alias("actual_class"), "proba", *[F.col(f"own_{f}").alias(f) for f in FEATURES])
    path = os.path.join(out_dir or run_folder(spark, "explain_alerts"), "explanations")
    moved = margin_attributions(alerts, trees[model_id])
    moved.join(alerts.select(KEY, BATCH, "actual_class", "proba"), KEY).select(
        KEY, "feature", BATCH, "proba", "actual_class", "value", "shap_value",
        F.col("expected_value").alias("base_value")).write.parquet(path)
    return spark.read.parquet(path)
