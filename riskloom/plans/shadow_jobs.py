"""A model that runs in shadow against the one that serves, on the same transactions."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import count_if, is_finite
from riskloom.operators import metrics as metric_ops
from riskloom.operators.ordering import SLICES_SQL
from riskloom.plans.context import DEFAULT, JobConfig, history_slices, run_folder
from riskloom.schema import BATCH, KEY, LABEL, Costs
from riskloom.sources.tables import read_table

CHAMPION, CHALLENGER = "champion", "challenger"
CALIBRATION = "calibration"


def latest_scores(log: DataFrame, model_id: str, name: str) -> DataFrame:
    """(key, ``name``): the score of each key's latest record by one model."""
    return log.filter(F.col("promoted_model_id") == model_id).groupBy(KEY).agg(F.max_by("proba", "scored_at").alias(name))


def best_thresholds(rows: DataFrame, costs: Costs = Costs()) -> dict[str, float]:
    """The grid threshold of least cost of both models. Fails without rows."""
    found = {}
    for model in (CHAMPION, CHALLENGER):
        sweep = metric_ops.threshold_sweep(metric_ops.score_counts(rows, proba_col=model), costs=costs)
        best = metric_ops.select_threshold(sweep).first()
        if not sum(best[count] for count in ("tp", "fp", "fn", "tn")):
            raise ValueError("no calibration row has a finite score by both models, so no threshold can be chosen")
        found[model] = best["threshold"]
    return found


def compare_models(rows: DataFrame, thresholds: dict[str, float], costs: Costs = Costs()) -> DataFrame:
    """Per batch: both models' PR-AUC and cost, and the frauds and false alarms that only one of them flags.

    ``rows`` hold the batch, the label and a finite score by each model. PR-AUC is null for a batch with one class.
    """
    flagged = {m: F.col(m) >= F.lit(t) for m, t in thresholds.items()}
    fraud, genuine = F.col(LABEL) == 1, F.col(LABEL) == 0

    def cost(model):
        missed, alarms = count_if(fraud & ~flagged[model]), count_if(genuine & flagged[model])
        return (missed * float(costs.false_negative) + alarms * float(costs.false_positive)).alias(f"{model}_cost")

    only = {CHAMPION: flagged[CHAMPION] & ~flagged[CHALLENGER], CHALLENGER: flagged[CHALLENGER] & ~flagged[CHAMPION]}
    out = rows.groupBy(BATCH).agg(
        F.count(F.lit(1)).alias("n_rows"), *[cost(m) for m in only],
        *[count_if(fraud & flag).alias(f"frauds_only_{m}") for m, flag in only.items()],
        *[count_if(genuine & flag).alias(f"alarms_only_{m}") for m, flag in only.items()])
    for model, threshold in thresholds.items():
        area = metric_ops.areas(metric_ops.score_counts(rows, [BATCH], proba_col=model), [BATCH])
        out = out.join(area.select(BATCH, F.col("pr_auc").alias(f"{model}_pr_auc")), BATCH).withColumn(
            f"{model}_threshold", F.lit(threshold))
    return out.select(
        BATCH, "n_rows", *[f"{m}_{figure}" for figure in ("threshold", "pr_auc", "cost") for m in only],
        *[f"{kind}_only_{m}" for kind in ("frauds", "alarms") for m in only])


def shadow_model_comparison(spark: SparkSession, folder: str, config: JobConfig = DEFAULT, *,
                            challenger_id: str = "card_risk_trees:v1", out_dir: str | None = None) -> DataFrame:
    """Would the tree model that runs in shadow serve better? Each model flags at its own best calibration threshold.

    Only transactions that both models scored count. They are stored once and read back for all figures.
    """
    sliced, _ = history_slices(spark, folder, config, keep=[CALIBRATION, *config.batches])
    champion = latest_scores(read_table(spark, folder, "score_log"), config.serving.model_id, CHAMPION)
    challenger = latest_scores(read_table(spark, folder, "tree_scores"), challenger_id, CHALLENGER)
    path = os.path.join(out_dir or run_folder(spark, "shadow_model_comparison"), "scored_by_both")
    (sliced.select(KEY, BATCH, LABEL).join(champion, KEY).join(challenger, KEY)
     .filter(is_finite(CHAMPION) & is_finite(CHALLENGER)).write.partitionBy(BATCH).mode("overwrite").parquet(path))
    both = spark.read.schema(f"{KEY} long, {LABEL} int, {CHAMPION} double, {CHALLENGER} double, {BATCH} string").parquet(path)
    thresholds = best_thresholds(both.filter(F.col(BATCH) == CALIBRATION), config.costs)
    return compare_models(both.filter(F.col(BATCH) != CALIBRATION), thresholds, config.costs)


_AREA = """
  SELECT batch, sum(p * tp / (tp + fp)) / sum(p) AS area FROM (
    SELECT batch, p, sum(p) OVER w AS tp, sum(n) OVER w AS fp FROM (
      SELECT batch, {model} AS s, count(*) FILTER (WHERE Class = 1) AS p, count(*) FILTER (WHERE Class = 0) AS n
      FROM held GROUP BY ALL)
    WINDOW w AS (PARTITION BY batch ORDER BY s DESC)
  ) GROUP BY batch HAVING sum(p) > 0 AND max(fp) > 0
"""
_BEST = """
  SELECT arg_min(t, (100 * count_fn + count_fp, t)) AS t FROM (
    SELECT t, count(*) FILTER (WHERE {model} < t AND Class = 1) AS count_fn,
           count(*) FILTER (WHERE {model} >= t AND Class = 0) AS count_fp
    FROM held, (SELECT i * 0.01::DOUBLE + 0.01::DOUBLE AS t FROM range(0, 99) r(i)) WHERE batch = 'calibration' GROUP BY t)
"""

# Both models on the transactions that both scored, per production batch.
SHADOW_MODEL_COMPARISON_SQL = SLICES_SQL + f"""
, a AS (SELECT row_id, proba FROM score_log WHERE promoted_model_id = 'card_risk:v7'
        QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY scored_at DESC) = 1)
, b AS (SELECT row_id, proba FROM tree_scores WHERE promoted_model_id = 'card_risk_trees:v1'
        QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY scored_at DESC) = 1)
, held AS (SELECT batch, Class, a.proba AS champion, b.proba AS challenger
           FROM positioned JOIN a USING (row_id) JOIN b USING (row_id) WHERE isfinite(a.proba) AND isfinite(b.proba))
, t1 AS ({_BEST.format(model="champion")}), t2 AS ({_BEST.format(model="challenger")})
, a1 AS ({_AREA.format(model="champion")}), a2 AS ({_AREA.format(model="challenger")})
, flags AS (SELECT h.*, t1.t AS x, t2.t AS y, champion >= t1.t AS f, challenger >= t2.t AS g FROM held h, t1, t2)
SELECT batch, count(*) AS n_rows, max(x) AS champion_threshold, max(y) AS challenger_threshold,
       max(a1.area) AS champion_pr_auc, max(a2.area) AS challenger_pr_auc,
       CAST(100 * count(*) FILTER (WHERE Class = 1 AND NOT f) + count(*) FILTER (WHERE Class = 0 AND f) AS DOUBLE) AS champion_cost,
       CAST(100 * count(*) FILTER (WHERE Class = 1 AND NOT g) + count(*) FILTER (WHERE Class = 0 AND g) AS DOUBLE) AS challenger_cost,
       count(*) FILTER (WHERE Class = 1 AND f AND NOT g) AS frauds_only_champion,
       count(*) FILTER (WHERE Class = 1 AND g AND NOT f) AS frauds_only_challenger,
       count(*) FILTER (WHERE Class = 0 AND f AND NOT g) AS alarms_only_champion,
       count(*) FILTER (WHERE Class = 0 AND g AND NOT f) AS alarms_only_challenger
FROM flags LEFT JOIN a1 USING (batch) LEFT JOIN a2 USING (batch) WHERE batch LIKE 'prod_%' GROUP BY batch
"""
