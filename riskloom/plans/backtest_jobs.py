"""Would retraining have paid off? A frozen model against refitted ones on past production batches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import features as feature_ops
from riskloom.operators import metrics as metric_ops
from riskloom.operators import models as model_ops
from riskloom.plans.context import DEFAULT, JobConfig, history_slices
from riskloom.schema import BATCH, LABEL, Costs, slice_names

FROZEN, REFRESHED = "frozen", "refreshed"
MEASURES = ["pr_auc", "roc_auc", "precision", "recall", "estimated_business_cost"]


def fit_on(rows: DataFrame) -> tuple[int, model_ops.Bundle | None]:
    """The number of training rows, and the logistic model with scaler and weights of its own; None with one class."""
    counts = {r[LABEL]: r["count"] for r in rows.groupBy(LABEL).count().collect()}
    if len(counts) < 2:
        return sum(counts.values()), None
    mean, scale = feature_ops.scaler_values(feature_ops.scaler_fit(rows))
    return sum(counts.values()), model_ops.fit_logistic(rows, mean, scale, model_ops.class_weight_values(rows))


def best_threshold(bundle: model_ops.Bundle, rows: DataFrame, costs: Costs) -> float | None:
    """The grid threshold of least cost for the model's own scores of ``rows``; None without rows."""
    sweep = metric_ops.threshold_sweep(metric_ops.score_counts(bundle.score(rows)), costs=costs)
    best = metric_ops.select_threshold(sweep).first()
    return best and best["threshold"]


def retraining_backtest(spark: SparkSession, folder: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Per production batch, the model fitted on train alone and one refitted on all that was known by then.

    The frozen model keeps the threshold chosen on the calibration slice. The refreshed one chooses it on the slice
    just before the batch and is fitted on all earlier slices. Where the training rows hold one class there is no
    model, and only their number is given.
    """
    sliced, _ = history_slices(spark, folder, config)
    names = slice_names(config.split.n_batches)

    def rows_of(slices: list[str]) -> DataFrame:
        return sliced.filter(F.col(BATCH).isin(slices))

    # (model, training slices, slice that chooses the threshold, batches that it is measured on)
    plans = [(FROZEN, ["train"], "calibration", config.batches)]
    for batch in config.batches:
        at = names.index(batch)
        plans.append((REFRESHED, names[:at - 1], names[at - 1], [batch]))

    runs, measured = [], []
    for model, training, chooser, batches in plans:
        n_train, bundle = fit_on(rows_of(training))
        threshold = bundle and best_threshold(bundle, rows_of([chooser]), config.costs)
        runs += [(batch, model, n_train, threshold) for batch in batches]
        if threshold is not None:
            measured.append(metric_ops.classification_metrics(bundle.score(rows_of(batches)), [BATCH], threshold, config.costs)
                            .select(BATCH, F.lit(model).alias("model"), *MEASURES))
    out = spark.createDataFrame(runs, f"{BATCH} string, model string, n_train long, threshold double")
    if not measured:
        return out.select("*", *[F.lit(None).cast("double").alias(c) for c in MEASURES])
    return out.join(reduce(DataFrame.unionByName, measured), [BATCH, "model"], "left")
