"""Slicing and feature-preparation jobs over the labeled history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import features as feature_ops
from riskloom.operators import ordering
from riskloom.plans.context import DEFAULT, JobConfig, history_slices
from riskloom.schema import BATCH, KEY, LABEL, POSITION, STRESS_FEATURES, StressParams


def chronological_split(spark: SparkSession, folder: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Every labeled row with its slice (train, model_valid, calibration, prod_k) and position in it."""
    sliced, _ = history_slices(spark, folder, config, positions=True)
    return sliced.select(KEY, BATCH, POSITION)


def slice_summary(spark: SparkSession, folder: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Rows and positive rate of every slice."""
    sliced, _ = history_slices(spark, folder, config)
    return ordering.slice_summary(sliced)


def stress_shift(spark: SparkSession, folder: str, config: JobConfig = DEFAULT,
                 stress: StressParams = StressParams()) -> DataFrame:
    """What-if: the stressed batch's amounts and signal features after the shift; other rows unchanged."""
    sliced, _ = history_slices(spark, folder, config)
    return feature_ops.stress_shift(sliced, stress).select(KEY, BATCH, "Amount", *STRESS_FEATURES)


def _train(spark, folder, config):
    sliced, _ = history_slices(spark, folder, config)
    return sliced, sliced.filter(F.col(BATCH) == "train")


def scaler_fit(spark: SparkSession, folder: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Amount scaler fitted on train: rows, mean and population standard deviation."""
    _, train = _train(spark, folder, config)
    return feature_ops.scaler_fit(train)


def scaler_apply(spark: SparkSession, folder: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Every labeled row's amount standardised with the train scaler."""
    sliced, train = _train(spark, folder, config)
    return feature_ops.scaler_apply(sliced, feature_ops.scaler_fit(train)).select(KEY, BATCH, "amount_scaled")


def class_weights(spark: SparkSession, folder: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Balanced class weights and the boosting positive weight from train."""
    _, train = _train(spark, folder, config)
    return feature_ops.class_weights(train, LABEL)


# ---------------------------------------------------------------------------
# Oracle SQL (DuckDB).

# Oracle: amount scaler of the train slice.
SCALER_FIT_SQL = ordering.SLICES_SQL + """
SELECT count(*) AS n, avg(Amount) AS mean,
       CASE WHEN stddev_pop(Amount) = 0 OR stddev_pop(Amount) IS NULL THEN 1.0 ELSE stddev_pop(Amount) END AS scale
FROM positioned WHERE batch = 'train'"""
# Oracle: standardised amount of every row.
SCALER_APPLY_SQL = ordering.SLICES_SQL + """
, s AS (SELECT avg(Amount) AS mean,
               CASE WHEN stddev_pop(Amount) = 0 OR stddev_pop(Amount) IS NULL THEN 1.0 ELSE stddev_pop(Amount) END AS scale
        FROM positioned WHERE batch = 'train')
SELECT row_id, batch, (Amount - s.mean) / s.scale AS amount_scaled FROM positioned, s"""
# Oracle: class weights of the train slice.
CLASS_WEIGHTS_SQL = ordering.SLICES_SQL + """
, c AS (SELECT Class, count(*) AS n_class FROM positioned WHERE batch = 'train' GROUP BY Class)
, t AS (SELECT sum(n_class) AS n, coalesce(sum(n_class) FILTER (WHERE Class = 0), 0) AS n0,
               coalesce(sum(n_class) FILTER (WHERE Class = 1), 0) AS n1 FROM c)
SELECT CAST(Class AS INTEGER) AS Class, n_class, n / (2.0 * n_class) AS balanced_weight,
       CASE WHEN Class = 1 THEN n0 / greatest(n1, 1) ELSE 1.0 END AS boost_weight
FROM c, t"""
# Oracle: the stress what-if on prod_3.
STRESS_SHIFT_SQL = ordering.SLICES_SQL + """
SELECT row_id, batch,
       CASE WHEN batch = 'prod_3' THEN round_even(least(greatest(Amount * 3.0::DOUBLE, 0.0::DOUBLE), 25691.0::DOUBLE) * 100.0::DOUBLE, 0) / 100.0::DOUBLE ELSE Amount END AS Amount,
""" + ",\n".join(
    f"       CASE WHEN batch = 'prod_3' THEN CASE WHEN Class = 1 THEN ({f} + 2.5::DOUBLE) + 2.5::DOUBLE ELSE {f} + 2.5::DOUBLE END ELSE {f} END AS {f}"
    for f in STRESS_FEATURES) + "\nFROM positioned"
