"""Feature preparation: amount scaler, what-if stress shift, class weights, projection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.common import with_one_row
from riskloom.schema import AMOUNT, AMOUNT_CAP, BATCH, FEATURES, LABEL, StressParams


def scaler_fit(train: DataFrame, amount_col: str = AMOUNT) -> DataFrame:
    """One row (n, mean, scale): mean and population standard deviation of the amount.

    A zero deviation scales by 1.0.
    """
    agg = train.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(amount_col).alias("mean"),
        F.stddev_pop(amount_col).alias("_sd"),
    )
    return agg.select(
        "n", "mean", F.when(F.col("_sd").isNull() | (F.col("_sd") == 0), F.lit(1.0)).otherwise(F.col("_sd")).alias("scale")
    )


def scaler_apply(df: DataFrame, scaler: DataFrame, amount_col: str = AMOUNT, out_col: str = "amount_scaled") -> DataFrame:
    """Add ``out_col`` = (amount - mean) / scale; other columns untouched.

    The one-row scaler is broadcast, so the rows are not shuffled.
    """
    s = scaler.select(F.col("mean").alias("_mean"), F.col("scale").alias("_scale"))
    return with_one_row(df, s).withColumn(out_col, (F.col(amount_col) - F.col("_mean")) / F.col("_scale")).drop(
        "_mean", "_scale"
    )


def scaler_values(scaler: DataFrame) -> tuple[float, float]:
    """The (mean, scale) of a fitted one-row scaler, as numbers for a model bundle."""
    row = scaler.select("mean", "scale").first()
    return float(row["mean"]), float(row["scale"])


def stress_shift(sliced: DataFrame, params: StressParams = StressParams(), *, label_col: str = LABEL) -> DataFrame:
    """What-if: inflate amounts and shift the signal features of one batch.

    In ``params.batch`` the amount becomes round-half-even(clip(amount * scale,
    0, cap), 2) and each shifted feature gains ``shift``, and gains it again on
    positive rows; every other row is unchanged.
    """
    in_batch = F.col(BATCH) == F.lit(params.batch)
    scaled = F.least(F.greatest(F.col(AMOUNT) * F.lit(float(params.amount_scale)), F.lit(0.0)), F.lit(AMOUNT_CAP))
    updates = {AMOUNT: F.when(in_batch, F.rint(scaled * 100.0) / 100.0).otherwise(F.col(AMOUNT))}
    shift = F.lit(float(params.feature_shift))
    for f in params.features:
        once = F.col(f) + shift
        twice = F.when(F.col(label_col) == 1, once + shift).otherwise(once)
        updates[f] = F.when(in_batch, twice).otherwise(F.col(f))
    return sliced.withColumns(updates)


def class_weights(train: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Balanced weight n / (2 n_class) per class and the boosting weight n_0 / max(n_1, 1) for positives."""
    counts = train.groupBy(F.col(label_col).alias(LABEL)).agg(F.count(F.lit(1)).alias("n_class"))
    totals = counts.agg(
        F.sum("n_class").alias("_n"),
        F.coalesce(F.sum(F.when(F.col(LABEL) == 0, F.col("n_class"))), F.lit(0)).alias("_n0"),
        F.coalesce(F.sum(F.when(F.col(LABEL) == 1, F.col("n_class"))), F.lit(0)).alias("_n1"),
    )
    return with_one_row(counts, totals).select(
        F.col(LABEL).cast("int").alias(LABEL),
        F.col("n_class").cast("long"),
        (F.col("_n") / (2.0 * F.col("n_class"))).alias("balanced_weight"),
        F.when(F.col(LABEL) == 1, F.col("_n0") / F.greatest(F.col("_n1"), F.lit(1)).cast("double"))
        .otherwise(F.lit(1.0))
        .alias("boost_weight"),
    )


def weight_column(df: DataFrame, weights: DataFrame, kind: str = "balanced_weight", label_col: str = LABEL,
                  out_col: str = "weight") -> DataFrame:
    """Attach the class weight of each row (a two-row table, broadcast)."""
    w = weights.select(F.col(LABEL).alias("_w_label"), F.col(kind).alias(out_col))
    return df.join(F.broadcast(w), F.col(label_col) == F.col("_w_label"), "left").drop("_w_label")


def model_features(amount_scaled_col: str = "amount_scaled") -> list[str]:
    """Model inputs in model order: V1..V28, then the scaled amount."""
    return [f if f != AMOUNT else amount_scaled_col for f in FEATURES]
