"""Explanations: seeded sampling, linear attributions, global and local rankings.

The sample is an exact-size, seeded, partition-independent draw (top-k by a
keyed hash), so it never passes through a single task beyond its k rows.
Attributions are kept long, one row per (row, feature).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.schema import FEATURES, KEY, LABEL


def seeded_sample(df: DataFrame, size: int = 2000, seed: int = 42, key_col: str = KEY) -> DataFrame:
    """Exactly min(size, rows) distinct rows, the same for the same seed and data.

    Rows are ranked by a 64-bit hash of (seed, key), ties by key; every row
    has the same chance whatever the partitioning.
    """
    return df.orderBy(F.xxhash64(F.lit(seed), F.col(key_col)), F.col(key_col)).limit(size)


def linear_attributions(sample: DataFrame, inputs: list[str], names: list[str], coefficients: list[float],
                        key_col: str = KEY) -> DataFrame:
    """coef_j * (x_j - mean_j) per (row, feature), means taken over the sample (log-odds).

    Returns (row_id, feature, value, coefficient, background_mean, shap_value).
    """
    long_df = sample.select(key_col, F.explode(F.array(*[
        F.struct(F.lit(n).alias("feature"), F.col(c).cast("double").alias("value"), F.lit(float(b)).alias("coefficient"))
        for c, n, b in zip(inputs, names, coefficients)
    ])).alias("a")).select(key_col, "a.feature", "a.value", "a.coefficient")
    means = long_df.groupBy("feature").agg(F.avg("value").alias("background_mean"))
    return long_df.join(F.broadcast(means), "feature").select(
        key_col, "feature", "value", "coefficient", "background_mean",
        (F.col("coefficient") * (F.col("value") - F.col("background_mean"))).alias("shap_value"),
    )


def global_importance(attributions: DataFrame, top_k: int = 15) -> DataFrame:
    """Top features by mean absolute attribution; ties by feature name. (rank, feature, mean_abs_shap)."""
    means = attributions.groupBy("feature").agg(F.avg(F.abs("shap_value")).alias("mean_abs_shap"))
    w = Window.orderBy(F.col("mean_abs_shap").desc(), F.col("feature"))
    # One row per feature: the ranking window runs over the feature count only.
    return means.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top_k).select(
        "rank", "feature", "mean_abs_shap")


def local_explanation(attributions: DataFrame, scored_sample: DataFrame, top_k: int = 15, key_col: str = KEY,
                      label_col: str = LABEL) -> DataFrame:
    """The highest-scoring sampled row (lowest key on a tie) and its top attributions by magnitude."""
    top = scored_sample.orderBy(F.col("proba").desc(), F.col(key_col)).limit(1).select(
        key_col, F.col(label_col).cast("int").alias("actual_class"), F.col("proba").alias("predicted_probability"))
    rows = attributions.join(F.broadcast(top), key_col)
    w = Window.partitionBy(key_col).orderBy(F.abs("shap_value").desc(), F.col("feature"))
    return rows.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top_k).select(
        key_col, "actual_class", "predicted_probability", "rank", "feature", "shap_value")


def model_feature_names() -> list[str]:
    return list(FEATURES)
