"""Explanation jobs on a seeded sample of the calibration slice."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import explain as explain_ops
from riskloom.operators import features as feature_ops
from riskloom.operators import models as model_ops
from riskloom.operators import treeshap
from riskloom.plans.context import DEFAULT, JobConfig, history_slices, run_folder
from riskloom.plans.model_jobs import Candidates, Promoted
from riskloom.schema import BATCH, FEATURES, KEY, ExplainParams

EXPLAIN = ExplainParams()


def _sample(sliced: DataFrame, params: ExplainParams) -> DataFrame:
    return explain_ops.seeded_sample(sliced.filter(F.col(BATCH) == "calibration"), params.sample_size, params.seed)


def seeded_sample(spark: SparkSession, folder: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Seeded, exact-size sample of calibration rows (explanation rows and background)."""
    sliced, _ = history_slices(spark, folder, config)
    return _sample(sliced, EXPLAIN).select(KEY)


def _linear(bundle: model_ops.Bundle, sample: DataFrame) -> DataFrame:
    inputs = feature_ops.model_features(model_ops.SCALED)
    return explain_ops.linear_attributions(bundle.model_inputs(sample), inputs, list(FEATURES), bundle.coefficients)


def _tree(spark: SparkSession, bundle: model_ops.Bundle, sample: DataFrame) -> DataFrame:
    inputs = feature_ops.model_features(model_ops.SCALED)
    # The sample holds at most sample_size rows but costs every tree per row: spread it over all cores.
    spread = bundle.model_inputs(sample).repartition(spark.sparkContext.defaultParallelism)
    saved = os.path.join(bundle.source, "trees") if bundle.source else None
    return treeshap.attributions(bundle.trees, spread, inputs, list(FEATURES), run_folder(spark, "tree_model"),
                                 saved=saved)


def _logistic_attributions(spark, folder, config):
    c = Candidates(spark, folder, config)
    bundle = c.bundle("logistic_regression")
    sample = _sample(c.sliced, EXPLAIN)
    return bundle, sample, _linear(bundle, sample)


def linear_shap(spark: SparkSession, folder: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Log-odds attributions of the logistic model on the sampled calibration rows."""
    _, _, attributions = _logistic_attributions(spark, folder, config)
    return attributions


def tree_shap(spark: SparkSession, folder: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Positive-class path-dependent attributions of the boosted-tree candidate on the sampled rows.

    Values are in log-odds; per row, expected_value plus the attributions
    equals the model's log-odds.
    """
    c = Candidates(spark, folder, config)
    return _tree(spark, c.bundle("xgboost"), _sample(c.sliced, EXPLAIN))


def global_importance(spark: SparkSession, folder: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Top 15 features by mean absolute attribution over the explanation sample."""
    _, _, attributions = _logistic_attributions(spark, folder, config)
    return explain_ops.global_importance(attributions, EXPLAIN.top_k)


def local_explanation(spark: SparkSession, folder: str, config: JobConfig = DEFAULT) -> DataFrame:
    """The highest-scoring sampled row and its 15 largest signed attributions."""
    bundle, sample, attributions = _logistic_attributions(spark, folder, config)
    return explain_ops.local_explanation(attributions, bundle.score(sample), EXPLAIN.top_k)


def explain_promoted_model(spark: SparkSession, folder: str, config: JobConfig = DEFAULT, *,
                           out_dir: str | None = None) -> DataFrame:
    """Global ranking of the promoted model's attributions; the local explanation is written beside it.

    A linear promoted model is explained exactly in log-odds; a tree model
    by its path-dependent tree attributions.
    """
    p = Promoted(spark, folder, config)
    sample = _sample(p.c.sliced, EXPLAIN)
    if p.bundle.kind == "linear":
        attributions = _linear(p.bundle, sample)
    else:
        attributions = _tree(spark, p.bundle, sample)
    out_dir = out_dir or run_folder(spark, "explain_promoted_model")
    local = explain_ops.local_explanation(attributions, p.bundle.score(sample), EXPLAIN.top_k)
    local.write.mode("overwrite").parquet(os.path.join(out_dir, "local_explanation"))
    ranked = explain_ops.global_importance(attributions, EXPLAIN.top_k).select(
        F.lit(p.model_id).alias("promoted_model_id"), "rank", "feature", "mean_abs_shap")
    ranked.write.mode("overwrite").parquet(os.path.join(out_dir, "global_importance"))
    return spark.read.parquet(os.path.join(out_dir, "global_importance"))
