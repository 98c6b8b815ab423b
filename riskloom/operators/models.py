"""Training, scoring and persistence of the fraud classifiers (MLlib).

Candidates: a class-weighted ridge logistic regression (scored as a plain
column expression, so scoring stays in generated code), gradient-boosted
trees and a random forest (scored by the MLlib model). A bundle holds the
amount scaler, the model and, once chosen, the operating point; loading a
bundle with a missing part is an error.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import features as feature_ops
from riskloom.schema import AMOUNT, FEATURES, LABEL

SCALED = "amount_scaled"
VECTOR = "features"
WEIGHT = "weight"


@dataclass(frozen=True)
class BoostParams:
    n_trees: int = 300
    max_depth: int = 5
    step_size: float = 0.1
    subsample: float = 0.9
    seed: int = 42


@dataclass(frozen=True)
class ForestParams:
    n_trees: int = 300
    max_depth: int = 10
    seed: int = 42


@dataclass
class Bundle:
    """A fitted model with its amount scaler (and optionally its operating point)."""

    model_name: str
    kind: str  # "linear" or "trees"
    mean: float
    scale: float
    intercept: float | None = None
    coefficients: list | None = None
    trees: object | None = None
    operating_point: dict | None = None
    source: str | None = None  # folder the bundle was saved to or loaded from

    def model_inputs(self, df: DataFrame) -> DataFrame:
        return df.withColumn(SCALED, (F.col(AMOUNT) - F.lit(self.mean)) / F.lit(self.scale))

    def margin(self) -> Column:
        """Log-odds of a linear bundle as a column expression."""
        m = F.lit(float(self.intercept))
        for name, b in zip(feature_ops.model_features(SCALED), self.coefficients):
            m = m + F.lit(float(b)) * F.col(name)
        return m

    def score(self, df: DataFrame, out_col: str = "proba") -> DataFrame:
        """Add the fraud probability; the input's own columns are kept unchanged."""
        x = self.model_inputs(df)
        if self.kind == "linear":
            return x.withColumn(out_col, F.lit(1.0) / (F.lit(1.0) + F.exp(-self.margin()))).drop(SCALED)
        assembled = assemble(x)
        scored = self.trees.transform(assembled)
        return scored.withColumn(out_col, vector_to_array(F.col("probability"))[1]).drop(
            SCALED, VECTOR, "rawPrediction", "probability", "prediction")


def assemble(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=feature_ops.model_features(SCALED), outputCol=VECTOR, handleInvalid="keep").transform(df)


def class_weight_values(train: DataFrame) -> dict:
    """Balanced weights per class and the boosting positive weight (a two-row table, collected)."""
    rows = feature_ops.class_weights(train).collect()
    balanced = {int(r[LABEL]): float(r["balanced_weight"]) for r in rows}
    boost = {int(r[LABEL]): float(r["boost_weight"]) for r in rows}
    return {"balanced": balanced, "boost": boost}


def _weighted(df: DataFrame, weights: dict) -> DataFrame:
    w = F.lit(1.0)
    expr = None
    for cls, value in weights.items():
        expr = (F.when(F.col(LABEL) == cls, F.lit(value)) if expr is None
                else expr.when(F.col(LABEL) == cls, F.lit(value)))
    return df.withColumn(WEIGHT, expr.otherwise(w) if expr is not None else w)


def fit_logistic(train: DataFrame, mean: float, scale: float, weights: dict, *, tol: float = 1e-10,
                 max_iter: int = 1000) -> Bundle:
    """Minimise sum_i w_i logloss_i + 0.5 * |beta|^2 with an unpenalised intercept.

    MLlib minimises (1/sum w) sum w_i logloss_i + regParam/2 |beta|^2, so
    regParam = 1 / sum(w) gives the same minimiser; standardisation is off
    so the penalty applies to the coefficients as they are.
    """
    b = Bundle("logistic_regression", "linear", mean, scale)
    data = assemble(_weighted(b.model_inputs(train), weights["balanced"])).select(VECTOR, LABEL, WEIGHT)
    total_w = data.agg(F.sum(WEIGHT)).first()[0]
    lr = LogisticRegression(featuresCol=VECTOR, labelCol=LABEL, weightCol=WEIGHT, regParam=1.0 / total_w,
                            elasticNetParam=0.0, standardization=False, fitIntercept=True, maxIter=max_iter, tol=tol)
    model = lr.fit(data)
    b.intercept = float(model.intercept)
    b.coefficients = [float(v) for v in model.coefficients.toArray()]
    return b


def fit_boosted_trees(train: DataFrame, mean: float, scale: float, weights: dict,
                      params: BoostParams = BoostParams()) -> Bundle:
    """Weighted gradient-boosted trees; positives weigh n_neg / max(n_pos, 1)."""
    b = Bundle("xgboost", "trees", mean, scale)
    data = assemble(_weighted(b.model_inputs(train), weights["boost"])).select(VECTOR, LABEL, WEIGHT)
    gbt = GBTClassifier(featuresCol=VECTOR, labelCol=LABEL, weightCol=WEIGHT, maxIter=params.n_trees,
                        maxDepth=params.max_depth, stepSize=params.step_size, subsamplingRate=params.subsample,
                        seed=params.seed)
    b.trees = gbt.fit(data)
    return b


def fit_random_forest(train: DataFrame, mean: float, scale: float, weights: dict,
                      params: ForestParams = ForestParams()) -> Bundle:
    """Class-weighted random forest (balanced weights), the fallback tree candidate."""
    b = Bundle("random_forest", "trees", mean, scale)
    data = assemble(_weighted(b.model_inputs(train), weights["balanced"])).select(VECTOR, LABEL, WEIGHT)
    rf = RandomForestClassifier(featuresCol=VECTOR, labelCol=LABEL, weightCol=WEIGHT, numTrees=params.n_trees,
                                maxDepth=params.max_depth, seed=params.seed)
    b.trees = rf.fit(data)
    return b


def coefficient_table(spark: SparkSession, bundle: Bundle) -> DataFrame:
    """(term, coefficient): the intercept, then V1..V28 and Amount."""
    rows = [("intercept", bundle.intercept)] + list(zip(FEATURES, bundle.coefficients))
    return spark.createDataFrame(rows, "term string, coefficient double")


def importance_table(spark: SparkSession, bundle: Bundle) -> DataFrame:
    """(feature, importance) of a tree bundle, with the number of trees."""
    imp = bundle.trees.featureImportances.toArray()
    n = len(bundle.trees.trees)
    return spark.createDataFrame([(f, float(v), n) for f, v in zip(FEATURES, imp)],
                                 "feature string, importance double, n_trees int")


# ---------------------------------------------------------------------------
# Persistence.

def save_bundle(spark: SparkSession, bundle: Bundle, path: str) -> None:
    """Write scaler, model and (when set) operating point under ``path``."""
    spark.createDataFrame([(bundle.mean, bundle.scale)], "mean double, scale double").write.mode("overwrite").parquet(
        os.path.join(path, "scaler"))
    info = {"model_name": bundle.model_name, "kind": bundle.kind}
    if bundle.kind == "linear":
        info.update(intercept=bundle.intercept, coefficients=bundle.coefficients)
    else:
        bundle.trees.write().overwrite().save(os.path.join(path, "trees"))
        bundle.source = path
    spark.createDataFrame([(json.dumps(info),)], "info string").write.mode("overwrite").parquet(os.path.join(path, "model"))
    if bundle.operating_point is not None:
        save_operating_point(spark, bundle.operating_point, path)


def save_operating_point(spark: SparkSession, point: dict, path: str) -> None:
    spark.createDataFrame([(json.dumps(point, sort_keys=True),)], "point string").write.mode("overwrite").parquet(
        os.path.join(path, "operating_point"))


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def load_bundle(spark: SparkSession, path: str, *, require_operating_point: bool = True) -> Bundle:
    """Read a bundle; any missing part (scaler, model, operating point) is an error."""
    parts = ["scaler", "model"] + (["operating_point"] if require_operating_point else [])
    missing = [p for p in parts if not _exists(spark, os.path.join(path, p))]
    if missing:
        raise FileNotFoundError(f"model bundle at {path} lacks: {', '.join(missing)}")
    s = spark.read.parquet(os.path.join(path, "scaler")).first()
    info = json.loads(spark.read.parquet(os.path.join(path, "model")).first()["info"])
    b = Bundle(info["model_name"], info["kind"], float(s["mean"]), float(s["scale"]), source=path)
    if b.kind == "linear":
        b.intercept, b.coefficients = info["intercept"], info["coefficients"]
    else:
        trees_path = os.path.join(path, "trees")
        if not _exists(spark, trees_path):
            raise FileNotFoundError(f"model bundle at {path} lacks: trees")
        loader = GBTClassificationModel if b.model_name == "xgboost" else RandomForestClassificationModel
        b.trees = loader.load(trees_path)
    if _exists(spark, os.path.join(path, "operating_point")):
        b.operating_point = json.loads(spark.read.parquet(os.path.join(path, "operating_point")).first()["point"])
    return b
