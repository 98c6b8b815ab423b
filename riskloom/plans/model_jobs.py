"""Model jobs: train and promote, calibrate the operating point, score and persist.

Fitted candidates are kept in a registry below the shared output folder,
keyed by the content digest of the train slice and the training settings, so
jobs that need the promoted model reuse it instead of refitting.
"""

from __future__ import annotations

import hashlib
import json
import os
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import features as feature_ops
from riskloom.operators import lineage as lineage_ops
from riskloom.operators import metrics as metric_ops
from riskloom.operators import models as model_ops
from riskloom.operators import ordering
from riskloom.operators import quality as quality_ops
from riskloom.plans.context import DEFAULT, JobConfig, history_slices, output_root, run_folder
from riskloom.plans.performance_jobs import compare_thresholds
from riskloom.schema import AMOUNT, BATCH, KEY, LABEL, POSITION, TIME

REGISTERED_NAME = "card_risk"
CANDIDATES = ("logistic_regression", "xgboost")


@dataclass(frozen=True)
class TrainingConfig:
    boost: model_ops.BoostParams = model_ops.BoostParams()
    forest: model_ops.ForestParams = model_ops.ForestParams()
    registered_name: str = REGISTERED_NAME


TRAINING = TrainingConfig()


def registry_root(spark: SparkSession) -> str:
    return os.path.join(output_root(spark), "riskloom", "registry")


def _digest(rows: DataFrame) -> str:
    return lineage_ops.table_fingerprint(rows.drop(BATCH, POSITION)).first()["digest"]


def _short_hash(*parts) -> str:
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:24]


def _key(train: DataFrame, config: JobConfig, training: TrainingConfig) -> str:
    return _short_hash(_digest(train), asdict(config.split), asdict(training.boost), asdict(training.forest))


class Candidates:
    """The train slice's fitted candidates, fitted once per train digest and settings."""

    def __init__(self, spark: SparkSession, folder: str, config: JobConfig = DEFAULT, training: TrainingConfig = TRAINING):
        self.spark, self.config, self.training = spark, config, training
        self.sliced, self.sizes = history_slices(spark, folder, config)
        self.train = self.sliced.filter(F.col(BATCH) == "train")
        self.key = _key(self.train, config, training)
        self.root = os.path.join(registry_root(spark), self.key)
        self._scaler = None
        self._weights = None

    def _prep(self):
        if self._scaler is None:
            self._scaler = feature_ops.scaler_values(feature_ops.scaler_fit(self.train))
            self._weights = model_ops.class_weight_values(self.train)
        return self._scaler, self._weights

    def path(self, name: str) -> str:
        return os.path.join(self.root, "candidates", name)

    def bundle(self, name: str) -> model_ops.Bundle:
        path = self.path(name)
        try:
            return model_ops.load_bundle(self.spark, path, require_operating_point=False)
        except FileNotFoundError:
            pass
        (mean, scale), weights = self._prep()
        if name == "logistic_regression":
            b = model_ops.fit_logistic(self.train, mean, scale, weights)
        elif name == "xgboost":
            b = model_ops.fit_boosted_trees(self.train, mean, scale, weights, self.training.boost)
        elif name == "random_forest":
            b = model_ops.fit_random_forest(self.train, mean, scale, weights, self.training.forest)
        else:
            raise ValueError(f"unknown candidate {name}")
        model_ops.save_bundle(self.spark, b, path)
        return b

    def comparison(self) -> DataFrame:
        """Both candidates measured on model_valid at 0.5, with the promoted flag."""
        valid = self.sliced.filter(F.col(BATCH) == "model_valid")
        scored = None
        for order, name in enumerate(CANDIDATES):
            s = self.bundle(name).score(valid).select(
                F.lit(name).alias("model_name"), F.lit(order).alias("candidate_order"), LABEL, "proba")
            scored = s if scored is None else scored.unionByName(s)
        m = metric_ops.classification_metrics(scored, ["model_name", "candidate_order"], 0.5, self.config.costs)
        from pyspark.sql import Window

        rank = Window.orderBy(F.col("pr_auc").isNull(), F.col("pr_auc").desc(), F.col("candidate_order"))
        return m.select(
            "model_name", F.col("candidate_order").cast("int"), "pr_auc", "roc_auc", "precision", "recall", "f1",
            "false_positive_rate", "false_negative_rate", "tp", "fp", "fn", "tn", "threshold", "estimated_business_cost",
            (F.row_number().over(rank) == 1).alias("promoted"),
        )


def _promotions_path(spark: SparkSession) -> str:
    return os.path.join(registry_root(spark), "promotions")


def register(spark: SparkSession, name: str, model_name: str, key: str) -> str:
    """Append the next version of ``name`` to the promotion table; returns ``name:vN``."""
    path = _promotions_path(spark)
    version = 1
    if model_ops._exists(spark, path):
        latest = spark.read.parquet(path).filter(F.col("registered_name") == name).agg(F.max("version")).first()[0]
        version = (latest or 0) + 1
    model_id = f"{name}:v{version}"
    spark.createDataFrame([(name, version, model_id, model_name, key)],
                          "registered_name string, version long, promoted_model_id string, model_name string, run_key string"
                          ).withColumn("promoted_at", F.current_timestamp()).write.mode("append").parquet(path)
    return model_id


def promote(c: Candidates) -> tuple[DataFrame, str, str]:
    """Compare the candidates and register the winner, once per content of train and model_valid.

    The stored comparison is read back on a rerun, so nothing is scored again.
    """
    spark = c.spark
    valid = _digest(c.sliced.filter(F.col(BATCH) == "model_valid"))
    root = os.path.join(c.root, "promotions", _short_hash(valid, asdict(c.config.costs)))
    compared, done = os.path.join(root, "comparison"), os.path.join(root, "promotion")
    if model_ops._exists(spark, done):
        rec = spark.read.parquet(done).first()
        return spark.read.parquet(compared), rec["model_name"], rec["promoted_model_id"]
    c.comparison().coalesce(1).write.mode("overwrite").parquet(compared)
    comparison = spark.read.parquet(compared)
    winner = comparison.filter("promoted").first()["model_name"]
    comparison.withColumn("run_key", F.lit(c.key)).write.mode("append").parquet(
        os.path.join(registry_root(spark), "experiments"))
    model_id = register(spark, c.training.registered_name, winner, c.key)
    spark.createDataFrame([(winner, model_id)], "model_name string, promoted_model_id string").write.mode(
        "overwrite").parquet(done)
    return comparison, winner, model_id


def train_promote_model(spark: SparkSession, folder: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Fit both candidates on train, compare them on model_valid and promote the best."""
    comparison, _, _ = promote(Candidates(spark, folder, config))
    return comparison.drop("f1", "false_positive_rate", "false_negative_rate", "threshold")


def experiment_comparison(spark: SparkSession, folder: str, config: JobConfig = DEFAULT) -> DataFrame:
    """The candidates' full metrics on model_valid at 0.5; recorded as an experiment, but nothing is promoted."""
    c = Candidates(spark, folder, config)
    path = os.path.join(run_folder(spark, "experiment_comparison"), "comparison")
    c.comparison().coalesce(1).write.parquet(path)
    compared = spark.read.parquet(path)
    compared.withColumn("run_key", F.lit(c.key)).write.mode("append").parquet(
        os.path.join(registry_root(spark), "experiments"))
    return compared


def train_logistic(spark: SparkSession, folder: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Coefficients of the class-weighted ridge logistic regression fitted on train."""
    c = Candidates(spark, folder, config)
    return model_ops.coefficient_table(spark, c.bundle("logistic_regression"))


def train_boosted_trees(spark: SparkSession, folder: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Weighted gradient-boosted trees fitted on train: feature importances and tree count."""
    c = Candidates(spark, folder, config)
    return model_ops.importance_table(spark, c.bundle("xgboost"))


def train_random_forest(spark: SparkSession, folder: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Class-weighted random forest fitted on train: feature importances and tree count."""
    c = Candidates(spark, folder, config)
    return model_ops.importance_table(spark, c.bundle("random_forest"))


class Promoted:
    """The promoted bundle with its operating point chosen on the calibration slice."""

    def __init__(self, spark: SparkSession, folder: str, config: JobConfig = DEFAULT):
        self.c = Candidates(spark, folder, config)
        _, self.model_name, self.model_id = promote(self.c)
        self.bundle = self.c.bundle(self.model_name)
        self.calibration = self.c.sliced.filter(F.col(BATCH) == "calibration")

    def operating_point(self) -> dict:
        """The stored point for this model, calibration data and costs, chosen now if there is none."""
        spark = self.c.spark
        fp = _digest(self.calibration)
        root = os.path.join(self.c.root, "points", _short_hash(self.model_id, fp, asdict(self.c.config.costs)))
        path = os.path.join(root, "operating_point")
        if model_ops._exists(spark, path):
            return json.loads(spark.read.parquet(path).first()["point"])
        counts = metric_ops.score_counts(self.bundle.score(self.calibration)).cache()
        best = metric_ops.select_threshold(metric_ops.threshold_sweep(counts, [], self.c.config.costs)).first()
        t = float(best["threshold"])
        records = compare_thresholds(counts, t, self.c.config.costs).collect()
        counts.unpersist()
        point = {
            "threshold": t,
            "cost_false_negative": float(self.c.config.costs.false_negative),
            "cost_false_positive": float(self.c.config.costs.false_positive),
            "estimated_business_cost": float(best["cost"]),
            "promoted_model_id": self.model_id,
            "calibration_data_fingerprint": fp,
            "records": [r.asDict() for r in records],
        }
        model_ops.save_operating_point(spark, point, root)
        return point


def calibrate_operating_point(spark: SparkSession, folder: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Score calibration with the promoted model, choose the least-cost threshold, compare with 0.5."""
    p = Promoted(spark, folder, config)
    point = p.operating_point()
    cols = ["evaluation", "threshold", "pr_auc", "roc_auc", "precision", "recall", "tp", "fp", "fn", "tn",
            "estimated_business_cost"]
    schema = ("evaluation string, threshold double, pr_auc double, roc_auc double, precision double, recall double, "
              "tp long, fp long, fn long, tn long, estimated_business_cost double")
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in point["records"]], schema)


def score_production_batches(spark: SparkSession, folder: str, config: JobConfig = DEFAULT, *,
                             out_dir: str | None = None) -> DataFrame:
    """Validate each production batch, score the valid ones at the operating threshold, store by batch."""
    p = Promoted(spark, folder, config)
    point = p.operating_point()
    t = float(point["threshold"])
    # Positions are ranked within the production batches only; the rest of the history is not shuffled.
    prod = ordering.position_within(p.c.sliced.filter(F.col(BATCH).isin(config.batches)), BATCH)
    checks = quality_ops.grouped_contract_report(prod.drop(POSITION), BATCH, contract=quality_ops.LABELED)
    passing = checks.filter((F.col("check") == "all") & F.col("passed")).select(BATCH)
    prints = prod.drop(POSITION).groupBy(BATCH).agg(*lineage_ops.fingerprint_aggs(prod.drop(POSITION, BATCH))).select(
        BATCH, lineage_ops.digest_from_aggs(lineage_ops.schema_text(prod.drop(POSITION, BATCH))).alias("batch_data_fingerprint"))
    valid = prod.join(F.broadcast(passing), BATCH, "left_semi")
    scored = p.bundle.score(valid).join(F.broadcast(prints), BATCH)
    out = scored.select(
        BATCH, POSITION, KEY, TIME, AMOUNT, "proba",
        F.when(F.col("proba") >= F.lit(t), 1).otherwise(0).alias("pred"),
        F.lit(t).alias("operating_threshold"), F.lit(p.model_id).alias("promoted_model_id"),
        "batch_data_fingerprint", F.col(LABEL).cast("int").alias(LABEL),
    )
    out_dir = out_dir or run_folder(spark, "score_production_batches")
    out.write.mode("overwrite").partitionBy(BATCH).parquet(os.path.join(out_dir, "predictions"))
    stored = spark.read.parquet(os.path.join(out_dir, "predictions"))
    stored.groupBy(BATCH).agg(F.count(F.lit(1)).alias("n_rows"), F.sum("pred").cast("long").alias("n_flagged")).write.mode(
        "overwrite").parquet(os.path.join(out_dir, "flagged_counts"))
    return stored.select(*out.columns)


def model_bundle(spark: SparkSession, folder: str, config: JobConfig = DEFAULT, *, out_dir: str | None = None) -> DataFrame:
    """Save the promoted bundle, reload it, and score calibration with both: identical results."""
    p = Promoted(spark, folder, config)
    p.bundle.operating_point = p.operating_point()
    out_dir = out_dir or run_folder(spark, "model_bundle")
    model_ops.save_bundle(spark, p.bundle, out_dir)
    loaded = model_ops.load_bundle(spark, out_dir)
    before = p.bundle.score(p.calibration).select(KEY, F.col("proba").alias("proba_before"))
    after = loaded.score(p.calibration).select(KEY, F.col("proba").alias("proba_after"))
    return before.join(after, KEY).select(
        KEY, "proba_before", "proba_after",
        F.lit(float(p.bundle.operating_point["threshold"])).alias("threshold_before"),
        F.lit(float(loaded.operating_point["threshold"])).alias("threshold_after"),
    )
