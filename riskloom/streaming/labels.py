"""Fraud labels as a stream: each file's review decision is revised when labels of its rows land.

Of every row only the first and the last label matter, and both can be merged
in any order. A micro-batch therefore stores the first and last label that it
brings for each key under its own id, replacing them on a replay, and decides
anew on the files of those keys. Where keys rise with arrival, the key range
of a micro-batch or file keeps a read to few of the stored rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.columns import count_if
from riskloom.operators import decisions as decision_ops
from riskloom.operators import metrics as metric_ops
from riskloom.schema import BATCH, KEY, LABEL, DecisionLimits
from riskloom.sources import sinks
from riskloom.sources.tables import path_exists

LABELED = "labeled_at"
MICRO_BATCH = "_micro_batch"
DECISION_COLUMNS = ["batch", "label_status", "first_status", "status", "reason_codes", "pct_drifted_features",
                    "baseline_pr_auc", "pr_auc", "recall", "n_revised", "labels_complete_at"]
_STORED = f"{KEY} long, first struct<{LABELED}:timestamp,{LABEL}:int>, last struct<{LABELED}:timestamp,{LABEL}:int>"


def first_and_last(labels: DataFrame) -> DataFrame:
    """(key, first, last): time and value of each key's earliest and latest label; open cases have none."""
    label = F.struct(F.col(LABELED), F.col(LABEL).cast("int").alias(LABEL))
    return labels.filter(F.col(LABEL).isNotNull()).groupBy(KEY).agg(F.min(label).alias("first"), F.max(label).alias("last"))


def settled_decisions(rows: DataFrame, labels: DataFrame, files: DataFrame, threshold: float,
                      limits: DecisionLimits = DecisionLimits(), n_rows: int | None = None) -> DataFrame:
    """One decision per row of ``files`` (batch, pct_drifted_features, baseline_pr_auc).

    ``rows`` are the files' counted rows (key, batch, proba), ``labels`` come from :func:`first_and_last`. Until all rows
    of a file have a label it is judged by drift alone. A file with labels but no usable baseline gets
    the status 'error' and no codes.
    """
    held = rows.join(labels, KEY, "left").withColumn(LABEL, F.col("last")[LABEL])
    known = held.groupBy(BATCH).agg(
        (F.count("last") == F.count("*")).alias("complete"), F.max(F.col("first")[LABELED]).alias("labels_complete_at"),
        count_if(F.col("first")[LABEL] != F.col("last")[LABEL]).alias("n_revised"))
    scored = held.filter(F.col("proba").isNotNull() & F.col(LABEL).isNotNull())
    measured = metric_ops.classification_metrics(scored, [BATCH], threshold, n_rows=n_rows).select(BATCH, "pr_auc", "recall")
    complete = F.coalesce("complete", F.lit(False))
    usable = F.nullif("baseline_pr_auc", F.lit(0.0))
    judged = (files.join(known, BATCH, "left").join(measured, BATCH, "left")
              .withColumns({c: F.when(complete, F.col(c)) for c in ("pr_auc", "recall", "labels_complete_at")})
              .withColumn("label_status", F.lit("pending"))
              .withColumn("first_status", decision_ops.status_of(decision_ops.reason_codes(usable, limits)))
              .withColumn("label_status", F.when(complete, "available").otherwise("pending"))
              .withColumn("reason_codes", decision_ops.reason_codes(usable, limits)))
    error = complete & usable.isNull()
    return judged.withColumns({
        "status": F.when(error, "error").otherwise(decision_ops.status_of(F.col("reason_codes"))),
        "reason_codes": F.when(error, F.array().cast("array<string>")).otherwise(F.col("reason_codes")),
        "n_revised": F.coalesce("n_revised", F.lit(0).cast("long"))}).select(*DECISION_COLUMNS)


class LabelledFiles:
    """Stored rows, labels and decisions of arrival files, and the stream that revises the decisions."""

    def __init__(self, spark: SparkSession, root: str, threshold: float, limits: DecisionLimits = DecisionLimits()):
        self.spark, self.threshold, self.limits = spark, threshold, limits
        self.rows, self.files, self.labels, self.decisions, self.checkpoint = (
            os.path.join(root, name) for name in ("rows", "files", "labels", "decisions", "checkpoint"))

    def start(self, rows: DataFrame, files: DataFrame) -> None:
        """Store the files' present rows, and decide on all files by the labels known so far."""
        sinks.write_batches(rows, self.rows)
        files.write.mode("overwrite").parquet(self.files)
        self.decide(None)

    def decide(self, names: list[str] | None) -> None:
        """Replace the decisions of the named files, or of all."""
        rows, files = self.spark.read.parquet(self.rows), self.spark.read.parquet(self.files)
        if names is not None:
            rows, files = rows.filter(F.col(BATCH).isin(names)), files.filter(F.col(BATCH).isin(names))
        n_rows, low, high = rows.agg(F.count("*"), F.min(KEY), F.max(KEY)).first()
        stored = self.spark.createDataFrame([], _STORED)
        if n_rows and path_exists(self.spark, self.labels):
            stored = self.spark.read.schema(_STORED).parquet(self.labels).filter(F.col(KEY).between(low, high))
        labels = stored.groupBy(KEY).agg(F.min("first").alias("first"), F.max("last").alias("last"))
        sinks.write_batches(settled_decisions(rows, labels, files, self.threshold, self.limits, n_rows), self.decisions)

    def take(self, labels: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch of labels; a replay of the same id changes nothing."""
        found = first_and_last(labels).withColumn(MICRO_BATCH, F.lit(int(batch_id)))
        sinks.write_batches(found, self.labels, MICRO_BATCH)
        stored = self.spark.read.schema(f"{_STORED}, {MICRO_BATCH} int").parquet(self.labels).filter(F.col(MICRO_BATCH) == int(batch_id))
        low, high = stored.agg(F.min(KEY), F.max(KEY)).first()
        if low is None:
            return
        near = self.spark.read.parquet(self.rows).filter(F.col(KEY).between(low, high))
        self.decide([r[0] for r in near.join(stored, KEY, "left_semi").select(BATCH).distinct().collect()])

    def follow(self, stream: DataFrame) -> StreamingQuery:
        """Start reading labels from where the last run stopped, until the available ones are handled."""
        return (stream.writeStream.foreachBatch(self.take).option("checkpointLocation", self.checkpoint)
                .trigger(availableNow=True).start())
