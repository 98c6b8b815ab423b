"""What every job shares: the sliced history, job settings and an output folder."""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.ordering import split_table
from riskloom.schema import Costs, DecisionLimits, DriftParams, SplitParams, production_names
from riskloom.sources.tables import read_table


@dataclass(frozen=True)
class ServingConfig:
    """The model identity and threshold the serving log is expected to carry."""

    model_id: str = "card_risk:v7"
    threshold: float = 0.93


@dataclass(frozen=True)
class JobConfig:
    split: SplitParams = field(default_factory=SplitParams)
    costs: Costs = field(default_factory=Costs)
    drift: DriftParams = field(default_factory=DriftParams)
    limits: DecisionLimits = field(default_factory=DecisionLimits)
    serving: ServingConfig = field(default_factory=ServingConfig)

    @property
    def batches(self) -> list[str]:
        return production_names(self.split.n_batches)


DEFAULT = JobConfig()


def history_slices(spark: SparkSession, folder: str, config: JobConfig = DEFAULT, *,
                   positions: bool = False, keep: list[str] | None = None) -> tuple[DataFrame, dict[str, int]]:
    """The labeled history with ``batch`` (and ``row_position`` when asked), and the size of every slice.

    ``keep`` names the slices that a job reads, so that the scan skips the others.

    Without positions the slices come from a handful of slice-start keys, so
    jobs that only filter or group by slice never shuffle the history.
    """
    return split_table(read_table(spark, folder, "card_txn"), config.split, positions=positions, keep=keep)


def output_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; jobs write their tables below it."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared output root."""
    return os.path.join(output_root(spark), "riskloom", job, uuid.uuid4().hex)
