"""Lineage jobs: content fingerprints, provenance records and identity checks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import lineage as lineage_ops
from riskloom.plans.context import DEFAULT, JobConfig, run_folder
from riskloom.sources.tables import read_table


def table_fingerprint(spark: SparkSession, folder: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Content digest and row count of the transaction, arrival and serving-log tables."""
    out = None
    for name in ("card_txn", "txn_arrivals", "score_log"):
        fp = lineage_ops.table_fingerprint(read_table(spark, folder, name)).select(
            F.lit(name).alias("table"), "row_count", "digest")
        out = fp if out is None else out.unionByName(fp)
    return out


def dataset_provenance(spark: SparkSession, folder: str, config: JobConfig = DEFAULT, *, source: str = "unknown",
                       out_dir: str | None = None) -> DataFrame:
    """Source, rows, positives, positive rate and digest of each transaction table; written as a table."""
    out = None
    for name in ("card_txn", "txn_arrivals"):
        p = lineage_ops.dataset_provenance(read_table(spark, folder, name), source).select(F.lit(name).alias("table"), "*")
        out = p if out is None else out.unionByName(p)
    out_dir = out_dir or run_folder(spark, "dataset_provenance")
    out.write.mode("overwrite").parquet(os.path.join(out_dir, "provenance"))
    return spark.read.parquet(os.path.join(out_dir, "provenance"))


def dataset_identity(spark: SparkSession, folder: str, config: JobConfig = DEFAULT, *,
                     expected: dict | None = None, strict: bool = False) -> DataFrame:
    """Prove the labeled history is the expected dataset (source, rows, positives, digest).

    With ``strict`` the job fails unless all four are as expected.
    """
    prov = lineage_ops.dataset_provenance(read_table(spark, folder, "card_txn"))
    identity = lineage_ops.dataset_identity(prov, expected)
    if strict and (wrong := [r["field"] for r in identity.filter("not matches").collect()]):
        raise ValueError(f"not the expected dataset: {', '.join(wrong)} differ")
    return identity
