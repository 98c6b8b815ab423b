"""The labeled history, grown by arrival files whose fraud labels have settled."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.lineage import dataset_provenance, digest_from_aggs, fingerprint_aggs, schema_text
from riskloom.operators.quality import contract_report, require_valid
from riskloom.plans.arrival_jobs import file_rows, latest_labels
from riskloom.plans.context import DEFAULT, JobConfig, run_folder
from riskloom.schema import BATCH, KEY, LABEL, LABELED_COLUMNS
from riskloom.sources.tables import path_exists, read_table

# Partition of the stored history: the original table, or one arrival file.
PART = "part"
ORIGINAL = "original"
# Which run wrote each part of a version.
MANIFEST = f"version int, {PART} string, digest string, run string"


def settled_rows(arrivals: DataFrame, labels: DataFrame, history: DataFrame) -> DataFrame:
    """The labeled rows of every file that has a label for each of its rows, with ``part``; without keys of ``history``."""
    rows = file_rows(arrivals).join(latest_labels(labels), KEY, "left")
    complete = rows.groupBy(BATCH).agg(F.count("*").alias("n"), F.count(LABEL).alias("known")).filter("known = n").select(BATCH)
    return (rows.join(complete, BATCH, "left_semi").join(history.select(KEY), KEY, "left_anti")
            .select(*history.columns, F.concat(F.lit("file-"), BATCH).alias(PART)))


def part_digests(rows: DataFrame, columns: list[str]) -> DataFrame:
    """(part, digest): the content digest of each part's rows."""
    content = rows.select(*columns)
    return rows.groupBy(PART).agg(*fingerprint_aggs(content)).select(PART, digest_from_aggs(schema_text(content)).alias("digest"))


def extend_labeled_history(spark: SparkSession, folder: str, config: JobConfig = DEFAULT, *,
                           out_root: str | None = None) -> DataFrame:
    """The labeled history with the arrival files whose labels are complete, in the history's own columns.

    It is stored below ``out_root`` in one part per file. A later run with the same root writes only parts whose rows
    or labels have changed, and records rows, frauds, rate and digest of each new version. Added rows that break the
    labeled contract fail the job before anything stored changes. Where a key is in the original table already, that
    row stays.
    """
    root, staged_path = out_root or run_folder(spark, "extend_labeled_history"), run_folder(spark, "settled")
    stored, manifest_path = os.path.join(root, "history"), os.path.join(root, "manifest")
    original = read_table(spark, folder, "card_txn").select(KEY, *LABELED_COLUMNS)
    settled_rows(read_table(spark, folder, "txn_arrivals"), read_table(spark, folder, "arrival_labels"), original).write.parquet(staged_path)
    added = spark.read.parquet(staged_path)
    require_valid(contract_report(added.drop(PART), "added rows"))

    version, known = 0, {}
    if path_exists(spark, manifest_path):
        versions = spark.read.schema(MANIFEST).parquet(manifest_path)
        version = versions.agg(F.max("version")).first()[0] or 0
        known = {r[PART]: (r["digest"], r["run"]) for r in versions.filter(F.col("version") == version).collect()}
    parts, run = original.withColumn(PART, F.lit(ORIGINAL)).unionByName(added), uuid.uuid4().hex
    current = {r[PART]: known[r[PART]] if known.get(r[PART], ("",))[0] == r["digest"] else (r["digest"], run)
               for r in part_digests(parts, original.columns).collect()}
    # Every run writes to a folder of its own, so a failed one leaves the last version whole.
    changed = [part for part, (_, written_by) in current.items() if written_by == run]
    if changed:
        parts.filter(F.col(PART).isin(changed)).write.partitionBy(PART).parquet(os.path.join(stored, f"run={run}"))
    if not current:
        return original
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in original.schema)
    manifest = spark.createDataFrame([(version + 1, part, *x) for part, x in current.items()], MANIFEST)
    history = (spark.read.schema(f"{columns}, run string, {PART} string").parquet(stored)
               .join(F.broadcast(manifest.select("run", PART)), ["run", PART], "left_semi").select(*original.columns))
    if current != known:
        dataset_provenance(history).withColumn("version", F.lit(version + 1)).write.mode("append").parquet(
            os.path.join(root, "provenance"))
        manifest.write.mode("append").parquet(manifest_path)
    return history
