"""Typed scans of transaction tables: canonical Parquet, headed CSV and digest-pinned reads."""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import lineage as lineage_ops
from riskloom.schema import KEY, LABEL, LABELED_COLUMNS

INTEGER_COLUMNS = {KEY: "bigint", LABEL: "int"}


def canonical_columns(df: DataFrame, columns=LABELED_COLUMNS, key_col: str = KEY) -> DataFrame:
    """Key, then the canonical columns in order: label as int, the rest as double.

    Any other column is dropped; a missing canonical column is an error.
    """
    wanted = [key_col] + list(columns)
    missing = [c for c in wanted if c not in df.columns]
    if missing:
        raise ValueError(f"missing canonical columns: {missing}")
    return df.select(*[F.col(c).cast(INTEGER_COLUMNS.get(c, "double")).alias(c) for c in wanted])


def parquet_canonical_scan(spark: SparkSession, path: str, columns=LABELED_COLUMNS) -> DataFrame:
    """Read a labeled Parquet table in canonical column order and types."""
    return canonical_columns(spark.read.parquet(path), columns)


def _headers(spark: SparkSession, path: str) -> DataFrame:
    """(file, header): the first line of every file below ``path``."""
    lines = spark.read.text(path).select(
        F.monotonically_increasing_id().alias("place"), "value", F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"))
    first = F.min(F.struct("place", "value"))
    return lines.filter("start = 0").groupBy("file").agg(first["value"].alias("header"))


def csv_scan(spark: SparkSession, path: str, columns=None) -> DataFrame:
    """Read headed CSV files, binding columns by header name and typing them by name.

    Values are read as text and converted with ``try_cast`` (key and label to
    integers, everything else to double), so a value that does not parse
    becomes null instead of failing the scan, and no row is lost. Files may
    order their columns differently, but a file that lacks one is an error.
    """
    names = list(columns) if columns is not None else [KEY] + [c for c in LABELED_COLUMNS]
    files = _headers(spark, path)
    layouts = [r[0] for r in files.select("header").distinct().collect()]
    out = None
    for header in layouts or [",".join(names)]:
        held = next(csv.reader([header]))
        if missing := [c for c in names if c not in held]:
            raise ValueError(f"a CSV file lacks the columns {missing}; its header is {header[:500]}")
        # A reader binds columns by place, so each layout is read by itself.
        places = [f"c{i}" for i in range(len(held))]
        raw = spark.read.option("header", True).schema(", ".join(f"{p} string" for p in places)).csv(path)
        if len(layouts) > 1:
            own = files.filter(F.col("header") == header).select("file")
            raw = raw.withColumn("file", F.col("_metadata.file_path")).join(own, "file", "left_semi")
        typed = raw.select(*[F.col(places[held.index(c)]).try_cast(INTEGER_COLUMNS.get(c, "double")).alias(c) for c in names])
        out = typed if out is None else out.unionByName(typed)
    return out


class PinnedScan:
    """A table's present files, and proof that whoever reads them gets the rows they hold now.

    The content digest is taken once ahead. ``rows`` computes it again while the
    caller's own job scans it, so a change during that job shows. The first job must
    read all rows; one that stops early counts as a change.
    """

    def __init__(self, spark: SparkSession, path: str):
        files = spark.read.parquet(path).inputFiles()
        before = lineage_ops.table_fingerprint(spark.read.parquet(*files)).first()
        self.digest, self.row_count = before["digest"], int(before["row_count"])
        table = spark.read.parquet(*files)
        self._schema, self._seen = lineage_ops.schema_text(table), Observation()
        self.rows = table.observe(self._seen, *lineage_ops.fingerprint_aggs(table))

    def status(self, expected_digest: str | None = None) -> str:
        """After a job has read ``rows``: 'changed', 'mismatch' with an expected digest, or 'ok'."""
        if lineage_ops.digest_of(self._schema, self._seen.get) != self.digest:
            return "changed"
        if expected_digest is not None and expected_digest.strip().lower() != self.digest:
            return "mismatch"
        return "ok"


def verified_scan(spark: SparkSession, path: str, expected_digest: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Read a whole table through a :class:`PinnedScan`.

    Returns (table, one-row status table: digest, row_count, status). Case and
    surrounding blanks of an expected digest are ignored.
    """
    pinned = PinnedScan(spark, path)
    pinned.rows.write.format("noop").mode("overwrite").save()
    result = spark.createDataFrame([(pinned.digest, pinned.row_count, pinned.status(expected_digest))],
                                   "digest string, row_count long, status string")
    return pinned.rows, result
