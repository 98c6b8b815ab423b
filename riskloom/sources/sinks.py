"""Writers: slices partitioned by batch, and strict JSON reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.columns import count_if, is_finite
from riskloom.schema import BATCH

JSON_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_batches(df: DataFrame, path: str, batch_col: str = BATCH, fmt: str = "parquet") -> None:
    """Write rows partitioned by batch; only the batches present in ``df`` are replaced."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(batch_col).format(fmt).save(path))


def non_finite_count(df: DataFrame) -> int:
    """Rows holding a NaN or infinite float."""
    floats = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    if not floats:
        return 0
    bad = F.lit(False)
    for c in floats:
        bad = bad | (F.col(c).isNotNull() & ~is_finite(F.col(c)))
    return int(df.agg(count_if(bad)).first()[0])


def write_strict_json(df: DataFrame, path: str) -> None:
    """Write one JSON object per row, keys sorted, nulls kept as null.

    NaN and infinity have no JSON form: the write fails before anything is
    published when a row holds one. Timestamps keep microseconds.
    """
    bad = non_finite_count(df)
    if bad:
        raise ValueError(f"{bad} rows hold NaN or infinite values; JSON reports must be finite")
    ordered = df.select(*sorted(df.columns))
    (ordered.write.mode("overwrite").option("ignoreNullFields", "false")
     .option("timestampFormat", JSON_TIMESTAMP).json(path))


def read_strict_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read strict JSON reports back under a fixed schema (column order of ``schema``)."""
    df = spark.read.schema(schema).option("timestampFormat", JSON_TIMESTAMP).option("mode", "FAILFAST").json(path)
    return df.select(*schema.fieldNames())
