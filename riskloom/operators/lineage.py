"""Content fingerprints, provenance records and identity checks of tables.

A fingerprint identifies a dataset by its schema and the multiset of its
rows, whatever the file layout, row order or partitioning: every row is
hashed with SHA-256 over a canonical text (explicit null markers, exact
doubles, timestamps in microseconds), the four 64-bit limbs of the row
hashes are summed as exact decimals, and the sums, the row count and the
schema are hashed once more. Summing is order-free and counts copies.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.columns import count_if
from riskloom.schema import LABEL

_LIMBS = 4


def schema_text(df: DataFrame) -> str:
    """Names and types of the columns, in order."""
    return ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields)


def _canonical(df: DataFrame) -> Column:
    parts = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.unix_micros(c.cast("timestamp"))
        parts.append(c.alias(f.name))
    return F.to_json(F.struct(*parts), {"ignoreNullFields": "false"})


def fingerprint_aggs(df: DataFrame) -> list[Column]:
    """Aggregates whose result identifies the rows of ``df`` (see :func:`digest_from_aggs`)."""
    h = F.sha2(_canonical(df), 256)
    limbs = [F.conv(F.substring(h, 1 + 16 * i, 16), 16, 10).cast("decimal(28,0)") for i in range(_LIMBS)]
    return [F.count(F.lit(1)).alias("row_count")] + [
        F.coalesce(F.sum(x), F.lit(0).cast("decimal(38,0)")).cast("decimal(38,0)").alias(f"_limb{i}")
        for i, x in enumerate(limbs)
    ]


def digest_from_aggs(schema: str) -> Column:
    """64 lower-case hex characters from the schema, the row count and the limb sums."""
    return F.sha2(
        F.concat_ws("|", F.lit(schema), F.col("row_count").cast("string"),
                    *[F.col(f"_limb{i}").cast("string") for i in range(_LIMBS)]),
        256,
    )


def digest_of(schema: str, totals: dict) -> str:
    """:func:`digest_from_aggs` for collected aggregates."""
    parts = [schema, totals["row_count"], *[int(totals[f"_limb{i}"]) for i in range(_LIMBS)]]
    return hashlib.sha256("|".join(map(str, parts)).encode()).hexdigest()


def table_fingerprint(df: DataFrame) -> DataFrame:
    """One row: row_count and digest of the table's schema and multiset of rows."""
    agg = df.agg(*fingerprint_aggs(df))
    return agg.select("row_count", digest_from_aggs(schema_text(df)).alias("digest"))


def dataset_provenance(df: DataFrame, source: str = "unknown", label_col: str = LABEL) -> DataFrame:
    """One row: source, rows, positives, positive rate (6 places) and fingerprint, in one pass.

    Positives and rate are null when the table has no label column; the
    rate is 0.0 for an empty table.
    """
    has_label = label_col in df.columns
    aggs = fingerprint_aggs(df)
    if has_label:
        aggs.append(count_if(F.col(label_col) == 1).alias("fraud"))
    agg = df.agg(*aggs)
    fraud = F.col("fraud") if has_label else F.lit(None).cast("long")
    rate = (
        F.when(F.col("row_count") == 0, F.lit(0.0)).otherwise(F.round(F.col("fraud") / F.col("row_count"), 6))
        if has_label else F.lit(None).cast("double")
    )
    return agg.select(
        F.lit(source).alias("source"),
        F.col("row_count").alias("rows"),
        fraud.alias("fraud"),
        rate.alias("fraud_rate"),
        digest_from_aggs(schema_text(df)).alias("fingerprint"),
    )


def dataset_identity(provenance: DataFrame, expected: dict | None = None) -> DataFrame:
    """Compare a provenance row with expected source, rows, fraud and fingerprint.

    Missing expectations default to the provenance's own values. One row per
    field in that order: expected and actual as text, matches (fingerprint
    compared case-insensitively), and identical = all four match.
    """
    expected = dict(expected or {})
    fields = ["source", "rows", "fraud", "fingerprint"]

    def text(c):
        return F.col(c).cast("string")

    rows = []
    for i, f in enumerate(fields):
        actual = text(f)
        exp = F.lit(str(expected[f])) if f in expected and expected[f] is not None else actual
        if f == "fingerprint":
            match = F.lower(F.trim(exp)) == F.lower(F.trim(actual))
        else:
            match = exp == actual
        rows.append(F.struct(F.lit(i).alias("_i"), F.lit(f).alias("field"), exp.alias("expected"),
                             actual.alias("actual"), F.coalesce(match, exp.isNull() & actual.isNull()).alias("matches")))
    out = provenance.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return out.select(
        "field", "expected", "actual", "matches",
        F.min("matches").over(_whole()).alias("identical"), "_i",
    ).orderBy("_i").drop("_i")


def _whole():
    from pyspark.sql import Window

    return Window.partitionBy(F.lit(0))
