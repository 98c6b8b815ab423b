"""Turning scores into probabilities with an isotonic map.

The map is the non-decreasing function of the score that comes closest to the
labels. It is found by pooling: neighbouring scores whose positive rates fall
are merged until no rate falls. The order of merging doesn't change the
result, so scores are pooled inside range buckets first, then the pooled
blocks of sixteen buckets at a time, until one bucket is left. Rates are
compared as fractions of whole numbers, so the result is exact.

A map of many blocks is split into pieces, and a row meets only the piece that
covers its score.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import count_if
from riskloom.functions.search import count_at_most
from riskloom.operators.prefix import DEFAULT_ROWS_PER_BUCKET, range_buckets
from riskloom.schema import LABEL

# Buckets that are merged at a time, and blocks of the map that one row's lookup holds.
MERGED_BUCKETS = 16
PIECE_BLOCKS = 1000
_BLOCK = "low double, high double, positives long, n long"
MAP_SCHEMA = "piece long, low double, high double, value double, next_low double, next_value double"


def _pooled(table: pa.Table) -> list[list]:
    """Blocks of (low, high, positives, n) by score, merged until the positive rate rises from block to block."""
    blocks: list[list] = []
    for low, high, positives, n in zip(*[table.sort_by("low")[c].to_pylist() for c in ("low", "high", "positives", "n")], strict=True):
        while blocks and blocks[-1][2] * n >= positives * blocks[-1][3]:
            before = blocks.pop()
            low, positives, n = before[0], positives + before[2], n + before[3]
        blocks.append([low, high, positives, n])
    return blocks


def _pool_bucket(table: pa.Table) -> pa.Table:
    low, high, positives, n = zip(*_pooled(table), strict=True)
    return pa.table({"bucket": [table["bucket"][0].as_py()] * len(low), "low": low, "high": high, "positives": positives, "n": n})


def isotonic_map(scored: DataFrame, *, score_col: str = "proba", label_col: str = LABEL,
                 rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, piece_blocks: int = PIECE_BLOCKS) -> DataFrame:
    """The map as blocks of equal value, each with the next block's start and value (null for the last).

    ``scored`` has finite scores and 0/1 labels; each row counts once. Fails without any row.
    """
    blocks = scored.groupBy(F.col(score_col).alias("low")).agg(
        count_if(F.col(label_col) == 1).alias("positives"), F.count(F.lit(1)).alias("n")).withColumn("high", F.col("low"))
    blocks, buckets = range_buckets(blocks, "low", rows_per_bucket=rows_per_bucket)
    while buckets > 1:
        blocks = blocks.groupBy("bucket").applyInArrow(_pool_bucket, f"bucket long, {_BLOCK}").withColumn(
            "bucket", F.floor(F.col("bucket") / MERGED_BUCKETS))
        buckets = (buckets - 1) // MERGED_BUCKETS + 1

    def finish(table: pa.Table) -> pa.Table:
        pooled = _pooled(table)
        low, high, positives, n = zip(*pooled, strict=True)
        value = [p / k for p, k in zip(positives, n, strict=True)]
        return pa.table({"piece": [i // piece_blocks for i in range(len(low))], "low": low, "high": high, "value": value,
                         "next_low": pa.array([*low[1:], None], pa.float64()),
                         "next_value": pa.array([*value[1:], None], pa.float64())})

    return blocks.groupBy("bucket").applyInArrow(finish, MAP_SCHEMA)


def apply_map(rows: DataFrame, isotonic: DataFrame, *, score_col: str = "proba", out_col: str = "calibrated_proba") -> DataFrame:
    """Add the map's value at every row's score: straight lines between blocks, level beyond both ends.

    ``isotonic`` is a stored :func:`isotonic_map`.
    """
    starts = [r[0] for r in isotonic.groupBy("piece").agg(F.min("low").alias("low")).orderBy("piece").select("low").collect()]
    if not starts:
        raise ValueError("the map is empty: there was no scored row to fit it on")
    pieces = isotonic.groupBy("piece").agg(F.array_sort(F.collect_list(
        F.struct("low", "high", "value", "next_low", "next_value"))).alias("_blocks"))
    score = F.col(score_col)
    piece = F.greatest(count_at_most(F.array(*[F.lit(x) for x in starts]), score, len(starts)), F.lit(1)) - 1
    lows = F.transform("_blocks", lambda b: b["low"])
    block = F.element_at("_blocks", F.greatest(count_at_most(lows, score, PIECE_BLOCKS), F.lit(1)).cast("int"))
    b = F.col("_block")
    between = b["value"] + (b["next_value"] - b["value"]) * ((score - b["high"]) / (b["next_low"] - b["high"]))
    return (rows.withColumn("piece", piece.cast("long")).join(pieces, "piece").withColumn("_block", block)
            .withColumn(out_col, F.when((score <= b["high"]) | b["next_low"].isNull(), b["value"]).otherwise(between))
            .drop("piece", "_blocks", "_block"))
