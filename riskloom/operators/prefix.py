"""Exact running totals along an ordered key, spread over balanced range buckets.

A window ordered over a whole table (or over one large group) runs in a single
task. Instead the key range of each group is cut into buckets at boundaries
taken from a bounded random sample; each bucket is totalled, the bucket totals
are turned into offsets on a table of at most a few thousand rows, and the
running total inside a bucket is a window over that bucket only. The result is
exact whatever the boundaries are; the sample only balances the work.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.search import count_at_most

# Rows of one bucket; a bucket is one task of the final window.
DEFAULT_ROWS_PER_BUCKET = 2_000_000
# Sampled keys per bucket boundary.
OVERSAMPLE = 16

# About how many buckets one pass of :func:`selected_totals` sums.
SELECT_BUCKETS = 32_768

_BUCKET = "_rt_bucket"
_KEY = "_rt_key"
_PART = "_rt_part"


def _bucket_of(d: DataFrame, group_cols: list[str], n_rows: int, n_buckets: int, seed: int) -> Column:
    """The number of the range bucket that a row's (group, key) falls in.

    The boundaries come from a seeded sample of about OVERSAMPLE keys per
    bucket. They are collected once and stand in the plan as one constant, so
    every use sees the same buckets, no row carries them, and finding a row's
    bucket takes logarithmic time. A key's fields stand side by side with the
    group's, since comparing nested structs takes many times as long.
    """
    key_type = d.schema[_KEY].dataType
    key = [F.col(_KEY)[name] for name in key_type.names] if isinstance(key_type, T.StructType) else [F.col(_KEY)]
    place = F.struct(*[c.alias(f"_{i}") for i, c in enumerate([*map(F.col, group_cols), *key])])
    fraction = min(1.0, n_buckets * OVERSAMPLE / max(n_rows, 1))
    sample = d.sample(withReplacement=False, fraction=fraction, seed=seed).select(place.alias("s"))
    picked = sample.agg(F.array_sort(F.collect_list("s")).alias("s")).select(
        F.array_distinct(F.filter("s", lambda x, i: (i % OVERSAMPLE) == (OVERSAMPLE - 1))).alias("bounds"))
    size, text = picked.select(F.size("bounds"), F.to_json("bounds")).first()
    bounds = F.from_json(F.lit(text), T.ArrayType(sample.schema["s"].dataType))
    return count_at_most(bounds, place, size)


def range_buckets(df: DataFrame, order_col: str, *, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                  seed: int = 7) -> tuple[DataFrame, int]:
    """Add ``bucket``, a number that never falls as the key rises, and return how many buckets there may be."""
    n_rows = df.count()
    n_buckets = max(1, math.ceil(n_rows / rows_per_bucket))
    if n_buckets == 1:
        return df.withColumn("bucket", F.lit(0).cast("long")), 1
    keyed = df.withColumn(_KEY, F.struct(order_col))
    return keyed.withColumn("bucket", _bucket_of(keyed, [], n_rows, n_buckets, seed).cast("long")).drop(_KEY), n_buckets + 1


def running_totals(
    df: DataFrame,
    group_cols,
    order_col,
    value_cols,
    *,
    n_rows: int | None = None,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    seed: int = 7,
) -> DataFrame:
    """Add ``<v>_cum`` and ``<v>_total`` for every value column ``v``.

    ``<v>_cum`` is the sum of ``v`` over the rows of the same group whose key
    is <= this row's key (rows with equal keys share one total);
    ``<v>_total`` is the group's sum. ``order_col`` is a column name or any
    orderable expression, structs included (for composite keys).
    """
    group_cols = list(group_cols)
    value_cols = list(value_cols)
    key_expr = F.col(order_col) if isinstance(order_col, str) else order_col
    assert isinstance(key_expr, Column)
    d = df.withColumn(_KEY, key_expr)
    if n_rows is None:
        n_rows = d.count()
    n_buckets = max(1, math.ceil(n_rows / max(rows_per_bucket, 1)))

    if n_buckets == 1:
        # The whole input fits one bucket: a plain window per group.
        w_group = Window.partitionBy(*group_cols)
        w_run = w_group.orderBy(_KEY).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        out = d
        for v in value_cols:
            out = out.withColumn(f"{v}_cum", F.sum(v).over(w_run)).withColumn(f"{v}_total", F.sum(v).over(w_group))
        return out.drop(_KEY)

    bucketed = d.withColumn(_BUCKET, _bucket_of(d, group_cols, n_rows, n_buckets, seed))

    # Offsets: totals of all earlier buckets of the group (a small table).
    totals = bucketed.groupBy(*group_cols, _BUCKET).agg(*[F.sum(v).alias(v) for v in value_cols])
    w_prev = Window.partitionBy(*group_cols).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*group_cols)
    offsets = totals.select(
        *group_cols,
        _BUCKET,
        *[F.coalesce(F.sum(v).over(w_prev), F.lit(0)).alias(f"_rt_off_{v}") for v in value_cols],
        *[F.sum(v).over(w_all).alias(f"{v}_total") for v in value_cols],
    )
    out = bucketed.join(F.broadcast(offsets), on=group_cols + [_BUCKET], how="inner")
    # One bucket per task. By hash, several would meet in one, the more of them the larger the table is.
    out = out.repartitionById(n_buckets + 1, F.col(_BUCKET))
    w_run = (
        Window.partitionBy(*group_cols, _BUCKET)
        .orderBy(_KEY)
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    for v in value_cols:
        out = out.withColumn(f"{v}_cum", F.sum(v).over(w_run) + F.col(f"_rt_off_{v}"))
    return out.drop(_KEY, _BUCKET, *[f"_rt_off_{v}" for v in value_cols])


def selected_totals(df: DataFrame, group_cols, order_col: str, value_cols, pick: Callable[[DataFrame], DataFrame], *,
                    n_rows: int | None = None,
                    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> tuple[DataFrame, DataFrame | None]:
    """:func:`running_totals` per distinct number, for those ranges of numbers that a question needs.

    Each group's range is cut into buckets of equal width, and rows are summed
    per bucket without a shuffle of the rows. ``pick`` gets one row per bucket
    with ``<v>``, ``<v>_cum`` (the running total at the bucket's end) and
    ``<v>_total``, and keeps the buckets to look into. Those are cut again
    until few rows are left or cutting no longer helps, as when one number
    holds most rows; only the rest is shuffled and ordered. Groups are few,
    since all bucket sums pass through the driver.

    Returns the picked numbers with their totals, and the totals at all bucket
    ends (None for a table that fits one bucket, whose numbers all return).
    """
    group_cols, value_cols = list(group_cols), list(value_cols)
    spark = df.sparkSession
    rows = df.select(*group_cols, F.col(order_col).alias(_KEY), *value_cols, F.lit(0).alias(_PART))
    n_rows = rows.count() if n_rows is None else n_rows
    if n_rows <= rows_per_bucket:
        counts = rows.groupBy(*group_cols, F.col(_KEY).alias(order_col)).agg(*[F.sum(v).alias(v) for v in value_cols])
        return running_totals(counts, group_cols, order_col, value_cols, n_rows=n_rows, rows_per_bucket=rows_per_bucket), None

    finite = F.when(F.abs(_KEY) < F.lit(float("inf")), F.col(_KEY))
    summed = [F.count(F.lit(1)).alias("_rt_rows"), F.min(finite).alias("_rt_low"), F.max(finite).alias("_rt_high"),
              *[F.sum(v).cast("long").alias(v) for v in value_cols]]
    totals = [f"{v}_{kind}" for v in value_cols for kind in ("cum", "total")]

    def local(table):
        return spark.createDataFrame(table.collect(), table.schema).coalesce(1)

    parts = local(rows.groupBy(*group_cols, _PART).agg(*summed)).select(
        *group_cols, _PART, "_rt_rows", "_rt_low", "_rt_high", *[F.col(v).alias(f"{v}_total") for v in value_cols],
        *[F.lit(0).cast("long").alias(f"_rt_off_{v}") for v in value_cols])
    ends, shrinking = None, True
    while n_rows > rows_per_bucket and shrinking:
        n_buckets = max(2, SELECT_BUCKETS // max(1, parts.count()))
        place = F.floor(F.try_divide(F.col(_KEY) - F.col("_rt_low"), F.col("_rt_high") - F.col("_rt_low")) * n_buckets)
        bucket = (F.when(F.col(_KEY) < F.col("_rt_low"), -1).when(F.col(_KEY) > F.col("_rt_high"), n_buckets + 1)
                  .otherwise(F.coalesce(place, F.lit(0)))).cast("int")
        ranges = parts.select(*group_cols, _PART, "_rt_low", "_rt_high")
        bucketed = rows.join(F.broadcast(ranges), [*group_cols, _PART]).withColumn(_BUCKET, bucket).drop("_rt_low", "_rt_high")
        so_far = Window.partitionBy(*group_cols, _PART).orderBy(_BUCKET)
        sums = local(bucketed.groupBy(*group_cols, _PART, _BUCKET).agg(*summed)).join(
            F.broadcast(parts.drop("_rt_rows", "_rt_low", "_rt_high")), [*group_cols, _PART])
        sums = sums.withColumns({f"{v}_cum": F.col(f"_rt_off_{v}") + F.sum(v).over(so_far) for v in value_cols})
        known = sums.select(*group_cols, *totals)
        ends = known if ends is None else ends.unionByName(known)
        opened = local(pick(sums).select(
            *group_cols, _PART, _BUCKET, "_rt_rows", "_rt_low", "_rt_high", *[f"{v}_total" for v in value_cols],
            *[(F.col(f"{v}_cum") - F.col(v)).alias(f"_rt_off_{v}") for v in value_cols],
            F.row_number().over(Window.orderBy(*group_cols, _PART, _BUCKET)).alias("_rt_next")))
        left = opened.agg(F.coalesce(F.sum("_rt_rows"), F.lit(0))).first()[0]
        shrinking, n_rows = 2 * left < n_rows, left
        rows = bucketed.join(F.broadcast(opened.select(*group_cols, _PART, _BUCKET, "_rt_next")), [*group_cols, _PART, _BUCKET]).select(
            *group_cols, _KEY, *value_cols, F.col("_rt_next").alias(_PART))
        parts = opened.drop(_PART, _BUCKET).withColumnRenamed("_rt_next", _PART)

    counts = rows.groupBy(*group_cols, _PART, F.col(_KEY).alias(order_col)).agg(*[F.sum(v).alias(v) for v in value_cols])
    cum = running_totals(counts, [*group_cols, _PART], order_col, value_cols, n_rows=n_rows, rows_per_bucket=rows_per_bucket)
    offsets = parts.drop("_rt_rows", "_rt_low", "_rt_high")
    cum = cum.drop(*[f"{v}_total" for v in value_cols]).join(F.broadcast(offsets), [*group_cols, _PART])
    cum = cum.withColumns({f"{v}_cum": F.col(f"{v}_cum") + F.col(f"_rt_off_{v}") for v in value_cols})
    return cum.drop(_PART, *[f"_rt_off_{v}" for v in value_cols]), ends


def keys_at_ranks(df: DataFrame, order_col, ranks, *, n_rows: int | None = None,
                  rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, seed: int = 7) -> list:
    """For every 0-based rank r, the smallest key whose rank is at least r (None past the last row).

    A row's rank is the number of rows with a smaller or equal key, minus one,
    as in :func:`running_totals`. Exact selection without sorting the table:
    keys are cut into range buckets at sampled boundaries, rows are counted per
    bucket (map-side combined), and only the buckets that hold a wanted rank
    are ranked, so at most len(ranks) buckets of rows are shuffled. Returns
    the keys as collected values (Rows for struct keys), in the order of
    ``ranks``. ``n_rows``, when given, must be the exact row count.
    """
    ranks = [int(r) for r in ranks]
    key_expr = F.col(order_col) if isinstance(order_col, str) else order_col
    d = df.select(key_expr.alias(_KEY))
    if n_rows is None:
        n_rows = d.count()
    n_buckets = max(1, math.ceil(n_rows / max(rows_per_bucket, 1)))
    if n_buckets == 1:
        bucketed = d.withColumn(_BUCKET, F.lit(0))
        sizes = [(0, n_rows)]
    else:
        bucketed = d.withColumn(_BUCKET, _bucket_of(d, [], n_rows, n_buckets, seed))
        # One row per non-empty bucket: at most n_buckets rows reach the driver.
        sizes = sorted((r[0], r[1]) for r in bucketed.groupBy(_BUCKET).count().collect())
    offsets, start = {}, 0
    holder = {}
    for bucket, count in sizes:
        offsets[bucket] = start
        for r in ranks:
            if start <= r < start + count:
                holder[r] = bucket
        start += count
    wanted = sorted(set(holder.values()))
    if not wanted:
        return [None] * len(ranks)
    spark = df.sparkSession
    offset_table = spark.createDataFrame([(b, offsets[b]) for b in wanted], f"{_BUCKET} int, _rt_off long")
    w = Window.partitionBy(_BUCKET).orderBy(_KEY).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (bucketed.filter(F.col(_BUCKET).isin(wanted))
              .join(F.broadcast(offset_table), on=_BUCKET, how="inner")
              .withColumn("_rt_rank", F.col("_rt_off") + F.count(F.lit(1)).over(w) - 1))
    picked = ranked.agg(*[F.min(F.when(F.col("_rt_rank") >= r, F.col(_KEY))).alias(f"_k{i}")
                          for i, r in enumerate(ranks)]).first()
    return [picked[f"_k{i}"] if r in holder else None for i, r in enumerate(ranks)]
