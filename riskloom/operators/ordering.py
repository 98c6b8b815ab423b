"""Chronological slicing of the labeled history.

Rows are ranked by (time, key); the first floor(n * f) rows of the rank order
form each development slice (each size floored separately in double
arithmetic), and the remaining m rows are dealt to k production batches with
batch = ((q + 1) * k - 1) div m + 1 for the rank q among them, so batch sizes
differ by at most one. Every row is kept.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.prefix import DEFAULT_ROWS_PER_BUCKET, keys_at_ranks, running_totals
from riskloom.schema import BATCH, DEV_SLICES, KEY, LABEL, POSITION, TIME, SplitParams

# Rows of one bucket where whole rows are ranked: a task sorts a bucket with all of its columns in memory.
ROWS_PER_RANKED_BUCKET = 250_000


def slice_sizes(n: int, params: SplitParams) -> list[int]:
    """Sizes of train, model_valid and calibration for n rows."""
    return [int(math.floor(n * float(f))) for f in (params.train, params.model_valid, params.calibration)]


def global_rank(df: DataFrame, *, time_col: str = TIME, key_col: str = KEY, n_rows: int | None = None,
                rows_per_bucket: int = ROWS_PER_RANKED_BUCKET) -> DataFrame:
    """Add ``_rank``: the 0-based position of each row in (time, key) order.

    The key must be unique; it breaks ties in time so that the order is total.
    """
    ranked = running_totals(
        df.withColumn("_one", F.lit(1).cast("long")),
        [],
        F.struct(F.col(time_col), F.col(key_col)),
        ["_one"],
        n_rows=n_rows,
        rows_per_bucket=rows_per_bucket,
    )
    return ranked.withColumn("_rank", F.col("_one_cum") - 1).drop("_one", "_one_cum", "_one_total")


def batch_sizes(n: int, params: SplitParams) -> dict[str, int]:
    """Rows of every slice and production batch for a table of n rows."""
    k = int(params.n_batches)
    n_train, n_valid, n_cal = slice_sizes(n, params)
    m = n - n_train - n_valid - n_cal
    sizes = {DEV_SLICES[0]: n_train, DEV_SLICES[1]: n_valid, DEV_SLICES[2]: n_cal}
    for b in range(1, k + 1):
        start = ((b - 1) * m + k) // k - 1
        end = (b * m + k) // k - 1
        sizes[f"prod_{b}"] = end - start
    return sizes


def chronological_split(
    df: DataFrame,
    params: SplitParams = SplitParams(),
    *,
    time_col: str = TIME,
    key_col: str = KEY,
    rows_per_bucket: int = ROWS_PER_RANKED_BUCKET,
    n_rows: int | None = None,
) -> DataFrame:
    """Add ``batch`` and ``row_position`` (0-based position within the batch).

    One count, one bounded sample (only on large inputs) and one shuffle into
    balanced range buckets; the slice of a row then follows from its rank by
    arithmetic, so no second pass over the rows is needed.
    """
    k = int(params.n_batches)
    if k < 1:
        raise ValueError(f"n_batches must be >= 1, got {k}")
    n = df.count() if n_rows is None else n_rows
    n_train, n_valid, n_cal = slice_sizes(n, params)
    dev = n_train + n_valid + n_cal
    m = n - dev
    ranked = global_rank(df, time_col=time_col, key_col=key_col, n_rows=n, rows_per_bucket=rows_per_bucket)
    r = F.col("_rank")
    q = F.col("_q")
    ranked = ranked.withColumn("_q", r - F.lit(dev)).withColumn(
        "_b", F.expr(f"CASE WHEN _q >= 0 THEN ((_q + 1) * {k} - 1) div {max(m, 1)} + 1 END")
    )
    prod_index = F.col("_b")
    # First rank q of production batch b: ((b - 1) * m + k) div k - 1.
    prod_start = F.expr(f"((_b - 1) * {m} + {k}) div {k} - 1")
    batch = (
        F.when(r < n_train, F.lit(DEV_SLICES[0]))
        .when(r < n_train + n_valid, F.lit(DEV_SLICES[1]))
        .when(r < dev, F.lit(DEV_SLICES[2]))
        .otherwise(F.concat(F.lit("prod_"), prod_index.cast("string")))
    )
    position = (
        F.when(r < n_train, r)
        .when(r < n_train + n_valid, r - n_train)
        .when(r < dev, r - (n_train + n_valid))
        .otherwise(q - prod_start)
    )
    out = ranked.withColumn(BATCH, batch).withColumn(POSITION, position.cast("long")).drop("_rank", "_q", "_b")
    if n <= rows_per_bucket:
        # A table that fits one bucket was ranked in a single task; spread it
        # again by key so that later aggregates and joins run in parallel.
        out = out.repartition(key_col)
    return out


def slice_starts(df: DataFrame, params: SplitParams = SplitParams(), *, time_col: str = TIME, key_col: str = KEY,
                 n_rows: int | None = None, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> tuple[list[str], list]:
    """Slice names in time order and the (time, key) of the first row of every slice after the first.

    A slice starts at the smallest key whose rank reaches the slice's first
    rank; None marks a slice that starts past the last row.
    """
    n = df.count() if n_rows is None else n_rows
    sizes = batch_sizes(n, params)
    names = list(sizes)
    firsts, acc = [], 0
    for name in names[:-1]:
        acc += sizes[name]
        firsts.append(acc)
    key = F.struct(F.col(time_col), F.col(key_col))
    return names, keys_at_ranks(df, key, firsts, n_rows=n, rows_per_bucket=rows_per_bucket)


def assign_slices(df: DataFrame, names: list[str], starts: list, *, time_col: str = TIME,
                  key_col: str = KEY) -> DataFrame:
    """Add ``batch``: the last slice whose first key is <= the row's (time, key). A narrow projection."""
    key = F.struct(F.col(time_col), F.col(key_col))
    time_type, key_type = df.schema[time_col].dataType, df.schema[key_col].dataType
    batch = F.lit(names[0])
    for name, start in zip(names[1:], starts):
        if start is None:
            break
        first = F.struct(F.lit(start[0]).cast(time_type).alias(time_col), F.lit(start[1]).cast(key_type).alias(key_col))
        batch = F.when(key >= first, F.lit(name)).otherwise(batch)
    return df.withColumn(BATCH, batch)


def within_slices(df: DataFrame, names: list[str], starts: list, keep: list[str], *, time_col: str = TIME) -> DataFrame:
    """Rows whose time may lie in one of the slices ``keep``: bounds that let a scan skip files and row groups.

    Neighbouring slices can share a time, which their keys tell apart, so this goes before the filter by slice.
    """
    time = F.col(time_col)
    wanted = F.lit(False)
    for name, first, after in zip(names, [None, *starts], [*starts, None]):
        if name not in keep or (first is None and name != names[0]):
            continue
        if first is None and after is None:
            return df
        bounds = [time >= first[0]] if first is not None else []
        bounds += [time <= after[0]] if after is not None else []
        inside = bounds[0] & bounds[-1] if len(bounds) == 2 else bounds[0]
        wanted = wanted | (inside if first is not None else inside | time.isNull())
    return df.filter(wanted)


def split_table(df: DataFrame, params: SplitParams = SplitParams(), *, positions: bool = True,
                keep: list[str] | None = None, **kwargs) -> tuple[DataFrame, dict[str, int]]:
    """The split rows together with the size of every slice.

    With ``positions`` every row also gets its position in its slice, which
    needs the rank of every row (one shuffle of the table). Without it the
    slice follows from a few slice-start keys found by exact selection, and
    the split is a narrow projection that later jobs read without a shuffle.
    ``keep`` leaves only the named slices, and then a scan skips what lies
    outside of their times. The sizes are always those of all slices.
    """
    n = df.count()
    if positions:
        sliced = chronological_split(df, params, n_rows=n, **kwargs)
    else:
        names, starts = slice_starts(df, params, n_rows=n, **kwargs)
        sliced = assign_slices(df if keep is None else within_slices(df, names, starts, keep), names, starts)
    return sliced if keep is None else sliced.filter(F.col(BATCH).isin(keep)), batch_sizes(n, params)


def slice_summary(sliced: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Rows, positives and positive rate per batch."""
    return sliced.groupBy(BATCH).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(F.col(label_col) == 1, 1).otherwise(0)).cast("long").alias("n_positive"),
    ).withColumn("positive_rate", F.col("n_positive") / F.col("n_rows"))


def position_within(df: DataFrame, group_col: str = BATCH, *, time_col: str = TIME, key_col: str = KEY,
                    rows_per_bucket: int = ROWS_PER_RANKED_BUCKET) -> DataFrame:
    """Add ``row_position``: 0-based rank by (time, key) within each group."""
    ranked = running_totals(
        df.withColumn("_one", F.lit(1).cast("long")),
        [group_col],
        F.struct(F.col(time_col), F.col(key_col)),
        ["_one"],
        rows_per_bucket=rows_per_bucket,
    )
    return ranked.withColumn(POSITION, F.col("_one_cum") - 1).drop("_one", "_one_cum", "_one_total")


SLICES_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (ORDER BY Time, row_id) - 1 AS r, count(*) OVER () AS n FROM card_txn
), sized AS (
  SELECT *, CAST(floor(CAST(n AS DOUBLE) * 0.5) AS BIGINT) AS n_tr,
            CAST(floor(CAST(n AS DOUBLE) * 0.1) AS BIGINT) AS n_va,
            CAST(floor(CAST(n AS DOUBLE) * 0.1) AS BIGINT) AS n_ca FROM ranked
), slices AS (
  SELECT *, CASE WHEN r < n_tr THEN 'train'
                 WHEN r < n_tr + n_va THEN 'model_valid'
                 WHEN r < n_tr + n_va + n_ca THEN 'calibration'
                 ELSE 'prod_' || CAST(((r - (n_tr + n_va + n_ca) + 1) * 3 - 1) // (n - (n_tr + n_va + n_ca)) + 1 AS VARCHAR)
            END AS batch
  FROM sized
), positioned AS (
  SELECT *, row_number() OVER (PARTITION BY batch ORDER BY Time, row_id) - 1 AS row_position FROM slices
)
"""

# Oracle: every labeled row with its slice and position inside it.
CHRONOLOGICAL_SPLIT_SQL = SLICES_SQL + "SELECT row_id, batch, row_position FROM positioned"

# Oracle: rows and positive rate per slice.
SLICE_SUMMARY_SQL = SLICES_SQL + """
SELECT batch, count(*) AS n_rows, CAST(sum(CASE WHEN Class = 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_positive,
       sum(CASE WHEN Class = 1 THEN 1 ELSE 0 END) / count(*) AS positive_rate
FROM positioned GROUP BY batch
"""
