"""Chronological split: sizes, order, ties, invariance and the bucketed ranking."""

import pytest
from pyspark.sql import functions as F

from riskloom.operators.ordering import batch_sizes, chronological_split, split_table
from riskloom.operators.prefix import running_totals
from riskloom.schema import SplitParams


def _rows(spark, n, shuffle=False):
    data = [(i, float(i // 2), 0) for i in range(n)]
    if shuffle:
        data = data[::-1][n // 3:] + data[::-1][: n // 3]
    return spark.createDataFrame(data, "row_id long, Time double, Class int")


def _sizes(df):
    return {r["batch"]: r["count"] for r in df.groupBy("batch").count().collect()}


@pytest.mark.parametrize("n,expected", [
    (100, [50, 10, 10, 10, 10, 10]),
    (103, [51, 10, 10, 10, 11, 11]),
])
def test_slice_sizes(spark, n, expected):
    names = ["train", "model_valid", "calibration", "prod_1", "prod_2", "prod_3"]
    got = _sizes(chronological_split(_rows(spark, n, shuffle=True)))
    assert [got[b] for b in names] == expected
    assert [batch_sizes(n, SplitParams())[b] for b in names] == expected


def test_published_row_count_sizes():
    sizes = batch_sizes(284_807, SplitParams())
    assert [sizes[b] for b in ("train", "model_valid", "calibration", "prod_1", "prod_2", "prod_3")] == [
        142_403, 28_480, 28_480, 28_481, 28_481, 28_482]


@pytest.mark.parametrize("k", [1, 2, 4, 5])
def test_every_row_kept(spark, k):
    out = chronological_split(_rows(spark, 57), SplitParams(n_batches=k))
    assert out.count() == 57
    assert out.select("row_id").distinct().count() == 57


def test_zero_batches_is_an_error(spark):
    with pytest.raises(ValueError):
        chronological_split(_rows(spark, 10), SplitParams(n_batches=0))


def test_order_and_positions(spark):
    out = chronological_split(_rows(spark, 100, shuffle=True)).collect()
    by_batch = {}
    for r in out:
        by_batch.setdefault(r["batch"], []).append((r["row_position"], r["Time"], r["row_id"]))
    for rows in by_batch.values():
        rows.sort()
        assert [p for p, _, _ in rows] == list(range(len(rows)))
        assert [(t, i) for _, t, i in rows] == sorted((t, i) for _, t, i in rows)
    train_max = max(r["row_id"] for r in out if r["batch"] == "train")
    assert train_max == 49


@pytest.mark.parametrize("rows_per_bucket", [3, 17, 10**9])
def test_bucketed_rank_equals_single_task_rank(spark, rows_per_bucket):
    df = spark.range(0, 500).select(
        F.col("id").alias("row_id"), (F.col("id") % 7).cast("double").alias("Time"), F.lit(0).alias("Class"))
    base = {r["row_id"]: (r["batch"], r["row_position"]) for r in chronological_split(df).collect()}
    got = {r["row_id"]: (r["batch"], r["row_position"])
           for r in chronological_split(df.repartition(5), rows_per_bucket=rows_per_bucket).collect()}
    assert got == base


def _brute_keys_at_ranks(keys, ranks):
    ordered = sorted(keys)
    rank = {}
    for i, k in enumerate(ordered):
        rank[k] = i  # the last index of a repeated key: rows with equal keys share the higher rank
    out = []
    for r in ranks:
        hits = [k for k in ordered if rank[k] >= r]
        out.append(hits[0] if hits else None)
    return out


@pytest.mark.parametrize("rows_per_bucket", [1, 7, 1000])
def test_keys_at_ranks_match_brute_force(spark, rows_per_bucket):
    from riskloom.operators.prefix import keys_at_ranks

    # repeated keys (a third of the rows share one value), negatives and a gap in the ranks
    keys = [5] * 30 + list(range(-20, 40, 3)) + [7, 7, 8]
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    ranks = [0, 1, 15, 29, 30, 31, 50, len(keys) - 1, len(keys), len(keys) + 5]
    got = keys_at_ranks(df, "k", ranks, rows_per_bucket=rows_per_bucket)
    assert got == _brute_keys_at_ranks(keys, ranks)


@pytest.mark.parametrize("rows_per_bucket", [3, 50, 2_000_000])
@pytest.mark.parametrize("k", [1, 3])
def test_narrow_split_equals_ranked_split(spark, rows_per_bucket, k):
    from riskloom.operators.ordering import split_table

    df = _rows(spark, 211, shuffle=True)
    params = SplitParams(n_batches=k)
    ranked, sizes_a = split_table(df, params, positions=True, rows_per_bucket=rows_per_bucket)
    narrow, sizes_b = split_table(df, params, positions=False, rows_per_bucket=rows_per_bucket)
    assert sizes_a == sizes_b
    assert "row_position" not in narrow.columns
    a = sorted((r["row_id"], r["batch"]) for r in ranked.collect())
    b = sorted((r["row_id"], r["batch"]) for r in narrow.collect())
    assert a == b


def test_narrow_split_on_odd_rows(spark):
    import os

    from riskloom.operators.ordering import split_table

    # the odd copy holds nulls, repeated rows and repeated keys
    txn = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "card_txn.parquet"))
    for rows_per_bucket in (5, 2_000_000):
        ranked, _ = split_table(txn, positions=True, rows_per_bucket=rows_per_bucket)
        narrow, _ = split_table(txn, positions=False, rows_per_bucket=rows_per_bucket)
        a = sorted(ranked.groupBy("batch").count().collect())
        b = sorted(narrow.groupBy("batch").count().collect())
        assert a == b
        assert narrow.count() == txn.count()


@pytest.mark.parametrize("rows_per_bucket", [2, 9, 2_000_000])
def test_narrow_split_with_null_times_and_repeated_keys(spark, rows_per_bucket):
    from riskloom.operators.ordering import split_table

    # rows that break the table's promises: null times and the same (time, key) twice
    data = [(i, float(i % 17), 0) for i in range(80)]
    data += [(1000 + i, None, 1) for i in range(6)] + [(5, 5.0, 1), (5, 5.0, 0), (40, 6.0, 0)] * 2
    df = spark.createDataFrame(data, "row_id long, Time double, Class int")
    ranked, _ = split_table(df, positions=True, rows_per_bucket=rows_per_bucket)
    narrow, _ = split_table(df, positions=False, rows_per_bucket=rows_per_bucket)
    key = lambda r: (r["row_id"], r["Time"] is None, r["Time"] or 0.0, r["Class"], r["batch"])
    assert sorted(map(key, ranked.collect())) == sorted(map(key, narrow.collect()))
    assert narrow.count() == len(data)


@pytest.mark.parametrize("rows_per_bucket", [4, 2_000_000])
def test_positions_ranked_within_batches_equal_the_ranked_split(spark, rows_per_bucket):
    from riskloom.operators.ordering import position_within, split_table

    df = _rows(spark, 173, shuffle=True)
    ranked, _ = split_table(df, positions=True, rows_per_bucket=rows_per_bucket)
    narrow, _ = split_table(df, positions=False, rows_per_bucket=rows_per_bucket)
    prods = ["prod_1", "prod_2", "prod_3"]
    want = sorted(tuple(r) for r in ranked.filter(F.col("batch").isin(prods)).select("row_id", "batch", "row_position").collect())
    got = position_within(narrow.filter(F.col("batch").isin(prods)), "batch", rows_per_bucket=rows_per_bucket)
    assert sorted(tuple(r) for r in got.select("row_id", "batch", "row_position").collect()) == want


@pytest.mark.parametrize("keep", [["train"], ["model_valid", "prod_2"], ["prod_3"], ["train", "prod_1", "prod_2", "prod_3"]])
def test_kept_slices_reach_the_scan(spark, scratch, keep):
    """Many rows share a time, also across the border of two slices."""
    path = scratch + "/history"
    spark.range(400).selectExpr("id as row_id", "double(id div 7) as Time", "id % 2 as Class").write.parquet(path)
    table = spark.read.parquet(path)
    every, sizes = split_table(table, positions=False)
    kept, same = split_table(table, positions=False, keep=keep)
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, every.filter(F.col("batch").isin(keep)).collect()))
    assert same == sizes and kept.count() == sum(sizes[name] for name in keep)
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "ThanOrEqual(Time," in plan.split("PushedFilters")[1]


def test_a_task_ranks_few_whole_rows(spark):
    rows = spark.range(600_000).select(F.col("id").alias("row_id"), (F.col("id") % 1000).cast("double").alias("Time"))
    ranked = chronological_split(rows)
    assert "_rt_bucket" in ranked._jdf.queryExecution().optimizedPlan().toString()
    got = ranked.groupBy("batch").agg(F.count("*").alias("n"), F.countDistinct("row_position").alias("places"),
                                      F.max("row_position").alias("last")).collect()
    assert {r.batch: r.n for r in got} == batch_sizes(600_000, SplitParams())
    assert all(r.n == r.places == r.last + 1 for r in got)


def test_each_task_ranks_one_bucket(spark):
    rows = spark.range(20_000, numPartitions=4).select(F.col("id").alias("k"), F.lit(1).alias("one"))
    ranked = running_totals(rows, [], F.struct("k"), ["one"], n_rows=20_000, rows_per_bucket=500)
    assert ranked.filter("one_cum <> k + 1").isEmpty()
    by_task = ranked.groupBy(F.spark_partition_id().alias("task")).count()
    assert by_task.agg(F.max("count")).first()[0] < 4 * 500
