"""PSI, quantile edges and KS against hand-derived and brute-force values."""

import math

import pytest
from pyspark.sql import functions as F

from riskloom.operators import drift as d


def _two(spark, base, cur, feature="x"):
    rows = [("train", float(v)) for v in base] + [("prod_1", float(v)) for v in cur]
    return spark.createDataFrame(rows, "batch string, x double")


def _psi(spark, base, cur, **kw):
    df = _two(spark, base, cur)
    return d.psi_table(df, batches=["prod_1"], features=["x"], **kw).first()["psi"]


def test_identical_is_zero(spark):
    assert _psi(spark, range(100), range(100)) == 0.0


@pytest.mark.parametrize("cur,expected", [(range(10, 110), 1.220596), (range(1000, 1100), 12.433856)])
def test_hand_derived_psi(spark, cur, expected):
    assert _psi(spark, range(100), cur) == pytest.approx(expected, abs=1e-6)


def test_two_edges_give_zero(spark):
    assert _psi(spark, [0] * 75 + [1] * 25, [1] * 100) == 0.0


def test_shifted_normal_drifts(spark):
    import random

    rnd = random.Random(5)
    base = [rnd.gauss(0, 1) for _ in range(2000)]
    cur = [rnd.gauss(3, 1) for _ in range(2000)]
    assert _psi(spark, base, cur) > 0.2
    assert _psi(spark, base, cur, rows_per_bucket=50) == pytest.approx(_psi(spark, base, cur))


def _numpy_edges(values, bins=10):
    xs = sorted(values)
    n = len(xs)
    out = []
    for k in range(bins + 1):
        i, r = divmod(k * (n - 1), bins)
        f = r / bins
        out.append(xs[i] if f == 0 else xs[i] + f * (xs[i + 1] - xs[i]))
    return sorted(set(out))


@pytest.mark.parametrize("rows_per_bucket", [7, 10**9])
def test_edges_exact(spark, rows_per_bucket):
    import random

    rnd = random.Random(9)
    values = [round(rnd.expovariate(1.0), 2) for _ in range(777)] + [1.0] * 90
    df = spark.createDataFrame([("train", "x", v) for v in values], "batch string, feature string, value double")
    got = [r["edge"] for r in sorted(d.quantile_edges(df, rows_per_bucket=rows_per_bucket).collect(),
                                     key=lambda r: r["edge_index"])]
    assert got == _numpy_edges(values)


def test_ks_matches_brute_force(spark):
    import random

    rnd = random.Random(2)
    base = [round(rnd.gauss(0, 1), 1) for _ in range(400)]
    cur = [round(rnd.gauss(0.3, 1), 1) for _ in range(300)]
    r = d.ks_two_sample(_two(spark, base, cur), batches=["prod_1"], features=["x"], rows_per_bucket=20).first()
    stat = max(abs(sum(b <= v for b in base) / len(base) - sum(c <= v for c in cur) / len(cur)) for v in set(base + cur))
    assert r["statistic"] == pytest.approx(stat, abs=1e-12)
    z = stat * math.sqrt(400 * 300 / 700)
    p = 1.0 if z < 0.2 else min(1.0, max(0.0, 2 * sum((-1) ** (j - 1) * math.exp(-2 * j * j * z * z) for j in range(1, 101))))
    assert r["ks_pvalue"] == pytest.approx(p, abs=1e-9)


@pytest.mark.parametrize("decimals", [0, 2, 9])
def test_ranges_give_what_a_full_sort_gives(spark, decimals):
    """Several features and batches, with few, some and no repeated values; one value holds a third of all rows.

    Each feature also holds infinite numbers."""
    import random

    rnd = random.Random(decimals)
    rows = [(b, *[0.5 if rnd.random() < 0.33 else rnd.choice([round(rnd.gauss(shift * j, 1), decimals)] * 99 + [float("inf")]) for j in range(3)])
            for b, shift, n in (("train", 0.0, 1500), ("prod_1", 0.1, 700), ("prod_2", 0.4, 400)) for _ in range(n)]
    df = spark.createDataFrame(rows, "batch string, x double, y double, z double").cache()
    train = d.to_long(df.filter("batch = 'train'"), ["x", "y", "z"])
    for job in (lambda size: d.edge_arrays(train, rows_per_bucket=size),
                lambda size: d.ks_two_sample(df, batches=["prod_1", "prod_2", "none"], features=["x", "y", "z"], rows_per_bucket=size)):
        whole = sorted(map(tuple, job(10**9).collect()))
        assert sorted(map(tuple, job(40).collect())) == whole and whole


def test_only_ranges_around_the_quantiles_are_ordered(spark):
    from riskloom.operators.prefix import selected_totals

    rows = spark.range(100_000).selectExpr("'x' as g", "double(id * 7919 % 100003) as v", "1L as n")
    cum, ends = selected_totals(rows, ["g"], "v", ["n"], lambda s: s.filter("n_cum - n <= 50000 and n_cum > 50000"), rows_per_bucket=500)
    assert cum.count() <= 500 and cum.filter("n_cum = 50001").count() == 1
    assert ends.agg(F.max("n_cum")).first()[0] == 100_000


def test_bin_shares_sum_to_one(spark):
    df = _two(spark, range(100), range(50, 150))
    long_df = d.to_long(df, ["x"])
    edges = d.edge_arrays(long_df.filter(F.col("batch") == "train"))
    shares = d.bin_shares(long_df, edges).groupBy("batch").agg(F.sum("share").alias("s")).collect()
    assert all(r["s"] == pytest.approx(1.0) for r in shares)


def test_target_drift_pending(spark):
    df = spark.createDataFrame([("train", 1), ("train", 0), ("prod_1", None)], "batch string, Class int")
    r = d.target_drift(df, batches=["prod_1"]).first()
    assert r["label_status"] == "pending" and r["target_rate"] is None and r["baseline_target_rate"] is None
