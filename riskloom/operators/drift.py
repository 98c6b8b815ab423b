"""Feature, score and target drift of production batches against a baseline.

All features are handled in one plan: the wide rows are unpivoted to
(batch, feature, value) and counted per range of values. Only the ranges that
hold a wanted quantile, or may hold the largest distance of two distributions,
are counted per distinct value and ordered (:func:`riskloom.operators.prefix.selected_totals`),
so a large baseline is read a few times but never shuffled whole. Only edge and
bin tables of a few rows per feature are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.prefix import DEFAULT_ROWS_PER_BUCKET, selected_totals
from riskloom.operators.common import with_one_row
from riskloom.operators.ordering import SLICES_SQL
from riskloom.schema import BATCH, FEATURES, LABEL, DriftParams

FEATURE = "feature"
VALUE = "value"


def to_long(df: DataFrame, features=FEATURES, *, batch_col: str = BATCH) -> DataFrame:
    """(batch, feature, value) rows, one per row and feature."""
    return df.select(
        F.col(batch_col).alias(BATCH),
        F.explode(F.array(*[F.struct(F.lit(f).alias(FEATURE), F.col(f).cast("double").alias(VALUE)) for f in features])).alias("_fv"),
    ).select(BATCH, "_fv.feature", "_fv.value")


def _floordiv(x: str, y: str) -> str:
    """SQL floor division of longs for a positive divisor (``div`` truncates)."""
    return f"(CASE WHEN ({x}) >= 0 THEN ({x}) div ({y}) ELSE -((-({x}) + ({y}) - 1) div ({y})) END)"


def _ceildiv(x: str, y: str) -> str:
    return f"(-{_floordiv(f'-({x})', y)})"


def _target_hits(cum: DataFrame, group_cols: list[str], bins: int) -> DataFrame:
    """Order statistics needed by the quantiles, from per-value running counts.

    A distinct value with count n and running count c holds ranks [c - n, c).
    Quantile k needs ranks i_k = k(N-1) div bins and, when its fraction is not
    zero, i_k + 1. Which k fall into a value's ranks follows by integer
    arithmetic, so each value emits only the (rare) ranks it holds.
    Returns (group..., k, which, value) with which 0 for x[i_k], 1 for x[i_k + 1].
    """
    b = bins
    n1 = "(_n_total - 1)"
    a, c = "(_n_cum - _n)", "_n_cum"
    lo_min = f"greatest(0, {_ceildiv(f'{a} * {b}', n1)})"
    lo_max = f"least({b}, {_floordiv(f'{c} * {b} - 1', n1)})"
    hi_min = f"greatest(0, {_ceildiv(f'({a} - 1) * {b}', n1)})"
    hi_max = f"least({b}, {_floordiv(f'({c} - 1) * {b} - 1', n1)})"
    single = f"{n1} = 0"
    lo = F.expr(
        f"CASE WHEN {single} THEN sequence(0, {b}) WHEN {lo_min} <= {lo_max} THEN sequence({lo_min}, {lo_max}) "
        f"ELSE array() END"
    )
    hi = F.expr(
        f"CASE WHEN {single} THEN array() WHEN {hi_min} <= {hi_max} THEN sequence({hi_min}, {hi_max}) "
        f"ELSE array() END"
    )
    hits = F.concat(
        F.transform(lo, lambda k: F.struct(k.cast("int").alias("k"), F.lit(0).alias("which"))),
        F.transform(hi, lambda k: F.struct(k.cast("int").alias("k"), F.lit(1).alias("which"))),
    )
    return cum.select(*group_cols, VALUE, "_n_total", F.explode(hits).alias("h")).select(
        *group_cols, "_n_total", F.col("h.k").alias("k"), F.col("h.which").alias("which"), VALUE
    )


def edge_arrays(baseline_long: DataFrame, bins: int = 10, *, group_cols=(FEATURE,),
                rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, n_rows: int | None = None) -> DataFrame:
    """Deduplicated, linearly interpolated quantile edges of each group, as arrays.

    With the n values sorted as x_0..x_{n-1}, quantile k (k = 0..bins) is
    x[i] + f * (x[i+1] - x[i]) with h = k(n-1)/bins, i = floor(h), f = h - i.
    Order statistics are exact: rows are counted per range of values, and
    only in ranges that hold a needed rank does each value pick the target
    ranks it holds. Returns (group..., edges array<double> ascending and
    distinct, n_edges). ``n_rows`` is an upper bound of the input rows, when
    known, which saves a count.
    """
    group_cols = list(group_cols)

    def holds_target(sums):
        rank = f"(k * (_n_total - 1)) div {bins}"
        inside = f"({rank} >= _n_cum - _n and {rank} < _n_cum) or ({rank} + 1 >= _n_cum - _n and {rank} + 1 < _n_cum)"
        return sums.filter(f"exists(sequence(0, {bins}), k -> {inside})")

    cum, _ = selected_totals(baseline_long.withColumn("_n", F.lit(1).cast("long")), group_cols, VALUE, ["_n"], holds_target,
                             rows_per_bucket=rows_per_bucket, n_rows=n_rows)
    hits = _target_hits(cum, group_cols, bins)
    per_group = hits.groupBy(*group_cols).agg(
        F.collect_list(F.struct("k", "which", VALUE)).alias("_hits"), F.max("_n_total").alias("_n")
    )

    def pick(k, which):
        found = F.filter("_hits", lambda h: (h["k"] == k) & (h["which"] == which))
        return F.element_at(found, 1)[VALUE]

    def quantile(k):
        frac = ((k.cast("long") * (F.col("_n") - 1)) % bins).cast("double") / float(bins)
        x_lo, x_hi = pick(k, 0), pick(k, 1)
        return F.when(frac == 0, x_lo).otherwise(x_lo + frac * (x_hi - x_lo))

    edges = F.array_sort(F.array_distinct(F.transform(F.sequence(F.lit(0), F.lit(bins)), quantile)))
    return per_group.select(*group_cols, edges.alias("edges")).withColumn("n_edges", F.size("edges").cast("int"))


def quantile_edges(baseline_long: DataFrame, bins: int = 10, *, group_cols=(FEATURE,),
                   rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, n_rows: int | None = None) -> DataFrame:
    """:func:`edge_arrays` as rows (group..., edge_index, edge, n_edges)."""
    group_cols = list(group_cols)
    arrays = edge_arrays(baseline_long, bins, group_cols=group_cols, rows_per_bucket=rows_per_bucket, n_rows=n_rows)
    return arrays.select(*group_cols, F.posexplode("edges").alias("edge_index", "edge"), "n_edges").select(
        *group_cols, F.col("edge_index").cast("int"), "edge", "n_edges"
    )


def approx_quantile_edges(baseline_long: DataFrame, bins: int = 10, *, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles k/bins per feature in one bounded-memory aggregate.

    ``percentile_approx`` keeps a sketch of at most O(accuracy) entries per
    feature, so the rank error is about n / accuracy; the exact minimum and
    maximum replace the two outer quantiles. Returns (feature, k, value).
    """
    probs = [k / bins for k in range(1, bins)]
    agg = baseline_long.groupBy(FEATURE).agg(
        F.min(VALUE).alias("_min"),
        F.max(VALUE).alias("_max"),
        F.percentile_approx(VALUE, probs, accuracy).alias("_mid"),
    )
    values = F.concat(F.array(F.col("_min")), F.col("_mid"), F.array(F.col("_max")))
    return agg.select(FEATURE, F.posexplode(values).alias("k", "value")).select(
        FEATURE, F.col("k").cast("int"), "value"
    )


def bin_of(value: Column, cuts: Column, max_cuts: int) -> Column:
    """Number of cut points <= value: a value equal to a cut goes to the upper bin."""
    total = F.lit(0)
    for i in range(max_cuts):
        total = total + F.when(F.size(cuts) > i, F.when(F.element_at(cuts, i + 1) <= value, 1).otherwise(0)).otherwise(0)
    return total


def bin_counts(long_df: DataFrame, edges: DataFrame, bins: int = 10) -> DataFrame:
    """Dense per-bin counts of every (batch, feature) with usable baseline bins.

    ``edges`` is an :func:`edge_arrays` table; features with fewer than three
    distinct edges have no bins and are left out. Cut points are the edges
    without the first and the last. One aggregate with map-side combining.
    Returns (batch, feature, n_rows, counts array<long> of n_edges - 1 bins).
    """
    cuts = edges.filter(F.col("n_edges") >= 3).select(
        FEATURE, F.slice("edges", 2, F.col("n_edges") - 2).alias("_cuts"), (F.col("n_edges") - 1).alias("_n_bins")
    )
    binned = long_df.join(F.broadcast(cuts), on=FEATURE, how="inner").withColumn(
        "_bin", bin_of(F.col(VALUE), F.col("_cuts"), bins - 1)
    )
    agg = binned.groupBy(BATCH, FEATURE).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max("_n_bins").alias("_n_bins"),
        *[F.sum(F.when(F.col("_bin") == i, 1).otherwise(0)).cast("long").alias(f"_b{i}") for i in range(bins)],
    )
    return agg.select(
        BATCH, FEATURE, "n_rows", F.slice(F.array(*[F.col(f"_b{i}") for i in range(bins)]), 1, F.col("_n_bins")).alias("counts")
    )


def bin_shares(long_df: DataFrame, edges: DataFrame, batches: list[str] | None = None, bins: int = 10) -> DataFrame:
    """Share of each batch's rows in every baseline bin, empty bins included.

    A value's bin is the number of cut points <= value, so a value equal to a
    cut point goes to the upper bin and values outside the baseline range fall
    in the outer bins. Returns (batch, feature, bin, n_in_bin, share).
    """
    counts = bin_counts(long_df, edges, bins)
    if batches is not None:
        counts = counts.filter(F.col(BATCH).isin(list(batches)))
    return counts.select(BATCH, FEATURE, "n_rows", F.posexplode("counts").alias("bin", "n_in_bin")).select(
        BATCH, FEATURE, F.col("bin").cast("int"), F.col("n_in_bin").cast("long"),
        (F.col("n_in_bin") / F.col("n_rows")).alias("share"),
    )


def psi_from_counts(counts: DataFrame, baseline_batch: str, floor: float = 1e-6) -> DataFrame:
    """PSI per (batch, feature) from :func:`bin_counts`: sum of (c - r) * ln(c / r).

    Shares are floored at ``floor`` and not renormalised.
    """
    base = counts.filter(F.col(BATCH) == baseline_batch).select(
        FEATURE, F.col("counts").alias("_rc"), F.col("n_rows").alias("_rn")
    )
    cur = counts.filter(F.col(BATCH) != baseline_batch)

    def term(c, r):
        cs = F.greatest(c.cast("double") / F.col("n_rows"), F.lit(floor))
        rs = F.greatest(r.cast("double") / F.col("_rn"), F.lit(floor))
        return (cs - rs) * F.log(cs / rs)

    return cur.join(F.broadcast(base), on=FEATURE, how="inner").select(
        BATCH,
        FEATURE,
        F.aggregate(F.zip_with("counts", "_rc", term), F.lit(0.0), lambda acc, x: acc + x).alias("psi"),
    )


def psi_table(sliced: DataFrame, *, baseline_batch: str = "train", batches: list[str], features=FEATURES,
              params: DriftParams = DriftParams(), rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
              baseline_rows: int | None = None) -> DataFrame:
    """PSI of every feature of every batch against the baseline slice.

    One row per (batch, feature); a feature without usable bins (fewer than
    three distinct baseline edges) gets 0.0. ``baseline_rows`` (the
    baseline's row count, when known) sizes the running-total buckets without
    an extra count job.
    """
    features = list(features)
    long_df = to_long(sliced.filter(F.col(BATCH).isin([baseline_batch] + list(batches))), features)
    hint = None if baseline_rows is None else baseline_rows * len(features)
    edges = edge_arrays(long_df.filter(F.col(BATCH) == baseline_batch), params.bins,
                        rows_per_bucket=rows_per_bucket, n_rows=hint)
    psi = psi_from_counts(bin_counts(long_df, edges, params.bins), baseline_batch, params.floor)
    grid = _batch_feature_grid(sliced.sparkSession, list(batches), features)
    return grid.join(F.broadcast(psi), on=[BATCH, FEATURE], how="left").select(
        BATCH, FEATURE, F.coalesce("psi", F.lit(0.0)).alias("psi")
    )


def _batch_feature_grid(spark, batches: list[str], features: list[str]) -> DataFrame:
    return spark.createDataFrame([(b, f) for b in batches for f in features], f"{BATCH} string, {FEATURE} string")


def ks_pvalue(statistic: Column, n1: Column, n2: Column, terms: int = 100) -> Column:
    """Large-sample two-sided KS p-value: 2 * sum (-1)^(j-1) exp(-2 j^2 z^2), clamped to [0, 1].

    z = D * sqrt(n1 n2 / (n1 + n2)); 1.0 when z < 0.2.
    """
    z = statistic * F.sqrt(n1.cast("double") * n2.cast("double") / (n1 + n2).cast("double"))
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(terms)),
        F.lit(0.0),
        lambda acc, j: acc
        + F.when(j % 2 == 1, F.lit(1.0)).otherwise(F.lit(-1.0)) * F.exp(-2.0 * j.cast("double") * j.cast("double") * z * z),
    )
    return F.when(z < 0.2, F.lit(1.0)).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), 2.0 * series)))


def ks_two_sample(sliced: DataFrame, *, baseline_batch: str = "train", batches: list[str], features=FEATURES,
                  rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, n_rows: int | None = None) -> DataFrame:
    """Exact two-sample KS statistic and large-sample p-value per (batch, feature).

    The counts of the baseline and of every batch stand side by side. At the
    border of two ranges of values both distributions are known. Within a
    range they can differ by no more than its borders allow, so only ranges
    that may exceed the largest distance at a border are looked into.
    ``n_rows`` bounds the rows of the baseline and batches together, when
    known, which saves a count.
    """
    batches = list(batches)
    long_df = to_long(sliced.filter(F.col(BATCH).isin([baseline_batch] + batches)), features)
    names = {b: f"_c{i}" for i, b in enumerate([baseline_batch] + batches)}
    base = names[baseline_batch]
    flags = long_df.select(FEATURE, VALUE, *[(F.col(BATCH) == b).cast("long").alias(c) for b, c in names.items()])

    def share(count, name):
        return F.try_divide(count.cast("double"), F.col(f"{name}_total"))

    def distance(name):
        return F.abs(share(F.col(f"{base}_cum"), base) - share(F.col(f"{name}_cum"), name))

    def may_exceed(sums):
        def reach(high, low):
            return F.abs(share(F.col(f"{high}_cum"), high) - share(F.col(f"{low}_cum") - F.col(low), low))

        of_feature = Window.partitionBy(FEATURE)
        kept = sums.withColumns({f"_best{i}": F.max(distance(names[b])).over(of_feature) for i, b in enumerate(batches)})
        open_ = F.lit(False)
        for i, b in enumerate(batches):
            most = F.greatest(reach(base, names[b]), reach(names[b], base))
            open_ = open_ | F.coalesce(most > F.col(f"_best{i}"), F.lit(False))
        return kept.filter(open_)

    hint = None if n_rows is None else n_rows * len(list(features))
    cum, ends = selected_totals(flags, [FEATURE], VALUE, list(names.values()), may_exceed, rows_per_bucket=rows_per_bucket, n_rows=hint)
    known = cum.select(FEATURE, *[f"{c}_{kind}" for c in names.values() for kind in ("cum", "total")])
    known = known if ends is None else known.unionByName(ends)
    per_feature = known.groupBy(FEATURE).agg(
        *[F.max(distance(names[b])).alias(f"_d{i}") for i, b in enumerate(batches)],
        F.max(f"{base}_total").alias("_n1"),
        *[F.max(f"{names[b]}_total").alias(f"_n2_{i}") for i, b in enumerate(batches)],
    )
    long_stats = per_feature.select(
        FEATURE,
        F.col("_n1"),
        F.explode(F.array(*[F.struct(F.lit(b).alias("b"), F.col(f"_d{i}").alias("d"), F.col(f"_n2_{i}").alias("n2"))
                            for i, b in enumerate(batches)])).alias("s"),
    )
    return long_stats.select(
        F.col("s.b").alias(BATCH),
        FEATURE,
        F.col("s.d").alias("statistic"),
        ks_pvalue(F.col("s.d"), F.col("_n1"), F.col("s.n2")).alias("ks_pvalue"),
    )


def feature_drift(psi: DataFrame, ks: DataFrame | None, params: DriftParams = DriftParams()) -> DataFrame:
    """Rounded PSI and KS p-value, drift flag on the unrounded PSI."""
    out = psi
    if ks is not None:
        out = out.join(ks.select(BATCH, FEATURE, "ks_pvalue"), on=[BATCH, FEATURE], how="left")
    else:
        out = out.withColumn("ks_pvalue", F.lit(None).cast("double"))
    return out.select(
        BATCH,
        FEATURE,
        F.round("psi", 4).alias("psi"),
        F.round("ks_pvalue", 4).alias("ks_pvalue"),
        (F.col("psi") > F.lit(params.psi_threshold)).alias("drifted"),
    )


def drifted_share(drift: DataFrame) -> DataFrame:
    """Features checked, drifted, and the drifted percentage (1 decimal) per batch."""
    return drift.groupBy(BATCH).agg(
        F.count(F.lit(1)).alias("n_features"),
        F.sum(F.when(F.col("drifted"), 1).otherwise(0)).cast("long").alias("n_drifted"),
    ).withColumn("pct_drifted_features", F.round(100.0 * F.col("n_drifted") / F.col("n_features"), 1))


def target_drift(sliced: DataFrame, *, baseline_batch: str = "train", batches: list[str], label_col: str = LABEL) -> DataFrame:
    """Positive rate per batch against the baseline rate; null while labels are pending."""
    rates = sliced.filter(F.col(BATCH).isin([baseline_batch] + list(batches))).groupBy(BATCH).agg(
        F.avg(F.col(label_col).cast("double")).alias("_rate"),
        F.count(F.col(label_col)).alias("_labeled"),
    )
    base = rates.filter(F.col(BATCH) == baseline_batch).select(F.col("_rate").alias("baseline_target_rate"))
    cur = rates.filter(F.col(BATCH).isin(list(batches)))
    pending = F.col("_labeled") == 0
    return with_one_row(cur, base).select(
        BATCH,
        F.when(pending, F.lit("pending")).otherwise(F.lit("available")).alias("label_status"),
        F.when(~pending, F.col("_rate")).alias("target_rate"),
        F.when(~pending, F.col("baseline_target_rate")).alias("baseline_target_rate"),
        F.when(~pending, F.col("_rate") - F.col("baseline_target_rate")).alias("target_rate_delta"),
    )


# ---------------------------------------------------------------------------
# Oracle SQL (DuckDB, over the tables registered as views under their names).
# Slices as in ordering.SLICES_SQL; baseline = train; batches prod_1..prod_3.


_FEATURE_LIST = ", ".join(FEATURES)
_FEATURE_VALUES = ", ".join(f"('{f}')" for f in FEATURES)
_PROD_VALUES = "('prod_1'), ('prod_2'), ('prod_3')"

_DRIFT_CTES = SLICES_SQL + f"""
, long AS (
  UNPIVOT (SELECT batch, {_FEATURE_LIST} FROM positioned) ON {_FEATURE_LIST} INTO NAME feature VALUE value
), tr AS (
  SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS rk,
         count(*) OVER (PARTITION BY feature) AS n
  FROM long WHERE batch = 'train'
), q AS (
  SELECT t.feature, t.n, k.k, (k.k * (t.n - 1)) // 10 AS i,
         CAST((k.k * (t.n - 1)) % 10 AS DOUBLE) / CAST(10 AS DOUBLE) AS f
  FROM (SELECT DISTINCT feature, n FROM tr) t, range(0, 11) k(k)
), ed AS (
  SELECT q.feature, q.k, CASE WHEN q.f = 0 THEN lo.value ELSE lo.value + q.f * (hi.value - lo.value) END AS edge
  FROM q JOIN tr lo ON lo.feature = q.feature AND lo.rk = q.i
  LEFT JOIN tr hi ON hi.feature = q.feature AND hi.rk = least(q.i + 1, q.n - 1)
), edges AS (
  SELECT feature, edge, row_number() OVER (PARTITION BY feature ORDER BY edge) - 1 AS edge_index,
         count(*) OVER (PARTITION BY feature) AS n_edges
  FROM (SELECT DISTINCT feature, edge FROM ed)
), usable AS (
  SELECT DISTINCT feature, n_edges FROM edges WHERE n_edges >= 3
), cuts AS (
  SELECT feature, edge FROM edges WHERE edge_index BETWEEN 1 AND n_edges - 2
), binned AS (
  SELECT l.batch, l.feature,
         (SELECT count(*) FROM cuts c WHERE c.feature = l.feature AND c.edge <= l.value) AS bin
  FROM long l JOIN usable u USING (feature)
  WHERE l.batch IN ('train', 'prod_1', 'prod_2', 'prod_3')
), counts AS (
  SELECT batch, feature, bin, count(*) AS n FROM binned GROUP BY ALL
), brows AS (
  SELECT batch, count(*) AS nrows FROM positioned GROUP BY batch
), grid AS (
  SELECT b.batch, u.feature, unnest(range(0, u.n_edges - 1)) AS bin
  FROM (VALUES ('train'), {_PROD_VALUES}) b(batch), usable u
), shares AS (
  SELECT grid.batch, grid.feature, CAST(grid.bin AS INTEGER) AS bin, CAST(coalesce(counts.n, 0) AS BIGINT) AS n_in_bin,
         coalesce(counts.n, 0) / brows.nrows AS share
  FROM grid LEFT JOIN counts USING (batch, feature, bin) JOIN brows USING (batch)
), psi_raw AS (
  SELECT c.batch, c.feature,
         sum((greatest(c.share, 1e-6::DOUBLE) - greatest(r.share, 1e-6::DOUBLE))
             * ln(greatest(c.share, 1e-6::DOUBLE) / greatest(r.share, 1e-6::DOUBLE))) AS psi
  FROM shares c JOIN shares r ON r.batch = 'train' AND r.feature = c.feature AND r.bin = c.bin
  WHERE c.batch <> 'train' GROUP BY ALL
), psi AS (
  SELECT b.batch, f.feature, coalesce(p.psi, 0.0) AS psi
  FROM (VALUES {_PROD_VALUES}) b(batch) CROSS JOIN (VALUES {_FEATURE_VALUES}) f(feature)
  LEFT JOIN psi_raw p ON p.batch = b.batch AND p.feature = f.feature
), kv AS (
  SELECT feature, value,
         count(*) FILTER (WHERE batch = 'train') AS c0, count(*) FILTER (WHERE batch = 'prod_1') AS c1,
         count(*) FILTER (WHERE batch = 'prod_2') AS c2, count(*) FILTER (WHERE batch = 'prod_3') AS c3
  FROM long WHERE batch IN ('train', 'prod_1', 'prod_2', 'prod_3') GROUP BY feature, value
), kc AS (
  SELECT feature,
         sum(c0) OVER w / sum(c0) OVER wa AS f0, sum(c1) OVER w / sum(c1) OVER wa AS f1,
         sum(c2) OVER w / sum(c2) OVER wa AS f2, sum(c3) OVER w / sum(c3) OVER wa AS f3,
         sum(c0) OVER wa AS n0, sum(c1) OVER wa AS n1, sum(c2) OVER wa AS n2, sum(c3) OVER wa AS n3
  FROM kv WINDOW w AS (PARTITION BY feature ORDER BY value ROWS UNBOUNDED PRECEDING), wa AS (PARTITION BY feature)
), kd AS (
  SELECT feature, 'prod_1' AS batch, max(abs(f0 - f1)) AS d, max(n0) AS n1, max(n1) AS n2 FROM kc GROUP BY feature
  UNION ALL SELECT feature, 'prod_2', max(abs(f0 - f2)), max(n0), max(n2) FROM kc GROUP BY feature
  UNION ALL SELECT feature, 'prod_3', max(abs(f0 - f3)), max(n0), max(n3) FROM kc GROUP BY feature
), kz AS (
  SELECT batch, feature, d, d * sqrt(CAST(n1 AS DOUBLE) * n2 / (n1 + n2)) AS z FROM kd
), ks AS (
  SELECT batch, feature, d AS statistic,
         CASE WHEN z < 0.2 THEN 1.0 ELSE least(1.0, greatest(0.0,
              2 * sum(CASE WHEN j % 2 = 1 THEN 1.0 ELSE -1.0 END * exp(-2.0 * j * j * z * z)))) END AS ks_pvalue
  FROM kz, range(1, 101) t(j) GROUP BY batch, feature, d, z
), fd AS (
  SELECT psi.batch, psi.feature, round(psi.psi, 4) AS psi, round(ks.ks_pvalue, 4) AS ks_pvalue, psi.psi > 0.2 AS drifted
  FROM psi JOIN ks USING (batch, feature)
)
"""

# Oracle: deduplicated decile edges of each feature over train.
QUANTILE_EDGES_SQL = _DRIFT_CTES + "SELECT feature, CAST(edge_index AS INTEGER) AS edge_index, edge, CAST(n_edges AS INTEGER) AS n_edges FROM edges"
# Oracle: bin shares of train and every production batch.
BIN_SHARES_SQL = _DRIFT_CTES + "SELECT batch, feature, bin, n_in_bin, share FROM shares"
# Oracle: PSI per production batch and feature.
PSI_SQL = _DRIFT_CTES + "SELECT batch, feature, psi FROM psi"
# Oracle: KS statistic and large-sample p-value.
KS_TWO_SAMPLE_SQL = _DRIFT_CTES + "SELECT batch, feature, statistic, ks_pvalue FROM ks"
# Oracle: rounded drift per feature with its flag.
FEATURE_DRIFT_SQL = _DRIFT_CTES + "SELECT batch, feature, psi, ks_pvalue, drifted FROM fd"
# Oracle: drifted share of the features per batch.
DRIFTED_SHARE_SQL = _DRIFT_CTES + """
SELECT batch, count(*) AS n_features, CAST(count(*) FILTER (WHERE drifted) AS BIGINT) AS n_drifted,
       round(100.0 * count(*) FILTER (WHERE drifted) / count(*), 1) AS pct_drifted_features
FROM fd GROUP BY batch"""
# Oracle: PSI of the raw amount per batch.
AMOUNT_DRIFT_SQL = _DRIFT_CTES + "SELECT batch, psi AS amount_psi, drifted FROM fd WHERE feature = 'Amount'"
# Oracle: positive rate per production batch against train.
TARGET_DRIFT_SQL = SLICES_SQL + """
, rates AS (SELECT batch, avg(CAST(Class AS DOUBLE)) AS rate, count(Class) AS labeled FROM positioned GROUP BY batch)
SELECT c.batch, CASE WHEN c.labeled = 0 THEN 'pending' ELSE 'available' END AS label_status,
       CASE WHEN c.labeled > 0 THEN c.rate END AS target_rate,
       CASE WHEN c.labeled > 0 THEN b.rate END AS baseline_target_rate,
       CASE WHEN c.labeled > 0 THEN c.rate - b.rate END AS target_rate_delta
FROM rates c, (SELECT rate FROM rates WHERE batch = 'train') b
WHERE c.batch LIKE 'prod_%'
"""
