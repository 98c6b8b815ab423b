"""Classification metrics of scored rows: counts, rates, cost, curves, areas and thresholds.

Everything starts from counts per distinct score (one aggregate with map-side
combining), so repeated scores never skew a task and the curve work is on at
most one row per distinct score. Running totals over scores use the bucketed
helper of :mod:`riskloom.operators.prefix`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import count_if, zero_if_undefined
from riskloom.operators.prefix import DEFAULT_ROWS_PER_BUCKET, running_totals
from riskloom.schema import LABEL, Costs

PROBA = "proba"

# Threshold grid: point i (0..98) is the double i * 0.01 + 0.01, which differs
# from (i + 1) / 100 in the last bit at some points.
GRID = [i * 0.01 + 0.01 for i in range(99)]

METRIC_COLUMNS = [
    "pr_auc", "roc_auc", "precision", "recall", "f1", "false_positive_rate", "false_negative_rate",
    "tp", "fp", "fn", "tn", "threshold", "estimated_business_cost",
]


def score_counts(scored: DataFrame, group_cols=(), *, label_col: str = LABEL, proba_col: str = PROBA) -> DataFrame:
    """Positives and negatives per (group, distinct score)."""
    return scored.groupBy(*group_cols, F.col(proba_col).alias(PROBA)).agg(
        count_if(F.col(label_col) == 1).alias("_pos"),
        count_if(F.col(label_col) == 0).alias("_neg"),
    )


def _with_descending_totals(counts: DataFrame, group_cols, n_rows, rows_per_bucket) -> DataFrame:
    """Add TP and FP: positives and negatives with a score >= this score."""
    rt = running_totals(counts, list(group_cols), PROBA, ["_pos", "_neg"], n_rows=n_rows, rows_per_bucket=rows_per_bucket)
    return rt.withColumn("_tp", F.col("_pos_total") - F.col("_pos_cum") + F.col("_pos")).withColumn(
        "_fp", F.col("_neg_total") - F.col("_neg_cum") + F.col("_neg")
    )


def _area_aggs() -> list[Column]:
    p, n = F.col("_pos").cast("double"), F.col("_neg").cast("double")
    tp, fp = F.col("_tp").cast("double"), F.col("_fp").cast("double")
    return [
        F.sum(F.try_divide(p * tp, tp + fp)).alias("_pr_sum"),
        F.sum(n * (tp - p / 2.0)).alias("_roc_sum"),
        F.sum("_pos").cast("long").alias("n_positive"),
        F.sum("_neg").cast("long").alias("n_negative"),
    ]


def _areas_from_sums() -> list[Column]:
    one_class = (F.col("n_positive") == 0) | (F.col("n_negative") == 0)
    pr = F.when(~one_class, F.col("_pr_sum") / F.col("n_positive"))
    roc = F.when(~one_class, F.col("_roc_sum") / (F.col("n_positive").cast("double") * F.col("n_negative").cast("double")))
    return [pr.alias("pr_auc"), roc.alias("roc_auc")]


def areas(counts: DataFrame, group_cols=(), *, n_rows: int | None = None,
          rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """PR-AUC (step-wise average precision) and ROC-AUC (ties count one half).

    With distinct scores i descending, p_i / n_i the positives / negatives at
    i and TP_i / FP_i their running totals down to i:
    pr_auc = sum p_i TP_i / (TP_i + FP_i) / P and
    roc_auc = sum n_i (TP_i - p_i / 2) / (P N); both null with one class.
    Returns (group..., pr_auc, roc_auc, n_positive, n_rows).
    """
    group_cols = list(group_cols)
    d = _with_descending_totals(counts, group_cols, n_rows, rows_per_bucket)
    agg = d.groupBy(*group_cols).agg(*_area_aggs())
    return agg.select(*group_cols, *_areas_from_sums(), "n_positive",
                      (F.col("n_positive") + F.col("n_negative")).alias("n_rows"))


def confusion_from_counts(counts: DataFrame, group_cols, threshold: float) -> list[Column]:
    """Aggregates tp, fp, fn, tn at ``proba >= threshold`` over score counts."""
    flag = F.col(PROBA) >= F.lit(float(threshold))
    return [
        F.sum(F.when(flag, F.col("_pos")).otherwise(0)).cast("long").alias("tp"),
        F.sum(F.when(flag, F.col("_neg")).otherwise(0)).cast("long").alias("fp"),
        F.sum(F.when(~flag, F.col("_pos")).otherwise(0)).cast("long").alias("fn"),
        F.sum(F.when(~flag, F.col("_neg")).otherwise(0)).cast("long").alias("tn"),
    ]


def confusion_matrix(scored: DataFrame, group_cols=(), threshold=0.5, *, label_col: str = LABEL,
                     proba_col: str = PROBA) -> DataFrame:
    """tp, fp, fn, tn per group at ``proba >= threshold``; all four always present.

    ``threshold`` is a number or a per-row column (e.g. the logged threshold).
    """
    t = F.lit(float(threshold)) if isinstance(threshold, (int, float)) else threshold
    flag = F.col(proba_col) >= t
    y = F.col(label_col)
    return scored.groupBy(*group_cols).agg(
        count_if(flag & (y == 1)).alias("tp"),
        count_if(flag & (y == 0)).alias("fp"),
        count_if(~flag & (y == 1)).alias("fn"),
        count_if(~flag & (y == 0)).alias("tn"),
    )


def rate_columns() -> list[Column]:
    """Precision, recall, F1 and both error rates from tp/fp/fn/tn; 0.0 on a zero denominator."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return [
        zero_if_undefined(tp, tp + fp).alias("precision"),
        zero_if_undefined(tp, tp + fn).alias("recall"),
        zero_if_undefined(2 * tp, 2 * tp + fp + fn).alias("f1"),
        zero_if_undefined(fp, fp + tn).alias("false_positive_rate"),
        zero_if_undefined(fn, fn + tp).alias("false_negative_rate"),
    ]


def cost_column(costs: Costs = Costs()) -> Column:
    """Total business cost: c_fn * fn + c_fp * fp (a total, not a mean, not amount-weighted)."""
    return (F.lit(float(costs.false_negative)) * F.col("fn") + F.lit(float(costs.false_positive)) * F.col("fp")).alias(
        "estimated_business_cost"
    )


def classification_metrics(scored: DataFrame, group_cols=(), threshold: float = 0.5, costs: Costs = Costs(), *,
                           label_col: str = LABEL, proba_col: str = PROBA, n_rows: int | None = None,
                           rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """The 13-field record per group: areas, rates, counts, threshold and cost.

    One aggregate per distinct score feeds both the areas and the counts.
    """
    group_cols = list(group_cols)
    counts = score_counts(scored, group_cols, label_col=label_col, proba_col=proba_col)
    return metrics_from_counts(counts, group_cols, threshold, costs, n_rows=n_rows, rows_per_bucket=rows_per_bucket)


def metrics_from_counts(counts: DataFrame, group_cols, threshold: float, costs: Costs = Costs(), *,
                        n_rows: int | None = None, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    group_cols = list(group_cols)
    d = _with_descending_totals(counts, group_cols, n_rows, rows_per_bucket)
    agg = d.groupBy(*group_cols).agg(*_area_aggs(), *confusion_from_counts(counts, group_cols, threshold))
    return agg.select(
        *group_cols,
        *_areas_from_sums(),
        *rate_columns(),
        "tp", "fp", "fn", "tn",
        F.lit(float(threshold)).alias("threshold"),
        cost_column(costs),
    )


def pr_curve(counts: DataFrame, group_cols=(), *, n_rows: int | None = None,
             rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """One point per distinct score (threshold, precision, recall) plus the end point.

    precision = TP / (TP + FP) and recall = TP / P counting rows with score
    >= threshold; recall is 1.0 when there are no positives. The end point has
    a null threshold, precision 1.0 and recall 0.0. Down to the first score
    with a label there is no precision, so those scores give no point.
    """
    group_cols = list(group_cols)
    d = _with_descending_totals(counts, group_cols, n_rows, rows_per_bucket).filter("_tp + _fp > 0")
    points = d.select(
        *group_cols,
        F.col(PROBA).alias("threshold"),
        (F.col("_tp") / (F.col("_tp") + F.col("_fp"))).alias("precision"),
        F.coalesce(F.try_divide(F.col("_tp").cast("double"), F.col("_pos_total")), F.lit(1.0)).alias("recall"),
    )
    ends = counts.select(*group_cols).distinct().select(
        *group_cols, F.lit(None).cast("double").alias("threshold"), F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall")
    )
    return points.unionByName(ends)


def grid_index(proba: Column) -> Column:
    """Number of grid thresholds <= proba: the score is flagged at grid points 0..index-1."""
    grid = F.array(*[F.lit(t) for t in GRID])
    return F.size(F.filter(grid, lambda t: t <= proba))


def threshold_sweep(counts: DataFrame, group_cols=(), costs: Costs = Costs()) -> DataFrame:
    """tp, fp, fn, tn, precision, recall and cost at each of the 99 grid thresholds.

    Scores are first reduced to their grid index (per distinct score), then to
    at most 100 rows per group, and the 99 points are derived from those.
    """
    group_cols = list(group_cols)
    by_index = counts.groupBy(*group_cols, grid_index(F.col(PROBA)).alias("_j")).agg(
        F.sum("_pos").cast("long").alias("_p"), F.sum("_neg").cast("long").alias("_n")
    )
    per_group = by_index.groupBy(*group_cols).agg(F.collect_list(F.struct("_j", "_p", "_n")).alias("_bins"))

    def at(i):
        above = F.filter("_bins", lambda b: b["_j"] > i)
        below = F.filter("_bins", lambda b: b["_j"] <= i)
        total = lambda arr, f: F.aggregate(arr, F.lit(0).cast("long"), lambda acc, b: acc + b[f])
        return F.struct(
            i.alias("i"),
            total(above, "_p").alias("tp"), total(above, "_n").alias("fp"),
            total(below, "_p").alias("fn"), total(below, "_n").alias("tn"),
        )

    grid = F.array(*[F.lit(t) for t in GRID])
    points = per_group.select(*group_cols, F.explode(F.transform(F.sequence(F.lit(0), F.lit(len(GRID) - 1)), at)).alias("pt"))
    out = points.select(
        *group_cols,
        F.element_at(grid, F.col("pt.i") + 1).alias("threshold"),
        "pt.tp", "pt.fp", "pt.fn", "pt.tn",
    )
    return out.select(
        *group_cols, "threshold", "tp", "fp", "fn", "tn",
        zero_if_undefined(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        zero_if_undefined(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
        (F.lit(float(costs.false_negative)) * F.col("fn") + F.lit(float(costs.false_positive)) * F.col("fp")).alias("cost"),
    )


def select_threshold(sweep: DataFrame, group_cols=()) -> DataFrame:
    """Grid threshold of least cost per group; the lowest threshold wins a tie."""
    group_cols = list(group_cols)
    best = sweep.groupBy(*group_cols).agg(F.min(F.struct("cost", "threshold", "tp", "fp", "fn", "tn")).alias("_b"))
    return best.select(*group_cols, "_b.threshold", "_b.cost", "_b.tp", "_b.fp", "_b.fn", "_b.tn")
