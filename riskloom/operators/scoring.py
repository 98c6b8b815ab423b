"""Serving-log handling: current scores, the prediction audit and flag counts.

The log is reduced to one row per transaction with a map-side-combined
aggregate before it meets the transactions, so a transaction scored many
times never skews the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import count_if, is_finite
from riskloom.schema import AMOUNT, BATCH, KEY, LABEL, TIME

PROBA = "proba"
PRED = "pred"

AUDIT_RULES = (
    "missing_score", "unknown_row", "repeated_score", "field_mismatch", "lineage_mismatch",
    "non_finite_score", "invalid_pred", "pred_disagrees",
)


def current_scores(score_log: DataFrame, key_col: str = KEY) -> DataFrame:
    """One row per key: the log row with the latest ``scored_at``, then the higher score (NaN highest).

    Adds ``n_log_rows``, the number of log rows of the key.
    """
    order = ["scored_at", PROBA] + [c for c in score_log.columns if c not in (key_col, "scored_at", PROBA)]
    best = score_log.groupBy(key_col).agg(
        F.max(F.struct(*order)).alias("_s"), F.count(F.lit(1)).alias("n_log_rows")
    )
    return best.select(key_col, *[F.col(f"_s.{c}").alias(c) for c in order], "n_log_rows")


def scored_rows(sliced: DataFrame, score_log: DataFrame, *, key_col: str = KEY, label_col: str = LABEL) -> DataFrame:
    """Transactions with their current score: (key, batch, label, proba, pred, ...).

    Transactions without a log row, or whose current score is null or NaN,
    are left out; the label is the transaction's own.
    """
    cur = current_scores(score_log, key_col).drop(label_col, TIME, AMOUNT)
    rows = sliced.select(key_col, BATCH, label_col)
    # Compressed files understate how large the scores are in memory, so they are merged, never broadcast.
    return rows.join(cur.hint("merge"), on=key_col, how="inner").filter(
        F.col(PROBA).isNotNull() & ~F.isnan(F.col(PROBA))
    )


def log_summary(score_log: DataFrame, expected_model_id: str, expected_threshold: float,
                key_col: str = KEY, label_col: str = LABEL) -> DataFrame:
    """Per key, everything the audit needs from the log, in one combinable aggregate."""
    proba, pred, thr = F.col(PROBA), F.col(PRED), F.col("operating_threshold")
    lineage_bad = ~F.coalesce(
        (F.col("promoted_model_id") == F.lit(expected_model_id)) & (thr == F.lit(float(expected_threshold))), F.lit(False)
    )
    finite = is_finite(proba)
    pred_valid = F.coalesce(pred.isin(0, 1), F.lit(False))
    disagrees = pred_valid & finite & (pred != F.when(proba >= thr, 1).otherwise(0))
    return score_log.groupBy(key_col).agg(
        F.count(F.lit(1)).alias("n_log"),
        F.min(TIME).alias("_t_min"), F.max(TIME).alias("_t_max"),
        F.min(AMOUNT).alias("_a_min"), F.max(AMOUNT).alias("_a_max"),
        F.min(label_col).alias("_c_min"), F.max(label_col).alias("_c_max"),
        count_if(F.col(label_col).isNull()).alias("_c_nulls"),
        count_if(F.col(TIME).isNull() | F.col(AMOUNT).isNull()).alias("_f_nulls"),
        count_if(lineage_bad).alias("_lineage_bad"),
        count_if(~finite).alias("_nonfinite"),
        count_if(~pred_valid).alias("_invalid_pred"),
        count_if(disagrees).alias("_disagrees"),
    )


def prediction_audit(sliced: DataFrame, score_log: DataFrame, *, expected_model_id: str,
                     expected_threshold: float, key_col: str = KEY, label_col: str = LABEL) -> DataFrame:
    """Every violation of the serving log against the transactions and the expected lineage.

    Rules per key: missing_score, unknown_row, repeated_score, field_mismatch
    (time, amount or label differ; a null label differs from a value),
    lineage_mismatch (model id or threshold, exact), non_finite_score,
    invalid_pred (not 0/1), pred_disagrees (valid pred != proba >= the row's
    threshold on a finite score). Returns (row_id, rule, batch), one row per
    distinct violation; batch is null for unknown rows.
    """
    summary = log_summary(score_log, expected_model_id, expected_threshold, key_col, label_col)
    txn = sliced.select(key_col, BATCH, F.col(TIME).alias("_t"), F.col(AMOUNT).alias("_a"), F.col(label_col).alias("_c"),
                        F.lit(True).alias("_in_txn"))
    j = txn.join(summary, on=key_col, how="full_outer")
    in_txn = F.coalesce(F.col("_in_txn"), F.lit(False))
    in_log = F.col("n_log").isNotNull()
    both = in_txn & in_log
    field_bad = both & (
        (F.col("_f_nulls") > 0)
        | ~(F.col("_t_min") == F.col("_t")) | ~(F.col("_t_max") == F.col("_t"))
        | ~(F.col("_a_min") == F.col("_a")) | ~(F.col("_a_max") == F.col("_a"))
        | (F.col("_c_nulls") > 0)
        | ~F.coalesce(F.col("_c_min") == F.col("_c"), F.lit(False))
        | ~F.coalesce(F.col("_c_max") == F.col("_c"), F.lit(False))
    )
    flags = [
        (in_txn & ~in_log, "missing_score"),
        (in_log & ~in_txn, "unknown_row"),
        (in_log & (F.col("n_log") > 1), "repeated_score"),
        (field_bad, "field_mismatch"),
        (in_log & (F.col("_lineage_bad") > 0), "lineage_mismatch"),
        (in_log & (F.col("_nonfinite") > 0), "non_finite_score"),
        (in_log & (F.col("_invalid_pred") > 0), "invalid_pred"),
        (in_log & (F.col("_disagrees") > 0), "pred_disagrees"),
    ]
    rules = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for cond, name in flags]))
    return j.select(key_col, BATCH, F.explode(rules).alias("rule")).select(key_col, "rule", BATCH)


def clean_scores(sliced: DataFrame, score_log: DataFrame, violations: DataFrame, *, key_col: str = KEY,
                 label_col: str = LABEL) -> DataFrame:
    """Log rows of transactions without any violation (exactly one log row each).

    Returns (key, batch, label from the transactions, proba, pred, ...).
    """
    bad = violations.select(key_col).distinct()
    txn = sliced.select(key_col, BATCH, label_col).join(bad, on=key_col, how="left_anti")
    log = score_log.drop(label_col, TIME, AMOUNT)
    fields = [c for c in log.columns if c != key_col]
    # A clean key has exactly one log row. Counting per key first (combined
    # map-side) keeps the copies of a much-repeated key out of the join.
    single = log.groupBy(key_col).agg(F.count(F.lit(1)).alias("_n"), F.max(F.struct(*fields)).alias("_r")).filter(
        F.col("_n") == 1).select(key_col, *[F.col(f"_r.{c}").alias(c) for c in fields])
    return txn.join(single, on=key_col, how="inner")


def flagged_counts(sliced: DataFrame, score_log: DataFrame, *, key_col: str = KEY) -> DataFrame:
    """Rows, scored rows and rows flagged by their current logged prediction, per batch."""
    cur = current_scores(score_log.select(key_col, "scored_at", PROBA, PRED), key_col).select(key_col, PRED)
    j = sliced.select(key_col, BATCH).join(cur.withColumn("_scored", F.lit(True)), on=key_col, how="left")
    agg = j.groupBy(BATCH).agg(
        F.count(F.lit(1)).alias("n_rows"),
        count_if(F.coalesce(F.col("_scored"), F.lit(False))).alias("n_scored"),
        count_if(F.col(PRED) == 1).alias("n_flagged"),
    )
    return agg.withColumn("flag_rate", F.try_divide(F.col("n_flagged").cast("double"), F.col("n_scored")))
