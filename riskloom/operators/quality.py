"""Data contracts of transaction tables: checks, offending rows and profiles.

All checks of a dataset (or of every slice and file at once, by grouping)
run as one aggregate: each row-level rule is a conditional count, each
column-level rule a constant of the schema, each distribution rule a small
aggregate. Only the verdict table, a few rows per dataset, is produced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.columns import count_if, is_finite, is_missing
from riskloom.schema import AMOUNT, EXEMPT_COLUMNS, INFERENCE_COLUMNS, LABEL, LABELED_COLUMNS, TIME

BASE_CHECKS = (
    "pandera_schema", "complete_column_set", "numeric_and_finite", "no_nulls",
    "non_negative_time_and_amount", "binary_target",
)
DISTRIBUTION_CHECKS = ("both_target_classes", "fraud_rate_in_range")
MAX_POSITIVE_RATE = 0.05


@dataclass(frozen=True)
class Contract:
    name: str
    columns: tuple

    @staticmethod
    def for_table(df: DataFrame) -> "Contract":
        """Labeled when the table has a label column, else inference."""
        return LABELED if LABEL in df.columns else INFERENCE


LABELED = Contract("labeled", tuple(LABELED_COLUMNS))
INFERENCE = Contract("inference", tuple(INFERENCE_COLUMNS))

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _numeric(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, _NUMERIC)


def _as_double(df: DataFrame, c: str) -> Column:
    return F.col(c).cast("double") if _numeric(df, c) else F.col(c).try_cast("double")


def row_rules(df: DataFrame, contract: Contract) -> dict[str, Column]:
    """Row-level violation predicates (never null) of the checks that have them."""
    present = [c for c in contract.columns if c in df.columns]
    other = [c for c in df.columns if c not in EXEMPT_COLUMNS]
    false = F.lit(False)

    def any_of(preds):
        out = false
        for p in preds:
            out = out | p
        return out

    non_finite = any_of([~is_finite(_as_double(df, c)) for c in present])
    missing = any_of([is_missing(F.col(c)) if _numeric(df, c) else F.col(c).isNull() for c in other])

    def negative(c):
        if c not in df.columns:
            return false
        x = _as_double(df, c)
        return is_missing(x) | F.coalesce(x < 0, false)

    neg = negative(TIME) | negative(AMOUNT)
    if LABEL in df.columns:
        y = _as_double(df, LABEL)
        bad_label = F.coalesce(y.isNotNull() & ~y.isin(0.0, 1.0), false)
        schema_label = F.coalesce(~y.isin(0.0, 1.0), F.lit(True)) if LABEL in contract.columns else false
    else:
        bad_label = false
        schema_label = false
    return {
        "numeric_and_finite": non_finite,
        "no_nulls": missing,
        "non_negative_time_and_amount": neg,
        "binary_target": bad_label,
        "pandera_schema": non_finite | neg | schema_label,
    }


def column_rules(df: DataFrame, contract: Contract) -> dict[str, bool]:
    """Checks decided by the schema alone (True = the schema allows passing)."""
    names = [c for c in df.columns if c not in EXEMPT_COLUMNS]
    complete = sorted(names) == sorted(contract.columns) and len(names) == len(contract.columns)
    numeric = all(c in df.columns and _numeric(df, c) for c in contract.columns)
    has_time_amount = TIME in df.columns and AMOUNT in df.columns
    return {
        "complete_column_set": complete,
        "numeric_and_finite": numeric,
        "no_nulls": True,
        "non_negative_time_and_amount": has_time_amount,
        "binary_target": True,
        "pandera_schema": complete,
    }


def check_aggregates(df: DataFrame, contract: Contract) -> list[Column]:
    """Aggregates of one grouped pass: rows, violations per rule, label stats."""
    rules = row_rules(df, contract)
    any_bad = F.lit(False)
    for pred in rules.values():
        any_bad = any_bad | pred
    aggs = [F.count(F.lit(1)).alias("_rows"), count_if(any_bad).alias("_bad_any")]
    aggs += [count_if(pred).alias(f"_bad_{name}") for name, pred in rules.items()]
    if LABEL in df.columns:
        y = F.col(LABEL)
        aggs += [F.countDistinct(y).alias("_classes"), count_if(y == 1).alias("_positives")]
    else:
        aggs += [F.lit(0).cast("long").alias("_classes"), F.lit(0).cast("long").alias("_positives")]
    return aggs


def verdict_rows(df: DataFrame, contract: Contract, distribution: bool) -> Column:
    """An array of (check, passed, n_bad_rows) built from :func:`check_aggregates` columns."""
    cols = column_rules(df, contract)
    entries = []
    for name in BASE_CHECKS:
        if name == "complete_column_set":
            passed = F.lit(cols[name]) & F.col("_rows").isNotNull()
            n_bad = F.lit(0).cast("long")
        else:
            bad = F.col(f"_bad_{name}")
            passed = F.lit(cols[name]) & (bad == 0)
            n_bad = bad
        entries.append(F.struct(F.lit(name).alias("check"), passed.alias("passed"), n_bad.cast("long").alias("n_bad_rows")))
    if distribution:
        rate = F.try_divide(F.col("_positives").cast("double"), F.col("_rows"))
        both = F.col("_classes") == 2
        in_range = F.coalesce((rate > 0) & (rate <= F.lit(MAX_POSITIVE_RATE)), F.lit(False))
        zero = F.lit(0).cast("long")
        entries.append(F.struct(F.lit("both_target_classes").alias("check"), both.alias("passed"), zero.alias("n_bad_rows")))
        entries.append(F.struct(F.lit("fraud_rate_in_range").alias("check"), in_range.alias("passed"), zero.alias("n_bad_rows")))
    arr = F.array(*entries)
    overall = F.struct(
        F.lit("all").alias("check"),
        F.forall(arr, lambda e: e["passed"]).alias("passed"),
        F.col("_bad_any").cast("long").alias("n_bad_rows"),
    )
    return F.concat(arr, F.array(overall))


def contract_report(df: DataFrame, dataset: str, *, contract: Contract | None = None,
                    distribution: bool = False) -> DataFrame:
    """(dataset, check, passed, n_bad_rows) for one table, plus check 'all'."""
    contract = contract or Contract.for_table(df)
    agg = df.agg(*check_aggregates(df, contract))
    return agg.select(F.lit(dataset).alias("dataset"), F.explode(verdict_rows(df, contract, distribution)).alias("v")).select(
        "dataset", "v.check", "v.passed", "v.n_bad_rows"
    )


def grouped_contract_report(df: DataFrame, group_col: str, *, contract: Contract | None = None,
                            distribution: bool = False) -> DataFrame:
    """:func:`contract_report` for every value of ``group_col`` (e.g. every arrival file) in one pass."""
    contract = contract or Contract.for_table(df)
    agg = df.groupBy(group_col).agg(*check_aggregates(df, contract))
    return agg.select(group_col, F.explode(verdict_rows(df, contract, distribution)).alias("v")).select(
        group_col, "v.check", "v.passed", "v.n_bad_rows"
    )


def require_valid(report: DataFrame) -> None:
    """Raise with the failed (dataset, check) names unless every check passed."""
    failed = report.filter(~F.col("passed") & (F.col("check") != "all")).collect()
    if failed:
        names = sorted({f"{r[0]}:{r['check']}" for r in failed})
        raise ValueError("data contract failed: " + ", ".join(names))


def column_profile(df: DataFrame, dataset: str, contract: Contract | None = None) -> DataFrame:
    """Per contract column present: type, null/NaN count, finite range (time, amount, label only),
    and the dataset's row count, positives and positive rate (null without a label)."""
    contract = contract or Contract.for_table(df)
    present = [c for c in (LABELED_COLUMNS) if c in df.columns]
    ranged = (TIME, AMOUNT, LABEL)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    if LABEL in df.columns:
        aggs.append(count_if(F.col(LABEL) == 1).alias("_fraud"))
    for c in present:
        x = F.col(c)
        aggs.append(count_if(is_missing(x) if _numeric(df, c) else x.isNull()).alias(f"_n_{c}"))
        if c in ranged:
            xd = _as_double(df, c)
            fin = F.when(is_finite(xd), xd)
            aggs += [F.min(fin).alias(f"_min_{c}"), F.max(fin).alias(f"_max_{c}")]
    agg = df.agg(*aggs)
    entries = []
    for c in present:
        lo = F.col(f"_min_{c}") if c in ranged else F.lit(None).cast("double")
        hi = F.col(f"_max_{c}") if c in ranged else F.lit(None).cast("double")
        entries.append(F.struct(
            F.lit(c).alias("column"), F.lit(df.schema[c].dataType.simpleString()).alias("dtype"),
            F.col(f"_n_{c}").cast("long").alias("null_count"), lo.alias("min_finite"), hi.alias("max_finite"),
        ))
    fraud = F.col("_fraud").cast("long") if LABEL in df.columns else F.lit(None).cast("long")
    return agg.select(
        F.lit(dataset).alias("dataset"), F.explode(F.array(*entries)).alias("e"),
        F.col("_rows").cast("long").alias("row_count"), fraud.alias("fraud_count"),
    ).select(
        "dataset", "e.column", "e.dtype", "e.null_count", "e.min_finite", "e.max_finite", "row_count", "fraud_count",
        F.try_divide(F.col("fraud_count").cast("double"), F.col("row_count")).alias("fraud_rate"),
    )
