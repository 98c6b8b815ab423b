"""Small plan-shaping helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row table (parameters, a baseline) to every row.

    The one-row side is broadcast and matched on a constant key, so the big
    side is never shuffled and no pairing beyond one row can occur.
    """
    return (
        df.withColumn("_one_key", F.lit(1))
        .join(F.broadcast(one_row.withColumn("_one_key", F.lit(1))), on="_one_key", how="left")
        .drop("_one_key")
    )
