"""Binary search over a sorted array column."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_at_most(bounds: Column, key: Column, max_len: int) -> Column:
    """Number of elements of the ascending array ``bounds`` that are <= ``key``.

    Short arrays use a linear filter; long arrays a binary search of
    ceil(log2(max_len + 1)) steps, so bucketing a row costs O(log B) whatever
    the number of buckets. Works for any orderable key, structs included.
    """
    if max_len <= 16:
        return F.size(F.filter(bounds, lambda b: b <= key))
    steps = max(1, math.ceil(math.log2(max_len + 1)))

    def step(state, _):
        mid = F.floor((state["lo"] + state["hi"]) / 2).cast("int")
        go_right = F.struct((mid + 1).alias("lo"), state["hi"].alias("hi"))
        go_left = F.struct(state["lo"].alias("lo"), mid.alias("hi"))
        return (
            F.when(state["lo"] >= state["hi"], state)
            .when(F.element_at(bounds, mid + 1) <= key, go_right)
            .otherwise(go_left)
        )

    start = F.struct(F.lit(0).alias("lo"), F.size(bounds).alias("hi"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step, lambda s: s["lo"])
