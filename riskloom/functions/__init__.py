"""Column expressions shared by the operators (all JVM-side built-ins)."""

from riskloom.functions.columns import (
    is_finite,
    is_missing,
    safe_ratio,
    zero_if_undefined,
)
from riskloom.functions.search import count_at_most

__all__ = ["is_finite", "is_missing", "safe_ratio", "zero_if_undefined", "count_at_most"]
