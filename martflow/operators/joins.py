"""Join helpers: lookups and the interval join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup(facts: DataFrame, dim: DataFrame, fact_key: str, columns: dict[str, str],
           dim_key: str = "id") -> DataFrame:
    """Left lookup: add ``columns`` (dim column -> output name) of the row whose key matches.

    A miss leaves nulls and keeps the fact.
    """
    renamed = dim.select(F.col(dim_key).alias(f"_{fact_key}_key"),
                         *[F.col(src).alias(dst) for src, dst in columns.items()])
    joined = facts.join(renamed, facts[fact_key] == renamed[f"_{fact_key}_key"], "left")
    return joined.drop(f"_{fact_key}_key")


def interval_condition(left_ts: Column, right_ts: Column, lower_ms: int, upper_ms: int,
                       lower_open: bool = False, upper_open: bool = False, timestamps: bool = False) -> Column:
    """``left_ts + lower <= right_ts <= left_ts + upper``; either bound may be exclusive.

    Times are epoch milliseconds, or timestamps when ``timestamps`` is set.
    """
    def offset(ms):
        return F.expr(f"INTERVAL {ms} MILLISECONDS") if timestamps else F.lit(ms)

    lo = left_ts + offset(lower_ms)
    hi = left_ts + offset(upper_ms)
    lower = right_ts > lo if lower_open else right_ts >= lo
    upper = right_ts < hi if upper_open else right_ts <= hi
    return lower & upper


def interval_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  left_ts: str, right_ts: str, lower_ms: int, upper_ms: int,
                  lower_open: bool = False, upper_open: bool = False, how: str = "inner") -> DataFrame:
    """Equi-join on the keys where ``right.ts`` lies within ``[left.ts + lower, left.ts + upper]``.

    Planned as a sort-merge (or hash) join on the key with the time range as a
    residual condition; on streams with watermarks the range bounds the state.
    """
    cond = (left[left_key] == right[right_key]) & interval_condition(
        left[left_ts], right[right_ts], lower_ms, upper_ms, lower_open, upper_open)
    return left.join(right, cond, how)
