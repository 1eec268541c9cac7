"""Approximate counts for streams too large to count exactly.

Distinct counts use theta sketches: exact while a group holds fewer distinct
values than the sketch's nominal size, about 0.4 % relative error beyond, and
mergeable, so per-window sketches can be stored and combined later.  Heavy
hitters use a frequent-items sketch; quantiles use the percentile
approximation with a fine accuracy setting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# log2 of the sketch's nominal entries: exact below 65,536 distinct values per group.
THETA_LG_NOMINAL = 16
# Items tracked by the frequent-items sketch; the count error is at most a few
# ten-thousandths of the group's total.
TOP_K_TRACKED = 10_000
PERCENTILE_ACCURACY = 10_000


def distinct_estimate(col: Column) -> Column:
    return F.theta_sketch_estimate(F.theta_sketch_agg(col, THETA_LG_NOMINAL)).cast("double")


def approx_distinct(df: DataFrame, group_cols, value_col: str, out: str) -> DataFrame:
    return df.groupBy(*group_cols).agg(distinct_estimate(F.col(value_col)).alias(out))


def approx_top(df: DataFrame, group_cols, item_col: str, k: int, out_item: str, out_count: str) -> DataFrame:
    """Up to ``k`` most frequent items per group with estimated counts."""
    agg = df.groupBy(*group_cols).agg(
        F.expr(f"approx_top_k(`{item_col}`, {int(k)}, {TOP_K_TRACKED})").alias("_top"))
    return agg.select(*group_cols, F.inline("_top")).select(
        *group_cols, F.col("item").alias(out_item), F.col("count").cast("double").alias(out_count))


def approx_quantiles(df: DataFrame, group_cols, value_col: str, probs: dict[str, float]) -> DataFrame:
    names = list(probs)
    agg = df.groupBy(*group_cols).agg(
        F.percentile_approx(F.col(value_col), [probs[n] for n in names], PERCENTILE_ACCURACY).alias("_q"))
    return agg.select(*group_cols, *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])
