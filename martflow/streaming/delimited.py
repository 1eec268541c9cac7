"""Interval join of two streams of delimited lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.operators.joins import interval_condition
from martflow.sources.delimited import parse_delimited


def join_delimited(left_lines: DataFrame, right_lines: DataFrame, lower_s: int = -5, upper_s: int = 5,
                   lower_open: bool = True, upper_open: bool = True, delay: str = "1 second") -> DataFrame:
    """Join ``id,text,seconds`` lines on id where ``left.t + lower < right.t < left.t + upper``
    (bounds exclusive by default).  Both inputs are watermarked, so the join keeps only
    the rows that can still match.

    Rows meet by id and slot of time, so that a row is compared with those near it, not with
    all of a busy id.  A slot is as long as the range, which therefore reaches into two of them."""
    slot_s = max(upper_s - lower_s, 1)
    left = (parse_delimited(left_lines).withWatermark("rowtime", delay)
            .withColumn("slot", F.floor(F.col("seconds") / slot_s)).alias("l"))
    first = F.floor((F.col("seconds") - upper_s) / slot_s)
    right = (parse_delimited(right_lines).withWatermark("rowtime", delay)
             .withColumn("slot", F.explode(F.array(first, first + 1))).alias("r"))
    in_range = interval_condition(F.col("l.rowtime"), F.col("r.rowtime"), lower_s * 1000, upper_s * 1000,
                                  lower_open, upper_open, timestamps=True)
    cond = (F.col("l.id") == F.col("r.id")) & (F.col("l.slot") == F.col("r.slot")) & in_range
    return left.join(right, cond, "inner").select(
        F.col("l.id").alias("id"), F.col("l.text").alias("left_text"), F.col("l.seconds").alias("left_seconds"),
        F.col("r.text").alias("right_text"), F.col("r.seconds").alias("right_seconds"))
