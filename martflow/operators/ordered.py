"""Order-dependent operators that stay parallel under skew.

A window partitioned only by device puts a device's whole history in one
task; with one test device sending a tenth (or more) of all traffic that task
becomes the job.  The helpers here split ordered work into buckets — time
buckets within a device, or ranges of an arrival sequence — and carry what
crosses a bucket boundary in one small extra row per bucket (a *probe*),
found by an aggregate that combines map-side.  No group is ever gathered whole
and no join against the big side is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_bucket"
_PROBE = "_probe"


def with_next_row(df: DataFrame, group_cols: Sequence[str], ts_col: str, seq_col: str,
                  carry: Sequence[str] = (), bucket_ms: int = 60_000) -> DataFrame:
    """Add ``next_<c>`` for ``ts_col``, ``seq_col`` and each ``carry`` column: the values
    of the following row of the same group in ``(ts, seq)`` order, null for the last row.

    Rows are windowed per ``(group, ts // bucket_ms)``.  The last row of a bucket
    sees, as its successor, the first row of the group's next non-empty bucket,
    which is appended to the bucket as a probe row.
    """
    group_cols = list(group_cols)
    carried = [ts_col, seq_col, *carry]
    base = (df.withColumn(_BUCKET, F.floor(F.col(ts_col) / F.lit(bucket_ms)))
              .withColumn(_PROBE, F.lit(False)))
    heads = (base.groupBy(*group_cols, _BUCKET)
                 .agg(F.min(F.struct(*carried)).alias("_head")))
    by_bucket = Window.partitionBy(*group_cols).orderBy(_BUCKET)
    probes = (heads.select(*group_cols, _BUCKET, F.lead("_head").over(by_bucket).alias("_next_head"))
                   .where(F.col("_next_head").isNotNull())
                   .select(*group_cols, _BUCKET,
                           *[F.col(f"_next_head.{c}").alias(c) for c in carried],
                           F.lit(True).alias(_PROBE)))
    rows = base.unionByName(probes, allowMissingColumns=True)
    in_bucket = Window.partitionBy(*group_cols, _BUCKET).orderBy(ts_col, seq_col)
    return (rows.select("*", *[F.lead(c).over(in_bucket).alias(f"next_{c}") for c in carried])
                .where(~F.col(_PROBE))
                .drop(_BUCKET, _PROBE))


def with_running_max_before(df: DataFrame, seq_col: str, value_col: str, out_col: str,
                            bucket_rows: int = 1 << 20) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` over all rows with a smaller ``seq``
    (null for the first row), across the whole table.

    The table is cut into ranges of ``bucket_rows`` sequence numbers.  Each range
    gets a probe row carrying the maximum of all earlier ranges (a prefix maximum
    over one summary row per range), so every range is scanned by its own task.
    """
    base = (df.withColumn(_BUCKET, F.floor(F.col(seq_col) / F.lit(bucket_rows)))
              .withColumn(_PROBE, F.lit(False)))
    per_bucket = base.groupBy(_BUCKET).agg(F.max(value_col).alias("_bmax"))
    earlier = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    probes = (per_bucket.select(_BUCKET, F.max("_bmax").over(earlier).alias(value_col))
                        .where(F.col(value_col).isNotNull())
                        .select(_BUCKET, value_col,
                                (F.col(_BUCKET) * F.lit(bucket_rows) - F.lit(1)).alias(seq_col),
                                F.lit(True).alias(_PROBE)))
    rows = base.unionByName(probes, allowMissingColumns=True)
    before = (Window.partitionBy(_BUCKET).orderBy(F.col(_PROBE).desc(), seq_col)
                    .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn(out_col, F.max(value_col).over(before))
                .where(~F.col(_PROBE))
                .drop(_BUCKET, _PROBE))


def with_global_position(df: DataFrame, phase_col: str, seq_col: str, out_col: str,
                         bucket_rows: int = 1 << 20) -> DataFrame:
    """Add ``out_col``: the 1-based position of each row in ``(phase, seq)`` order.

    ``seq`` must be unique.  Rows are cut into ``(phase, seq range)`` buckets; a
    running count over one summary row per bucket gives each bucket's offset,
    which a probe row hands to the bucket's window.
    """
    base = (df.withColumn(_BUCKET, F.floor(F.col(seq_col) / F.lit(bucket_rows)))
              .withColumn(_PROBE, F.lit(False)))
    sizes = base.groupBy(phase_col, _BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy(phase_col, _BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    probes = sizes.select(phase_col, _BUCKET,
                          F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
                          F.lit(True).alias(_PROBE))
    rows = base.unionByName(probes, allowMissingColumns=True)
    bucket = Window.partitionBy(phase_col, _BUCKET)
    ordered = bucket.orderBy(F.col(_PROBE).desc(), seq_col)
    return (rows.withColumn("_off", F.max("_offset").over(bucket))
                .withColumn(out_col, F.row_number().over(ordered) - F.lit(1) + F.col("_off"))
                .where(~F.col(_PROBE))
                .drop(_BUCKET, _PROBE, "_off", "_offset"))


def with_running_count(df: DataFrame, group_cols: Sequence[str], ts_col: str, seq_col: str, flag_col: str,
                       out_col: str, bucket_ms: int = 60_000) -> DataFrame:
    """Add ``out_col``: how many rows of the same group up to and including this one, in
    ``(ts, seq)`` order, have ``flag_col`` set.

    Counts per ``(group, ts // bucket_ms)`` are summed over earlier buckets (one
    summary row per bucket) and handed to each bucket's window by a probe row.
    """
    group_cols = list(group_cols)
    flag = F.when(F.col(flag_col), 1).otherwise(0)
    base = (df.withColumn(_BUCKET, F.floor(F.col(ts_col) / F.lit(bucket_ms)))
              .withColumn(_PROBE, F.lit(False)))
    per_bucket = base.groupBy(*group_cols, _BUCKET).agg(F.sum(flag).alias("_n"))
    earlier = Window.partitionBy(*group_cols).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    probes = per_bucket.select(*group_cols, _BUCKET, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
                               F.lit(True).alias(_PROBE))
    rows = base.unionByName(probes, allowMissingColumns=True)
    bucket = Window.partitionBy(*group_cols, _BUCKET)
    upto = bucket.orderBy(F.col(_PROBE).desc(), ts_col, seq_col).rowsBetween(Window.unboundedPreceding, 0)
    counted = F.sum(F.when(F.col(_PROBE), 0).otherwise(flag)).over(upto)
    return (rows.withColumn(out_col, (F.max("_offset").over(bucket) + counted).cast("bigint"))
                .where(~F.col(_PROBE))
                .drop(_BUCKET, _PROBE, "_offset"))


def with_values_before(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], columns: Sequence[str],
                       bucket: Column) -> DataFrame:
    """Add ``before_<c>`` for each of ``columns``: its last non-null value in the rows of the same
    group that come earlier in ``order_cols``, null if there is none.

    ``bucket`` cuts a group's rows into ranges and must not fall in that order.  Each
    range gets a probe row with the values left by all earlier ranges (found from one
    summary row per range), so a group with very many rows is spread over tasks.
    """
    group_cols = list(group_cols)
    base = df.withColumn(_BUCKET, bucket).withColumn(_PROBE, F.lit(False))
    place = F.struct(*order_cols)
    ends = base.groupBy(*group_cols, _BUCKET).agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), place)).alias(c) for c in columns])
    earlier = Window.partitionBy(*group_cols).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    probes = ends.select(*group_cols, _BUCKET, *[F.last(c, ignorenulls=True).over(earlier).alias(c) for c in columns],
                         F.lit(True).alias(_PROBE))
    rows = base.unionByName(probes, allowMissingColumns=True)
    before = (Window.partitionBy(*group_cols, _BUCKET).orderBy(F.col(_PROBE).desc(), *order_cols)
                    .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.select("*", *[F.last(c, ignorenulls=True).over(before).alias(f"before_{c}") for c in columns])
                .where(~F.col(_PROBE))
                .drop(_BUCKET, _PROBE))
