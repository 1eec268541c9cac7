"""Dashboard reports over the summary tables, per UTC day of the window start.

Ratios use decimal arithmetic and round half-up, as the dashboard shows them.
Top-k lists are computed in two stages (a local top-k per hash bucket of the
ranked key, then a global top-k over those candidates), so no single task
sorts a whole day's keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.text import source_weight
from martflow.functions.timefmt import text_date, text_hour
from martflow.operators.visits import VISITOR_MEASURES


# What the dashboard compares between new and returning visitors.
COMPARED = ("uv", "pv", "bounce_rate", "avg_session_s", "pages_per_session")


def by_day(stats: DataFrame) -> DataFrame:
    """Add ``dt``, the UTC date of the window start ``stt``."""
    return stats.withColumn("dt", text_date(F.col("stt")))


def visitor_totals(stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (by_day(stats).groupBy("dt", *keys)
                         .agg(*[F.sum(m).cast("bigint").alias(m) for m in VISITOR_MEASURES]))


def _dec(c: Column) -> Column:
    return c.cast("decimal(20,0)")


def ratio(num: Column, den: Column, places: int, scale: int = 1) -> Column:
    """``round(num * scale / den, places)`` half-up, in decimals."""
    return F.round(_dec(num) * F.lit(scale) / _dec(den), places)


def bounce_rate(uj: Column, sv: Column) -> Column:
    return ratio(uj, sv, 2, 100)


def seconds_per_session(dur: Column, sv: Column) -> Column:
    """Milliseconds per session rounded to whole ms, then seconds rounded to one place."""
    return F.round(F.round(_dec(dur) / _dec(sv), 0) / F.lit(1000), 1)


def pages_per_session(pv: Column, sv: Column) -> Column:
    return ratio(pv, sv, 2)


def guarded(value: Column, uv: Column, sv: Column) -> Column:
    """The dashboard shows 0 when there were no visitors or no sessions."""
    return F.when((uv == 0) | (sv == 0) | uv.isNull() | sv.isNull(), F.lit(0)).otherwise(value)


def visitor_ratios(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    uv, pv, sv, uj, dur = (F.col(c) for c in ("uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum"))
    return totals.select(
        "dt", *keys,
        guarded(bounce_rate(uj, sv), uv, sv).cast("decimal(20,2)").alias("bounce_rate"),
        guarded(seconds_per_session(dur, sv), uv, sv).cast("decimal(20,1)").alias("avg_session_s"),
        guarded(pages_per_session(pv, sv), uv, sv).cast("decimal(20,2)").alias("pages_per_session"))


def new_vs_returning(stats: DataFrame) -> DataFrame:
    """Five dashboard metrics per day, new visitors (``is_new = '1'``) against all others."""
    side = F.when(F.col("is_new") == F.lit("1"), F.lit("new")).otherwise(F.lit("old"))
    day = by_day(stats).withColumn("side", side)
    sums = []
    for s in ("new", "old"):
        for m in VISITOR_MEASURES:
            sums.append(F.sum(F.when(F.col("side") == s, F.col(m)).otherwise(F.lit(0))).cast("bigint").alias(f"{s}_{m}"))
    t = day.groupBy("dt").agg(*sums)

    def metrics(s):
        uv, pv, sv, uj, dur = (F.col(f"{s}_{m}") for m in VISITOR_MEASURES)
        return [uv.cast("decimal(20,2)"), pv.cast("decimal(20,2)"),
                guarded(bounce_rate(uj, sv), uv, sv).cast("decimal(20,2)"),
                guarded(seconds_per_session(dur, sv), uv, sv).cast("decimal(20,2)"),
                guarded(pages_per_session(pv, sv), uv, sv).cast("decimal(20,2)")]

    rows = F.array(*[F.struct(F.lit(n).alias("metric"), a.alias("new_value"), b.alias("old_value"))
                     for n, a, b in zip(COMPARED, metrics("new"), metrics("old"))])
    return t.select("dt", F.inline(rows))


def hourly_visitors(stats: DataFrame) -> DataFrame:
    """All 24 hours of every day with traffic; hours without rows are 0."""
    day = by_day(stats).withColumn("hr", text_hour(F.col("stt")))
    per_hour = (day.groupBy("dt", "hr")
                   .agg(F.sum("uv_ct").cast("bigint").alias("uv_ct"), F.sum("pv_ct").cast("bigint").alias("pv_ct"),
                        F.sum("uj_ct").cast("bigint").alias("uj_ct"),
                        F.sum(F.when(F.col("is_new") == F.lit("1"), F.col("uv_ct")).otherwise(F.lit(0)))
                         .cast("bigint").alias("new_uv")))
    # At most 24 hours per day: a per-day map fills the missing hours without a join.
    per_day = per_hour.groupBy("dt").agg(F.map_from_entries(F.collect_list(
        F.struct("hr", F.struct("uv_ct", "pv_ct", "uj_ct", "new_uv")))).alias("m"))
    hours = per_day.select("dt", "m", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("h")).select(
        "dt", F.lpad(F.col("h").cast("string"), 2, "0").alias("hr"), "m")
    value = F.col("m")[F.col("hr")]
    return hours.select("dt", "hr", *[F.coalesce(value[c], F.lit(0)).cast("bigint").alias(c)
                                      for c in ("uv_ct", "pv_ct", "uj_ct", "new_uv")])


def day_sum(stats: DataFrame, measure: str) -> DataFrame:
    """A day's total of one measure and the number of summary rows behind it."""
    return (by_day(stats).groupBy("dt")
                         .agg(F.sum(measure).cast("bigint").alias(measure),
                              F.count(F.lit(1)).alias("row_ct")))


def channel_bounce(stats: DataFrame) -> DataFrame:
    t = by_day(stats).groupBy("dt", "ch").agg(F.sum("sv_ct").cast("bigint").alias("sv_ct"),
                                                F.sum("uj_ct").cast("bigint").alias("uj_ct"))
    rate = F.when(F.col("sv_ct") == 0, F.lit(0)).otherwise(bounce_rate(F.col("uj_ct"), F.col("sv_ct")))
    return t.select("dt", "ch", "sv_ct", "uj_ct", rate.cast("decimal(10,2)").alias("bounce_rate"))


def top_k(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], key: str, k: int,
          spread: int = 64) -> DataFrame:
    """The first ``k`` rows per group in ``order``, with ``rank`` (1-based).

    Stage one keeps the top ``k`` within each (group, hash bucket of ``key``);
    stage two ranks only those candidates.  Exact, since each key lives in one
    bucket.
    """
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(spread))
    local = Window.partitionBy(*group_cols, bucket).orderBy(*order)
    candidates = df.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k).drop("_r")
    overall = Window.partitionBy(*group_cols).orderBy(*order)
    return (candidates.withColumn("rank", F.row_number().over(overall).cast("int"))
                      .where(F.col("rank") <= k))


def gmv(product_stats: DataFrame) -> DataFrame:
    return (by_day(product_stats).groupBy("dt")
                                 .agg(F.coalesce(F.sum("order_amount"), F.lit(0)).cast("decimal(16,2)").alias("gmv")))


def province_sales(province_stats: DataFrame) -> DataFrame:
    return (by_day(province_stats).groupBy("dt", "province_id", "province_name")
                                  .agg(F.sum("order_amount").cast("decimal(16,2)").alias("order_amount"),
                                       F.sum("order_count").cast("bigint").alias("order_count")))


def top_brands(product_stats: DataFrame, k: int = 5) -> DataFrame:
    amounts = (by_day(product_stats).groupBy("dt", "tm_name")
                                    .agg(F.sum("order_amount").cast("decimal(16,2)").alias("order_amount")))
    ranked = top_k(amounts, ["dt"], [F.col("order_amount").desc(), F.col("tm_name").asc_nulls_last()],
                   "tm_name", k)
    return ranked.select("dt", "rank", "tm_name", "order_amount")


def top_keywords(keyword_stats: DataFrame, k: int = 20) -> DataFrame:
    """Most searched keywords per day.  Ranked by the plain count; the source-weighted
    score is shown alongside."""
    t = (by_day(keyword_stats).groupBy("dt", "keyword")
                              .agg(F.sum("ct").alias("total"),
                                   F.sum(F.col("ct") * source_weight(F.col("source"))).cast("bigint").alias("score")))
    ranked = top_k(t, ["dt"], [F.col("total").desc(), F.col("keyword").asc()], "keyword", k)
    return ranked.select("dt", "rank", "keyword", "score")


def brand_refunds(product_stats: DataFrame) -> DataFrame:
    t = (by_day(product_stats).groupBy("dt", "tm_id")
                              .agg(F.sum("order_amount").cast("decimal(16,2)").alias("order_amount"),
                                   F.sum("refund_amount").cast("decimal(16,2)").alias("refund_amount"),
                                   F.sum("refund_order_ct").cast("bigint").alias("refund_order_ct")))
    r = F.when(F.col("order_amount") == 0, F.lit(None)).otherwise(
        F.round(F.col("refund_amount").cast("decimal(20,2)") / F.col("order_amount").cast("decimal(20,2)"), 4))
    return t.select("dt", "tm_id", "order_amount", "refund_amount", "refund_order_ct",
                    r.cast("decimal(20,4)").alias("refund_ratio"))
