"""Visitor work on the page-view log: daily visits, bounces, ten-second statistics.

* A *daily visit* is a device's first entry page of a UTC day.
* A *bounce* is an entry page whose device shows no further page within the
  timeout, or whose very next page is itself an entry.
* Visitor statistics sum page views, sessions, visits, bounces and time on
  page per ten-second window and ``(vc, ch, ar, is_new)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.timefmt import format_ts, ms_to_date, rowtime
from martflow.operators.logs import is_entry
from martflow.operators.ordered import with_next_row, with_running_count, with_running_max_before

VISITOR_KEYS = ["vc", "ch", "ar", "is_new"]
# Device fields a detected visit or bounce carries; the new flag is marked afterwards.
RAW_KEYS = ["vc", "ch", "ar", "is_new_raw"]
VISITOR_MEASURES = ["uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum"]


def _keys(pages: DataFrame) -> list[str]:
    return VISITOR_KEYS if "is_new" in pages.columns else RAW_KEYS


def unique_visits(pages: DataFrame) -> DataFrame:
    """Each device's first entry page per UTC day, smallest ``(ts, seq)`` winning.

    A grouped minimum over ``(mid, day)``: partial aggregation keeps a hot
    device from landing in one task.  The winning row's device fields ride in
    the minimum, so no join back is needed.
    """
    keys = _keys(pages)
    first = (pages.where(is_entry())
                  .groupBy("mid", ms_to_date(F.col("ts")).alias("visit_date"))
                  .agg(F.min(F.struct("ts", "seq", *keys)).alias("f")))
    return first.select(F.col("f.seq").alias("seq"), "mid", "visit_date", F.col("f.ts").alias("ts"),
                        *[F.col(f"f.{k}").alias(k) for k in keys])


def bounces(pages: DataFrame, timeout_ms: int = 10_000, bucket_ms: int = 60_000) -> DataFrame:
    """Entry pages not followed by another page of the same device within ``timeout_ms``.

    Pages of a device are ordered by ``(ts, seq)``.  An entry bounces when the
    next page does not exist, comes ``timeout_ms`` or more later, or is itself
    an entry.  The successor search is split into time buckets per device
    (see :func:`with_next_row`), so a hot device spreads over many tasks.
    """
    keys = _keys(pages)
    flagged = pages.select("seq", "mid", "ts", *keys, is_entry().alias("is_entry"))
    nxt = with_next_row(flagged, ["mid"], "ts", "seq", carry=["is_entry"], bucket_ms=bucket_ms)
    bounced = F.col("is_entry") & (
        F.col("next_ts").isNull()
        | (F.col("next_ts") - F.col("ts") >= F.lit(timeout_ms))
        | F.col("next_is_entry"))
    return nxt.where(bounced).select("seq", "mid", "ts", *keys)


def visitor_measures(pages: DataFrame, visits: DataFrame, bounced: DataFrame) -> DataFrame:
    """Page views, daily visits and bounces in one measure shape.

    Pages: ``pv_ct = 1``, ``sv_ct = 1`` for an entry, ``dur_sum = during_time``.
    Visits: ``uv_ct = 1``.  Bounces: ``uj_ct = 1``.  Other measures are 0.
    """
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")

    def shape(df, source, uv, pv, sv, uj, dur):
        # A stream keeps its watermarked event-time column through the union.
        timed = ["rowtime"] if "rowtime" in df.columns else []
        return df.select(F.lit(source).alias("source"), "seq", *VISITOR_KEYS,
                         uv.alias("uv_ct"), pv.alias("pv_ct"), sv.alias("sv_ct"),
                         uj.alias("uj_ct"), dur.alias("dur_sum"), "ts", *timed)

    page = shape(pages, "page", zero, one, F.when(is_entry(), one).otherwise(zero), zero,
                 F.coalesce(F.col("during_time"), zero))
    visit = shape(visits, "visit", one, zero, zero, zero, zero)
    bounce = shape(bounced, "bounce", zero, zero, zero, one, zero)
    return page.unionByName(visit).unionByName(bounce)


def with_rowtime(df: DataFrame, ts_col: str = "ts", delay: str | None = None) -> DataFrame:
    """Add the event-time column ``rowtime``; on a stream, also a watermark ``delay`` behind it."""
    out = df if "rowtime" in df.columns else df.withColumn("rowtime", rowtime(F.col(ts_col)))
    if df.isStreaming and delay is not None and "rowtime" not in df.columns:
        out = out.withWatermark("rowtime", delay)
    return out


def visitor_stats(measures: DataFrame, window: str = "10 seconds", delay: str = "1 second") -> DataFrame:
    """Ten-second visitor statistics per ``(vc, ch, ar, is_new)``.

    Windows are tumbling and epoch-aligned; nulls form their own group and text
    is compared verbatim.  ``ts`` is the smallest event time of the group.
    A streaming input must carry a watermark on ``rowtime``.
    """
    timed = with_rowtime(measures, "ts", delay)
    agg = (timed.groupBy(F.window("rowtime", window).alias("w"), *VISITOR_KEYS)
                .agg(*[F.sum(m).cast("bigint").alias(m) for m in VISITOR_MEASURES],
                     F.min("ts").alias("ts")))
    return agg.select(format_ts(F.col("w.start")).alias("stt"), format_ts(F.col("w.end")).alias("edt"),
                      *VISITOR_KEYS, *VISITOR_MEASURES, "ts")


def device_daily_activity(pages: DataFrame, bounced: DataFrame) -> DataFrame:
    """Per device and UTC day: page views, sessions, bounces and time on page."""
    zero = F.lit(0).cast("bigint")
    page = pages.select("mid", "ts", F.lit(1).cast("bigint").alias("pv"),
                        F.when(is_entry(), 1).otherwise(0).cast("bigint").alias("sv"), zero.alias("uj"),
                        F.coalesce(F.col("during_time"), zero).alias("dur"))
    bounce = bounced.select("mid", "ts", zero.alias("pv"), zero.alias("sv"),
                            F.lit(1).cast("bigint").alias("uj"), zero.alias("dur"))
    return (page.unionByName(bounce)
                .groupBy("mid", ms_to_date(F.col("ts")).alias("dt"))
                .agg(F.sum("pv").alias("pv_ct"), F.sum("sv").alias("sv_ct"),
                     F.sum("uj").alias("uj_ct"), F.sum("dur").alias("dur_sum")))


def late_page_views(pages: DataFrame, window_ms: int = 10_000, delay_ms: int = 1_000,
                    bucket_rows: int = 1 << 20) -> DataFrame:
    """Page views whose window had closed when they arrived.

    In arrival (``seq``) order, the watermark before a row is the largest ``ts``
    seen so far minus ``delay_ms``.  A row is late when its window end is at or
    before that watermark.  The running maximum is computed per range of
    sequence numbers (see :func:`with_running_max_before`).
    """
    x = with_running_max_before(pages.select("seq", "mid", "ts"), "seq", "ts", "_max_before",
                                bucket_rows=bucket_rows)
    watermark = F.col("_max_before") - F.lit(delay_ms)
    window_end = F.col("ts") - F.pmod(F.col("ts"), F.lit(window_ms)) + F.lit(window_ms)
    return x.where(window_end <= watermark).select("seq", "mid", "ts", watermark.alias("watermark_ms"))


def page_flow(pages: DataFrame) -> DataFrame:
    """Per UTC day, how many page views went from each page to each next page.

    Entry pages count under an empty ``from_page``.
    """
    return (pages.groupBy(ms_to_date(F.col("ts")).alias("dt"),
                          F.coalesce(F.col("last_page_id"), F.lit("")).alias("from_page"),
                          F.col("page_id").alias("to_page"))
                 .agg(F.count(F.lit(1)).alias("views")))


def sessions(pages: DataFrame, bucket_ms: int = 60_000) -> DataFrame:
    """Sessions: a device's pages from an entry page up to its next entry, in ``(ts, seq)`` order.

    One row per session: mid, session_no, ch (of the entry), start_ts, pages, dur_ms.  Pages seen
    before a device's first entry belong to no session.  Session numbers come from a running
    count of entries per device, split into time buckets (:func:`with_running_count`).
    """
    flagged = pages.select("seq", "mid", "ts", "ch", "during_time", is_entry().alias("is_entry"))
    numbered = with_running_count(flagged, ["mid"], "ts", "seq", "is_entry", "session_no", bucket_ms)
    return (numbered.where(F.col("session_no") > 0)
                    .groupBy("mid", "session_no")
                    .agg(F.min_by("ch", F.struct("ts", "seq")).alias("ch"),
                         F.min("ts").alias("start_ts"),
                         F.count(F.lit(1)).alias("pages"),
                         F.sum(F.coalesce(F.col("during_time"), F.lit(0))).alias("dur_ms")))


def session_pages_day(session_rows: DataFrame) -> DataFrame:
    """Per UTC day of the session start and channel: sessions, pages, pages per session
    (half-up, two places) and time on page."""
    t = (session_rows.groupBy(ms_to_date(F.col("start_ts")).alias("dt"), "ch")
                     .agg(F.count(F.lit(1)).alias("sessions"), F.sum("pages").cast("bigint").alias("pages"),
                          F.sum("dur_ms").cast("bigint").alias("dur_ms")))
    per = F.round(F.col("pages").cast("decimal(20,0)") / F.col("sessions").cast("decimal(20,0)"), 2)
    return t.select("dt", "ch", "sessions", "pages", per.cast("decimal(20,2)").alias("pages_per_session"), "dur_ms")


def device_retention(logs: DataFrame) -> DataFrame:
    """Per UTC day on which devices were first seen, how many were active on each later day.

    ``logs`` holds launches and page views; lines without a device or time are left out.
    """
    days = (logs.where(F.col("mid").isNotNull() & F.col("ts").isNotNull())
                .select("mid", ms_to_date(F.col("ts")).alias("dt")).distinct())
    first = F.min("dt").over(Window.partitionBy("mid"))
    active = (days.withColumn("cohort_dt", first)
                  .groupBy("cohort_dt", F.date_diff("dt", "cohort_dt").alias("days_after"))
                  .agg(F.count(F.lit(1)).alias("active_devices")))
    # All devices of a cohort are active on its first day.
    size = F.max(F.when(F.col("days_after") == 0, F.col("active_devices"))).over(Window.partitionBy("cohort_dt"))
    share = F.round(F.col("active_devices").cast("decimal(20,0)") * 100 / F.col("cohort_devices").cast("decimal(20,0)"), 2)
    return (active.withColumn("cohort_devices", size)
                  .select("cohort_dt", "days_after", "cohort_devices", "active_devices", share.alias("retention_pct")))
