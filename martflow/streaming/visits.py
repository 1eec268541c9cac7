"""Visitor jobs on the page stream: daily visits, bounces, ten-second statistics.

* Daily visits: a table by day to which each micro-batch adds the visits that it
  begins or brings forward; the visit of a device and day is the earliest of them,
  so an entry that arrives late still wins.  A replayed batch is skipped.
* Bounces: each device's undecided entry pages wait in the state store until
  the watermark passes ``entry + timeout``; then the entry bounces unless its
  very next page came within the timeout and was not itself an entry.  Other
  pages wait until the watermark passes them, as their entry may still arrive.
  Devices wait in buckets; an event-time timer wakes a bucket when no new page
  arrives.
* Visitor statistics: sums by ten-second window.  A page that changes what was
  counted, as an earlier entry of the day or as the successor of an entry that had
  bounced, takes that measure back from its window.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from martflow.functions.timefmt import NO_DAY, day_part, ms_to_date, rowtime
from martflow.operators import visits
from martflow.operators.logs import is_entry
from martflow.session import ship_package
from martflow.sources.parts import PartTable, bucket_of, values
from martflow.streaming.sums import MOST_FOLDERS, add_sums, closed_windows

HOUR_MS = 3_600_000
VISIT_COLUMNS = "mid string, visit_date date, ts bigint, seq bigint, vc string, ch string, ar string, is_new string"
SEEN_COLUMNS = ["seq", "mid", "ts", "last_page_id", *visits.VISITOR_KEYS]
BOUNCE_COLUMNS = ["seq", "mid", "ts", "vc", "ch", "ar", "is_new"]
DEVICE_BUCKETS = 1024  # whose pages wait together, as a call for each device would take longer than its work
_BUFFER = ["mid", "ts", "seq", "entry", "vc", "ch", "ar", "is_new"]
_BUFFER_STATE = ("mid array<string>, ts array<bigint>, seq array<bigint>, entry array<boolean>, vc array<string>, "
                 "ch array<string>, ar array<string>, is_new array<string>")


def _earliest(visits_: DataFrame, name: str) -> DataFrame:
    return visits_.groupBy("mid", "visit_date").agg(F.min(F.struct("ts", "seq", *visits.VISITOR_KEYS)).alias(name))


def earliest_visits(visits_: DataFrame) -> DataFrame:
    """Per device and day the visit with the smallest ``(ts, seq)``."""
    return _earliest(visits_, "first").select("mid", "visit_date", "first.*")


def changed_visits(pages: DataFrame, known: DataFrame) -> DataFrame:
    """Visits (``first``) that new pages begin or bring forward, each with the one that counted before (``replaced``)."""
    before = _earliest(known, "replaced").select(F.col("mid").alias("_mid"), F.col("visit_date").alias("_date"), "replaced")
    same = F.col("mid").eqNullSafe(F.col("_mid")) & F.col("visit_date").eqNullSafe(F.col("_date"))
    return (_earliest(visits.unique_visits(pages), "first").join(before, same, "left")
            .where(F.col("replaced").isNull() | (F.col("first") < F.col("replaced"))).drop("_mid", "_date"))


def visit_table(spark: SparkSession, table_dir: str) -> PartTable:
    return PartTable(spark, table_dir, VISIT_COLUMNS)


def add_visits(table: PartTable, number: int, pages: DataFrame) -> None:
    """Take the pages of micro-batch ``number`` into the visit table."""
    if number > table.last_write:
        day = day_part(F.col("ts"))
        known = table.read(values(pages, day))
        table.write(number, changed_visits(pages, known).select("mid", "visit_date", "first.*"), day)


def compact_visits(table: PartTable, most: int = MOST_FOLDERS) -> list[str]:
    """Merge the files of days in more than ``most`` folders, and drop the visits that an earlier one has replaced."""
    return table.compact(day_part(F.col("ts")), most, earliest_visits)


def start_unique_visits(pages: DataFrame, table_dir: str, checkpoint: str, trigger: dict):
    """Keep the table of daily visits up to date; its number of files per day stays bounded."""
    table = visit_table(pages.sparkSession, table_dir)

    def upsert(batch: DataFrame, number: int) -> None:
        add_visits(table, number, batch)
        compact_visits(table)

    return (pages.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint).trigger(**trigger).start())


def start_page_tables(pages: DataFrame, root: str, checkpoint: str, trigger: dict, most: int = MOST_FOLDERS):
    """Append page logs to the table ``page_log`` and keep ``unique_visit`` up to date, both by day.

    Days that have come to lie in more than ``most`` folders are merged after each batch.
    """
    spark, day = pages.sparkSession, day_part(F.col("ts"))
    log, visited = PartTable(spark, f"{root}/page_log", pages.schema), visit_table(spark, f"{root}/unique_visit")

    def add(batch: DataFrame, number: int) -> None:
        batch = batch.persist()
        try:
            log.write(number, batch, day)
            add_visits(visited, number, batch)
        finally:
            batch.unpersist()
        log.compact(day, most)
        compact_visits(visited, most)

    return pages.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def page_table_days(spark: SparkSession, root: str) -> DataFrame:
    """Per table of :func:`start_page_tables` and day: rows, devices and the times of the first and last."""
    log = PartTable(spark, f"{root}/page_log").read().select("mid", "ts")
    visited = earliest_visits(PartTable(spark, f"{root}/unique_visit").read()).select("mid", "ts")
    rows = log.withColumn("table_name", F.lit("page_log")).union(visited.withColumn("table_name", F.lit("unique_visit")))
    return (rows.groupBy("table_name", ms_to_date(F.col("ts")).alias("dt"))
                .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("mid").alias("devices"),
                     F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def read_unique_visits(spark: SparkSession, table_dir: str) -> DataFrame:
    """The visit table: one row per ``(mid, visit_date)``."""
    return earliest_visits(PartTable(spark, table_dir).read()).select("seq", "mid", "visit_date", "ts")


def _bounce_processor(timeout_ms: int):
    """Decides the pages of one bucket of devices, all devices at once."""
    def process(key, batches, state):
        frames = [b[_BUFFER] for b in batches]
        if state.exists:
            saved = state.get
            frames.insert(0, pd.DataFrame({c: list(v) for c, v in zip(_BUFFER, saved)}))
        frames = [f for f in frames if len(f)]
        if not frames:
            if state.exists:
                state.remove()
            return
        buf = pd.concat(frames, ignore_index=True)
        device = pd.factorize(buf["mid"])[0]
        order = np.lexsort((buf["seq"], buf["ts"], device))
        buf, device = buf.iloc[order], device[order]
        watermark = state.getCurrentWatermarkMs()
        ts = buf["ts"].to_numpy(dtype="int64")
        entry = buf["entry"].to_numpy(dtype=bool)
        next_ts = np.append(ts[1:], -1)
        has_next = np.append(device[1:] == device[:-1], False)
        next_entry = np.append(entry[1:], False)
        decided = entry & (ts + timeout_ms <= watermark)
        bounced = decided & (~has_next | (next_ts - ts >= timeout_ms) | next_entry)
        waiting = entry & ~decided | (ts > watermark)
        if waiting.any():
            # Of each device, the first page that waits and all after it.
            before = np.cumsum(waiting) - waiting
            rest = buf[waiting | (before > before[np.searchsorted(device, device)])]
            state.update(tuple(rest[c].tolist() for c in _BUFFER))
            state.setTimeoutTimestamp(int(ts[waiting].min()) + timeout_ms)
        elif state.exists:
            state.remove()
        if bounced.any():
            yield buf.loc[bounced, BOUNCE_COLUMNS]
    return process


def bounce_stream(pages: DataFrame, timeout_ms: int = 10_000, delay: str = "2 seconds") -> DataFrame:
    """Bounces from a page stream (one row per bounced entry)."""
    ship_package(pages.sparkSession)
    rows = (pages.select("seq", "mid", "ts", "vc", "ch", "ar", "is_new", is_entry().alias("entry"),
                         rowtime(F.col("ts")).alias("rowtime"), bucket_of("mid", DEVICE_BUCKETS).alias("bucket"))
                 .withWatermark("rowtime", delay))
    schema = T.StructType([T.StructField("seq", T.LongType()), T.StructField("mid", T.StringType()),
                           T.StructField("ts", T.LongType()), T.StructField("vc", T.StringType()),
                           T.StructField("ch", T.StringType()), T.StructField("ar", T.StringType()),
                           T.StructField("is_new", T.StringType())])
    return rows.groupBy("bucket").applyInPandasWithState(
        _bounce_processor(timeout_ms), schema, _BUFFER_STATE, "append", GroupStateTimeout.EventTimeTimeout)


def _near(pages: DataFrame, others: DataFrame, reach_ms: int) -> DataFrame:
    """Rows of ``others`` whose device has one of ``pages`` within ``reach_ms``, and a few more."""
    def slot(ms):
        return F.floor(ms / F.lit(reach_ms))

    ts = F.col("ts")
    wanted = pages.select(F.col("mid").alias("_mid"), F.explode(F.array(slot(ts) - 1, slot(ts), slot(ts) + 1)).alias("_slot"))
    return others.join(wanted.distinct(), F.col("mid").eqNullSafe(F.col("_mid")) & (slot(ts) == F.col("_slot")), "left_semi")


def changed_bounces(pages: DataFrame, known: DataFrame, timeout_ms: int = 10_000) -> tuple[DataFrame, DataFrame]:
    """Entries that bounce now that ``pages`` have joined the ``known`` ones, and entries that no longer do.

    Only pages within the timeout of a new one can change, so no others are looked at.
    """
    before = _near(pages, known, timeout_ms)
    old = visits.bounces(before, timeout_ms)
    new = visits.bounces(before.unionByName(pages.select(before.columns)), timeout_ms)
    return new.join(old, "seq", "left_anti"), old.join(new, "seq", "left_anti")


def start_visitor_sums(pages: DataFrame, root: str, checkpoint: str, trigger: dict, timeout_ms: int = 10_000):
    """Keep ten-second sums of page views, visits and bounces under ``root``; see :func:`read_visitor_stats`.

    Each batch reads the stored visits of its days and the stored pages of its hours.  The sums are written first and
    what they were derived from last, so a batch that is interrupted and comes again finds what it found before.
    """
    spark = pages.sparkSession
    seen = PartTable(spark, f"{root}/pages", pages.select(*SEEN_COLUMNS).schema)
    counted = visit_table(spark, f"{root}/visits")
    sums = PartTable(spark, f"{root}/sums", _visitor_rows(pages, pages, pages).schema)
    hour = F.coalesce(F.floor(F.col("ts") / HOUR_MS).cast("string"), F.lit(NO_DAY))

    def add(batch: DataFrame, number: int) -> None:
        batch = batch.where(F.col("ts").isNotNull()).persist()
        try:
            if number > sums.last_write:
                first = changed_visits(batch, counted.read(values(batch, day_part(F.col("ts")))))
                hours = {str(int(found) + shift) for found in values(batch, hour) for shift in (-1, 0, 1)}
                bounced, kept = changed_bounces(batch, seen.read(hours), timeout_ms)
                gained = _visitor_rows(batch, first.select("first.*"), bounced)
                lost = _visitor_rows(batch.where(F.lit(False)), first.where("replaced is not null").select("replaced.*"), kept)
                taken_back = lost.withColumns({name: -F.col(name) for name in visits.VISITOR_MEASURES})
                add_sums(sums, number, gained.unionByName(taken_back), visits.VISITOR_MEASURES)
            add_visits(counted, number, batch)
            compact_visits(counted)
            seen.write(number, batch, hour)
            seen.compact(hour, MOST_FOLDERS)
        finally:
            batch.unpersist()

    return pages.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def _visitor_rows(pages: DataFrame, visits_: DataFrame, bounced: DataFrame) -> DataFrame:
    return visits.visitor_measures(pages, visits_, bounced).drop("source", "seq")


def read_visitor_stats(spark: SparkSession, root: str, delay_ms: int = 1_000) -> DataFrame:
    """Visitor statistics of the windows that closed ``delay_ms`` ago in event time."""
    return visits.visitor_stats(closed_windows([PartTable(spark, f"{root}/sums")], delay_ms))
