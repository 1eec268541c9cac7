"""Streaming jobs: after all input, their tables equal the batch results, across restarts."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from martflow.plans import queries as q
from martflow.plans import streams as st
from martflow.plans.reference_sql import REFERENCE_SQL
from martflow.plans.streams import StreamRun
from martflow.sources.topics import read_topic
from martflow.streaming.cdc import read_snapshot_then_changes, start_snapshot_then_changes
from martflow.streaming.logs import read_output
from martflow.streaming.runner import finish
from tests.builders import change, db_changes
from tests.compare import diff

JSON_COLUMNS = {"before", "after", "after_json", "payload"}


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", ["log_split_stream", "unique_visit_stream", "dim_upsert_stream",
                                  "cdc_replicate_job"])
def test_stream_table_matches_reference(spark, small, name):
    only_spark, only_sql, cols = diff(getattr(st, name)(spark, small), REFERENCE_SQL[name], small)
    assert not only_spark and not only_sql, (cols, only_spark[:5], only_sql[:5])


def _land_in_parts(spark, src_dir, out_dir, table, parts):
    """Copy a raw table into ``parts`` files ordered by seq, as separate arrivals."""
    df = spark.read.parquet(f"{src_dir}/{table}.parquet")
    bounds = df.agg(F.min("seq"), F.max("seq")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    files = []
    for i in range(parts):
        chunk = df.where((F.col("seq") >= lo + i * step) & (F.col("seq") < lo + (i + 1) * step))
        files.append(chunk)
    return files


def test_restart_resumes_without_loss_or_repeats(spark, small, tmp_path):
    source = str(tmp_path / "source")
    parts = _land_in_parts(spark, small, source, "log_lines", 3)
    root = str(tmp_path / "run")
    # First run sees two of three arrivals; the second run, on the same checkpoints, sees the third.
    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.mode("append").parquet(f"{source}/log_lines.parquet")
    first = StreamRun(spark, source, root=root, max_files_per_trigger=1)
    first.split_topic()
    parts[2].coalesce(1).write.mode("append").parquet(f"{source}/log_lines.parquet")
    second = StreamRun(spark, source, root=root, max_files_per_trigger=1)
    topic = second.split_topic()
    pages = read_output(read_topic(spark, topic), "page")
    only_spark, only_sql, cols = diff(pages, REFERENCE_SQL["log_split_stream"], small)
    assert not only_spark and not only_sql, (cols, only_spark[:5], only_sql[:5])


def test_unfixed_streams_agree_with_batch_on_closed_windows(spark, small):
    # Windows still open when the input ends are not emitted; every emitted row equals batch.
    stream_rows = {(r.stt, r.keyword): r.ct for r in st.keyword_stats_stream(spark, small).collect()}
    batch_rows = {(r.stt, r.keyword): r.ct for r in q.keyword_stats_job(spark, small).collect()}
    assert stream_rows and all(batch_rows.get(k) == v for k, v in stream_rows.items())
    wide = {r.detail_id for r in st.order_wide_stream(spark, small).collect()}
    assert wide == {r.detail_id for r in q.order_wide_job(spark, small).collect()}
    bounce = {r.seq for r in st.bounce_stream(spark, small).collect()}
    assert bounce and bounce <= {r.seq for r in q.user_jump_job(spark, small).collect()}


def test_json_view_window_counts_and_late_rows(spark, tmp_path):
    from martflow.sources.topics import json_table_source
    from martflow.streaming.runner import rows_dropped_by_watermark
    src = tmp_path / "keywords"
    src.mkdir()
    # Three arrivals: words at 100 s, then 200 s (the watermark moves to 199 s), then one at 50 s, now late.
    arrivals = [[("a", 100_000), ("b", 101_000)], [("a", 200_000)], [("c", 201_000)], [("late", 50_000)],
                [("d", 300_000)]]
    for i, rows in enumerate(arrivals):
        path = src / f"part-{i}.json"
        path.write_text("".join(f'{{"word": "{w}", "ts": {t}}}\n' for w, t in rows))
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))  # files are read in arrival order
    lines = spark.readStream.format("text").option("maxFilesPerTrigger", 1).load(str(src))
    json_table_source(lines, "word string, ts bigint", F.timestamp_millis(F.col("ts")), "searched", "1 second")
    counts = spark.sql("SELECT window(rowtime, '10 seconds').start AS stt, word, count(*) AS ct "
                       "FROM searched GROUP BY window(rowtime, '10 seconds'), word")
    query = (counts.writeStream.format("parquet").option("path", str(tmp_path / "out"))
             .option("checkpointLocation", str(tmp_path / "ck")).outputMode("append")
             .trigger(availableNow=True).start())
    finish(query)
    words = {r.word for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert {"a", "b"} <= words and "late" not in words
    assert rows_dropped_by_watermark(query) >= 1


def test_snapshot_then_changes_stream_restarts_without_repeating(spark, small, tmp_path):
    source = str(tmp_path / "source")
    changes = spark.read.parquet(f"{small}/db_changes.parquet")
    snapshot = changes.where("op = 'r'")
    later = changes.where("op <> 'r'")
    cut = later.agg(F.percentile_approx("seq", 0.5)).first()[0]
    root = str(tmp_path / "run")
    # The snapshot lands first, then changes arrive in two parts with a restart between them.
    snapshot.coalesce(1).write.mode("append").parquet(f"{source}/db_changes.parquet")
    later.where(F.col("seq") < cut).coalesce(1).write.mode("append").parquet(f"{source}/db_changes.parquet")
    run = StreamRun(spark, source, root=root, max_files_per_trigger=1)
    out, ck = f"{root}/snap/out", f"{root}/snap/ck"
    finish(start_snapshot_then_changes(run.stream("db_changes"), "base_trademark", out, ck, {"availableNow": True}))
    later.where(F.col("seq") >= cut).coalesce(1).write.mode("append").parquet(f"{source}/db_changes.parquet")
    run = StreamRun(spark, source, root=root, max_files_per_trigger=1)
    finish(start_snapshot_then_changes(run.stream("db_changes"), "base_trademark", out, ck, {"availableNow": True}))
    got = read_snapshot_then_changes(spark, out).select("position", "seq", "type", "before", "after")
    only_spark, only_sql, cols = diff(got, REFERENCE_SQL["cdc_snapshot_changes_job"], small, json_cols=JSON_COLUMNS)
    assert not only_spark and not only_sql, (cols, only_spark[:5], only_sql[:5])


class KeptState:
    """Stands in for a device's entry in the state store."""

    def __init__(self):
        self.exists, self.get, self.watermark = False, None, 0

    def getCurrentWatermarkMs(self):
        return self.watermark

    def update(self, value):
        self.exists, self.get = True, value

    def remove(self):
        self.exists, self.get = False, None

    def setTimeoutTimestamp(self, at):
        assert at > self.watermark


def test_a_changed_brand_shows_in_the_next_batch(spark, tmp_path):
    """Made-up orders: the brand is renamed between two arrivals of a running job's input."""
    source, root = str(tmp_path / "source"), str(tmp_path / "run")
    at = "2026-04-07 10:00:0"

    def arrive(*rows):
        db_changes(spark, list(rows)).coalesce(1).write.mode("append").parquet(f"{source}/db_changes.parquet")
        StreamRun(spark, source, root=root).order_wide_topic()

    def order(number):
        return (change(10 * number, "order_info", "c", {"id": number, "create_time": f"{at}{number}"}),
                change(10 * number + 1, "order_detail", "c", {"id": number, "order_id": number, "sku_id": 5,
                                                              "create_time": f"{at}{number}"}))

    arrive(change(1, "sku_info", "r", {"id": 5, "tm_id": 3}), change(2, "base_trademark", "r", {"id": 3, "tm_name": "old"}), *order(1))
    arrive(change(3, "base_trademark", "u", {"id": 3, "tm_name": "new"}), *order(2))
    rows = read_topic(spark, StreamRun(spark, source, root=root).order_wide_topic()).collect()
    assert sorted((row.detail_id, row.tm_name) for row in rows) == [(1, "old"), (2, "new")]
