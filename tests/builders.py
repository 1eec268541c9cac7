"""Small raw tables built in tests, in the shapes of the real ones."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

LOG_SCHEMA = "seq bigint, received_at timestamp, line string"
CHANGE_SCHEMA = "seq bigint, topic string, op string, ts_ms bigint, before string, after string"
RULE_SCHEMA = ("seq bigint, op string, source_table string, operate_type string, sink_type string, "
               "sink_table string, sink_columns string, sink_pk string, sink_extend string")
BASE_MS = 1775433600000  # 2026-04-06 00:00:00 UTC


def page_line(mid, ts, page_id="home", last=None, is_new="0", item=None, item_type=None, during=1000,
              displays=None, **common):
    page = {"page_id": page_id, "during_time": during}
    if last is not None:
        page["last_page_id"] = last
    if item is not None:
        page["item"] = item
    if item_type is not None:
        page["item_type"] = item_type
    obj = {"common": {"mid": mid, "is_new": is_new, "vc": "v1", "ch": "web", "ar": "110000", **common},
           "page": page, "ts": ts}
    if displays is not None:
        obj["displays"] = displays
    return json.dumps(obj, ensure_ascii=False)


def launch_line(mid, ts, is_new="0"):
    return json.dumps({"common": {"mid": mid, "is_new": is_new, "vc": "v1", "ch": "web", "ar": "110000"},
                       "start": {"entry": "icon", "loading_time": 1200, "open_ad_id": 7}, "ts": ts})


def log_lines(spark: SparkSession, lines: list) -> DataFrame:
    t0 = dt.datetime(2026, 4, 6, tzinfo=dt.timezone.utc)
    rows = [(i + 1, t0 + dt.timedelta(seconds=i), line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def ms(seconds: float) -> int:
    return BASE_MS + int(round(seconds * 1000))


def text_time(ms_value: int) -> str:
    return dt.datetime.fromtimestamp(ms_value / 1000, dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def change(seq, table, op, after=None, before=None, ts_ms=None):
    return (seq, f"cdc_shop.shop_db.{table}", op, ts_ms if ts_ms is not None else BASE_MS + seq,
            None if before is None else json.dumps(before, ensure_ascii=False),
            None if after is None else json.dumps(after, ensure_ascii=False))


def db_changes(spark: SparkSession, rows: list) -> DataFrame:
    return spark.createDataFrame(rows, CHANGE_SCHEMA)


def rule_changes(spark: SparkSession, rows: list) -> DataFrame:
    return spark.createDataFrame(rows, RULE_SCHEMA)
