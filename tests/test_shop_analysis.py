"""Small shops with answers worked out by hand: baskets, histories, attribution, summary tables, dashboard."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martflow.operators import keywords, ordered
from martflow.plans import queries as q
from tests.builders import change, db_changes, log_lines


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


def write(df, folder, name):
    df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_history_starts_a_version_only_when_a_value_changes(spark, folder):
    levels = [(1, "r", "1"), (2, "u", None), (3, "u", "2"), (5_000_000, "u", "2"), (9_000_000, "u", "3")]
    write(db_changes(spark, [change(seq, "user_info", op, {"id": 7, "user_level": level}) for seq, op, level in levels]),
          folder, "db_changes")
    got = q.user_history_job(spark, folder).orderBy("version").collect()
    assert [(r.version, r.from_seq, r.user_level) for r in got] == [(1, 1, "1"), (2, 3, "2"), (3, 9_000_000, "3")]
    assert [r.valid_to for r in got] == [got[1].valid_from, got[2].valid_from, None]


def test_values_before_cross_empty_ranges(spark):
    rows = [("a", 1, 10), ("a", 2, None), ("a", 95, None), ("a", 96, 5), ("a", 97, None), ("b", 50, None)]
    df = ordered.with_values_before(spark.createDataFrame(rows, "k string, n long, v int"), ["k"], ["n"], ["v"],
                                    F.floor(F.col("n") / 10))
    assert {(r.k, r.n): r.before_v for r in df.collect()} == {
        ("a", 1): None, ("a", 2): 10, ("a", 95): 10, ("a", 96): 10, ("a", 97): 5, ("b", 50): None}


def test_names_of_products_count_each_time_a_word_occurs(spark):
    stats = spark.createDataFrame([("Pro case PRO", 3, 0, 1, "s", "e"), (None, 5, 5, 5, "s", "e")],
                                  "sku_name string, click_ct long, cart_ct long, order_ct long, stt string, edt string")
    words = spark.createDataFrame([], "word string, freq long")
    got = {(r.keyword, r.source): r.ct for r in keywords.product_keyword_stats(stats, words).collect()}
    assert got == {("pro", "CLICK"): 6, ("case", "CLICK"): 3, ("pro", "ORDER"): 2, ("case", "ORDER"): 1}
