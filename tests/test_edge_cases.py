"""Hand-built inputs with known answers: the rules of each job on small, odd rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martflow.functions.timefmt import age_in_365_day_years
from martflow.operators import keywords, reports
from martflow.plans import queries as q
from tests.builders import (BASE_MS, change, db_changes, launch_line, log_lines, ms, page_line,
                            rule_changes, text_time)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


def write(df, folder, name):
    df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_new_flag_first_claim_wins_in_event_time_order(spark, folder):
    # Arrival order is not event order: the line that arrives first happened last.
    lines = [page_line("m1", ms(30), is_new="0"), page_line("m1", ms(20), is_new="1"),
             page_line("m1", ms(10), is_new="1"), page_line("m1", ms(0), is_new="0"),
             launch_line(None, ms(1), is_new="1"), page_line(None, ms(2), is_new="1")]
    write(log_lines(spark, lines), folder, "log_lines")
    got = {r.seq: (r.is_new_raw, r.is_new) for r in q.new_flag_repair(spark, folder).collect()}
    # Event order for m1 is seq 4, 3, 2, 1 with flags 0, 1, 1, 0 -> 0, 1, 0, 0.
    assert got[4] == ("0", "0") and got[3] == ("1", "1") and got[2] == ("1", "0") and got[1] == ("0", "0")
    # A null device is one device: the launch claims first, the page loses its claim.
    assert got[5] == ("1", "1") and got[6] == ("1", "0")


def test_dirty_lines_are_kept_verbatim(spark, folder):
    # Made-up junk lines for the test.
    junk = ["[1,2,3]", "null", "", '{"common":{"mid":"x"},"ts":', "GET /log?x=1 HTTP/1.1", None, '"text"']
    write(log_lines(spark, junk + ["{}"]), folder, "log_lines")
    dirty = {r.seq: r.line for r in q.dirty_log_lines(spark, folder).collect()}
    assert sorted(dirty) == list(range(1, 8))
    assert dirty[3] == "" and dirty[6] is None
    counts = {r.output: r.n_rows for r in q.log_split_job(spark, folder).collect()}
    assert counts == {"dirty": 7, "start": 0, "page": 1, "display": 0}
    pages = q.page_logs(spark, folder).collect()
    assert len(pages) == 1 and pages[0].seq == 8 and pages[0].page_id is None


def test_bounce_rules(spark, folder):
    lines = [
        page_line("a", ms(0)), page_line("a", ms(9.999), last="home"),          # next at 9.999 s: no bounce
        page_line("b", ms(0)), page_line("b", ms(10), last="home"),             # next at 10 s: bounce
        page_line("c", ms(0)), page_line("c", ms(3)), page_line("c", ms(5), last="home"),  # only the first
        page_line("d", ms(100)),                                                 # nothing follows: bounce
    ]
    write(log_lines(spark, lines), folder, "log_lines")
    got = sorted((r.mid, r.ts - BASE_MS) for r in q.user_jump_job(spark, folder).collect())
    assert got == [("b", 0), ("c", 0), ("d", 100000)]


def test_bounce_successor_across_time_buckets(spark, folder):
    # Pages a minute apart land in different buckets; the successor must still be found.
    lines = [page_line("a", ms(59.995)), page_line("a", ms(60.001), last="home"),
             page_line("a", ms(600)), page_line("a", ms(1200))]
    write(log_lines(spark, lines), folder, "log_lines")
    got = sorted(r.ts - BASE_MS for r in q.user_jump_job(spark, folder).collect())
    assert got == [600000, 1200000]


def test_unique_visit_per_utc_day(spark, folder):
    day_end = ms(86400)
    lines = [page_line("a", day_end - 2000), page_line("a", day_end - 1000), page_line("a", day_end),
             page_line("a", day_end + 500, last="home")]
    write(log_lines(spark, lines), folder, "log_lines")
    got = sorted((str(r.visit_date), r.ts - day_end) for r in q.unique_visit_job(spark, folder).collect())
    assert got == [("2026-04-06", -2000), ("2026-04-07", 0)]


def _orders_and_lines(offsets):
    order_ms = BASE_MS + 3_600_000
    rows = [change(1, "order_info", "c", {"id": 1, "user_id": 9, "province_id": 1, "order_status": "1001",
                                          "total_amount": "100.50", "create_time": text_time(order_ms)})]
    for i, off in enumerate(offsets):
        rows.append(change(10 + i, "order_detail", "c",
                           {"id": 100 + i, "order_id": 1, "sku_id": 5, "sku_name": "x", "order_price": 10,
                            "sku_num": 1, "split_total_amount": 10, "create_time": text_time(order_ms + off * 1000)}))
    return rows, order_ms


def test_line_join_bounds(spark, folder):
    rows, _ = _orders_and_lines([-6, -5, 0, 5, 6])
    rows.append(rows[-1])  # a record delivered twice
    write(db_changes(spark, rows), folder, "db_changes")
    inclusive = sorted(r.detail_id for r in q.order_line_interval_join(spark, folder).collect())
    exclusive = sorted(r.detail_id for r in q.order_line_join_exclusive(spark, folder).collect())
    assert inclusive == [101, 102, 103] and exclusive == [102]
    unmatched = {r.detail_id: r.reason for r in q.unmatched_order_lines(spark, folder).collect()}
    assert unmatched == {100: "out_of_range", 104: "out_of_range"}


def test_payment_join_bounds_and_fallback(spark, folder):
    rows, order_ms = _orders_and_lines([0])
    for i, off in enumerate([-6, -5, 900, 901]):
        rows.append(change(50 + i, "payment_info", "c", {"id": 200 + i, "order_id": 1, "user_id": 9,
                                                          "total_amount": 100.5,
                                                          "create_time": text_time(order_ms + off * 1000)}))
    # A payment whose time text is not valid uses its record time.
    rows.append(change(60, "payment_info", "c", {"id": 300, "order_id": 1, "create_time": "not a time"},
                       ts_ms=order_ms + 60_000))
    rows.append(change(61, "payment_info", "c", {"id": 301, "order_id": 77, "create_time": ""}))
    write(db_changes(spark, rows), folder, "db_changes")
    matched = sorted(r.payment_id for r in q.payment_wide_job(spark, folder).collect())
    assert matched == [201, 202, 300]
    events = {r.payment_id: (r.event_ms, r.used_fallback) for r in q.payment_event_time(spark, folder).collect()}
    assert events[300] == (order_ms + 60_000, True) and events[202][1] is False
    reasons = {r.payment_id: r.reason for r in q.unmatched_payments(spark, folder).collect()}
    assert reasons == {200: "out_of_range", 203: "out_of_range", 301: "no_order"}


def test_visitor_ratio_rounding(spark):
    totals = spark.createDataFrame([(dt.date(2026, 4, 6), "1", 1, 5, 2, 1, 2099)],
                                   "dt date, is_new string, uv_ct bigint, pv_ct bigint, sv_ct bigint, "
                                   "uj_ct bigint, dur_sum bigint")
    r = reports.visitor_ratios(totals, ["is_new"]).collect()[0]
    assert (r.bounce_rate, r.avg_session_s, r.pages_per_session) == (Decimal("50.00"), Decimal("1.1"),
                                                                      Decimal("2.50"))


def test_age_in_365_day_years(spark):
    as_of = int(dt.datetime(2019, 12, 28, tzinfo=dt.timezone.utc).timestamp() * 1000)
    got = spark.range(1).select(age_in_365_day_years(F.lit("2000-01-01"), as_of).alias("a")).first().a
    assert got == 20


def test_top_keywords_rank_by_count_not_score(spark):
    stats = spark.createDataFrame([("a", 1, "SEARCH", "2026-04-06 00:00:00"), ("b", 2, "CLICK", "2026-04-06 00:00:10")],
                                  "keyword string, ct bigint, source string, stt string")
    got = reports.top_keywords(stats, k=1).collect()
    assert [(r.keyword, r.score, r.rank) for r in got] == [("b", 2, 1)]


def test_segmentation_keeps_overlaps(spark):
    words = spark.createDataFrame([("大数据",), ("大数",), ("数据",)], "word string")
    phrases = spark.createDataFrame([("大数据",), ("Big大数据X1 据",)], "phrase string")
    seg = sorted((r.phrase, r.start_pos, r.word) for r in keywords.phrase_segments(phrases, words).collect())
    assert [s for s in seg if s[0] == "大数据"] == [("大数据", 0, "大数"), ("大数据", 0, "大数据"), ("大数据", 1, "数据")]
    assert ("Big大数据X1 据", 3, "大数据") in seg
    tokens = {}
    for r in keywords.phrase_tokens(phrases, words).collect():
        tokens.setdefault(r.phrase, []).append((r.pos, r.word))
    assert [w for _, w in sorted(tokens["Big大数据X1 据"])] == ["big", "大数", "大数据", "数据", "x1", "据"]


def test_product_stats_counts_orders_once(spark, folder):
    order_ms = BASE_MS + 3_600_000
    rows = [change(1, "order_info", "c", {"id": 1, "user_id": 9, "province_id": 1,
                                          "create_time": text_time(order_ms)}),
            change(2, "order_detail", "c", {"id": 10, "order_id": 1, "sku_id": 5, "order_price": 10, "sku_num": 2,
                                            "create_time": text_time(order_ms)}),
            change(3, "order_detail", "c", {"id": 11, "order_id": 1, "sku_id": 5, "order_price": "10.00",
                                            "sku_num": 3, "create_time": text_time(order_ms)}),
            change(4, "sku_info", "r", {"id": 5, "sku_name": "pen", "price": 10, "tm_id": 3, "spu_id": 2,
                                        "category3_id": 4}),
            change(5, "base_trademark", "r", {"id": 3, "tm_name": "Acme"})]
    write(db_changes(spark, rows), folder, "db_changes")
    write(log_lines(spark, [page_line("a", order_ms, page_id="good_detail", item="5", item_type="sku_id")]),
          folder, "log_lines")
    got = q.product_stats_job(spark, folder).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.order_ct, r.order_sku_num, r.order_amount, r.click_ct, r.tm_name) == (1, 5, Decimal("20.00"), 1, "Acme")


def test_retract_stream_and_dimension_nulls(spark, folder):
    rows = [change(1, "base_trademark", "c", {"id": 3, "tm_name": "A", "logo_url": "u"}),
            change(2, "base_trademark", "u", {"id": 3, "tm_name": None, "logo_url": "v"},
                   before={"id": 3, "tm_name": "A", "logo_url": "u"}),
            change(3, "base_trademark", "d", before={"id": 3, "tm_name": None, "logo_url": "v"})]
    write(db_changes(spark, rows), folder, "db_changes")
    got = sorted((r.seq, r.is_add, r.tm_name) for r in q.cdc_retract_job(spark, folder).collect())
    assert got == [(1, True, "A"), (2, False, "A"), (2, True, None), (3, False, None)]
    # An update that nulls a column leaves the old value; deletes are ignored.
    dim = q.dim_trademark_current(spark, folder).collect()
    assert [(r.id, r.tm_name) for r in dim] == [(3, "A")]


def test_rule_projection_does_not_trim(spark, folder):
    write(rule_changes(spark, [(1, "r", "t1", "insert", "kafka", "dwd_t1", "id, name", None, None),
                               (2, "r", "t1", "update", "hbase", "dim_t1", "id,name", None, None),
                               (3, "d", "t1", "update", "hbase", "dim_t1", "id,name", None, None)]),
          folder, "rule_changes")
    write(db_changes(spark, [change(1, "t1", "c", {"id": 1, "name": "n", "x": 1}),
                             change(2, "t1", "u", {"id": 1, "name": "m"}, before={"id": 1}),
                             change(3, "t1", "d", before={"id": 1})]), folder, "db_changes")
    proj = [(r.seq, list(r.kept_columns), r.n_dropped) for r in q.rule_projection(spark, folder).collect()]
    assert proj == [(1, ["id"], 2)]
    split = sorted((r.kind, r.n_changes) for r in q.route_split(spark, folder).collect())
    assert split == [("fact", 1), ("unrouted", 1)]
    rules = [(r.source_table, r.operate_type, r.sink_pk, r.sink_extend) for r in q.current_rules(spark, folder).collect()]
    assert rules == [("t1", "insert", "id", "")]


def test_late_rows_under_watermark(spark, folder):
    # Arrival order: 25 s, then 12 s (its window [10, 20) ended at or before 25 - 1 = 24), then 23 s.
    lines = [page_line("a", ms(25)), page_line("a", ms(12)), page_line("a", ms(23)), page_line("a", ms(19.5))]
    write(log_lines(spark, lines), folder, "log_lines")
    got = sorted((r.seq, r.watermark_ms - BASE_MS) for r in q.late_page_views(spark, folder).collect())
    assert got == [(2, 24000), (4, 24000)]


def test_both_repair_plans_agree(spark, data_dir):
    import os

    from martflow.operators import logs
    from martflow.plans.warehouse import Warehouse
    wh = Warehouse(spark, os.path.join(data_dir, "sf0.001"))
    clean = logs.clean_logs(wh.parsed_logs)
    a = sorted(tuple(r) for r in logs.repair_new_flags(clean).select("seq", "is_new").collect())
    b = sorted(tuple(r) for r in logs.repair_new_flags(clean, join_claims_only=True).select("seq", "is_new").collect())
    assert a == b and len(a) > 0


def test_merged_partial_rows_rebuild_order_wide_rows(spark, data_dir):
    import os
    source = os.path.join(data_dir, "sf0.001")
    merged = sorted(tuple(str(v) for v in r) for r in q.order_wide_merge(spark, source).collect())
    wide = sorted(tuple(str(v) for v in r) for r in q.order_wide_job(spark, source).collect())
    assert merged == wide and merged
