"""Approximate queries stay within their stated error of the exact answers."""

import os

import pytest
from pyspark.sql import functions as F

from martflow.operators import logs, orders
from martflow.plans import queries as q
from martflow.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_daily_uv_within_two_percent(spark, source):
    pages = Warehouse(spark, source).pages_unrepaired.withColumn("dt", logs.event_date())
    exact = {r.dt: r.n for r in pages.groupBy("dt").agg(F.countDistinct("mid").alias("n")).collect()}
    est = {r.dt: r.uv_est for r in q.approx_daily_uv(spark, source).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.02 * exact[d] for d in exact)


def test_distinct_orders_and_buyers(spark, source):
    wide = Warehouse(spark, source).order_wide.withColumn("dt", logs.event_date("create_ts"))
    exact = {(r.dt, r.province_id): r.n
             for r in wide.groupBy("dt", "province_id").agg(F.countDistinct("order_id").alias("n")).collect()}
    est = {(r.dt, r.province_id): r.orders_est for r in q.approx_province_order_count(spark, source).collect()}
    assert all(abs(est[k] - exact[k]) <= 0.02 * exact[k] for k in exact)
    buyers = {r.sku_id: r.n for r in wide.groupBy("sku_id").agg(F.countDistinct("user_id").alias("n")).collect()}
    est_b = {r.sku_id: r.buyers_est for r in q.approx_sku_distinct_buyers(spark, source).collect()}
    for sku, n in buyers.items():
        assert est_b[sku] == n if n < 100 else abs(est_b[sku] - n) <= 0.02 * n


def test_latency_quantile_ranks(spark, source):
    wh = Warehouse(spark, source)
    pairs = orders.payment_latency_pairs(wh.payments, wh.facts("order_info"))
    values = {}
    for r in pairs.collect():
        values.setdefault(r.dt, []).append(r.latency_s)
    for r in q.payment_latency_quantiles(spark, source).collect():
        xs = sorted(values[r.dt])
        n = len(xs)
        for p, est in ((0.5, r.p50_s), (0.9, r.p90_s)):
            rank_lo = sum(1 for x in xs if x < est)
            rank_hi = sum(1 for x in xs if x <= est)
            target = p * n
            assert rank_lo - 0.01 * n - 1 <= target <= rank_hi + 0.01 * n + 1


def test_top_keywords_bounds(spark, source):
    tokens = Warehouse(spark, source).keyword_tokens.withColumn("dt", logs.event_date())
    exact = {}
    for r in tokens.groupBy("dt", "word").count().collect():
        exact.setdefault(r.dt, {})[r.word] = r["count"]
    got = {}
    for r in q.approx_top_keywords(spark, source).collect():
        got.setdefault(r.dt, {})[r.keyword] = r.ct_est
    for dt, counts in exact.items():
        total = sum(counts.values())
        ranked = sorted(counts.values(), reverse=True)
        kth = ranked[min(19, len(ranked) - 1)]
        assert len(got[dt]) <= 20
        for word, est in got[dt].items():
            assert abs(est - counts[word]) <= 0.005 * total
            assert counts[word] >= kth - 0.01 * total
        for word, n in counts.items():
            if n > kth + 0.01 * total:
                assert word in got[dt]
