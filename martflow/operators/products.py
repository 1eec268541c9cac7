"""Product statistics: clicks, impressions and shop facts per SKU and ten-second window.

Page measures come from the log; fact measures from favourites, carts,
ordered lines, paid lines, refunds and comments.  They are unioned into one
shape and aggregated once per ``(window, sku_id)``; the product dimensions
are looked up *after* aggregation, on one row per window and SKU instead of
one per event.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.timefmt import format_ts, ms_to_date, parse_time_ms, rowtime
from martflow.operators.catalog import APPRAISE_GOOD
from martflow.operators.joins import lookup
from martflow.operators.visits import with_rowtime

COUNTS = ["display_ct", "click_ct", "favor_ct", "cart_ct", "order_sku_num", "comment_ct", "good_comment_ct"]
AMOUNTS = ["order_amount", "payment_amount", "refund_amount"]
FACT_MEASURES = ["favor_ct", "cart_ct", "order_sku_num", "order_amount", "payment_amount",
                 "refund_amount", "comment_ct", "good_comment_ct"]
PRODUCT_STATS_COLUMNS = [
    "stt", "edt", "sku_id", "sku_name", "sku_price", "spu_id", "spu_name", "tm_id", "tm_name",
    "category3_id", "category3_name", "display_ct", "click_ct", "favor_ct", "cart_ct", "order_sku_num",
    "order_amount", "order_ct", "payment_amount", "paid_order_ct", "refund_order_ct", "refund_amount",
    "comment_ct", "good_comment_ct", "ts",
]


def page_measures(pages: DataFrame, impressions: DataFrame) -> DataFrame:
    """Clicks (product detail pages on a SKU) and SKU impressions, one row each.

    The SKU is the item read as a whole integer; other items are dropped.
    """
    clicks = (pages.where((F.col("page_id") == F.lit("good_detail")) & (F.col("item_type") == F.lit("sku_id")))
                   .select(F.lit("click").alias("kind"), "seq", F.lit(0).alias("pos"),
                           F.col("item").try_cast("bigint").alias("sku_id"), "ts"))
    shows = (impressions.where(F.col("item_type") == F.lit("sku_id"))
                        .select(F.lit("display").alias("kind"), "seq", "pos",
                                F.col("item").try_cast("bigint").alias("sku_id"), "ts"))
    return clicks.unionByName(shows).where(F.col("sku_id").isNotNull())


def fact_measures(favors: DataFrame | None = None, carts: DataFrame | None = None,
                  order_wide: DataFrame | None = None, payment_wide: DataFrame | None = None,
                  refunds: DataFrame | None = None, comments: DataFrame | None = None) -> DataFrame:
    """Favourites, cart adds, ordered lines, paid lines, refunds and comments in one measure shape.

    Ordered and paid amounts sum ``order_price`` per line, ignoring quantity.
    Event time is ``create_time``; payments use their payment time.  Inputs may be left out, but not all.
    """
    zero = F.lit(0).cast("bigint")
    money0 = F.lit(0).cast("decimal(16,2)")
    no_order = F.lit(None).cast("bigint")

    def shape(df, source, order_id, event_ms, **measures):
        if df is None:
            return []
        cols = [F.lit(source).alias("source"), F.col("sku_id"), order_id.alias("order_id"),
                event_ms.alias("event_ms")]
        for m in FACT_MEASURES:
            default = money0 if m in AMOUNTS else zero
            value = measures.get(m, default)
            cols.append(value.cast("decimal(16,2)" if m in AMOUNTS else "bigint").alias(m))
        return [df.select(*cols)]

    created = parse_time_ms(F.col("create_time"))
    one = F.lit(1).cast("bigint")
    return reduce(DataFrame.unionByName, [
        *shape(favors, "favour", no_order, created, favor_ct=one),
        *shape(carts, "cart", no_order, created, cart_ct=one),
        *shape(order_wide, "order", F.col("order_id"), F.col("create_ts"),
               order_sku_num=F.coalesce(F.col("sku_num"), zero), order_amount=F.coalesce(F.col("order_price"), money0)),
        *shape(payment_wide, "payment", F.col("order_id"), F.col("pay_ts"),
               payment_amount=F.coalesce(F.col("order_price"), money0)),
        *shape(refunds, "refund", F.col("order_id"), created,
               refund_amount=F.coalesce(F.col("refund_amount"), money0)),
        *shape(comments, "comment", no_order, created, comment_ct=one,
               good_comment_ct=F.when(F.col("appraise") == F.lit(APPRAISE_GOOD), one).otherwise(zero))])


def measure_rows(page: DataFrame | None = None, facts: DataFrame | None = None) -> DataFrame:
    """Page and fact measures, or one of them, in one shape with ``ts`` as event time and the order id
    split by the count it feeds (ordered, paid, refunded)."""
    zero = F.lit(0).cast("bigint")
    money0 = F.lit(0).cast("decimal(16,2)")
    no_order = F.lit(None).cast("bigint")
    rows = []
    if page is not None:
        rows.append(page.select(
            "sku_id", "ts",
            F.when(F.col("kind") == "display", 1).otherwise(0).cast("bigint").alias("display_ct"),
            F.when(F.col("kind") == "click", 1).otherwise(0).cast("bigint").alias("click_ct"),
            *[(money0 if m in AMOUNTS else zero).alias(m) for m in FACT_MEASURES],
            no_order.alias("ordered_id"), no_order.alias("paid_id"), no_order.alias("refunded_id")))
    if facts is not None:
        rows.append(facts.select(
            "sku_id", F.col("event_ms").alias("ts"), zero.alias("display_ct"), zero.alias("click_ct"), *FACT_MEASURES,
            F.when(F.col("source") == "order", F.col("order_id")).alias("ordered_id"),
            F.when(F.col("source") == "payment", F.col("order_id")).alias("paid_id"),
            F.when(F.col("source") == "refund", F.col("order_id")).alias("refunded_id")))
    return reduce(DataFrame.unionByName, rows)


def product_stats(measures: DataFrame, window: str = "10 seconds", delay: str = "2 seconds") -> DataFrame:
    """Ten-second product sums per SKU, with exact distinct ordered, paid and refunded orders.

    Rows are summed by order first; a row names one order at most, so each order is then one row of its window and SKU.
    """
    timed = with_rowtime(measures.where(F.col("ts").isNotNull()), "ts", delay)
    by_order = (timed.groupBy(F.window("rowtime", window).alias("w"), "sku_id", "ordered_id", "paid_id", "refunded_id")
                     .agg(*[F.sum(c).alias(c) for c in COUNTS + AMOUNTS], F.min("ts").alias("ts")))
    agg = (by_order.groupBy("w", "sku_id")
                   .agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNTS],
                        *[F.sum(c).cast("decimal(16,2)").alias(c) for c in AMOUNTS],
                        F.count("ordered_id").alias("order_ct"), F.count("paid_id").alias("paid_order_ct"),
                        F.count("refunded_id").alias("refund_order_ct"), F.min("ts").alias("ts")))
    return agg.select(format_ts(F.col("w.start")).alias("stt"), format_ts(F.col("w.end")).alias("edt"),
                      "sku_id", *COUNTS, *AMOUNTS, "order_ct", "paid_order_ct", "refund_order_ct", "ts")


def enrich_product_stats(stats: DataFrame, skus: DataFrame, spus: DataFrame, trademarks: DataFrame,
                         categories: DataFrame) -> DataFrame:
    """Product dimensions for aggregated rows: SKU, then SPU, brand and category names."""
    x = lookup(stats, skus, "sku_id", {"sku_name": "sku_name", "price": "sku_price", "spu_id": "spu_id",
                                       "tm_id": "tm_id", "category3_id": "category3_id"})
    x = lookup(x, spus, "spu_id", {"spu_name": "spu_name"})
    x = lookup(x, trademarks, "tm_id", {"tm_name": "tm_name"})
    x = lookup(x, categories, "category3_id", {"name": "category3_name"})
    return x.select(*PRODUCT_STATS_COLUMNS)


def distinct_orders_per_sku_window(order_wide: DataFrame, window: str = "10 seconds") -> DataFrame:
    timed = order_wide.where(F.col("create_ts").isNotNull()).withColumn("rowtime", rowtime(F.col("create_ts")))
    agg = (timed.groupBy(F.window("rowtime", window).alias("w"), "sku_id")
                .agg(F.size(F.collect_set("order_id")).cast("bigint").alias("order_ct")))
    return agg.select(format_ts(F.col("w.start")).alias("stt"), format_ts(F.col("w.end")).alias("edt"),
                      "sku_id", "order_ct")


def sku_funnel_day(page: DataFrame, facts: DataFrame) -> DataFrame:
    """Per UTC day and SKU: impressions, clicks, cart adds, ordered lines and distinct orders."""
    zero = F.lit(0).cast("bigint")
    p = page.select("sku_id", "ts",
                    F.when(F.col("kind") == "display", 1).otherwise(0).cast("bigint").alias("display_ct"),
                    F.when(F.col("kind") == "click", 1).otherwise(0).cast("bigint").alias("click_ct"),
                    zero.alias("cart_ct"), zero.alias("order_line"), F.lit(None).cast("bigint").alias("ordered_id"))
    f = facts.select("sku_id", F.col("event_ms").alias("ts"), zero.alias("display_ct"), zero.alias("click_ct"),
                     "cart_ct", F.when(F.col("source") == "order", 1).otherwise(0).cast("bigint").alias("order_line"),
                     F.when(F.col("source") == "order", F.col("order_id")).alias("ordered_id"))
    return (p.unionByName(f).where(F.col("ts").isNotNull())
             .groupBy(ms_to_date(F.col("ts")).alias("dt"), "sku_id")
             .agg(F.sum("display_ct").alias("display_ct"), F.sum("click_ct").alias("click_ct"),
                  F.sum("cart_ct").alias("cart_ct"), F.sum("order_line").alias("order_lines"),
                  F.countDistinct("ordered_id").alias("order_ct")))
