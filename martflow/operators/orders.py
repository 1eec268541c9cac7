"""Orders, order lines and payments: decode, join in time, enrich with dimensions.

Fact rows of a table are the after images of its insert and snapshot records,
once per distinct ``seq``.  Lines join their order when their creation times
lie within five seconds of each other; payments join order-wide rows whose
order was created from fifteen minutes before to five seconds after the
payment.  Dimension lookups are left joins, so a missing dimension row leaves
nulls instead of losing the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.json import typed_image
from martflow.functions.timefmt import (age_in_365_day_years, event_time_ms, format_ms,
                                        ms_to_date, parse_time_ms)
from martflow.operators.catalog import fields
from martflow.operators.cdc import of_table
from martflow.operators.joins import interval_condition, lookup

LINE_JOIN_LOWER_MS = -5_000
LINE_JOIN_UPPER_MS = 5_000
PAYMENT_JOIN_LOWER_MS = -15 * 60_000
PAYMENT_JOIN_UPPER_MS = 5_000

ORDER_COLUMNS = ["province_id", "order_status", "user_id", "total_amount", "activity_reduce_amount",
                 "coupon_reduce_amount", "original_total_amount", "feight_fee"]
LINE_COLUMNS = ["order_price", "sku_num", "split_activity_amount", "split_coupon_amount",
                "split_total_amount"]

ORDER_WIDE_COLUMNS = [
    "detail_id", "order_id", "sku_id", "order_price", "sku_num", "sku_name", "province_id",
    "order_status", "user_id", "total_amount", "activity_reduce_amount", "coupon_reduce_amount",
    "original_total_amount", "feight_fee", "split_feight_fee", "split_activity_amount",
    "split_coupon_amount", "split_total_amount", "expire_time", "create_time", "operate_time",
    "create_date", "create_hour", "province_name", "province_area_code", "province_iso_code",
    "province_3166_2_code", "user_age", "user_gender", "spu_id", "tm_id", "category3_id",
    "spu_name", "tm_name", "category3_name",
]
ORDER_WIDE_TIME_COLUMNS = ["expire_time", "create_time", "operate_time", "create_date", "create_hour"]
PAYMENT_WIDE_COLUMNS = (["payment_id", "subject", "payment_type", "payment_create_time", "callback_time",
                         "order_create_time"]
                        + [c for c in ORDER_WIDE_COLUMNS if c not in ORDER_WIDE_TIME_COLUMNS])


def fact_rows(db_changes: DataFrame, table: str, names: list[str] | None = None,
              partition_key: str | None = None) -> DataFrame:
    """Typed after images of a table's inserts and snapshot reads, once per distinct ``seq``.

    With ``partition_key`` the rows are hash-partitioned by that column before
    copies are dropped, so a join on the same key reuses the partitioning and
    the rows are shuffled once.
    """
    spec = fields(table) if names is None else fields(table, names)
    rows = (of_table(db_changes, table)
            .where(F.col("op").isin("c", "r"))
            .select("seq", "ts_ms", *typed_image(F.col("after"), spec)))
    if partition_key is None:
        return rows.dropDuplicates(["seq"])
    return rows.repartition(partition_key).dropDuplicates([partition_key, "seq"])


def with_order_times(orders: DataFrame) -> DataFrame:
    """Add ``create_ts`` (epoch ms), ``create_date`` and ``create_hour`` from ``create_time``."""
    ts = parse_time_ms(F.col("create_time"))
    return (orders.withColumn("create_ts", ts)
                  .withColumn("create_date", format_ms(F.col("create_ts"), "yyyy-MM-dd"))
                  .withColumn("create_hour", format_ms(F.col("create_ts"), "HH")))


def order_rows(orders: DataFrame) -> DataFrame:
    return with_order_times(orders).select(
        "id", "user_id", "province_id", "order_status", "total_amount", "create_time",
        "create_date", "create_hour", "create_ts")


def line_rows(lines: DataFrame) -> DataFrame:
    return lines.withColumn("create_ts", parse_time_ms(F.col("create_time")))


def join_lines_to_orders(orders: DataFrame, lines: DataFrame,
                         lower_ms: int = LINE_JOIN_LOWER_MS, upper_ms: int = LINE_JOIN_UPPER_MS,
                         lower_open: bool = False, upper_open: bool = False) -> DataFrame:
    """Each line with its order when ``order.t + lower <= line.t <= order.t + upper``.

    Output: the line's columns prefixed ``l_`` and the order's prefixed ``o_``.
    """
    o = with_order_times(orders)
    o = o.select(*[F.col(c).alias(f"o_{c}") for c in o.columns])
    ln = line_rows(lines)
    ln = ln.select(*[F.col(c).alias(f"l_{c}") for c in ln.columns])
    cond = (F.col("l_order_id") == F.col("o_id")) & interval_condition(
        F.col("o_create_ts"), F.col("l_create_ts"), lower_ms, upper_ms, lower_open, upper_open)
    if "o_rowtime" in o.columns and "l_rowtime" in ln.columns:
        # On streams the same range on the watermarked event times bounds the join state.
        cond = cond & event_time_range(F.col("o_rowtime"), F.col("l_rowtime"), lower_ms, upper_ms)
    return ln.join(o, cond, "inner")


def event_time_range(left, right, lower_ms: int, upper_ms: int):
    """``left + lower <= right <= left + upper`` on timestamps."""
    return ((right >= left + F.expr(f"INTERVAL {lower_ms} MILLISECONDS"))
            & (right <= left + F.expr(f"INTERVAL {upper_ms} MILLISECONDS")))


def line_order_pairs(joined: DataFrame) -> DataFrame:
    return joined.select(F.col("l_id").alias("detail_id"), F.col("l_order_id").alias("order_id"),
                         F.col("l_sku_id").alias("sku_id"),
                         F.col("l_create_time").alias("line_create_time"),
                         F.col("o_create_time").alias("order_create_time"))


def unmatched_lines(orders: DataFrame, lines: DataFrame,
                    lower_ms: int = LINE_JOIN_LOWER_MS, upper_ms: int = LINE_JOIN_UPPER_MS) -> DataFrame:
    """Lines the time-bounded join drops: ``no_order`` when no order has the id, else ``out_of_range``.

    One left join on the order id and a grouped check per line; the grouping
    includes the join key, so it reuses the join's partitioning.
    """
    o = orders.select(F.col("id").alias("_oid"), parse_time_ms(F.col("create_time")).alias("_ots"))
    ln = line_rows(lines).select("seq", F.col("id").alias("detail_id"), "order_id", "create_ts")
    j = ln.join(o, ln["order_id"] == o["_oid"], "left")
    in_range = interval_condition(F.col("_ots"), F.col("create_ts"), lower_ms, upper_ms)
    per_line = (j.groupBy("order_id", "seq", "detail_id")
                 .agg(F.max(F.col("_oid").isNotNull()).alias("has_order"),
                      F.max(F.coalesce(in_range, F.lit(False))).alias("matched")))
    return (per_line.where(~F.col("matched"))
                    .select("detail_id", "order_id",
                            F.when(F.col("has_order"), F.lit("out_of_range")).otherwise(F.lit("no_order"))
                             .alias("reason")))


def matched_lines(joined: DataFrame) -> DataFrame:
    """One row per matched line with the order's and the line's own columns, before any
    dimension lookup.  The lookups are left joins on unique keys, so order-wide rows are
    exactly these rows with more columns; jobs that need no dimension read these."""
    return joined.select(
        F.col("l_id").alias("detail_id"), F.col("l_order_id").alias("order_id"),
        F.col("l_sku_id").alias("sku_id"), F.col("l_sku_name").alias("line_sku_name"),
        *[F.col(f"l_{c}").alias(c) for c in LINE_COLUMNS],
        *[F.col(f"o_{c}").alias(c) for c in ORDER_COLUMNS],
        F.lit(None).cast("decimal(16,2)").alias("split_feight_fee"),
        F.col("o_expire_time").alias("expire_time"), F.col("o_create_time").alias("create_time"),
        F.col("o_operate_time").alias("operate_time"), F.col("o_create_date").alias("create_date"),
        F.col("o_create_hour").alias("create_hour"), F.col("o_create_ts").alias("create_ts"),
        *([F.col("o_rowtime").alias("rowtime")] if "o_rowtime" in joined.columns else []))


def order_wide(joined: DataFrame, users: DataFrame, provinces: DataFrame, skus: DataFrame,
               spus: DataFrame, trademarks: DataFrame, categories: DataFrame,
               as_of_ms: int) -> DataFrame:
    """Order-wide rows: one per matched line, with user, province and product dimensions.

    Order columns come from the order and line columns from the line; the
    three times are the order's.  The SKU's name replaces the line's when it is
    not null.  ``create_ts`` (the order's event time) is kept for windowing.
    """
    base = matched_lines(joined).drop("rowtime")
    x = lookup(base, users.select("id", "gender",
                                  age_in_365_day_years(F.col("birthday"), as_of_ms).alias("age")),
               "user_id", {"gender": "user_gender", "age": "user_age"})
    x = lookup(x, provinces, "province_id",
               {"name": "province_name", "area_code": "province_area_code",
                "iso_code": "province_iso_code", "iso_3166_2": "province_3166_2_code"})
    x = lookup(x, skus, "sku_id", {"sku_name": "dim_sku_name", "spu_id": "spu_id", "tm_id": "tm_id",
                                   "category3_id": "category3_id"})
    x = x.withColumn("sku_name", F.coalesce(F.col("dim_sku_name"), F.col("line_sku_name")))
    x = lookup(x, spus, "spu_id", {"spu_name": "spu_name"})
    x = lookup(x, trademarks, "tm_id", {"tm_name": "tm_name"})
    x = lookup(x, categories, "category3_id", {"name": "category3_name"})
    return x.select(*ORDER_WIDE_COLUMNS, "create_ts")


def payment_rows(payments: DataFrame) -> DataFrame:
    """Payments with their event time: ``create_time``, or the record time when that text is invalid."""
    parsed = parse_time_ms(F.col("create_time"))
    return (payments.withColumn("pay_ts", event_time_ms(F.col("create_time"), F.col("ts_ms")))
                    .withColumn("used_fallback", parsed.isNull()))


def payment_event_times(payments: DataFrame) -> DataFrame:
    return payment_rows(payments).select(F.col("id").alias("payment_id"), "order_id",
                                         F.col("pay_ts").alias("event_ms"), "used_fallback")


def payment_wide(payments: DataFrame, wide: DataFrame,
                 lower_ms: int = PAYMENT_JOIN_LOWER_MS, upper_ms: int = PAYMENT_JOIN_UPPER_MS) -> DataFrame:
    """Payments joined to order-wide rows created within ``[pay.t + lower, pay.t + upper]``.

    The payment's user and total amount replace the order's.  ``pay_ts`` is kept
    for windowing and daily reports.
    """
    timed = "rowtime" in payments.columns and "rowtime" in wide.columns
    p = payment_rows(payments).select(
        F.col("id").alias("payment_id"), F.col("order_id").alias("p_order_id"),
        F.col("user_id").alias("p_user_id"), F.col("total_amount").alias("p_total_amount"),
        "subject", "payment_type", F.col("create_time").alias("payment_create_time"),
        "callback_time", "pay_ts", *([F.col("rowtime").alias("p_rowtime")] if timed else []))
    w = wide.withColumnRenamed("create_time", "order_create_time")
    cond = (F.col("p_order_id") == F.col("order_id")) & interval_condition(
        F.col("pay_ts"), F.col("create_ts"), lower_ms, upper_ms)
    if timed:
        # On streams the same range on the watermarked event times bounds the join state.
        cond = cond & event_time_range(F.col("p_rowtime"), F.col("rowtime"), lower_ms, upper_ms)
    j = p.join(w, cond, "inner")
    j = (j.withColumn("user_id", F.col("p_user_id"))
          .withColumn("total_amount", F.col("p_total_amount")))
    return j.select(*PAYMENT_WIDE_COLUMNS, "pay_ts")


def paid_lines(payments: DataFrame, lines: DataFrame,
               lower_ms: int = PAYMENT_JOIN_LOWER_MS, upper_ms: int = PAYMENT_JOIN_UPPER_MS) -> DataFrame:
    """The (payment, line) pairs of the payment join with only what product measures need:
    payment_id, order_id, sku_id, order_price and the payment time ``pay_ts``."""
    p = payment_rows(payments).select(F.col("id").alias("payment_id"), F.col("order_id").alias("p_order_id"),
                                      "pay_ts")
    w = lines.select("order_id", "sku_id", "order_price", "create_ts")
    cond = (F.col("p_order_id") == F.col("order_id")) & interval_condition(
        F.col("pay_ts"), F.col("create_ts"), lower_ms, upper_ms)
    return p.join(w, cond, "inner").select("payment_id", "order_id", "sku_id", "order_price", "pay_ts")


def unmatched_payments(payments: DataFrame, wide: DataFrame,
                       lower_ms: int = PAYMENT_JOIN_LOWER_MS, upper_ms: int = PAYMENT_JOIN_UPPER_MS) -> DataFrame:
    """Payments joining no order-wide row: ``no_order`` when no row has the order id, else ``out_of_range``."""
    p = payment_rows(payments).select("seq", F.col("id").alias("payment_id"), "order_id", "pay_ts")
    w = wide.select(F.col("order_id").alias("_oid"), F.col("create_ts").alias("_ots"))
    j = p.join(w, p["order_id"] == w["_oid"], "left")
    in_range = interval_condition(F.col("pay_ts"), F.col("_ots"), lower_ms, upper_ms)
    per_payment = (j.groupBy("order_id", "seq", "payment_id")
                    .agg(F.max(F.col("_oid").isNotNull()).alias("has_row"),
                         F.max(F.coalesce(in_range, F.lit(False))).alias("matched")))
    return (per_payment.where(~F.col("matched"))
                       .select("payment_id", "order_id",
                               F.when(F.col("has_row"), F.lit("out_of_range")).otherwise(F.lit("no_order"))
                                .alias("reason")))


def payment_latency_pairs(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Each payment with its order: order date and order-to-payment latency in seconds."""
    p = payment_rows(payments).select("order_id", "pay_ts")
    o = orders.select(F.col("id").alias("_oid"), parse_time_ms(F.col("create_time")).alias("order_ts"))
    j = p.join(o, p["order_id"] == o["_oid"], "inner").where(F.col("order_ts").isNotNull())
    return j.select("order_id", ms_to_date(F.col("order_ts")).alias("dt"),
                    ((F.col("pay_ts") - F.col("order_ts")) / F.lit(1000.0)).alias("latency_s"))


def payment_latency_day(pairs: DataFrame) -> DataFrame:
    return (pairs.groupBy("dt")
                 .agg(F.countDistinct("order_id").alias("paid_orders"),
                      F.avg("latency_s").alias("avg_latency_s"),
                      F.max("latency_s").cast("bigint").alias("max_latency_s")))


def user_ages(orders: DataFrame, users: DataFrame, as_of_ms: int) -> DataFrame:
    """Each order's user with birthday and whole 365-day years of age at ``as_of``."""
    u = users.select(F.col("id").alias("_uid"), "birthday")
    j = orders.join(u, orders["user_id"] == u["_uid"], "left")
    return j.select(F.col("id").alias("order_id"), "user_id", "birthday",
                    age_in_365_day_years(F.col("birthday"), as_of_ms).alias("user_age"))


def merge_wide_rows(primary: DataFrame, secondary: DataFrame, key: str = "detail_id") -> DataFrame:
    """Fill the null columns of each ``primary`` row from the ``secondary`` row with the same key;
    the first non-null value wins.  Rows without a partner pass through."""
    cols = [c for c in primary.columns if c != key]
    s = secondary.select(F.col(key).alias("_k"), *[F.col(c).alias(f"_s_{c}") for c in cols if c in secondary.columns])
    j = primary.join(s, primary[key] == s["_k"], "left")
    return j.select(key, *[(F.coalesce(F.col(c), F.col(f"_s_{c}")) if c in secondary.columns else F.col(c)).alias(c)
                           for c in cols])


def status_changes_day(status_log: DataFrame) -> DataFrame:
    """Per UTC day of the change and new status: status changes and distinct orders reaching it."""
    return (status_log.where(parse_time_ms(F.col("operate_time")).isNotNull())
                      .groupBy(ms_to_date(parse_time_ms(F.col("operate_time"))).alias("dt"), "order_status")
                      .agg(F.count(F.lit(1)).alias("changes"), F.countDistinct("order_id").alias("orders")))


def coupon_use_day(coupon_use: DataFrame) -> DataFrame:
    """Per UTC day the coupon was taken and coupon status: uses, distinct users and distinct orders."""
    return (coupon_use.where(parse_time_ms(F.col("get_time")).isNotNull())
                      .groupBy(ms_to_date(parse_time_ms(F.col("get_time"))).alias("dt"), "coupon_status")
                      .agg(F.count(F.lit(1)).alias("uses"), F.countDistinct("user_id").alias("users"),
                           F.countDistinct("order_id").alias("orders")))
