"""Province statistics: ten-second order counts and amounts, daily paid amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.timefmt import emit_time_ms, format_ts, ms_to_date
from martflow.operators.joins import lookup
from martflow.operators.visits import with_rowtime

PROVINCE_KEYS = ["province_id", "province_name", "province_area_code", "province_iso_code",
                 "province_3166_2_code"]


def province_stats(order_wide: DataFrame, window: str = "10 seconds", delay: str = "1 second",
                   keys: list[str] = PROVINCE_KEYS) -> DataFrame:
    """Per ten-second window of the order time and province: distinct orders and the
    sum of ``split_total_amount`` (cents kept).  ``ts`` is the emit time."""
    timed = with_rowtime(order_wide.where(F.col("create_ts").isNotNull()), "create_ts", delay)
    agg = (timed.groupBy(F.window("rowtime", window).alias("w"), *keys)
                .agg(F.sum("split_total_amount").cast("decimal(16,2)").alias("order_amount"),
                     F.size(F.collect_set("order_id")).cast("bigint").alias("order_count")))
    return agg.select(format_ts(F.col("w.start")).alias("stt"), format_ts(F.col("w.end")).alias("edt"),
                      *keys, "order_amount", "order_count", emit_time_ms().alias("ts"))


def named_province_stats(lines: DataFrame, provinces: DataFrame, window: str = "10 seconds") -> DataFrame:
    """Province statistics of order lines that have only the province's id; its names are looked up after the sums."""
    stats = lookup(province_stats(lines, window, keys=["province_id"]), provinces, "province_id",
                   {"name": "province_name", "area_code": "province_area_code", "iso_code": "province_iso_code",
                    "iso_3166_2": "province_3166_2_code"})
    return stats.select("stt", "edt", *PROVINCE_KEYS, "order_amount", "order_count", "ts")


def province_payment_day(payment_wide: DataFrame) -> DataFrame:
    """Per payment day and province: distinct paid orders and the paid amount, each payment once."""
    per_payment = (payment_wide.groupBy(ms_to_date(F.col("pay_ts")).alias("dt"), "province_id", "payment_id")
                               .agg(F.first("total_amount").alias("total_amount"),
                                    F.first("order_id").alias("order_id")))
    return (per_payment.groupBy("dt", "province_id")
                       .agg(F.countDistinct("order_id").alias("paid_orders"),
                            F.sum("total_amount").cast("decimal(16,2)").alias("paid_amount")))
