"""Order, payment, province and product jobs as streams.

Orders and lines are joined in event time with both inputs watermarked, so
the join state is bounded by the time range; each micro-batch looks up the
dimension rows that are current when it runs.  Order-wide and payment-wide rows
go to topics that the summary jobs read as streams.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.json import typed_image
from martflow.functions.timefmt import rowtime
from martflow.operators import orders, products, provinces
from martflow.operators.catalog import fields
from martflow.operators.cdc import of_table, topic_part
from martflow.sources.topics import batch_folder, path_exists, write_batch

# Orders may be recorded hours after their create_time; rows wait this long for their counterpart.
LATEST = "6 hours"


def fact_stream(db_changes: DataFrame, table: str, time_col: str = "create_time", delay: str = LATEST,
                fallback_to_record_time: bool = False) -> DataFrame:
    """A table's inserted rows from the change stream, with event time ``rowtime`` watermarked
    ``delay`` behind; re-delivered records are dropped within the watermark."""
    from martflow.functions.timefmt import event_time_ms
    rows = (of_table(db_changes, table).where(F.col("op").isin("c", "r"))
            .select("seq", "ts_ms", *typed_image(F.col("after"), fields(table))))
    fallback = F.col("ts_ms") if fallback_to_record_time else None
    event = event_time_ms(F.col(time_col), fallback)
    return (rows.withColumn("_event_ms", event).where(F.col("_event_ms").isNotNull())
                .withColumn("rowtime", rowtime(F.col("_event_ms"))).drop("_event_ms")
                .withWatermark("rowtime", delay)
                .dropDuplicatesWithinWatermark(["seq"]))


def start_order_wide(db_changes: DataFrame, dims_loader: Callable[[], dict[str, DataFrame]], topic_dir: str,
                     checkpoint: str, trigger: dict, as_of_ms: int, delay: str = LATEST):
    """Publish order-wide rows from the change stream (lines within 5 s of their order).

    Dimensions are looked up per micro-batch, so a changed row shows from the next batch on.  A batch that was
    published already is not written again: readers of the topic would take its files for new ones.
    """
    spark = db_changes.sparkSession
    joined = orders.join_lines_to_orders(fact_stream(db_changes, "order_info", delay=delay),
                                         fact_stream(db_changes, "order_detail", delay=delay))

    def enrich(batch: DataFrame, batch_id: int) -> None:
        if not path_exists(spark, f"{batch_folder(topic_dir, batch_id)}/_SUCCESS"):
            d = dims_loader()
            write_batch(orders.order_wide(batch, d["user_info"], d["base_province"], d["sku_info"], d["spu_info"],
                                          d["base_trademark"], d["base_category3"], as_of_ms), topic_dir, batch_id)

    return (joined.writeStream.outputMode("append").foreachBatch(enrich)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def payment_wide_stream(db_changes: DataFrame, order_wide_rows: DataFrame, delay: str = LATEST) -> DataFrame:
    """Payment-wide rows: payments joined to order-wide rows created 15 minutes before to 5 s after."""
    p = fact_stream(db_changes, "payment_info", delay=delay, fallback_to_record_time=True)
    w = order_wide_rows.withColumn("rowtime", rowtime(F.col("create_ts"))).withWatermark("rowtime", delay)
    return orders.payment_wide(p, w)


def province_stats_stream(order_wide_rows: DataFrame, window: str = "10 seconds", delay: str = "1 second") -> DataFrame:
    return provinces.province_stats(order_wide_rows, window, delay)


def changes_once(db_changes: DataFrame, delay: str = "1 minute") -> DataFrame:
    """The change stream without records delivered again; a copy comes within ``delay`` of record time."""
    return (db_changes.withColumn("_recorded", rowtime(F.col("ts_ms"))).withWatermark("_recorded", delay)
                      .dropDuplicatesWithinWatermark(["seq"]).drop("_recorded"))


PRODUCT_FACTS = ("favor_info", "cart_info", "order_refund_info", "comment_info")


def product_facts(db_changes: DataFrame) -> DataFrame:
    """New favourites, cart adds, refunds and comments of the change stream, each record once."""
    return changes_once(db_changes.where(topic_part(3).isin(*PRODUCT_FACTS) & F.col("op").isin("c", "r")).drop("before"))


def fact_sums(db_changes: DataFrame) -> DataFrame:
    """Product measures of the favourites, cart adds, refunds and comments in a batch of changes."""
    rows = {table: orders.fact_rows(db_changes, table) for table in PRODUCT_FACTS}
    return products.measure_rows(facts=products.fact_measures(
        rows["favor_info"], rows["cart_info"], refunds=rows["order_refund_info"], comments=rows["comment_info"]))
