"""Warehouse jobs as functions of ``(spark, source_dir)``.

Each function reads the raw tables in ``source_dir`` and returns its result as
a lazy DataFrame with fixed, typed columns.  The job runners in
:mod:`martflow.streaming` and :mod:`martflow.plans.layers` write the same
results to topics and tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators import (approx, cdc, dims, keywords, logs, orders, products, provinces,
                                reports, rules, visits)
from martflow.operators.orders import ORDER_WIDE_COLUMNS, PAYMENT_WIDE_COLUMNS
from martflow.operators.products import PRODUCT_STATS_COLUMNS
from martflow.plans.layers import OncePerRun
from martflow.plans.warehouse import Warehouse, shape
from martflow.session import run_folder

B, I, S, D, DT, BOOL, DBL = "bigint", "int", "string", "decimal(16,2)", "date", "boolean", "double"

PAGE_LOG_SPEC = [("seq", B), ("mid", S), ("uid", S), ("is_new", S), ("vc", S), ("ch", S), ("ar", S),
                 ("page_id", S), ("last_page_id", S), ("item", S), ("item_type", S), ("during_time", B),
                 ("ts", B)]
VISITOR_STATS_SPEC = [("stt", S), ("edt", S), ("vc", S), ("ch", S), ("ar", S), ("is_new", S), ("uv_ct", B),
                      ("pv_ct", B), ("sv_ct", B), ("uj_ct", B), ("dur_sum", B), ("ts", B)]
_WIDE_TYPES = {"detail_id": B, "order_id": B, "sku_id": B, "order_price": D, "sku_num": B, "sku_name": S,
               "province_id": B, "order_status": S, "user_id": B, "total_amount": D,
               "activity_reduce_amount": D, "coupon_reduce_amount": D, "original_total_amount": D,
               "feight_fee": D, "split_feight_fee": D, "split_activity_amount": D, "split_coupon_amount": D,
               "split_total_amount": D, "expire_time": S, "create_time": S, "operate_time": S,
               "create_date": S, "create_hour": S, "province_name": S, "province_area_code": S,
               "province_iso_code": S, "province_3166_2_code": S, "user_age": I, "user_gender": S,
               "spu_id": B, "tm_id": B, "category3_id": B, "spu_name": S, "tm_name": S, "category3_name": S,
               "payment_id": B, "subject": S, "payment_type": S, "payment_create_time": S,
               "callback_time": S, "order_create_time": S}
ORDER_WIDE_SPEC = [(c, _WIDE_TYPES[c]) for c in ORDER_WIDE_COLUMNS]
PAYMENT_WIDE_SPEC = [(c, _WIDE_TYPES[c]) for c in PAYMENT_WIDE_COLUMNS]
_PRODUCT_TYPES = {"stt": S, "edt": S, "sku_id": B, "sku_name": S, "sku_price": D, "spu_id": B, "spu_name": S,
                  "tm_id": B, "tm_name": S, "category3_id": B, "category3_name": S, "order_amount": D,
                  "payment_amount": D, "refund_amount": D, "ts": B}
PRODUCT_STATS_SPEC = [(c, _PRODUCT_TYPES.get(c, B)) for c in PRODUCT_STATS_COLUMNS]
PROVINCE_STATS_SPEC = [("stt", S), ("edt", S), ("province_id", B), ("province_name", S),
                       ("province_area_code", S), ("province_iso_code", S), ("province_3166_2_code", S),
                       ("order_amount", D), ("order_count", B), ("ts", B)]
KEYWORD_STATS_SPEC = [("keyword", S), ("ct", B), ("source", S), ("stt", S), ("edt", S), ("ts", B)]


def _wh(spark: SparkSession, source_dir: str) -> Warehouse:
    return Warehouse(spark, source_dir)


def _stored(spark: SparkSession, source_dir: str) -> Warehouse:
    """For jobs that read the raw logs more than once or many tables of the change log: they are stored once.

    Jobs that need one to four tables filter the change log as they scan it.
    """
    return OncePerRun(spark, source_dir)


# ---------------------------------------------------------------- app logs

def raw_log_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every received non-null line verbatim, with its UTC arrival day."""
    return shape(logs.landing_rows(_wh(spark, source_dir).log_lines), [("dt", DT), ("seq", B), ("line", S)])


def dirty_log_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Received lines that are not one JSON object, for the quarantine."""
    return shape(logs.dirty_lines(_wh(spark, source_dir).parsed_logs), [("seq", B), ("line", S)])


def log_split_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the dirty, start, page and display outputs of the log split."""
    return shape(logs.split_counts(_wh(spark, source_dir).parsed_logs), [("output", S), ("n_rows", B)])


def new_flag_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every clean line's new-visitor claim, and the claim after the repair."""
    return shape(logs.new_flag_repair(_stored(spark, source_dir).repaired_logs),
                 [("seq", B), ("mid", S), ("is_new_raw", S), ("is_new", S)])


def page_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The typed page-view log with repaired new-visitor flags."""
    return shape(logs.page_logs(_stored(spark, source_dir).pages), PAGE_LOG_SPEC)


def start_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    """App launch logs with device fields and launch details."""
    return shape(logs.start_logs(_stored(spark, source_dir).launches),
                 [("seq", B), ("mid", S), ("is_new", S), ("vc", S), ("ch", S), ("ar", S), ("entry", S),
                  ("loading_time", B), ("open_ad_id", B), ("ts", B)])


def display_impressions(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per impression, stamped with the page it appeared on."""
    return shape(_wh(spark, source_dir).impressions,
                 [("seq", B), ("pos", I), ("mid", S), ("page_id", S), ("ts", B), ("display_type", S),
                  ("item", S), ("item_type", S), ("display_order", B), ("pos_id", B)])


def session_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Page views without a previous page."""
    return shape(logs.session_entries(_wh(spark, source_dir).pages_unrepaired),
                 [("seq", B), ("mid", S), ("page_id", S), ("ts", B)])


def search_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Phrases typed into search."""
    return shape(_wh(spark, source_dir).search, [("seq", B), ("full_word", S), ("ts", B)])


# ---------------------------------------------------------------- visitors

def unique_visit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each device's first entry page per UTC day."""
    return shape(_wh(spark, source_dir).unique_visits, [("seq", B), ("mid", S), ("visit_date", DT), ("ts", B)])


def user_jump_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bounces: entry pages without another page of the device within 10 s."""
    return shape(_stored(spark, source_dir).bounces, [("seq", B), ("mid", S), ("ts", B)])


def visitor_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Page views, daily visits and bounces in one measure shape."""
    return shape(_stored(spark, source_dir).visitor_measures,
                 [("source", S), ("seq", B), ("vc", S), ("ch", S), ("ar", S), ("is_new", S), ("uv_ct", B),
                  ("pv_ct", B), ("sv_ct", B), ("uj_ct", B), ("dur_sum", B), ("ts", B)])


def visitor_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten-second visitor statistics per version, channel, area and new flag."""
    return shape(_stored(spark, source_dir).visitor_stats, VISITOR_STATS_SPEC)


def device_daily_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per device and day: page views, sessions, bounces and time on page."""
    wh = _stored(spark, source_dir)
    return shape(visits.device_daily_activity(wh.pages_unrepaired, wh.bounces),
                 [("mid", S), ("dt", DT), ("pv_ct", B), ("sv_ct", B), ("uj_ct", B), ("dur_sum", B)])


def late_page_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Page views whose 10-second window had closed on arrival under a 1-second watermark delay."""
    return shape(visits.late_page_views(_wh(spark, source_dir).pages_unrepaired),
                 [("seq", B), ("mid", S), ("ts", B), ("watermark_ms", B)])


def visitors_by_new_flag_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily visitor totals per new-visitor flag."""
    t = reports.visitor_totals(_stored(spark, source_dir).visitor_stats, ["is_new"])
    return shape(t, [("dt", DT), ("is_new", S), ("uv_ct", B), ("pv_ct", B), ("sv_ct", B), ("uj_ct", B),
                     ("dur_sum", B)])


def hourly_visitors_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly visitors, page views, bounces and new visitors, all 24 hours of each day."""
    return shape(reports.hourly_visitors(_stored(spark, source_dir).visitor_stats),
                 [("dt", DT), ("hr", S), ("uv_ct", B), ("pv_ct", B), ("uj_ct", B), ("new_uv", B)])


def daily_pv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily page views and the number of summary rows behind them."""
    return shape(reports.day_sum(_stored(spark, source_dir).visitor_stats, "pv_ct"),
                 [("dt", DT), ("pv_ct", B), ("row_ct", B)])


def daily_uv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily unique visitors and the number of summary rows behind them."""
    return shape(reports.day_sum(_stored(spark, source_dir).visitor_stats, "uv_ct"),
                 [("dt", DT), ("uv_ct", B), ("row_ct", B)])


def visitor_ratios_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily bounce rate, seconds per session and pages per session per new flag."""
    t = reports.visitor_totals(_stored(spark, source_dir).visitor_stats, ["is_new"])
    return shape(reports.visitor_ratios(t, ["is_new"]),
                 [("dt", DT), ("is_new", S), ("bounce_rate", "decimal(20,2)"),
                  ("avg_session_s", "decimal(20,1)"), ("pages_per_session", "decimal(20,2)")])


def new_vs_returning_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """New against returning visitors on five metrics, per day."""
    return shape(reports.new_vs_returning(_stored(spark, source_dir).visitor_stats),
                 [("dt", DT), ("metric", S), ("new_value", "decimal(20,2)"), ("old_value", "decimal(20,2)")])


def channel_bounce_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily bounce rate per app channel."""
    return shape(reports.channel_bounce(_stored(spark, source_dir).visitor_stats),
                 [("dt", DT), ("ch", S), ("sv_ct", B), ("uj_ct", B), ("bounce_rate", "decimal(10,2)")])


def page_flow_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, page views by previous page and page: the page-flow report."""
    return shape(visits.page_flow(_wh(spark, source_dir).pages_unrepaired),
                 [("dt", DT), ("from_page", S), ("to_page", S), ("views", B)])


def session_pages_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day and channel: sessions (entry page to next entry), pages, pages per session, time on page."""
    rows = visits.sessions(_stored(spark, source_dir).pages_unrepaired)
    return shape(visits.session_pages_day(rows),
                 [("dt", DT), ("ch", S), ("sessions", B), ("pages", B), ("pages_per_session", "decimal(20,2)"),
                  ("dur_ms", B)])


def device_retention_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day of first activity, how many devices came back on each later day."""
    return shape(visits.device_retention(logs.clean_logs(_wh(spark, source_dir).parsed_logs)),
                 [("cohort_dt", DT), ("days_after", I), ("cohort_devices", B), ("active_devices", B),
                  ("retention_pct", "decimal(10,2)")])


def approx_daily_uv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct devices with page views per day."""
    pages = _wh(spark, source_dir).pages_unrepaired.withColumn("dt", logs.event_date())
    return shape(approx.approx_distinct(pages, ["dt"], "mid", "uv_est"), [("dt", DT), ("uv_est", DBL)])


# ---------------------------------------------------------------- change log

def cdc_normalize(spark: SparkSession, source_dir: str) -> DataFrame:
    """The change envelope: database, table, type and both images, one row per change."""
    return shape(_wh(spark, source_dir).changes,
                 [("seq", B), ("database", S), ("table_name", S), ("type", S), ("before", S), ("after", S)])


def cdc_after_images(spark: SparkSession, source_dir: str) -> DataFrame:
    """The new image of each change; deletes give ``{}``."""
    return shape(cdc.after_images(_wh(spark, source_dir).changes),
                 [("seq", B), ("table_name", S), ("after_json", S)])


def cdc_ingest_job(spark: SparkSession, source_dir: str, database: str = "shop_db", tables=None,
                   from_seq: int | None = None) -> DataFrame:
    """Normalised changes of one database, some tables and from a position on, in seq order."""
    c = cdc.restrict(_wh(spark, source_dir).changes, database, tables, from_seq)
    return shape(c, [("seq", B), ("table_name", S), ("type", S), ("before", S), ("after", S)]).orderBy("seq")


def cdc_snapshot_changes_job(spark: SparkSession, source_dir: str, table: str = "base_trademark") -> DataFrame:
    """One table's snapshot reads first, then its later changes, with positions."""
    c = _wh(spark, source_dir).table_changes(table)
    return shape(cdc.snapshot_then_changes(c),
                 [("position", B), ("seq", B), ("type", S), ("before", S), ("after", S)])


def cdc_retract_job(spark: SparkSession, source_dir: str, table: str = "base_trademark") -> DataFrame:
    """A table's changes as additions and retractions of typed rows."""
    c = _wh(spark, source_dir).table_changes(table)
    return shape(cdc.retract_rows(c, table),
                 [("seq", B), ("is_add", BOOL), ("id", B), ("tm_name", S), ("logo_url", S)])


def duplicate_change_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table, change records delivered more than once."""
    return shape(cdc.duplicate_records(_wh(spark, source_dir).db_changes),
                 [("table_name", S), ("dup_seqs", B), ("extra_rows", B)])


def order_status_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current status of every order, by upserting its changes; deleted orders are absent."""
    c = _wh(spark, source_dir).table_changes("order_info")
    latest = cdc.latest_rows(c, "order_info", ["order_status", "operate_time", "total_amount"])
    return shape(latest.withColumnRenamed("id", "order_id"),
                 [("order_id", B), ("order_status", S), ("operate_time", S), ("total_amount", D),
                  ("changes", B)])


# ---------------------------------------------------------------- rules and routing

def current_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Routing rules in force."""
    return shape(_wh(spark, source_dir).rules,
                 [("source_table", S), ("operate_type", S), ("sink_type", S), ("sink_table", S),
                  ("sink_columns", S), ("sink_pk", S), ("sink_extend", S), ("seq", B)])


def rule_matched_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each non-delete change with the rule that applies to it, if any."""
    return shape(_wh(spark, source_dir).matched_changes,
                 [("seq", B), ("table_name", S), ("type", S), ("sink_type", S), ("sink_table", S)])


def rule_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    """The image columns each matched change keeps under its rule."""
    return shape(rules.kept_columns(_wh(spark, source_dir).matched_changes),
                 [("seq", B), ("sink_table", S), ("kept_columns", "array<string>"), ("n_dropped", I)])


def route_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """How non-delete changes split between fact topics, dimension tables and nowhere."""
    return shape(rules.route_counts(_wh(spark, source_dir).matched_changes),
                 [("kind", S), ("table_name", S), ("n_changes", B)])


def db_route_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changes routed to fact topics and dimension tables, with rule-pruned payloads."""
    return shape(rules.routed(_wh(spark, source_dir).matched_changes),
                 [("seq", B), ("table_name", S), ("sink_type", S), ("sink_table", S), ("payload", S)])


def dim_table_ddl(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dimension tables the routing creates: columns, key and options."""
    return shape(rules.dim_table_specs(_wh(spark, source_dir).rules),
                 [("table_name", S), ("columns", "array<string>"), ("pk", S), ("extend", S)])


# ---------------------------------------------------------------- dimensions

def _dimension(spark, source_dir, table, spec):
    return shape(_wh(spark, source_dir).dimension(table), spec)


USER_SPEC = [("id", B), ("login_name", S), ("nick_name", S), ("name", S), ("user_level", S),
             ("birthday", S), ("gender", S), ("create_time", S), ("operate_time", S)]


def dim_user_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current user dimension."""
    return _dimension(spark, source_dir, "user_info", USER_SPEC)


def dim_sku_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current SKU dimension."""
    return _dimension(spark, source_dir, "sku_info",
                      [("id", B), ("spu_id", B), ("price", D), ("sku_name", S), ("tm_id", B), ("category3_id", B)])


def dim_spu_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current SPU dimension."""
    return _dimension(spark, source_dir, "spu_info",
                      [("id", B), ("spu_name", S), ("category3_id", B), ("tm_id", B)])


def dim_trademark_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current brand dimension."""
    return _dimension(spark, source_dir, "base_trademark", [("id", B), ("tm_name", S)])


def dim_category3_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current leaf-category dimension."""
    return _dimension(spark, source_dir, "base_category3", [("id", B), ("name", S)])


def dim_province_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current province dimension."""
    return _dimension(spark, source_dir, "base_province",
                      [("id", B), ("name", S), ("area_code", S), ("iso_code", S), ("iso_3166_2", S)])


def dim_scan_camel_case(spark: SparkSession, source_dir: str) -> DataFrame:
    """The user dimension with camelCase column names, as a lookup query returns it."""
    return dims.camel_case_columns(dim_user_current(spark, source_dir))


def user_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each user's row with the period it held, written as a table."""
    spec = [("id", B), ("version", I), ("from_seq", B), ("valid_from", B), ("valid_to", B), *USER_SPEC[1:]]
    versions = shape(dims.dimension_versions(_wh(spark, source_dir).db_changes, "user_info"), spec)
    path = f"{run_folder(spark, 'tables')}/user_history"
    versions.write.parquet(path)
    return spark.read.schema(versions.schema).parquet(path)


# ---------------------------------------------------------------- orders and payments

ORDER_PAIR_SPEC = [("detail_id", B), ("order_id", B), ("sku_id", B), ("line_create_time", S),
                   ("order_create_time", S)]


def order_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inserted orders decoded, with derived date, hour and epoch time."""
    return shape(orders.order_rows(_wh(spark, source_dir).orders),
                 [("id", B), ("user_id", B), ("province_id", B), ("order_status", S), ("total_amount", D),
                  ("create_time", S), ("create_date", S), ("create_hour", S), ("create_ts", B)])


def order_line_interval_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with their order when the creation times are within 5 s, bounds included."""
    return shape(orders.line_order_pairs(_wh(spark, source_dir).line_order_join), ORDER_PAIR_SPEC)


def order_line_join_exclusive(spark: SparkSession, source_dir: str) -> DataFrame:
    """The same join with both 5 s bounds excluded."""
    wh = _wh(spark, source_dir)
    j = orders.join_lines_to_orders(wh.orders, wh.lines, lower_open=True, upper_open=True)
    return shape(orders.line_order_pairs(j), ORDER_PAIR_SPEC)


def unmatched_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines the 5-second join drops, with the reason."""
    wh = _wh(spark, source_dir)
    return shape(orders.unmatched_lines(wh.orders, wh.lines),
                 [("detail_id", B), ("order_id", B), ("reason", S)])


def order_wide_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines joined to orders and enriched with user, province and product dimensions."""
    return shape(_stored(spark, source_dir).order_wide, ORDER_WIDE_SPEC)


def order_wide_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-wide rows rebuilt by merging an order-side and a line-side partial row per line."""
    wh = _stored(spark, source_dir)
    wide = wh.order_wide
    order_side = [c for c in ORDER_WIDE_COLUMNS if c not in ("order_price", "sku_num", "split_activity_amount",
                                                             "split_coupon_amount", "split_total_amount")]
    line_side = ["detail_id", "order_id", "sku_id", "order_price", "sku_num", "split_activity_amount",
                 "split_coupon_amount", "split_total_amount"]
    primary = wide.select(*[F.col(c) if c in order_side else F.lit(None).cast(_WIDE_TYPES[c]).alias(c)
                            for c in ORDER_WIDE_COLUMNS])
    secondary = wh.matched_lines.select(*line_side)
    return shape(orders.merge_wide_rows(primary, secondary, "detail_id"), ORDER_WIDE_SPEC)


def user_age_at_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each ordering user's age in whole 365-day years."""
    wh = _wh(spark, source_dir)
    return shape(orders.user_ages(wh.orders, wh.users, wh.as_of_ms),
                 [("order_id", B), ("user_id", B), ("birthday", S), ("user_age", I)])


def payment_event_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each payment's event time, falling back to the record time for invalid text."""
    return shape(orders.payment_event_times(_wh(spark, source_dir).payments),
                 [("payment_id", B), ("order_id", B), ("event_ms", B), ("used_fallback", BOOL)])


def payment_wide_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments joined to order-wide rows created 15 minutes before to 5 s after payment."""
    return shape(_stored(spark, source_dir).payment_wide, PAYMENT_WIDE_SPEC)


def unmatched_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments that join no order-wide row, with the reason."""
    wh = _wh(spark, source_dir)
    return shape(orders.unmatched_payments(wh.payments, wh.matched_lines),
                 [("payment_id", B), ("order_id", B), ("reason", S)])


def order_status_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day and order status: status changes logged and distinct orders reaching the status."""
    return shape(orders.status_changes_day(_wh(spark, source_dir).facts("order_status_log")),
                 [("dt", DT), ("order_status", S), ("changes", B), ("orders", B)])


def coupon_use_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day and coupon status: coupon uses, distinct users and distinct orders."""
    return shape(orders.coupon_use_day(_wh(spark, source_dir).facts("coupon_use")),
                 [("dt", DT), ("coupon_status", S), ("uses", B), ("users", B), ("orders", B)])


def payment_latency_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order day: paid orders and the order-to-payment latency."""
    wh = _wh(spark, source_dir)
    return shape(orders.payment_latency_day(orders.payment_latency_pairs(wh.payments, wh.orders)),
                 [("dt", DT), ("paid_orders", B), ("avg_latency_s", DBL), ("max_latency_s", B)])


def payment_latency_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of the order-to-payment latency per day."""
    wh = _wh(spark, source_dir)
    pairs = orders.payment_latency_pairs(wh.payments, wh.orders)
    return shape(approx.approx_quantiles(pairs, ["dt"], "latency_s", {"p50_s": 0.5, "p90_s": 0.9}),
                 [("dt", DT), ("p50_s", DBL), ("p90_s", DBL)])


# ---------------------------------------------------------------- provinces

def province_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten-second order count and amount per province."""
    return shape(_wh(spark, source_dir).province_stats, PROVINCE_STATS_SPEC)


def province_sales_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily order amount and count per province."""
    return shape(reports.province_sales(_wh(spark, source_dir).province_stats),
                 [("dt", DT), ("province_id", B), ("province_name", S), ("order_amount", D), ("order_count", B)])


def province_payment_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily paid orders and paid amount per province."""
    return shape(provinces.province_payment_day(_stored(spark, source_dir).payment_wide),
                 [("dt", DT), ("province_id", B), ("paid_orders", B), ("paid_amount", D)])


def approx_province_order_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct orders per province and day."""
    wide = _wh(spark, source_dir).matched_lines.withColumn("dt", logs.event_date("create_ts"))
    return shape(approx.approx_distinct(wide, ["dt", "province_id"], "order_id", "orders_est"),
                 [("dt", DT), ("province_id", B), ("orders_est", DBL)])


def approx_sku_distinct_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct buying users per SKU over the whole period."""
    wide = _wh(spark, source_dir).matched_lines
    return shape(approx.approx_distinct(wide, ["sku_id"], "user_id", "buyers_est"),
                 [("sku_id", B), ("buyers_est", DBL)])


# ---------------------------------------------------------------- products

def product_page_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product clicks and impressions as per-SKU measures."""
    return shape(_stored(spark, source_dir).product_page_measures,
                 [("kind", S), ("seq", B), ("pos", I), ("sku_id", B), ("ts", B)])


def product_fact_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Favourites, carts, ordered and paid lines, refunds and comments in one measure shape."""
    return shape(_stored(spark, source_dir).product_fact_measures,
                 [("source", S), ("sku_id", B), ("order_id", B), ("event_ms", B), ("favor_ct", B),
                  ("cart_ct", B), ("order_sku_num", B), ("order_amount", D), ("payment_amount", D),
                  ("refund_amount", D), ("comment_ct", B), ("good_comment_ct", B)])


def distinct_orders_per_sku_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct orders per SKU and ten-second window."""
    return shape(products.distinct_orders_per_sku_window(_wh(spark, source_dir).matched_lines),
                 [("stt", S), ("edt", S), ("sku_id", B), ("order_ct", B)])


def product_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten-second product statistics per SKU, enriched with product dimensions."""
    return shape(_stored(spark, source_dir).product_stats, PRODUCT_STATS_SPEC)


def gmv_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily gross merchandise value."""
    return shape(reports.gmv(_stored(spark, source_dir).product_stats), [("dt", DT), ("gmv", D)])


def top_brands_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five brands with the largest order amount per day."""
    return shape(reports.top_brands(_stored(spark, source_dir).product_stats),
                 [("dt", DT), ("rank", I), ("tm_name", S), ("order_amount", D)])


def sku_funnel_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily funnel per SKU: impressions, clicks, cart adds, ordered lines, distinct orders."""
    wh = _stored(spark, source_dir)
    return shape(products.sku_funnel_day(wh.product_page_measures, wh.product_fact_measures),
                 [("dt", DT), ("sku_id", B), ("display_ct", B), ("click_ct", B), ("cart_ct", B),
                  ("order_lines", B), ("order_ct", B)])


def brand_refund_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily refunds against order value per brand."""
    return shape(reports.brand_refunds(_stored(spark, source_dir).product_stats),
                 [("dt", DT), ("tm_id", B), ("order_amount", D), ("refund_amount", D), ("refund_order_ct", B),
                  ("refund_ratio", "decimal(20,4)")])


# ---------------------------------------------------------------- keywords

def keyword_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keyword tokens of each search phrase, in order."""
    return shape(_stored(spark, source_dir).keyword_tokens, [("seq", B), ("pos", I), ("word", S)])


def keyword_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dictionary words found in the Han text of each distinct search phrase."""
    wh = _stored(spark, source_dir)
    phrases = wh.search.select(F.col("full_word").alias("phrase")).distinct()
    return shape(keywords.phrase_segments(phrases, wh.word_dict),
                 [("phrase", S), ("start_pos", I), ("word", S)])


def keyword_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten-second search keyword counts."""
    return shape(_stored(spark, source_dir).keyword_stats, KEYWORD_STATS_SPEC)


def top_keywords_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 most searched keywords per day with their weighted score."""
    return shape(reports.top_keywords(_stored(spark, source_dir).keyword_stats),
                 [("dt", DT), ("rank", I), ("keyword", S), ("score", B)])


def approx_top_keywords(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate daily top 20 keywords by count."""
    t = _stored(spark, source_dir).keyword_tokens.withColumn("dt", logs.event_date())
    return shape(approx.approx_top(t, ["dt"], "word", 20, "keyword", "ct_est"),
                 [("dt", DT), ("keyword", S), ("ct_est", DBL)])
