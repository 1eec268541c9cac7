"""The warehouse's layers over one folder of raw tables, composed lazily.

Each property is a DataFrame built from the ones below it; nothing runs until
an action.  The layers follow the warehouse's own: raw (``log_lines``,
``db_changes``) -> detail (page, launch and impression logs; fact rows;
dimensions) -> wide (daily visits, bounces, order-wide and payment-wide rows)
-> summary (visitor, product, province and keyword statistics) -> reports.

For a cluster run, :mod:`martflow.plans.layers` writes each layer as a table so
that later layers scan it instead of re-parsing the raw JSON.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators import (cdc, dims, keywords, logs, orders, products, provinces, rules, visits)
from martflow.session import use_utc
from martflow.sources.tables import read_table

# Reference instant for user ages in the order-wide rows.
DEFAULT_AS_OF = datetime(2026, 4, 10, tzinfo=timezone.utc)


def epoch_ms(t: datetime) -> int:
    return int(t.timestamp() * 1000)


class Warehouse:
    """Lazily composed warehouse layers over the raw tables in ``source_dir``."""

    def __init__(self, spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                 window: str = "10 seconds", bounce_timeout_ms: int = 10_000):
        self.spark = use_utc(spark)
        self.source_dir = source_dir
        self.as_of_ms = epoch_ms(as_of)
        self.window = window
        self.bounce_timeout_ms = bounce_timeout_ms
        self._dims: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    # Whether parsed logs are read from a stored table (cheap to scan twice) rather than raw JSON.
    parsed_logs_stored = False

    def layer(self, name: str, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Hook for heavy intermediates; a layered run writes them once as tables."""
        return df

    # raw
    @cached_property
    def log_lines(self) -> DataFrame:
        return self.table("log_lines")

    @cached_property
    def db_changes(self) -> DataFrame:
        return self.table("db_changes")

    @cached_property
    def rule_changes(self) -> DataFrame:
        return self.table("rule_changes")

    @cached_property
    def word_dict(self) -> DataFrame:
        return self.table("word_dict")

    # logs
    @cached_property
    def parsed_logs(self) -> DataFrame:
        return self.layer("ods_parsed_log", logs.parse_logs(self.log_lines))

    @cached_property
    def first_claims(self) -> DataFrame:
        """Each device's first new-visitor claim (one row per device)."""
        return logs.first_claims(logs.clean_logs(self.parsed_logs))

    @cached_property
    def repaired_logs(self) -> DataFrame:
        clean = logs.clean_logs(self.parsed_logs)
        if self.parsed_logs_stored:
            return self.layer("dwd_repaired_log", logs.repair_new_flags(clean, join_claims_only=True))
        return self.layer("dwd_repaired_log", logs.mark_new_flags(clean, self.first_claims))

    @cached_property
    def pages(self) -> DataFrame:
        return logs.page_rows(self.repaired_logs)

    @cached_property
    def pages_unrepaired(self) -> DataFrame:
        """Page rows without the flag repair, for jobs that never read ``is_new``."""
        return logs.page_rows(logs.clean_logs(self.parsed_logs))

    @cached_property
    def launches(self) -> DataFrame:
        return logs.launch_rows(self.repaired_logs)

    @cached_property
    def impressions(self) -> DataFrame:
        return logs.display_impressions(self.pages_unrepaired)

    @cached_property
    def search(self) -> DataFrame:
        return logs.search_phrases(self.pages_unrepaired)

    # visits
    def _marked(self, rows: DataFrame) -> DataFrame:
        """Visits or bounces found on unrepaired pages, with the repaired new flag of their line."""
        return logs.mark_new_flags(rows, self.first_claims).drop("is_new_raw")

    @cached_property
    def unique_visits(self) -> DataFrame:
        # Found on the unrepaired pages (the flag plays no part in finding them), then marked:
        # the raw JSON is not parsed again for the repair of every page.
        source = self.pages if self.parsed_logs_stored else self.pages_unrepaired
        found = visits.unique_visits(source)
        return self.layer("dwm_unique_visit", found if self.parsed_logs_stored else self._marked(found))

    @cached_property
    def bounces(self) -> DataFrame:
        source = self.pages if self.parsed_logs_stored else self.pages_unrepaired
        found = visits.bounces(source, timeout_ms=self.bounce_timeout_ms)
        return self.layer("dwm_user_jump_detail", found if self.parsed_logs_stored else self._marked(found))

    @cached_property
    def visitor_measures(self) -> DataFrame:
        return visits.visitor_measures(self.pages, self.unique_visits, self.bounces)

    @cached_property
    def visitor_stats(self) -> DataFrame:
        return self.layer("dws_visitor_stats", visits.visitor_stats(self.visitor_measures, self.window))

    # changes and rules
    @cached_property
    def changes(self) -> DataFrame:
        return self.layer("ods_base_db", cdc.normalize_changes(self.db_changes))

    def table_changes(self, table: str) -> DataFrame:
        return cdc.normalize_changes(cdc.of_table(self.db_changes, table))

    @cached_property
    def rules(self) -> DataFrame:
        return rules.current_rules(self.rule_changes)

    @cached_property
    def matched_changes(self) -> DataFrame:
        return rules.match_rules(rules.drop_deletes(self.changes), self.rules)

    # dimensions
    def dimension(self, table: str) -> DataFrame:
        if table not in self._dims:
            self._dims[table] = self._dimension(table)
        return self._dims[table]

    def _dimension(self, table: str) -> DataFrame:
        return self.layer(f"dim_{table}", dims.current_dimension(self.db_changes, table))

    @cached_property
    def users(self) -> DataFrame:
        return self.dimension("user_info")

    @cached_property
    def skus(self) -> DataFrame:
        return self.dimension("sku_info")

    @cached_property
    def spus(self) -> DataFrame:
        return self.dimension("spu_info")

    @cached_property
    def trademarks(self) -> DataFrame:
        return self.dimension("base_trademark")

    @cached_property
    def categories(self) -> DataFrame:
        return self.dimension("base_category3")

    @cached_property
    def provinces(self) -> DataFrame:
        return self.dimension("base_province")

    # facts
    def facts(self, table: str, partition_key: str | None = None) -> DataFrame:
        return orders.fact_rows(self.db_changes, table, partition_key=partition_key)

    @cached_property
    def orders(self) -> DataFrame:
        return self.facts("order_info", partition_key="id")

    @cached_property
    def lines(self) -> DataFrame:
        return self.facts("order_detail", partition_key="order_id")

    @cached_property
    def payments(self) -> DataFrame:
        return self.facts("payment_info", partition_key="order_id")

    @cached_property
    def line_order_join(self) -> DataFrame:
        return orders.join_lines_to_orders(self.orders, self.lines)

    @cached_property
    def order_wide(self) -> DataFrame:
        return self.layer("dwm_order_wide", orders.order_wide(
            self.line_order_join, self.users, self.provinces, self.skus, self.spus, self.trademarks,
            self.categories, self.as_of_ms))

    @cached_property
    def matched_lines(self) -> DataFrame:
        """Matched order lines without dimension columns (same rows as the order-wide rows)."""
        return orders.matched_lines(self.line_order_join)

    @cached_property
    def paid_lines(self) -> DataFrame:
        return orders.paid_lines(self.payments, self.matched_lines)

    @cached_property
    def payment_wide(self) -> DataFrame:
        return self.layer("dwm_payment_wide", orders.payment_wide(self.payments, self.order_wide))

    # products
    @cached_property
    def product_page_measures(self) -> DataFrame:
        return products.page_measures(self.pages_unrepaired, self.impressions)

    @cached_property
    def product_fact_measures(self) -> DataFrame:
        # Measures need no dimension columns, so they read the matched lines, not order-wide rows.
        return products.fact_measures(self.facts("favor_info"), self.facts("cart_info"), self.matched_lines,
                                      self.paid_lines, self.facts("order_refund_info"),
                                      self.facts("comment_info"))

    @cached_property
    def product_stats(self) -> DataFrame:
        measures = products.measure_rows(self.product_page_measures, self.product_fact_measures)
        return self.layer("dws_product_stats", products.enrich_product_stats(
            products.product_stats(measures, self.window), self.skus, self.spus, self.trademarks,
            self.categories))

    # provinces
    @cached_property
    def province_stats(self) -> DataFrame:
        return self.layer("dws_province_stats", provinces.named_province_stats(
            self.matched_lines, self.provinces, self.window))

    # keywords
    @cached_property
    def keyword_tokens(self) -> DataFrame:
        return self.layer("dwd_keyword_tokens", keywords.keyword_tokens(self.search, self.word_dict))

    @cached_property
    def keyword_stats(self) -> DataFrame:
        return self.layer("dws_keyword_stats", keywords.keyword_stats(self.keyword_tokens, self.window))


def shape(df: DataFrame, spec: list[tuple[str, str]]) -> DataFrame:
    """Select ``spec`` columns in order, cast to the given types."""
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in spec])
