"""Streaming jobs as functions of ``(spark, source_dir)``.

Each function runs the job's streaming queries over the raw tables in
``source_dir`` with an available-now trigger (process what is there, then
stop), under a fresh folder below ``spark.checkpoint.dir``, and returns the
table the job maintains.  Run again on the same folders, a job resumes from
its checkpoints; in production the same builders run with a processing-time
trigger.  Jobs that feed others are linked through topics, as the warehouse
layers are: the log split feeds the visitor and keyword jobs, the order-wide
job feeds the payment, province and product jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators import logs as log_ops
from martflow.operators import products
from martflow.plans.warehouse import Warehouse
from martflow.session import run_folder, use_utc
from martflow.sources.parts import PartTable
from martflow.sources.tables import read_table
from martflow.sources.topics import read_topic, table_stream, topic_sink, topic_stream
from martflow.streaming import cdc as cdc_jobs
from martflow.streaming import keywords as keyword_jobs
from martflow.streaming import orders as order_jobs
from martflow.streaming import visits as visit_jobs
from martflow.streaming.logs import read_output, split_stream
from martflow.streaming.runner import AVAILABLE_NOW, finish, paths
from martflow.streaming.sums import closed_windows, start_sums

DIMENSIONS = ("user_info", "base_province", "sku_info", "spu_info", "base_trademark", "base_category3")
USER_COLUMNS = ["login_name", "nick_name", "name", "user_level", "birthday", "gender", "create_time",
                "operate_time"]
SKU_COLUMNS = ["spu_id", "price", "sku_name", "tm_id", "category3_id"]


class StreamRun:
    """Linked streaming jobs of one run over the raw tables of ``source_dir``."""

    def __init__(self, spark: SparkSession, source_dir: str, root: str | None = None,
                 trigger: dict | None = None, max_files_per_trigger: int | None = None):
        self.spark = use_utc(spark)
        self.source_dir = source_dir
        self.root = root or run_folder(spark, "streams")
        self.trigger = trigger or AVAILABLE_NOW
        self.max_files = max_files_per_trigger
        self._done: set[str] = set()

    def stream(self, table: str) -> DataFrame:
        return table_stream(self.spark, self.source_dir, table, self.max_files)

    def _once(self, job: str, start) -> dict[str, str]:
        p = paths(self.root, job)
        if job not in self._done:
            finish(start(p))
            self._done.add(job)
        return p

    # log split -> split topic
    def split_topic(self) -> str:
        p = self._once("log_split", lambda p: topic_sink(
            split_stream(self.stream("log_lines")), p["out"], p["checkpoint"], partition_by=["output"],
            trigger=self.trigger))
        return p["out"]

    def topic(self, path: str) -> DataFrame:
        """A topic as a stream; each micro-batch takes all files that were published since the last.

        The files of one published batch cover the same time: read one by one, the rows of all but the first would
        count as late in jobs with a watermark.  The number of raw files per trigger bounds the batches.
        """
        return topic_stream(self.spark, path, read_topic(self.spark, path).schema)

    def page_stream(self) -> DataFrame:
        return read_output(self.topic(self.split_topic()), "page")

    # bounces -> bounce topic
    def bounce_topic(self) -> str:
        p = self._once("bounces", lambda p: topic_sink(
            visit_jobs.bounce_stream(self.page_stream()), p["out"], p["checkpoint"], trigger=self.trigger))
        return p["out"]

    # order-wide and payment-wide topics
    def dims(self) -> dict[str, DataFrame]:
        wh = Warehouse(self.spark, self.source_dir)
        return {t: wh.dimension(t) for t in DIMENSIONS}

    def order_wide_topic(self) -> str:
        as_of_ms = Warehouse(self.spark, self.source_dir).as_of_ms
        p = self._once("order_wide", lambda p: order_jobs.start_order_wide(
            self.stream("db_changes"), self.dims, p["out"], p["checkpoint"], self.trigger, as_of_ms))
        return p["out"]

    def order_wide_stream(self) -> DataFrame:
        return self.topic(self.order_wide_topic()).drop("batch")

    def payment_wide_topic(self) -> str:
        p = self._once("payment_wide", lambda p: topic_sink(
            order_jobs.payment_wide_stream(self.stream("db_changes"), self.order_wide_stream()),
            p["out"], p["checkpoint"], trigger=self.trigger))
        return p["out"]

    # statistics that several streams add to
    def visitor_stats(self) -> DataFrame:
        p = self._once("visitor_stats", lambda p: visit_jobs.start_visitor_sums(
            self.page_stream(), p["out"], p["checkpoint"], self.trigger))
        return visit_jobs.read_visitor_stats(self.spark, p["out"])

    def product_stats(self, delay_ms: int = 2_000) -> DataFrame:
        """Each input is summed by a job of its own, so one that is quiet or behind holds no other back."""
        inputs = {
            "pages": (lambda: self.topic(self.split_topic()), lambda split: products.measure_rows(
                products.page_measures(read_output(split, "page"), read_output(split, "display")))),
            "facts": (lambda: order_jobs.product_facts(self.stream("db_changes")), order_jobs.fact_sums),
            "orders": (self.order_wide_stream,
                       lambda wide: products.measure_rows(facts=products.fact_measures(order_wide=wide))),
            "payments": (lambda: self.topic(self.payment_wide_topic()),
                         lambda paid: products.measure_rows(facts=products.fact_measures(payment_wide=paid)))}
        tables = []
        for name, (stream, measures) in inputs.items():
            p = self._once(f"product_sums_{name}", lambda p: start_sums(
                stream(), measures, products.COUNTS + products.AMOUNTS, p["out"], p["checkpoint"], self.trigger,
                reread=name == "facts"))
            tables.append(PartTable(self.spark, p["out"]))
        dims = self.dims()
        return products.enrich_product_stats(
            products.product_stats(closed_windows(tables, delay_ms)), dims["sku_info"], dims["spu_info"],
            dims["base_trademark"], dims["base_category3"])


def _run(spark, source_dir) -> StreamRun:
    return StreamRun(spark, source_dir)


def log_split_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Page logs published by the streaming log split (flags repaired in arrival order)."""
    run = _run(spark, source_dir)
    return read_output(read_topic(spark, run.split_topic()), "page")


def bounce_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bounces detected on the page stream."""
    run = _run(spark, source_dir)
    return read_topic(spark, run.bounce_topic()).select("seq", "mid", "ts")


def unique_visit_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily unique-visit table maintained from the page stream, upserted by device and day."""
    run = _run(spark, source_dir)
    p = run._once("unique_visits", lambda p: visit_jobs.start_unique_visits(
        run.page_stream(), p["out"], p["checkpoint"], run.trigger))
    return visit_jobs.read_unique_visits(spark, p["out"])


def table_compact_job(spark: SparkSession, source_dir: str, portions: int = 4) -> DataFrame:
    """Keep page logs and daily visits as tables whose files are merged while portions arrive; what each day holds."""
    run = _run(spark, source_dir)
    topic = run.split_topic()
    split = read_topic(spark, topic)
    each = -(-len(split.where("output = 'page'").inputFiles()) // portions)
    pages = read_output(topic_stream(spark, f"{topic}/output=page", split.drop("output").schema, max(each, 1))
                        .withColumn("output", F.lit("page")), "page")
    p = run._once("page_tables", lambda p: visit_jobs.start_page_tables(pages, p["out"], p["checkpoint"], run.trigger, most=2))
    return visit_jobs.page_table_days(spark, p["out"])


def visitor_stats_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten-second visitor statistics kept up to date from the page stream."""
    return _run(spark, source_dir).visitor_stats()


def keyword_stats_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten-second search keyword counts from the page stream."""
    run = _run(spark, source_dir)
    words = read_table(spark, source_dir, "word_dict")
    p = run._once("keyword_stats", lambda p: keyword_jobs.start_keyword_counts(
        run.page_stream(), words, p["out"], p["checkpoint"], run.trigger))
    return keyword_jobs.read_keyword_stats(spark, p["out"])


def dim_upsert_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The user dimension maintained by last-write-wins upserts from the change stream."""
    run = _run(spark, source_dir)
    p = run._once("dim_user_info", lambda p: cdc_jobs.start_dimension_upserts(
        run.stream("db_changes"), "user_info", USER_COLUMNS, p["out"], p["checkpoint"], run.trigger))
    return cdc_jobs.read_dimension(spark, p["out"], USER_COLUMNS)


def cdc_replicate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The SKU table replicated from after images, flushed once per trigger."""
    run = _run(spark, source_dir)
    p = run._once("replica_sku_info", lambda p: cdc_jobs.start_replication(
        run.stream("db_changes"), "sku_info", SKU_COLUMNS, p["out"], p["checkpoint"], run.trigger))
    return cdc_jobs.read_dimension(spark, p["out"], SKU_COLUMNS)


def order_wide_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-wide rows published by the streaming order job."""
    run = _run(spark, source_dir)
    return read_topic(spark, run.order_wide_topic()).drop("create_ts", "batch")


def payment_wide_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment-wide rows published by the streaming payment job."""
    run = _run(spark, source_dir)
    return read_topic(spark, run.payment_wide_topic()).drop("pay_ts")


def province_stats_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten-second province statistics appended from the order-wide stream."""
    run = _run(spark, source_dir)
    p = run._once("province_stats", lambda p: topic_sink(
        order_jobs.province_stats_stream(run.order_wide_stream()), p["out"], p["checkpoint"],
        trigger=run.trigger))
    return read_topic(spark, p["out"])


def product_stats_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten-second product statistics kept up to date from page, impression and fact streams."""
    return _run(spark, source_dir).product_stats()


def start_raw_log_landing(spark: SparkSession, source_dir: str, archive_dir: str, topic_dir: str,
                          checkpoint: str, trigger: dict | None = None):
    """Land every received line verbatim as text files partitioned by arrival day, and
    forward the same lines to the raw log topic.  Each sink has its own checkpoint, so
    both resume after a restart without loss or repeats."""
    lines = log_ops.landing_rows(table_stream(spark, source_dir, "log_lines"))
    archive = (lines.select("dt", "line").writeStream.format("text").option("path", archive_dir)
               .option("checkpointLocation", f"{checkpoint}/archive").partitionBy("dt")
               .trigger(**(trigger or AVAILABLE_NOW)).start())
    forward = topic_sink(lines, topic_dir, f"{checkpoint}/topic", trigger=trigger)
    return archive, forward


def start_cdc_ingest(spark: SparkSession, source_dir: str, topic_dir: str, checkpoint: str,
                     database: str | None = "shop_db", tables=None, from_seq: int | None = None,
                     trigger: dict | None = None):
    """Publish normalised change envelopes to the raw change topic, checkpointing progress."""
    changes = cdc_jobs.ingest_stream(table_stream(spark, source_dir, "db_changes"), database, tables, from_seq)
    return topic_sink(changes, topic_dir, checkpoint, trigger=trigger or {"processingTime": "5 seconds"})


def start_db_routing(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                     trigger: dict | None = None):
    """Route changes by the rules in force per batch (see :func:`martflow.streaming.cdc.start_routing`)."""
    return cdc_jobs.start_routing(table_stream(spark, source_dir, "db_changes"), source_dir, out_dir, checkpoint,
                                  trigger or AVAILABLE_NOW)
