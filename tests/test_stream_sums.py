"""Statistics of several streams: input that comes in portions gives the sums of a batch run."""

import os

import pytest
from pyspark.sql import functions as F

from martflow.functions.timefmt import ms_to_date
from martflow.operators import visits
from martflow.plans import queries as q
from martflow.plans.streams import StreamRun, table_compact_job
from martflow.sources.topics import read_topic
from martflow.streaming.logs import read_output
from martflow.streaming.visits import add_visits, changed_bounces, earliest_visits, visit_table

PAGE = "seq long, mid string, ts long, last_page_id string, during_time long, vc string, ch string, ar string, is_new string"


def pages(spark, *rows):
    """Made-up page views: (ts, mid, whether it is an entry); seq equals ts."""
    return spark.createDataFrame([(ts, mid, ts, None if entry else "home", 5, "v", "c", "a", "0") for ts, mid, entry in rows],
                                 PAGE)


@pytest.fixture(scope="module")
def in_portions(spark, data_dir, tmp_path_factory):
    """Jobs that have taken in the raw logs and changes in two portions, with a restart between them."""
    source = str(tmp_path_factory.mktemp("portions"))
    for half in range(2):
        for name in ("log_lines", "db_changes"):
            rows = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
            last = rows.agg(F.max("seq")).first()[0] + 1
            (rows.where(F.floor(F.col("seq") * 2 / last) == half).coalesce(1)
                 .write.mode("append").parquet(f"{source}/{name}.parquet"))
        run = StreamRun(spark, source, root=f"{source}/run")
        run.visitor_stats(), run.product_stats()
    return run


def rows_of(df, columns):
    return sorted(map(str, df.select(*columns).collect()))


def test_visitor_statistics_equal_batch(spark, in_portions):
    found = in_portions.visitor_stats()
    seen = read_output(read_topic(spark, in_portions.split_topic()), "page")
    batch = visits.visitor_stats(visits.visitor_measures(seen, visits.unique_visits(seen), visits.bounces(seen)))
    newest = seen.agg(F.max("ts")).first()[0]
    closed = batch.where(F.unix_millis(F.to_timestamp("edt")) + 1_000 <= newest)
    assert rows_of(found, batch.columns) == rows_of(closed, batch.columns)
    assert found.count() > 100


def test_product_statistics_equal_batch(spark, data_dir, in_portions):
    found = in_portions.product_stats()
    batch = q.product_stats_job(spark, os.path.join(data_dir, "sf0.001"))
    last = found.agg(F.max("edt")).first()[0]
    assert rows_of(found, batch.columns) == rows_of(batch.where(F.col("edt") <= last), batch.columns)
    assert batch.where(F.col("edt") > last).count() < 5  # windows that the newest events still keep open


def test_an_earlier_entry_replaces_the_visit_and_a_late_page_ends_a_bounce(spark, tmp_path):
    table = visit_table(spark, str(tmp_path / "visits"))
    add_visits(table, 0, pages(spark, (500_000, "d", True), (400_000, "d", False), (600_000, None, True)))
    add_visits(table, 1, pages(spark, (300_000, "d", True), (700_000, None, True)))
    assert {(row.mid, row.ts) for row in earliest_visits(table.read()).collect()} == {("d", 300_000), (None, 600_000)}
    known = pages(spark, (100_000, "d", True), (200_000, "d", True), (900_000, "other", True))
    bounced, kept = changed_bounces(pages(spark, (109_999, "d", False), (210_000, "d", False), (205_000, "e", True)), known)
    assert [row.ts for row in kept.collect()] == [100_000]
    assert [row.ts for row in bounced.collect()] == [205_000]


def test_page_tables_are_merged_while_portions_arrive(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    found = sorted(map(str, table_compact_job(spark, source, portions=3).collect()))
    for name, rows in (("page_log", q.page_logs(spark, source)), ("unique_visit", q.unique_visit_job(spark, source))):
        days = rows.groupBy(F.lit(name).alias("table_name"), ms_to_date(F.col("ts")).alias("dt")).agg(
            F.count("*").alias("n_rows"), F.countDistinct("mid").alias("devices"), F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"))
        assert sorted(map(str, days.collect())) == [row for row in found if f"'{name}'" in row]
