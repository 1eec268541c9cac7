"""Which log lines count as clean, with lines and answers written by hand, and rules changed between two calls."""

import duckdb
import pytest

from martflow.operators import logs
from martflow.plans import queries
from martflow.plans.streams import StreamRun
from martflow.sources.topics import read_topic

CLEAN = [
    '{"a":1}', ' {"ts":"5","page":{"during_time":"12"}} ', '{"ts":5,"page":{"during_time":12.9}}', '{"page":"home","ts":5}',
    '{"displays":{"item":"3"},"ts":5}', '{"common":7}', "{}", '{"common":{"mid":"a] ,{ b"}}']
DIRTY = [None, "", "null", "5", "[]", '[{"a":1}]', '{"a":1} trailing', '{"a":1}{"b":2}', '{"a":1},{"b":2}',
         '{"a":1}],[{"b":2}', "{'a':1}", '{"a":', '"text"', "GET / HTTP/1.1", '"{x"', ' "{}"', '{"ts":NaN}',
         '{"common":{"mid":"a"},"page":{"during_time":-Infinity}}']


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [(i, line) for i, line in enumerate(CLEAN + DIRTY)]
    return logs.parse_logs(spark.createDataFrame(rows, "seq long, line string"))


def test_one_json_object_is_clean(parsed):
    found = {row.seq for row in parsed.where("is_clean").collect()}
    assert found == set(range(len(CLEAN)))
    assert logs.dirty_lines(parsed).count() == len(DIRTY)


def test_numbers_may_be_quoted_or_have_fractions(parsed):
    rows = {row.seq: row for row in parsed.collect()}
    assert [(rows[i].ts, rows[i].during_time) for i in (1, 2, 3)] == [(5, 12), (5, 12), (5, None)]
    assert rows[4].ts == 5 and rows[7].mid == "a] ,{ b"


def test_filters_do_not_read_lines_again(parsed):
    def reads(rows):
        return rows._jdf.queryExecution().optimizedPlan().toString().count("from_json(")

    assert reads(parsed.where("is_clean and is_new_raw = '1' and not is_launch")) == reads(parsed)


def test_the_split_repairs_claims_however_they_are_written(spark, tmp_path):
    # Lines made up for the test: one device claims to be new in every spelling that JSON has for it.
    common = ['{"mid":"a","is_new":"1"}', '{"mid":"a", "is_new" : 1}', r'{"mid":"a","is\u005fnew":"1"}',
              r'{"mid":"a","is_new":"\u0031"}', '{"mid":"a","is_new":"0"}', '{"mid":"a"}']
    shown = '[{"item":"7","order":"2"},null]'
    lines = [(i, '{"common":%s,"displays":%s,"ts":%d}' % (text, shown, i)) for i, text in enumerate(common)] + [(99, "null")]
    spark.createDataFrame(lines, "seq long, line string").write.parquet(f"{tmp_path}/log_lines.parquet")
    rows = read_topic(spark, StreamRun(spark, str(tmp_path), f"{tmp_path}/run").split_topic()).collect()
    assert {row.seq: row.is_new for row in rows if row.output == "page"} == {
        0: "1", 1: "0", 2: "0", 3: "0", 4: "0", 5: None}
    assert [(row.seq, row.line) for row in rows if row.output == "dirty"] == [(99, "null")]
    assert sorted((row.seq, row.pos, row.item, row.display_order) for row in rows if row.output == "display" and row.pos == 1) == [
        (i, 1, "7", 2) for i in range(6)]
    assert sum(row.output == "display" and row.pos == 2 and row.item is None for row in rows) == 6


def test_a_changed_rule_is_used_at_once(spark, data_dir, tmp_path):
    for name in ("db_changes", "rule_changes"):
        duckdb.sql(f"COPY (FROM '{data_dir}/sf0.001/{name}.parquet') TO '{tmp_path}/{name}.parquet'")

    def topics():
        return {row.sink_table for row in queries.rule_matched_changes(spark, str(tmp_path)).select("sink_table")
                .distinct().collect()} - {None}

    before = topics()
    # Written from outside Spark, so that no cache hears of it.
    duckdb.sql(f"COPY (SELECT * REPLACE ('new_' || sink_table AS sink_table) FROM '{data_dir}/sf0.001/rule_changes.parquet')"
               f" TO '{tmp_path}/rule_changes.parquet'")
    assert topics() == {f"new_{topic}" for topic in before}
