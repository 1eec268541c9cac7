"""Invariants the jobs promise, checked on the real tables."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from martflow.plans import queries as q


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip("no tables")
    return path


def test_every_line_lands_in_exactly_one_output(spark, source):
    counts = {r.output: r.n_rows for r in q.log_split_job(spark, source).collect()}
    lines = spark.read.parquet(f"{source}/log_lines.parquet").count()
    assert counts["dirty"] + counts["start"] + counts["page"] == lines
    seqs = [r.seq for r in q.dirty_log_lines(spark, source).collect()]
    seqs += [r.seq for r in q.start_logs(spark, source).collect()]
    seqs += [r.seq for r in q.page_logs(spark, source).collect()]
    assert len(seqs) == len(set(seqs)) == lines


def test_visitor_sums_are_ordered(spark, source):
    t = q.visitor_stats_job(spark, source).agg(*[F.sum(c).alias(c) for c in ("uv_ct", "pv_ct", "sv_ct", "uj_ct")]).first()
    assert t.uj_ct <= t.sv_ct <= t.pv_ct
    assert t.uv_ct == q.unique_visit_job(spark, source).count()


def test_routing_covers_every_non_delete_change(spark, source):
    total = sum(r.n_changes for r in q.route_split(spark, source).collect())
    non_delete = q.cdc_normalize(spark, source).where("type IS DISTINCT FROM 'delete'").count()
    assert total == non_delete


def test_retractions_leave_the_final_table(spark, source):
    # Per key, additions minus retractions leave one row for a present id and none for a deleted one;
    # the last addition is the current row.
    net, last_add = Counter(), {}
    for r in sorted(q.cdc_retract_job(spark, source).collect(), key=lambda r: (r.seq, r.is_add)):
        net[r.id] += 1 if r.is_add else -1
        if r.is_add:
            last_add[r.id] = r.tm_name
    assert all(v in (0, 1) for v in net.values())
    present = {k for k, v in net.items() if v == 1}
    current = {r.id: r.tm_name for r in q.dim_trademark_current(spark, source).collect()}
    assert present <= set(current)
    assert all(last_add[k] == current[k] for k in present if last_add[k] is not None)


def test_upsert_replay_changes_nothing(spark, source):
    first = sorted(tuple(r) for r in q.dim_user_current(spark, source).collect())
    doubled = spark.read.parquet(f"{source}/db_changes.parquet")
    folder = os.path.join(str(spark.sparkContext.getCheckpointDir()), f"replay-{os.path.basename(source)}")
    doubled.unionByName(doubled).write.mode("overwrite").parquet(f"{folder}/db_changes.parquet")
    again = sorted(tuple(r) for r in q.dim_user_current(spark, folder).collect())
    assert first == again
