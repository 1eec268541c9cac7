"""The bucketed ordered helpers agree with a plain sort, whatever the bucket size."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from martflow.operators.ordered import with_global_position, with_next_row, with_running_max_before

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.integers(min_value=0, max_value=50),
              st.booleans()),
    min_size=1, max_size=40)

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(rows=rows_strategy, bucket=st.sampled_from([1, 3, 7, 1000]))
def test_next_row_matches_sort(spark, rows, bucket):
    data = [(i, g, ts, flag) for i, (g, ts, flag) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, g string, ts long, flag boolean")
    got = {r.seq: (r.next_ts, r.next_seq, r.next_flag)
           for r in with_next_row(df, ["g"], "ts", "seq", carry=["flag"], bucket_ms=bucket).collect()}
    expected = {}
    for g in {d[1] for d in data}:
        ordered = sorted((d for d in data if d[1] == g), key=lambda d: (d[2], d[0]))
        for cur, nxt in zip(ordered, ordered[1:] + [None]):
            expected[cur[0]] = (None, None, None) if nxt is None else (nxt[2], nxt[0], nxt[3])
    assert got == expected


@SLOW
@given(values=st.lists(st.one_of(st.none(), st.integers(min_value=-5, max_value=99)), min_size=1, max_size=40),
       bucket=st.sampled_from([1, 4, 1000]))
def test_running_max_before_matches_scan(spark, values, bucket):
    data = [(i * 2 + 1, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(data, "seq long, v long")
    got = {r.seq: r.m for r in with_running_max_before(df, "seq", "v", "m", bucket_rows=bucket).collect()}
    best, expected = None, {}
    for seq, v in data:
        expected[seq] = best
        if v is not None:
            best = v if best is None else max(best, v)
    assert got == expected


@SLOW
@given(seqs=st.sets(st.integers(min_value=0, max_value=200), min_size=1, max_size=40),
       bucket=st.sampled_from([1, 5, 1000]))
def test_global_position_matches_sort(spark, seqs, bucket):
    data = [(s, s % 3 == 0) for s in seqs]
    df = spark.createDataFrame(data, "seq long, snap boolean").selectExpr("seq", "if(snap, 0, 1) as phase")
    got = {r.seq: r.pos for r in with_global_position(df, "phase", "seq", "pos", bucket_rows=bucket).collect()}
    ordered = sorted(data, key=lambda d: (0 if d[1] else 1, d[0]))
    assert got == {d[0]: i + 1 for i, d in enumerate(ordered)}
