"""Compare a Spark result with reference SQL run by DuckDB over the same raw tables."""

from __future__ import annotations

import datetime as _dt
import decimal
import json
import math

import duckdb

RAW_TABLES = ("log_lines", "db_changes", "rule_changes", "word_dict")


def duck_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _json_value(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, dict):
        return {k: _json_value(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_json_value(x) for x in v]
    return v


def norm(v, as_json=False, places=6):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if as_json:
        return json.dumps(_json_value(json.loads(v, parse_float=decimal.Decimal)), sort_keys=True)
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        return round(float(v), places)
    if isinstance(v, (_dt.date, _dt.datetime)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(norm(x) for x in v.tolist())
    return v


def normalized(rows, json_cols_idx=(), places=6):
    out = [tuple(norm(v, i in json_cols_idx, places) for i, v in enumerate(r)) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def diff(df, sql: str, source_dir: str, json_cols=(), places=6, ignore=()):
    """Differences between a Spark DataFrame and reference SQL, as (only_spark, only_sql, columns)."""
    cols = [c for c in df.columns if c not in ignore]
    spark_rows = [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]
    dcols, drows = duck_rows(sql, source_dir)
    idx = [dcols.index(c) for c in cols]
    drows = [tuple(r[i] for i in idx) for r in drows]
    jidx = {cols.index(c) for c in json_cols if c in cols}
    a = normalized(spark_rows, jidx, places)
    b = normalized(drows, jidx, places)
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())
    only_b = list((cb - ca).elements())
    return only_a, only_b, cols
