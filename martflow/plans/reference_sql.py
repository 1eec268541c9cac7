"""Reference SQL (DuckDB dialect) for the warehouse queries, used as an independent test.

Each constant states, over the raw tables registered as views under their own
names (``log_lines``, ``db_changes``, ``rule_changes``, ``word_dict``), what
one query returns.  They are written the straightforward way — windows over
whole devices, plain distinct counts — to check the Spark jobs, which are
written to stay parallel under skew.  Shared steps are CTE fragments.
"""

from __future__ import annotations

# Log lines parsed; clean lines, launches and page views; repaired new flags.
_LOG_CTES = r"""
parsed AS (
  SELECT seq, line, received_at, CASE WHEN json_valid(line) THEN line END AS j FROM log_lines
),
clean AS (
  SELECT seq,
    json_extract_string(j, '$.common.mid') AS mid,
    json_extract_string(j, '$.common.uid') AS uid,
    json_extract_string(j, '$.common.is_new') AS is_new_raw,
    json_extract_string(j, '$.common.vc') AS vc,
    json_extract_string(j, '$.common.ch') AS ch,
    json_extract_string(j, '$.common.ar') AS ar,
    json_extract(j, '$.start') AS start_j,
    json_extract_string(j, '$.start') AS start_s,
    json_extract_string(j, '$.page.page_id') AS page_id,
    json_extract_string(j, '$.page.last_page_id') AS last_page_id,
    json_extract_string(j, '$.page.item') AS item,
    json_extract_string(j, '$.page.item_type') AS item_type,
    TRY_CAST(json_extract(j, '$.page.during_time') AS BIGINT) AS during_time,
    TRY_CAST(json_extract(j, '$.ts') AS BIGINT) AS ts,
    coalesce(json_extract(j, '$.displays'), json_extract(j, '$.display')) AS displays
  FROM parsed WHERE json_type(j) = 'OBJECT'
),
flagged AS (
  SELECT *,
    (start_j IS NOT NULL AND json_type(start_j) <> 'NULL'
      AND NOT (json_type(start_j) = 'VARCHAR' AND start_s = '')) AS is_launch,
    CASE WHEN is_new_raw = '1'
          AND row_number() OVER (PARTITION BY mid, is_new_raw = '1' ORDER BY ts, seq) > 1
         THEN '0' ELSE is_new_raw END AS is_new
  FROM clean
),
pages AS (SELECT * FROM flagged WHERE NOT is_launch),
launches AS (SELECT * FROM flagged WHERE is_launch),
entries AS (SELECT * FROM pages WHERE coalesce(last_page_id, '') = ''),
visits AS (
  SELECT * FROM (
    SELECT *, CAST(make_timestamp(ts * 1000) AS DATE) AS visit_date,
      row_number() OVER (PARTITION BY mid, CAST(make_timestamp(ts * 1000) AS DATE) ORDER BY ts, seq) AS rn
    FROM entries) WHERE rn = 1
),
paged AS (
  SELECT *, lead(ts) OVER w AS next_ts,
    lead(coalesce(last_page_id, '') = '') OVER w AS next_entry
  FROM pages WINDOW w AS (PARTITION BY mid ORDER BY ts, seq)
),
bounces AS (
  SELECT * FROM paged
  WHERE coalesce(last_page_id, '') = ''
    AND (next_ts IS NULL OR next_ts - ts >= 10000 OR next_entry)
),
measures AS (
  SELECT 'page' AS source, seq, vc, ch, ar, is_new, 0 AS uv_ct, 1 AS pv_ct,
    CASE WHEN coalesce(last_page_id, '') = '' THEN 1 ELSE 0 END AS sv_ct, 0 AS uj_ct,
    coalesce(during_time, 0) AS dur_sum, ts FROM pages
  UNION ALL
  SELECT 'visit', seq, vc, ch, ar, is_new, 1, 0, 0, 0, 0, ts FROM visits
  UNION ALL
  SELECT 'bounce', seq, vc, ch, ar, is_new, 0, 0, 0, 1, 0, ts FROM bounces
),
visitor_stats AS (
  SELECT strftime(make_timestamp((ts - ts % 10000) * 1000), '%Y-%m-%d %H:%M:%S') AS stt,
    strftime(make_timestamp((ts - ts % 10000 + 10000) * 1000), '%Y-%m-%d %H:%M:%S') AS edt,
    vc, ch, ar, is_new,
    sum(uv_ct)::BIGINT AS uv_ct, sum(pv_ct)::BIGINT AS pv_ct, sum(sv_ct)::BIGINT AS sv_ct,
    sum(uj_ct)::BIGINT AS uj_ct, sum(dur_sum)::BIGINT AS dur_sum, min(ts) AS ts
  FROM measures GROUP BY ALL
)
"""

_LOG = "WITH " + _LOG_CTES

PAGE_LOGS_SQL = _LOG + """
SELECT seq, mid, uid, is_new, vc, ch, ar, page_id, last_page_id, item, item_type, during_time, ts FROM pages
"""

NEW_FLAG_REPAIR_SQL = _LOG + "SELECT seq, mid, is_new_raw, is_new FROM flagged"

DIRTY_LOG_LINES_SQL = _LOG + """
SELECT seq, line FROM parsed WHERE j IS NULL OR json_type(j) <> 'OBJECT'
"""

START_LOGS_SQL = _LOG + """
SELECT seq, mid, is_new, vc, ch, ar,
  json_extract_string(start_j, '$.entry') AS entry,
  TRY_CAST(json_extract(start_j, '$.loading_time') AS BIGINT) AS loading_time,
  TRY_CAST(json_extract(start_j, '$.open_ad_id') AS BIGINT) AS open_ad_id, ts
FROM launches
"""

DISPLAY_IMPRESSIONS_SQL = _LOG + """
SELECT seq, CAST(u.pos AS INTEGER) AS pos, mid, page_id, ts,
  json_extract_string(u.d, '$.display_type') AS display_type,
  json_extract_string(u.d, '$.item') AS item,
  json_extract_string(u.d, '$.item_type') AS item_type,
  TRY_CAST(json_extract(u.d, '$.order') AS BIGINT) AS display_order,
  TRY_CAST(json_extract(u.d, '$.pos_id') AS BIGINT) AS pos_id
FROM pages, LATERAL (
  SELECT unnest(range(1, CAST(json_array_length(displays) AS BIGINT) + 1)) AS pos,
         unnest(CAST(displays AS JSON[])) AS d) u
WHERE json_type(displays) = 'ARRAY'
"""

SESSION_ENTRIES_SQL = _LOG + "SELECT seq, mid, page_id, ts FROM entries"

SEARCH_PHRASES_SQL = _LOG + """
SELECT seq, item AS full_word, ts FROM pages WHERE last_page_id = 'search' AND item IS NOT NULL
"""

LOG_SPLIT_JOB_SQL = _LOG + """
SELECT 'dirty' AS output, count(*)::BIGINT AS n_rows FROM parsed WHERE j IS NULL OR json_type(j) <> 'OBJECT'
UNION ALL SELECT 'start', count(*) FROM launches
UNION ALL SELECT 'page', count(*) FROM pages
UNION ALL SELECT 'display', coalesce(sum(CASE WHEN json_type(displays) = 'ARRAY'
                                              THEN json_array_length(displays) ELSE 0 END), 0)::BIGINT
FROM pages
"""

RAW_LOG_LANDING_SQL = """
SELECT CAST(timezone('UTC', received_at) AS DATE) AS dt, seq, line FROM log_lines WHERE line IS NOT NULL
"""

UNIQUE_VISIT_JOB_SQL = _LOG + "SELECT seq, mid, visit_date, ts FROM visits"

USER_JUMP_JOB_SQL = _LOG + "SELECT seq, mid, ts FROM bounces"

VISITOR_MEASURES_SQL = _LOG + """
SELECT source, seq, vc, ch, ar, is_new, uv_ct::BIGINT AS uv_ct, pv_ct::BIGINT AS pv_ct,
  sv_ct::BIGINT AS sv_ct, uj_ct::BIGINT AS uj_ct, dur_sum::BIGINT AS dur_sum, ts FROM measures
"""

VISITOR_STATS_JOB_SQL = _LOG + "SELECT * FROM visitor_stats"

DEVICE_DAILY_ACTIVITY_SQL = _LOG + """
SELECT p.mid, p.dt, p.pv_ct, coalesce(b.uj_ct, 0)::BIGINT AS uj_ct, p.sv_ct, p.dur_sum FROM (
  SELECT mid, CAST(make_timestamp(ts * 1000) AS DATE) AS dt, count(*)::BIGINT AS pv_ct,
    sum(CASE WHEN coalesce(last_page_id, '') = '' THEN 1 ELSE 0 END)::BIGINT AS sv_ct,
    sum(coalesce(during_time, 0))::BIGINT AS dur_sum
  FROM pages GROUP BY ALL) p
LEFT JOIN (
  SELECT mid, CAST(make_timestamp(ts * 1000) AS DATE) AS dt, count(*) AS uj_ct FROM bounces GROUP BY ALL) b
ON p.mid IS NOT DISTINCT FROM b.mid AND p.dt = b.dt
"""

LATE_PAGE_VIEWS_SQL = _LOG + """
SELECT seq, mid, ts, wm AS watermark_ms FROM (
  SELECT seq, mid, ts,
    max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000 AS wm
  FROM pages)
WHERE ts - ts % 10000 + 10000 <= wm
"""

PAGE_FLOW_DAY_SQL = _LOG + """
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS dt, coalesce(last_page_id, '') AS from_page, page_id AS to_page,
  count(*)::BIGINT AS views
FROM pages GROUP BY ALL
"""

SESSION_PAGES_DAY_SQL = _LOG + """
, numbered AS (
  SELECT *, sum(CASE WHEN coalesce(last_page_id, '') = '' THEN 1 ELSE 0 END)
              OVER (PARTITION BY mid ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM pages),
sessions AS (
  SELECT mid, session_no, arg_min(ch, (ts, seq)) AS ch, min(ts) AS start_ts, count(*) AS pages,
    sum(coalesce(during_time, 0)) AS dur_ms
  FROM numbered WHERE session_no > 0 GROUP BY ALL)
SELECT CAST(make_timestamp(start_ts * 1000) AS DATE) AS dt, ch, count(*)::BIGINT AS sessions,
  sum(pages)::BIGINT AS pages, CAST(round(CAST(sum(pages) AS DECIMAL(38,10)) / count(*), 2) AS DECIMAL(20,2))
    AS pages_per_session, sum(dur_ms)::BIGINT AS dur_ms
FROM sessions GROUP BY ALL
"""

_DAY = "CAST(substr(stt, 1, 10) AS DATE)"

VISITORS_BY_NEW_FLAG_DAY_SQL = _LOG + f"""
SELECT {_DAY} AS dt, is_new, sum(uv_ct)::BIGINT AS uv_ct, sum(pv_ct)::BIGINT AS pv_ct,
  sum(sv_ct)::BIGINT AS sv_ct, sum(uj_ct)::BIGINT AS uj_ct, sum(dur_sum)::BIGINT AS dur_sum
FROM visitor_stats GROUP BY ALL
"""

HOURLY_VISITORS_DAY_SQL = _LOG + f"""
, days AS (SELECT DISTINCT {_DAY} AS dt FROM visitor_stats),
hours AS (SELECT dt, lpad(CAST(h AS VARCHAR), 2, '0') AS hr FROM days, range(24) t(h)),
agg AS (
  SELECT {_DAY} AS dt, substr(stt, 12, 2) AS hr, sum(uv_ct) AS uv_ct, sum(pv_ct) AS pv_ct,
    sum(uj_ct) AS uj_ct, sum(CASE WHEN is_new = '1' THEN uv_ct ELSE 0 END) AS new_uv
  FROM visitor_stats GROUP BY ALL)
SELECT h.dt, h.hr, coalesce(a.uv_ct, 0)::BIGINT AS uv_ct, coalesce(a.pv_ct, 0)::BIGINT AS pv_ct,
  coalesce(a.uj_ct, 0)::BIGINT AS uj_ct, coalesce(a.new_uv, 0)::BIGINT AS new_uv
FROM hours h LEFT JOIN agg a USING (dt, hr)
"""

DAILY_PV_SQL = _LOG + f"""
SELECT {_DAY} AS dt, sum(pv_ct)::BIGINT AS pv_ct, count(*)::BIGINT AS row_ct FROM visitor_stats GROUP BY ALL
"""

DAILY_UV_SQL = _LOG + f"""
SELECT {_DAY} AS dt, sum(uv_ct)::BIGINT AS uv_ct, count(*)::BIGINT AS row_ct FROM visitor_stats GROUP BY ALL
"""

# Half-up rounding on exact decimals; 0 when there were no visitors or sessions.
_RATIOS = """
  CASE WHEN uv = 0 OR sv = 0 THEN 0 ELSE round(CAST(uj AS DECIMAL(38,10)) * 100 / sv, 2) END AS bounce_rate,
  CASE WHEN uv = 0 OR sv = 0 THEN 0
       ELSE round(round(CAST(dur AS DECIMAL(38,10)) / sv, 0) / 1000, 1) END AS avg_session_s,
  CASE WHEN uv = 0 OR sv = 0 THEN 0 ELSE round(CAST(pv AS DECIMAL(38,10)) / sv, 2) END AS pages_per_session
"""

VISITOR_RATIOS_DAY_SQL = _LOG + f"""
SELECT dt, is_new, CAST(bounce_rate AS DECIMAL(20,2)) AS bounce_rate,
  CAST(avg_session_s AS DECIMAL(20,1)) AS avg_session_s,
  CAST(pages_per_session AS DECIMAL(20,2)) AS pages_per_session
FROM (SELECT dt, is_new, {_RATIOS} FROM (
  SELECT {_DAY} AS dt, is_new, sum(uv_ct) AS uv, sum(pv_ct) AS pv, sum(sv_ct) AS sv, sum(uj_ct) AS uj,
    sum(dur_sum) AS dur FROM visitor_stats GROUP BY ALL))
"""

NEW_VS_RETURNING_DAY_SQL = _LOG + f"""
, days AS (SELECT DISTINCT {_DAY} AS dt FROM visitor_stats),
sides AS (SELECT dt, side FROM days, (VALUES ('new'), ('old')) s(side)),
totals AS (
  SELECT {_DAY} AS dt, CASE WHEN is_new = '1' THEN 'new' ELSE 'old' END AS side,
    sum(uv_ct) AS uv, sum(pv_ct) AS pv, sum(sv_ct) AS sv, sum(uj_ct) AS uj, sum(dur_sum) AS dur
  FROM visitor_stats GROUP BY ALL),
filled AS (
  SELECT s.dt, s.side, coalesce(uv, 0) AS uv, coalesce(pv, 0) AS pv, coalesce(sv, 0) AS sv,
    coalesce(uj, 0) AS uj, coalesce(dur, 0) AS dur
  FROM sides s LEFT JOIN totals t USING (dt, side)),
metrics AS (SELECT dt, side, uv, pv, {_RATIOS} FROM filled),
long AS (
  SELECT dt, side, 'uv' AS metric, CAST(uv AS DECIMAL(20,2)) AS v FROM metrics
  UNION ALL SELECT dt, side, 'pv', CAST(pv AS DECIMAL(20,2)) FROM metrics
  UNION ALL SELECT dt, side, 'bounce_rate', CAST(bounce_rate AS DECIMAL(20,2)) FROM metrics
  UNION ALL SELECT dt, side, 'avg_session_s', CAST(avg_session_s AS DECIMAL(20,2)) FROM metrics
  UNION ALL SELECT dt, side, 'pages_per_session', CAST(pages_per_session AS DECIMAL(20,2)) FROM metrics)
SELECT dt, metric, max(CASE WHEN side = 'new' THEN v END) AS new_value,
  max(CASE WHEN side = 'old' THEN v END) AS old_value
FROM long GROUP BY ALL
"""

CHANNEL_BOUNCE_DAY_SQL = _LOG + f"""
SELECT dt, ch, sv AS sv_ct, uj AS uj_ct,
  CAST(CASE WHEN sv = 0 THEN 0 ELSE round(CAST(uj AS DECIMAL(38,10)) * 100 / sv, 2) END AS DECIMAL(10,2))
    AS bounce_rate
FROM (SELECT {_DAY} AS dt, ch, sum(sv_ct)::BIGINT AS sv, sum(uj_ct)::BIGINT AS uj FROM visitor_stats GROUP BY ALL)
"""

# Change records, once per distinct seq, as the change envelope.
_CDC_CTES = r"""
changes AS (
  SELECT seq, split_part(topic, '.', 2) AS database, split_part(topic, '.', 3) AS table_name,
    CASE op WHEN 'c' THEN 'insert' WHEN 'r' THEN 'insert' WHEN 'u' THEN 'update'
            WHEN 'd' THEN 'delete' END AS type,
    coalesce(before, '{}') AS before, coalesce(after, '{}') AS after, op, ts_ms
  FROM (SELECT DISTINCT * FROM db_changes)
),
rules AS (
  SELECT source_table, operate_type, sink_type, sink_table, sink_columns,
    coalesce(sink_pk, 'id') AS sink_pk, coalesce(sink_extend, '') AS sink_extend, seq
  FROM (SELECT *, row_number() OVER (PARTITION BY source_table, operate_type ORDER BY seq DESC) AS rn
        FROM rule_changes) WHERE rn = 1 AND op <> 'd'
),
matched AS (
  SELECT c.*, r.sink_type, r.sink_table, r.sink_columns
  FROM changes c LEFT JOIN rules r ON c.table_name = r.source_table AND c.type = r.operate_type
  WHERE c.type IS DISTINCT FROM 'delete'
)
"""

_CDC = "WITH " + _CDC_CTES

CDC_NORMALIZE_SQL = _CDC + "SELECT seq, database, table_name, type, before, after FROM changes"

CDC_AFTER_IMAGES_SQL = _CDC + "SELECT seq, table_name, after AS after_json FROM changes"

CDC_INGEST_JOB_SQL = _CDC + """
SELECT seq, table_name, type, before, after FROM changes WHERE database = 'shop_db' ORDER BY seq
"""

CDC_SNAPSHOT_CHANGES_JOB_SQL = _CDC + """
SELECT row_number() OVER (ORDER BY CASE WHEN op = 'r' THEN 0 ELSE 1 END, seq)::BIGINT AS position,
  seq, type, before, after
FROM changes WHERE table_name = 'base_trademark'
"""

CDC_RETRACT_JOB_SQL = _CDC + """
SELECT seq, is_add, TRY_CAST(json_extract_string(img, '$.id') AS BIGINT) AS id,
  json_extract_string(img, '$.tm_name') AS tm_name, json_extract_string(img, '$.logo_url') AS logo_url
FROM (
  SELECT seq, false AS is_add, before AS img FROM changes
  WHERE table_name = 'base_trademark' AND type IN ('delete', 'update')
  UNION ALL
  SELECT seq, true, after FROM changes WHERE table_name = 'base_trademark' AND type IN ('insert', 'update'))
"""

DUPLICATE_CHANGE_RECORDS_SQL = """
SELECT table_name, count(*) FILTER (WHERE n > 1)::BIGINT AS dup_seqs, sum(n - 1)::BIGINT AS extra_rows
FROM (SELECT split_part(topic, '.', 3) AS table_name, seq, count(*) AS n FROM db_changes GROUP BY ALL)
GROUP BY ALL HAVING count(*) FILTER (WHERE n > 1) > 0
"""

ORDER_STATUS_LATEST_SQL = _CDC + """
SELECT order_id, order_status, operate_time, total_amount, changes FROM (
  SELECT coalesce(TRY_CAST(json_extract_string(after, '$.id') AS BIGINT),
                  TRY_CAST(json_extract_string(before, '$.id') AS BIGINT)) AS order_id,
    type, json_extract_string(after, '$.order_status') AS order_status,
    json_extract_string(after, '$.operate_time') AS operate_time,
    TRY_CAST(json_extract_string(after, '$.total_amount') AS DECIMAL(16,2)) AS total_amount,
    count(*) OVER (PARTITION BY order_id) AS changes,
    row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) AS rn
  FROM changes WHERE table_name = 'order_info')
WHERE rn = 1 AND type <> 'delete'
"""

CURRENT_RULES_SQL = _CDC + "SELECT * FROM rules"

RULE_MATCHED_CHANGES_SQL = _CDC + "SELECT seq, table_name, type, sink_type, sink_table FROM matched"

RULE_PROJECTION_SQL = _CDC + """
SELECT seq, sink_table,
  list_sort(list_filter(json_keys(after), lambda k: list_contains(string_split(sink_columns, ','), k)))
    AS kept_columns,
  CAST(len(json_keys(after))
       - len(list_filter(json_keys(after), lambda k: list_contains(string_split(sink_columns, ','), k))) AS INTEGER)
    AS n_dropped
FROM matched WHERE sink_table IS NOT NULL
"""

ROUTE_SPLIT_SQL = _CDC + """
SELECT CASE sink_type WHEN 'kafka' THEN 'fact' WHEN 'hbase' THEN 'dim' ELSE 'unrouted' END AS kind,
  table_name, count(*)::BIGINT AS n_changes
FROM matched GROUP BY ALL
"""

DB_ROUTE_JOB_SQL = _CDC + """
SELECT seq, table_name, sink_type, sink_table,
  coalesce((SELECT json_group_object(k, json_extract(after, '$."' || k || '"'))
            FROM unnest(list_filter(json_keys(after),
                                    lambda k: list_contains(string_split(sink_columns, ','), k))) t(k)),
           '{}') AS payload
FROM matched WHERE sink_type IN ('kafka', 'hbase')
"""

DIM_TABLE_DDL_SQL = _CDC + """
SELECT sink_table AS table_name, string_split(sink_columns, ',') AS columns, sink_pk AS pk, sink_extend AS extend
FROM (SELECT *, row_number() OVER (PARTITION BY sink_table ORDER BY seq) AS rn FROM rules WHERE sink_type = 'hbase')
WHERE rn = 1
"""


def _dimension_sql(table: str, columns: list[tuple[str, str]]) -> str:
    """Per id and column, the value of the latest image where it is not null."""
    picks = ",\n  ".join(
        f"arg_max({name}, CASE WHEN {name} IS NOT NULL THEN seq END) AS {name}" for name, _ in columns)
    fields = ",\n    ".join(
        f"TRY_CAST(json_extract_string(after, '$.{name}') AS {kind}) AS {name}" for name, kind in columns)
    return f"""
SELECT id,
  {picks}
FROM (
  SELECT seq, TRY_CAST(json_extract_string(after, '$.id') AS BIGINT) AS id,
    {fields}
  FROM db_changes WHERE split_part(topic, '.', 3) = '{table}' AND op IN ('r', 'c', 'u'))
WHERE id IS NOT NULL GROUP BY id
"""


_USER_COLUMNS = [("login_name", "VARCHAR"), ("nick_name", "VARCHAR"), ("name", "VARCHAR"),
                 ("user_level", "VARCHAR"), ("birthday", "VARCHAR"), ("gender", "VARCHAR"),
                 ("create_time", "VARCHAR"), ("operate_time", "VARCHAR")]
_SKU_COLUMNS = [("spu_id", "BIGINT"), ("price", "DECIMAL(16,2)"), ("sku_name", "VARCHAR"), ("tm_id", "BIGINT"),
                ("category3_id", "BIGINT")]
_SPU_COLUMNS = [("spu_name", "VARCHAR"), ("category3_id", "BIGINT"), ("tm_id", "BIGINT")]
_PROVINCE_COLUMNS = [("name", "VARCHAR"), ("area_code", "VARCHAR"), ("iso_code", "VARCHAR"),
                     ("iso_3166_2", "VARCHAR")]

DIM_USER_CURRENT_SQL = _dimension_sql("user_info", _USER_COLUMNS)
DIM_SKU_CURRENT_SQL = _dimension_sql("sku_info", _SKU_COLUMNS)
DIM_SPU_CURRENT_SQL = _dimension_sql("spu_info", _SPU_COLUMNS)
DIM_TRADEMARK_CURRENT_SQL = _dimension_sql("base_trademark", [("tm_name", "VARCHAR")])
DIM_CATEGORY3_CURRENT_SQL = _dimension_sql("base_category3", [("name", "VARCHAR")])
DIM_PROVINCE_CURRENT_SQL = _dimension_sql("base_province", _PROVINCE_COLUMNS)
DIM_SCAN_CAMEL_CASE_SQL = f"""
SELECT id, login_name AS loginName, nick_name AS nickName, name, user_level AS userLevel, birthday, gender,
  create_time AS createTime, operate_time AS operateTime
FROM ({DIM_USER_CURRENT_SQL})
"""


def _facts(table: str, columns: list[tuple[str, str]]) -> str:
    fields = ",\n    ".join(
        f"TRY_CAST(json_extract_string(after, '$.{name}') AS {kind}) AS {name}" for name, kind in columns)
    return f"""
  SELECT seq, ts_ms,
    {fields}
  FROM (SELECT DISTINCT * FROM db_changes
        WHERE split_part(topic, '.', 3) = '{table}' AND op IN ('c', 'r'))"""


_MONEY = "DECIMAL(16,2)"
_ORDER_FIELDS = [("id", "BIGINT"), ("user_id", "BIGINT"), ("province_id", "BIGINT"), ("order_status", "VARCHAR"),
                 ("total_amount", _MONEY), ("activity_reduce_amount", _MONEY), ("coupon_reduce_amount", _MONEY),
                 ("original_total_amount", _MONEY), ("feight_fee", _MONEY), ("create_time", "VARCHAR"),
                 ("operate_time", "VARCHAR"), ("expire_time", "VARCHAR")]
_LINE_FIELDS = [("id", "BIGINT"), ("order_id", "BIGINT"), ("sku_id", "BIGINT"), ("sku_name", "VARCHAR"),
                ("order_price", _MONEY), ("sku_num", "BIGINT"), ("split_total_amount", _MONEY),
                ("split_activity_amount", _MONEY), ("split_coupon_amount", _MONEY), ("create_time", "VARCHAR")]
_PAYMENT_FIELDS = [("id", "BIGINT"), ("order_id", "BIGINT"), ("user_id", "BIGINT"), ("payment_type", "VARCHAR"),
                   ("subject", "VARCHAR"), ("total_amount", _MONEY), ("create_time", "VARCHAR"),
                   ("callback_time", "VARCHAR")]

# Order and line fact rows with epoch-ms times, and the five-second join.
_ORDER_CTES = f"""
orders AS (
  SELECT *, epoch_ms(try_strptime(create_time, '%Y-%m-%d %H:%M:%S')) AS create_ts
  FROM ({_facts('order_info', _ORDER_FIELDS)})
),
lines AS (
  SELECT *, epoch_ms(try_strptime(create_time, '%Y-%m-%d %H:%M:%S')) AS create_ts
  FROM ({_facts('order_detail', _LINE_FIELDS)})
),
payments AS (
  SELECT *, coalesce(epoch_ms(try_strptime(create_time, '%Y-%m-%d %H:%M:%S')), ts_ms) AS pay_ts,
    try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NULL AS used_fallback
  FROM ({_facts('payment_info', _PAYMENT_FIELDS)})
),
pairs AS (
  SELECT l.id AS detail_id, l.order_id, l.sku_id, l.create_time AS line_create_time,
    o.create_time AS order_create_time
  FROM lines l JOIN orders o ON l.order_id = o.id
   AND l.create_ts BETWEEN o.create_ts - 5000 AND o.create_ts + 5000
)
"""

ORDER_ROWS_SQL = "WITH " + _ORDER_CTES + """
SELECT id, user_id, province_id, order_status, total_amount, create_time,
  strftime(make_timestamp(create_ts * 1000), '%Y-%m-%d') AS create_date,
  strftime(make_timestamp(create_ts * 1000), '%H') AS create_hour, create_ts
FROM orders
"""

ORDER_LINE_INTERVAL_JOIN_SQL = "WITH " + _ORDER_CTES + "SELECT * FROM pairs"

ORDER_LINE_JOIN_EXCLUSIVE_SQL = "WITH " + _ORDER_CTES + """
SELECT l.id AS detail_id, l.order_id, l.sku_id, l.create_time AS line_create_time,
  o.create_time AS order_create_time
FROM lines l JOIN orders o ON l.order_id = o.id
 AND l.create_ts > o.create_ts - 5000 AND l.create_ts < o.create_ts + 5000
"""

UNMATCHED_ORDER_LINES_SQL = "WITH " + _ORDER_CTES + """
SELECT l.id AS detail_id, l.order_id,
  CASE WHEN l.order_id IN (SELECT id FROM orders WHERE id IS NOT NULL) THEN 'out_of_range' ELSE 'no_order' END
    AS reason
FROM lines l WHERE NOT EXISTS (
  SELECT 1 FROM orders o WHERE o.id = l.order_id
   AND l.create_ts BETWEEN o.create_ts - 5000 AND o.create_ts + 5000)
"""

PAYMENT_EVENT_TIME_SQL = "WITH " + _ORDER_CTES + """
SELECT id AS payment_id, order_id, pay_ts AS event_ms, used_fallback FROM payments
"""


ORDER_STATUS_DAY_SQL = f"""
SELECT CAST(try_strptime(operate_time, '%Y-%m-%d %H:%M:%S') AS DATE) AS dt, order_status,
  count(*)::BIGINT AS changes, count(DISTINCT order_id)::BIGINT AS orders
FROM ({_facts('order_status_log', [('order_id', 'BIGINT'), ('order_status', 'VARCHAR'), ('operate_time', 'VARCHAR')])})
WHERE try_strptime(operate_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
GROUP BY ALL
"""

COUPON_USE_DAY_SQL = f"""
SELECT CAST(try_strptime(get_time, '%Y-%m-%d %H:%M:%S') AS DATE) AS dt, coupon_status,
  count(*)::BIGINT AS uses, count(DISTINCT user_id)::BIGINT AS users, count(DISTINCT order_id)::BIGINT AS orders
FROM ({_facts('coupon_use', [('user_id', 'BIGINT'), ('order_id', 'BIGINT'), ('coupon_status', 'VARCHAR'),
                             ('get_time', 'VARCHAR')])})
WHERE try_strptime(get_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
GROUP BY ALL
"""

# Order-wide and payment-wide rows with their dimension lookups.
_AS_OF_MS = 1775779200000  # 2026-04-10 00:00:00 UTC
_WIDE_CTES = _ORDER_CTES + f""",
dim_user AS ({DIM_USER_CURRENT_SQL}),
dim_province AS ({DIM_PROVINCE_CURRENT_SQL}),
dim_sku AS ({DIM_SKU_CURRENT_SQL}),
dim_spu AS ({DIM_SPU_CURRENT_SQL}),
dim_tm AS ({DIM_TRADEMARK_CURRENT_SQL}),
dim_cat AS ({DIM_CATEGORY3_CURRENT_SQL}),
wide AS (
  SELECT l.id AS detail_id, l.order_id, l.sku_id, l.order_price, l.sku_num,
    coalesce(s.sku_name, l.sku_name) AS sku_name, o.province_id, o.order_status, o.user_id, o.total_amount,
    o.activity_reduce_amount, o.coupon_reduce_amount, o.original_total_amount, o.feight_fee,
    CAST(NULL AS DECIMAL(16,2)) AS split_feight_fee, l.split_activity_amount, l.split_coupon_amount,
    l.split_total_amount, o.expire_time, o.create_time, o.operate_time,
    strftime(make_timestamp(o.create_ts * 1000), '%Y-%m-%d') AS create_date,
    strftime(make_timestamp(o.create_ts * 1000), '%H') AS create_hour,
    p.name AS province_name, p.area_code AS province_area_code, p.iso_code AS province_iso_code,
    p.iso_3166_2 AS province_3166_2_code,
    CAST(floor(({_AS_OF_MS} - epoch_ms(try_strptime(u.birthday, '%Y-%m-%d'))) / 31536000000) AS INTEGER)
      AS user_age,
    u.gender AS user_gender, s.spu_id, s.tm_id, s.category3_id, sp.spu_name, t.tm_name,
    c.name AS category3_name, o.create_ts
  FROM lines l JOIN orders o ON l.order_id = o.id
   AND l.create_ts BETWEEN o.create_ts - 5000 AND o.create_ts + 5000
  LEFT JOIN dim_user u ON u.id = o.user_id
  LEFT JOIN dim_province p ON p.id = o.province_id
  LEFT JOIN dim_sku s ON s.id = l.sku_id
  LEFT JOIN dim_spu sp ON sp.id = s.spu_id
  LEFT JOIN dim_tm t ON t.id = s.tm_id
  LEFT JOIN dim_cat c ON c.id = s.category3_id
),
pw AS (
  SELECT p.id AS payment_id, p.subject, p.payment_type, p.create_time AS payment_create_time, p.callback_time,
    w.create_time AS order_create_time, w.detail_id, w.order_id, w.sku_id, w.order_price, w.sku_num,
    w.sku_name, w.province_id, w.order_status, p.user_id, p.total_amount, w.activity_reduce_amount,
    w.coupon_reduce_amount, w.original_total_amount, w.feight_fee, w.split_feight_fee,
    w.split_activity_amount, w.split_coupon_amount, w.split_total_amount, w.province_name,
    w.province_area_code, w.province_iso_code, w.province_3166_2_code, w.user_age, w.user_gender,
    w.spu_id, w.tm_id, w.category3_id, w.spu_name, w.tm_name, w.category3_name, p.pay_ts
  FROM payments p JOIN wide w ON w.order_id = p.order_id
   AND w.create_ts BETWEEN p.pay_ts - 900000 AND p.pay_ts + 5000
)
"""

_WIDE = "WITH " + _WIDE_CTES

ORDER_WIDE_JOB_SQL = _WIDE + "SELECT * EXCLUDE (create_ts) FROM wide"

PAYMENT_WIDE_JOB_SQL = _WIDE + "SELECT * EXCLUDE (pay_ts) FROM pw"

UNMATCHED_PAYMENTS_SQL = _WIDE + """
SELECT p.id AS payment_id, p.order_id,
  CASE WHEN p.order_id IN (SELECT order_id FROM wide WHERE order_id IS NOT NULL)
       THEN 'out_of_range' ELSE 'no_order' END AS reason
FROM payments p WHERE NOT EXISTS (
  SELECT 1 FROM wide w WHERE w.order_id = p.order_id
   AND w.create_ts BETWEEN p.pay_ts - 900000 AND p.pay_ts + 5000)
"""

USER_AGE_AT_ORDER_SQL = _WIDE + f"""
SELECT o.id AS order_id, o.user_id, u.birthday,
  CAST(floor(({_AS_OF_MS} - epoch_ms(try_strptime(u.birthday, '%Y-%m-%d'))) / 31536000000) AS INTEGER) AS user_age
FROM orders o LEFT JOIN dim_user u ON u.id = o.user_id
"""

PAYMENT_LATENCY_DAY_SQL = _WIDE + """
SELECT CAST(make_timestamp(o.create_ts * 1000) AS DATE) AS dt, count(DISTINCT p.order_id)::BIGINT AS paid_orders,
  avg((p.pay_ts - o.create_ts) / 1000.0) AS avg_latency_s,
  CAST(trunc(max((p.pay_ts - o.create_ts) / 1000.0)) AS BIGINT) AS max_latency_s
FROM payments p JOIN orders o ON o.id = p.order_id WHERE o.create_ts IS NOT NULL
GROUP BY ALL
"""

_WSTT = "strftime(make_timestamp(({t} - {t} % 10000) * 1000), '%Y-%m-%d %H:%M:%S')"
_WEDT = "strftime(make_timestamp(({t} - {t} % 10000 + 10000) * 1000), '%Y-%m-%d %H:%M:%S')"

PROVINCE_STATS_JOB_SQL = _WIDE + f"""
, province_stats AS (
  SELECT {_WSTT.format(t='create_ts')} AS stt, {_WEDT.format(t='create_ts')} AS edt,
    province_id, province_name, province_area_code, province_iso_code, province_3166_2_code,
    CAST(sum(split_total_amount) AS DECIMAL(16,2)) AS order_amount, count(DISTINCT order_id)::BIGINT AS order_count
  FROM wide WHERE create_ts IS NOT NULL GROUP BY ALL)
SELECT * FROM province_stats
"""

PROVINCE_SALES_DAY_SQL = PROVINCE_STATS_JOB_SQL.replace("SELECT * FROM province_stats", """
SELECT CAST(substr(stt, 1, 10) AS DATE) AS dt, province_id, province_name,
  CAST(sum(order_amount) AS DECIMAL(16,2)) AS order_amount, sum(order_count)::BIGINT AS order_count
FROM province_stats GROUP BY ALL
""")

PROVINCE_PAYMENT_DAY_SQL = _WIDE + """
SELECT dt, province_id, count(DISTINCT order_id)::BIGINT AS paid_orders,
  CAST(sum(total_amount) AS DECIMAL(16,2)) AS paid_amount
FROM (SELECT DISTINCT CAST(make_timestamp(pay_ts * 1000) AS DATE) AS dt, province_id, payment_id, order_id,
        total_amount FROM pw)
GROUP BY ALL
"""

# Product measures from the log and the facts, and the product statistics.
_PRODUCT_CTES = _LOG_CTES + "," + _WIDE_CTES + f""",
impressions AS (
  SELECT seq, CAST(u.pos AS INTEGER) AS pos, ts, json_extract_string(u.d, '$.item') AS item,
    json_extract_string(u.d, '$.item_type') AS item_type
  FROM pages, LATERAL (
    SELECT unnest(range(1, CAST(json_array_length(displays) AS BIGINT) + 1)) AS pos,
           unnest(CAST(displays AS JSON[])) AS d) u
  WHERE json_type(displays) = 'ARRAY'
),
page_measures AS (
  SELECT * FROM (
    SELECT 'click' AS kind, seq, 0 AS pos, TRY_CAST(item AS BIGINT) AS sku_id, ts FROM pages
    WHERE page_id = 'good_detail' AND item_type = 'sku_id'
    UNION ALL
    SELECT 'display', seq, pos, TRY_CAST(item AS BIGINT), ts FROM impressions WHERE item_type = 'sku_id')
  WHERE sku_id IS NOT NULL
),
fact_measures AS (
  SELECT 'favour' AS source, sku_id, NULL::BIGINT AS order_id,
    epoch_ms(try_strptime(create_time, '%Y-%m-%d %H:%M:%S')) AS event_ms,
    1 AS favor_ct, 0 AS cart_ct, 0 AS order_sku_num, 0::DECIMAL(16,2) AS order_amount,
    0::DECIMAL(16,2) AS payment_amount, 0::DECIMAL(16,2) AS refund_amount, 0 AS comment_ct, 0 AS good_comment_ct
  FROM ({_facts('favor_info', [('sku_id', 'BIGINT'), ('create_time', 'VARCHAR')])})
  UNION ALL
  SELECT 'cart', sku_id, NULL, epoch_ms(try_strptime(create_time, '%Y-%m-%d %H:%M:%S')), 0, 1, 0, 0, 0, 0, 0, 0
  FROM ({_facts('cart_info', [('sku_id', 'BIGINT'), ('create_time', 'VARCHAR')])})
  UNION ALL
  SELECT 'order', sku_id, order_id, create_ts, 0, 0, coalesce(sku_num, 0), coalesce(order_price, 0), 0, 0, 0, 0
  FROM wide
  UNION ALL
  SELECT 'payment', sku_id, order_id, pay_ts, 0, 0, 0, 0, coalesce(order_price, 0), 0, 0, 0 FROM pw
  UNION ALL
  SELECT 'refund', sku_id, order_id, epoch_ms(try_strptime(create_time, '%Y-%m-%d %H:%M:%S')), 0, 0, 0, 0, 0,
    coalesce(refund_amount, 0), 0, 0
  FROM ({_facts('order_refund_info', [('sku_id', 'BIGINT'), ('order_id', 'BIGINT'),
                                      ('refund_amount', 'DECIMAL(16,2)'), ('create_time', 'VARCHAR')])})
  UNION ALL
  SELECT 'comment', sku_id, NULL, epoch_ms(try_strptime(create_time, '%Y-%m-%d %H:%M:%S')), 0, 0, 0, 0, 0, 0, 1,
    CASE WHEN appraise = '1201' THEN 1 ELSE 0 END
  FROM ({_facts('comment_info', [('sku_id', 'BIGINT'), ('appraise', 'VARCHAR'), ('create_time', 'VARCHAR')])})
),
all_measures AS (
  SELECT sku_id, ts, CASE WHEN kind = 'display' THEN 1 ELSE 0 END AS display_ct,
    CASE WHEN kind = 'click' THEN 1 ELSE 0 END AS click_ct, 0 AS favor_ct, 0 AS cart_ct, 0 AS order_sku_num,
    0::DECIMAL(16,2) AS order_amount, 0::DECIMAL(16,2) AS payment_amount, 0::DECIMAL(16,2) AS refund_amount,
    0 AS comment_ct, 0 AS good_comment_ct, NULL::BIGINT AS ordered_id, NULL::BIGINT AS paid_id,
    NULL::BIGINT AS refunded_id
  FROM page_measures
  UNION ALL
  SELECT sku_id, event_ms, 0, 0, favor_ct, cart_ct, order_sku_num, order_amount, payment_amount, refund_amount,
    comment_ct, good_comment_ct, CASE WHEN source = 'order' THEN order_id END,
    CASE WHEN source = 'payment' THEN order_id END, CASE WHEN source = 'refund' THEN order_id END
  FROM fact_measures
),
product_agg AS (
  SELECT {_WSTT.format(t='ts')} AS stt, {_WEDT.format(t='ts')} AS edt, sku_id,
    sum(display_ct)::BIGINT AS display_ct, sum(click_ct)::BIGINT AS click_ct, sum(favor_ct)::BIGINT AS favor_ct,
    sum(cart_ct)::BIGINT AS cart_ct, sum(order_sku_num)::BIGINT AS order_sku_num,
    CAST(sum(order_amount) AS DECIMAL(16,2)) AS order_amount, count(DISTINCT ordered_id)::BIGINT AS order_ct,
    CAST(sum(payment_amount) AS DECIMAL(16,2)) AS payment_amount, count(DISTINCT paid_id)::BIGINT AS paid_order_ct,
    count(DISTINCT refunded_id)::BIGINT AS refund_order_ct,
    CAST(sum(refund_amount) AS DECIMAL(16,2)) AS refund_amount, sum(comment_ct)::BIGINT AS comment_ct,
    sum(good_comment_ct)::BIGINT AS good_comment_ct, min(ts) AS ts
  FROM all_measures WHERE ts IS NOT NULL GROUP BY ALL
),
product_stats AS (
  SELECT a.stt, a.edt, a.sku_id, s.sku_name, s.price AS sku_price, s.spu_id, sp.spu_name, s.tm_id, t.tm_name,
    s.category3_id, c.name AS category3_name, a.display_ct, a.click_ct, a.favor_ct, a.cart_ct, a.order_sku_num,
    a.order_amount, a.order_ct, a.payment_amount, a.paid_order_ct, a.refund_order_ct, a.refund_amount,
    a.comment_ct, a.good_comment_ct, a.ts
  FROM product_agg a
  LEFT JOIN dim_sku s ON s.id = a.sku_id
  LEFT JOIN dim_spu sp ON sp.id = s.spu_id
  LEFT JOIN dim_tm t ON t.id = s.tm_id
  LEFT JOIN dim_cat c ON c.id = s.category3_id
)
"""

_PRODUCT = "WITH " + _PRODUCT_CTES

PRODUCT_PAGE_MEASURES_SQL = _PRODUCT + "SELECT * FROM page_measures"

PRODUCT_FACT_MEASURES_SQL = _PRODUCT + "SELECT * FROM fact_measures"

PRODUCT_STATS_JOB_SQL = _PRODUCT + "SELECT * FROM product_stats"

DISTINCT_ORDERS_PER_SKU_WINDOW_SQL = _WIDE + f"""
SELECT {_WSTT.format(t='create_ts')} AS stt, {_WEDT.format(t='create_ts')} AS edt, sku_id,
  count(DISTINCT order_id)::BIGINT AS order_ct
FROM wide WHERE create_ts IS NOT NULL GROUP BY ALL
"""

GMV_DAY_SQL = _PRODUCT + """
SELECT CAST(substr(stt, 1, 10) AS DATE) AS dt, CAST(coalesce(sum(order_amount), 0) AS DECIMAL(16,2)) AS gmv
FROM product_stats GROUP BY ALL
"""

TOP_BRANDS_DAY_SQL = _PRODUCT + """
SELECT dt, CAST(rank AS INTEGER) AS rank, tm_name, order_amount FROM (
  SELECT dt, tm_name, order_amount,
    row_number() OVER (PARTITION BY dt ORDER BY order_amount DESC, tm_name ASC NULLS LAST) AS rank
  FROM (SELECT CAST(substr(stt, 1, 10) AS DATE) AS dt, tm_name,
          CAST(sum(order_amount) AS DECIMAL(16,2)) AS order_amount FROM product_stats GROUP BY ALL))
WHERE rank <= 5
"""

SKU_FUNNEL_DAY_SQL = _PRODUCT + """
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS dt, sku_id, sum(display_ct)::BIGINT AS display_ct,
  sum(click_ct)::BIGINT AS click_ct, sum(cart_ct)::BIGINT AS cart_ct,
  count(ordered_id)::BIGINT AS order_lines, count(DISTINCT ordered_id)::BIGINT AS order_ct
FROM (
  SELECT sku_id, ts, display_ct, click_ct, cart_ct, ordered_id FROM all_measures)
WHERE ts IS NOT NULL GROUP BY ALL
"""

BRAND_REFUND_DAY_SQL = _PRODUCT + """
SELECT dt, tm_id, order_amount, refund_amount, refund_order_ct,
  CAST(CASE WHEN order_amount = 0 THEN NULL
            ELSE round(CAST(refund_amount AS DECIMAL(38,10)) / order_amount, 4) END AS DECIMAL(20,4)) AS refund_ratio
FROM (SELECT CAST(substr(stt, 1, 10) AS DATE) AS dt, tm_id, CAST(sum(order_amount) AS DECIMAL(16,2)) AS order_amount,
        CAST(sum(refund_amount) AS DECIMAL(16,2)) AS refund_amount, sum(refund_order_ct)::BIGINT AS refund_order_ct
      FROM product_stats GROUP BY ALL)
"""

# Keyword tokens: character classes, runs, dictionary occurrences, uncovered Han characters.
_KEYWORD_CTES = _LOG_CTES + r""",
search_rows AS (SELECT seq, item AS full_word, ts FROM pages WHERE last_page_id = 'search' AND item IS NOT NULL),
phr AS (SELECT DISTINCT full_word AS phrase FROM search_rows),
chars AS (
  SELECT phrase, i, substr(phrase, i + 1, 1) AS ch,
    CASE WHEN regexp_matches(substr(phrase, i + 1, 1), '^[\p{Latin}\p{Nd}]$') THEN 'L'
         WHEN regexp_matches(substr(phrase, i + 1, 1), '^\p{Han}$') THEN 'H' ELSE 'O' END AS cls
  FROM phr, range(CAST(length(phrase) AS BIGINT)) t(i)
),
marked AS (
  SELECT *, sum(CASE WHEN cls <> 'O' AND cls IS DISTINCT FROM prev THEN 1 ELSE 0 END)
              OVER (PARTITION BY phrase ORDER BY i) AS run_id
  FROM (SELECT *, lag(cls) OVER (PARTITION BY phrase ORDER BY i) AS prev FROM chars)
),
runs AS (
  SELECT phrase, run_id, cls, min(i) AS start, max(i) + 1 AS stop, string_agg(ch, '' ORDER BY i) AS text
  FROM marked WHERE cls <> 'O' GROUP BY ALL
),
dict AS (SELECT word, lower(word) AS lw, length(word) AS wlen FROM word_dict WHERE word IS NOT NULL AND word <> ''),
occ AS (
  SELECT m.phrase, m.i AS start, d.wlen AS len, d.word
  FROM marked m JOIN runs r ON m.phrase = r.phrase AND m.run_id = r.run_id AND r.cls = 'H' AND m.cls = 'H'
  JOIN dict d ON substr(lower(m.phrase), m.i + 1, d.wlen) = d.lw AND m.i + d.wlen <= r.stop
),
tokens AS (
  SELECT phrase, start, stop - start AS len, lower(text) AS word FROM runs WHERE cls = 'L'
  UNION ALL SELECT phrase, start, len, lower(word) FROM occ
  UNION ALL
  SELECT c.phrase, c.i, 1, c.ch FROM chars c WHERE c.cls = 'H' AND NOT EXISTS (
    SELECT 1 FROM occ o WHERE o.phrase = c.phrase AND o.start <= c.i AND c.i < o.start + o.len)
),
ranked AS (
  SELECT phrase, CAST(row_number() OVER (PARTITION BY phrase ORDER BY start, len) AS INTEGER) AS pos, word
  FROM tokens
),
keyword_tokens AS (
  SELECT s.seq, r.pos, r.word, s.ts FROM search_rows s JOIN ranked r ON r.phrase = s.full_word
),
keyword_stats AS (
  SELECT word AS keyword, count(*)::BIGINT AS ct, 'SEARCH' AS source,
    strftime(make_timestamp((ts - ts % 10000) * 1000), '%Y-%m-%d %H:%M:%S') AS stt,
    strftime(make_timestamp((ts - ts % 10000 + 10000) * 1000), '%Y-%m-%d %H:%M:%S') AS edt
  FROM keyword_tokens GROUP BY ALL
)
"""

_KEYWORD = "WITH " + _KEYWORD_CTES

KEYWORD_TOKENS_SQL = _KEYWORD + "SELECT seq, pos, word FROM keyword_tokens"

KEYWORD_SEGMENTS_SQL = _KEYWORD + "SELECT phrase, CAST(start AS INTEGER) AS start_pos, word FROM occ"

KEYWORD_STATS_JOB_SQL = _KEYWORD + "SELECT * FROM keyword_stats"

TOP_KEYWORDS_DAY_SQL = _KEYWORD + """
SELECT dt, CAST(rank AS INTEGER) AS rank, keyword, score FROM (
  SELECT dt, keyword, score, row_number() OVER (PARTITION BY dt ORDER BY total DESC, keyword ASC) AS rank
  FROM (SELECT CAST(substr(stt, 1, 10) AS DATE) AS dt, keyword, sum(ct) AS total,
          sum(ct * CASE source WHEN 'SEARCH' THEN 10 WHEN 'ORDER' THEN 3 WHEN 'CART' THEN 2
                               WHEN 'CLICK' THEN 1 ELSE 0 END)::BIGINT AS score
        FROM keyword_stats GROUP BY ALL))
WHERE rank <= 20
"""

# Streams that keep a table: after all input, the table equals these.
LOG_SPLIT_STREAM_SQL = PAGE_LOGS_SQL.replace(
    "PARTITION BY mid, is_new_raw = '1' ORDER BY ts, seq", "PARTITION BY mid, is_new_raw = '1' ORDER BY seq")

UNIQUE_VISIT_STREAM_SQL = UNIQUE_VISIT_JOB_SQL

DIM_UPSERT_STREAM_SQL = DIM_USER_CURRENT_SQL

CDC_REPLICATE_JOB_SQL = """
SELECT id, spu_id, price, sku_name, tm_id, category3_id FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM (
    SELECT seq, TRY_CAST(json_extract_string(after, '$.id') AS BIGINT) AS id,
      TRY_CAST(json_extract_string(after, '$.spu_id') AS BIGINT) AS spu_id,
      TRY_CAST(json_extract_string(after, '$.price') AS DECIMAL(16,2)) AS price,
      json_extract_string(after, '$.sku_name') AS sku_name,
      TRY_CAST(json_extract_string(after, '$.tm_id') AS BIGINT) AS tm_id,
      TRY_CAST(json_extract_string(after, '$.category3_id') AS BIGINT) AS category3_id
    FROM (SELECT DISTINCT * FROM db_changes)
    WHERE split_part(topic, '.', 3) = 'sku_info' AND after IS NOT NULL AND after <> '{}')
  WHERE id IS NOT NULL)
WHERE rn = 1
"""

DEVICE_RETENTION_DAY_SQL = _LOG + """
, days AS (SELECT DISTINCT mid, CAST(make_timestamp(ts * 1000) AS DATE) AS dt FROM clean
           WHERE mid IS NOT NULL AND ts IS NOT NULL),
firsts AS (SELECT mid, min(dt) AS cohort_dt FROM days GROUP BY mid),
sizes AS (SELECT cohort_dt, count(*) AS n FROM firsts GROUP BY ALL)
SELECT cohort_dt, CAST(dt - cohort_dt AS INTEGER) AS days_after, any_value(n)::BIGINT AS cohort_devices,
  count(*)::BIGINT AS active_devices,
  CAST(round(CAST(count(*) * 100 AS DECIMAL(38,10)) / any_value(n), 2) AS DECIMAL(10,2)) AS retention_pct
FROM days JOIN firsts USING (mid) JOIN sizes USING (cohort_dt) GROUP BY cohort_dt, dt
"""

USER_HISTORY_JOB_SQL = f"""
WITH images AS (
  SELECT DISTINCT seq, ts_ms, TRY_CAST(json_extract_string(after, '$.id') AS BIGINT) AS id,
    {", ".join(f"json_extract_string(after, '$.{name}') AS {name}" for name, _ in _USER_COLUMNS)}
  FROM db_changes WHERE split_part(topic, '.', 3) = 'user_info' AND op IN ('r', 'c', 'u')),
filled AS (
  SELECT id, seq, ts_ms,
    {", ".join(f"last_value({name} IGNORE NULLS) OVER w AS {name}" for name, _ in _USER_COLUMNS)}
  FROM images WHERE id IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
marked AS (
  SELECT *, ({", ".join(name for name, _ in _USER_COLUMNS)})::VARCHAR AS state,
    lag(({", ".join(name for name, _ in _USER_COLUMNS)})::VARCHAR) OVER (PARTITION BY id ORDER BY seq) AS earlier
  FROM filled)
SELECT id, CAST(row_number() OVER v AS INTEGER) AS version, seq AS from_seq, ts_ms AS valid_from,
  lead(ts_ms) OVER v AS valid_to, {", ".join(name for name, _ in _USER_COLUMNS)}
FROM marked WHERE earlier IS NULL OR earlier <> state WINDOW v AS (PARTITION BY id ORDER BY seq)
"""

PRICE_AUDIT_JOB_SQL = """
WITH lines AS (
  SELECT DISTINCT seq, TRY_CAST(json_extract_string(after, '$.id') AS BIGINT) AS detail_id,
    TRY_CAST(json_extract_string(after, '$.order_id') AS BIGINT) AS order_id,
    TRY_CAST(json_extract_string(after, '$.sku_id') AS BIGINT) AS sku_id,
    TRY_CAST(json_extract_string(after, '$.order_price') AS DECIMAL(16,2)) AS order_price,
    TRY_CAST(json_extract_string(after, '$.sku_num') AS BIGINT) AS sku_num,
    epoch_ms(try_strptime(json_extract_string(after, '$.create_time'), '%Y-%m-%d %H:%M:%S')) AS at
  FROM db_changes WHERE split_part(topic, '.', 3) = 'order_detail' AND op IN ('r', 'c')),
prices AS (
  SELECT DISTINCT seq, ts_ms, TRY_CAST(json_extract_string(after, '$.id') AS BIGINT) AS sku_id,
    TRY_CAST(json_extract_string(after, '$.price') AS DECIMAL(16,2)) AS price
  FROM db_changes WHERE split_part(topic, '.', 3) = 'sku_info' AND op IN ('r', 'c', 'u')),
listed AS (
  SELECT l.*, p.price AS list_price, p.ts_ms AS priced_ms,
    row_number() OVER (PARTITION BY l.seq ORDER BY p.ts_ms DESC, p.seq DESC) AS nth
  FROM lines l JOIN prices p ON l.sku_id = p.sku_id AND p.ts_ms <= l.at AND p.price IS NOT NULL)
SELECT seq, detail_id, order_id, sku_id, order_price, list_price, priced_ms,
  CAST((order_price - list_price) * sku_num AS DECIMAL(20,2)) AS diff_amount
FROM listed WHERE nth = 1 AND order_price <> list_price
"""

CART_RECOVERY_JOB_SQL = _CDC + f"""
, carts AS (
  SELECT coalesce(TRY_CAST(json_extract_string(after, '$.id') AS BIGINT),
                  TRY_CAST(json_extract_string(before, '$.id') AS BIGINT)) AS cart_id, type,
    TRY_CAST(json_extract_string(after, '$.user_id') AS BIGINT) AS user_id,
    TRY_CAST(json_extract_string(after, '$.sku_id') AS BIGINT) AS sku_id,
    TRY_CAST(json_extract_string(after, '$.sku_num') AS BIGINT) AS sku_num,
    TRY_CAST(json_extract_string(after, '$.cart_price') AS DECIMAL(16,2)) AS cart_price,
    json_extract_string(after, '$.create_time') AS create_time,
    row_number() OVER (PARTITION BY cart_id ORDER BY seq DESC) AS nth
  FROM changes WHERE table_name = 'cart_info' AND (type = 'delete' OR after IS NOT NULL))
SELECT cart_id, user_id, c.sku_id, sku_num, cart_price, create_time, s.price AS sku_price,
  s.price - cart_price AS price_change
FROM carts c LEFT JOIN ({DIM_SKU_CURRENT_SQL}) s ON s.id = c.sku_id
WHERE nth = 1 AND type <> 'delete' AND cart_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM ({_facts('order_detail', [('order_id', 'BIGINT'), ('sku_id', 'BIGINT')])}) l
  JOIN ({_facts('order_info', [('id', 'BIGINT'), ('user_id', 'BIGINT'), ('create_time', 'VARCHAR')])}) o ON o.id = l.order_id
  WHERE l.sku_id = c.sku_id AND o.user_id = c.user_id
    AND try_strptime(o.create_time, '%Y-%m-%d %H:%M:%S') >= try_strptime(c.create_time, '%Y-%m-%d %H:%M:%S'))
"""

# Approximate quantiles have no fixed value, so only the exact columns are here.
ORDER_CYCLE_TIME_DAY_SQL = f"""
WITH created AS (
  SELECT id, min(try_strptime(create_time, '%Y-%m-%d %H:%M:%S')) AS at FROM ({_facts('order_info', _ORDER_FIELDS)})
  GROUP BY id),
entries AS (
  SELECT order_id, order_status, operate_time FROM (
    {_facts('order_status_log', [('order_id', 'BIGINT'), ('order_status', 'VARCHAR'), ('operate_time', 'VARCHAR')])})
  UNION ALL
  SELECT TRY_CAST(json_extract_string(after, '$.id') AS BIGINT), json_extract_string(after, '$.order_status'),
    json_extract_string(after, '$.operate_time')
  FROM db_changes WHERE split_part(topic, '.', 3) = 'order_info' AND op = 'u'),
reached AS (
  SELECT order_id, order_status, min(try_strptime(operate_time, '%Y-%m-%d %H:%M:%S')) AS at FROM entries
  WHERE order_status IN ('1002', '1003', '1004') GROUP BY ALL)
SELECT CAST(c.at AS DATE) AS dt, r.order_status, count(*)::BIGINT AS orders,
  avg(epoch(r.at) - epoch(c.at)) AS avg_s,
  quantile_disc(CAST(epoch(r.at) - epoch(c.at) AS BIGINT), 0.5) AS p50_s,
  quantile_disc(CAST(epoch(r.at) - epoch(c.at) AS BIGINT), 0.9) AS p90_s
FROM created c JOIN reached r ON c.id = r.order_id WHERE c.at IS NOT NULL AND r.at IS NOT NULL GROUP BY ALL
"""

ORDER_RECONCILE_JOB_SQL = f"""
WITH images AS (
  SELECT seq, op, TRY_CAST(json_extract_string(CASE WHEN op = 'd' THEN before ELSE after END, '$.id') AS BIGINT) AS order_id,
    json_extract_string(after, '$.order_status') AS order_status,
    coalesce(TRY_CAST(json_extract_string(after, '$.total_amount') AS {_MONEY}), 0) AS total_amount,
    coalesce(TRY_CAST(json_extract_string(after, '$.feight_fee') AS {_MONEY}), 0) AS feight_fee
  FROM (SELECT DISTINCT * FROM db_changes) WHERE split_part(topic, '.', 3) = 'order_info'),
latest AS (
  SELECT * FROM images WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) = 1),
sums AS (
  SELECT order_id, order_status, total_amount, feight_fee,
    coalesce((SELECT sum(split_total_amount) FROM ({_facts('order_detail', _LINE_FIELDS)}) l
              WHERE l.order_id = o.order_id), 0)::{_MONEY} AS lines_amount,
    CASE WHEN order_status IN ('1001', '1003') THEN 0 ELSE total_amount END::{_MONEY} AS due_amount,
    coalesce((SELECT sum(p.total_amount) FROM ({_facts('payment_info', _PAYMENT_FIELDS)}) p
              WHERE p.order_id = o.order_id), 0)::{_MONEY} AS paid_amount,
    coalesce((SELECT sum(r.refund_amount) FROM (
                {_facts('order_refund_info', [('order_id', 'BIGINT'), ('refund_amount', _MONEY)])}) r
              WHERE r.order_id = o.order_id), 0)::{_MONEY} AS refund_amount
  FROM latest o WHERE op <> 'd')
SELECT *, lines_amount + feight_fee <> total_amount AS lines_differ, paid_amount <> due_amount AS payment_differs,
  refund_amount > paid_amount AS over_refunded
FROM sums WHERE lines_differ OR payment_differs OR over_refunded
"""

ORDER_ATTRIBUTION_JOB_SQL = _LOG + ", " + _ORDER_CTES + """
, views AS (
  SELECT p.seq, p.ts, p.ch, TRY_CAST(p.uid AS BIGINT) AS user_id, TRY_CAST(p.item AS BIGINT) AS sku_id,
    json_extract_string(j, '$.page.source_type') AS source_type
  FROM pages p JOIN parsed USING (seq) WHERE page_id = 'good_detail' AND item_type = 'sku_id')
SELECT detail_id, order_id, sku_id, user_id, v.seq AS view_seq, v.ts AS view_ts, v.ch, v.source_type FROM (
  SELECT l.id AS detail_id, l.order_id, l.sku_id, o.user_id,
    (SELECT max((v.ts, v.seq)) FROM views v
     WHERE v.user_id = o.user_id AND v.sku_id = l.sku_id AND v.ts <= o.create_ts) AS best
  FROM lines l JOIN orders o ON l.order_id = o.id AND l.create_ts BETWEEN o.create_ts - 5000 AND o.create_ts + 5000) x
LEFT JOIN (SELECT seq, ts, ch, source_type FROM views) v ON v.seq = best[2]
"""

BOUGHT_TOGETHER_JOB_SQL = f"""
WITH baskets AS (
  SELECT DISTINCT order_id, sku_id FROM ({_facts('order_detail', _LINE_FIELDS)})
  WHERE order_id IS NOT NULL AND sku_id IS NOT NULL),
pairs AS (
  SELECT a.sku_id, b.sku_id AS other_sku_id, count(*)::BIGINT AS orders_together
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.sku_id <> b.sku_id GROUP BY ALL)
SELECT sku_id, CAST(row_number() OVER (PARTITION BY sku_id ORDER BY orders_together DESC, other_sku_id) AS INTEGER) AS rank,
  other_sku_id, orders_together,
  CAST(round(CAST(orders_together AS DECIMAL(38,10)) / n, 4) AS DECIMAL(10,4)) AS share
FROM pairs JOIN (SELECT sku_id, count(*) AS n FROM baskets GROUP BY ALL) USING (sku_id) QUALIFY rank <= 10
"""


# All queries that have reference SQL, by query name.
REFERENCE_SQL: dict[str, str] = {
    "page_logs": PAGE_LOGS_SQL,
    "new_flag_repair": NEW_FLAG_REPAIR_SQL,
    "dirty_log_lines": DIRTY_LOG_LINES_SQL,
    "start_logs": START_LOGS_SQL,
    "display_impressions": DISPLAY_IMPRESSIONS_SQL,
    "session_entries": SESSION_ENTRIES_SQL,
    "search_phrases": SEARCH_PHRASES_SQL,
    "log_split_job": LOG_SPLIT_JOB_SQL,
    "raw_log_landing": RAW_LOG_LANDING_SQL,
    "unique_visit_job": UNIQUE_VISIT_JOB_SQL,
    "user_jump_job": USER_JUMP_JOB_SQL,
    "visitor_measures": VISITOR_MEASURES_SQL,
    "visitor_stats_job": VISITOR_STATS_JOB_SQL,
    "device_daily_activity": DEVICE_DAILY_ACTIVITY_SQL,
    "late_page_views": LATE_PAGE_VIEWS_SQL,
    "visitors_by_new_flag_day": VISITORS_BY_NEW_FLAG_DAY_SQL,
    "hourly_visitors_day": HOURLY_VISITORS_DAY_SQL,
    "daily_pv": DAILY_PV_SQL,
    "daily_uv": DAILY_UV_SQL,
    "visitor_ratios_day": VISITOR_RATIOS_DAY_SQL,
    "new_vs_returning_day": NEW_VS_RETURNING_DAY_SQL,
    "channel_bounce_day": CHANNEL_BOUNCE_DAY_SQL,
    "cdc_normalize": CDC_NORMALIZE_SQL,
    "cdc_after_images": CDC_AFTER_IMAGES_SQL,
    "cdc_ingest_job": CDC_INGEST_JOB_SQL,
    "cdc_snapshot_changes_job": CDC_SNAPSHOT_CHANGES_JOB_SQL,
    "cdc_retract_job": CDC_RETRACT_JOB_SQL,
    "duplicate_change_records": DUPLICATE_CHANGE_RECORDS_SQL,
    "order_status_latest": ORDER_STATUS_LATEST_SQL,
    "current_rules": CURRENT_RULES_SQL,
    "rule_matched_changes": RULE_MATCHED_CHANGES_SQL,
    "rule_projection": RULE_PROJECTION_SQL,
    "route_split": ROUTE_SPLIT_SQL,
    "db_route_job": DB_ROUTE_JOB_SQL,
    "dim_table_ddl": DIM_TABLE_DDL_SQL,
    "dim_user_current": DIM_USER_CURRENT_SQL,
    "dim_sku_current": DIM_SKU_CURRENT_SQL,
    "dim_spu_current": DIM_SPU_CURRENT_SQL,
    "dim_trademark_current": DIM_TRADEMARK_CURRENT_SQL,
    "dim_category3_current": DIM_CATEGORY3_CURRENT_SQL,
    "dim_province_current": DIM_PROVINCE_CURRENT_SQL,
    "dim_scan_camel_case": DIM_SCAN_CAMEL_CASE_SQL,
    "order_rows": ORDER_ROWS_SQL,
    "order_line_interval_join": ORDER_LINE_INTERVAL_JOIN_SQL,
    "order_line_join_exclusive": ORDER_LINE_JOIN_EXCLUSIVE_SQL,
    "unmatched_order_lines": UNMATCHED_ORDER_LINES_SQL,
    "payment_event_time": PAYMENT_EVENT_TIME_SQL,
    "order_status_day": ORDER_STATUS_DAY_SQL,
    "coupon_use_day": COUPON_USE_DAY_SQL,
    "order_wide_job": ORDER_WIDE_JOB_SQL,
    "payment_wide_job": PAYMENT_WIDE_JOB_SQL,
    "unmatched_payments": UNMATCHED_PAYMENTS_SQL,
    "user_age_at_order": USER_AGE_AT_ORDER_SQL,
    "payment_latency_day": PAYMENT_LATENCY_DAY_SQL,
    "province_stats_job": PROVINCE_STATS_JOB_SQL,
    "province_sales_day": PROVINCE_SALES_DAY_SQL,
    "province_payment_day": PROVINCE_PAYMENT_DAY_SQL,
    "product_page_measures": PRODUCT_PAGE_MEASURES_SQL,
    "product_fact_measures": PRODUCT_FACT_MEASURES_SQL,
    "product_stats_job": PRODUCT_STATS_JOB_SQL,
    "distinct_orders_per_sku_window": DISTINCT_ORDERS_PER_SKU_WINDOW_SQL,
    "gmv_day": GMV_DAY_SQL,
    "top_brands_day": TOP_BRANDS_DAY_SQL,
    "sku_funnel_day": SKU_FUNNEL_DAY_SQL,
    "brand_refund_day": BRAND_REFUND_DAY_SQL,
    "keyword_tokens": KEYWORD_TOKENS_SQL,
    "keyword_segments": KEYWORD_SEGMENTS_SQL,
    "keyword_stats_job": KEYWORD_STATS_JOB_SQL,
    "top_keywords_day": TOP_KEYWORDS_DAY_SQL,
    "page_flow_day": PAGE_FLOW_DAY_SQL,
    "session_pages_day": SESSION_PAGES_DAY_SQL,
    "log_split_stream": LOG_SPLIT_STREAM_SQL,
    "unique_visit_stream": UNIQUE_VISIT_STREAM_SQL,
    "dim_upsert_stream": DIM_UPSERT_STREAM_SQL,
    "cdc_replicate_job": CDC_REPLICATE_JOB_SQL,
    "device_retention_day": DEVICE_RETENTION_DAY_SQL,
    "user_history_job": USER_HISTORY_JOB_SQL,
}
