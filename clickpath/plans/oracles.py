"""DuckDB SQL stating the rows each report must return.

The SQL runs over the stored tables registered as views under their names
and is written independently of the Spark plans (plain joins, windows and
scalar subqueries), so that tests can compare the two. Timestamps are
normalised to UTC wall-clock values. Reports whose rows are open by design
(random samples) have no SQL here.
"""

from __future__ import annotations

# The action log with UTC wall-clock times.
ACTIONS_CTE = """uva AS (
  SELECT date, user_id, session_id, page_id, timezone('UTC', action_time) AS action_time,
         search_keyword, click_category_id, click_product_id, order_category_ids,
         order_product_ids, pay_category_ids, pay_product_ids, city_id
  FROM user_visit_action)"""

ACTION_COLS = ("date, user_id, session_id, page_id, action_time, search_keyword, "
               "click_category_id, click_product_id, order_category_ids, order_product_ids, "
               "pay_category_ids, pay_product_ids, city_id")
DETAIL_COLS = ("user_id, session_id, page_id, action_time, search_keyword, click_category_id, "
               "click_product_id, order_category_ids, order_product_ids, pay_category_ids, "
               "pay_product_ids")

# Parsed task parameters; tasks whose JSON is not an object are left out.
TASKS_CTE = """tp AS (
  SELECT task_id, task_type,
         TRY(CAST(json_extract(task_param, '$.ages') AS INTEGER[])) AS ages,
         TRY(CAST(json_extract(task_param, '$.genders') AS VARCHAR[])) AS genders,
         TRY(CAST(json_extract(task_param, '$.professionals') AS VARCHAR[])) AS professionals,
         TRY(CAST(json_extract(task_param, '$.cities') AS VARCHAR[])) AS cities,
         TRY(json_extract_string(task_param, '$.start_time')) AS st,
         TRY(json_extract_string(task_param, '$.end_time')) AS et,
         TRY(CAST(json_extract(task_param, '$.page_flow') AS BIGINT[])) AS flow
  FROM analysis_task
  WHERE task_param IS NULL OR TRY(json_type(task_param)) = 'OBJECT')"""

TIME_OK = """(tp.st IS NULL OR a.action_time >= TRY_CAST(tp.st AS TIMESTAMP))
  AND (tp.et IS NULL OR CASE WHEN regexp_full_match(tp.et, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                             THEN a.action_time < TRY_CAST(tp.et AS TIMESTAMP)
                             ELSE a.action_time <= TRY_CAST(tp.et AS TIMESTAMP) END)"""

SEGMENT_OK = """(tp.ages IS NULL OR len(tp.ages) = 0 OR u.age BETWEEN tp.ages[1] AND tp.ages[2])
  AND (tp.genders IS NULL OR len(tp.genders) = 0 OR list_contains(tp.genders, u.sex))
  AND (tp.professionals IS NULL OR len(tp.professionals) = 0
       OR list_contains(tp.professionals, u.professional))
  AND (tp.cities IS NULL OR len(tp.cities) = 0 OR list_contains(tp.cities, u.city))"""


def _task_actions(segment: bool, task_filter: str = "TRUE") -> str:
    """CTE ``sel``: (task_id, action columns, flow) of every task's selected actions."""
    seg = SEGMENT_OK if segment else "TRUE"
    return f"""sel AS (
  SELECT tp.task_id, tp.flow, a.*
  FROM uva a JOIN user_info u ON u.user_id = a.user_id
  JOIN tp ON ({seg}) AND ({TIME_OK})
  WHERE {task_filter})"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


# Category counts with whole-string order / payment matching, per task.
def _category_counts(source: str, by: str) -> str:
    sep = ", " if by else ""
    return f"""clicks AS (SELECT {by}{sep}click_category_id AS category_id, count(*) AS click_count
  FROM {source} WHERE click_category_id IS NOT NULL GROUP BY ALL),
orders AS (SELECT {by}{sep}order_category_ids AS s, count(*) AS n FROM {source}
  WHERE order_category_ids IS NOT NULL GROUP BY ALL),
pays AS (SELECT {by}{sep}pay_category_ids AS s, count(*) AS n FROM {source}
  WHERE pay_category_ids IS NOT NULL GROUP BY ALL),
counts AS (SELECT {''.join(f'c.{b}, ' for b in by.split(', ') if b)}c.category_id, c.click_count,
  coalesce(o.n, 0) AS order_count, coalesce(p.n, 0) AS pay_count
  FROM clicks c
  LEFT JOIN orders o ON o.s = CAST(c.category_id AS VARCHAR){''.join(f' AND o.{b} = c.{b}' for b in by.split(', ') if b)}
  LEFT JOIN pays p ON p.s = CAST(c.category_id AS VARCHAR){''.join(f' AND p.{b} = c.{b}' for b in by.split(', ') if b)})"""


def _top_categories(by: str = "", k: int = 10) -> str:
    part = f"PARTITION BY {by} " if by else ""
    sep = ", " if by else ""
    return f"""top AS (SELECT * FROM (
  SELECT {by}{sep}CAST(row_number() OVER ({part}ORDER BY click_count DESC, order_count DESC,
         pay_count DESC, category_id) AS INTEGER) AS rank, category_id, click_count,
         order_count, pay_count FROM counts) WHERE rank <= {k})"""


CATEGORY_ACTION_COUNTS_SQL = _with(ACTIONS_CTE, _category_counts("uva", "")) + \
    "SELECT category_id, click_count, order_count, pay_count FROM counts"

CATEGORY_ACTION_COUNTS_SPLIT_IDS_SQL = _with(ACTIONS_CTE, """clicks AS (
  SELECT click_category_id AS category_id, count(*) AS click_count FROM uva
  WHERE click_category_id IS NOT NULL GROUP BY 1),
pieces AS (
  SELECT 1 AS kind, trim(unnest(string_split(order_category_ids, ',')), ' ') AS x FROM uva
  WHERE order_category_ids IS NOT NULL
  UNION ALL
  SELECT 2, trim(unnest(string_split(pay_category_ids, ',')), ' ') FROM uva
  WHERE pay_category_ids IS NOT NULL),
ids AS (SELECT kind, TRY_CAST(x AS BIGINT) AS id FROM pieces WHERE regexp_full_match(x, '-?[0-9]+'))""") + \
    """SELECT c.category_id, c.click_count,
  (SELECT count(*) FROM ids WHERE kind = 1 AND id = c.category_id) AS order_count,
  (SELECT count(*) FROM ids WHERE kind = 2 AND id = c.category_id) AS pay_count
FROM clicks c"""

TOP_CATEGORIES_SQL = _with(ACTIONS_CTE, _category_counts("uva", ""), _top_categories()) + \
    "SELECT rank, category_id, click_count, order_count, pay_count FROM top"

TOP_CATEGORY_DETAILS_SQL = _with(ACTIONS_CTE, _category_counts("uva", ""), _top_categories()) + \
    f"SELECT {DETAIL_COLS} FROM uva WHERE click_category_id IN (SELECT category_id FROM top)"

CATEGORY_SESSION_CLICKS_SQL = _with(ACTIONS_CTE, _category_counts("uva", ""), _top_categories()) + \
    """SELECT click_category_id AS category_id, session_id, count(*) AS click_count FROM uva
WHERE click_category_id IN (SELECT category_id FROM top) GROUP BY 1, 2"""

CATEGORY_TOP_SESSIONS_SQL = _with(ACTIONS_CTE, _category_counts("uva", ""), _top_categories()) + \
    """SELECT * FROM (SELECT category_id,
  CAST(row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id) AS INTEGER) AS rank,
  session_id, click_count
  FROM (SELECT click_category_id AS category_id, session_id, count(*) AS click_count FROM uva
        WHERE click_category_id IN (SELECT category_id FROM top) GROUP BY 1, 2))
WHERE rank <= 10"""

SESSION_DETAIL_INSERT_MISSING_SQL = TOP_CATEGORY_DETAILS_SQL.replace(
    f"SELECT {DETAIL_COLS} FROM uva WHERE", f"SELECT 1 AS task_id, {DETAIL_COLS} FROM uva WHERE")

# -- sessions -------------------------------------------------------------------

SESSION_STATS_CTE = """stats AS (
  SELECT session_id, count(*) AS steps,
         CAST(epoch(max(action_time)) - epoch(min(action_time)) AS BIGINT) AS duration_seconds
  FROM uva GROUP BY session_id)"""


def _duration_case(gap_low: int) -> str:
    return f"""CASE WHEN duration_seconds <= 3 THEN '1s_3s' WHEN duration_seconds BETWEEN 4 AND 6 THEN '4s_6s'
  WHEN duration_seconds BETWEEN 7 AND 9 THEN '7s_9s' WHEN duration_seconds BETWEEN 10 AND 30 THEN '10s_30s'
  WHEN duration_seconds BETWEEN 31 AND 60 THEN '30s_60s'
  WHEN duration_seconds BETWEEN {gap_low} AND 239 THEN '1m_3m'
  WHEN duration_seconds BETWEEN 240 AND 659 THEN '3m_10m'
  WHEN duration_seconds BETWEEN 660 AND 1859 THEN '10m_30m' WHEN duration_seconds >= 1860 THEN '30m' END"""


STEP_CASE = """CASE WHEN steps <= 3 THEN '1_3' WHEN steps <= 6 THEN '4_6' WHEN steps <= 9 THEN '7_9'
  WHEN steps <= 30 THEN '10_30' WHEN steps <= 60 THEN '30_60' ELSE '60' END"""

DURATION_LABELS = ["1s_3s", "4s_6s", "7s_9s", "10s_30s", "30s_60s", "1m_3m", "3m_10m",
                   "10m_30m", "30m"]
STEP_LABELS = ["1_3", "4_6", "7_9", "10_30", "30_60", "60"]


def _histogram(case: str, labels: list[str]) -> str:
    values = ", ".join(f"('{b}')" for b in labels)
    return _with(ACTIONS_CTE, SESSION_STATS_CTE) + f"""SELECT b.bucket, coalesce(h.sessions, 0) AS sessions
FROM (VALUES {values}) b(bucket)
LEFT JOIN (SELECT {case} AS bucket, count(*) AS sessions FROM stats GROUP BY 1) h USING (bucket)"""


SESSION_STATS_SQL = _with(ACTIONS_CTE, SESSION_STATS_CTE) + "SELECT * FROM stats"
SESSION_DURATION_HISTOGRAM_SQL = _histogram(_duration_case(120), DURATION_LABELS)
SESSION_DURATION_HISTOGRAM_CLOSED_GAP_SQL = _histogram(_duration_case(61), DURATION_LABELS)
SESSION_STEP_HISTOGRAM_SQL = _histogram(STEP_CASE, STEP_LABELS)


def _ratio_select(by: str = "") -> str:
    sep = ", " if by else ""
    dur = _duration_case(120)
    cols = [f"CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE {dur} = '{b}') / count(*) END "
            f"AS visit_len_{b}_ratio" for b in DURATION_LABELS]
    cols += [f"CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE {STEP_CASE} = '{b}') / count(*) END "
             f"AS step_len_{b}_ratio" for b in STEP_LABELS]
    return f"SELECT {by}{sep}count(*) AS session_count, " + ", ".join(cols)


SESSION_RATIO_REPORT_SQL = _with(ACTIONS_CTE, SESSION_STATS_CTE) + _ratio_select() + " FROM stats"

HOURLY_SAMPLE_QUOTA_SQL = _with(ACTIONS_CTE) + """SELECT date_trunc('hour', action_time) AS hour,
  count(*) AS action_count,
  count(*) / (SELECT count(*) FROM uva) AS share,
  (least(1000, (SELECT count(*) FROM uva)) * count(*)) // (SELECT count(*) FROM uva) AS quota
FROM uva GROUP BY 1"""

# -- filters --------------------------------------------------------------------

FILTER_TIME_RANGE_SQL = _with(ACTIONS_CTE) + f"""SELECT {ACTION_COLS} FROM uva
WHERE action_time >= TIMESTAMP '2026-03-03 00:00:00' AND action_time < TIMESTAMP '2026-03-10 00:00:00'"""

FILTER_USER_SEGMENT_SQL = """SELECT * FROM user_info
WHERE age BETWEEN 20 AND 50 AND sex IN ('female') AND professional IN ('engineer', 'teacher')"""

ACTIONS_OF_KNOWN_USERS_SQL = _with(ACTIONS_CTE) + \
    f"SELECT {ACTION_COLS} FROM uva WHERE user_id IN (SELECT user_id FROM user_info)"

FILTER_FLOW_PAGES_SQL = _with(ACTIONS_CTE) + """SELECT session_id, page_id, action_time FROM uva
WHERE user_id IN (SELECT user_id FROM user_info) AND page_id IN (1, 2, 3, 4, 5, 6, 7)"""

FILTER_ACTIONS_BY_TASK_SQL = _with(ACTIONS_CTE, TASKS_CTE, _task_actions(True, "tp.task_id = 1")) + \
    f"SELECT {ACTION_COLS} FROM sel"

PARSE_TASK_PARAMS_SQL = """SELECT task_id,
  (task_param IS NULL OR coalesce(TRY(json_type(task_param)) = 'OBJECT', FALSE)) AS parse_ok,
  TRY(CAST(json_extract(task_param, '$.ages') AS INTEGER[])) AS ages,
  TRY(CAST(json_extract(task_param, '$.genders') AS VARCHAR[])) AS genders,
  TRY(CAST(json_extract(task_param, '$.professionals') AS VARCHAR[])) AS professionals,
  TRY(CAST(json_extract(task_param, '$.cities') AS VARCHAR[])) AS cities,
  TRY(json_extract_string(task_param, '$.start_time')) AS start_time,
  TRY(json_extract_string(task_param, '$.end_time')) AS end_time,
  TRY(CAST(json_extract(task_param, '$.page_flow') AS BIGINT[])) AS page_flow,
  coalesce(len(TRY(CAST(json_extract(task_param, '$.page_flow') AS BIGINT[]))) >= 2, FALSE) AS flow_ok
FROM analysis_task"""

# -- page flow --------------------------------------------------------------------

PAGE_TRANSITIONS_SQL = _with(ACTIONS_CTE) + """SELECT * FROM (
  SELECT session_id, lag(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS from_page,
         page_id AS to_page, action_time FROM uva) WHERE from_page IS NOT NULL"""


def _flow_counts(flow: list[int]) -> str:
    steps = [f"(0, '{flow[0]}', NULL, {flow[0]})"]
    steps += [f"({i}, '{flow[i - 1]}_{flow[i]}', {flow[i - 1]}, {flow[i]})" for i in range(1, len(flow))]
    pages = ", ".join(str(p) for p in sorted(set(flow)))
    return f"""f AS (SELECT session_id, page_id, action_time FROM uva
  WHERE user_id IN (SELECT user_id FROM user_info) AND page_id IN ({pages})),
steps AS (SELECT * FROM (VALUES {', '.join(steps)}) s(step, slice, from_page, to_page)),
pairs AS (SELECT lag(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS fp,
  page_id AS tp FROM f),
sess AS (SELECT session_id, count(*) AS n, count(*) FILTER (WHERE page_id = {flow[0]}) AS e
  FROM f GROUP BY 1),
c AS (SELECT 0 AS step, sum(e) AS cnt FROM sess WHERE n >= 2
  UNION ALL SELECT s.step, count(*) FROM pairs JOIN steps s ON s.from_page = pairs.fp
  AND s.to_page = pairs.tp WHERE s.step > 0 GROUP BY s.step),
counts AS (SELECT CAST(s.step AS INTEGER) AS step, s.slice, CAST(coalesce(c.cnt, 0) AS BIGINT) AS pair_count
  FROM steps s LEFT JOIN c USING (step)),
scaled AS (SELECT step, slice, CASE WHEN pair_count > 0 AND prev > 0
    THEN (200000 * pair_count + prev) // (2 * prev) ELSE 0 END AS s
  FROM (SELECT *, lag(pair_count) OVER (ORDER BY step) AS prev FROM counts) WHERE step > 0)"""


RATE_TEXT = """CAST(s // 100000 AS VARCHAR) || '.' ||
  coalesce(nullif(rtrim(lpad(CAST(s % 100000 AS VARCHAR), 5, '0'), '0'), ''), '0')"""

_FLOW = [1, 2, 3, 4, 5, 6, 7]
PAGE_SLICE_COUNTS_SQL = _with(ACTIONS_CTE, _flow_counts(_FLOW)) + "SELECT * FROM counts"
PAGE_CONVERSION_RATES_SQL = _with(ACTIONS_CTE, _flow_counts(_FLOW)) + \
    "SELECT step, slice, s / 100000.0 AS rate FROM scaled"
PAGE_CONVERSION_REPORT_SQL = _with(ACTIONS_CTE, _flow_counts(_FLOW)) + \
    f"SELECT string_agg(slice || '=' || {RATE_TEXT}, '|' ORDER BY step) AS convert_rate FROM scaled"

# -- products ---------------------------------------------------------------------

AREA_LEVEL = """CASE area WHEN 'East' THEN 'A级' WHEN 'Central' THEN 'B级' WHEN 'Northeast' THEN 'C级'
  WHEN 'Northwest' THEN 'D级' ELSE 'E级' END"""

PRODUCT_STATUS = """CASE WHEN coalesce(TRY(json_type(extend_info)), '') <> 'OBJECT' THEN NULL
  WHEN NOT TRY(list_contains(json_keys(extend_info), 'product_status')) THEN '自营'
  WHEN TRY_CAST(TRY(json_extract_string(extend_info, '$.product_status')) AS DOUBLE) IS NULL THEN NULL
  WHEN TRY_CAST(TRY(json_extract_string(extend_info, '$.product_status')) AS DOUBLE) = 0 THEN '自营'
  ELSE '第三方' END"""

LABEL_AREA_TIER_SQL = f"SELECT city_id, city_name, area, {AREA_LEVEL} AS area_level FROM city_info"
LABEL_PRODUCT_STATUS_SQL = f"SELECT product_id, product_name, {PRODUCT_STATUS} AS product_status FROM product_info"

PRODUCT_CLICKS_WITH_CITY_SQL = _with(ACTIONS_CTE) + """SELECT a.click_product_id, u.city
FROM uva a JOIN user_info u ON u.user_id = a.user_id WHERE a.click_product_id IS NOT NULL"""


def _enriched(source: str = "uva", extra: str = "", where: str = "TRUE") -> str:
    return f"""enriched AS (
  SELECT {extra}c.city_id, c.city_name, c.area, {AREA_LEVEL.replace('area', 'c.area', 1)} AS area_level,
         p.product_id, p.product_name, {PRODUCT_STATUS.replace('extend_info', 'p.extend_info')} AS product_status
  FROM {source} a JOIN user_info u ON u.user_id = a.user_id
  JOIN city_info c ON c.city_name = u.city
  JOIN product_info p ON p.product_id = a.click_product_id
  WHERE a.click_product_id IS NOT NULL AND {where})"""


def _area_totals(by: str = "") -> str:
    sep = ", " if by else ""
    return f"""totals AS (SELECT {by}{sep}area, product_id, max(area_level) AS area_level,
  max(product_name) AS product_name, max(product_status) AS product_status, count(*) AS click_count,
  array_to_string(list_sort(list_distinct(list(city_name))), ',') AS city_names
  FROM enriched GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY {by}{sep}area
  ORDER BY click_count DESC, product_id) AS INTEGER) AS rank FROM totals)"""


ENRICH_CLICKS_CITY_PRODUCT_SQL = _with(ACTIONS_CTE, _enriched()) + "SELECT * FROM enriched"
AREA_PRODUCT_CLICKS_SQL = _with(ACTIONS_CTE, _enriched(), _area_totals()) + \
    "SELECT area, product_id, area_level, product_name, product_status, click_count, city_names FROM totals"
AREA_TOP_PRODUCTS_SQL = _with(ACTIONS_CTE, _enriched(), _area_totals()) + \
    """SELECT area, rank, product_id, area_level, product_name, product_status, click_count, city_names
FROM ranked WHERE rank <= 3"""

# -- ad clicks ----------------------------------------------------------------------

AD_CLICKS_CTE = r"""parts AS (
  SELECT record_id, timezone('UTC', arrival_time) AS arrival_time,
         regexp_split_to_array(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS f
  FROM ad_click_log),
clicks AS (
  SELECT record_id, arrival_time, epoch_ms(TRY_CAST(f[1] AS BIGINT)) AS event_time,
         CAST(epoch_ms(TRY_CAST(f[1] AS BIGINT)) AS DATE) AS date, f[2] AS province, f[3] AS city,
         TRY_CAST(f[4] AS BIGINT) AS user_id, TRY_CAST(f[5] AS BIGINT) AS ad_id
  FROM parts
  WHERE len(f) = 5 AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[5], '-?[0-9]+') AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL)"""

USER_COUNTS_CTE = """user_counts AS (SELECT date, user_id, ad_id, count(*) AS click_count
  FROM clicks GROUP BY 1, 2, 3),
blacklist AS (SELECT DISTINCT user_id FROM user_counts WHERE click_count > 3),
clean AS (SELECT * FROM clicks WHERE user_id NOT IN (SELECT user_id FROM blacklist))"""

# Stream batches: arrival-time intervals of 60 s; a click is dropped once its
# user was listed after an earlier batch.
STREAM_CLEAN_CTE = """batched AS (SELECT *, CAST(floor(epoch_us(arrival_time) / 60000000) AS BIGINT) AS lb
  FROM clicks),
per_batch AS (SELECT date, user_id, ad_id, lb, count(*) AS n FROM batched GROUP BY ALL),
running AS (SELECT *, sum(n) OVER (PARTITION BY date, user_id, ad_id ORDER BY lb) AS cum FROM per_batch),
listed AS (SELECT user_id, min(lb) AS listed_lb FROM running WHERE cum > 3 GROUP BY 1),
clean AS (SELECT b.* FROM batched b LEFT JOIN listed l USING (user_id)
  WHERE l.listed_lb IS NULL OR l.listed_lb >= b.lb)"""


def _geo(source: str = "clean") -> str:
    return f"""geo AS (SELECT date, province, city, ad_id, count(*) AS click_count FROM {source}
  GROUP BY 1, 2, 3, 4),
prov AS (SELECT date, province, ad_id, sum(click_count) AS click_count FROM geo GROUP BY 1, 2, 3),
top_day AS (SELECT * FROM (SELECT date, province, CAST(row_number() OVER (PARTITION BY date, province
  ORDER BY click_count DESC, ad_id) AS INTEGER) AS rank, ad_id, click_count FROM prov) WHERE rank <= 3),
minutes AS (SELECT strftime(date_trunc('minute', event_time), '%Y%m%d%H%M') AS date, ad_id,
  strftime(date_trunc('minute', event_time), '%M') AS minute, count(*) AS click_count
  FROM {source} GROUP BY 1, 2, 3)"""


_ADS = _with(AD_CLICKS_CTE, USER_COUNTS_CTE, _geo())
_STREAM = _with(AD_CLICKS_CTE, STREAM_CLEAN_CTE, _geo())

INGEST_AD_CLICK_LINES_SQL = _with(AD_CLICKS_CTE) + "SELECT * FROM clicks"
DAILY_USER_AD_COUNTS_SQL = _ADS + "SELECT * FROM user_counts"
AD_BLACKLIST_USERS_SQL = _ADS + "SELECT * FROM blacklist"
CLICKS_WITHOUT_BLACKLIST_SQL = _ADS + "SELECT * FROM clean"
AD_CITY_DAILY_COUNTS_SQL = _ADS + "SELECT * FROM geo"
AD_PROVINCE_TOTALS_SQL = _ADS + "SELECT * FROM prov"
PROVINCE_TOP_ADS_SQL = _ADS + "SELECT * FROM top_day"
PROVINCE_TOP_ADS_ACROSS_DAYS_SQL = _ADS + """SELECT * FROM (SELECT province,
  CAST(row_number() OVER (PARTITION BY province ORDER BY click_count DESC, date, ad_id) AS INTEGER) AS rank,
  date, ad_id, click_count FROM prov) WHERE rank <= 3"""
AD_MINUTE_COUNTS_SQL = _ADS + "SELECT * FROM minutes"
AD_TREND_LAST_HOUR_SQL = _ADS + """SELECT * FROM minutes WHERE strptime(date, '%Y%m%d%H%M') >=
  (SELECT max(strptime(date, '%Y%m%d%H%M')) FROM minutes) - INTERVAL 59 MINUTE"""

STREAM_BLACKLIST_DETECT_SQL = _STREAM + \
    "SELECT user_id, make_timestamp(listed_lb * 60000000) AS listed_after FROM listed"
STREAM_BLACKLIST_FILTER_SQL = _STREAM + """SELECT record_id, make_timestamp(lb * 60000000) AS batch_start,
  event_time, date, province, city, user_id, ad_id FROM clean"""
STREAM_USER_AD_COUNT_CHANGES_SQL = _STREAM + """SELECT make_timestamp(lb * 60000000) AS batch_start, date, user_id,
  ad_id, n AS new_clicks, cum AS click_count FROM running"""
# The watermark of a batch is a day before the newest click of all earlier batches.
_MARKS = """newest AS (SELECT lb, max(event_time) AS t FROM batched GROUP BY 1),
marks AS (SELECT lb, max(t) OVER (ORDER BY lb ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
  - INTERVAL 1 DAY AS watermark FROM newest)"""
STREAM_GEO_AD_COUNTS_WATERMARKED_LATE_SQL = _with(AD_CLICKS_CTE, STREAM_CLEAN_CTE, _MARKS) + """SELECT record_id,
  make_timestamp(lb * 60000000) AS batch_start, watermark, event_time, date, province, city, user_id, ad_id
  FROM clean JOIN marks USING (lb) WHERE event_time < watermark"""
STREAM_AD_HOURLY_TREND_SQL = _with(AD_CLICKS_CTE, STREAM_CLEAN_CTE, _MARKS) + """SELECT
  date_trunc('minute', event_time) + to_minutes(i) AS window_end, ad_id, count(*) AS click_count
  FROM clean JOIN marks USING (lb), range(1, 61) r(i)
  WHERE watermark IS NULL OR event_time >= watermark GROUP BY 1, 2"""
AD_TOTAL_CORRECTION_JOB_SQL = _STREAM + """SELECT date, province, city, ad_id, count(*) AS old_count,
  count(*) FILTER (listed_lb IS NULL) AS new_count, count(listed_lb) AS removed_clicks
  FROM clean LEFT JOIN listed USING (user_id) GROUP BY 1, 2, 3, 4 HAVING count(listed_lb) > 0"""
PRODUCT_SALES_STREAM_JOB_SQL = """SELECT CAST(timezone('UTC', action_time) AS DATE) AS date,
  TRY_CAST(trim(piece, ' ') AS BIGINT) AS product_id, count(*) AS sale_count
  FROM (SELECT action_time, unnest(string_split(pay_product_ids, ',')) AS piece FROM user_visit_action)
  WHERE regexp_full_match(trim(piece, ' '), '[0-9]+') AND TRY_CAST(trim(piece, ' ') AS BIGINT) IS NOT NULL GROUP BY 1, 2"""
STREAM_GEO_AD_COUNTS_SQL = _STREAM + "SELECT * FROM geo"
STREAM_PROVINCE_TOP_ADS_SQL = _STREAM + "SELECT * FROM top_day"
STREAM_AD_MINUTE_TREND_SQL = _STREAM + "SELECT * FROM minutes"

INGEST_ACTION_LOG_LINES_SQL = r"""WITH s AS (
  SELECT line_id, string_split(regexp_replace(line, '\r$', ''), '|') AS raw FROM action_log_lines),
g AS (SELECT line_id, len(raw) AS n,
  list_transform(raw, lambda x: CASE WHEN x = 'null' THEN NULL ELSE x END) AS v FROM s),
t AS (SELECT line_id, n, v,
  TRY_CAST(TRY_STRPTIME(v[1], '%Y-%m-%d') AS DATE) AS date, TRY_CAST(v[2] AS BIGINT) AS user_id,
  v[3] AS session_id, TRY_CAST(v[4] AS BIGINT) AS page_id,
  TRY_STRPTIME(v[5], '%Y-%m-%d %H:%M:%S') AS action_time, v[6] AS search_keyword,
  TRY_CAST(v[7] AS BIGINT) AS click_category_id, TRY_CAST(v[8] AS BIGINT) AS click_product_id,
  v[9] AS order_category_ids, v[10] AS order_product_ids, v[11] AS pay_category_ids,
  v[12] AS pay_product_ids, CASE WHEN n = 13 THEN TRY_CAST(v[13] AS BIGINT) END AS city_id
  FROM g)
SELECT line_id, date, user_id, session_id, page_id, action_time, search_keyword, click_category_id,
  click_product_id, order_category_ids, order_product_ids, pay_category_ids, pay_product_ids, city_id
FROM t
WHERE n IN (12, 13)
  AND regexp_full_match(coalesce(v[1], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date IS NOT NULL
  AND regexp_full_match(coalesce(v[2], ''), '-?[0-9]+') AND user_id IS NOT NULL
  AND session_id IS NOT NULL
  AND regexp_full_match(coalesce(v[4], ''), '-?[0-9]+') AND page_id IS NOT NULL
  AND regexp_full_match(coalesce(v[5], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND action_time IS NOT NULL
  AND (v[7] IS NULL OR (regexp_full_match(v[7], '-?[0-9]+') AND click_category_id IS NOT NULL))
  AND (v[8] IS NULL OR (regexp_full_match(v[8], '-?[0-9]+') AND click_product_id IS NOT NULL))
  AND (n = 12 OR v[13] IS NULL OR (regexp_full_match(v[13], '-?[0-9]+') AND city_id IS NOT NULL))"""

# -- task jobs and all-task reports -----------------------------------------------

DAILY_TRAFFIC_REFRESH_JOB_SQL = f"""SELECT CAST(action_time AS DATE) AS date, count(*) AS action_count,
  count(DISTINCT session_id) AS session_count, count(DISTINCT user_id) AS user_count
  FROM (SELECT timezone('UTC', action_time) AS action_time, session_id, user_id FROM user_visit_action
        UNION ALL SELECT action_time, session_id, user_id FROM ({INGEST_ACTION_LOG_LINES_SQL})) GROUP BY 1"""

TASK_TOP_CATEGORIES_SQL = _with(ACTIONS_CTE, TASKS_CTE, _task_actions(True),
                                _category_counts("sel", "task_id"),
                                _top_categories("task_id")) + \
    "SELECT task_id, rank, category_id, click_count, order_count, pay_count FROM top"

SESSION_ANALYSIS_JOB_SQL = _with(ACTIONS_CTE, TASKS_CTE, _task_actions(True, "tp.task_id = 1"),
                                 _category_counts("sel", "task_id"),
                                 _top_categories("task_id")) + \
    "SELECT CAST(task_id AS INTEGER) AS task_id, category_id, click_count, order_count, pay_count FROM top"

TASK_SESSION_PROFILE_SQL = _with(
    ACTIONS_CTE, TASKS_CTE, _task_actions(True),
    """stats AS (SELECT task_id, session_id, count(*) AS steps,
  CAST(epoch(max(action_time)) - epoch(min(action_time)) AS BIGINT) AS duration_seconds
  FROM sel GROUP BY 1, 2)""",
    "report AS (" + _ratio_select("task_id") + " FROM stats GROUP BY task_id)") + \
    """SELECT tp.task_id, coalesce(r.session_count, 0) AS session_count, r.* EXCLUDE (task_id, session_count)
FROM tp LEFT JOIN report r USING (task_id)"""

_TASK_FLOW = """fl AS (SELECT task_id, flow FROM tp WHERE len(flow) >= 2),
steps AS (SELECT task_id, CAST(i - 1 AS INTEGER) AS step,
  CASE WHEN i = 1 THEN CAST(flow[1] AS VARCHAR)
       ELSE CAST(flow[i - 1] AS VARCHAR) || '_' || CAST(flow[i] AS VARCHAR) END AS slice,
  CASE WHEN i > 1 THEN flow[i - 1] END AS from_page, flow[i] AS to_page
  FROM (SELECT task_id, flow, unnest(range(1, len(flow) + 1)) AS i FROM fl)),
f AS (SELECT task_id, session_id, page_id, action_time FROM sel
  WHERE task_id IN (SELECT task_id FROM fl) AND list_contains(flow, page_id)),
pairs AS (SELECT task_id, lag(page_id) OVER (PARTITION BY task_id, session_id ORDER BY action_time, page_id) AS fp,
  page_id AS tp FROM f),
sess AS (SELECT f.task_id, session_id, count(*) AS n,
  count(*) FILTER (WHERE page_id = fl.flow[1]) AS e FROM f JOIN fl USING (task_id) GROUP BY 1, 2),
c AS (SELECT task_id, 0 AS step, sum(e) AS cnt FROM sess WHERE n >= 2 GROUP BY 1
  UNION ALL SELECT s.task_id, s.step, count(*) FROM pairs JOIN steps s ON s.task_id = pairs.task_id
  AND s.from_page = pairs.fp AND s.to_page = pairs.tp WHERE s.step > 0 GROUP BY 1, 2),
counts AS (SELECT s.task_id, s.step, s.slice, coalesce(c.cnt, 0) AS pair_count
  FROM steps s LEFT JOIN c USING (task_id, step)),
scaled AS (SELECT task_id, step, slice, CASE WHEN pair_count > 0 AND prev > 0
    THEN (200000 * pair_count + prev) // (2 * prev) ELSE 0 END AS s
  FROM (SELECT *, lag(pair_count) OVER (PARTITION BY task_id ORDER BY step) AS prev FROM counts)
  WHERE step > 0)"""

TASK_PAGE_CONVERSION_ALL_SQL = _with(ACTIONS_CTE, TASKS_CTE, _task_actions(False), _TASK_FLOW) + \
    f"""SELECT task_id, string_agg(slice || '=' || {RATE_TEXT}, '|' ORDER BY step) AS convert_rate
FROM scaled GROUP BY task_id"""

PAGE_CONVERSION_JOB_SQL = TASK_PAGE_CONVERSION_ALL_SQL.replace(
    "FROM scaled GROUP BY task_id", "FROM scaled WHERE task_id = 2 GROUP BY task_id")

_PRODUCT_TASKS = _task_actions(False, "tp.task_type = 'product' AND a.click_product_id IS NOT NULL")
TASK_HOT_PRODUCTS_ALL_SQL = _with(ACTIONS_CTE, TASKS_CTE, _PRODUCT_TASKS,
                                  _enriched("sel", "a.task_id, "), _area_totals("task_id")) + \
    """SELECT task_id, area, area_level, product_id, product_name, click_count, product_status, city_names
FROM ranked WHERE rank <= 3"""

HOT_PRODUCTS_JOB_SQL = _with(
    ACTIONS_CTE, TASKS_CTE, _task_actions(False, "tp.task_id = 3 AND a.click_product_id IS NOT NULL"),
    _enriched("sel", "a.task_id, "), _area_totals("task_id")) + \
    """SELECT CAST(task_id AS INTEGER) AS task_id, area, area_level, product_id, product_name, click_count,
  product_status, city_names FROM ranked WHERE rank <= 3"""


def _listed_categories(column):
    return f"""SELECT session_id, try_cast(trim(id) AS BIGINT) AS category_id, action_time AS t
 FROM (SELECT session_id, action_time, unnest(string_split({column}, ',')) AS id FROM user_visit_action)
 WHERE regexp_full_match(trim(id), '[+-]?[0-9]+')"""


CATEGORY_PURCHASE_FUNNEL_SQL = f"""WITH clicked AS (
 SELECT session_id, click_category_id AS category_id, min(action_time) AS t
 FROM user_visit_action WHERE click_category_id IS NOT NULL GROUP BY ALL),
ordered AS (SELECT e.session_id, e.category_id, min(e.t) AS t FROM ({_listed_categories("order_category_ids")}) e
 JOIN clicked s USING (session_id, category_id) WHERE e.t >= s.t GROUP BY ALL),
paid AS (SELECT e.session_id, e.category_id, min(e.t) AS t FROM ({_listed_categories("pay_category_ids")}) e
 JOIN ordered s USING (session_id, category_id) WHERE e.t >= s.t GROUP BY ALL)
SELECT category_id, count(*) AS clicked_sessions,
 (SELECT count(*) FROM ordered o WHERE o.category_id = c.category_id) AS ordered_sessions,
 (SELECT count(*) FROM paid p WHERE p.category_id = c.category_id) AS paid_sessions
FROM clicked c GROUP BY category_id"""

DAILY_TOP_KEYWORDS_SQL = r"""SELECT * FROM (
 SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY user_count DESC, search_count DESC, keyword) AS INT) AS rank,
  keyword, user_count, search_count
 FROM (SELECT CAST(action_time AT TIME ZONE 'UTC' AS DATE) AS date,
   trim(regexp_replace(lower(search_keyword), '[ \t\r\n]+', ' ', 'g')) AS keyword,
   count(DISTINCT user_id) AS user_count, count(*) AS search_count
  FROM user_visit_action WHERE search_keyword IS NOT NULL GROUP BY ALL) WHERE keyword <> '')
WHERE rank <= 10"""


_KEYWORD = r"trim(regexp_replace(lower(search_keyword), '[ \t\r\n\x0B\f]+', ' ', 'g'))"
KEYWORD_CLICK_THROUGH_SQL = f"""WITH searches AS (
  SELECT session_id, action_time, {_KEYWORD} AS keyword
  FROM user_visit_action WHERE {_KEYWORD} <> ''),
clicks AS (SELECT session_id, action_time FROM user_visit_action WHERE click_product_id IS NOT NULL),
owners AS (SELECT DISTINCT c.session_id, (SELECT max(s.action_time) FROM searches s
  WHERE s.session_id = c.session_id AND s.action_time <= c.action_time) AS action_time FROM clicks c)
SELECT keyword, count(*) AS search_count, count(o.session_id) AS clicked_count
FROM searches s LEFT JOIN owners o ON s.session_id = o.session_id AND s.action_time = o.action_time GROUP BY 1"""

USER_RETENTION_SQL = """WITH active AS (SELECT DISTINCT user_id, CAST(timezone('UTC', action_time) AS DATE) AS day
  FROM user_visit_action),
firsts AS (SELECT user_id, min(day) AS cohort_date FROM active GROUP BY 1)
SELECT cohort_date, CAST(day - cohort_date AS INTEGER) AS day_number,
  (SELECT count(*) FROM firsts f WHERE f.cohort_date = firsts.cohort_date) AS cohort_users, count(*) AS active_users
FROM active JOIN firsts USING (user_id) GROUP BY 1, 2"""

ACTION_LOG_COMPACTION_JOB_SQL = f"""SELECT DISTINCT CAST(action_time AS DATE) AS date, * EXCLUDE (date)
  FROM (SELECT * REPLACE (timezone('UTC', action_time) AS action_time) FROM user_visit_action
        UNION ALL BY NAME SELECT * EXCLUDE (line_id) FROM ({INGEST_ACTION_LOG_LINES_SQL}))"""

AD_PAYMENT_ATTRIBUTION_JOB_SQL = _ADS + """, payments AS (SELECT row_number() OVER () AS n, user_id,
  timezone('UTC', action_time) AS at FROM user_visit_action WHERE pay_product_ids IS NOT NULL),
credited AS (SELECT p.user_id, c.date, c.ad_id FROM payments p JOIN clean c ON p.user_id = c.user_id
  AND c.event_time <= p.at AND c.event_time >= p.at - INTERVAL 24 HOUR
  QUALIFY row_number() OVER (PARTITION BY p.n ORDER BY c.event_time DESC, c.record_id DESC) = 1),
paid AS (SELECT date, ad_id, count(*) AS payment_count, count(DISTINCT user_id) AS buyer_count FROM credited GROUP BY 1, 2)
SELECT date, ad_id, count(*) AS click_count, coalesce(any_value(payment_count), 0) AS payment_count,
  coalesce(any_value(buyer_count), 0) AS buyer_count FROM clean LEFT JOIN paid USING (date, ad_id) GROUP BY 1, 2"""


def oracle_queries() -> dict[str, str]:
    """Report name -> DuckDB SQL giving the same rows (order aside)."""
    return {
        "parse_task_params": PARSE_TASK_PARAMS_SQL,
        "filter_time_range": FILTER_TIME_RANGE_SQL,
        "filter_user_segment": FILTER_USER_SEGMENT_SQL,
        "filter_actions_by_task": FILTER_ACTIONS_BY_TASK_SQL,
        "filter_flow_pages": FILTER_FLOW_PAGES_SQL,
        "actions_of_known_users": ACTIONS_OF_KNOWN_USERS_SQL,
        "product_clicks_with_city": PRODUCT_CLICKS_WITH_CITY_SQL,
        "enrich_clicks_city_product": ENRICH_CLICKS_CITY_PRODUCT_SQL,
        "top_category_details": TOP_CATEGORY_DETAILS_SQL,
        "category_action_counts": CATEGORY_ACTION_COUNTS_SQL,
        "category_action_counts_split_ids": CATEGORY_ACTION_COUNTS_SPLIT_IDS_SQL,
        "top_categories": TOP_CATEGORIES_SQL,
        "category_session_clicks": CATEGORY_SESSION_CLICKS_SQL,
        "category_top_sessions": CATEGORY_TOP_SESSIONS_SQL,
        "session_stats": SESSION_STATS_SQL,
        "session_duration_histogram": SESSION_DURATION_HISTOGRAM_SQL,
        "session_duration_histogram_closed_gap": SESSION_DURATION_HISTOGRAM_CLOSED_GAP_SQL,
        "session_step_histogram": SESSION_STEP_HISTOGRAM_SQL,
        "session_ratio_report": SESSION_RATIO_REPORT_SQL,
        "hourly_sample_quota": HOURLY_SAMPLE_QUOTA_SQL,
        "page_transitions": PAGE_TRANSITIONS_SQL,
        "page_slice_counts": PAGE_SLICE_COUNTS_SQL,
        "page_conversion_rates": PAGE_CONVERSION_RATES_SQL,
        "page_conversion_report": PAGE_CONVERSION_REPORT_SQL,
        "label_area_tier": LABEL_AREA_TIER_SQL,
        "label_product_status": LABEL_PRODUCT_STATUS_SQL,
        "area_product_clicks": AREA_PRODUCT_CLICKS_SQL,
        "area_top_products": AREA_TOP_PRODUCTS_SQL,
        "daily_user_ad_counts": DAILY_USER_AD_COUNTS_SQL,
        "ad_blacklist_users": AD_BLACKLIST_USERS_SQL,
        "clicks_without_blacklist": CLICKS_WITHOUT_BLACKLIST_SQL,
        "ad_city_daily_counts": AD_CITY_DAILY_COUNTS_SQL,
        "ad_province_totals": AD_PROVINCE_TOTALS_SQL,
        "province_top_ads": PROVINCE_TOP_ADS_SQL,
        "province_top_ads_across_days": PROVINCE_TOP_ADS_ACROSS_DAYS_SQL,
        "ad_minute_counts": AD_MINUTE_COUNTS_SQL,
        "ad_trend_last_hour": AD_TREND_LAST_HOUR_SQL,
        "ad_stat_upsert": AD_CITY_DAILY_COUNTS_SQL,
        "ingest_ad_click_lines": INGEST_AD_CLICK_LINES_SQL,
        "ingest_action_log_lines": INGEST_ACTION_LOG_LINES_SQL,
        "keyword_click_through": KEYWORD_CLICK_THROUGH_SQL,
        "user_retention": USER_RETENTION_SQL,
        "action_log_compaction_job": ACTION_LOG_COMPACTION_JOB_SQL,
        "ad_payment_attribution_job": AD_PAYMENT_ATTRIBUTION_JOB_SQL,
        "daily_traffic_refresh_job": DAILY_TRAFFIC_REFRESH_JOB_SQL,
        "session_detail_insert_missing": SESSION_DETAIL_INSERT_MISSING_SQL,
        "session_analysis_job": SESSION_ANALYSIS_JOB_SQL,
        "page_conversion_job": PAGE_CONVERSION_JOB_SQL,
        "hot_products_job": HOT_PRODUCTS_JOB_SQL,
        "category_purchase_funnel": CATEGORY_PURCHASE_FUNNEL_SQL,
        "daily_top_keywords": DAILY_TOP_KEYWORDS_SQL,
        "task_top_categories": TASK_TOP_CATEGORIES_SQL,
        "task_session_profile": TASK_SESSION_PROFILE_SQL,
        "task_page_conversion_all": TASK_PAGE_CONVERSION_ALL_SQL,
        "task_hot_products_all": TASK_HOT_PRODUCTS_ALL_SQL,
        "stream_user_ad_counts": DAILY_USER_AD_COUNTS_SQL,
        "stream_blacklist_detect": STREAM_BLACKLIST_DETECT_SQL,
        "stream_blacklist_filter": STREAM_BLACKLIST_FILTER_SQL,
        "stream_geo_ad_counts": STREAM_GEO_AD_COUNTS_SQL,
        "stream_province_top_ads": STREAM_PROVINCE_TOP_ADS_SQL,
        "stream_ad_minute_trend": STREAM_AD_MINUTE_TREND_SQL,
        "stream_user_ad_count_changes": STREAM_USER_AD_COUNT_CHANGES_SQL,
        "stream_geo_ad_counts_watermarked_late": STREAM_GEO_AD_COUNTS_WATERMARKED_LATE_SQL,
        "stream_ad_hourly_trend": STREAM_AD_HOURLY_TREND_SQL,
        "ad_total_correction_job": AD_TOTAL_CORRECTION_JOB_SQL,
        "product_sales_stream_job": PRODUCT_SALES_STREAM_JOB_SQL,
        "ad_monitor_job": STREAM_GEO_AD_COUNTS_SQL,
        "ad_monitor_restart": STREAM_GEO_AD_COUNTS_SQL,
        "ad_click_stream_ingest": INGEST_AD_CLICK_LINES_SQL,
    }
