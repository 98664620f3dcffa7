"""Fixed schemas of the input tables and the stored result tables."""

from __future__ import annotations

from pyspark.sql import types as T

L, S, I, D, TS, DB, B = (T.LongType(), T.StringType(), T.IntegerType(), T.DateType(),
                         T.TimestampType(), T.DoubleType(), T.BooleanType())


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ACTION_FIELDS = (
    ("date", D), ("user_id", L), ("session_id", S), ("page_id", L), ("action_time", TS),
    ("search_keyword", S), ("click_category_id", L), ("click_product_id", L),
    ("order_category_ids", S), ("order_product_ids", S), ("pay_category_ids", S),
    ("pay_product_ids", S), ("city_id", L),
)
USER_VISIT_ACTION = struct(*ACTION_FIELDS)
ACTION_COLUMNS = [n for n, _ in ACTION_FIELDS]
# Columns of a session detail row: the action without its day and city.
DETAIL_COLUMNS = [c for c in ACTION_COLUMNS if c not in ("date", "city_id")]
# Columns that identify a stored detail row (nulls compare equal).
DETAIL_KEY = ["task_id", "user_id", "session_id", "page_id", "action_time",
              "click_category_id", "click_product_id"]

ACTION_LOG_LINES = struct(("line_id", L), ("file_name", S), ("line", S))
USER_INFO = struct(("user_id", L), ("username", S), ("name", S), ("age", I),
                   ("professional", S), ("sex", S), ("city", S))
PRODUCT_INFO = struct(("product_id", L), ("product_name", S), ("extend_info", S))
CITY_INFO = struct(("city_id", I), ("city_name", S), ("area", S))
ANALYSIS_TASK = struct(("task_id", I), ("task_name", S), ("create_time", S), ("start_time", S),
                       ("finish_time", S), ("task_type", S), ("task_status", S),
                       ("task_param", S))
AD_CLICK_LOG = struct(("record_id", L), ("arrival_time", TS), ("line", S))

TABLES = {
    "user_visit_action": USER_VISIT_ACTION,
    "action_log_lines": ACTION_LOG_LINES,
    "user_info": USER_INFO,
    "product_info": PRODUCT_INFO,
    "city_info": CITY_INFO,
    "analysis_task": ANALYSIS_TASK,
    "ad_click_log": AD_CLICK_LOG,
}

# Parsed task parameters (the JSON in analysis_task.task_param).
TASK_PARAM = struct(("ages", T.ArrayType(I)), ("genders", T.ArrayType(S)),
                    ("professionals", T.ArrayType(S)), ("cities", T.ArrayType(S)),
                    ("start_time", S), ("end_time", S), ("page_flow", T.ArrayType(L)))

AD_CLICK = struct(("record_id", L), ("arrival_time", TS), ("event_time", TS), ("date", D),
                  ("province", S), ("city", S), ("user_id", L), ("ad_id", L))
AD_CLICK_COLUMNS = [f.name for f in AD_CLICK.fields]

# Result tables of the ad monitor, with their keys.
AD_USER_CLICK_COUNT_KEY = ["date", "user_id", "ad_id"]
AD_STAT_KEY = ["date", "province", "city", "ad_id"]
AD_PROVINCE_TOP3_KEY = ["date", "province", "rank"]
AD_CLICK_TREND_KEY = ["date", "ad_id"]
