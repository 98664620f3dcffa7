"""The three task jobs: session analysis, page conversion and hot products, and all stored tasks at once.

A job reads one stored task, selects its actions, computes its result tables
and writes each stamped with ``task_id``, replacing that task's earlier rows
so that a rerun leaves every table as after one run. Results go under
``out_dir`` as Parquet folders named after the tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions.timebounds import time_range_condition
from clickpath.operators import categories, filters, funnel, products, sampling, sessions
from clickpath.operators.tasks import load_task, parse_task_params
from clickpath.schemas import DETAIL_COLUMNS, DETAIL_KEY
from clickpath.session import prepare, work_dir
from clickpath.sinks.tables import clear_task_rows, missing_rows, read_task_table, replace_task_rows
from clickpath.sources.tables import Tables


def _stamp(df: DataFrame, task_id: int) -> DataFrame:
    return df.select(F.lit(task_id).cast("int").alias("task_id"), *df.columns)


def _write(df: DataFrame, path: str, task_id: int):
    """Write a task's rows in place of its earlier ones; return the table's schema."""
    replace_task_rows(df, path, task_id)
    return df.schema


def _read_task(spark: SparkSession, path: str, schema, task_id: int,
               columns: list[str]) -> DataFrame:
    rows = read_task_table(spark, path, schema, [task_id])
    return rows.select(F.col("task_id").cast("int"), *[c for c in columns if c != "task_id"])


def session_analysis_tables(spark: SparkSession, folder: str, out_dir: str, task_id: int = 1,
                            sample_size: int = sampling.DEFAULT_SAMPLE_SIZE,
                            seed: int = sampling.DEFAULT_SEED) -> dict[str, DataFrame]:
    """Write the five session-analysis tables for a task; return its rows in each, by table name.

    Tables: session_aggr_stat (bucket ratios), session_random_extract (sampled
    session summaries), session_detail (sampled rows, then top-category rows
    whose key is not stored yet), top10_category and top10_category_session.
    The selected actions feed five outputs, so they are persisted (memory,
    spilling to disk) for the duration of the job.
    """
    prepare(spark)
    t = Tables(spark, folder)
    task = load_task(t.analysis_task, task_id)
    actions = filters.filter_by_task(t.user_visit_action, t.user_info, task)
    actions = actions.persist(StorageLevel.MEMORY_AND_DISK)
    sample = sampling.sample_actions_by_hour(actions, sample_size, seed).persist()
    schemas = {}

    def write(name: str, rows: DataFrame) -> None:
        schemas[name] = _write(rows, f"{out_dir}/{name}", task_id)

    try:
        write("session_aggr_stat", _stamp(sessions.session_ratio_report(sessions.session_stats(actions)), task_id))
        write("session_random_extract", _stamp(sampling.sample_session_summary(sample), task_id))

        top = categories.top_categories(categories.category_action_counts(actions)).persist()
        write("top10_category", _stamp(top.drop("rank"), task_id))
        top_sessions = categories.category_top_sessions(categories.category_session_clicks(actions, top))
        write("top10_category_session", _stamp(top_sessions.select("category_id", "session_id", "click_count"), task_id))

        # Sampled rows are stored first; top-category rows are then inserted
        # only where their key is not among the stored rows of this task.
        sampled = _stamp(sample.select(*DETAIL_COLUMNS), task_id)
        details = _stamp(categories.top_category_details(actions, top), task_id)
        write("session_detail", sampled.unionByName(missing_rows(details, sampled, DETAIL_KEY)))
        top.unpersist()
    finally:
        sample.unpersist()
        actions.unpersist()
    return {name: _read_task(spark, f"{out_dir}/{name}", schema, task_id, schema.fieldNames()) for name, schema in schemas.items()}


def session_analysis(spark: SparkSession, folder: str, out_dir: str, task_id: int = 1, **options) -> DataFrame:
    """Write the session-analysis tables for a task (see session_analysis_tables); return its top categories."""
    top = session_analysis_tables(spark, folder, out_dir, task_id, **options)["top10_category"]
    return top.select("task_id", "category_id", "click_count", "order_count", "pay_count")


def page_conversion(spark: SparkSession, folder: str, out_dir: str, task_id: int = 2) -> DataFrame:
    """Write the task's conversion report (t_page_convert_rate) and return it.

    Actions of known users within the task's time bounds; demographic
    parameters play no part. A flow of fewer than two pages is rejected and
    leaves the task without a report.
    """
    prepare(spark)
    t = Tables(spark, folder)
    task = load_task(t.analysis_task, task_id)
    if len(task.page_flow or []) < 2:
        # Rejected: a flow needs an entry page and at least one hop. A report of
        # an earlier, longer flow goes too.
        nothing = spark.createDataFrame([], "task_id int, convert_rate string")
        _write(nothing, f"{out_dir}/t_page_convert_rate", task_id)
        return nothing
    flow = funnel.validate_flow(task.page_flow)
    in_range = filters.filter_time_range(t.user_visit_action, task.start_time, task.end_time)
    rows = filters.filter_flow_pages(in_range, t.user_info, flow)
    counts = funnel.page_slice_counts(rows, funnel.flow_steps(spark, flow))
    report = funnel.page_conversion_report(funnel.page_conversion_rates(counts))
    schema = _write(_stamp(report, task_id), f"{out_dir}/t_page_convert_rate", task_id)
    return _read_task(spark, f"{out_dir}/t_page_convert_rate", schema, task_id,
                      ["task_id", "convert_rate"])


HOT_PRODUCT_COLUMNS = ["task_id", "area", "area_level", "product_id", "product_name",
                       "click_count", "product_status", "city_names"]


def hot_products(spark: SparkSession, folder: str, out_dir: str, task_id: int = 3,
                 k: int = 3, tiers=None) -> DataFrame:
    """Write the task's top products per area (product_area_top3) and return them."""
    prepare(spark)
    t = Tables(spark, folder)
    task = load_task(t.analysis_task, task_id)
    in_range = filters.filter_time_range(t.user_visit_action, task.start_time, task.end_time)
    clicks = products.city_click_counts(in_range, t.user_info)
    enriched = products.enrich_clicks_city_product(clicks, t.city_info, t.product_info, tiers)
    top = products.area_top_products(products.area_product_clicks(enriched), k)
    schema = _write(_stamp(top.select(*HOT_PRODUCT_COLUMNS[1:]), task_id),
                    f"{out_dir}/product_area_top3", task_id)
    return _read_task(spark, f"{out_dir}/product_area_top3", schema, task_id, HOT_PRODUCT_COLUMNS)


def session_analysis_job(spark: SparkSession, folder: str, task_id: int = 1) -> DataFrame:
    """Session analysis for a task, tables in a fresh run folder; its top categories."""
    return session_analysis(spark, folder, work_dir(spark, "session_analysis"), task_id)


def page_conversion_job(spark: SparkSession, folder: str, task_id: int = 2) -> DataFrame:
    return page_conversion(spark, folder, work_dir(spark, "page_conversion"), task_id)


def hot_products_job(spark: SparkSession, folder: str, task_id: int = 3) -> DataFrame:
    return hot_products(spark, folder, work_dir(spark, "hot_products"), task_id)


SESSION_TABLE_COLUMNS = ["table_name", "task_id", "session_count", *sessions.RATIO_COLUMNS, "category_id", *categories.COUNT_COLUMNS,
                         "session_id", "start_time", "end_time", "search_keywords", "click_category_ids",
                         *[c for c in DETAIL_COLUMNS if c != "session_id"]]


def session_analysis_job_tables(spark: SparkSession, folder: str, task_id: int = 1) -> DataFrame:
    """All rows that the session analysis of a task writes, with the name of their table; other tables' columns are null."""
    tables = session_analysis_tables(spark, folder, work_dir(spark, "session_analysis"), task_id)
    named = [rows.withColumn("table_name", F.lit(name)) for name, rows in tables.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named).select(SESSION_TABLE_COLUMNS)


# The job of each task type, the tables it writes, and the one whose rows count as its result.
TASK_JOBS = {
    "session": (session_analysis, ["top10_category", "top10_category_session", "session_aggr_stat", "session_random_extract",
                                   "session_detail"]),
    "page": (page_conversion, ["t_page_convert_rate"]),
    "product": (hot_products, ["product_area_top3"]),
}
OUTCOME = "task_id int, task_type string, outcome string, result_rows long"


def run_all_tasks(spark: SparkSession, folder: str, out_dir: str, at_once: int = 4) -> DataFrame:
    """Run every stored task by its type, ``at_once`` at a time, into shared result tables; one outcome per task.

    A task is rejected if its parameters do not parse, if it is of no known type
    or has a malformed time bound, or if it is a page task without a flow of two
    pages. Afterwards a task has rows in the tables of its own job alone, a
    rejected one in none, whatever earlier runs left. If a job fails, the others
    still end before the error is raised.
    """
    prepare(spark)
    rows = parse_task_params(Tables(spark, folder).analysis_task).collect()

    def accepted(row) -> bool:
        try:
            time_range_condition(F.lit(None), row["start_time"], row["end_time"])
        except ValueError:
            return False
        return row["parse_ok"] and row["task_type"] in TASK_JOBS and (row["task_type"] != "page" or row["flow_ok"])

    def run(row) -> tuple:
        task_id, task_type = row["task_id"], row["task_type"]
        job, own = TASK_JOBS[task_type] if accepted(row) else (None, [])
        found = job(spark, folder, out_dir, task_id).count() if job else 0
        for _, tables in TASK_JOBS.values():
            for name in set(tables) - set(own):
                clear_task_rows(spark, f"{out_dir}/{name}", task_id)
        return task_id, task_type, "finished" if job else "rejected", found

    with ThreadPoolExecutor(at_once) as pool:
        runs = [pool.submit(inheritable_thread_target(spark)(run), row) for row in rows]
    return spark.createDataFrame([r.result() for r in runs], OUTCOME)


def run_all_tasks_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_all_tasks(spark, folder, work_dir(spark, "all_tasks"))
