"""Reports for every stored task at once, in one plan per report.

Each action is marked with the tasks that select it and counted under that mark;
the counts, not the actions, are then dealt to the tasks. The action log is
scanned once, and the work hardly grows with the number of tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.operators import categories, filters, funnel, products, sessions
from clickpath.operators.tasks import load_tasks
from clickpath.session import prepare
from clickpath.sources.tables import Tables

BY = ("task_id",)


def task_top_categories(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    t = Tables(prepare(spark), folder)
    tasks = load_tasks(t.analysis_task)
    actions = filters.filter_by_tasks(t.user_visit_action, t.user_info, tasks)
    counts = filters.per_task(categories.count_category_texts(actions, by=("tasks",)), tasks)
    merged = counts.groupBy("task_id", "key").agg(*[F.sum(c).alias(c) for c in categories.COUNT_COLUMNS])
    return categories.top_categories(categories.clicked_categories(merged, by=BY), k, by=BY)


def task_session_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(prepare(spark), folder)
    tasks = load_tasks(t.analysis_task)
    actions = filters.filter_by_tasks(t.user_visit_action, t.user_info, tasks)
    pieces = filters.per_task(sessions.session_pieces(actions, by=("tasks",)), tasks)
    report = sessions.session_ratio_report(sessions.merge_pieces(pieces, by=BY), by=BY)
    # Tasks selecting nothing still get a row: no sessions, null shares.
    everyone = spark.createDataFrame([(t.task_id,) for t in tasks], "task_id int")
    joined = everyone.join(report, "task_id", "left")
    return joined.select("task_id", F.coalesce("session_count", F.lit(0)).alias("session_count"),
                         *[c for c in report.columns if c not in ("task_id", "session_count")])


def task_page_conversion_all(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(prepare(spark), folder)
    tasks = [task for task in load_tasks(t.analysis_task) if len(task.page_flow or []) >= 2]
    # A task's session order skips pages off its own flow, so here single visits are dealt to tasks.
    on_flow = [F.col("page_id").isin(sorted(set(task.page_flow))) & filters.task_range_condition(task) for task in tasks]
    visits = t.user_visit_action.withColumn("tasks", filters.task_mark(on_flow))
    known = filters.actions_of_known_users(filters.marked(visits, len(tasks)), t.user_info)
    visits = filters.per_task(known.select("session_id", "page_id", "action_time", "tasks"), tasks)
    steps = funnel.flow_steps_of_tasks(spark, {task.task_id: task.page_flow for task in tasks})
    counts = funnel.page_slice_counts(visits, steps, by=BY)
    return funnel.page_conversion_report(funnel.page_conversion_rates(counts, by=BY), by=BY)


def task_hot_products_all(spark: SparkSession, folder: str, k: int = 3, tiers=None) -> DataFrame:
    t = Tables(prepare(spark), folder)
    tasks = [task for task in load_tasks(t.analysis_task) if task.task_type == "product"]
    clicks = products.city_click_counts(filters.in_task_range(t.user_visit_action, tasks), t.user_info, by=("tasks",))
    enriched = products.enrich_clicks_city_product(clicks, t.city_info, t.product_info, tiers, by=("tasks",))
    top = products.area_top_products(products.area_product_clicks(filters.per_task(enriched, tasks), by=BY), k, by=BY)
    return top.select("task_id", "area", "area_level", "product_id", "product_name",
                      "click_count", "product_status", "city_names")
